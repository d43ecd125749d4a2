"""Helpers for Parquet files, catalog tables, SQL views and small local DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.runtime import run_concurrently


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in ``folder``, which may be a file or a directory."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_tables(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Read multiple Parquet tables from ``folder``, listing their files concurrently."""
    tables = run_concurrently(
        spark, (partial(read_table, spark, folder, name) for name in names)
    )
    return dict(zip(names, tables))


def with_row_position_hash(parquet_df: DataFrame, name: str) -> DataFrame:
    """Add a hash of each row's Parquet file path and row index, which is stable across reads."""
    return parquet_df.withColumn(
        name, xxhash64("_metadata.file_path", "_metadata.row_index")
    )


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet directory ``path`` with ``df`` and return the written rows."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_table(df: DataFrame, name: str) -> DataFrame:
    """Overwrite the managed Parquet table ``name`` with ``df`` and return the saved table."""
    df.write.mode("overwrite").format("parquet").saveAsTable(name)
    return df.sparkSession.table(name)


def sql_query(spark: SparkSession, query: str, **views: DataFrame) -> DataFrame:
    """Run SQL over catalog tables and ``views``, registered as temp views named by keyword."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def create_local_df(
    spark: SparkSession,
    rows: Iterable[Sequence] | pd.DataFrame,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Create a small DataFrame via Arrow, embedding the rows in the plan so no tasks are needed.

    ``schema`` is optional only for a pandas DataFrame. Its timestamps keep their time zone, or stay
    timezone-naive, regardless of the session time zone.
    """
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if isinstance(rows, pd.DataFrame):
        arrow_table = pa.Table.from_pandas(rows, preserve_index=False)
        spark_schema = spark_schema or from_arrow_schema(
            arrow_table.schema, prefer_timestamp_ntz=True
        )
        arrow_table = arrow_table.select(spark_schema.names).cast(
            to_arrow_schema(spark_schema)
        )
    else:
        records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
        arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema)
