"""Ingest raw CSV exports into typed Parquet tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.profile import control_totals
from riskloom.operators.stack import append_by_name
from riskloom.runtime import run_concurrently
from riskloom.sources.raw_tables import read_raw_csv
from riskloom.sources.tables import table_path, write_parquet


def ingest_raw_csv(
    spark: SparkSession,
    paths: Mapping[str, str],
    output_dir: str,
    multi_line: Collection[str] | None = None,
) -> DataFrame:
    """Overwrite ``output_dir/NAME.parquet`` for each ``{table: CSV file or folder}`` entry.

    A missing column, a malformed record or a fractional value in an integer column fails the job.
    Control totals for the written tables are returned and saved to ``output_dir/control_totals``.
    """

    def ingest_table(name: str, df: DataFrame) -> DataFrame:
        return control_totals(write_parquet(df, table_path(output_dir, name)))

    tables = read_raw_csv(spark, paths, multi_line)
    totals = run_concurrently(
        spark, (partial(ingest_table, *table) for table in tables.items())
    )
    totals_df = append_by_name(dict(zip(tables, totals)), "table_name")
    return write_parquet(totals_df, f"{output_dir}/control_totals")
