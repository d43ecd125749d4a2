"""Replay a static table as a stream to backfill a streaming job's output."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_percentile, expr

from riskloom.functions.sqltext import literal
from riskloom.sources.scratch import create_scratch_folder


def _file_stream(df: DataFrame, folder: str, files_per_batch: int) -> DataFrame:
    reader = df.sparkSession.readStream.schema(df.schema)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def replay(
    spark: SparkSession, path: str, num_batches: int = 3, schema: str | None = None
) -> DataFrame:
    """Stream all rows of the Parquet table at ``path`` in about ``num_batches`` micro-batches.

    The table is read in place if it has enough files. Otherwise it is first repartitioned into a
    scratch folder.
    """
    df = spark.read.load(path, "parquet", schema)
    file_count = len(df.inputFiles())
    if file_count >= max(num_batches, 2):
        return _file_stream(df, path, math.ceil(file_count / num_batches))
    num_partitions = max(1, df.rdd.getNumPartitions())
    folder = f"{create_scratch_folder(spark)}/arrivals"
    df.repartition(num_batches * num_partitions).write.parquet(folder)
    return _file_stream(df, folder, num_partitions)


def replay_in_order(
    df: DataFrame, arrival_expr: str, num_batches: int = 3
) -> DataFrame:
    """Like ``replay``, but order the micro-batches by the SQL time expression ``arrival_expr``."""
    spark = df.sparkSession
    quantiles = [batch_id / num_batches for batch_id in range(1, num_batches)]
    bounds = (
        df.agg(approx_percentile(expr(arrival_expr), quantiles)).first()[0]
        if quantiles
        else None
    )
    batch_id_expr = " + ".join(
        ["0", *(f"IF({arrival_expr} > {literal(b)}, 1, 0)" for b in bounds or ())]
    )
    num_partitions = max(1, df.rdd.getNumPartitions())
    folder = f"{create_scratch_folder(spark)}/arrivals"
    # The file source processes files in the order they were written.
    for batch_id in range(num_batches):
        df.filter(f"{batch_id_expr} = {batch_id}").repartition(
            num_partitions
        ).write.mode("append").parquet(folder)
    return _file_stream(df, folder, num_partitions)
