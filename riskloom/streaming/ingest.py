"""Streaming ingestion into the feature store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, expr, struct

from riskloom.functions.sqltext import quote
from riskloom.sources import files
from riskloom.sources.feature_files import FileLayout, judge_lines
from riskloom.sources.tables import create_local_df
from riskloom.store.views import EVENT_TIME, FeatureView
from riskloom.streaming.job import (
    StreamJob,
    append_to_parquet,
    for_each_batch,
    skip_batch,
)


def ingest_feature_files(
    lines: DataFrame, layout: FileLayout, folder: str
) -> StreamJob:
    """Append valid lines as typed rows to ``outcome=accepted``, others to ``outcome=quarantine``.

    Both are partitions of one table, so each batch is atomic. Read it with ``ScreenedLines``.
    """
    return append_to_parquet(judge_lines(lines, layout), folder, ["outcome"])


def append_new_versions(
    stream_df: DataFrame, view: FeatureView, folder: str
) -> StreamJob:
    """Deduplicate the stream and append new rows to the plain Parquet table ``folder/rows``.

    Rows with a null event time are quarantined in ``folder/set_aside``. There is no watermark, so
    duplicates are detected however late they arrive and late rows are never dropped. The trade-off
    is one state entry per stored row.
    """
    spark = stream_df.sparkSession
    projected_df = view.project(stream_df)
    staging_dir = f"{folder}/staging"
    # Streaming dropDuplicates sends all duplicates to one task, whereas an aggregation combines them
    # before the shuffle. current_timestamp() is fixed per batch, so min = max only for new rows.
    new_rows = (
        projected_df.select(struct("*").alias("row"), current_timestamp().alias("seen"))
        .groupBy(*(f"row.{quote(name)}" for name in view.identity))
        .agg(expr("first(row) AS row"), expr("min(seen) = max(seen) AS is_new"))
        .filter("is_new")
        .selectExpr(
            "row.*", f"IF(row.{EVENT_TIME} IS NULL, 'set_aside', 'rows') AS destination"
        )
    )

    def append_batch(batch_df: DataFrame, label: str) -> None:
        """Stage the batch, then move its files into place. A retry moves any remaining files."""
        if files.exists(spark, f"{staging_dir}/_{label}"):
            skip_batch(batch_df)
        else:
            writer = batch_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "static"
            )
            writer.partitionBy("destination").parquet(staging_dir)
            files.mark(spark, staging_dir, f"_{label}")
        for table in ("rows", "set_aside"):
            partition_dir = f"{staging_dir}/destination={table}"
            for name in files.glob_names(spark, f"{partition_dir}/*.parquet"):
                files.move(spark, f"{partition_dir}/{name}", f"{folder}/{table}/{name}")

    def read_output() -> DataFrame:
        if not files.exists(spark, f"{folder}/rows"):
            return create_local_df(spark, [], projected_df.schema)
        return spark.read.parquet(f"{folder}/rows")

    return for_each_batch(new_rows, folder, append_batch, read_output)
