"""Validate incoming batches, and load or update feature store tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from riskloom.jobs.load_store import copy_to_table, load_feature_files, rebuild_view
from riskloom.plans.calendar import LOAD_TIME, WEEK_ENDS
from riskloom.sources.scratch import (
    materialize,
    create_scratch_database,
    create_scratch_folder,
)
from riskloom.sources.tables import read_table, table_path, write_parquet
from riskloom.store.definitions import (
    APPLICANT_SNAPSHOTS,
    APPLICANT_SUMMARY,
    DELIVERY_LAYOUT,
    DRIVER_HOURLY_STATS,
)
from riskloom.store.maintenance import (
    EVENT_DATE,
    ServingTable,
    VersionTable,
    load_by_event_date,
    with_event_date,
)


def offline_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the train and test feature files into a managed table, and return that table."""
    lines = read_table(spark, data_dir, "feature_file_lines")
    table_name = f"{create_scratch_database(spark)}.applicant_features"
    scratch_dir = create_scratch_folder(spark)
    return load_feature_files(
        lines, table_name, LOAD_TIME, scratch_dir, layout=DELIVERY_LAYOUT, lifetime=None
    ).table


def driver_stats_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the hourly driver stats into a managed table, and read it back with SQL."""
    source_path = table_path(data_dir, "driver_hourly_stats")
    return copy_to_table(
        spark, source_path, f"{create_scratch_database(spark)}.driver_stats"
    )


def conform_to_feature_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the applicant snapshots to the schema of the compact serving view."""
    return APPLICANT_SUMMARY.conform(read_table(spark, data_dir, "applicant_snapshots"))


def offline_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the applicant features through 2022, then upsert the batches from 2023 onwards."""
    snapshots = read_table(spark, data_dir, "applicant_snapshots")
    batch_filters = {
        "until-2022": "created < TIMESTAMP_NTZ '2023-01-01'",
        "in-2023": "created >= TIMESTAMP_NTZ '2023-01-01' AND created < TIMESTAMP_NTZ '2024-01-01'",
        "since-2024": "created >= TIMESTAMP_NTZ '2024-01-01'",
    }
    table = VersionTable(spark, create_scratch_folder(spark), APPLICANT_SNAPSHOTS)
    for batch_id, predicate in batch_filters.items():
        table.merge(snapshots.filter(predicate), batch_id)
    return table.read()


def offline_store_late_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving data changes each event-date partition of the hourly stats."""
    view = DRIVER_HOURLY_STATS
    path = f"{create_scratch_folder(spark)}/by_date"
    hourly_stats = read_table(spark, data_dir, view.name)
    is_late = "created >= TIMESTAMP_NTZ '2021-04-12'"

    def aggregate_stored_by_date(*aggregates: str) -> DataFrame:
        stored = spark.read.schema(with_event_date(view, hourly_stats).schema).parquet(
            path
        )
        return stored.groupBy(EVENT_DATE).agg(*map(expr, aggregates))

    load_by_event_date(view, hourly_stats.filter(f"({is_late}) IS NOT TRUE"), path)
    counts_before = materialize(aggregate_stored_by_date("count(1) AS rows_before"))
    rewritten_dates = load_by_event_date(view, hourly_stats.filter(is_late), path)
    counts_after = aggregate_stored_by_date(
        "count(1) AS rows_after", "count(DISTINCT driver_id) AS drivers_after"
    )
    return counts_after.join(counts_before, EVENT_DATE, "left").select(
        EVENT_DATE,
        expr("coalesce(rows_before, 0) AS rows_before"),
        "rows_after",
        "drivers_after",
        col(EVENT_DATE).isin(rewritten_dates).alias("rewritten"),
    )


def latest_features_materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each driver's latest stats into a serving table over two weekly runs."""
    hourly_stats = read_table(spark, data_dir, "driver_hourly_stats")
    table = ServingTable(spark, create_scratch_folder(spark), DRIVER_HOURLY_STATS)
    for cutoff in WEEK_ENDS:
        table.advance(hourly_stats, cutoff)
    return table.read()
