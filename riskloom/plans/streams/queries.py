"""Queries that replay historical data in micro-batches and run each streaming job to completion."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.application import nullify_placeholder_dates
from riskloom.operators.rollup import build_aggregates
from riskloom.sources.raw_tables import APPLICANT_KEY
from riskloom.sources.scratch import create_scratch_folder
from riskloom.sources.tables import read_table, table_path
from riskloom.store.definitions import (
    APPLICANT_SNAPSHOTS,
    DELIVERY_LAYOUT,
    DRIVER_HOURLY_STATS,
)
from riskloom.store.views import CREATED_TIME, EVENT_TIME
from riskloom.streaming.aggregates import (
    daily_statistics,
    live_payment_features,
    serve_latest,
)
from riskloom.streaming.bounded_wait import BoundedWaitRetrieval
from riskloom.streaming.ingest import append_new_versions, ingest_feature_files
from riskloom.streaming.replay import replay, replay_in_order
from riskloom.streaming.retrieval import (
    enrich_lookups,
    union_streams,
    maintain_training_set,
    select_side,
)
from riskloom.streaming.scoring import score_applications

FEATURE_WAIT = timedelta(hours=6)


def _replay_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return replay(spark, table_path(data_dir, table_name))


def stream_offline_store_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each incoming snapshot to the offline store exactly once and return the table."""
    snapshots = _replay_table(spark, data_dir, "applicant_snapshots")
    return append_new_versions(
        snapshots, APPLICANT_SNAPSHOTS, create_scratch_folder(spark)
    ).run()


def stream_latest_driver_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a serving table with the latest row per driver from the driver stats stream."""
    driver_stats = _replay_table(spark, data_dir, "driver_hourly_stats")
    return serve_latest(
        driver_stats, DRIVER_HOURLY_STATS, create_scratch_folder(spark)
    ).run()


def stream_driver_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the hourly stats stream by event time into daily features per driver."""
    driver_stats = _replay_table(spark, data_dir, "driver_hourly_stats")
    aggregates = build_aggregates({"conv_rate": ["mean"], "acc_rate": ["mean"]})
    aggregates["trips_max"] = "max(avg_daily_trips)"
    return daily_statistics(
        driver_stats, DRIVER_HOURLY_STATS, aggregates, create_scratch_folder(spark)
    ).run()


def stream_installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each applicant's payment features from the payment stream."""
    payments = _replay_table(spark, data_dir, "installments_payments")
    return live_payment_features(payments, create_scratch_folder(spark)).run()


def stream_lookup_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the lookup stream with applicant features from the feature store."""
    lookups = _replay_table(spark, data_dir, "entity_lookups").select(
        "lookup_id", APPLICANT_KEY, EVENT_TIME
    )
    snapshots = read_table(spark, data_dir, "applicant_snapshots")
    return enrich_lookups(
        lookups, APPLICANT_SNAPSHOTS, snapshots, create_scratch_folder(spark)
    ).run()


def stream_training_set_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a training set from lookup and feature streams, correcting it for late features."""
    lookups = _replay_table(spark, data_dir, "entity_lookups").drop(APPLICANT_KEY)
    driver_stats = _replay_table(spark, data_dir, "driver_hourly_stats")
    scratch_dir = create_scratch_folder(spark)
    return maintain_training_set(
        lookups, "lookup_id", driver_stats, DRIVER_HOURLY_STATS, scratch_dir
    ).run()


def stream_bounded_wait_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one result per lookup, using the driver features loaded within six hours."""
    lookups = read_table(spark, data_dir, "entity_lookups").drop(APPLICANT_KEY)
    combined_stream = replay_in_order(
        union_streams(lookups, read_table(spark, data_dir, "driver_hourly_stats")),
        f"coalesce(lookup.{EVENT_TIME}, feature.{CREATED_TIME}, feature.{EVENT_TIME})",
    )
    retrieval = BoundedWaitRetrieval(
        spark, DRIVER_HOURLY_STATS, FEATURE_WAIT, create_scratch_folder(spark)
    )
    retrieval.job(
        select_side(combined_stream, "lookup"), select_side(combined_stream, "feature")
    ).run()
    return retrieval.drain()
