"""Streaming aggregations that keep per-entity features up to date.

No watermarks are used, because corrections can arrive at any time and must be applied. State holds
one row per output row. Hot keys are partially aggregated within each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskloom.features.history import with_payment_measures
from riskloom.functions.clock import interval_literal
from riskloom.operators.rollup import (
    Aggregates,
    AggregationSpec,
    rollup,
    build_count_aggregate,
    build_aggregates,
)
from riskloom.operators.sequence import get_latest_rows
from riskloom.sources.raw_tables import APPLICANT_KEY
from riskloom.store.maintenance import EVENT_DATE, with_event_date
from riskloom.store.views import EVENT_TIME, FeatureView
from riskloom.streaming.job import StreamJob, upsert_aggregate

LIVE_PAYMENT_SPEC = {
    "dpd": ("max", "mean", "sum", "std"),
    "dbd": ("max", "mean"),
    "amt_payment": ("min", "max", "mean", "sum", "std"),
    "days_entry_payment": ("max",),
}


def serve_latest(stream_df: DataFrame, view: FeatureView, folder: str) -> StreamJob:
    """Maintain the latest row per entity, with its ``expires_at`` timestamp."""
    latest_df = get_latest_rows(view.servable(stream_df), view.keys, view.ranking)
    with_expiry = latest_df.withColumn(
        "expires_at", col(EVENT_TIME) + interval_literal(view.ttl)
    )
    return upsert_aggregate(with_expiry, view.keys, folder)


def daily_statistics(
    stream_df: DataFrame, view: FeatureView, aggregates: Aggregates, folder: str
) -> StreamJob:
    """Maintain ``readings``, ``last_event`` and the given aggregates per entity and event date."""
    keys = [*view.keys, EVENT_DATE]
    base_aggregates = {"readings": "count(1)", "last_event": f"max({EVENT_TIME})"}
    daily_df = rollup(
        with_event_date(view, stream_df), keys, base_aggregates, aggregates
    )
    return upsert_aggregate(daily_df, keys, folder)


def live_payment_features(
    payments: DataFrame, folder: str, spec: AggregationSpec = LIVE_PAYMENT_SPEC
) -> StreamJob:
    """Maintain ``instal_*`` features per applicant. Streaming does not support distinct counts."""
    aggregates = (build_count_aggregate("instal"), build_aggregates(spec, "instal"))
    features = rollup(with_payment_measures(payments), APPLICANT_KEY, *aggregates)
    return upsert_aggregate(features, [APPLICANT_KEY], folder)
