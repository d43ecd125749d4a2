"""Retrieve and export point-in-time features from the feature store."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.clock import convert_to_utc
from riskloom.operators.columns import require_columns
from riskloom.operators.profile import profile
from riskloom.sources import files
from riskloom.sources.tables import write_parquet
from riskloom.store.retrieval import (
    FeatureStore,
    Lookups,
    count_entity_outcomes,
    retrieve_entities,
)
from riskloom.store.views import EVENT_TIME, FeatureService, FeatureView

log = logging.getLogger(__name__)


def export_training_set(
    store: FeatureStore,
    lookups: Lookups,
    features: str | Sequence[str],
    output_dir: str,
    feature_time: str | None = None,
) -> DataFrame:
    """Export features to ``output_dir/rows``, with types and non-null counts in ``profile.json``."""
    return _export(
        store.retrieve(lookups, features, feature_time=feature_time), output_dir
    )


def export_service(
    spark: SparkSession,
    service: FeatureService,
    entities: Lookups,
    output_dir: str,
    time_column: str = EVENT_TIME,
) -> DataFrame:
    """Like ``export_training_set``, for a feature service whose views define their own sources.

    Each view adds the matched row's event time followed by its features, all named ``VIEW_COLUMN``
    after the source columns. The entity ``time_column`` may be timezone-aware; it is saved in UTC.
    """
    store = FeatureStore(
        spark, [(view, view.source.read(spark)) for view in service.views]
    )
    features = service.features or list(store.sources)
    entity_df = store.lookup_table(entities)
    require_columns(entity_df, [time_column], "the table of entity rows")
    renames = {EVENT_TIME: time_column, time_column: EVENT_TIME}
    lookup_df = convert_to_utc(entity_df, time_column).toDF(
        *(renames.get(c, c) for c in entity_df.columns)
    )
    features_df = store.retrieve(
        lookup_df, features, feature_time=EVENT_TIME, full_names=True
    )
    added_columns = [
        f"{name}_{column}"
        for name, fields in store.resolve(features).items()
        for column in dict.fromkeys([store.sources[name][0].source.event_time, *fields])
    ]
    return _export(features_df.toDF(*entity_df.columns, *added_columns), output_dir)


def fetch_entities(
    view: FeatureView,
    store_df: DataFrame,
    as_of: datetime,
    output_dir: str,
    **cutoffs: datetime,
) -> DataFrame:
    """``retrieve_entities``, with its ``entity_outcomes`` written to ``folder/retrieval.json``."""
    outcomes = count_entity_outcomes(view, store_df, as_of, **cutoffs)
    files.write_json(store_df.sparkSession, f"{output_dir}/retrieval.json", outcomes)
    level = (
        logging.WARNING
        if outcomes["expired"] or outcomes["too_early"]
        else logging.INFO
    )
    log.log(
        level,
        "%(served)d served, %(expired)d expired, %(too_early)d too early",
        outcomes,
    )
    return retrieve_entities(view, store_df, as_of, **cutoffs)


def _export(features_df: DataFrame, output_dir: str) -> DataFrame:
    saved_df = write_parquet(features_df, f"{output_dir}/rows")
    column_stats = [row.asDict() for row in profile(saved_df).collect()]
    files.write_json(saved_df.sparkSession, f"{output_dir}/profile.json", column_stats)
    for stats in column_stats:
        log.info(
            "%(column_name)s: %(data_type)s, %(non_null)d of %(row_count)d present",
            stats,
        )
    return saved_df
