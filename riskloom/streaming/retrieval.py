"""Point-in-time feature retrieval for streaming lookups.

Spark's stream joins would match each lookup to every feature version in its time range, and keep
all state for a hot key in one task. These jobs run the batch as-of join per micro-batch instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from riskloom.functions.clock import convert_to_utc
from riskloom.operators.asof import LookupPruner
from riskloom.sources.commits import CommitLog
from riskloom.sources.dated_tables import (
    DatePartitionedTable,
    add_distinct_rows,
    distinct_dates,
)
from riskloom.sources.tables import create_local_df, write_parquet
from riskloom.store.maintenance import EVENT_DATE
from riskloom.store.retrieval import (
    MATCHED_ROW,
    retrieval_columns,
    expand_matched_row,
    point_in_time_join,
)
from riskloom.store.views import EVENT_TIME, FeatureView
from riskloom.streaming.job import StreamJob, for_each_batch


def union_streams(lookups: DataFrame, features: DataFrame) -> DataFrame:
    """Union two streams so that each row holds either a ``lookup`` or a ``feature`` struct."""
    lookup_structs = convert_to_utc(lookups, EVENT_TIME).selectExpr(
        "struct(*) AS lookup"
    )
    feature_structs = features.selectExpr("struct(*) AS feature")
    return lookup_structs.unionByName(feature_structs, allowMissingColumns=True)


def select_side(union_df: DataFrame, side: str) -> DataFrame:
    """Extract the ``lookup`` or ``feature`` rows from the output of ``union_streams``."""
    return union_df.filter(f"{side} IS NOT NULL").select(f"{side}.*")


def enrich_lookups(
    lookups: DataFrame, view: FeatureView, source: DataFrame, folder: str
) -> StreamJob:
    """Join incoming lookups to a static feature table and append the results to ``folder/rows``."""
    commit_log = CommitLog(lookups.sparkSession, f"{folder}/rows")

    def enrich_batch(batch_df: DataFrame, label: str) -> None:
        commit_log.append(
            expand_matched_row(
                point_in_time_join(batch_df, view, source), retrieval_columns(view)
            ),
            label,
        )

    return for_each_batch(lookups, folder, enrich_batch, commit_log.read)


def maintain_training_set(
    lookups: DataFrame, key: str, features: DataFrame, view: FeatureView, folder: str
) -> StreamJob:
    """Enrich each lookup on arrival, and update it when a late feature row is a better match.

    ``key`` identifies a lookup. ``folder/features`` and ``folder/rows`` are partitioned by event
    date. Each micro-batch reads only partitions within the TTL of its rows and rewrites only those
    that change, so its cost does not grow with the age of the job. The final table does not depend
    on how the two streams interleave, and batch retries are idempotent.
    """
    spark = lookups.sparkSession
    empty_lookups, empty_features = (
        create_local_df(spark, [], df.schema) for df in (lookups, features)
    )
    output_template = _with_date(
        point_in_time_join(empty_lookups, view, empty_features)
    )

    def open_output_table() -> DatePartitionedTable:
        return DatePartitionedTable(output_template, f"{folder}/rows", EVENT_DATE)

    def upsert_batch(batch_df: DataFrame, _label: str) -> None:
        new_lookups = _with_date(select_side(batch_df, "lookup"))
        new_features = _with_date(select_side(batch_df, "feature"))
        table = open_output_table()
        history = DatePartitionedTable(new_features, f"{folder}/features", EVENT_DATE)
        changed_feature_dates = add_distinct_rows(
            new_features, history.path, EVENT_DATE
        )
        affected_dates = [
            day
            for day in table.dates()
            if _any_date_within_ttl(changed_feature_dates, [day], view)
        ]
        affected_df = LookupPruner.of(new_features, view.keys, EVENT_TIME).near(
            table.read(affected_dates), after=view.ttl
        )
        existing_df = affected_df.join(new_lookups, key, "left_anti").withColumn(
            "_before", struct(MATCHED_ROW)
        )
        pending_df = new_lookups.unionByName(
            existing_df.drop(MATCHED_ROW), allowMissingColumns=True
        )
        pending_df = write_parquet(pending_df, f"{folder}/work/waiting")

        lookup_dates = distinct_dates(pending_df, EVENT_DATE)
        source = history.read(
            day
            for day in history.dates()
            if _any_date_within_ttl([day], lookup_dates, view)
        )
        joined_df = point_in_time_join(pending_df, view, source).filter(
            f"NOT (_before <=> struct({MATCHED_ROW}))"
        )
        changed_df = write_parquet(joined_df.drop("_before"), f"{folder}/work/changed")
        if rewrite_dates := distinct_dates(changed_df, EVENT_DATE):
            table.rewrite(
                changed_df.unionByName(
                    table.read(rewrite_dates).join(changed_df, key, "left_anti")
                )
            )

    def read_output() -> DataFrame:
        return expand_matched_row(
            open_output_table().read().drop(EVENT_DATE), retrieval_columns(view)
        )

    return for_each_batch(
        union_streams(lookups, view.servable(features)),
        folder,
        upsert_batch,
        read_output,
    )


def _with_date(df: DataFrame) -> DataFrame:
    """Add the date partition column. Lookups with a null event time share a placeholder date."""
    return df.withColumn(
        EVENT_DATE, expr(f"coalesce(date({EVENT_TIME}), DATE '1970-01-01')")
    )


def _any_date_within_ttl(
    feature_dates: Sequence[date], lookup_dates: Sequence[date], view: FeatureView
) -> bool:
    """Return whether a row from any feature date can be within its TTL on any lookup date."""
    ages = (
        lookup_date - feature_date
        for feature_date in feature_dates
        for lookup_date in lookup_dates
    )
    return any(timedelta(0) <= age < view.ttl + timedelta(days=1) for age in ages)
