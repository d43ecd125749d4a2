"""Precomputed feature history: validity intervals, daily snapshots and backfills."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import date_sub, expr, lead, least, lit

from riskloom.functions.sqltext import literal, quote
from riskloom.operators.sequence import add_next_value, get_latest_rows
from riskloom.sources.dated_tables import overwrite_dates
from riskloom.store.views import CREATED_TIME, EVENT_TIME, FeatureView

_ONE_MICROSECOND = literal(timedelta(microseconds=1))


def validity_intervals(view: FeatureView, source: DataFrame) -> DataFrame:
    """Return one row per served version, with ``valid_from``, ``valid_through`` and ``is_latest``.

    A version is valid until the entity's next version starts or its TTL expires. A lookup matches
    a row if and only if its timestamp falls within that row's interval (bounds inclusive).
    """
    servable_df = view.servable(source)
    versions = get_latest_rows(servable_df, [*view.keys, EVENT_TIME], [CREATED_TIME])
    with_next_time = add_next_value(
        versions, "_successor", EVENT_TIME, view.keys, same_values_as=servable_df
    )
    return with_next_time.selectExpr(
        *map(quote, view.keys),
        f"{EVENT_TIME} AS valid_from",
        f"least(_successor - {_ONE_MICROSECOND}, {EVENT_TIME} + {literal(view.ttl)}) AS valid_through",
        "_successor IS NULL AS is_latest",
        CREATED_TIME,
        *map(quote, view.fields),
    )


def daily_features(
    view: FeatureView, source: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return each entity's features as of midnight at the start of each ``as_of_date``.

    Avoids a cross join of entities and dates by deduplicating to the latest row per entity and
    day, then exploding that row over the dates on which it is still the latest and within its TTL.
    """
    start_time = datetime.combine(start_date, time())
    end_time = datetime.combine(end_date, time())
    next_midnight = f"greatest(date_add(to_date({EVENT_TIME} - {_ONE_MICROSECOND}), 1), {literal(start_date)})"
    active_df = view.alive(source, start_time, end_time).withColumn(
        "_from", expr(next_midnight)
    )
    daily_df = get_latest_rows(active_df, [*view.keys, "_from"], view.ranking)
    # Window partitions are bounded: each entity has at most one row per date in the range.
    entity_window = Window.partitionBy(*map(quote, view.keys)).orderBy("_from")
    expiry_date = expr(f"to_date({EVENT_TIME} + {literal(view.ttl)})")
    valid_through = least(
        date_sub(lead("_from").over(entity_window), 1), expiry_date, lit(end_date)
    )
    return (
        daily_df.withColumn("_through", valid_through)
        .filter("_from <= _through")
        .selectExpr(
            *map(quote, view.keys),
            "explode(sequence(_from, _through)) AS as_of_date",
            f"{EVENT_TIME} AS feature_timestamp",
            *map(quote, view.fields),
        )
    )


def backfill(
    view: FeatureView, source: DataFrame, start_date: date, end_date: date, path: str
) -> DataFrame:
    """Write ``daily_features`` partitioned by date, overwriting only partitions in the range.

    Returns the full table at ``path``.
    """
    features = daily_features(view, source, start_date, end_date)
    dates = (
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    )
    overwrite_dates(features, path, "as_of_date", dates)
    table_df = source.sparkSession.read.schema(features.schema).parquet(path)
    return table_df.selectExpr(*map(quote, features.columns))
