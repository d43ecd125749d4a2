"""As-of (point-in-time) joins that avoid joining each row to every version of its key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, spark_partition_id

from riskloom.functions.clock import convert_to_utc, shift_clamped
from riskloom.functions.sqltext import quote
from riskloom.operators.clean import drop_incomplete, filter_period, filter_segment
from riskloom.operators.slices import SLICE, SkewSlices, row_salt

MAX_PUSHED_KEYS = 200
MAX_BROADCAST_KEYS = 100_000

_ASOF_TIME = "_at"
# Tiebreaker for rows with the same key and time: versions (negative) sort before lookups. It is
# also a salt, so that a large group of rows with one timestamp can still be split into slices.
_ORIGIN = "_origin"
_FIRST_ORIGIN = -(2**31)


def as_of_join(
    lookups: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_column: str,
    visible_from: str,
    *,
    spread_like: DataFrame | None = None,
) -> DataFrame:
    """Join each lookup to the maximum values of its key's versions visible as of ``time_column``.

    The time bound is inclusive. Every column of ``versions`` other than the keys and
    ``visible_from`` is aggregated independently; pack related values into a struct that sorts by
    priority. All lookups are preserved, and null keys or times never match. Timezone-aware
    timestamps are compared and returned in UTC.

    Both sides are unioned and shuffled once, and a running maximum forward-fills the versions.
    If ``lookups`` is expensive to compute, pass a cheaper DataFrame with similar keys and times as
    ``spread_like`` to estimate the slice boundaries from.
    """
    lookups, versions = convert_to_utc(lookups, time_column), convert_to_utc(
        versions, visible_from
    )
    proxy_df = (
        lookups if spread_like is None else convert_to_utc(spread_like, time_column)
    )
    values = [name for name in versions.columns if name not in (*keys, visible_from)]
    versions = drop_incomplete(versions, [*keys, visible_from]).withColumnRenamed(
        visible_from, _ASOF_TIME
    )

    def build_timeline(
        lookups_df: DataFrame, salt: Column, versions_df: DataFrame
    ) -> DataFrame:
        lookups_df = lookups_df.withColumns(
            {_ASOF_TIME: col(quote(time_column)), _ORIGIN: salt}
        )
        versions_df = versions_df.withColumn(_ORIGIN, -1 - spark_partition_id())
        return lookups_df.unionByName(versions_df, allowMissingColumns=True)

    # Lookup salts are uniformly distributed, regardless of which columns the proxy has.
    proxy_timeline_df = build_timeline(
        proxy_df, expr(f"int(rand(1) * {2**31})"), versions.drop(*values)
    )
    slices = SkewSlices.fit(proxy_timeline_df, keys, [_ASOF_TIME, _ORIGIN])
    timeline_df = slices.assign(build_timeline(lookups, row_salt(lookups), versions))
    if slices.hot_groups:
        carry_forward_df = _carry_forward_versions(versions, values, slices)
        timeline_df = timeline_df.unionByName(
            carry_forward_df, allowMissingColumns=True
        )
    running_window = slices.window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        timeline_df.withColumns(
            {name: F.max(quote(name)).over(running_window) for name in values}
        )
        .filter(f"{_ORIGIN} >= 0")
        .drop(_ASOF_TIME, _ORIGIN, SLICE)
    )


def _carry_forward_versions(
    versions: DataFrame, values: Sequence[str], slices: SkewSlices
) -> DataFrame:
    """Return one row per hot-key slice that sorts first and holds the maxima of earlier slices."""
    slice_max_df = slices.summarize(
        versions.withColumn(_ORIGIN, lit(_FIRST_ORIGIN)),
        *(F.max(quote(name)).alias(name) for name in values),
    )
    shifted_max_df = slice_max_df.withColumn(SLICE, col(SLICE) + 1)
    slice_starts_df = slices.openings(versions).withColumn(_ORIGIN, lit(_FIRST_ORIGIN))
    return (
        slice_starts_df.unionByName(shifted_max_df, allowMissingColumns=True)
        .withColumns(
            {name: F.max(quote(name)).over(slices.summary_window()) for name in values}
        )
        .filter(f"{_ORIGIN} IS NOT NULL")
    )


@dataclass(frozen=True)
class LookupPruner:
    """Uses the keys and times of lookup rows to prune the parts of a table that cannot match.

    With at most ``MAX_BROADCAST_KEYS`` lookups, ``rows`` is an in-memory copy, which avoids
    rescanning the source table.
    """

    rows: DataFrame
    keys: Sequence[str]
    time: str
    count: int
    first: datetime | None
    last: datetime | None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], time_column: str) -> LookupPruner:
        """Build a pruner from the keys, row count and time range of ``df``."""
        lookups_df = convert_to_utc(
            df.select(*map(quote, keys), quote(time_column)), time_column
        )
        time_expr = f"CAST({quote(time_column)} AS TIMESTAMP_NTZ)"
        num_rows, min_time, max_time = lookups_df.selectExpr(
            "count(1)", f"min({time_expr})", f"max({time_expr})"
        ).first()
        if num_rows <= MAX_BROADCAST_KEYS:
            lookups_df = df.sparkSession.createDataFrame(
                lookups_df.toArrow(), lookups_df.schema
            )
        return cls(lookups_df, keys, time_column, num_rows, min_time, max_time)

    def near(
        self,
        df: DataFrame,
        *,
        before: timedelta = timedelta(0),
        after: timedelta = timedelta(0),
        date_column: str | None = None,
    ) -> DataFrame:
        """Prefilter ``df``, without a shuffle, to drop rows that cannot match any lookup.

        A row can match if it has a lookup's key and falls between ``time - before`` and
        ``time + after``. The time range is always pushed down to the scan (see ``filter_period``).
        Keys are pushed down for up to ``MAX_PUSHED_KEYS`` lookups and broadcast for up to
        ``MAX_BROADCAST_KEYS``; beyond that, key filtering is left to the downstream join.
        """
        if self.first is None:
            return df.limit(0)
        period = shift_clamped(self.first, -before), shift_clamped(self.last, after)
        pruned_df = filter_period(df, self.time, *period, date_column)
        keys_df = self.rows.select(*map(quote, self.keys))
        if self.count <= MAX_PUSHED_KEYS:
            key_rows = keys_df.collect()
            for key in self.keys:
                pruned_df = filter_segment(
                    pruned_df, key, {row[key] for row in key_rows} - {None}
                )
        elif self.count <= MAX_BROADCAST_KEYS:
            pruned_df = pruned_df.join(broadcast(keys_df), list(self.keys), "left_semi")
        return pruned_df
