"""Point-in-time feature retrieval: each lookup gets values as of its timestamp, never later ones.

A lookup is a row with a view's join keys and an ``event_timestamp``. It matches its entity's
highest-ranked row between that timestamp minus the view's TTL and the timestamp itself, inclusive.
All values, including nulls, come from that single row. Unmatched lookups are kept with null
features. Timezone-aware inputs are converted to UTC, so the session time zone has no effect.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit

from riskloom.functions.clock import convert_to_utc, timestamp_literal, shift_clamped
from riskloom.functions.sqltext import literal, quote, quote_all
from riskloom.operators.asof import LookupPruner, as_of_join
from riskloom.operators.columns import require_columns
from riskloom.operators.joins import lookup_join
from riskloom.sources.scratch import materialize
from riskloom.sources.tables import create_local_df, sql_query
from riskloom.store.views import CREATED_TIME, EVENT_TIME, FeatureView

# Struct column holding the row matched by a lookup. It sorts by the view's ranking.
MATCHED_ROW = "_found"

Lookups = DataFrame | pd.DataFrame | str


def _select_versions(
    view: FeatureView, source: DataFrame, fields: Iterable[str] | None
) -> DataFrame:
    """Select keys, event time and a ``MATCHED_ROW`` of requested fields and their tie-breakers."""
    requested = set(view.fields if fields is None else fields)
    last_index = max(
        (index for index, name in enumerate(view.fields) if name in requested),
        default=-1,
    )
    required = [
        n
        for n in list(view.fields)[: last_index + 1]
        if n in requested or not view.ties_are_copies
    ]
    struct_expr = (
        f"struct({quote_all([EVENT_TIME, CREATED_TIME, *required])}) AS {MATCHED_ROW}"
    )
    return view.servable(source).selectExpr(
        *map(quote, view.keys), EVENT_TIME, struct_expr
    )


def _prune_source(
    view: FeatureView, source: DataFrame, pruner: LookupPruner
) -> DataFrame:
    return pruner.near(source, before=view.ttl, date_column=view.date_column)


def _null_if_expired(struct_col: str, view: FeatureView) -> str:
    return f"IF({struct_col}.{EVENT_TIME} >= {EVENT_TIME} - {literal(view.ttl)}, {struct_col}, NULL)"


def point_in_time_join(
    lookups: DataFrame,
    view: FeatureView,
    source: DataFrame,
    fields: Iterable[str] | None = None,
    *,
    at: datetime | None = None,
    same_lookups_as: DataFrame | None = None,
) -> DataFrame:
    """Add ``MATCHED_ROW`` to each lookup, as of its own timestamp or as of ``at`` if given.

    A fixed timestamp needs only a filter, a max aggregate and an equi-join. If ``lookups`` is
    expensive to compute, pass a cheaper DataFrame with the same keys and timestamps as
    ``same_lookups_as`` to use for planning the join.
    """
    planning_df = lookups if same_lookups_as is None else same_lookups_as
    if at is not None:
        versions = _select_versions(view, view.alive(source, at, at), fields)
        latest_df = versions.groupBy(*map(quote, view.keys)).agg(
            F.max(MATCHED_ROW).alias(MATCHED_ROW)
        )
        joined_df = lookup_join(lookups, latest_df, view.keys, spread_like=planning_df)
        return joined_df.selectExpr(*map(quote, lookups.columns), MATCHED_ROW)
    pruner = LookupPruner.of(planning_df, view.keys, EVENT_TIME)
    versions = _select_versions(view, _prune_source(view, source, pruner), fields)
    joined_df = as_of_join(
        lookups, versions, view.keys, EVENT_TIME, EVENT_TIME, spread_like=pruner.rows
    )
    return joined_df.withColumn(MATCHED_ROW, expr(_null_if_expired(MATCHED_ROW, view)))


def expand_matched_row(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Replace ``MATCHED_ROW`` with the columns given as ``{output column: struct field}``."""
    passthrough_cols = [quote(name) for name in df.columns if name != MATCHED_ROW]
    return df.selectExpr(
        *passthrough_cols,
        *(f"{MATCHED_ROW}.{quote(c)} AS {quote(n)}" for n, c in columns.items()),
    )


def retrieval_columns(view: FeatureView) -> dict[str, str]:
    """Return the ``expand_matched_row`` mapping for ``feature_timestamp`` and all view fields."""
    return {"feature_timestamp": EVENT_TIME, **{name: name for name in view.fields}}


class FeatureStore:
    """Registry of feature views, their source tables and named feature services."""

    def __init__(
        self,
        spark: SparkSession,
        sources: Iterable[tuple[FeatureView, DataFrame]],
        services: Mapping[str, Sequence[str]] | None = None,
    ):
        self.spark = spark
        self.sources = {view.name: (view, view.bind(table)) for view, table in sources}
        self.services = dict(services or {})

    def resolve(self, features: str | Sequence[str]) -> dict[str, list[str]]:
        """Resolve a service name or a list of ``view[:field]`` references to fields per view."""
        if isinstance(features, str):
            if features not in self.services:
                raise ValueError(f"unknown feature service: {features}")
            features = self.services[features]
        fields_by_view: dict[str, list[str]] = {}
        unknown_refs = []
        for feature_ref in features:
            view_name, has_field, field = feature_ref.partition(":")
            view, _ = self.sources.get(view_name, (None, None))
            if view is None or (has_field and field not in view.fields):
                unknown_refs.append(feature_ref)
            else:
                fields_by_view.setdefault(view_name, []).extend(
                    [field] if has_field else view.fields
                )
        if unknown_refs:
            raise ValueError(f"unknown features: {', '.join(unknown_refs)}")
        return fields_by_view

    def lookup_table(self, lookups: Lookups) -> DataFrame:
        """Convert Spark, pandas or SQL lookups to a DataFrame. SQL can query sources by view name."""
        if isinstance(lookups, str):
            tables = {quote(name): table for name, (_, table) in self.sources.items()}
            # Lookups are read several times, and the query may be expensive or use the current time.
            return materialize(sql_query(self.spark, lookups, **tables))
        return (
            create_local_df(self.spark, lookups)
            if isinstance(lookups, pd.DataFrame)
            else lookups
        )

    def retrieve(
        self,
        lookups: Lookups,
        features: str | Sequence[str],
        *,
        at: datetime | None = None,
        feature_time: str | None = None,
        full_names: bool = False,
    ) -> DataFrame:
        """Join the requested features onto ``lookups``, preserving its existing columns.

        ``at`` overrides every lookup's timestamp, e.g. for batch inference. ``feature_time`` names
        an extra column holding the matched row's event time. ``full_names`` names the new columns
        ``VIEW__NAME``.
        """
        fields_by_view = self.resolve(features)
        lookups = self.lookup_table(lookups)
        result = (
            lookups
            if at is None
            else lookups.withColumn(EVENT_TIME, timestamp_literal(at))
        )
        for view_name, fields in fields_by_view.items():
            view, source = self.sources[view_name]
            require_columns(result, [*view.keys, EVENT_TIME], "the table of lookups")
            outputs = [(feature_time, EVENT_TIME)] if feature_time else []
            outputs += [(field, field) for field in fields]
            columns = {
                f"{view_name}__{alias}" if full_names else alias: c
                for alias, c in outputs
            }
            duplicate_cols = [
                c
                for c, count in Counter([*result.columns, *columns]).items()
                if count > 1
            ]
            if duplicate_cols:
                raise ValueError(
                    f"use full_names, or these columns would occur twice: {duplicate_cols}"
                )
            joined_df = point_in_time_join(
                result, view, source, fields, at=at, same_lookups_as=lookups
            )
            result = expand_matched_row(joined_df, columns)
        return result


def retrieve_entities(
    view: FeatureView,
    source: DataFrame,
    at: datetime,
    *,
    stored_before: datetime | None = None,
    stored_after: datetime | None = None,
) -> DataFrame:
    """Retrieve features as of ``at`` for entities with an event time strictly within the cutoffs.

    The entities come from the source itself, so a single grouped aggregation selects them and
    finds their rows without a join.
    """
    within_cutoffs = _cutoff_predicate(stored_after, stored_before)
    within_ttl = f"{EVENT_TIME} BETWEEN {literal(shift_clamped(at, -view.ttl))} AND {literal(at)}"
    entities_df = (
        _select_versions(
            view,
            convert_to_utc(source, EVENT_TIME).where(
                f"({within_cutoffs}) OR ({within_ttl})"
            ),
            None,
        )
        .groupBy(*map(quote, view.keys))
        .agg(
            expr(f"bool_or({within_cutoffs}) AS _chosen"),
            expr(f"max(IF({within_ttl}, {MATCHED_ROW}, NULL)) AS {MATCHED_ROW}"),
        )
    )
    return expand_matched_row(
        entities_df.where("_chosen").drop("_chosen"), retrieval_columns(view)
    )


def count_entity_outcomes(
    view: FeatureView,
    source: DataFrame,
    at: datetime,
    *,
    stored_before: datetime | None = None,
    stored_after: datetime | None = None,
) -> dict[str, int]:
    """Count the ``served``, ``expired`` and ``too_early`` entities of ``retrieve_entities``.

    Only the key and event time columns are read.
    """
    ttl_cutoff = literal(shift_clamped(at, -view.ttl))
    by_entity = view.servable(source).groupBy(*map(quote, view.keys))
    latest_df = by_entity.agg(
        expr(f"bool_or({_cutoff_predicate(stored_after, stored_before)}) AS _chosen"),
        expr(f"max(IF({EVENT_TIME} <= {literal(at)}, {EVENT_TIME}, NULL)) AS _newest"),
    )
    counts = latest_df.where("_chosen").selectExpr(
        f"count_if(_newest >= {ttl_cutoff}) AS served",
        f"count_if(_newest < {ttl_cutoff}) AS expired",
        "count_if(_newest IS NULL) AS too_early",
    )
    return counts.first().asDict()


def _cutoff_predicate(after: datetime | None, before: datetime | None) -> str:
    bounds = {">": after, "<": before}
    conditions = (
        f"{EVENT_TIME} {op} {literal(cutoff)}"
        for op, cutoff in bounds.items()
        if cutoff
    )
    return " AND ".join(["true", *conditions])


def retrieve_as_known(
    lookups: DataFrame, view: FeatureView, source: DataFrame
) -> DataFrame:
    """Retrieve only from rows loaded by each lookup's timestamp, reproducing online serving.

    Adds ``feature_timestamp``, ``feature_created``, the view's fields and ``changed_later``, which
    flags lookups where standard retrieval would match a row loaded later and leak it into training.
    Rows with a null created time are treated as available from their event time.
    """
    created_col = f"{MATCHED_ROW}.{CREATED_TIME}"
    timestamps_expr = f"struct({EVENT_TIME}, {MATCHED_ROW}.{CREATED_TIME})"
    pruner = LookupPruner.of(lookups, view.keys, EVENT_TIME)
    # Emit each row twice: at its event time for standard retrieval, and again once it is available.
    candidates = _select_versions(
        view, _prune_source(view, source, pruner), None
    ).selectExpr(
        *map(quote, view.keys),
        f"""inline(array(
            struct({EVENT_TIME} AS since, {timestamps_expr} AS _best, NULL AS {MATCHED_ROW}),
            struct(greatest({EVENT_TIME}, {created_col}) AS since, NULL AS _best, {MATCHED_ROW})))""",
    )
    joined_df = as_of_join(
        lookups, candidates, view.keys, EVENT_TIME, "since", spread_like=pruner.rows
    )
    has_leakage = f"coalesce({_null_if_expired('_best', view)}.{CREATED_TIME} > {EVENT_TIME}, false)"
    as_known_df = joined_df.withColumn(
        MATCHED_ROW, expr(_null_if_expired(MATCHED_ROW, view))
    )
    columns = {
        "feature_timestamp": EVENT_TIME,
        "feature_created": CREATED_TIME,
        **retrieval_columns(view),
    }
    return (
        expand_matched_row(as_known_df, columns)
        .withColumn("changed_later", expr(has_leakage))
        .drop("_best")
    )


def coverage_report(
    lookups: DataFrame, view: FeatureView, source: DataFrame, entity_name: str = "key"
) -> DataFrame:
    """Count ``lookups`` and distinct entities by ``outcome`` and feature age (``age_days``).

    A lookup is ``invalid`` if a key or its timestamp is null, ``unknown_<entity_name>`` if its
    entity has no rows, ``too_early`` if it precedes the first row, and otherwise ``served`` or
    ``expired``. Ages beyond the TTL show the coverage a longer TTL would add. The age is -1 when
    there is no matching row.
    """
    keys = [quote(key) for key in view.keys]
    events = view.servable(source).select(*keys, EVENT_TIME)
    event_versions = events.withColumn("newest", col(EVENT_TIME))
    known_entities = events.select(*keys).distinct().withColumn("known", lit(True))
    sentinel_rows = known_entities.withColumn(
        EVENT_TIME, timestamp_literal(datetime.min)
    )
    versions = event_versions.unionByName(sentinel_rows, allowMissingColumns=True)
    joined_df = as_of_join(
        lookups.select(*keys, EVENT_TIME), versions, view.keys, EVENT_TIME, EVENT_TIME
    )
    outcome_expr = f"""CASE
        WHEN {" OR ".join(f"{name} IS NULL" for name in [*keys, EVENT_TIME])} THEN 'invalid'
        WHEN known IS NULL THEN {literal(f"unknown_{entity_name}")}
        WHEN newest IS NULL THEN 'too_early'
        WHEN newest < {EVENT_TIME} - {literal(view.ttl)} THEN 'expired'
        ELSE 'served' END"""
    age_expr = f"coalesce(extract(DAY FROM {EVENT_TIME} - newest), -1)"
    return joined_df.groupBy(
        expr(outcome_expr).alias("outcome"), expr(age_expr).alias("age_days")
    ).agg(expr("count(1) AS lookups"), count_distinct(*keys).alias(f"{entity_name}s"))
