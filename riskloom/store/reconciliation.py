"""Reconciliation of served feature values against their upstream table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from riskloom.functions.sqltext import quote
from riskloom.operators.clean import nan_to_null
from riskloom.operators.columns import melt, melted_name, require_columns
from riskloom.store.retrieval import expand_matched_row, point_in_time_join
from riskloom.store.views import EVENT_TIME, FeatureView


def reconcile(
    upstream_df: DataFrame, stored_df: DataFrame, view: FeatureView, at: datetime
) -> DataFrame:
    """Compare each row of ``upstream_df``, field by field, with the features served as of ``at``.

    Returns one row per observed ``field`` and ``outcome``, with the count of ``entities``, the
    minimum of the first key column (``first_id``) and, for changed numbers, the ``max_difference``.
    Outcomes, in order of precedence, are ``not_served``, ``equal`` (null-safe), ``lost`` (null in
    the store), ``added`` (null in ``upstream_df``) and ``changed``. NaN is treated as null.
    """
    field_names = list(view.fields)
    first_key = view.keys[0]
    require_columns(upstream_df, [*view.keys, *field_names], "the table to reconcile")
    joined_df = point_in_time_join(
        upstream_df.select(*map(quote, [*view.keys, *field_names])),
        view,
        stored_df,
        at=at,
    )
    served_columns = {f"_served{index}": name for index, name in enumerate(field_names)}
    comparison_df = nan_to_null(
        expand_matched_row(joined_df, {"_served_at": EVENT_TIME, **served_columns})
    )

    def build_comparison_expr(served_col: str, upstream_col: str) -> str:
        return f"""struct(
            CASE WHEN _served_at IS NULL THEN 'not_served'
                WHEN {served_col} <=> {upstream_col} THEN 'equal'
                WHEN {served_col} IS NULL THEN 'lost'
                WHEN {upstream_col} IS NULL THEN 'added'
                ELSE 'changed' END AS outcome,
            abs(try_cast({served_col} AS DOUBLE) - try_cast({upstream_col} AS DOUBLE)) AS difference)"""

    return (
        melt(
            comparison_df,
            (
                build_comparison_expr(alias, quote(name))
                for alias, name in served_columns.items()
            ),
            [first_key],
        )
        .groupBy(melted_name(field_names).alias("field"), "value.outcome")
        .agg(
            expr("count(1) AS entities"),
            F.min(quote(first_key)).alias("first_id"),
            expr(
                "max(IF(value.outcome = 'changed', value.difference, NULL)) AS max_difference"
            ),
        )
    )
