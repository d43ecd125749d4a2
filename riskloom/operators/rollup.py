"""Aggregate child rows into one row per parent.

A rollup is defined by ``Aggregates``, a mapping of output names to aggregate expressions. The
builders below generate these from short specs, and ``rollup`` computes any number of them, for any
number of segments, in a single group-by with partial aggregation before the shuffle::

    rollup(orders, "customer",
           build_aggregates({"price": ["mean", "sum"]}, "all"),
           build_aggregates({"price": ["mean", "sum"]}, "open", where="status = 'O'"),
           {"most_expensive_item": F.max_by("item", "price")})
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskloom.functions.sqltext import to_double_sql, quote, nan_to_null_sql
from riskloom.operators.clean import drop_incomplete
from riskloom.operators.columns import melt, melted_name, text_columns
from riskloom.operators.encode import Vocabulary
from riskloom.operators.joins import lookup_join

AggregationSpec = Mapping[str, Sequence[str]]
Aggregates = Mapping[str, str | Column]

# Merging partial variances can leave floating-point error when all values are equal. Multiplying by
# zero removes it, while still returning null for a single value and NaN for infinite values.
_VARIANCE_TEMPLATE = "var_samp({x}) * IF(min({x}) = max({x}), 0D, 1D)"

_MEASURE_TEMPLATES = {
    "min": "min({x})",
    "max": "max({x})",
    "mean": nan_to_null_sql("avg({x})"),
    "sum": nan_to_null_sql("IF({rows} > 0, coalesce(sum({x}), 0D), NULL)"),
    "var": nan_to_null_sql(_VARIANCE_TEMPLATE),
    "std": nan_to_null_sql(f"sqrt({_VARIANCE_TEMPLATE})"),
    "size": "IF({rows} > 0, {rows}, NULL)",
    "nunique": "IF({rows} > 0, count(DISTINCT {raw}), NULL)",
}

# Every statistic of a 0/1 column can be derived from the number of ones, so they share one count.
_INDICATOR_TEMPLATES = {
    "max": "IF({ones} > 0, 1D, 0D)",
    "mean": "{ones} / count(1)",
    "sum": "CAST({ones} AS DOUBLE)",
    "var": "try_divide({ones} / count(1) * (count(1) - {ones}), count(1) - 1)",
}


def feature_name(*parts: str) -> str:
    """Join the non-empty parts of a feature's name, such as prefix, column and statistic."""
    return "_".join(filter(None, parts))


def _null_unless(value: str, where: str | None) -> str:
    return f"IF({where}, {value}, NULL)" if where else value


def _present(column: str) -> str:
    """Return SQL that maps NaN to null in a column of any type. The type check runs at plan time."""
    quoted = quote(column)
    return f"IF(typeof({quoted}) IN ('float', 'double') AND string({quoted}) = 'NaN', NULL, {quoted})"


def _get_template(templates: Mapping[str, str], statistic: str) -> str:
    if statistic not in templates:
        raise ValueError(
            f"unknown statistic {statistic!r}; choose from {', '.join(templates)}"
        )
    return templates[statistic]


def build_aggregates(
    spec: AggregationSpec, prefix: str = "", where: str | None = None
) -> dict[str, str]:
    """Build ``PREFIX_COLUMN_STATISTIC`` aggregates from a ``{column: [statistic, ...]}`` spec.

    Supported statistics are ``min``, ``max``, ``mean``, ``sum``, sample ``var`` and ``std``,
    ``size`` (row count) and ``nunique``. Missing values are ignored, and the sum is 0 if all values
    are missing. ``where`` is a SQL predicate that selects a segment; a parent with no rows in the
    segment gets nulls, even for sums and sizes.
    """
    return {
        feature_name(prefix, column, statistic): _get_template(
            _MEASURE_TEMPLATES, statistic
        ).format(
            x=_null_unless(to_double_sql(column), where),
            raw=_null_unless(_present(column), where),
            rows=f"count({_null_unless('1', where)})",
        )
        for column, statistics in spec.items()
        for statistic in statistics
    }


def build_segment_aggregates(
    spec: AggregationSpec, segments: Mapping[str, str | None]
) -> dict[str, str]:
    """Build the spec's aggregates for each ``{prefix: SQL predicate}``; segments may overlap."""
    per_segment = (
        build_aggregates(spec, prefix, where) for prefix, where in segments.items()
    )
    return {
        name: expr for aggregates in per_segment for name, expr in aggregates.items()
    }


def build_count_aggregate(prefix: str, where: str | None = None) -> dict[str, str]:
    """Build ``PREFIX_count``: the parent's row count in the segment, or null if it has no rows."""
    count_sql = f"count({_null_unless('1', where)})"
    return {
        feature_name(prefix, "count"): _MEASURE_TEMPLATES["size"].format(rows=count_sql)
    }


def build_indicator_aggregates(
    vocabulary: Vocabulary, prefix: str = "", statistics: Sequence[str] = ("mean",)
) -> dict[str, str]:
    """Build ``PREFIX_INDICATOR_STATISTIC`` for each category; the mean is its share of the rows."""
    return {
        feature_name(prefix, indicator.name, statistic): _get_template(
            _INDICATOR_TEMPLATES, statistic
        ).format(ones=f"count({_null_unless('1', indicator.condition)})")
        for indicator in vocabulary.indicators
        for statistic in statistics
    }


def rollup(
    df: DataFrame, key: str | Sequence[str], *aggregates: Aggregates
) -> DataFrame:
    """Aggregate to one row per non-null ``key``. Aggregates can be SQL strings or Columns."""
    keys = [key] if isinstance(key, str) else key
    agg_exprs = [
        (
            F.expr(f"{aggregate} AS {quote(name)}")
            if isinstance(aggregate, str)
            else aggregate.alias(name)
        )
        for mapping in aggregates
        for name, aggregate in mapping.items()
    ]
    return drop_incomplete(df, keys).groupBy(*map(quote, keys)).agg(*agg_exprs)


def with_rollup(
    parent_df: DataFrame, child_df: DataFrame, key: str, *aggregates: Aggregates
) -> DataFrame:
    """Join child aggregates onto each parent row, so the result can be rolled up another level.

    Aggregating before the join keeps each parent's weight independent of its number of children.
    """
    return lookup_join(parent_df, rollup(child_df, key, *aggregates), [key])


def category_shares(
    df: DataFrame,
    key: str,
    columns: Sequence[str] | None = None,
    *,
    weight: str = "1",
    spread_like: DataFrame | None = None,
) -> DataFrame:
    """Return shares in long format: one row per observed key, ``column_name`` and ``category``.

    Needs no vocabulary and supports any cardinality. Nulls are counted as the category ``nan``.
    ``columns`` defaults to all string columns, ``weight`` is a SQL expression for the row weight,
    and ``spread_like`` is passed to ``lookup_join``.
    """
    columns = text_columns(df, exclude=[key]) if columns is None else columns
    weighted = df.filter(f"{quote(key)} IS NOT NULL").withColumn(
        "_weight", F.expr(weight)
    )
    totals = rollup(weighted, key, {"_total": "sum(_weight)"})
    with_totals = lookup_join(weighted, totals, [key], "inner", spread_like=spread_like)
    category_exprs = (f"coalesce({quote(column)}, 'nan')" for column in columns)
    return (
        melt(with_totals, category_exprs, [key, "_weight", "_total"])
        .groupBy(quote(key), "column_index", col("value").alias("category"))
        .agg(F.expr("sum(_weight) / max(_total) AS share"))
        .select(
            quote(key), melted_name(columns).alias("column_name"), "category", "share"
        )
    )
