"""Column profiling and key audits. Each scans its table once and returns a small summary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from riskloom.functions.sqltext import (
    literal_array,
    to_double_sql,
    quote,
    nan_to_null_sql,
)
from riskloom.operators.columns import (
    floating_columns,
    melt,
    melted_name,
    numeric_columns,
    attach_column_names,
    text_columns,
)
from riskloom.sources.tables import create_local_df

# 2^14 HyperLogLog registers give a standard error of 0.8%, and small counts are exact.
_SKETCH_BITS = 14


def _nan_to_null_exprs(df: DataFrame) -> list[str]:
    float_names = set(floating_columns(df))
    return [
        nan_to_null_sql(quote(name)) if name in float_names else quote(name)
        for name in df.columns
    ]


def profile(df: DataFrame) -> DataFrame:
    """Return each column's position, type and non-null, non-NaN count, plus the table's shape."""
    count_exprs = ", ".join(f"count({expr})" for expr in _nan_to_null_exprs(df))
    types_expr = literal_array(dtype for _, dtype in df.dtypes)
    return (
        df.selectExpr("count(1) AS row_count", f"array({count_exprs}) AS counts")
        .selectExpr("row_count", "posexplode(counts) AS (column_index, non_null)")
        .select(
            melted_name(df.columns).alias("column_name"),
            F.expr("column_index + 1 AS position"),
            F.expr(f"{types_expr}[column_index] AS data_type"),
            "row_count",
            lit(len(df.columns)).alias("column_count"),
            "non_null",
        )
    )


def control_totals(df: DataFrame) -> DataFrame:
    """Compute per-column control totals to detect values lost or altered during a load.

    Returns the data type, row count and non-missing count (``filled``) for every column, plus
    ``min_value``, ``max_value`` and the sum of finite absolute values for numeric columns, and the
    total length (``characters``) for string columns.
    """
    numeric_names = set(numeric_columns(df))
    string_names = set(text_columns(df))

    def build_metrics_struct(name: str, expr: str) -> str:
        number_expr = (
            to_double_sql(name) if name in numeric_names else "CAST(NULL AS DOUBLE)"
        )
        length_expr = f"length({expr})" if name in string_names else "CAST(NULL AS INT)"
        return f"struct({expr} IS NOT NULL AS filled, {number_expr} AS number, {length_expr} AS length)"

    totals_df = (
        melt(df, map(build_metrics_struct, df.columns, _nan_to_null_exprs(df)))
        .select("column_index", "value.*")
        .groupBy("column_index")
        .agg(
            F.expr("count(1) AS row_count"),
            F.expr("count_if(filled) AS filled"),
            F.expr("min(number) AS min_value"),
            F.expr("max(number) AS max_value"),
            F.expr("sum(nullif(abs(number), double('inf'))) AS magnitude_sum"),
            F.expr("sum(length) AS characters"),
        )
    )
    data_type_expr = (
        f"{literal_array(dtype for _, dtype in df.dtypes)}[column_index] AS data_type"
    )
    named_totals_df = attach_column_names(totals_df, df.columns, "column_name").fillna(
        0, ["row_count", "filled"]
    )
    return named_totals_df.selectExpr(
        "column_name", data_type_expr, *totals_df.columns[1:]
    )


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's exact non-missing count and approximate distinct count."""
    summary_exprs = ", ".join(
        f"struct(count({expr}) AS non_null, hll_sketch_estimate(hll_sketch_agg("
        f"IF({expr} IS NULL, NULL, xxhash64({expr})), {_SKETCH_BITS})) AS distinct_estimate)"
        for expr in _nan_to_null_exprs(df)
    )
    return (
        df.selectExpr(f"array({summary_exprs}) AS summaries")
        .selectExpr("posexplode(summaries) AS (column_index, summary)")
        .select(melted_name(df.columns).alias("column_name"), "summary.*")
    )


def numeric_summary(melted_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``present``, ``missing``, ``mean``, ``low`` and ``high`` per melted ``feature``."""
    summary_df = (
        melted_df.withColumn("value", F.expr(to_double_sql("value")))
        .groupBy("column_index")
        .agg(
            F.expr("count(value) AS present"),
            F.expr("count(1) - count(value) AS missing"),
            F.expr(f"{nan_to_null_sql('avg(value)')} AS mean"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
        )
    )
    return attach_column_names(summary_df, columns, "feature").fillna(
        0, ["present", "missing"]
    )


def compare_profiles(
    train_df: DataFrame, test_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare per-feature missing rates and means; count test values outside the training range."""
    summary_df = numeric_summary(melt(train_df, map(to_double_sql, columns)), columns)
    # The summary has one row per column and is used twice, so collect it to avoid a second scan.
    train_stats_df = create_local_df(
        train_df.sparkSession, summary_df.collect(), summary_df.schema
    )
    test_stats_df = (
        melt(test_df, map(to_double_sql, columns))
        .join(broadcast(train_stats_df), "column_index")
        .groupBy("column_index")
        .agg(
            F.expr("count_if(value IS NULL) / count(1) AS test_missing_share"),
            F.expr(f"{nan_to_null_sql('avg(value)')} AS test_mean"),
            F.expr("count_if(value < low) AS test_below"),
            F.expr("count_if(value > high) AS test_above"),
        )
    )
    return train_stats_df.join(
        broadcast(test_stats_df), "column_index", "left"
    ).selectExpr(
        "feature",
        "try_divide(missing, present + missing) AS train_missing_share",
        "test_missing_share",
        "mean AS train_mean",
        "test_mean",
        "coalesce(test_below, 0) AS test_below",
        "coalesce(test_above, 0) AS test_above",
    )


def audit_foreign_key(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame
) -> DataFrame:
    """Return a one-row audit of duplicate rows, null and orphan keys, and the most frequent key."""
    row_counts_df = child_df.groupBy(*map(quote, child_df.columns)).agg(
        F.expr("count(1) AS _copies")
    )
    key_counts_df = row_counts_df.groupBy(col(quote(foreign_key)).alias("link")).agg(
        F.expr("sum(_copies) AS rows"), F.expr("count(1) AS distinct_rows")
    )
    parent_keys_df = parent_df.selectExpr(
        f"{quote(foreign_key)} AS link", "true AS has_parent"
    ).distinct()
    top_key_expr = "min(IF(link IS NULL, NULL, struct(-rows AS rank, link)))"
    return key_counts_df.join(parent_keys_df, "link", "left").selectExpr(
        "coalesce(sum(rows), 0) AS row_count",
        "coalesce(sum(rows - distinct_rows), 0) AS repeated_rows",
        "coalesce(sum(IF(link IS NULL, rows, 0)), 0) AS null_links",
        "coalesce(sum(IF(link IS NOT NULL AND has_parent IS NULL, rows, 0)), 0) AS orphan_rows",
        "count(link) AS distinct_links",
        f"{top_key_expr}.link AS top_link",
        f"coalesce(-{top_key_expr}.rank, 0) AS top_link_rows",
    )
