"""Row numbering, lead values, latest-row deduplication and previews without a single-task sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    lead,
    monotonically_increasing_id,
    row_number,
)

from riskloom.functions.sqltext import quote, quote_all
from riskloom.operators.slices import SLICE, SkewSlices
from riskloom.runtime import shuffle_partitions

ROWS_BEFORE = "_rows_before"
GROUP_ROWS = "_group_rows"


def slice_offsets(df: DataFrame, slices: SkewSlices, weight: str = "1") -> DataFrame:
    """Compute the row offset (``ROWS_BEFORE``) and group size (``GROUP_ROWS``) per hot-group slice.

    ``weight`` is a SQL expression for the number of rows that each input row represents.
    """
    slice_sizes = slices.summarize(df, expr(f"sum({weight}) AS _rows"))
    cumulative_window = slices.summary_window()
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = {
        ROWS_BEFORE: F.sum("_rows").over(cumulative_window) - col("_rows"),
        GROUP_ROWS: F.sum("_rows").over(group_window),
    }
    return slice_sizes.withColumns(offsets).drop("_rows")


def add_sequence(
    df: DataFrame,
    output_column: str,
    order_by: Sequence[str],
    *,
    partition_by: Sequence[str] = (),
    start: int = 1,
    same_rows_as: DataFrame | None = None,
    spread_like: DataFrame | None = None,
) -> DataFrame:
    """Add consecutive row numbers within each partition, sorted ascending with nulls first.

    Rows tied on ``order_by`` are numbered consecutively by a single task, so add a unique
    tiebreaker column if many rows can tie. Planning scans the partition and sort columns two extra
    times. If ``df`` is expensive to compute, pass a cheaper DataFrame with identical rows in those
    columns (``same_rows_as``), or at least a similar distribution (``spread_like``).
    """
    count_source = df if same_rows_as is None else same_rows_as
    slices = SkewSlices.fit(
        count_source if spread_like is None else spread_like, partition_by, order_by
    )
    numbered = slices.assign(df).withColumn(
        output_column, row_number().over(slices.window())
    )
    sequence_number = expr(
        f"coalesce({ROWS_BEFORE}, 0L) + {quote(output_column)} + {start - 1}"
    )
    return (
        slices.attach(numbered, slice_offsets(count_source, slices))
        .withColumn(output_column, sequence_number)
        .drop(SLICE, ROWS_BEFORE, GROUP_ROWS)
    )


def add_unique_id(df: DataFrame, output_column: str) -> DataFrame:
    """Prepend a unique non-negative ID column without a shuffle. IDs have gaps and vary by run."""
    return df.select(monotonically_increasing_id().alias(output_column), "*")


def add_next_value(
    df: DataFrame,
    output_column: str,
    column: str,
    partition_by: Sequence[str],
    *,
    same_values_as: DataFrame | None = None,
) -> DataFrame:
    """Add the lead value of the non-null ``column`` within each partition; null for the last row.

    ``same_values_as`` can be a cheaper DataFrame with the same distinct partition keys and values.
    """
    source = df if same_values_as is None else same_values_as
    slices = SkewSlices.fit(source, partition_by, [column])
    next_slice_starts = slices.summarize(
        source, F.min(quote(column)).alias("_next")
    ).withColumn("_next", lead("_next").over(slices.summary_window()))
    with_lead = slices.assign(df).withColumn(
        output_column, lead(quote(column)).over(slices.window())
    )
    return (
        slices.attach(with_lead, next_slice_starts)
        .withColumn(output_column, coalesce(quote(output_column), "_next"))
        .drop(SLICE, "_next")
    )


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values.

    The remaining columns break ties. Null sorts lowest and NaN highest. Because this is an
    aggregation, it reduces hot keys before the shuffle and also works on streaming DataFrames.
    """
    leading_columns = {*keys, *order_by}
    sort_columns = [
        *order_by,
        *(name for name in df.columns if name not in leading_columns),
    ]
    latest = df.groupBy(*map(quote, keys)).agg(
        expr(f"max(struct({quote_all(sort_columns)})) AS _best")
    )
    return latest.selectExpr(
        *(quote(c) if c in keys else f"_best.{quote(c)}" for c in df.columns)
    )


def head(df: DataFrame, num_rows: int, order_by: Sequence[str]) -> DataFrame:
    """Return the first ``num_rows`` rows, sorted ascending with nulls last.

    Each task emits only its local top N rows. Capping the number of partitions keeps the final
    merge from growing with the table.
    """
    spark = df.sparkSession
    num_partitions = max(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return (
        df.coalesce(num_partitions)
        .orderBy(*(asc_nulls_last(quote(c)) for c in order_by))
        .limit(num_rows)
    )
