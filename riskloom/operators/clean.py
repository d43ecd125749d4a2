"""Row filters and missing-value handling."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskloom.functions.clock import convert_to_utc
from riskloom.functions.sqltext import literal, naive_utc, quote, nan_to_null_sql
from riskloom.operators.columns import floating_columns, with_expressions
from riskloom.operators.joins import lookup_join


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return with_expressions(
        df, {name: nan_to_null_sql(quote(name)) for name in floating_columns(df)}
    )


def sentinel_to_null(
    df: DataFrame, columns: Iterable[str], sentinel: float
) -> DataFrame:
    """Replace a sentinel value with null in ``columns``, preserving their types."""
    return with_expressions(
        df, {c: f"nullif({quote(c)}, {literal(sentinel)})" for c in columns}
    )


def exclude_value(df: DataFrame, column: str, value: object) -> DataFrame:
    """Drop the rows where ``column`` equals ``value``. Unlike SQL's ``!=``, this is null-safe."""
    return df.filter(f"NOT ({quote(column)} <=> {literal(value)})")


def filter_segment(df: DataFrame, column: str, values: Iterable[object]) -> DataFrame:
    """Keep the rows where ``column`` is in a short list of ``values``, with predicate pushdown."""
    return df.filter(col(quote(column)).isin(list(values)))


def filter_period(
    df: DataFrame,
    time_column: str,
    start: datetime,
    end: datetime,
    date_column: str | None = None,
) -> DataFrame:
    """Keep the rows where ``time_column`` is between ``start`` and ``end``, inclusive.

    If the table is partitioned by ``date_column``, the date of ``time_column``, partitions outside
    the range are pruned.
    """
    start, end = naive_utc(start), naive_utc(end)
    filtered_df = convert_to_utc(df, time_column).filter(
        f"{quote(time_column)} BETWEEN {literal(start)} AND {literal(end)}"
    )
    if date_column is None:
        return filtered_df
    return filtered_df.filter(col(quote(date_column)).between(start.date(), end.date()))


def filter_keys(
    df: DataFrame, key: str, allowed_keys: DataFrame | Iterable[object]
) -> DataFrame:
    """Keep rows whose ``key`` is in ``allowed_keys``: a DataFrame of any size or a few literals."""
    if isinstance(allowed_keys, DataFrame):
        return lookup_join(df, allowed_keys.select(key).distinct(), [key], "left_semi")
    return filter_segment(df, key, allowed_keys)


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop the rows with a null or NaN in any of ``columns`` (all columns by default).

    Each column gets its own predicate, so that the filter is pushed down to the scan.
    """
    names = df.columns if columns is None else columns
    float_names = set(floating_columns(df))
    nan_checks = [f"isnan({quote(name)})" for name in names if name in float_names]
    conditions = [f"{quote(name)} IS NOT NULL" for name in names] + [
        f"NOT {check}" for check in nan_checks
    ]
    return df.filter(_all_of(conditions)) if conditions else df


def _all_of(conditions: Sequence[str]) -> str:
    """Build a balanced AND tree; a chain of a thousand ANDs would overflow the optimizer's stack."""
    if len(conditions) == 1:
        return conditions[0]
    mid = len(conditions) // 2
    return f"({_all_of(conditions[:mid])} AND {_all_of(conditions[mid:])})"


def require_unique(df: DataFrame, key: str, table_name: str) -> None:
    """Raise ``ValueError``, with a few examples, if ``key`` has null or duplicate values."""
    invalid_keys_df = (
        df.groupBy(key).count().filter(f"count > 1 OR {quote(key)} IS NULL")
    )
    examples = [row[key] for row in invalid_keys_df.take(5)]
    if examples:
        raise ValueError(
            f"{table_name} has null or repeated values of {key}, such as {examples}"
        )
