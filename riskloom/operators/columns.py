"""Select, validate, rename and reshape the columns of wide tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType

from riskloom.functions.names import normalize_name, deduplicate_names
from riskloom.functions.sqltext import literal_array, quote, quote_all

WIDE_TABLE_THRESHOLD = 32


def _columns_of_type(
    df: DataFrame, types: tuple[type[DataType], ...], exclude: Iterable[str]
) -> list[str]:
    excluded = set(exclude)
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, types) and f.name not in excluded
    ]


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return _columns_of_type(df, (NumericType,), exclude)


def floating_columns(df: DataFrame) -> list[str]:
    """Return the names of the floating-point columns (which can hold NaN), in schema order."""
    return _columns_of_type(df, (FloatType, DoubleType), ())


def text_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return _columns_of_type(df, (StringType,), exclude)


def matching_columns(
    names: Iterable[str], include: str, exclude: Sequence[str] = ()
) -> list[str]:
    """Return the names that contain ``include`` and none of the substrings in ``exclude``."""
    return [
        n
        for n in names
        if include in n and not any(substring in n for substring in exclude)
    ]


def require_columns(df: DataFrame, names: Iterable[str], table_name: str) -> None:
    """Raise ``ValueError`` listing any columns in ``names`` that are missing from ``df``."""
    existing = set(df.columns)
    missing = [name for name in names if name not in existing]
    if missing:
        raise ValueError(f"{table_name} lacks the columns: {', '.join(missing)}")


def with_expressions(
    df: DataFrame, expressions: Mapping[str, str], drop: Iterable[str] = ()
) -> DataFrame:
    """Replace, append and drop columns in one projection; ``expressions`` maps names to SQL."""
    dropped = set(drop)
    passthrough_exprs = {
        name: quote(name) for name in df.columns if name not in dropped
    }
    computed_exprs = {
        name: f"{expr} AS {quote(name)}" for name, expr in expressions.items()
    }
    return df.selectExpr(*{**passthrough_exprs, **computed_exprs}.values())


def normalize_columns(df: DataFrame) -> DataFrame:
    """Normalize column names for storage, numbering any that would collide."""
    names = deduplicate_names([normalize_name(name) for name in df.columns])
    return df if names == df.columns else df.toDF(*names)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named columns to the given SQL types."""
    return with_expressions(
        df, {n: f"CAST({quote(n)} AS {dtype})" for n, dtype in types.items()}
    )


def pack_struct(
    df: DataFrame, keep_columns: Sequence[str], struct_name: str
) -> DataFrame:
    """Pack all but ``keep_columns`` into a struct, if that exceeds ``WIDE_TABLE_THRESHOLD`` columns.

    Joins, windows and projections copy a row column by column, but copy a struct as a single block
    of bytes. ``unpack_structs`` reverses this.
    """
    payload_columns = [column for column in df.columns if column not in keep_columns]
    if len(payload_columns) <= WIDE_TABLE_THRESHOLD:
        return df
    return df.selectExpr(
        *map(quote, keep_columns),
        f"struct({quote_all(payload_columns)}) AS {quote(struct_name)}",
    )


def unpack_structs(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Flatten the struct columns in ``names``, ignoring any that do not exist."""
    if not set(names) & set(df.columns):
        return df
    return df.selectExpr(*(quote(c) + (".*" if c in names else "") for c in df.columns))


def melt(
    df: DataFrame, value_exprs: Iterable[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and SQL expression, with ``column_index`` and ``value``.

    A statistic over hundreds of columns then becomes one small grouped aggregation, with partial
    aggregation before the shuffle. The wide format would need thousands of generated aggregates.
    """
    array_df = df.selectExpr(
        *map(quote, id_columns), f"array({', '.join(value_exprs)}) AS _values"
    )
    return melt_array(array_df, "_values", id_columns)


def melt_array(df: DataFrame, column: str, id_columns: Sequence[str] = ()) -> DataFrame:
    """Like ``melt``, for values that are already in a non-empty array column."""
    # The outer variant stops Spark from evaluating the array a second time for an emptiness check.
    explode_expr = f"posexplode_outer({quote(column)}) AS (column_index, value)"
    return df.selectExpr(*map(quote, id_columns), explode_expr)


def melted_name(names: Sequence[str]) -> Column:
    """Map the ``column_index`` of a melted row to its column name."""
    return F.expr(f"{literal_array(names)}[column_index]")


def attach_column_names(
    summary_df: DataFrame, names: Sequence[str], alias: str
) -> DataFrame:
    """Join column names to a summary on ``column_index``; unmatched columns get a row of nulls."""
    names_df = summary_df.sparkSession.range(1, numPartitions=1).selectExpr(
        f"posexplode({literal_array(names)}) AS (column_index, {quote(alias)})"
    )
    # The summary is safe to broadcast, as it has at most one row per column.
    return names_df.join(broadcast(summary_df), "column_index", "left")


def stack_column_groups(
    df: DataFrame,
    id_columns: Sequence[str],
    group_column: str,
    groups: Mapping[str, Mapping[str, str | None]],
) -> DataFrame:
    """Unpivot parallel groups of columns into one row per group.

    ``groups`` maps each value of ``group_column`` to ``{output column: input column or None}``.
    """
    output_columns = list(next(iter(groups.values())))

    def build_struct_expr(mapping: Mapping[str, str | None]) -> str:
        fields = (
            f"{quote(mapping[c]) if mapping[c] else 'NULL'} AS {quote(c)}"
            for c in output_columns
        )
        return f"struct({', '.join(fields)})"

    melted_df = melt(df, map(build_struct_expr, groups.values()), id_columns)
    return melted_df.select(
        *map(quote, id_columns),
        melted_name(list(groups)).alias(group_column),
        "value.*",
    )
