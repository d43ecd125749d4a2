"""Union DataFrames by column name. Duplicate rows are always preserved."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables that have the same columns; raise if the column names differ."""
    return reduce(lambda left, right: left.unionByName(right), tables)


def append_by_name(tables: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Union named tables by column name, prepending ``source_column`` with each table's name.

    Columns missing from a table are filled with nulls.
    """
    tagged = (
        df.select(lit(name).alias(source_column), "*") for name, df in tables.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )
