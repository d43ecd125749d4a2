"""Row-level arithmetic that never raises. Results are doubles; undefined results are null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, greatest, lit, nanvl, try_divide, when

from riskloom.functions.sqltext import quote

ColumnOrName = Column | str


def _to_double(value: ColumnOrName) -> Column:
    if isinstance(value, str):
        return expr(f"CAST({quote(value)} AS DOUBLE)")
    return value.cast("double")


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null."""
    return nanvl(value, lit(None))


def ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, *, zero_is_null: bool = False
) -> Column:
    """Return ``numerator / denominator``.

    Division by zero returns infinity with the sign of the numerator, and 0/0 returns null.
    Infinity is kept because it is informative: a payment against a zero instalment differs from
    no payment. If ``zero_is_null`` is set, division by zero always returns null.
    """
    numerator = _to_double(numerator)
    denominator = _to_double(denominator)
    quotient = try_divide(numerator, denominator)
    if zero_is_null:
        return nan_to_null(quotient)
    return nan_to_null(
        when(denominator == 0, numerator * float("inf")).otherwise(quotient)
    )


def smoothed_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / (1 + denominator)``, for denominators that are often zero."""
    return ratio(numerator, _to_double(denominator) + 1)


def difference(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return ``left - right``, or null if either is null or NaN."""
    return nan_to_null(_to_double(left) - _to_double(right))


def positive_part(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return ``max(left - right, 0)``, or 0 if either is null or NaN."""
    return greatest(difference(left, right), lit(0.0))
