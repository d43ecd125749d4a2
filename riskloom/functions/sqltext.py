"""Helpers for building safely escaped Spark SQL fragments.

Operators that touch hundreds of columns build their expressions as SQL strings. Each ``Column``
method call is a round trip to the JVM, which adds up to seconds on a 700-column table.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

_PLAIN_TEXT = re.compile(r'[\w .,:/()\[\]{}"<>+-]*', re.ASCII)


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> str:
    """Return column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quote, names))


def naive_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def literal(value: object) -> str:
    """Format a Python value as a SQL literal. Datetimes become ``TIMESTAMP_NTZ`` in UTC."""
    if value is None:
        return "NULL"
    if isinstance(value, (bool, int)):
        return str(value)
    if isinstance(value, float):
        return f"{value}D" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"
    if isinstance(value, str):
        # Hex encoding stops the SQL parser from interpreting quotes, backslashes and ${variables}.
        is_plain = _PLAIN_TEXT.fullmatch(value)
        return (
            f"'{value}'" if is_plain else f"CAST(X'{value.encode().hex()}' AS STRING)"
        )
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{naive_utc(value).isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, timedelta):
        return f"INTERVAL {value // timedelta(microseconds=1)} MICROSECONDS"
    raise TypeError(f"no SQL literal for a {type(value).__name__}")


def literal_array(values: Iterable[object]) -> str:
    """Format Python values as a SQL array literal."""
    return f"array({', '.join(map(literal, values))})"


def nan_to_null_sql(expression: str) -> str:
    """Return SQL that replaces NaN with null, the library's only missing-value marker."""
    return f"nanvl({expression}, NULL)"


def to_double_sql(name: str) -> str:
    """Return SQL that casts a numeric column to double and replaces NaN with null."""
    return nan_to_null_sql(f"CAST({quote(name)} AS DOUBLE)")
