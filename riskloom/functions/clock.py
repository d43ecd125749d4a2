"""Time expressions. Timestamps are timezone-naive UTC, regardless of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, greatest, least, lit

from riskloom.functions.sqltext import literal, naive_utc, quote


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return expr(literal(timestamp))


def convert_to_utc(df: DataFrame, *columns: str) -> DataFrame:
    """Convert any timezone-aware timestamps among ``columns`` to ``timestamp_ntz`` in UTC.

    A cast, which Spark also applies when comparing the two types, would use the session time zone.
    """
    epoch = literal(datetime(1970, 1, 1))
    converted = {
        name: expr(f"{epoch} + unix_micros({quote(name)}) * INTERVAL '0.000001' SECOND")
        for name, dtype in df.dtypes
        if name in columns and dtype == "timestamp"
    }
    return df.withColumns(converted) if converted else df


def interval_literal(duration: timedelta) -> Column:
    """Return a day-time interval literal."""
    return expr(literal(duration))


def shift_clamped(timestamp: datetime, delta: timedelta) -> datetime:
    """Return ``timestamp + delta``, clamped to the datetime limits, which often mean "never"."""
    timestamp = naive_utc(timestamp)
    return timestamp + min(
        max(delta, datetime.min - timestamp), datetime.max - timestamp
    )


@dataclass(frozen=True)
class EventClock:
    """Generates distinct synthetic event times from row numbers, for rows without a timestamp.

    Row ``n`` gets ``load_time + offset_months + n * step``. The offset and step may be negative.
    """

    step: timedelta
    offset_months: int = 0

    def event_time(self, load_time: datetime, row_number: Column) -> Column:
        """Return the event time for ``row_number``."""
        offset = expr(f"INTERVAL {self.offset_months} MONTHS")
        return (
            timestamp_literal(load_time)
            + offset
            + interval_literal(self.step) * row_number
        )

    def greatest_age(self, load_time: datetime, row_count: Column) -> Column:
        """Return the oldest row's age at the later of the load time and the latest event time."""
        endpoints = [
            self.event_time(load_time, row_number) for row_number in (lit(1), row_count)
        ]
        return greatest(timestamp_literal(load_time), *endpoints) - least(*endpoints)
