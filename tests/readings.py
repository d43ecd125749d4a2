"""A single-field feature view and test data builders that take timestamps as day offsets."""

from datetime import datetime, timedelta

from riskloom.sources.tables import create_local_df
from riskloom.store.views import FeatureView

VIEW = FeatureView("readings", ("key",), {"value": "Float64"}, timedelta(days=7))


def day(offset):
    return None if offset is None else datetime(2021, 3, 20) + timedelta(days=offset)


def make_readings(spark, rows):
    """Build a feature DataFrame from ``(key, event day, created day, value)`` tuples."""
    schema = (
        "key long, event_timestamp timestamp_ntz, created timestamp_ntz, value double"
    )
    return create_local_df(
        spark,
        [
            (k, day(event_day), day(created_day), v)
            for k, event_day, created_day, v in rows
        ],
        schema,
    )


def lookups(spark, rows, first_id=0):
    """Build a lookup DataFrame from ``(key, event day)`` tuples, adding a sequential ``id``."""
    rows_with_ids = [
        (row_id, key, day(event_day))
        for row_id, (key, event_day) in enumerate(rows, first_id)
    ]
    return create_local_df(
        spark, rows_with_ids, "id long, key long, event_timestamp timestamp_ntz"
    )
