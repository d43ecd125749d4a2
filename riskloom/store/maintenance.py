"""Incremental updates to feature tables. Every step is safe to interrupt and retry."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from riskloom.functions.sqltext import quote, quote_all
from riskloom.operators.clean import filter_period
from riskloom.operators.sequence import get_latest_rows
from riskloom.sources.commits import CommitLog, KeyedTable
from riskloom.sources.dated_tables import add_distinct_rows
from riskloom.store.views import CREATED_TIME, EVENT_TIME, FeatureView

EVENT_DATE = "event_date"
_RUN_LABEL_FORMAT = "until-%Y%m%dT%H%M%S-%f"


class VersionTable:
    """Table keyed by entity and event time, updated by merging later loads and corrections.

    The ``change`` column gives each row's status relative to the initial load: ``kept``,
    ``updated`` or ``inserted``. Stored values do not depend on the order of subsequent batches.
    """

    def __init__(self, spark: SparkSession, path: str, view: FeatureView):
        self.view = view
        self.table = KeyedTable(spark, f"{path}/versions", [*view.keys, EVENT_TIME])
        self.set_aside = CommitLog(spark, f"{path}/set_aside")

    def merge(self, batch_df: DataFrame, label: str) -> None:
        """Keep the last loaded row per version; quarantine rows with a null key or event time."""
        has_null_key = " OR ".join(f"{quote(name)} IS NULL" for name in self.table.keys)
        self.set_aside.append(batch_df.filter(has_null_key), label)
        change_type = "inserted" if self.table.labels() else "kept"
        updates_df = self.view.servable(batch_df).withColumn("change", lit(change_type))
        self.table.merge(updates_df, label, self._resolve)

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self.table.read()

    def _resolve(self, df: DataFrame) -> DataFrame:
        keys = [quote(name) for name in self.table.keys]
        # Incoming rows are marked "inserted", so mixed values mean the initial load had the version.
        change_expr = "IF(min(change) = max(change), min(change), 'updated') AS change"
        latest_expr = (
            f"max(struct({quote_all([CREATED_TIME, *self.view.fields])})) AS newest"
        )
        resolved_df = df.groupBy(*keys).agg(expr(latest_expr), expr(change_expr))
        return resolved_df.select(*keys, "newest.*", "change")


class ServingTable:
    """Latest row per entity, materialized incrementally. Each run reads only its own time range."""

    def __init__(self, spark: SparkSession, path: str, view: FeatureView):
        self.view = view
        self.table = KeyedTable(spark, path, view.keys)

    def run_ends(self) -> list[datetime]:
        """Return the end time of each completed run, recorded in the same commit as its rows."""
        return [
            datetime.strptime(label, _RUN_LABEL_FORMAT) for label in self.table.labels()
        ]

    def advance(self, source: DataFrame, end_time: datetime) -> None:
        """Upsert rows with event times after the last run's end, up to ``end_time`` inclusive."""
        run_end_times = self.run_ends()
        if run_end_times and end_time <= run_end_times[-1]:
            return
        start_time = (
            run_end_times[-1] + timedelta.resolution if run_end_times else datetime.min
        )
        incremental_df = filter_period(
            source, EVENT_TIME, start_time, end_time, self.view.date_column
        )
        # All rows in this run are newer than the stored rows, so there is no need to read those.
        latest_df = get_latest_rows(
            self.view.servable(incremental_df), self.view.keys, self.view.ranking
        )
        updates_df = latest_df.withColumn("run", lit(len(run_end_times) + 1))
        self.table.upsert(updates_df, end_time.strftime(_RUN_LABEL_FORMAT))

    def read(self) -> DataFrame:
        """Return the current rows, each with the number of the ``run`` that wrote it."""
        return self.table.read()


def with_event_date(view: FeatureView, source: DataFrame) -> DataFrame:
    """Return the servable rows with an event date column derived from the event time."""
    return view.servable(source).withColumn(EVENT_DATE, col(EVENT_TIME).cast("date"))


def load_by_event_date(view: FeatureView, batch_df: DataFrame, path: str) -> list[date]:
    """Load a batch into a table partitioned by event date and return the rewritten dates.

    Exact duplicates are dropped and other partitions are left untouched. To retrieve from the
    table, set ``date_column=EVENT_DATE`` on the view.
    """
    return add_distinct_rows(with_event_date(view, batch_df), path, EVENT_DATE)
