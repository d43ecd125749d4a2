"""Stream-stream join of lookups and features with bounded state and exactly-once output.

A feature row is on time if it was loaded at most ``wait`` after its event time. Late and
future-dated rows are quarantined. The *watermark* (persisted as ``progress``) is the latest arrival
time reached by the on-time rows of a quorum of entities, so a single faulty clock cannot advance
it. A lookup's result is emitted once the watermark passes its timestamp plus ``wait``, at which
point every row it could match has arrived.

Lookups may lag the features by ``max_lag``. A lookup older than this *horizon* can no longer be
resolved exactly and is marked ``too_late``. Conversely, the features may stall for ``max_stall``.
Once the lookup stream has advanced that far past a pending lookup, it is emitted with the best
match so far and marked ``timed_out``. The same applies to a lookup dated that far in the future.

State between micro-batches holds only pending lookups, feature rows after the horizon, and one
older unexpired row per entity. It stays bounded even if either stream is idle.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from riskloom.functions.clock import shift_clamped
from riskloom.functions.sqltext import literal, quote
from riskloom.operators.sequence import get_latest_rows
from riskloom.runtime import run_concurrently
from riskloom.sources import files
from riskloom.sources.commits import CommitLog
from riskloom.store.retrieval import (
    MATCHED_ROW,
    retrieval_columns,
    expand_matched_row,
    point_in_time_join,
)
from riskloom.store.views import CREATED_TIME, EVENT_TIME, FeatureView
from riskloom.streaming.job import StreamJob, for_each_batch
from riskloom.streaming.retrieval import union_streams, select_side

# Arrival time of a feature row. Falls back to the event time if the created time is null.
ARRIVAL_TIME_SQL = f"coalesce({CREATED_TIME}, {EVENT_TIME})"


class BoundedWaitRetrieval:
    """Streaming join that writes ``answers``, ``late_features`` and ``carried`` state to ``folder``.

    ``quorum`` is the number of entities that must reach a timestamp to advance the watermark to it.
    """

    def __init__(
        self,
        spark: SparkSession,
        view: FeatureView,
        wait: timedelta,
        folder: str,
        *,
        max_lag: timedelta = timedelta(days=1),
        max_stall: timedelta = timedelta(days=30),
        quorum: int = 3,
    ):
        self.spark = spark
        self.view = view
        self.wait = wait
        self.folder = folder
        self.max_lag = max_lag
        self.max_stall = max_stall
        self.quorum = quorum
        self.answers = CommitLog(spark, f"{folder}/answers")
        self.late_features = CommitLog(spark, f"{folder}/late_features")
        self.carried = CommitLog(spark, f"{folder}/carried")

    def job(self, lookups: DataFrame, features: DataFrame) -> StreamJob:
        """Build the job. ``status`` is ``served``, ``no_features``, ``too_late`` or ``timed_out``."""
        combined_df = union_streams(lookups, self.view.servable(features))
        return for_each_batch(combined_df, self.folder, self._absorb, self.answers.read)

    def drain(self) -> DataFrame:
        """Flush pending lookups after the input streams have ended and return all results."""
        state = self.carried.read()
        label = f"drain-{len(self.carried.labels())}"
        self._answer(
            select_side(state, "lookup"),
            select_side(state, "feature"),
            "NULL",
            "true",
            label,
        )
        self._carry(state.filter("lookup IS NULL"), self._progress(), label)
        return self.answers.read()

    def _absorb(self, batch_df: DataFrame, label: str) -> None:
        committed_labels = self.carried.labels()
        if label in committed_labels:
            return
        started_at = self._started(label)
        wait_interval = literal(self.wait)
        max_event_time = literal(started_at + self.wait)
        is_on_time = f"{ARRIVAL_TIME_SQL} <= {EVENT_TIME} + {wait_interval} AND {EVENT_TIME} <= {max_event_time}"
        late_df = select_side(batch_df, "feature").filter(f"NOT ({is_on_time})")
        state = union_streams(
            select_side(batch_df, "lookup"),
            select_side(batch_df, "feature").filter(is_on_time),
        )
        if committed_labels:
            state = state.unionByName(self.carried.read())
        lookups = select_side(state, "lookup")
        features = select_side(state, "feature")

        prev_watermark = self._progress()
        watermark = max(prev_watermark, self._reached(features, ARRIVAL_TIME_SQL))
        horizon = self._horizon(prev_watermark)
        is_complete = (
            f"coalesce({EVENT_TIME} + {wait_interval} < {literal(watermark)}, true)"
        )
        should_emit = (
            f"({is_complete} OR NOT {self._worth_waiting(lookups, started_at)})"
        )
        writes = (
            lambda: self.late_features.append(late_df, label),
            lambda: self._answer(
                lookups.filter(should_emit), features, horizon, is_complete, label
            ),
        )
        run_concurrently(self.spark, writes)
        next_state = union_streams(
            lookups.filter(f"NOT {should_emit}"),
            self._still_needed(features, watermark),
        )
        self._carry(next_state, watermark, label)

    def _started(self, label: str) -> datetime:
        """Return the time of the batch's first attempt, saved so retries quarantine the same rows."""
        path = f"{self.folder}/started/{label}"
        if not (files.exists(self.spark, path) and files.read_bytes(self.spark, path)):
            files.write_json(self.spark, path, datetime.now(UTC).isoformat())
        return datetime.fromisoformat(files.read_json(self.spark, path))

    def _reached(self, df: DataFrame, time_expr: str) -> datetime:
        latest_df = df.groupBy(*map(quote, self.view.keys)).agg(
            expr(f"max({time_expr}) AS _at")
        )
        top_rows = latest_df.orderBy(desc("_at")).take(self.quorum)
        return top_rows[-1]["_at"] if len(top_rows) == self.quorum else datetime.min

    def _worth_waiting(self, lookups: DataFrame, started_at: datetime) -> str:
        valid_lookups = lookups.filter(
            f"{EVENT_TIME} <= {literal(started_at + self.wait)}"
        )
        lower_bound = shift_clamped(
            self._reached(valid_lookups, EVENT_TIME), -self.wait - self.max_stall
        )
        upper_bound = shift_clamped(started_at, self.wait + self.max_stall)
        return (
            f"({EVENT_TIME} BETWEEN {literal(lower_bound)} AND {literal(upper_bound)})"
        )

    def _horizon(self, watermark: datetime) -> str:
        return literal(shift_clamped(watermark, -self.wait - self.max_lag))

    def _answer(
        self,
        lookups: DataFrame,
        features: DataFrame,
        horizon: str,
        is_complete: str,
        label: str,
    ) -> None:
        is_too_late = f"{EVENT_TIME} < {horizon}"
        status_expr = (
            f"CASE WHEN {is_too_late} THEN 'too_late' WHEN NOT {is_complete} THEN 'timed_out'"
            f" WHEN {MATCHED_ROW} IS NULL THEN 'no_features' ELSE 'served' END"
        )
        joined_df = point_in_time_join(lookups, self.view, features).withColumns(
            {
                "status": expr(status_expr),
                MATCHED_ROW: expr(f"IF({is_too_late}, NULL, {MATCHED_ROW})"),
            }
        )
        self.answers.append(
            expand_matched_row(joined_df, retrieval_columns(self.view)), label
        )

    def _still_needed(self, features: DataFrame, watermark: datetime) -> DataFrame:
        horizon = self._horizon(watermark)
        within_ttl = (
            f"{EVENT_TIME} BETWEEN {horizon} - {literal(self.view.ttl)} AND {horizon}"
        )
        latest_at_horizon = get_latest_rows(
            features.filter(within_ttl), self.view.keys, self.view.ranking
        )
        return features.filter(f"{EVENT_TIME} > {horizon}").unionByName(
            latest_at_horizon
        )

    def _progress(self) -> datetime:
        committed_labels = self.carried.labels()
        if not committed_labels:
            return datetime.min
        watermark_iso = files.read_json(
            self.spark, f"{self.folder}/progress/{committed_labels[-1]}.json"
        )
        return datetime.fromisoformat(watermark_iso)

    def _carry(self, state: DataFrame, watermark: datetime, label: str) -> None:
        """Save the watermark and state. The state commit completes the batch, so it must be last."""
        files.write_json(
            self.spark, f"{self.folder}/progress/{label}.json", watermark.isoformat()
        )
        self.carried.replace(state, label)
