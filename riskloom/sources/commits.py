"""Parquet tables with atomic, idempotent commits.

Incremental and streaming jobs must be restartable at any point. Each write therefore goes to a new
directory, becomes visible only once its commit marker exists, and carries a label (a delivery name
or batch ID) that serves as an idempotency key. Committed data is immutable, so writes never affect
concurrent readers. Only one writer at a time is supported.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from riskloom.functions.sqltext import quote
from riskloom.operators.sequence import get_latest_rows
from riskloom.operators.stack import union_all
from riskloom.sources import files

_COMMIT_MARKER = "_COMMITTED"
_SCHEMA_FILE = "_schema.json"
_LABEL_PATTERN = re.compile(r"[A-Za-z0-9_-]+")


class Commit(NamedTuple):
    """A completed write. A ``snapshot`` supersedes earlier commits; a ``rows`` commit appends."""

    number: int
    label: str
    kind: str

    @property
    def folder(self) -> str:
        """The name of the commit's directory."""
        return f"{self.number:09d}.{self.label}.{self.kind}"


class CommitLog:
    """A table stored as an append-only log of commits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._known: list[Commit] = []

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first. Commits are immutable, so only new ones are fetched."""
        commits = self._known or self._find("")
        while commits and (new_commits := self._find(f"{commits[-1].number + 1:09d}.")):
            commits = commits + new_commits
        self._known = commits
        return commits

    def labels(self) -> list[str]:
        """Return the committed labels, oldest first."""
        return [commit.label for commit in self.commits() if commit.label]

    def live_commits(self) -> list[Commit]:
        """Return the latest snapshot and later commits, or all commits if there is no snapshot."""
        commits = self.commits()
        snapshot_indices = [
            i for i, commit in enumerate(commits) if commit.kind == "snapshot"
        ]
        return commits[max(snapshot_indices, default=0) :]

    def append(self, df: DataFrame, label: str) -> None:
        """Append ``df``, unless ``label`` has already been committed."""
        if self._is_new(label):
            self._commit(df, "rows", label)

    def replace(self, df: DataFrame, label: str) -> None:
        """Replace the table contents with ``df``, unless ``label`` has already been committed."""
        if self._is_new(label):
            self._commit(df, "snapshot", label)

    def compact(self, df: DataFrame) -> None:
        """Commit ``df``, a compacted version of the current table, as a new snapshot."""
        self._commit(df, "snapshot", "")

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read the current table, or only the given commits."""
        commits = self.live_commits() if commits is None else commits
        if not commits:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        commit_dirs = [f"{self.path}/{commit.folder}" for commit in commits]
        schema = StructType.fromJson(
            files.read_json(self.spark, f"{commit_dirs[-1]}/{_SCHEMA_FILE}")
        )
        return self.spark.read.schema(schema).parquet(*commit_dirs)

    def read_label(self, label: str) -> DataFrame:
        """Read the rows committed under ``label``."""
        return self.read([commit for commit in self.commits() if commit.label == label])

    def _find(self, prefix: str) -> list[Commit]:
        dir_names = files.list_folders_with_marker(
            self.spark, self.path, _COMMIT_MARKER, prefix
        )
        return [
            Commit(int(n), label, kind)
            for n, label, kind in (x.split(".") for x in dir_names)
        ]

    def _is_new(self, label: str) -> bool:
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"a label may hold only letters, digits, _ and -, not {label!r}"
            )
        return label not in self.labels()

    def _commit(self, df: DataFrame, kind: str, label: str) -> None:
        commits = self.commits()
        commit_number = commits[-1].number + 1 if commits else 0
        commit_dir = f"{self.path}/{Commit(commit_number, label, kind).folder}"
        df.write.mode("overwrite").parquet(commit_dir)
        files.write_json(
            self.spark, f"{commit_dir}/{_SCHEMA_FILE}", df.schema.jsonValue()
        )
        files.mark(self.spark, commit_dir, _COMMIT_MARKER)


class KeyedTable:
    """A merge-on-read table with one row per non-null key. Upserts write only the changed rows.

    Reads apply the changes to the latest snapshot. After more than ``max_changes`` change commits,
    the table is compacted into a new snapshot to keep reads cheap. Data files committed before the
    latest snapshot are never read again, so a retention policy may expire them.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], max_changes: int = 16
    ):
        self.log = CommitLog(spark, path)
        self.keys = list(keys)
        self.max_changes = max_changes

    def labels(self) -> list[str]:
        """Return the labels of the applied upserts, oldest first."""
        return self.log.labels()

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        commits = self.log.live_commits()
        snapshot = self.log.read(commits[:1])
        if len(commits) == 1:
            return snapshot
        changes = self.log.read(commits[1:])
        unchanged = snapshot.join(changes, self.keys, "left_anti")
        if len(commits) > 2:
            commit_dfs = (
                self.log.read([c]).withColumn("_commit", lit(c.number))
                for c in commits[1:]
            )
            changes = get_latest_rows(
                union_all(commit_dfs), self.keys, ["_commit"]
            ).drop("_commit")
        return changes.unionByName(unchanged)

    def upsert(self, df: DataFrame, label: str) -> None:
        """Upsert ``df``, replacing rows with matching keys. Keys must be unique within ``df``."""
        self.log.append(df, label)
        if len(self.log.live_commits()) > self.max_changes + 1:
            self.log.compact(self.read())

    def merge(
        self, df: DataFrame, label: str, reduce_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Union ``df`` with the stored rows matching its keys, apply ``reduce_fn`` and upsert."""
        if self.labels():
            affected_keys = df.select(*map(quote, self.keys)).distinct()
            df = df.unionByName(self.read().join(affected_keys, self.keys, "left_semi"))
        self.upsert(reduce_fn(df), label)
