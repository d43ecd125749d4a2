"""Mitigate data skew by range-partitioning hot groups into ordered slices.

A window over ``PARTITION BY key ORDER BY x`` sends each key to one task, and one key may hold a
third of the table. ``SkewSlices`` splits such keys into ranges of ``x``. Operators then run their
window per key and slice, and combine the results using a summary with one row per slice.

Slice boundaries come from a bounded random sample. They only affect load balancing: results are
exact for any sample. Because the boundaries are literals in the plan, a task retried after an
executor failure assigns every row to the same slice.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import broadcast, col, expr, lit
from pyspark.sql.types import DateType, IntegralType, StringType, TimestampNTZType

from riskloom.functions.sqltext import literal, quote
from riskloom.runtime import shuffle_partitions

SLICE = "_slice"

# Slices are hash-partitioned across tasks, so each task needs several to balance the load.
_SLICES_PER_TASK = 4
_MIN_SLICES, MAX_SLICES = 128, 16_384
_SAMPLED_ROWS_PER_SLICE = 20
_OVERSAMPLING = 4
_SEARCH_FAN_OUT = 16
_SALT_COLUMNS = 4
_JSON_TIMESTAMP_OPTIONS = (
    "map('timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS',"
    " 'timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSSXXX')"
)


def _sort_key_expr(columns: Sequence[str]) -> str:
    return f"struct({', '.join(f'{quote(name)} AS c{i}' for i, name in enumerate(columns))})"


def _group_hash(df: DataFrame, keys: Sequence[str]) -> str:
    """Return SQL that hashes the keys. Casts keep the hash consistent across key type widths."""
    if not keys:
        return "0L"
    key_types = df.selectExpr(*map(quote, keys)).dtypes
    return f"xxhash64({', '.join(f'try_cast({quote(key)} AS {dtype})' for key, dtype in key_types)})"


def _sample_rows(df: DataFrame, sample_size: int) -> DataFrame:
    """Sample at most ``sample_size`` random rows without counting the table first.

    Each row gets a random number, and the rows with the smallest numbers are kept. Each task
    prefilters with a threshold that shrinks as it reads more rows, so few rows reach the final sort.
    """
    spark = df.sparkSession
    num_partitions = max(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    rows_seen_sql = f"(monotonically_increasing_id() & {2**33 - 1}) + 1"
    return (
        df.coalesce(num_partitions)
        .selectExpr("*", "rand(0) AS _lot", f"{rows_seen_sql} AS _seen")
        .filter(f"_lot * _seen < {_OVERSAMPLING * sample_size / num_partitions}")
        .orderBy("_lot")
        .limit(sample_size)
    )


def row_salt(df: DataFrame) -> Column:
    """Return a non-negative integer salt that spreads out the rows of a key.

    Duplicate rows are spread by their input partition. Unlike a random salt, the value is stable
    across task retries.
    """
    exact_types = (IntegralType, StringType, DateType, TimestampNTZType)
    hash_columns = [
        quote(f.name) for f in df.schema if isinstance(f.dataType, exact_types)
    ][:_SALT_COLUMNS]
    return expr(
        f"hash({', '.join(['spark_partition_id()', *hash_columns])}) & {2**31 - 1}"
    )


@dataclass(frozen=True)
class SkewSlices:
    """Range boundaries that split a table's hot groups into slices; other groups are not split.

    ``cuts`` holds fewer than ``2 * MAX_SLICES`` sorted boundaries as JSON. ``hot_groups`` maps the
    hash of each hot key to the number of slices that it fills.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    group_hash: str
    position_type: str
    cuts: tuple[str, ...]
    hot_groups: Mapping[int, int]

    @classmethod
    def fit(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
    ) -> SkewSlices:
        """Detect hot groups of ``keys`` and split them on ``order_by`` (ascending, nulls first).

        A group is hot if it holds more than half the rows of an average shuffle partition. Without
        keys the whole table is one hot group. Scans only the key and sort columns, once.
        """
        group_hash = _group_hash(df, keys)
        positions = df.selectExpr(
            f"{group_hash} AS group_hash",
            f"{_sort_key_expr([*keys, *order_by])} AS position",
        )
        num_partitions = shuffle_partitions(df.sparkSession)
        target_slices = min(
            max(_SLICES_PER_TASK * num_partitions, _MIN_SLICES), MAX_SLICES
        )
        sample = (
            _sample_rows(positions, target_slices * _SAMPLED_ROWS_PER_SLICE)
            .orderBy("position")
            .selectExpr("group_hash", f"to_json(position, {_JSON_TIMESTAMP_OPTIONS})")
            .collect()
        )
        candidates = sample[_SAMPLED_ROWS_PER_SLICE::_SAMPLED_ROWS_PER_SLICE]
        slice_counts = Counter(group for group, _ in candidates)
        skew_threshold = max(1, len(candidates) / num_partitions / 2)
        hot_groups = {
            group: count
            for group, count in slice_counts.items()
            if count > skew_threshold
        }
        cuts = dict.fromkeys(cut for group, cut in candidates if group in hot_groups)
        position_type = positions.schema["position"].dataType.simpleString()
        return cls(
            tuple(keys),
            tuple(order_by),
            group_hash,
            position_type,
            tuple(cuts),
            hot_groups,
        )

    def in_groups(self, group_hashes: Iterable[int]) -> Column:
        """Return a predicate that matches rows in the given hot groups."""
        hash_literals = ", ".join(f"{group}L" for group in group_hashes)
        return expr(
            f"{self.group_hash} IN ({hash_literals})" if hash_literals else "false"
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``SLICE`` index: the number of boundaries at or before each row."""
        sliced = df.withColumn(SLICE, lit(0))
        spans = [1]
        while spans[0] * _SEARCH_FAN_OUT <= len(self.cuts):
            spans.insert(0, spans[0] * _SEARCH_FAN_OUT)
        # Run the binary search a few steps per projection: a single expression for thousands of
        # boundaries would exceed codegen size limits.
        for span in spans:
            block_index = self._search(span, 0, _SEARCH_FAN_OUT)
            sliced = sliced.withColumn(
                SLICE, expr(f"{SLICE} * {_SEARCH_FAN_OUT} + {block_index}")
            )
        return sliced

    def window(self) -> WindowSpec:
        """Return a window partitioned by group and slice, ordered by the sort columns."""
        return Window.partitionBy(*map(quote, self.keys), SLICE).orderBy(
            *map(quote, self.order)
        )

    def summarize(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate the hot groups per slice. A slice overlaps at most two hot groups."""
        hot_rows = self.assign(df.filter(self.in_groups(self.hot_groups)))
        return hot_rows.groupBy(*map(quote, self.keys), SLICE).agg(*aggregates)

    def summary_window(self) -> WindowSpec:
        """Return a window over a per-slice summary, partitioned by group and ordered by slice."""
        # Without keys all (at most MAX_SLICES) rows form one partition. An explicit partition
        # expression avoids Spark's warning about moving all data to a single partition.
        partition_columns = [col(quote(key)) for key in self.keys] or [col(SLICE) >= 0]
        return Window.partitionBy(*partition_columns).orderBy(SLICE)

    def attach(self, sliced: DataFrame, summary: DataFrame) -> DataFrame:
        """Broadcast and left-join a per-slice summary, whose size is bounded by ``MAX_SLICES``."""
        aliases = {name: f"_summary{i}" for i, name in enumerate([*self.keys, SLICE])}
        join_condition = " AND ".join(
            f"{quote(name)} <=> {alias}" for name, alias in aliases.items()
        )
        renamed = broadcast(summary.withColumnsRenamed(aliases))
        return sliced.join(renamed, expr(join_condition), "left").drop(
            *aliases.values()
        )

    def openings(self, df: DataFrame) -> DataFrame:
        """Return one row per boundary, with its group key and the index of the slice it starts."""
        cuts = df.sparkSession.range(1, numPartitions=1).selectExpr(
            f"posexplode({self._array(self.cuts)})"
        )
        key_exprs = [f"col.c{i} AS {quote(key)}" for i, key in enumerate(self.keys)]
        return cuts.selectExpr(*key_exprs, f"pos + 1 AS {SLICE}")

    def _array(self, cuts: Sequence[str]) -> str:
        json_literal = literal(f"[{','.join(cuts)}]")
        return f"from_json({json_literal}, 'array<{self.position_type}>', {_JSON_TIMESTAMP_OPTIONS})"

    def _search(self, span: int, low: int, width: int) -> str:
        """Build SQL that binary-searches ``width`` blocks of ``span`` slices, from block ``low``."""
        if width == 1:
            return str(low)
        middle = low + width // 2
        lower_branch = self._search(span, low, width // 2)
        pivots = self.cuts[middle * span - 1 :: span * _SEARCH_FAN_OUT]
        if not pivots:
            return lower_branch
        at_or_after_pivot = f"get({self._array(pivots)}, {SLICE}) <= {_sort_key_expr([*self.keys, *self.order])}"
        return f"IF({at_or_after_pivot}, {self._search(span, middle, width // 2)}, {lower_branch})"
