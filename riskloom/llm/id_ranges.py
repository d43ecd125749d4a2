"""Range partitioning by ``doc_id``, for operations that must preserve document order."""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    get,
    lit,
    pmod,
    when,
    xxhash64,
)

from riskloom.llm.texts import select_id_and_text

DOCUMENTS_PER_RANGE = 4_096
# Cap the number of ranges to bound the sample collected to the driver; ranges grow larger instead.
MAX_RANGES = 200_000
_SAMPLED_IDS_PER_RANGE = 32
_HASH_SPACE = 1 << 48


@dataclass(frozen=True)
class IdRanges:
    """Contiguous id ranges. ``cuts`` holds the inclusive upper bound of each range but the last.

    The bounds come from a hash-based sample, so they depend only on the ids and are deterministic
    across reruns, task retries and file layouts.
    """

    cuts: tuple[int, ...]

    @classmethod
    def fit(
        cls, docs: DataFrame, documents_per_range: int = DOCUMENTS_PER_RANGE
    ) -> IdRanges:
        """Compute ranges of about ``documents_per_range`` documents. Only ``doc_id`` is read."""
        row_count = docs.count()
        num_ranges = min(math.ceil(row_count / documents_per_range), MAX_RANGES)
        if num_ranges < 2:
            return cls(())
        ids_df = docs.select(col("doc_id").cast("long")).dropna()
        threshold = math.ceil(
            min(1, num_ranges * _SAMPLED_IDS_PER_RANGE / row_count) * _HASH_SPACE
        )
        sample_df = ids_df.filter(
            pmod(xxhash64("doc_id"), lit(_HASH_SPACE)) < threshold
        ).distinct()
        sampled_ids = np.sort(sample_df.toArrow()["doc_id"].to_numpy())
        upper_bounds = [
            int(part[-1])
            for part in np.array_split(sampled_ids, num_ranges)
            if len(part)
        ]
        return cls(tuple(upper_bounds[:-1]))

    def __len__(self) -> int:
        return len(self.cuts) + 1

    def number(self, doc_id: Column) -> Column:
        """Return the zero-based range index of ``doc_id`` by binary search. Null maps to 0."""
        upper_bounds = from_json(lit(json.dumps(self.cuts)), "array<long>")
        steps = [1 << bit for bit in reversed(range(len(self).bit_length()))]

        def advance_index(index: Column, step: Column) -> Column:
            return when(
                get(upper_bounds, index + step - 1) < doc_id, index + step
            ).otherwise(index)

        return aggregate(lit(steps), lit(0), advance_index)


def range_partition_by_id(
    docs: DataFrame, documents_per_range: int = DOCUMENTS_PER_RANGE
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``id_range``, with one sorted partition per range.

    Null ids sort first, and rows with duplicate ids are ordered by text.
    """
    ranges = IdRanges.fit(docs, documents_per_range)
    return (
        select_id_and_text(docs)
        .withColumn("id_range", ranges.number(col("doc_id")))
        .repartitionById(len(ranges), "id_range")
        .sortWithinPartitions("doc_id", "text")
    )
