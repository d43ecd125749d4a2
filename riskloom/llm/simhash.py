"""Near-duplicate detection with 64-bit SimHash fingerprints and pigeonring filtering.

For a Hamming distance ``d``, the bits are split into ``d + 1`` segments arranged in a ring. If two
fingerprints differ in at most ``d`` bits, there is a start segment from which every chain of ``k``
segments contains at most ``k * d / (d + 1)`` differing bits (Qin and Xiao, 2018). So the first
segment matches exactly, the first two differ in at most one bit, the first three in at most two,
and so on.

Spark shuffles the distinct fingerprints by the first segment of each chain. Tasks use binary search
to find candidate pairs within the two-segment threshold, prune them along the rest of the chain,
and only then compute the full Hamming distance.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    posexplode,
    row_number,
    xxhash64,
)
from xxhash import xxh64_intdigest

from riskloom.functions.sqltext import quote
from riskloom.llm import ragged
from riskloom.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from riskloom.llm.texts import map_texts, split_words, get_utf8_buffers
from riskloom.operators.joins import lookup_join
from riskloom.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCK_FINGERPRINTS = 32_768
_SEED = 42
_CANDIDATE_BATCH_SIZE = 1 << 20
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text column as a signed long.

    ASCII letters are lowercased, and each shingle of ``shingle_words`` words, joined by spaces, is
    hashed with XXH64 (seed 42). A bit is set if it is set in more than half of these hashes. A text
    with fewer words is a single shingle. Null texts and texts with no words have fingerprint 0.
    """
    return map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words), text, "long"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_fingerprints: int = BLOCK_FINGERPRINTS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``; see ``group_fingerprints``."""
    fingerprints = docs.select(
        col("doc_id").cast("long"), simhash("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(
        materialize(fingerprints), max_distance, block_fingerprints
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Among rows that share an id, at most the one with the smallest text is kept. Rows with a null id
    cannot be referenced, so they are all kept.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    duplicate_ids = groups.filter("doc_id != component_id").select("doc_id")
    # Spark also applies the row number limit before the shuffle, which reduces skew from hot ids.
    row_number_col = f"place_{uuid.uuid4().hex}"
    return (
        docs.filter("doc_id IS NOT NULL")
        .withColumn(
            row_number_col,
            row_number().over(Window.partitionBy("doc_id").orderBy("text")),
        )
        .filter(f"{row_number_col} = 1")
        .join(duplicate_ids, "doc_id", "left_anti")
        .select(*map(quote, docs.columns))
        .union(docs.filter("doc_id IS NULL"))
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_fingerprints: int = BLOCK_FINGERPRINTS,
) -> DataFrame:
    """Add ``component_id``, the smallest id reachable via edges of at most ``max_distance`` bits.

    The result is exact. Fingerprints are deduplicated first, so exact duplicates add no search
    cost, and tasks emit a spanning forest rather than all pairs. A bucket larger than
    ``block_fingerprints`` is split into blocks, and each pair of blocks is searched by one task.

    Rows that share an id count as one document, which connects the groups of its fingerprints. Rows
    with a null id create no edges and have a null component.
    """
    fingerprints = fingerprints.select("doc_id", "fingerprint")
    non_null = fingerprints.dropna()
    distinct = materialize(
        non_null.groupBy("fingerprint").agg(F.min("doc_id").alias("parent"))
    )
    ring = SegmentRing(max_distance)
    near_edges = (
        _assign_tiles(distinct, ring, block_fingerprints)
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            lambda batches: map(ring.links, _rebatch_by_tile(batches)), EDGE_SCHEMA
        )
    )
    exact_edges = lookup_join(non_null, distinct, ["fingerprint"]).filter(
        "doc_id != parent"
    )
    roots = connected_components(
        near_edges.union(exact_edges.select("doc_id", "parent"))
    )
    return fingerprints.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select(
        "doc_id", "fingerprint", coalesce("parent", "doc_id").alias("component_id")
    )


class SegmentRing:
    """Splits fingerprints into segments and finds near-duplicates with the pigeonring filter."""

    def __init__(self, max_distance: int) -> None:
        if not 0 <= max_distance < 64:
            raise ValueError("the distance must be from 0 to 63 bits")
        self.max_distance = max_distance
        self.size = max(max_distance + 1, 2)
        bounds = [64 * segment // self.size for segment in range(self.size + 1)]
        self._widest = max(np.diff(bounds))
        self._shifts = np.array(bounds[:-1], np.uint64)
        self.masks = np.array(
            [(1 << b) - (1 << a) for a, b in zip(bounds, bounds[1:])], np.uint64
        )

    def viable(self, diff_bits: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indices of pairs whose chains from ``starts`` are all within threshold."""
        candidates = np.arange(len(diff_bits))
        distances = np.zeros(len(diff_bits), np.uint8)
        for length in range(1, self.size):
            segment_masks = self.masks[(starts[candidates] + length - 1) % self.size]
            distances = distances + np.bitwise_count(
                diff_bits[candidates] & segment_masks
            )
            within_threshold = distances <= length * self.max_distance // self.size
            candidates = candidates[within_threshold]
            distances = distances[within_threshold]
        return candidates

    def links(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return a spanning forest of the edges in each tile. ``batch`` must hold whole tiles."""
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        starts = batch["start"].to_numpy()
        next_segment = (starts + 1) % self.size
        tile_ids = ragged.offsets_to_segment_ids(
            ragged.find_run_offsets(batch["tile"].to_numpy())
        )
        segments = (fingerprints & self.masks[next_segment]) >> self._shifts[
            next_segment
        ]
        keys = tile_ids << 32 | segments.astype(np.int64)
        order = np.argsort(keys)
        fingerprints = fingerprints[order]
        starts = starts[order]
        forest = UnionFind(batch["parent"].to_numpy()[order])
        for left, right in _find_pairs_within_one_bit(keys[order], self._widest):
            is_disconnected = forest.roots[left] != forest.roots[right]
            left = left[is_disconnected]
            right = right[is_disconnected]
            diff_bits = fingerprints[left] ^ fingerprints[right]
            candidates = self.viable(diff_bits, starts[left])
            matches = candidates[
                np.bitwise_count(diff_bits[candidates]) <= self.max_distance
            ]
            forest.link(left[matches], right[matches])
        return forest.stars()


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_words(texts)
    normalized, word_bounds = get_utf8_buffers(
        pc.binary_join_element_wise(pc.ascii_lower(words.values), "", " ")
    )
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_indices = ragged.offsets_to_segment_ids(ragged.lengths_to_offsets(n_shingles))
    shingle_starts = ragged.concat_ranges(words.bounds[:-1], n_shingles)
    shingle_ends = shingle_starts + np.minimum(n_words, shingle_words)[text_indices]
    content = normalized.tobytes()
    spans = zip(
        word_bounds[shingle_starts].tolist(), (word_bounds[shingle_ends] - 1).tolist()
    )
    hashes = np.array([xxh64_intdigest(content[a:b], _SEED) for a, b in spans], "<u8")
    # Building per-text byte histograms first takes 8 passes instead of 64.
    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=256 * len(texts))
        .reshape(-1, 256)
        .astype(float)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def _assign_tiles(
    distinct: DataFrame, ring: SegmentRing, block_fingerprints: int
) -> DataFrame:
    """Replicate each fingerprint per chain ``start`` and assign tiles of at most two blocks."""
    segments = map(col("fingerprint").bitwiseAND, ring.masks.view(np.int64).tolist())
    buckets = distinct.select(
        "*", posexplode(array(*segments)).alias("start", "segment")
    )
    block_counts = buckets.groupBy("start", "segment").agg(
        ceil(count("*") / block_fingerprints).alias("blocks")
    )
    # Materialize the oversized buckets so their size is known: Spark broadcasts them if there are
    # few, and otherwise splits the skewed side of the join.
    oversized_buckets = materialize(block_counts.filter("blocks > 2"))
    return (
        buckets.join(oversized_buckets, ["start", "segment"], "left")
        .withColumn("blocks", coalesce("blocks", lit(2)))
        .withColumn("own", pmod(xxhash64("fingerprint"), "blocks"))
        .withColumn("other", expr("explode(sequence(0, blocks - 1))"))
        .filter("own != other")
        .selectExpr(
            "xxhash64(start, segment, least(own, other), greatest(own, other)) AS tile",
            "start",
            "fingerprint",
            "parent",
        )
    )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by tile so that no tile is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        if last_tile_start := int(
            ragged.find_run_offsets(batch["tile"].to_numpy())[-2]
        ):
            yield pa.concat_batches([*pending, batch[:last_tile_start]])
            pending = []
        pending.append(batch[last_tile_start:])
    if pending:
        yield pa.concat_batches(pending)


def _find_pairs_within_one_bit(
    keys: np.ndarray, n_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of sorted ``keys`` that differ in at most one of the lowest ``n_bits``."""
    indices = np.arange(len(keys))
    for flip_mask in (0, *(1 << bit for bit in range(n_bits))):
        match_starts = np.maximum(np.searchsorted(keys, keys ^ flip_mask), indices + 1)
        n_matches = np.maximum(
            np.searchsorted(keys, keys ^ flip_mask, "right") - match_starts, 0
        )
        for rows in ragged.iter_batch_slices(
            ragged.lengths_to_offsets(n_matches), _CANDIDATE_BATCH_SIZE
        ):
            left = np.repeat(indices[rows], n_matches[rows])
            yield left, ragged.concat_ranges(match_starts[rows], n_matches[rows])
