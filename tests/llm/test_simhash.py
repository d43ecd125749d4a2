"""SimHash groups match a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from riskloom.llm import components
from riskloom.llm.components import EDGE_SCHEMA, connected_components
from riskloom.llm.queries import simhash_groups
from riskloom.llm.simhash import (
    SegmentRing,
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
    simhash,
)
from riskloom.sources.tables import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, words_of
from tests.support import assert_rows, settings

FINGERPRINTS_SCHEMA = "doc_id long, fingerprint long"


def _reference_simhash(text, width=4):
    words = [word.encode().lower() for word in words_of(text)]
    starts = range(max(len(words) - width + 1, bool(words)))
    hashes = np.uint64(
        [xxh64_intdigest(b" ".join(words[n : n + width]), 42) for n in starts]
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def _to_signed_int64(value):
    return value - (value >> 63 << 64)


def _connected_components(nodes, edges):
    members = {node: {node} for node in nodes}
    for left, right in edges:
        if members[left] is not members[right]:
            members |= dict.fromkeys(merged := members[left] | members[right], merged)
    return {node: min(group) for node, group in members.items()}


def _near_duplicate_groups(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    edges = (
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return _connected_components(fingerprints, edges)


def _random_bitmask(rng, num_bits):
    return sum(1 << bit for bit in rng.sample(range(64), num_bits))


@pytest.mark.parametrize("width", [1, 4])
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(spark, small_blocks, width):
    rows = [*((n, generate_text(n, n)) for n in range(12)), *EDGE_CASE_ROWS]
    expected = [
        (doc_id, _to_signed_int64(_reference_simhash(text, width)))
        for doc_id, text in rows
    ]
    assert_rows(
        documents(spark, rows).select("doc_id", simhash("text", width)), expected
    )


@pytest.mark.parametrize(
    ("distance", "block"), [(0, 999), (1, 999), (4, 999), (4, 8), (7, 999)]
)
def test_groups_match_brute_force(spark, distance, block):
    rng, values = random.Random(distance), []
    for _ in range(900):
        # Generate chains of near-duplicates and a dense cluster around the first value.
        base = rng.choice([rng.getrandbits(64), *values[:1], *values[-1:]])
        values.append(base ^ _random_bitmask(rng, rng.randint(0, distance + 2)))
    fingerprints = dict(zip(rng.sample(range(-500, 5_000), len(values)), values))
    df = create_local_df(
        spark,
        [(n, _to_signed_int64(value)) for n, value in fingerprints.items()],
        FINGERPRINTS_SCHEMA,
    )
    actual = group_fingerprints(df, distance, block).drop("fingerprint")
    assert_rows(actual, _near_duplicate_groups(fingerprints, distance).items())


def test_segment_ring_keeps_all_close_pairs_and_prunes_most_distant_pairs():
    rng, ring = random.Random(0), SegmentRing(4)

    def viable_fraction(distance):
        xor_masks = np.uint64([_random_bitmask(rng, distance) for _ in range(5_000)])
        candidates = [
            ring.viable(xor_masks, np.full(5_000, start)) for start in range(ring.size)
        ]
        return len(set(np.concatenate(candidates))) / 5_000

    assert [viable_fraction(distance) for distance in range(5)] == [1] * 5
    assert viable_fraction(10) < 0.005


def test_connected_components_merges_chains_and_stars_across_tasks(spark, monkeypatch):
    nodes = random.Random(0).sample(range(10_000), 900)
    edges = [
        *zip(nodes[:400], nodes[1:401]),
        *((nodes[500], n) for n in nodes[500:]),
    ] * 2
    monkeypatch.setattr(components, "_BATCHES_PER_CONTRACTION", 1)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}):
        actual = connected_components(
            create_local_df(spark, sorted(edges), EDGE_SCHEMA)
        )
    expected = _connected_components(nodes, edges)
    assert_rows(
        actual, [(node, root) for node, root in expected.items() if node != root]
    )


def test_null_and_duplicate_ids(spark):
    rows = [(5, 0), (5, 0), (5, -1), (3, -2), (None, 1), (8, 255), (9, None)]
    actual = group_fingerprints(create_local_df(spark, rows, FINGERPRINTS_SCHEMA)).drop(
        "fingerprint"
    )
    assert_rows(actual, [(5, 3), (5, 3), (5, 3), (3, 3), (None, None), (8, 8), (9, 9)])


def test_deduplication_keeps_one_document_per_group_and_preserves_schema(spark):
    long_text = generate_text(1, 4_000)
    near_duplicates = [
        (n, long_text.upper().replace("É", "é") + " extra" * (n % 2))
        for n in range(20, 50)
    ]
    rows = [
        (60, long_text),
        *near_duplicates,
        (7, None),
        (8, " "),
        *[(9, generate_text(2))] * 2,
        (None, long_text),
    ]
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_rows(deduplicated.select("doc_id"), [(7,), (9,), (20,), (None,)])


def test_empty_table_has_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_groups_match_reference_on_sample_data(spark, sample):
    docs = pd.read_parquet(f"{sample}/documents.parquet")
    fingerprints = dict(zip(docs.doc_id, map(_reference_simhash, docs.text)))
    expected = [
        (n, f"{fingerprints[n]:016x}", root)
        for n, root in _near_duplicate_groups(fingerprints, 4).items()
    ]
    actual = simhash_groups(spark, sample)
    assert_rows(actual, expected)
    assert not actual.where(col("doc_id") != col("component_id")).isEmpty()
