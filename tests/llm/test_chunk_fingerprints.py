"""Test content-defined chunking against a byte-by-byte gear hash, and for shift resistance."""

import numpy as np
import pytest
from xxhash import xxh3_64_intdigest

from riskloom.llm.chunk_fingerprints import (
    GEAR_TABLE,
    ChunkingSettings,
    chunk_fingerprint,
    containment,
    fingerprint_documents,
)
from riskloom.sources.tables import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows


def _chunk_text(text, chunking=ChunkingSettings()):
    chunks = [bytearray()]
    gear = GEAR_TABLE.tolist()
    rolling_hash = 0
    for byte in (text or "").encode():
        chunks[-1].append(byte)
        size = len(chunks[-1])
        rolling_hash = (2 * rolling_hash + gear[byte]) % 2**16
        bits = (
            chunking.strict_bits if size < chunking.normal_size else chunking.loose_bits
        )
        if (
            size == chunking.max_size
            or size >= chunking.min_size
            and rolling_hash >> (16 - bits) == 0
        ):
            chunks.append(bytearray())
            rolling_hash = 0
    return [bytes(chunk) for chunk in chunks if chunk]


def _containment_scores(spark, pairs):
    pairs_df = create_local_df(spark, pairs, "part string, whole string")
    scores_df = pairs_df.select(
        containment(chunk_fingerprint("part"), chunk_fingerprint("whole"))
    )
    return [score for (score,) in scores_df.collect()]


@pytest.mark.parametrize(
    "chunking", [ChunkingSettings(), ChunkingSettings(40, 128, 200, normalisation=2)]
)
def test_fingerprints_match_reference_rolling_hash(spark, small_blocks, chunking):
    def reference_fingerprint(text):
        chunks = _chunk_text(text, chunking)
        entries = {
            xxh3_64_intdigest(c).to_bytes(8)[:6] + len(c).to_bytes(2) for c in chunks
        }
        return b"".join(sorted(entries))

    rows = [*((n, generate_text(n, 5 * n)) for n in range(40)), *EDGE_CASE_ROWS]
    expected = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    assert_rows(fingerprint_documents(documents(spark, rows), chunking), expected)
    assert fingerprint_documents(documents(spark, [])).isEmpty()


def test_containment_is_length_weighted_and_shift_resistant(spark):
    text = generate_text(1, 2_000)
    other = generate_text(2, 2_000)
    pairs = [
        (text, "X" + text),
        (text, other + text),
        (other + text, text),
        (text, other),
    ]
    shifted, quoted, half, unrelated = scores = _containment_scores(spark, pairs)
    assert min(shifted, quoted) > 0.97 and 0.45 < half < 0.55 and unrelated < 0.01
    for (part, whole), score in zip(pairs, scores):
        part_chunks = set(_chunk_text(part))
        whole_chunks = set(_chunk_text(whole))
        assert score == sum(map(len, part_chunks & whole_chunks)) / sum(
            map(len, part_chunks)
        )


def test_empty_texts_match_only_empty_texts(spark):
    assert _containment_scores(
        spark, [(None, ""), ("", "a"), ("a", None), ("a", "a")]
    ) == [1, 0, 0, 1]


def test_normalisation_reduces_chunk_size_variance():
    baseline, normalised = (
        _chunk_text(generate_text(3, 9_000), ChunkingSettings(16, 64, 999, n))
        for n in (0, 2)
    )
    assert np.std(list(map(len, normalised))) < np.std(list(map(len, baseline))) / 2
