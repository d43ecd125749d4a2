"""Test that sequence packing emits every token once, in order, and chooses minimum-cost cuts."""

from itertools import accumulate, chain, combinations, pairwise
from zlib import crc32

import hypothesis
import numpy as np
import pandas as pd
import pytest
from hypothesis import strategies as st

from riskloom.llm.packing import (
    PackingCosts,
    find_optimal_cuts,
    pack_documents,
    build_padded_sequences,
)
from riskloom.llm.queries import packed_pieces
from riskloom.llm.tokenizing import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    unpack_token_ids,
    sort_by_id,
    reference_token_ids,
    generate_text,
)

TOKENIZER_NAME = "byte_bpe_50k.json"


def _pack(docs, costs, **options):
    pieces = pack_documents(
        docs, get_tokenizer_path(TOKENIZER_NAME), 1, costs, **options
    )
    return sorted(pieces.collect(), key=lambda piece: (piece.sequence_id, piece.offset))


@hypothesis.settings(max_examples=300, deadline=None, derandomize=True, database=None)
@hypothesis.given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=9),
    st.booleans(),
)
def test_cut_cost_matches_brute_force_minimum(steps, open_end):
    positions = [0, *accumulate(gap for gap, _ in steps)]
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in steps[:-1]), 0]))

    def compute_cost(cuts):
        padding = [10 - (end - start) for start, end in pairwise(cuts)]
        total_cost = sum(padding[:-1] if open_end else padding) + sum(
            map(penalties.get, cuts)
        )
        return total_cost if min(padding) >= 0 else float("inf")

    candidates = chain.from_iterable(
        combinations(positions[1:-1], n) for n in range(len(positions))
    )
    optimal_cuts = find_optimal_cuts(positions, list(penalties.values()), 10, open_end)
    assert (optimal_cuts[0], optimal_cuts[-1]) == (0, positions[-1])
    assert compute_cost(optimal_cuts) == min(
        compute_cost([0, *inner_cuts, positions[-1]]) for inner_cuts in candidates
    )


def test_pieces_contain_every_token_once_in_order(spark, small_blocks):
    rows = sort_by_id(
        [*((n, generate_text(n, 7 * n)) for n in range(60)), *EDGE_CASE_ROWS]
    )
    costs = PackingCosts(max_tokens=100, sentence_penalty=4, mid_sentence_penalty=30)
    pieces = _pack(documents(spark, rows), costs, documents_per_range=25)
    assert pieces == _pack(
        documents(spark, rows, partitions=5), costs, documents_per_range=25
    )

    rebuilt_docs, sequence_lengths = [], {}
    for piece in pieces:
        if piece.start == 0:
            rebuilt_docs.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (
            rebuilt_docs[-1][0],
            len(rebuilt_docs[-1][2]),
        )
        assert piece.offset == sequence_lengths.get(piece.sequence_id, 0)
        rebuilt_docs[-1][2].extend(unpack_token_ids(piece.token_ids))
        sequence_lengths[piece.sequence_id] = piece.offset + piece.length
    expected = reference_token_ids(TOKENIZER_NAME, [text for _, text in rows], 1)
    assert rebuilt_docs == [
        (doc_id, len(ids), ids) for (doc_id, _), ids in zip(rows, expected)
    ]
    assert max(sequence_lengths.values()) == 100
    assert sum(sequence_lengths.values()) == sum(map(len, expected))


@pytest.mark.parametrize(
    ("penalty", "lengths"), [(0, [[7, 3], [4, 7]]), (20, [[7], [7], [7]])]
)
def test_penalty_controls_splitting_versus_padding(spark, penalty, lengths):
    docs = documents(spark, [(n, "Go on. Go on.") for n in range(3)])
    pieces = pack_documents(
        docs, get_tokenizer_path(TOKENIZER_NAME), 1, PackingCosts(11, penalty, 50)
    )
    sequences = sorted(build_padded_sequences(pieces, 11, pad_id=50_256).collect())
    assert [sequence.lengths for sequence in sequences] == lengths
    assert unpack_token_ids(sequences[0].token_ids)[6::4] == [1, 50_256]


def test_empty_input_produces_no_pieces(spark):
    assert _pack(documents(spark, []), PackingCosts()) == []


def test_packs_sample_with_low_padding_overhead(spark, sample):
    docs = pd.read_parquet(f"{sample}/documents.parquet")
    ids = dict(
        zip(
            docs.doc_id,
            map(np.uint32, reference_token_ids(TOKENIZER_NAME, docs.text, 1)),
        )
    )
    pieces = packed_pieces(spark, sample).toPandas()
    for piece in pieces.itertuples():
        assert piece.ids_crc32 == crc32(
            ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
    assert pieces.length.sum() == sum(map(len, ids.values()))
    assert pieces.length.sum() > 0.98 * 2_048 * pieces.sequence_id.nunique()
