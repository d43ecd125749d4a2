"""The agenda of merges gives the sentencepiece library's ids, and they decode to the text."""

from hashlib import sha256
from pathlib import Path

import hypothesis
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from riskloom.llm import sentence_pieces
from riskloom.llm.merge_agenda import WordMerger, merge_symbols
from riskloom.llm.queries import sentence_piece_round_trip
from riskloom.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from riskloom.llm.tokenizing import get_tokenizer_path
from riskloom.sources.tables import create_local_df
from tests.llm.corpus import ANY_TEXT, EDGE_CASE_ROWS, documents
from tests.support import assert_rows, sample_dir

MODEL_PATH = get_tokenizer_path("piece_bpe_32k.model")
REFERENCE_PROCESSOR = SentencePieceProcessor(model_file=MODEL_PATH)
MODEL = PieceModel(Path(MODEL_PATH).read_bytes())


@hypothesis.settings(max_examples=300, deadline=None, derandomize=True, database=None)
@hypothesis.given(
    st.text("ab", max_size=14),
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(0, 3)),
)
def test_merges_match_naive_bpe(text, costs):
    symbols = list(text)
    while pairs := [
        (costs[a + b], n)
        for n, (a, b) in enumerate(zip(symbols, symbols[1:]))
        if a + b in costs
    ]:
        _, index = min(pairs)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
    assert merge_symbols(text, costs) == symbols
    pieces = ["a", "b", *costs]
    _, id_arrays = WordMerger(
        {piece: n for n, piece in enumerate(pieces)}, costs
    ).merge([text])
    assert [
        pieces[n] for n in pa.concat_arrays(id_arrays).flatten().tolist()
    ] == symbols


@hypothesis.settings(max_examples=200, deadline=None, derandomize=True, database=None)
@hypothesis.given(
    st.lists(ANY_TEXT, min_size=1, max_size=5), st.booleans(), st.booleans()
)
def test_encode_and_decode_match_sentencepiece(texts, add_bos, add_eos):
    ids = MODEL.encode(pa.array(texts), add_bos, add_eos)
    assert ids.to_pylist() == REFERENCE_PROCESSOR.encode(
        texts, add_bos=add_bos, add_eos=add_eos
    )
    assert MODEL.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_encode_raises_on_sentencepiece_mismatch(monkeypatch):
    monkeypatch.setattr(sentence_pieces, "merge_symbols", lambda text, _: list(text))
    with pytest.raises(ValueError, match="differ from the sentencepiece library"):
        PieceModel(Path(MODEL_PATH).read_bytes()).encode(
            pa.array(["word" * 20]), False, True
        )


def test_edge_case_rows_round_trip(spark, small_blocks):
    decoded = decode_pieces(
        encode_pieces(documents(spark, EDGE_CASE_ROWS), MODEL_PATH), MODEL_PATH
    )
    texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    expected = [
        (n, REFERENCE_PROCESSOR.encode(t, add_eos=True), t.replace("▁", " "))
        for n, t in texts
    ]
    assert_rows(decoded, expected)
    assert_rows(
        encode_pieces(documents(spark, EDGE_CASE_ROWS), MODEL_PATH, decode=True),
        expected,
    )
    assert decode_pieces(
        encode_pieces(documents(spark, []), MODEL_PATH), MODEL_PATH
    ).isEmpty()


def test_decode_handles_nulls_and_invalid_utf8(spark):
    word_id = REFERENCE_PROCESSOR.piece_to_id("▁the")
    invalid_byte_id = REFERENCE_PROCESSOR.piece_to_id("<0xE2>")
    rows = [
        (1, None),
        (2, []),
        (3, [None, word_id, None]),
        (4, [word_id, invalid_byte_id]),
    ]
    decoded = decode_pieces(
        create_local_df(spark, rows, "doc_id int, token_ids array<long>"), MODEL_PATH
    )
    assert_rows(decoded.drop("token_ids"), [(1, ""), (2, ""), (3, "the"), (4, "the�")])


def test_sample_digests_match_reference(spark):
    def reference_digests(doc_id, text):
        ids = REFERENCE_PROCESSOR.encode(text, add_eos=True)
        outputs = (" ".join(map(str, ids)), REFERENCE_PROCESSOR.decode(ids))
        return (
            doc_id,
            len(ids),
            *(sha256(output.encode()).hexdigest() for output in outputs),
        )

    docs = pd.read_parquet(f"{sample_dir('sf0.001')}/documents.parquet")
    actual = sentence_piece_round_trip(spark, sample_dir("sf0.001"))
    assert_rows(actual, map(reference_digests, docs.doc_id, docs.text))
