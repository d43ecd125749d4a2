"""Word-by-word encoding produces the same token IDs as full-text encoding with ``tokenizers``."""

from pathlib import Path

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from riskloom.llm import tokenizing
from riskloom.llm.id_ranges import IdRanges
from riskloom.llm.texts import select_id_and_text, split_words
from riskloom.llm.tokenizing import TextEncoder, get_tokenizer_path
from tests.llm.corpus import (
    ANY_TEXT,
    EDGE_CASE_TEXTS,
    reference_token_ids,
    generate_text,
    words_of,
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def pair(request):
    """Return a ``TextEncoder`` and a reference ``Tokenizer`` built from the same file."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(request.param))
    tokenizer.encode_special_tokens = True
    return TextEncoder(tokenizer.to_str().encode()), tokenizer


def _encode(encoder, texts):
    encoded = encoder.encode(pa.array(texts, pa.string()), 7)
    return [ids.tolist() for ids in np.split(encoded.ids, encoded.bounds[1:-1])]


@hypothesis.settings(max_examples=300, deadline=None, derandomize=True, database=None)
@hypothesis.given(st.lists(ANY_TEXT, min_size=1, max_size=6))
@hypothesis.example([text or "" for text in EDGE_CASE_TEXTS])
def test_token_ids_match_full_text_encoding(pair, texts):
    encoder, tokenizer = pair
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert _encode(encoder, texts) == expected


@hypothesis.settings(deadline=None, derandomize=True, database=None)
@hypothesis.given(st.lists(ANY_TEXT, max_size=6))
def test_words_are_split_on_ascii_whitespace(texts):
    words = split_words(pa.array(["sliced away", *texts])[1:])
    actual = [
        words.values[start:end].to_pylist()
        for start, end in zip(words.bounds, words.bounds[1:])
    ]
    assert actual == [words_of(text) for text in texts]


@pytest.mark.parametrize("limit", [("_MEMO_BYTES", 2_000), ("_MEMO_SLOTS", 7)])
def test_cache_limits_do_not_change_token_ids(monkeypatch, limit):
    monkeypatch.setattr(tokenizing, *limit)
    encoder = TextEncoder(Path(get_tokenizer_path("byte_bpe_50k.json")).read_bytes())
    texts = [generate_text(seed) for seed in range(6)]
    actual = [_encode(encoder, [text])[0] for text in texts]
    assert actual == reference_token_ids("byte_bpe_50k.json", texts, 7)


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=True)
    actual = _encode(TextEncoder(tokenizer.to_str().encode()), [generate_text(1), ""])
    assert actual == [[*tokenizer.encode(generate_text(1)).ids, 7], [7]]


def test_added_token_is_matched_inside_words():
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.add_tokens(["bade"])
    actual = _encode(TextEncoder(tokenizer.to_str().encode()), ["a gobadefi"])
    assert actual == [[*tokenizer.encode("a gobadefi").ids, 7]]


def test_sentences_end_after_terminal_punctuation_and_line_breaks():
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    texts = pa.array(["", "It is 3.5 km. Far?\nNo", "Go! Now"])
    encoded = TextEncoder(tokenizer.to_str().encode()).encode(
        texts, tokenizer.token_to_id("|")
    )
    sentences = list(
        map(tokenizer.decode, np.split(encoded.ids, encoded.sentence_ends))
    )
    assert sentences == ["|It is 3.5 km.", " Far?\n", "No|Go!", " Now|"]


@pytest.mark.parametrize(
    "sentences",
    [
        ["One\r\n", "Two\r\n", "Three"],
        ["Un café\n", "привет\n", "“Go.”", " Now"],
        ["語語。", "他說「好！」", "真的？", "是"],
        ["Stop.", " “Why?”", " No"],
    ],
    ids=["crlf", "not ascii", "cjk", "quotes"],
)
def test_sentence_boundaries_are_detected_within_segments(pair, sentences):
    encoder, tokenizer = pair
    encoded = encoder.encode(pa.array(["é。", "", *["".join(sentences)] * 2]), 7)
    for doc_start, doc_end in zip(encoded.bounds[2:], encoded.bounds[3:]):
        ends = [
            end - doc_start
            for end in encoded.sentence_ends
            if doc_start < end < doc_end
        ]
        actual = [
            ids.tolist() for ids in np.split(encoded.ids[doc_start : doc_end - 1], ends)
        ]
        assert actual == [
            tokenizer.encode(sentence, add_special_tokens=False).ids
            for sentence in sentences
        ]


@pytest.mark.parametrize("whole_texts", [False, True])
def test_paragraph_break_starts_new_sentence(whole_texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=whole_texts)
    encoded = TextEncoder(tokenizer.to_str().encode()).encode(
        pa.array(["One.\n\nTwo more"]), 7
    )
    assert (
        tokenizer.decode(np.split(encoded.ids[:-1], encoded.sentence_ends)[-1])
        == "Two more"
    )


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    malformed_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert select_id_and_text(malformed_df).first().text == "a�b"


def test_id_ranges_are_balanced_ordered_and_independent_of_partitioning(spark):
    docs = spark.range(20_000).selectExpr("id * id - 9 AS doc_id")
    ranges = IdRanges.fit(docs, 1_000)
    assert ranges == IdRanges.fit(docs.repartition(7), 1_000)
    ids, range_indices = (
        docs.select("*", ranges.number(col("doc_id"))).toPandas().to_numpy().T
    )
    np.testing.assert_array_equal(range_indices, np.searchsorted(ranges.cuts, ids))
    assert len(ranges) == 20 and np.bincount(range_indices).max() < 2_000
