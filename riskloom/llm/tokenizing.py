"""Tokenize blocks of texts, caching results so each distinct word is encoded only once."""

from __future__ import annotations

import os
import pickle
import re
from collections.abc import Callable
from functools import cached_property, partial
from itertools import pairwise
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from riskloom.llm.texts import (
    build_byte_mask,
    factorize,
    to_arrow_strings,
    get_utf8_buffers,
)
from riskloom.sources.files import read_bytes

ID_LIST_TYPE = pa.list_(pa.uint32())
_MEMO_BYTES = 64 << 20
_MEMO_SLOTS = 1 << 23
_SEGMENTS_PER_CALL = 10_000

_LETTER = build_byte_mask(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
# The Latin, Greek and Cyrillic letters.
_ALPHABETS = "".join(filter(str.isalpha, map(chr, range(0x530))))
_PUNCTUATION = build_byte_mask(b".,;:!?#$%&*")
_VISIBLE_ASCII = build_byte_mask(range(0x21, 0x7F))
# All non-ASCII whitespace starts with one of the four UTF-8 lead bytes excluded here.
_VISIBLE_LEAD_BYTE = build_byte_mask(set(range(0x21, 0x100)) - {0xC2, 0xE1, 0xE2, 0xE3})
# Synthetic text with every kind of segment boundary, used to check tokenizer compatibility.
_PROBE_TEXT = "It's 3.5 km, no?  Yes!!\nNo; A&B e.g. café: #1 x*y\n\n ÉTÉ\tand 語 50% or US$.\nEnd "

_CLOSING_PUNCTUATION = "|".join(map(re.escape, ")]»”’」』）】》"))
# Maps each group of sentence-ending characters to the regex for what follows them.
_SENTENCE_TERMINATORS = {
    "\n\v\f\x85\u2028\u2029": "",
    "\r": "\n?",
    ".!?…।؟۔": f"(?:[\"']|{_CLOSING_PUNCTUATION})*(?=[ \t])",
    "。｡！？": f"(?:。|｡|！|？|{_CLOSING_PUNCTUATION})*",
}
_SENTENCE_END = re.compile(
    "|".join(
        re.escape(char) + suffix
        for chars, suffix in _SENTENCE_TERMINATORS.items()
        for char in chars
    ).encode()
)


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def serialize_token_ids(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split token ids at ``bounds`` and serialize each slice as little-endian uint32 bytes."""
    return to_arrow_strings(ids.astype("<u4", copy=False), bounds, pa.binary())


def broadcast_to_workers(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast ``value`` so that each worker reuses one copy across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Unpickles as the wrapped value. A plain broadcast would need riskloom on the executors."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


class SegmentCache:
    """Per-worker cache of each encoded segment's token ids, cleared when full.

    The cache is direct-mapped: a segment's checksum selects a slot, which points to the segment
    most recently stored there. On a collision, the segment is encoded again.
    """

    def __init__(self, encode: Callable[[pa.Array], pa.ListArray]) -> None:
        self._encode = encode
        self._forget()

    def ids(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all segments and each segment's offsets."""
        if self._segments.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._forget()
        codes, distinct = factorize(segments)
        segment_bytes = distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        slots = np.fromiter(map(crc32, segment_bytes), np.int64) % _MEMO_SLOTS
        indices = self._places[slots]
        misses = np.flatnonzero(pc.not_equal(self._segments.take(indices), distinct))
        indices[misses] = len(self._segments) + np.arange(len(misses))
        self._remember(distinct.take(misses))
        self._places[slots] = indices
        id_lists = self._ids.take(indices).take(codes)
        return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy().astype(
            np.int64
        )

    def _remember(self, segments: pa.Array) -> None:
        starts = range(0, len(segments), _SEGMENTS_PER_CALL)
        id_lists = [
            self._encode(segments.slice(start, _SEGMENTS_PER_CALL)) for start in starts
        ]
        self._ids = pa.concat_arrays([self._ids, *id_lists])
        self._segments = pa.concat_arrays([self._segments, segments])

    def _forget(self) -> None:
        self._segments, self._ids = pa.array([""]), pa.array([[]], ID_LIST_TYPE)
        self._places = np.zeros(_MEMO_SLOTS, np.int32)


class EncodedBatch(NamedTuple):
    """Token ids for a batch of texts, with per-text offsets and sentence boundaries."""

    ids: np.ndarray
    bounds: np.ndarray
    find_sentence_ends: Callable[[], np.ndarray]

    @property
    def sentence_ends(self) -> np.ndarray:
        """The ascending offsets into ``ids`` where sentences end, computed on demand."""
        return self.find_sentence_ends()


class TextEncoder:
    """A ``tokenizers`` wrapper that adds no special tokens and treats their names as plain text.

    Most tokenizers never merge across a space, a line break or the boundary between a letter and a
    punctuation mark. Texts are split at those points, and only uncached segments are tokenized. If
    splitting changes the token ids of a probe text, whole texts are tokenized instead.
    """

    def __init__(self, tokenizer_json: bytes) -> None:
        self._definition = tokenizer_json

    @classmethod
    def broadcast(cls, spark: SparkSession, path: str) -> Broadcast[TextEncoder]:
        """Broadcast the tokenizer file at ``path``; each worker keeps its own cache."""
        return broadcast_to_workers(spark, cls(read_bytes(spark, path)))

    @cached_property
    def largest_id(self) -> int:
        """The largest token id in the vocabulary."""
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array, eos_id: int) -> EncodedBatch:
        """Encode each text and append ``eos_id`` to it."""
        data, text_bounds = get_utf8_buffers(texts)
        segment_bounds = (
            _find_word_boundaries(data, text_bounds)
            if self._splits_words
            else np.unique(text_bounds)
        )
        ids, token_offsets = self._memo.ids(to_arrow_strings(data, segment_bounds))
        bounds = token_offsets[np.searchsorted(segment_bounds, text_bounds)]
        return EncodedBatch(
            np.insert(ids, bounds[1:], eos_id),
            bounds + np.arange(len(bounds)),
            partial(
                self._sentence_places, data, text_bounds, segment_bounds, token_offsets
            ),
        )

    def _sentence_places(
        self,
        data: np.ndarray,
        text_bounds: np.ndarray,
        segment_bounds: np.ndarray,
        token_offsets: np.ndarray,
    ) -> np.ndarray:
        """Return the offset after each sentence's last token, counting earlier texts' EOS ids."""
        ends = _sentence_ends(data, text_bounds)
        segment_indices = np.searchsorted(segment_bounds, ends, "right") - 1
        token_ends = token_offsets[segment_indices]
        byte_offsets = ends - segment_bounds[segment_indices]
        if (is_interior := byte_offsets > 0).any():
            token_ends[is_interior] += self._tokens_before(
                to_arrow_strings(data, segment_bounds),
                segment_indices[is_interior],
                byte_offsets[is_interior],
            )
        return np.unique(token_ends + np.searchsorted(text_bounds[1:], ends, "right"))

    def _tokens_before(
        self, segments: pa.Array, segment_indices: np.ndarray, at: np.ndarray
    ) -> np.ndarray:
        """Count the tokens in segment ``segment_indices[i]`` that start before byte ``at[i]``."""
        unique_indices, inverse = np.unique(segment_indices, return_inverse=True)
        codes, distinct = factorize(segments.take(unique_indices))
        starts, first_tokens, n_chars = [], [], 0
        for segment in distinct.tolist():
            offsets = self._tokenizer.encode(segment, add_special_tokens=False).offsets
            first_tokens.append(len(starts))
            starts += [n_chars + start for start, _ in offsets]
            n_chars += len(segment)
        # The tokenizer's offsets count characters, not bytes.
        (data, bounds), query_codes = get_utf8_buffers(distinct), codes[inverse]
        char_offsets = np.searchsorted(
            np.flatnonzero(data & 0xC0 != 0x80), bounds[query_codes] + at
        )
        return (
            np.searchsorted(np.sort(starts), char_offsets)
            - np.array(first_tokens)[query_codes]
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _memo(self) -> SegmentCache:
        return SegmentCache(
            self._encode_segments if self._splits_words else self._encode_each
        )

    @cached_property
    def _splits_words(self) -> bool:
        probe = pa.array([_PROBE_TEXT])
        data, bounds = get_utf8_buffers(probe)
        encoded_segments = self._encode_segments(
            to_arrow_strings(data, _find_word_boundaries(data, bounds))
        )
        return encoded_segments.flatten() == self._encode_each(probe).flatten()

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encode = self._tokenizer.encode
        return pa.array(
            [encode(t, add_special_tokens=False).ids for t in texts.tolist()],
            ID_LIST_TYPE,
        )

    def _encode_segments(self, segments: pa.Array) -> pa.ListArray:
        """Encode like ``_encode_each``, but pass alphabetic words directly to the model."""
        if not self._spelling:
            return self._encode_each(segments)
        letters = "".join(map(chr, self._spelling)).replace(" ", "")
        is_word = np.asarray(pc.match_substring_regex(segments, f"^ [{letters}]+$"))
        tokenize = self._tokenizer.model.tokenize
        ids = []
        bounds = [0]
        for word in segments.filter(is_word).to_numpy(zero_copy_only=False):
            ids += [token.id for token in tokenize(word.translate(self._spelling))]
            bounds.append(len(ids))
        encoded_words = pa.ListArray.from_arrays(bounds, pa.array(ids, pa.uint32()))
        combined = pa.concat_arrays(
            [self._encode_each(segments.filter(~is_word)), encoded_words]
        )
        return combined.take(np.argsort(np.argsort(is_word, kind="stable")))

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """A translation table from a word's leading space and letters to the model's input.

        Normalization and pre-tokenization cost several times as much as the model, and for an
        alphabetic word they reduce to this table. It is empty for tokenizers where they do not.
        """
        tokenizer = self._tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if tokenizer.pre_tokenizer is None or not all(
            token.special for token in added_tokens
        ):
            return {}

        def pre_tokenize(text: str) -> list[str]:
            normalized = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer
                else text
            )
            return [
                part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            ]

        space_prefix = "".join(pre_tokenize(" a")).removesuffix("a")
        letters = [
            letter for letter in _ALPHABETS if len(pre_tokenize(f" {letter}a")) == 1
        ]
        table = {
            ord(letter): pre_tokenize(f" {letter}a")[0][len(space_prefix) : -1]
            for letter in letters
        }
        table[ord(" ")] = space_prefix
        probe = " " + "".join(letters + letters[::-1])
        return (
            table if letters and pre_tokenize(probe) == [probe.translate(table)] else {}
        )


def _find_word_boundaries(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return byte offsets that no token spans: text bounds, word breaks and single line breaks."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_bounds] = True
    candidates = 1 + np.flatnonzero(data[1:-1] < ord("@"))
    prev_byte = data[candidates - 1]
    curr_byte = data[candidates]
    next_byte = data[candidates + 1]
    word_follows = _VISIBLE_LEAD_BYTE[next_byte] & ~is_boundary[candidates + 1]
    is_line_break = (curr_byte == ord("\n")) & _VISIBLE_ASCII[prev_byte] & word_follows
    is_boundary[
        candidates[
            (curr_byte == ord(" ")) & word_follows
            | _PUNCTUATION[curr_byte] & _LETTER[prev_byte]
            | is_line_break
        ]
    ] = True
    is_boundary[candidates[is_line_break] + 1] = True
    return np.flatnonzero(is_boundary)


def _sentence_ends(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return the byte offsets where sentences end, excluding text boundaries.

    A sentence ends after a line break, or after a terminator and any closing punctuation.
    """
    find_matches = partial(_SENTENCE_END.finditer, data.tobytes())
    ends = [
        match.end()
        for span in pairwise(text_bounds.tolist())
        for match in find_matches(*span)
    ]
    return np.array(ends, np.int64)[~np.isin(ends, text_bounds)]
