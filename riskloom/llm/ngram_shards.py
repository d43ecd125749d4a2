"""Encoding, partitioning and serialisation of word n-grams.

The vocabulary is unbounded. The most frequent words are encoded as 16-bit ids; every other word
uses the id ``RARE``, with a 40-bit hash in the higher bits. An n-gram array has one row of codes
per word position, with the predicted word last.

N-grams are shuffled as bundles: one compressed row per text block and shard. This takes a few
bytes per n-gram, compared with dozens for one row per n-gram.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, isnotnull
from xxhash import xxh64_intdigest

from riskloom.llm import ragged
from riskloom.llm.texts import factorize, split_words, iter_text_blocks

ID_BITS = 16
ID_MASK = (1 << ID_BITS) - 1
START, END, RARE = range(3)
_FIRST_WORD_ID = 3
_HASH_BYTES = 5
_TRIM_CHARS = ".,;:\"'()"
# Fibonacci hashing constant (2**64 / golden ratio), which spreads out consecutive integers.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WordCodes:
    """A vocabulary of the most frequent words, with ids following ``START``, ``END`` and ``RARE``.

    ``counts`` holds the number of times each id precedes another token.
    """

    words: pa.Array
    counts: np.ndarray

    @classmethod
    def fit(cls, texts: DataFrame, vocab_size: int) -> WordCodes:
        """Count the words in the ``text`` column and assign at most ``vocab_size`` ids."""
        observation = Observation()
        top_words = (
            texts.mapInArrow(_count_words, "word string, count long")
            .groupBy("word")
            .agg(F.sum("count").alias("count"))
            .observe(observation, F.sum("count").alias("tokens"))
            .orderBy(isnotnull("word"), desc("count"), "word")
            .limit(vocab_size - _FIRST_WORD_ID + 1)
            .toArrow()
        )
        if not len(top_words):
            return cls(pa.array([], pa.string()), np.zeros(_FIRST_WORD_ID, np.int64))
        # The first row has a null word and holds the number of texts.
        words = top_words["word"].combine_chunks()[1:]
        counts = top_words["count"].to_numpy()
        return cls(
            words, np.insert(counts, 1, [0, observation.get["tokens"] - counts.sum()])
        )

    def ngrams(self, texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram ending at each word and end token, along with per-text offsets."""
        form_ids, normalised_words, offsets = _tokenize_and_normalise(texts)
        ngrams = np.empty((order, len(form_ids) + len(texts)), np.uint64)
        ngrams[-1] = np.insert(
            self._codes(normalised_words)[form_ids], offsets[1:], END
        )
        offsets = offsets + np.arange(len(offsets))
        for row in reversed(range(order - 1)):
            ngrams[row, 1:] = ngrams[row + 1, :-1]
            ngrams[row, offsets[:-1]] = START
        return ngrams, offsets

    def _codes(self, words: pa.Array) -> np.ndarray:
        indices = pc.index_in(words, self.words).fill_null(RARE - _FIRST_WORD_ID)
        codes = (indices.to_numpy() + _FIRST_WORD_ID).astype(np.uint64)
        is_rare = codes == RARE
        rare_words = (
            words.filter(is_rare).cast(pa.binary()).to_numpy(zero_copy_only=False)
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, rare_words), np.uint64, len(rare_words)
        )
        codes[is_rare] |= hashes >> 8 * (8 - _HASH_BYTES) << ID_BITS
        return codes


class NgramPartitioner:
    """Partitions n-grams into evenly loaded ``shards`` by their last two context words.

    Each word id gets a key range proportional to its frequency, and the key space is split into
    equal shards. A context maps into its last word's range, at an offset determined by the previous
    word, or by the last word's hash if it is rare. A frequent word therefore spans many shards,
    while all n-grams with the same two-word context share a shard.

    Any number of rare words can follow a frequent word, so bigrams that end in a rare word are
    partitioned by that word across the additional ``rare_shards``.
    """

    def __init__(self, codes: WordCodes, words_per_shard: int) -> None:
        self._widths = np.maximum(codes.counts, 1)
        self._bounds = ragged.lengths_to_offsets(self._widths)
        self.words_per_shard = words_per_shard
        self.shards = int(self._bounds[-1] - 1) // words_per_shard + 1
        num_rare_shards = int(codes.counts[RARE]) // words_per_shard + 1
        self.rare_shards = range(self.shards, self.shards + num_rare_shards)

    def by_context(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram's shard. Bigrams with a frequent context word use its first shard."""
        context_ids = extract_word_ids(ngrams[-2])
        hash_keys = np.where(
            context_ids == RARE, ngrams[-2], ngrams[-3] if len(ngrams) > 2 else 0
        )
        offsets = (
            (hash_keys * _HASH_MULTIPLIER >> 32) / 2**32 * self._widths[context_ids]
        )
        return (
            self._bounds[context_ids] + offsets.astype(np.int64)
        ) // self.words_per_shard

    def by_rare_word(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the rare-word shard for the last word of each n-gram."""
        return self.shards + (ngrams[-1] >> ID_BITS).view(np.int64) % len(
            self.rare_shards
        )

    def last_readers(self, bigrams: np.ndarray, shard: int) -> np.ndarray:
        """Return the last shard whose n-grams back off to each bigram of a context shard."""
        context_ids = extract_word_ids(bigrams[0])
        last_shards = (self._bounds[context_ids + 1] - 1) // self.words_per_shard
        return np.where(context_ids == RARE, shard, last_shards)


def split(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct shard in ``shards`` with its indices in ascending order."""
    sort_indices = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    for start, end in pairwise(ragged.find_run_offsets(shards[sort_indices])):
        yield int(shards[sort_indices[start]]), sort_indices[start:end]


def extract_word_ids(codes: np.ndarray) -> np.ndarray:
    """Return the word ids in ``codes`` by masking out the hash bits."""
    return (codes & ID_MASK).view(np.int64)


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each n-gram, used as its key within a task."""
    keys = np.zeros(ngrams.shape[1], np.uint64)
    for codes in ngrams:
        keys ^= codes
        keys *= _HASH_MULTIPLIER
        keys ^= keys >> 29
    return keys


def count_distinct_ngrams(
    ngrams: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams with their counts, or their summed ``weights`` if given."""
    group_ids, keys = pd.factorize(hash_ngrams(ngrams))
    unique_indices = np.empty(len(keys), np.int64)
    unique_indices[group_ids] = np.arange(len(group_ids))
    return ngrams.take(unique_indices, axis=1), np.bincount(group_ids, weights).astype(
        np.int64
    )


def pack_ints(values: np.ndarray) -> bytes:
    """Compress 64-bit integers one byte plane at a time, omitting unused high bytes."""
    values = values.astype("<u8")
    width = max(int(values.max(initial=0)).bit_length() + 7, 8) // 8
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T[:width])
    stream = zstandard.ZstdCompressor(level=1).compressobj(planes.size)
    blocks = [
        stream.compress(p) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for p in planes
    ]
    return b"".join([bytes([width]), *blocks, stream.flush()])


def unpack_ints(packed: bytes) -> np.ndarray:
    """Decode the output of ``pack_ints`` as signed 64-bit integers."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return _bytes_to_ints(planes.T).view(np.int64)


def pack_ngrams(ngrams: np.ndarray) -> dict[str, bytes]:
    """Pack n-grams into a bundle's ``ids`` and ``hashes`` columns, preserving their order."""
    return {
        "ids": pack_ints(_concat_ids(ngrams)),
        "hashes": _pack_rare_word_hashes(ngrams),
    }


def unpack_ngrams(bundle: dict, order: int) -> np.ndarray:
    """Decode the n-grams packed by ``pack_ngrams``."""
    return _reconstruct_ngrams(unpack_ints(bundle["ids"]), bundle["hashes"], order)


def pack_counts(ngrams: np.ndarray, counts: np.ndarray) -> dict[str, bytes]:
    """Pack n-grams and their ``counts`` into a bundle, sorting by id to keep the deltas small."""
    ids = _concat_ids(ngrams)
    sort_indices = np.argsort(ids)
    return {
        "ids": pack_ints(np.diff(ids[sort_indices], prepend=np.uint64(0))),
        "hashes": _pack_rare_word_hashes(ngrams.take(sort_indices, axis=1)),
        "counts": pack_ints(counts[sort_indices]),
    }


def unpack_counts(bundle: dict, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode the n-grams and counts packed by ``pack_counts``."""
    ngrams = _reconstruct_ngrams(
        np.cumsum(unpack_ints(bundle["ids"])), bundle["hashes"], order
    )
    return ngrams, unpack_ints(bundle["counts"])


def merge_counts(bundles: Iterable[dict], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams in ``bundles`` and their total counts.

    Merging is incremental, so memory scales with the number of distinct n-grams, not of bundles.
    """
    chunks = [(np.empty((order, 0), np.uint64), np.empty(0, np.int64))]
    num_pending = 0
    for bundle in bundles:
        chunks.append(unpack_counts(bundle, order))
        num_pending += len(chunks[-1][1])
        if num_pending > 3 * len(chunks[0][1]):
            chunks = [count_distinct_ngrams(*drain(chunks))]
            num_pending = 0
    return count_distinct_ngrams(*drain(chunks))


def drain(chunks: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Concatenate corresponding arrays in ``chunks`` and clear the list to free the originals."""
    concatenated = (
        chunks[0] if len(chunks) == 1 else tuple(map(np.hstack, zip(*chunks)))
    )
    chunks.clear()
    return concatenated


def _concat_ids(ngrams: np.ndarray) -> np.ndarray:
    packed_ids = np.zeros(ngrams.shape[1], np.uint64)
    for codes in ngrams:
        packed_ids = packed_ids << ID_BITS | codes & ID_MASK
    return packed_ids


def _pack_rare_word_hashes(ngrams: np.ndarray) -> bytes:
    """Pack the hashes of all rare words. Compression only helps when a word repeats."""
    hashes = (
        ngrams.take(np.flatnonzero(extract_word_ids(ngrams) == RARE)) >> ID_BITS
    ).astype("<u8")
    hash_bytes = hashes.view(np.uint8).reshape(-1, 8)[:, :_HASH_BYTES].tobytes()
    short_match_params = zstandard.ZstdCompressionParameters.from_level(
        1, min_match=4, window_log=24, hash_log=20
    )
    return zstandard.ZstdCompressor(compression_params=short_match_params).compress(
        hash_bytes
    )


def _reconstruct_ngrams(
    packed_ids: np.ndarray, hashes: bytes, order: int
) -> np.ndarray:
    shifts = np.arange(order, dtype=np.uint64)[::-1, None] * ID_BITS
    ngrams = packed_ids.view(np.uint64) >> shifts
    ngrams &= ID_MASK
    hash_bytes = np.frombuffer(zstandard.decompress(hashes), np.uint8).reshape(
        -1, _HASH_BYTES
    )
    ngrams.put(
        np.flatnonzero(ngrams == RARE), _bytes_to_ints(hash_bytes) << ID_BITS | RARE
    )
    return ngrams


def _bytes_to_ints(byte_rows: np.ndarray) -> np.ndarray:
    """Decode rows of at most eight bytes as little-endian integers."""
    padded = np.zeros((len(byte_rows), 8), np.uint8)
    for i, plane in enumerate(byte_rows.T):
        padded[:, i] = plane
    return padded.view("<u8").ravel()


def _tokenize_and_normalise(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return each word's surface-form id, the normalised word for each form, and per-text offsets."""
    words = split_words(texts)
    form_ids, surface_forms = factorize(words.values)
    return (
        form_ids,
        pc.ascii_trim(pc.utf8_lower(surface_forms), _TRIM_CHARS),
        words.bounds,
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        form_ids, normalised_words, _ = _tokenize_and_normalise(block["text"])
        words = pa.concat_arrays([normalised_words, pa.nulls(1, pa.string())])
        yield pa.record_batch(
            {"word": words, "count": np.append(np.bincount(form_ids), len(block))}
        )
