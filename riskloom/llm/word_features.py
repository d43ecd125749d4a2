"""Word and character n-gram feature extraction, and vocabulary selection."""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm import ragged
from riskloom.llm.texts import factorize, split_words, get_utf8_buffers

FREQUENT_FEATURES = 256
MAX_DISCRIMINATIVE_FEATURES = 16_384
# Minimum G statistic for a feature to count as discriminative for label 1. About one feature in a
# million reaches this value by chance.
MIN_SIGNIFICANCE = 24.0

_WORD_BATCH_BYTES = 1 << 18
_NUM_SKETCHES = 4


class WordFeatures(NamedTuple):
    """Embedding row indices, in two segments per word: the word, then its character n-grams."""

    rows: np.ndarray
    bounds: np.ndarray

    def of_words(self, word_ids: np.ndarray) -> WordFeatures:
        """Return the features for the given word IDs."""
        segment_ids = (2 * word_ids[:, None] + [0, 1]).ravel()
        starts = self.bounds[segment_ids]
        lengths = self.bounds[segment_ids + 1] - starts
        return WordFeatures(
            self.rows[ragged.concat_ranges(starts, lengths)],
            ragged.lengths_to_offsets(lengths),
        )


class WordTable(NamedTuple):
    """Tokenised texts: ``numbers`` indexes the unique ``spellings``; ``bounds`` delimits texts."""

    numbers: np.ndarray
    bounds: np.ndarray
    spellings: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> WordTable:
        """Tokenise texts into lowercase words, stripping leading and trailing punctuation."""
        words = split_words(texts)
        token_ids, tokens = factorize(words.values)
        word_ids, unique_words = factorize(
            pc.ascii_trim(pc.utf8_lower(tokens), string.punctuation)
        )
        return cls(word_ids[token_ids], words.bounds, unique_words)

    def features(self, vocabulary: np.ndarray, num_buckets: int) -> WordFeatures:
        """Map the features of each unique word to embedding rows.

        Features whose hashes are in ``vocabulary`` use their vocabulary index. The rest are hashed
        into the ``num_buckets`` rows that follow the vocabulary.
        """
        rows = [np.empty(0, np.int32)]
        lengths = [np.empty(0, np.int64)]
        for hashes, offsets in self.hashed_features():
            vocab_rows = pc.index_in(hashes, pa.array(vocabulary))
            bucket_rows = len(vocabulary) + (_mix64(hashes) % num_buckets).astype(
                np.int32
            )
            rows.append(pc.coalesce(vocab_rows, pa.array(bucket_rows)).to_numpy())
            lengths.append(np.diff(offsets))
        return WordFeatures(
            np.concatenate(rows), ragged.lengths_to_offsets(np.concatenate(lengths))
        )

    def hashed_features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield feature hashes and their segment offsets for each batch of unique words.

        A word's n-grams are its prefixes and byte trigrams.
        """
        for batch in ragged.iter_batch_slices(
            get_utf8_buffers(self.spellings)[1], _WORD_BATCH_BYTES
        ):
            data, offsets = get_utf8_buffers(self.spellings[batch])
            lengths = np.diff(offsets)
            byte_values = data.astype(np.uint64)
            word_starts = np.repeat(offsets[:-1], lengths)
            positions = (np.arange(len(data)) - word_starts).astype(np.uint64)
            cum_hashes = np.append(
                np.uint64(0), np.cumsum(_mix64(positions << 8 | byte_values))
            )
            trigrams = byte_values | np.roll(byte_values, 1) * (positions > 0) << 8
            trigrams |= np.roll(byte_values, 2) * (positions > 1) << 16
            ngrams = np.column_stack(
                [cum_hashes[1:] - cum_hashes[word_starts], trigrams]
            ).ravel()
            word_hashes = _mix64(np.diff(cum_hashes[offsets]))
            segment_lengths = np.column_stack(
                [np.ones_like(lengths), 2 * lengths]
            ).ravel()
            yield np.insert(
                ngrams, 2 * offsets[:-1], word_hashes
            ), ragged.lengths_to_offsets(segment_lengths)


def deduplicate_documents(words: WordTable) -> np.ndarray:
    """Return the indices of texts that contain words, excluding near-duplicates.

    Near-duplicates would make their rare words look discriminative. Texts are near-duplicates if
    both MinHash values of their word bigrams match in any of ``_NUM_SKETCHES`` sketches.
    """
    non_empty_idx = np.flatnonzero(np.diff(words.bounds))
    word_ids = words.numbers.astype(np.uint64)
    bigrams = word_ids << 32 | np.roll(word_ids, 1)
    is_first = np.ones(len(non_empty_idx), bool)
    for _ in range(_NUM_SKETCHES):
        sketch = np.zeros(len(non_empty_idx), np.uint64)
        for _ in range(2):
            bigrams = _mix64(bigrams)
            sketch += np.minimum.reduceat(bigrams, words.bounds[non_empty_idx])
        is_first &= np.isin(
            np.arange(len(non_empty_idx)), np.unique(sketch, return_index=True)[1]
        )
    return non_empty_idx[is_first]


def select_features(
    words: WordTable, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select a vocabulary of the most frequent features and those discriminative for label 1.

    Returns the feature hashes and the log ratio of each feature's rates under the two labels, set
    to 0 for non-discriminative features. Each word is counted once per text.
    """
    num_words = len(words.spellings)
    doc_word_keys = np.sort(
        ragged.offsets_to_segment_ids(words.bounds) * num_words + words.numbers
    )
    doc_idx, word_ids = np.divmod(
        doc_word_keys[ragged.find_run_offsets(doc_word_keys)[:-1]], num_words
    )
    doc_freqs = np.column_stack(
        [
            np.bincount(word_ids[labels[doc_idx] == label], minlength=num_words)
            for label in (0, 1)
        ]
    )
    hashes = np.empty(0, np.uint64)
    counts = np.empty((0, 2), np.int64)
    batch_start = 0
    for batch_hashes, offsets in words.hashed_features():
        hashes = np.concatenate([hashes, batch_hashes])
        counts = np.concatenate(
            [
                counts,
                doc_freqs[batch_start + ragged.offsets_to_segment_ids(offsets) // 2],
            ]
        )
        order = np.argsort(hashes)
        run_offsets = ragged.find_run_offsets(hashes[order])
        hashes = hashes[order[run_offsets[:-1]]]
        counts = ragged.segment_sum(counts[order], run_offsets)
        batch_start += len(offsets) // 2
    class_priors = (doc_freqs.sum(axis=0) + 1) / (doc_freqs.sum() + 2)
    totals = counts.sum(axis=1)
    expected = np.outer(totals, class_priors)
    g_stats = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=1)
    log_ratios = np.diff(np.log(counts / class_priors + 1), axis=1)[:, 0]
    log_ratios[(g_stats < MIN_SIGNIFICANCE) | (log_ratios < np.log(10))] = 0
    discriminative_idx = np.argsort(-g_stats * (log_ratios > 0), kind="stable")[
        :MAX_DISCRIMINATIVE_FEATURES
    ]
    frequent_idx = np.argsort(-totals, kind="stable")[:FREQUENT_FEATURES]
    selected_idx = np.union1d(
        discriminative_idx[log_ratios[discriminative_idx] > 0], frequent_idx
    )
    return hashes[selected_idx], log_ratios[selected_idx]


def _mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 mixing function."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
