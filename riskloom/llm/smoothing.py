"""Modified Kneser-Ney smoothing (Chen and Goodman, 1998) of a single task's n-gram counts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from riskloom.llm import ragged
from riskloom.llm.ngram_shards import (
    RARE,
    count_distinct_ngrams,
    extract_word_ids,
    hash_ngrams,
)

# Discounts for counts of 0, 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)


def compute_count_of_counts(counts: np.ndarray) -> np.ndarray:
    """Return how many of the counts are 1, 2, 3, 4 and 5+."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:]


def estimate_discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from one n-gram order's count-of-counts."""
    frequencies = count_of_counts[:4]
    counts = np.arange(1, 4)
    if frequencies.all():
        scale = frequencies[0] / (frequencies[0] + 2 * frequencies[1])
        discounts = counts - (counts + 1) * scale * frequencies[1:] / frequencies[:-1]
        if (discounts > 0).all():
            return np.append(0, discounts)
    return np.array(FALLBACK_DISCOUNTS)


def get_discount(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    """Return the discount to subtract from each count."""
    return discounts[np.minimum(counts, 3)]


@dataclass(frozen=True)
class ModelSummary:
    """Model statistics shared by all tasks. Each array has at most one value per 16-bit id.

    ``discounts`` has one row per n-gram order. ``preceded`` holds continuation counts: the number
    of distinct bigrams ending in each id. For bigrams starting with a frequent word, ``totals``
    sums the counts and ``freed`` sums the discounts. ``word_spectrum`` is the count-of-counts of
    all words' continuation counts.
    """

    discounts: np.ndarray
    preceded: np.ndarray
    totals: np.ndarray
    freed: np.ndarray
    word_spectrum: np.ndarray

    def unigrams(self, continuation_counts: np.ndarray) -> np.ndarray:
        """Return unigram probabilities for the given continuation counts, which may be zero."""
        count_of_counts = self.word_spectrum
        if not count_of_counts.any():
            return np.full(len(continuation_counts), 0.5)
        # Spread the discounted mass uniformly over all known words plus one unknown word.
        uniform_mass = (
            count_of_counts
            @ get_discount(np.arange(1, 6), self.discounts[1])
            / (count_of_counts.sum() + 1)
        )
        return (
            continuation_counts
            - get_discount(continuation_counts, self.discounts[1])
            + uniform_mass
        ) / self.preceded.sum()


class _NgramLookup:
    """Maps distinct n-grams to values, with a default for missing n-grams.

    The keys are uniformly distributed hashes. Once sorted, a key's leading bits locate it to within
    a few positions, which takes less than half the memory of a hash table.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: float) -> None:
        # Append the maximum key as a sentinel so that every search terminates.
        self._keys = np.append(keys, ~np.uint64(0))
        self._keys.sort()
        self._shift = 64 - len(self._keys).bit_length()
        self._starts = ragged.lengths_to_offsets(
            np.bincount(self._leading(self._keys))
        ).astype(np.int32)
        self.values = np.append(values[np.argsort(keys)], missing)

    def __getitem__(self, ngrams: np.ndarray) -> np.ndarray:
        return self.values[self.places(ngrams)]

    def places(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram's index in ``values``, or -1 if it is missing."""
        keys = hash_ngrams(ngrams)
        indices = self._starts[self._leading(keys)].astype(np.int64)
        pending = np.flatnonzero(self._keys[indices] < keys)
        while len(pending):
            indices[pending] += 1
            pending = pending[self._keys[indices[pending]] < keys[pending]]
        return np.where(
            (self._keys[indices] == keys) & (indices < len(self._keys) - 1), indices, -1
        )

    def _leading(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> self._shift).view(np.int64)


class ContextShard:
    """N-gram counts for a subset of contexts, indexed for joining with requests."""

    def __init__(self, summary: ModelSummary) -> None:
        self._summary = summary
        self._unigrams = summary.unigrams(summary.preceded)
        self._unigrams[RARE] = 0
        totals = summary.totals
        self._handed_down = np.where(
            totals > 0, summary.freed / np.maximum(totals, 1), 1
        )
        self._orders: dict[int, tuple[_NgramLookup, _NgramLookup]] = {}

    def add(self, ngrams: np.ndarray, counts: np.ndarray) -> None:
        """Add all of the shard's n-grams of one order."""
        discounted_probs, backoff_lookup = self._shares(ngrams, counts)
        self._orders[len(ngrams)] = (
            _NgramLookup(hash_ngrams(ngrams), discounted_probs, 0),
            backoff_lookup,
        )

    def _shares(
        self, ngrams: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, _NgramLookup]:
        """Compute each n-gram's discounted probability and each context's backoff weight."""
        keys, context_indices = np.unique(hash_ngrams(ngrams[:-1]), return_inverse=True)
        discounts = get_discount(counts, self._summary.discounts[len(ngrams)])
        totals = np.bincount(context_indices, counts)
        backoff_weights = np.bincount(context_indices, discounts) / totals
        if len(ngrams) == 2:
            # This shard has only some of a frequent word's bigrams, so use the summary instead.
            is_frequent = extract_word_ids(ngrams[0]) != RARE
            totals[context_indices[is_frequent]] = self._summary.totals[
                ngrams[0, is_frequent]
            ]
            backoff_weights[context_indices[is_frequent]] = 1
        discounted_probs = (counts - discounts) / totals[context_indices]
        del context_indices, discounts, totals
        return discounted_probs, _NgramLookup(keys, backoff_weights, 1)

    def interpolate(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interpolated probability of each n-gram's last word and its unigram weight.

        For a rare word, the caller must still add this weight times ``RareWordShard.remainder``.
        """
        weights = self._handed_down[extract_word_ids(ngrams[-2])]
        probabilities = weights * self._unigrams[extract_word_ids(ngrams[-1])]
        # An n-gram was seen only if its suffix was, which this shard cannot check for rare words.
        candidates = np.arange(len(weights))
        is_rare = extract_word_ids(ngrams[-1]) == RARE
        for order, (prob_lookup, backoff_lookup) in sorted(self._orders.items()):
            backoff_weights = backoff_lookup[ngrams[-order:-1]]
            probabilities *= backoff_weights
            weights *= backoff_weights
            indices = prob_lookup.places(ngrams[-order:].take(candidates, axis=1))
            probabilities[candidates] += prob_lookup.values[indices]
            candidates = candidates[(indices >= 0) | is_rare[candidates]]
        return probabilities, weights


class RareWordShard:
    """All bigrams ending in a subset of the rare words, indexed for joining with requests."""

    def __init__(
        self, summary: ModelSummary, bigrams: np.ndarray, counts: np.ndarray
    ) -> None:
        words, continuation_counts = count_distinct_ngrams(bigrams[1:])
        unigram_probs = summary.unigrams(np.append(continuation_counts, 0))
        self._unigrams = _NgramLookup(
            hash_ngrams(words), unigram_probs[:-1], unigram_probs[-1]
        )
        has_frequent_context = extract_word_ids(bigrams[0]) != RARE
        bigrams = bigrams[:, has_frequent_context]
        counts = counts[has_frequent_context]
        discounted_counts = counts - get_discount(counts, summary.discounts[2])
        self._bigrams = _NgramLookup(
            hash_ngrams(bigrams), discounted_counts / summary.freed[bigrams[0]], 0
        )

    def remainder(self, bigrams: np.ndarray) -> np.ndarray:
        """Return the probability term that ``ContextShard`` omits, divided by the unigram weight."""
        return self._unigrams[bigrams[1:]] + self._bigrams[bigrams]
