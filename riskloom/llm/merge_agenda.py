"""Byte-pair encoding (BPE) merges of characters into vocabulary pieces, in score order.

The highest-scoring adjacent pair merges first, with ties going to the leftmost. Each merge adds the
two resulting pairs as candidates. A single text of any length keeps its candidates in a heap. A
batch of short words uses one array row per word, so each merge step is vectorised across words.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa

from riskloom.llm import ragged

MAX_WORD_LENGTH = 32
_NO_SYMBOL = -1


def merge_symbols(text: str, costs: Mapping[str, float]) -> list[str]:
    """Split ``text`` into characters and merge adjacent pairs until none is in the vocabulary.

    ``costs`` maps each piece to its negated score. Heap entries invalidated by an earlier merge are
    skipped when popped.
    """
    length = len(text)
    # Symbols are indexed by start offset. ends[i] is the end offset, or 0 once merged leftwards.
    ends = list(range(1, length + 1))
    prev = list(range(-1, length))
    heap = [
        (cost, left, left + 1, left + 2)
        for left in range(length - 1)
        if (cost := costs.get(text[left : left + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, left, right, end = heappop(heap)
        if ends[left] != right or ends[right] != end:
            continue
        ends[left], ends[right], prev[end] = end, 0, left
        if left and (cost := costs.get(text[prev[left] : end])) is not None:
            heappush(heap, (cost, prev[left], left, end))
        if end < length and (cost := costs.get(text[left : ends[end]])) is not None:
            heappush(heap, (cost, left, end, ends[end]))
    return [text[start:end] for start, end in enumerate(ends) if end]


class WordMerger:
    """A vectorised ``merge_symbols`` for batches of words, operating on piece ``ids``."""

    def __init__(self, ids: Mapping[str, int], costs: Mapping[str, float]) -> None:
        self._characters = np.full(sys.maxunicode + 1, _NO_SYMBOL)
        # This sentinel sorts last and represents every pair that is not in the vocabulary.
        entries = [(sys.maxsize, _NO_SYMBOL, np.inf)]
        for piece, piece_id in ids.items():
            if len(piece) == 1:
                self._characters[ord(piece)] = piece_id
            for split_at in range(1, len(piece)):
                if piece[:split_at] in ids and piece[split_at:] in ids:
                    pair_key = ids[piece[:split_at]] << 32 | ids[piece[split_at:]]
                    entries.append((pair_key, piece_id, costs[piece]))
        self._pairs, self._pieces, self._costs = map(np.array, zip(*sorted(entries)))

    def merge(self, words: list[str]) -> tuple[np.ndarray, list[pa.ListArray]]:
        """Return the indices of the encoded words and their piece ids, in matching order.

        Words longer than ``MAX_WORD_LENGTH`` or with an out-of-vocabulary character are skipped.
        """
        lengths = np.fromiter(map(len, words), np.int64)
        offsets = ragged.lengths_to_offsets(lengths)
        char_ids = self._characters[
            np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        ]
        lengths[ragged.segment_sum(char_ids == _NO_SYMBOL, offsets) > 0] = 0
        encoded_indices, id_lists = [], []
        # Each row holds a word's symbols followed by _NO_SYMBOL and shrinks by one per merge.
        # Shorter words are added to the batch once the rows have shrunk to their length.
        word_indices = np.empty(0, np.int64)
        symbols = candidates = np.empty((0, MAX_WORD_LENGTH + 1), np.int64)
        for length in range(MAX_WORD_LENGTH, 0, -1):
            new_indices = np.flatnonzero(lengths == length)
            new_rows = np.full((len(new_indices), length + 1), _NO_SYMBOL)
            new_rows[:, :-1] = char_ids[offsets[new_indices, None] + np.arange(length)]
            word_indices = np.append(word_indices, new_indices)
            symbols = np.vstack([symbols, new_rows])
            candidates = np.vstack(
                [candidates, self._entries(new_rows, np.roll(new_rows, -1, axis=1))]
            )

            costs = self._costs[candidates]
            best = costs.argmin(axis=1)
            done = np.isinf(costs[np.arange(len(best)), best])
            ids = symbols[done, :-1].astype(np.uint32)
            encoded_indices.append(word_indices[done])
            id_lists.append(
                pa.ListArray.from_arrays(np.arange(len(ids) + 1) * length, ids.ravel())
            )
            word_indices = word_indices[~done]
            symbols, candidates = self._merge_at(
                best[~done], symbols[~done], candidates[~done]
            )
        return np.concatenate(encoded_indices), id_lists

    def _merge_at(
        self, positions: np.ndarray, symbols: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(positions))
        width = symbols.shape[1]
        pieces = self._pieces[candidates[rows, positions]]
        keep_mask = np.arange(width) != positions[:, None]
        symbols, candidates = (
            array[keep_mask].reshape(-1, width - 1) for array in (symbols, candidates)
        )
        symbols[rows, positions] = pieces
        candidates[rows, positions - 1] = self._entries(
            symbols[rows, positions - 1], pieces
        )
        candidates[rows, positions] = self._entries(
            pieces, symbols[rows, positions + 1]
        )
        return symbols, candidates

    def _entries(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left << 32 | right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(self._pairs[indices] == pair_keys, indices, -1)
