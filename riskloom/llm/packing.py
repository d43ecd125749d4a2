"""Pack documents, in order, into training sequences using dynamic programming."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
)

from riskloom.llm import ragged
from riskloom.llm.id_ranges import DOCUMENTS_PER_RANGE, range_partition_by_id
from riskloom.llm.texts import iter_text_blocks
from riskloom.llm.tokenizing import EncodedBatch, TextEncoder, serialize_token_ids

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " token_ids binary"
)
_SEQUENCE_BITS = 40


@dataclass(frozen=True)
class PackingCosts:
    """Maximum sequence length and penalties for splitting a document, in padding tokens.

    Cuts between documents have no penalty. A sentence is split only if it exceeds ``max_tokens``
    or ``mid_sentence_penalty``; for shorter sentences, padding is cheaper than splitting.
    """

    max_tokens: int = 2_048
    sentence_penalty: int = 16
    mid_sentence_penalty: int = 128

    def __post_init__(self) -> None:
        if (
            self.max_tokens < 1
            or not 0 <= self.sentence_penalty <= self.mid_sentence_penalty
        ):
            raise ValueError(
                "need max_tokens >= 1 and 0 <= sentence <= mid-sentence penalty"
            )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    costs: PackingCosts = PackingCosts(),
    documents_per_range: int = DOCUMENTS_PER_RANGE,
) -> DataFrame:
    """Tokenize documents and pack them into sequences in ``doc_id`` order.

    Returns one row per document piece: ``doc_id``, ``start`` (token offset in the document),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (token offset in the sequence) and
    ``token_ids`` (little-endian unsigned 32-bit integers). Each token belongs to exactly one piece.
    Sequence ids increase with ``doc_id`` but are not consecutive.

    Each id range is packed by one task, after a single shuffle of the texts. Cuts are optimal
    within each text block, and a block's incomplete sequence carries over to the next block.

    Empty or null text encodes to just ``eos_id``. All rows are packed, including those with null
    ids (sorted first) or duplicate ids (sorted by text).
    """
    encoder = TextEncoder.broadcast(docs.sparkSession, tokenizer_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = None
        for block in iter_text_blocks(batches):
            if buffer is None:
                buffer = _TokenBuffer(
                    block["id_range"][0].as_py() << _SEQUENCE_BITS, costs
                )
            else:
                yield buffer.take_sequences(more_follows=True)
            buffer.append(block["doc_id"], encoder.value.encode(block["text"], eos_id))
        if buffer is not None:
            yield buffer.take_sequences(more_follows=False)

    return range_partition_by_id(docs, documents_per_range).mapInArrow(
        pack_partition, _PIECE_SCHEMA
    )


def build_padded_sequences(
    pieces: DataFrame, max_tokens: int, pad_id: int
) -> DataFrame:
    """Aggregate pieces into ``sequence_id``, ``doc_ids``, ``lengths`` and padded ``token_ids``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    )
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            rpad(token_ids, 4 * max_tokens, lit(pad_id.to_bytes(4, "little"))).alias(
                "token_ids"
            ),
        )
    )


def find_optimal_cuts(
    positions: Sequence[int],
    penalties: Sequence[int],
    max_tokens: int,
    open_end: bool = False,
) -> list[int]:
    """Select the cuts from ascending ``positions`` that minimize total padding plus penalties.

    The first and last positions are always selected, and adjacent positions must be at most
    ``max_tokens`` apart. With ``open_end`` the last window is filled later, so its padding is free.

    Reaching ``j`` from ``i`` costs ``cost[i] + max_tokens - (positions[j] - positions[i])``, so the
    best ``i`` minimizes ``cost[i] + positions[i]`` within the window. A monotonic queue gives this
    sliding-window minimum in constant time. Ties are broken in favour of the later cut.
    """
    predecessors = [0] * len(positions)
    queue = deque([(positions[0], positions[0], 0)])
    for current in range(1, len(positions)):
        position = positions[current]
        while queue[0][1] < position - max_tokens:
            queue.popleft()
        min_score, _, predecessors[current] = queue[0]
        score = min_score + max_tokens + penalties[current]
        while queue[-1][0] >= score:
            queue.pop()
        queue.append((score, position, current))
    cut_indices = [len(positions) - 1]
    if open_end:
        _, _, last_cut_index = min(
            reversed(queue), key=lambda entry: entry[0] - entry[1]
        )
        cut_indices.append(last_cut_index)
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return sorted({positions[index] for index in cut_indices})


class _TokenBuffer:
    """Buffer of one id range's pending tokens, with their document and sentence boundaries."""

    def __init__(self, first_sequence_id: int, costs: PackingCosts) -> None:
        self._next_sequence = first_sequence_id
        self._costs = costs
        self._doc_ids = pa.array([], pa.int64())
        self._ids = np.empty(0, np.uint32)
        # The first offset is negative if the first document began in an earlier sequence.
        self._bounds = np.zeros(1, np.int64)
        self._sentence_ends = np.empty(0, np.int64)

    def append(self, doc_ids: pa.Array, encoded: EncodedBatch) -> None:
        n_buffered = len(self._ids)
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self._ids = np.concatenate([self._ids, encoded.ids])
        self._bounds = np.concatenate([self._bounds, encoded.bounds[1:] + n_buffered])
        self._sentence_ends = np.concatenate(
            [self._sentence_ends, encoded.sentence_ends + n_buffered]
        )

    def take_sequences(self, more_follows: bool) -> pa.RecordBatch:
        """Remove completed sequences from the buffer and return their pieces."""
        optimal_cuts = find_optimal_cuts(
            *self._possible_cuts(), self._costs.max_tokens, more_follows
        )
        cuts = np.array(optimal_cuts[:-1] if more_follows else optimal_cuts)
        pieces = self._pieces(cuts)
        n_consumed = cuts[-1]
        first_doc = np.searchsorted(self._bounds, n_consumed, "right") - 1
        self._doc_ids, self._bounds = (
            self._doc_ids[first_doc:],
            self._bounds[first_doc:] - n_consumed,
        )
        self._ids = self._ids[n_consumed:]
        self._sentence_ends = (
            self._sentence_ends[self._sentence_ends > n_consumed] - n_consumed
        )
        self._next_sequence += len(cuts) - 1
        return pieces

    def _possible_cuts(self) -> tuple[list[int], list[int]]:
        costs = self._costs
        penalties = np.full(len(self._ids) + 1, -1, np.int32)
        penalties[self._sentence_ends] = costs.sentence_penalty
        penalties[np.maximum(self._bounds, 0)] = 0
        boundaries = np.flatnonzero(penalties >= 0)
        lengths = np.diff(boundaries)
        is_long = lengths > min(costs.mid_sentence_penalty, costs.max_tokens)
        mid_sentence_cuts = ragged.concat_ranges(
            boundaries[:-1][is_long] + 1, lengths[is_long] - 1
        )
        penalties[mid_sentence_cuts] = costs.mid_sentence_penalty
        positions = np.flatnonzero(penalties >= 0)
        return positions.tolist(), penalties[positions].tolist()

    def _pieces(self, cuts: np.ndarray) -> pa.RecordBatch:
        piece_offsets = np.union1d(cuts, np.clip(self._bounds, 0, cuts[-1]))
        starts = piece_offsets[:-1]
        doc_indices = np.searchsorted(self._bounds, starts, "right") - 1
        sequence_indices = np.searchsorted(cuts, starts, "right") - 1
        return pa.record_batch(
            {
                "doc_id": self._doc_ids.take(doc_indices),
                "start": starts - self._bounds[doc_indices],
                "length": np.diff(piece_offsets),
                "doc_tokens": np.diff(self._bounds)[doc_indices],
                "sequence_id": self._next_sequence + sequence_indices,
                "offset": starts - cuts[sequence_indices],
                "token_ids": serialize_token_ids(self._ids, piece_offsets),
            }
        )
