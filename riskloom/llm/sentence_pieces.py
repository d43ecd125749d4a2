"""Encode and decode text with SentencePiece BPE models."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from riskloom.llm import ragged
from riskloom.llm.merge_agenda import WordMerger, merge_symbols
from riskloom.llm.texts import (
    BLOCK_BYTES,
    select_id_and_text,
    to_arrow_strings,
    iter_text_blocks,
    get_utf8_buffers,
)
from riskloom.llm.tokenizing import ID_LIST_TYPE, SegmentCache, broadcast_to_workers
from riskloom.sources.files import read_bytes

# SentencePiece's whitespace marker.
_SPACE = "▁"
_ENCODED_SCHEMA = "doc_id long, token_ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text string"


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    *,
    add_start: bool = False,
    add_end: bool = True,
    decode: bool = False,
) -> DataFrame:
    """Tokenize each text and return ``doc_id`` and ``token_ids``, without a shuffle.

    All token ids are validated against the sentencepiece library, one block at a time, and any
    mismatch fails the job. This also rejects non-BPE models. Empty or null text produces only the
    requested BOS and EOS ids. Each input row produces one output row, regardless of its id.

    Set ``decode`` to also add the decoded ``text`` (see ``decode_pieces``) in the same pass.
    """
    model = PieceModel.broadcast(docs.sparkSession, model_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            ids = model.value.encode(block["text"], add_start, add_end)
            encoded = pa.record_batch({"doc_id": block["doc_id"], "token_ids": ids})
            yield (
                encoded.append_column("text", model.value.decode(ids))
                if decode
                else encoded
            )

    return select_id_and_text(docs).mapInArrow(
        encode_partition, _DECODED_SCHEMA if decode else _ENCODED_SCHEMA
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and the decoded ``text``, without a shuffle.

    Control ids and null ids are skipped, and a null list is treated as empty. Invalid UTF-8 bytes
    become U+FFFD. An out-of-vocabulary id fails the job.
    """
    model = PieceModel.broadcast(encoded.sparkSession, model_path)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["token_ids"]).fill_null(0).to_numpy()
            for batch_slice in ragged.iter_batch_slices(
                ragged.lengths_to_offsets(lengths), BLOCK_BYTES // 4
            ):
                block = batch[batch_slice]
                yield block.append_column(
                    "text", model.value.decode(block["token_ids"])
                )

    tokens_df = encoded.select(
        col("doc_id").cast("long"), col("token_ids").cast("array<int>")
    )
    return tokens_df.mapInArrow(decode_partition, _DECODED_SCHEMA)


class PieceModel:
    """A SentencePiece model with custom BPE merging; the library loads it and normalizes text."""

    def __init__(self, model_proto: bytes) -> None:
        self._definition = model_proto

    @classmethod
    def broadcast(cls, spark: SparkSession, path: str) -> Broadcast[PieceModel]:
        """Broadcast the model file at ``path``; each worker keeps its own segment cache."""
        return broadcast_to_workers(spark, cls(read_bytes(spark, path)))

    def encode(self, texts: pa.Array, add_start: bool, add_end: bool) -> pa.ListArray:
        """Encode each text to token ids and validate them against the sentencepiece library."""
        processor = self._library
        raw_texts = texts.to_pylist()
        normalized = [
            processor.normalize(text).replace(_SPACE, " ") for text in raw_texts
        ]
        data, text_bounds = get_utf8_buffers(pa.array(normalized, pa.string()))
        # Bytes that are never adjacent in a piece cannot be merged, so it is safe to split there.
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._may_join[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_bounds] = True
        byte_offsets = np.flatnonzero(is_boundary)
        ids, token_offsets = self._memo.ids(to_arrow_strings(data, byte_offsets))
        bounds = token_offsets[np.searchsorted(byte_offsets, text_bounds)]
        self._check(raw_texts, ids, bounds)
        shift = np.arange(len(bounds))
        if add_end:
            ids = np.insert(ids, bounds[1:], processor.eos_id())
            bounds = bounds + shift
        if add_start:
            ids = np.insert(ids, bounds[:-1], processor.bos_id())
            bounds = bounds + shift
        return pa.ListArray.from_arrays(bounds, ids.view(np.int32))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = id_lists.flatten()
        bounds = ragged.lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        bounds = ragged.lengths_to_offsets(
            ragged.segment_sum(np.asarray(flat_ids.is_valid()), bounds)
        )
        sequences = np.split(flat_ids.drop_null().to_numpy(), bounds[1:-1])
        return pa.array(
            [self._library.decode(ids) if len(ids) else "" for ids in sequences]
        )

    def _check(self, texts: list[str], ids: np.ndarray, bounds: np.ndarray) -> None:
        expected = self._library.encode_as_numpy(texts, num_threads=1)
        if not all(map(np.array_equal, expected, np.split(ids, bounds[1:-1]))):
            raise ValueError(
                "the ids differ from the sentencepiece library's;"
                " only BPE models without user-defined or unused pieces are supported"
            )

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)

    @cached_property
    def _piece_ids(self) -> dict[str, int]:
        """Map pieces (with plain spaces) to ids, excluding control, unknown and byte pieces."""
        processor = self._library
        return {
            processor.id_to_piece(token_id).replace(_SPACE, " "): token_id
            for token_id in range(processor.vocab_size())
            if not (
                processor.is_control(token_id)
                or processor.is_unknown(token_id)
                or processor.is_byte(token_id)
            )
        }

    @cached_property
    def _costs(self) -> dict[str, float]:
        get_score = self._library.get_score
        return {
            piece: -get_score(token_id) for piece, token_id in self._piece_ids.items()
        }

    @cached_property
    def _may_join(self) -> np.ndarray:
        """Lookup table of byte pairs that can occur within a character or piece."""
        table = np.zeros((256, 256), bool)
        table[:, 0x80:0xC0] = True
        data, bounds = get_utf8_buffers(pa.array(list(self._piece_ids)))
        interior_indices = np.setdiff1d(np.arange(len(data)), bounds)
        table[data[interior_indices - 1], data[interior_indices]] = True
        if not self._library.is_byte(self._byte_ids[0]):
            # Without byte fallback, consecutive unknown characters collapse into one id,
            # so split only before spaces.
            table[:, np.arange(256) != ord(" ")] = True
        return table.ravel()

    @cached_property
    def _byte_ids(self) -> list[int]:
        """The token id for each byte, or the unknown id if the model has no byte fallback."""
        return [self._library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]

    @cached_property
    def _memo(self) -> SegmentCache:
        return SegmentCache(self._encode_segments)

    @cached_property
    def _merger(self) -> WordMerger:
        return WordMerger(self._piece_ids, self._costs)

    def _encode_segments(self, segments: pa.Array) -> pa.ListArray:
        merged_indices, id_lists = self._merger.merge(segments.tolist())
        fallback_indices = np.delete(np.arange(len(segments)), merged_indices)
        id_lists.append(
            pa.array(
                map(self._segment_ids, segments.take(fallback_indices).tolist()),
                ID_LIST_TYPE,
            )
        )
        return pa.concat_arrays(id_lists).take(
            np.argsort(np.append(merged_indices, fallback_indices))
        )

    def _segment_ids(self, segment: str) -> list[int]:
        symbols = merge_symbols(segment, self._costs)
        ids = list(map(self._piece_ids.get, symbols))
        if None not in ids:
            return ids
        resolved_ids, unk_id = [], self._library.unk_id()
        for symbol, token_id in zip(symbols, ids):
            if token_id is not None:
                resolved_ids.append(token_id)
            elif self._byte_ids[0] != unk_id:
                resolved_ids.extend(self._byte_ids[byte] for byte in symbol.encode())
            elif resolved_ids[-1:] != [unk_id]:
                resolved_ids.append(unk_id)
        return resolved_ids
