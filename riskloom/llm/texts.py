"""Helpers for processing texts in size-bounded blocks and splitting them into words."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from riskloom.llm import ragged

# A task's working memory is a multiple of this, or of the longest text if that is larger.
BLOCK_BYTES = 2 << 20
WHITESPACE = b" \t\n\v\f\r"


def sanitize_text(column: Column | str = "text") -> Column:
    """Convert a text column to valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(column, lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text``, the only columns that document operators read."""
    return docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of non-null strings, and their offsets into it."""
    large_binary = texts.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_arrow_strings(
    data: np.ndarray, bounds: np.ndarray, kind: pa.DataType | None = None
) -> pa.Array:
    """Split a NumPy array at ``bounds`` into Arrow strings, or values of binary type ``kind``."""
    offsets = pa.array(bounds * data.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(kind or pa.string(), len(bounds) - 1, buffers)


def build_byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for ``byte_values``."""
    mask = np.zeros(256, bool)
    mask[list(byte_values)] = True
    return mask


class Words(NamedTuple):
    """The words in a batch of texts, their byte offsets, and each text's offsets into the words."""

    values: pa.Array
    starts: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts into words: maximal runs of characters not in ``WHITESPACE``."""
    data, bounds = get_utf8_buffers(texts)
    is_word_byte = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
    values = to_arrow_strings(data[is_word_byte], ragged.lengths_to_offsets(lengths))
    return Words(values, starts, np.searchsorted(starts, bounds))


def factorize(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode values in order of first appearance. Return codes and distinct values."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks with at most ``BLOCK_BYTES`` of ``text``, or one oversized text."""
    for batch in batches:
        for rows in ragged.iter_batch_slices(
            get_utf8_buffers(batch["text"])[1], BLOCK_BYTES
        ):
            yield batch[rows]


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, kind: str
) -> Column:
    """Apply ``func`` to blocks of whole texts in an Arrow UDF that returns SQL type ``kind``."""

    @arrow_udf(kind)
    def map_blocks(texts: pa.Array) -> pa.Array:
        blocks = [
            texts[rows]
            for rows in ragged.iter_batch_slices(
                get_utf8_buffers(texts)[1], BLOCK_BYTES
            )
        ]
        return pa.concat_arrays([func(block) for block in blocks or [texts]])

    return map_blocks(sanitize_text(text))
