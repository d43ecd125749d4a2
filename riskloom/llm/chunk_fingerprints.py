"""Document fingerprints and containment scores based on content-defined chunking.

A rolling gear hash determines chunk boundaries (FastCDC; Xia et al., 2016). Its window covers only
the last few bytes, so an insertion or deletion affects only nearby chunks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from xxhash import xxh3_64_intdigest

from riskloom.llm import ragged
from riskloom.llm.texts import map_texts, get_utf8_buffers

# The gear hash shifts by one bit per byte, so its bit width is also its window size in bytes.
_HASH_BITS = 16
GEAR_TABLE = np.array(
    [xxh3_64_intdigest(bytes([byte])) >> 48 for byte in range(256)], np.uint16
)
_LENGTH_MASK = np.uint64(0xFFFF)


@dataclass(frozen=True)
class ChunkingSettings:
    """Chunk sizes in bytes.

    Below ``normal_size``, a boundary requires ``normalisation`` more leading zero bits in the hash
    than ``floor(log2(normal_size))``; at or above it, that many fewer. This concentrates chunk
    sizes around ``normal_size``.
    """

    min_size: int = 16
    normal_size: int = 32
    max_size: int = 256
    normalisation: int = 1

    def __post_init__(self) -> None:
        if (
            not _HASH_BITS
            <= self.min_size
            <= self.normal_size
            <= self.max_size
            <= _LENGTH_MASK
        ):
            raise ValueError(
                f"need {_HASH_BITS} <= min <= normal <= max size <= {_LENGTH_MASK}"
            )
        if not 0 < self.loose_bits <= self.strict_bits <= _HASH_BITS:
            raise ValueError("the normalisation does not fit the normal size")

    @property
    def strict_bits(self) -> int:
        """Number of leading zero bits required to end a chunk smaller than ``normal_size``."""
        return self.normal_size.bit_length() - 1 + self.normalisation

    @property
    def loose_bits(self) -> int:
        """Number of leading zero bits required to end a chunk of at least ``normal_size``."""
        return self.normal_size.bit_length() - 1 - self.normalisation


def chunk_fingerprint(
    text: Column | str, chunking: ChunkingSettings = ChunkingSettings()
) -> Column:
    """Encode a text's distinct chunks as sorted 8-byte entries: a 48-bit digest, then the length.

    Identical texts have identical fingerprints. Empty or null text has an empty fingerprint.
    """
    return map_texts(partial(_compute_fingerprints, chunking=chunking), text, "binary")


def fingerprint_documents(
    docs: DataFrame, chunking: ChunkingSettings = ChunkingSettings()
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row, regardless of id, without a shuffle."""
    return docs.select(
        "doc_id", chunk_fingerprint("text", chunking).alias("fingerprint")
    )


def containment(part: Column | str, whole: Column | str) -> Column:
    """Return the length-weighted fraction of chunks in fingerprint ``part`` found in ``whole``.

    The result is 1 if both fingerprints are empty or null, and 0 if only one is.
    """

    @arrow_udf("double")
    def containment_udf(parts: pa.Array, wholes: pa.Array) -> pa.Array:
        return pa.array(
            map(_compute_containment, parts.to_pylist(), wholes.to_pylist()),
            pa.float64(),
        )

    return containment_udf(part, whole)


def find_chunk_offsets(
    data: np.ndarray, text_offsets: np.ndarray, chunking: ChunkingSettings
) -> np.ndarray:
    """Return the chunk boundary offsets for the texts concatenated in ``data``."""
    hashes = GEAR_TABLE[data]
    for shift in (1 << step for step in range(_HASH_BITS.bit_length() - 1)):
        hashes[shift:] += hashes[:-shift] << shift
    strict_boundaries, loose_boundaries = (
        np.append(np.flatnonzero(hashes >> (_HASH_BITS - bits) == 0) + 1, len(data))
        for bits in (chunking.strict_bits, chunking.loose_bits)
    )

    def find_next_boundary(boundaries: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return boundaries.take(np.searchsorted(boundaries, positions), mode="clip")

    # Vectorised across texts: each iteration advances every text by one chunk.
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    starts, ends = text_offsets[:-1], text_offsets[1:]
    while len(starts):
        normal_ends = starts + chunking.normal_size
        strict_cuts = find_next_boundary(strict_boundaries, starts + chunking.min_size)
        loose_cuts = np.minimum(
            find_next_boundary(loose_boundaries, normal_ends),
            starts + chunking.max_size,
        )
        cut_points = np.where(strict_cuts < normal_ends, strict_cuts, loose_cuts)
        starts = cut_points[cut_points < ends]
        ends = ends[cut_points < ends]
        is_boundary[starts] = True
    return np.flatnonzero(is_boundary)


def _compute_fingerprints(texts: pa.Array, chunking: ChunkingSettings) -> pa.Array:
    data, text_offsets = get_utf8_buffers(texts)
    chunk_offsets = find_chunk_offsets(data, text_offsets, chunking)
    content = data.tobytes()
    digests = [
        xxh3_64_intdigest(content[start:end])
        for start, end in pairwise(chunk_offsets.tolist())
    ]
    entries = np.array(digests, np.uint64) & ~_LENGTH_MASK | np.diff(
        chunk_offsets
    ).astype(np.uint64)
    fingerprints = []
    for first_chunk, end_chunk in pairwise(
        np.searchsorted(chunk_offsets, text_offsets).tolist()
    ):
        doc_entries = np.sort(entries[first_chunk:end_chunk])
        fingerprints.append(
            doc_entries[ragged.find_run_offsets(doc_entries)[:-1]]
            .astype(">u8")
            .tobytes()
        )
    return pa.array(fingerprints, pa.binary())


def _compute_containment(part: bytes | None, whole: bytes | None) -> float:
    if not part or not whole:
        return float(not part and not whole)
    part_chunks, whole_chunks = (
        np.frombuffer(entries, ">u8").astype(np.uint64) for entries in (part, whole)
    )
    is_shared = (
        whole_chunks.take(np.searchsorted(whole_chunks, part_chunks), mode="clip")
        == part_chunks
    )
    lengths = part_chunks & _LENGTH_MASK
    return float(lengths[is_shared].sum() / lengths.sum())
