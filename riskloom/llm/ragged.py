"""NumPy helpers for ragged arrays: variable-length segments stored contiguously in one array.

Segment ``i`` of ``values`` is ``values[bounds[i]:bounds[i + 1]]``, as with Arrow list offsets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_sum(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis; empty segments sum to zero."""
    dtype = values.dtype if values.dtype.kind == "f" else np.int64
    totals = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype)
    nonempty = bounds[:-1] < bounds[1:]
    totals[nonempty] = np.add.reduceat(
        values[: bounds[-1]], bounds[:-1][nonempty], dtype=dtype
    )
    return totals


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def iter_batch_slices(bounds: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices of whole segments totalling at most ``max_size`` values.

    An oversized segment gets its own slice.
    """
    start = 0
    while start < len(bounds) - 1:
        stop_within_limit = (
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1
        )
        stop = max(stop_within_limit, start + 1)
        yield slice(start, stop)
        start = stop
