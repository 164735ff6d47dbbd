"""NumPy helpers for ragged arrays: many short lists stored as flat values and offsets (bounds)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)``."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each list using a 64-bit accumulator. An empty list sums to 0."""
    totals = np.zeros(
        len(bounds) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.diff(bounds) > 0
    totals[non_empty] = np.add.reduceat(
        values, bounds[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first element and each one that differs from its predecessor in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_start_indices(is_run_start: np.ndarray) -> np.ndarray:
    """Return the start index of the run that contains each element."""
    return np.flatnonzero(is_run_start)[np.cumsum(is_run_start) - 1]


def batch_slices(bounds: np.ndarray, max_elements: int) -> Iterator[slice]:
    """Yield slices of lists totalling at most ``max_elements``. A longer list is its own batch."""
    start = 0
    while start < len(bounds) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_elements, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop
