"""Vectorized helpers for use within a task, where many documents are concatenated as segments of one flat array.

`bounds` always refers to the n + 1 offsets that delimit n segments.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# An odd multiplier (2^64 divided by the golden ratio) that makes sequence hashes order-sensitive.
POSITION_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to segment bounds."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start .. start + count - 1`."""
    bounds = counts_to_bounds(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each segment. An empty segment sums to 0."""
    return np.diff(counts_to_bounds(values)[bounds])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of run starts: the first element and each one that differs from the previous in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. On hashes, this is several times faster than `np.unique`."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes, in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix that distributes 64-bit values uniformly."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_segments(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Combine the hashes in each segment into one order-sensitive 64-bit hash. An empty segment hashes to 0."""
    positional_hashes = mix64(
        hashes + ranges(1, counts).view(np.uint64) * POSITION_HASH_MULTIPLIER
    )
    return segment_sums(
        positional_hashes.view(np.int64), counts_to_bounds(counts)
    ).view(np.uint64)


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
