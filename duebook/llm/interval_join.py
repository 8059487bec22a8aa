"""Task-local interval join across hash functions.

An interval is a compact window whose min-hash occurs in several documents, paired with the first of them (its source).
If enough hash functions point to the same position in that source, it becomes a candidate immediately. In a large
corpus, however, many shingles first occur in unrelated documents, so the hash functions disagree. Those windows are
combined into bands: several min-hashes at fixed offsets. Unrelated texts rarely share a band; each gets its own source.

A band can only occur between its first and last occurrence if all its min-hashes are frequent (occur more than twice).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa

from duebook.llm.arrays import (
    factorize,
    distinct,
    segment_ids,
    ranges,
    run_start_mask,
    mix64,
)

# `first` and `last` are offsets relative to `centre`.
INTERVAL_COLUMNS = (
    "family",
    "first",
    "last",
    "value",
    "centre",
    "source_id",
    "source_version",
    "source_centre",
    "crowd",
)

# Passages `first` to `last` match a source at offset `shift`, form a `band` at `centre`, or are only flagged `open`.
# A run with a non-null `crowd` (occurrence count) is instead a window of a frequent min-hash, stored in `band`.
RUNS_SCHEMA = (
    "doc_id long, version int, source_id long, source_version int, shift int, first int, last int, open boolean, "
    "band long, centre int, crowd long"
)

NONE = -1

# Hash functions still agree if their positions in a source differ by at most this many words, as around an insertion.
MAX_DRIFT = 4


def join_intervals(
    hashes: int,
    agreeing: int,
    doc_ids: pa.Array,
    versions: pa.Array,
    intervals: pa.Array,
) -> list:
    """Return runs of passages that match an earlier text on at least `agreeing` hashes, form a band, or are open.

    The output follows `RUNS_SCHEMA`. A passage is open if all its min-hashes occur more than once, unless it is itself
    the first occurrence of all of them.
    """
    flat = intervals.flatten()
    doc_index = segment_ids(intervals.value_lengths().to_numpy())
    (
        hash_index,
        first,
        last,
        min_hash,
        centre,
        source_id,
        source_version,
        source_centre,
        frequency,
    ) = map(np.asarray, flat.flatten())
    shift = source_centre - centre
    doc_id = doc_ids.to_numpy()[doc_index]
    is_self_match = (
        (source_id == doc_id)
        & (source_version == versions.to_numpy()[doc_index])
        & (shift == 0)
    )
    alignment = (
        factorize((factorize(source_id) << 32) + source_version) + 1 << 33
    ) + shift
    earlier_alignment = np.where(source_id < doc_id, alignment, NONE)

    packed_centre = (doc_index << 32) + centre
    bounds, coverage = _split_into_segments(
        hashes, hash_index, packed_centre + first, packed_centre + last + 1
    )
    best_window = _find_earliest_agreed_source(
        coverage, earlier_alignment, source_id, agreeing
    )
    best_alignment = np.where(best_window != NONE, alignment[best_window], NONE)
    is_open = (coverage != NONE).all(axis=0) & ~is_self_match[coverage].all(axis=0)
    is_run_start = run_start_mask(best_alignment, is_open & (best_window == NONE))
    run_starts = np.flatnonzero(is_run_start)
    run_ids = np.cumsum(is_run_start)
    main_runs = np.stack(
        [
            run_starts,
            np.append(run_starts[1:], len(run_ids)),
            best_window[run_starts],
            np.logical_or.reduceat(is_open, run_starts),
        ]
    )
    main_runs = main_runs[:, (main_runs[2] != NONE) | (main_runs[3] > 0)]

    overlaps = np.hstack(list(_iter_window_overlaps(coverage, agreeing)))
    (low, high, anchor), windows = overlaps[:3], overlaps[2:]
    has_conflict = (alignment[windows] != alignment[anchor]).any(axis=0)
    is_alternate = (earlier_alignment[anchor] != NONE) & (
        (best_alignment[low] != alignment[anchor]) | (run_ids[low] != run_ids[high - 1])
    )
    keep_mask = has_conflict | is_alternate
    band_hashes = (
        mix64((min_hash[windows] + (centre[windows] - centre[anchor])).view(np.uint64))
        .sum(axis=0)
        .view(np.int64)
    )

    frequent_runs = _find_crowded_runs(
        np.where(frequency[coverage] > 2, coverage, NONE), agreeing
    )
    low, high, anchor, is_open = np.hstack(
        [
            main_runs,
            np.stack([low, high, anchor, np.zeros_like(anchor)])[:, keep_mask],
            frequent_runs,
        ]
    )
    band_arrays = [
        pa.nulls(main_runs.shape[1], pa.int64()),
        pa.array(band_hashes[keep_mask], mask=~has_conflict[keep_mask]),
    ]
    packed_start = bounds[low]
    window_index = pa.array(anchor, mask=anchor == NONE)
    return [
        *(column.take(packed_start >> 32) for column in (doc_ids, versions)),
        *(
            flat.field(name).take(window_index)
            for name in ("source_id", "source_version")
        ),
        np.where(anchor == NONE, 0, shift[anchor]),
        packed_start & 0xFFFFFFFF,
        (bounds[high] - 1) & 0xFFFFFFFF,
        is_open > 0,
        pa.concat_arrays([*band_arrays, pa.array(min_hash[frequent_runs[2]])]),
        flat.field("centre").take(window_index),
        pa.concat_arrays(
            [
                pa.nulls(len(anchor) - frequent_runs.shape[1], pa.int64()),
                pa.array(frequency[frequent_runs[2]]),
            ]
        ),
    ]


def _split_into_segments(
    hashes: int, hash_index: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts at all interval endpoints. Return the boundaries and each hash function's window per segment."""
    bounds = distinct(np.concatenate([starts, ends]))
    low = np.searchsorted(bounds, starts)
    high = np.searchsorted(bounds, ends)
    coverage = np.full((hashes, len(bounds) - 1), NONE)
    coverage[np.repeat(hash_index, high - low), ranges(low, high - low)] = segment_ids(
        high - low
    )
    return bounds, coverage


def _find_earliest_agreed_source(
    coverage: np.ndarray, alignments: np.ndarray, source_ids: np.ndarray, agreeing: int
) -> np.ndarray:
    """Return, per segment, a window pointing to the earliest source on whose alignment enough hash functions agree."""
    candidates = np.where(coverage != NONE, alignments[coverage], NONE)
    has_quorum = (candidates != NONE) & (
        sum(abs(candidates - other) <= MAX_DRIFT for other in candidates) >= agreeing
    )
    earliest = np.where(
        has_quorum, source_ids[coverage], np.iinfo(np.int64).max
    ).argmin(axis=0)
    return np.where(
        has_quorum.any(axis=0), coverage[earliest, np.arange(len(earliest))], NONE
    )


def _find_crowded_runs(coverage: np.ndarray, agreeing: int) -> np.ndarray:
    """Return runs for a subset of the given windows that includes at least one window from every band they form."""
    has_band = (coverage != NONE).sum(axis=0) >= agreeing
    hash_index, segment = np.nonzero(
        (coverage[: len(coverage) - agreeing + 1] != NONE) & has_band
    )
    window = coverage[hash_index, segment]
    is_run_start = run_start_mask(window)
    return np.stack(
        [
            segment[is_run_start],
            segment[np.roll(is_run_start, -1)] + 1,
            window[is_run_start],
            np.zeros_like(window[is_run_start]),
        ]
    )


def _iter_window_overlaps(coverage: np.ndarray, band_size: int) -> Iterator[np.ndarray]:
    """Yield the overlaps of each combination of `band_size` hash functions: start segment, end segment and windows."""
    for windows in map(np.stack, combinations(coverage, band_size)):
        run_starts = np.flatnonzero(run_start_mask(*windows))
        overlaps = np.vstack(
            [
                run_starts,
                np.append(run_starts[1:], windows.shape[1]),
                windows[:, run_starts],
            ]
        )
        yield overlaps[:, (overlaps[2:] != NONE).all(axis=0)]
