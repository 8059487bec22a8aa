"""Group the passages of a text into compact windows by their min-hash.

The Cartesian tree of a sequence has the minimum at its root, and the trees of the left and right subsequences as
children. Every passage that lies within a node's subtree and includes the node has that node's value as its minimum.
One node therefore represents all those passages, and about 2n / w nodes cover all n passages of width w. See Peng, Wang
and Deng, "Near-Duplicate Sequence Search at Scale for Large Language Model Memorization Evaluation" (2023).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np

from duebook.llm.arrays import counts_to_bounds, ranges, run_start_mask, hash_segments


class CompactWindows(NamedTuple):
    """Parallel arrays with one entry per compact window.

    Passages starting at `first` through `last` share the minimum `value`, which first occurs at `centre`. `tied` is
    true if the minimum occurs more than once in any of them.
    """

    value: np.ndarray
    centre: np.ndarray
    first: np.ndarray
    last: np.ndarray
    tied: np.ndarray


def build_compact_windows(
    values: np.ndarray, bounds: np.ndarray, width: int
) -> CompactWindows:
    """Build the compact windows of concatenated sequences, sorted by position.

    Each passage of length `width` belongs to exactly one window, except that duplicates of an earlier passage in the
    same sequence may be omitted. A repeating pattern of any length therefore has windows only at its start and end.
    """
    start, centre, next_tie, end = np.concatenate(
        [
            np.zeros((4, 0), np.int64),
            *_iter_cartesian_tree_levels(values, bounds, width),
        ],
        1,
    )
    first = np.maximum(start, centre - width + 1)
    last = np.minimum(centre, end - width)
    min_repeats = next_tie < np.minimum(centre + width, end)
    selected = np.flatnonzero(
        (first <= last)
        & ~_find_duplicate_nodes(values, start, centre, min_repeats, width)
    )
    selected = selected[np.argsort(first[selected])]
    return CompactWindows(
        values[centre[selected]],
        centre[selected],
        first[selected],
        last[selected],
        (next_tie < last + width)[selected],
    )


def _find_duplicate_nodes(
    values: np.ndarray,
    start: np.ndarray,
    centre: np.ndarray,
    min_repeats: np.ndarray,
    width: int,
) -> np.ndarray:
    """Flag nodes whose passages all duplicate the previous node's, by comparing the segments between their minima."""
    is_duplicate = np.zeros(len(centre), bool)
    continues_chain = np.roll(min_repeats, 1)
    chain_nodes = np.flatnonzero(min_repeats | continues_chain)
    start = start[chain_nodes]
    centre = centre[chain_nodes]
    segment_hashes = hash_segments(
        values[ranges(start, centre - start + 1)], centre - start + 1
    )
    is_run_start = run_start_mask(segment_hashes) | ~continues_chain[chain_nodes]
    last_centre = centre[np.roll(is_run_start, -1)][np.cumsum(is_run_start) - 1]
    is_duplicate[chain_nodes] = ~is_run_start & (centre + width - 1 <= last_centre)
    return is_duplicate


def _iter_cartesian_tree_levels(
    values: np.ndarray, bounds: np.ndarray, width: int
) -> Iterator[np.ndarray]:
    """Build all Cartesian trees level by level, from the roots down to the last subtrees that fit a full passage.

    For each node, yields its subtree's start, its own position, the next position of the same value in its subtree,
    and the subtree's end. Tied minima form a chain, which is processed in a single step.
    """
    starts = bounds[:-1]
    ends = bounds[1:]
    candidates = _find_candidate_minima(values, width)
    while (fits_passage := ends - starts >= width).any():
        starts = starts[fits_passage]
        ends = ends[fits_passage]
        low = np.searchsorted(candidates, starts)
        high = np.searchsorted(candidates, ends)
        positions = candidates[ranges(low, high - low)]
        offsets = counts_to_bounds(high - low)
        candidate_values = values[positions]
        min_indices = np.flatnonzero(
            candidate_values
            == np.repeat(
                np.minimum.reduceat(candidate_values, offsets[:-1]), high - low
            )
        )
        subtree = np.searchsorted(offsets, min_indices, "right") - 1
        centres = positions[min_indices]
        is_chain_start = run_start_mask(subtree)
        is_chain_end = np.roll(is_chain_start, -1)
        left_starts = np.where(is_chain_start, starts[subtree], np.roll(centres, 1) + 1)
        next_ties = np.where(is_chain_end, ends[subtree], np.roll(centres, -1))
        yield np.stack([left_starts, centres, next_ties, ends[subtree]])
        starts = np.concatenate([left_starts, centres[is_chain_end] + 1])
        ends = np.concatenate([centres, ends])


def _find_candidate_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the positions (about 10% of the total) that could be a passage's minimum, and therefore a tree node.

    At least half of any passage lies on one side of its minimum and covers the next two full blocks on that side.
    """
    block_size = (width // 2 + 1) // 3
    if not block_size or len(values) < width:
        return np.arange(len(values))
    full_blocks = values[: len(values) // block_size * block_size].reshape(
        -1, block_size
    )
    block_minima = np.pad(reduce(np.minimum, full_blocks.T), (2, 3))
    pair_minima = np.minimum(block_minima[:-1], block_minima[1:])
    return np.flatnonzero(
        values
        <= np.repeat(np.maximum(pair_minima[:-3], pair_minima[3:]), block_size)[
            : len(values)
        ]
    )
