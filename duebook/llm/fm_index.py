"""An FM-index over an integer sequence, with batched phrase search.

Implements Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000). The Burrows-Wheeler
transform (BWT) is stored in a wavelet tree, using the level-wise layout of Claude and Navarro, "The Wavelet
Matrix" (2012). Only a sample of the suffix array is stored.
"""

from __future__ import annotations

import numpy as np

from duebook.llm.arrays import counts_to_bounds, run_start_mask

SAMPLE_EVERY = 16


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._blocks = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = counts_to_bounds(np.bitwise_count(self._blocks))
        self.zeros = len(bits) - self._before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._blocks[positions >> 6] >> (positions & 63).view(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        prefix_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self._blocks[positions >> 6] & prefix_mask
        )


class WaveletTree:
    """A wavelet tree over symbols less than `alphabet_size`, with one bit vector per bit position."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels: list[tuple[int, RankBitVector]] = []
        for bit_index in reversed(range((alphabet_size - 1).bit_length())):
            bits = symbols & (1 << bit_index) != 0
            self._levels.append((1 << bit_index, RankBitVector(bits)))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        self._leaves = np.zeros(alphabet_size, np.int64)
        leaf_starts = np.flatnonzero(run_start_mask(symbols))
        self._leaves[symbols[leaf_starts]] = leaf_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before the corresponding position. The symbol must occur in the sequence."""
        for bit_mask, level in self._levels:
            positions = _to_child_positions(level, positions, symbols & bit_mask != 0)
        return positions - self._leaves[symbols]

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank (the number of earlier occurrences)."""
        symbols = np.zeros(len(positions), np.int64)
        for bit_mask, level in self._levels:
            bits = level.at(positions)
            symbols += bit_mask * bits
            positions = _to_child_positions(level, positions, bits)
        return symbols, positions - self._leaves[symbols]


class FmIndex:
    """An FM-index over symbols from 1 to `alphabet_size - 1`. A row is an index into the suffix array."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        text = np.append(symbols, 0)
        suffix_array = build_suffix_array(text, alphabet_size)
        self._smaller = counts_to_bounds(np.bincount(text, minlength=alphabet_size))
        self._preceding = WaveletTree(
            text[suffix_array - 1].astype(np.int32), alphabet_size
        )
        is_sampled = suffix_array % SAMPLE_EVERY == 0
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run backward search on a matrix of phrases. Return each matched phrase's index, first row and row count."""
        matched = np.flatnonzero((np.diff(self._smaller) > 0)[phrases].all(axis=1))
        low, high = np.zeros(len(matched), np.int64), np.full(
            len(matched), self._smaller[-1]
        )
        for column in reversed(range(phrases.shape[1])):
            symbols = phrases[matched, column]
            low, high = (
                self._smaller[symbols] + self._preceding.rank(symbols, bound)
                for bound in (low, high)
            )
            has_match = low < high
            matched, low, high = matched[has_match], low[has_match], high[has_match]
        return matched, low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text offset of each row's suffix by following the LF mapping back to a sampled row."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_EVERY):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            symbols, ranks = self._preceding.read(rows[~is_sampled])
            rows = self._smaller[symbols] + ranks
        return positions


def build_suffix_array(text: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only ties. `text` must end in a unique 0 sentinel."""
    length = len(text)
    suffix_array = np.sort(text << 32 | np.arange(length)) & 0xFFFFFFFF
    ranks = counts_to_bounds(np.bincount(text, minlength=alphabet_size))[text]
    tied, prefix_length = np.arange(length), 1
    while len(tied):
        starts = suffix_array[tied]
        keys = (
            ranks[starts] * length
            + ranks[np.minimum(starts + prefix_length, length - 1)]
        )
        order = _stable_argsort(keys, length * length)
        starts = starts[order]
        is_run_start = run_start_mask(keys[order])
        suffix_array[tied] = starts
        ranks[starts] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.roll(is_run_start, -1))]
        prefix_length = 2 * prefix_length
    return suffix_array


def _stable_argsort(keys: np.ndarray, upper_bound: int) -> np.ndarray:
    # np.sort is much faster than np.argsort, so pack each index into its key's low bits when both fit in an int64.
    index_bits = len(keys).bit_length()
    if upper_bound << index_bits >= 1 << 63:
        return np.argsort(keys)
    return np.sort(keys << index_bits | np.arange(len(keys))) & ((1 << index_bits) - 1)


def _to_child_positions(
    level: RankBitVector, positions: np.ndarray, is_right_child: np.ndarray
) -> np.ndarray:
    ones = level.rank(positions)
    return np.where(is_right_child, level.zeros + ones, positions - ones)
