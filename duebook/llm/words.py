"""Vectorized word splitting on the UTF-8 bytes of a chunk of texts, without allocating a Python object per word."""

from __future__ import annotations

import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from duebook.llm.arrays import (
    POSITION_HASH_MULTIPLIER,
    counts_to_bounds,
    ranges,
    mix64,
    hash_segments,
)


def build_byte_mask(pattern: bytes) -> bytes:
    """Build a 256-entry lookup table with 1 for each byte that matches `pattern` and 0 otherwise."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


# Masks of the bytes that belong to a word. All separators are ASCII, so they never split a multi-byte character.
NON_SPACE_MASK = build_byte_mask(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC_MASK = build_byte_mask(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")

LOWERCASE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)

# Words are hashed in 8-byte lanes. `LANE_MASKS[n]` keeps the first n bytes of a lane.
LANE_BYTES = 8
LANE_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(LANE_BYTES + 1)], np.uint64
)


class WordBuffer:
    """A contiguous buffer of the words in a chunk of texts. Null texts have no words.

    `fold` is a byte translation table applied before splitting. `data` holds each text's bytes followed by a newline.
    `starts` and `ends` are the word offsets in `data`, and text i contains words `bounds[i]` to `bounds[i + 1] - 1`.
    """

    def __init__(
        self,
        texts: pa.Array,
        word_mask: bytes = NON_SPACE_MASK,
        fold: bytes | None = None,
    ):
        encoded = to_utf8_bytes(texts)
        self._padded = b"\n".join([*encoded, b"\n" * LANE_BYTES]).translate(fold)
        self.text_bounds = counts_to_bounds(
            np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1
        )
        self.data = np.frombuffer(self._padded, np.uint8, self.text_bounds[-1])
        is_word_byte = np.frombuffer(self._padded.translate(word_mask), bool)
        self._edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts, self.ends = self._edges[::2].copy(), self._edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning each word's index and the chunk's vocabulary as a binary array."""
        if not len(self.starts):
            return np.zeros(0, np.int64), pa.array([], pa.large_binary())
        words_and_separators = self.pieces(self._edges)
        encoded = words_and_separators.take(
            np.arange(0, len(words_and_separators), 2)
        ).dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary

    def pieces(self, offsets: np.ndarray) -> pa.Array:
        """Return zero-copy slices of `data` between consecutive ascending byte offsets."""
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self._padded)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)

    def line_cuts(self) -> np.ndarray:
        """Return the bounds of each line in `data`, including its newline. Every text has at least one line."""
        return np.concatenate([[0], np.flatnonzero(self.data == ord("\n")) + 1])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        lanes = np.ndarray(len(self.data), "<u8", self._padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            lanes[self.starts] & LANE_MASKS[np.minimum(lengths, LANE_BYTES)]
        ) + lengths.view(np.uint64)
        long_word_indices = np.flatnonzero(lengths > LANE_BYTES)
        extra_lane_counts = (lengths[long_word_indices] - 1) // LANE_BYTES
        lane_starts = np.repeat(
            self.starts[long_word_indices], extra_lane_counts
        ) + LANE_BYTES * ranges(1, extra_lane_counts)
        lane_sizes = np.minimum(
            np.repeat(self.ends[long_word_indices], extra_lane_counts) - lane_starts,
            LANE_BYTES,
        )
        hashes[long_word_indices] += hash_segments(
            mix64(lanes[lane_starts] & LANE_MASKS[lane_sizes]), extra_lane_counts
        )
        return mix64(hashes)

    def shingles(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of each shingle of `ngram_size` words within a text, and the per-text shingle bounds.

        A text with at least one word but fewer than `ngram_size` yields a single shingle.
        """
        shingle_counts = np.maximum(
            self.counts - ngram_size + 1, np.minimum(self.counts, 1)
        )
        # Zero-pad after each text so that a short text still fills one shingle.
        text_starts = self.bounds[:-1] + np.arange(len(shingle_counts)) * ngram_size
        length = len(self.starts) + len(shingle_counts) * ngram_size
        padded_hashes = np.zeros(length + ngram_size, np.uint64)
        padded_hashes[ranges(text_starts, self.counts)] = self.hashes()
        shingle_hashes = np.zeros(length, np.uint64)
        for offset in range(ngram_size):
            shingle_hashes *= POSITION_HASH_MULTIPLIER
            shingle_hashes += padded_hashes[offset : offset + length]
        return mix64(
            shingle_hashes[ranges(text_starts, shingle_counts)]
        ), counts_to_bounds(shingle_counts)

    def character_spans(
        self, text_indices: np.ndarray, span_starts: np.ndarray, span_ends: np.ndarray
    ) -> list[np.ndarray]:
        """Convert half-open word spans to start and end code point offsets within their texts."""
        continuation_offsets = np.flatnonzero(self.data >> 6 == 2)
        byte_offsets = np.stack(
            [
                self.text_bounds[text_indices],
                self.starts[span_starts],
                self.ends[span_ends - 1],
            ]
        )
        text_start, start, end = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return [start - text_start, end - text_start]


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return (
        pc.fill_null(texts.cast(pa.large_binary()), b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def to_python_strings(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in to_utf8_bytes(texts)]
