"""Per-document text statistics and two basic quality rules: minimum length and maximum repetition."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.arrays import factorize, distinct, segment_ids, ranges, segment_sums
from duebook.llm.frames import with_computed_columns
from duebook.llm.words import WordBuffer, build_byte_mask

IS_SYMBOL_BYTE = np.frombuffer(build_byte_mask(rb"[#*$%&|<>]"), bool)
REPEAT_NGRAM_SIZE = 3
STATISTICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def with_text_statistics(
    docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50
) -> DataFrame:
    """Add statistics for each row's `text`, splitting words on ASCII whitespace. Null is treated as empty.

    Adds `n_words`; `word_chars`, the code points in those words; `n_symbols`; `n_dup_lines`, the non-blank lines that
    duplicate an earlier line; and `n_repeat_words`, the words covered by a trigram that occurs more than once.
    `base_failed` flags texts that are too short or too repetitive.
    """
    n_words = F.col("n_words")
    failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    return with_computed_columns(
        docs, _compute_statistics, ["text"], STATISTICS_SCHEMA
    ).withColumn("base_failed", failed)


def flag_repeated_words(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram of size `REPEAT_NGRAM_SIZE` that repeats within its text."""
    ngram_counts = np.maximum(np.diff(bounds) - REPEAT_NGRAM_SIZE + 1, 0)
    ngram_starts = ranges(bounds[:-1], ngram_counts)
    vocab_size = int(codes.max(initial=0)) + 1
    ngram_keys = segment_ids(ngram_counts)
    for offset in range(REPEAT_NGRAM_SIZE):
        if (int(ngram_keys.max(initial=0)) + 1) * vocab_size >= 1 << 63:
            ngram_keys = factorize(ngram_keys)
        ngram_keys = ngram_keys * vocab_size + codes[ngram_starts + offset]
    ngram_keys = factorize(ngram_keys)
    ngram_starts = ngram_starts[np.bincount(ngram_keys)[ngram_keys] > 1]
    is_repeated = np.zeros(len(codes), bool)
    for offset in range(REPEAT_NGRAM_SIZE):
        is_repeated[ngram_starts + offset] = True
    return is_repeated


def _compute_statistics(texts: pa.Array) -> list[np.ndarray]:
    words = WordBuffer(texts)

    def count_per_text(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), words.text_bounds))

    return [
        words.counts,
        segment_sums(words.ends - words.starts, words.bounds)
        - count_per_text(words.data >> 6 == 2),
        count_per_text(IS_SYMBOL_BYTE[words.data]),
        _count_duplicate_lines(words),
        segment_sums(
            flag_repeated_words(words.encode()[0], words.bounds), words.bounds
        ),
    ]


def _count_duplicate_lines(words: WordBuffer) -> np.ndarray:
    line_bounds = words.line_cuts()
    n_texts = len(words.counts)
    non_blank_lines = np.flatnonzero(
        np.diff(np.searchsorted(words.starts, line_bounds))
    )
    text_indices = (
        np.searchsorted(words.text_bounds, line_bounds[non_blank_lines], "right") - 1
    )
    line_codes = (
        words.pieces(line_bounds)
        .dictionary_encode()
        .indices.to_numpy()[non_blank_lines]
    )
    distinct_line_text_indices = distinct(
        text_indices * len(line_bounds) + line_codes
    ) // len(line_bounds)
    return np.bincount(text_indices, minlength=n_texts) - np.bincount(
        distinct_line_text_indices, minlength=n_texts
    )
