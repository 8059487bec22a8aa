"""Quality rules based on cross-document line frequency.

A line shared by many documents from the same host is boilerplate, such as a menu, notice or signature. These lines are
removed, and documents with too little remaining text are rejected. Only line hashes are shuffled for the count.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.arrays import to_list_array, hash_segments
from duebook.llm.frames import (
    passthrough_column,
    with_passthrough_columns,
    restore_columns,
    with_computed_columns,
)
from duebook.llm.text_statistics import with_text_statistics
from duebook.llm.words import ALPHANUMERIC_MASK, LOWERCASE_TABLE, WordBuffer
from duebook.operators.skew import large_lookup_join, lookup_join
from duebook.sources.scratch import materialize, materialize_with_cleanup

# Lines are compared on their alphanumeric characters, lowercased and with every digit mapped to 0.
NORMALIZATION_TABLE = LOWERCASE_TABLE.translate(
    bytes.maketrans(string.digits.encode(), b"0" * len(string.digits))
)


@dataclass(frozen=True)
class LineThresholds:
    """Thresholds for removing boilerplate lines and rejecting documents.

    A line is removed if its document frequency within a host exceeds both `max_documents` and the fraction `max_share`.
    A document with removed lines is rejected if fewer than `min_words` words remain or the fraction of words removed
    exceeds `max_loss`.
    """

    max_documents: int = 5
    max_share: float = 0.005
    min_words: int = 50
    max_loss: float = 0.5


def apply_line_rules(
    docs: DataFrame,
    thresholds: LineThresholds = LineThresholds(),
    *,
    host: str = "source",
) -> DataFrame:
    """Remove frequent lines from `text` and add quality flags. Requires `doc_id`, `text` and the host column.

    Adds the `with_text_statistics` columns for the original text, followed by `n_removed_lines`, `n_removed_words`,
    `depleted` (too little text remains after removal) and `kept` (not depleted and passes the basic rules).

    Identical texts count as one document, so exact duplicates do not turn a text into boilerplate, and duplicate rows
    get the same result. Null hosts and ids are treated as regular values. A null text stays null and fails the basic
    rules. Lines without a letter or digit are never removed. Other columns pass through unless an output column has
    the same name. Texts are never truncated, and empty input returns no rows.
    """
    removals = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _find_frequent_lines(docs, host, thresholds),
        "frequent-lines",
    )
    with_stats = with_text_statistics(docs, thresholds.min_words)
    rows = with_passthrough_columns(
        with_stats,
        row=_row_key(host),
        words=F.col("n_words"),
        failed=F.col("base_failed"),
    )
    rows = large_lookup_join(
        rows, removals, "row", "left", census=docs.select(_row_key(host).alias("row"))
    )

    text = passthrough_column(with_stats, "text")
    removed_words = F.coalesce("lost", F.lit(0))
    lines = F.col("lines")
    too_short = (F.col("words") - removed_words < thresholds.min_words) | (
        removed_words > thresholds.max_loss * F.col("words")
    )
    is_depleted = (removed_words > 0) & too_short
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), "numbers"
    )
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda index: lines[index]), "\n"
    )
    return restore_columns(
        rows.withColumn("lines", F.when(removed_words > 0, F.split(text, "\n"))),
        with_stats,
        text=F.when(removed_words > 0, cleaned_text).otherwise(text),
        n_removed_lines=F.coalesce(F.array_size("numbers"), F.lit(0)).cast("long"),
        n_removed_words=removed_words,
        depleted=is_depleted,
        kept=~F.col("failed") & ~is_depleted,
    )


def _row_key(host: str) -> Column:
    """Build a null-safe join key that distinguishes rows with the same id."""
    return F.struct("doc_id", F.xxhash64(host, "text").alias("version"))


def _find_frequent_lines(
    docs: DataFrame, host: str, thresholds: LineThresholds
) -> DataFrame:
    """For each `row` with frequent lines, return their line `numbers` and total word count (`lost`)."""
    keyed = docs.select(
        _row_key(host).alias("row"),
        F.xxhash64(host).alias("host"),
        F.xxhash64("text").alias("content"),
        "text",
    )
    hashed = with_computed_columns(
        keyed,
        _hash_lines,
        ["text"],
        "lines array<struct<line: long, number: int, words: long>>",
    )
    hashed = materialize(hashed.drop("text"), "lines")

    doc_lines = hashed.select("host", "content", F.explode("lines.line").alias("line"))
    doc_freqs = doc_lines.groupBy("host", "line").agg(
        F.count_distinct("content").alias("documents")
    )
    doc_freqs = materialize(
        doc_freqs.filter(F.col("documents") > thresholds.max_documents), "counts"
    )
    host_sizes = hashed.groupBy("host").agg(F.count_distinct("content").alias("size"))
    frequent = lookup_join(doc_freqs, host_sizes, "host").filter(
        F.col("documents") > thresholds.max_share * F.col("size")
    )
    frequent = materialize(frequent.select("host", "line"), "frequent")

    matched = lookup_join(
        hashed.select("row", "host", F.inline("lines")),
        frequent,
        ["host", "line"],
        "left_semi",
    )
    per_row = matched.groupBy("row").agg(
        F.collect_set(F.struct("number", "words")).alias("found")
    )
    removed_words = F.aggregate(
        "found.words", F.lit(0).cast("long"), lambda total, words: total + words
    )
    return per_row.select(
        "row", F.col("found.number").alias("numbers"), removed_words.alias("lost")
    )


def _hash_lines(texts: pa.Array) -> list[pa.Array]:
    normalized = WordBuffer(texts, ALPHANUMERIC_MASK, NORMALIZATION_TABLE)
    line_bounds = normalized.line_cuts()
    term_counts = np.diff(np.searchsorted(normalized.starts, line_bounds))
    word_counts = np.diff(np.searchsorted(WordBuffer(texts).starts, line_bounds))
    first_lines = np.searchsorted(line_bounds, normalized.text_bounds)
    nonempty_lines = np.flatnonzero(term_counts)
    bounds = np.searchsorted(nonempty_lines, first_lines)
    fields = {
        "line": hash_segments(normalized.hashes(), term_counts).view(np.int64)[
            nonempty_lines
        ],
        "number": nonempty_lines - np.repeat(first_lines[:-1], np.diff(bounds)),
        "words": word_counts[nonempty_lines],
    }
    return [to_list_array(bounds, pa.record_batch(fields).to_struct_array())]
