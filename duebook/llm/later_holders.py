"""Fallback search for passages that match a later occurrence of their min-hashes rather than the first.

Contexts (a min-hash occurrence and its surrounding words) are grouped by min-hash. Each passage is verified against
growing batches of earlier contexts until one matches or none remain. Only contexts that cannot match are pruned.

A min-hash becomes a hot key when thousands of documents embed the same passage in different surrounding text, leaving
too many contexts to compare pairwise. Two such contexts either share a rare shingle or match on common shingles alone.
The first case is covered by comparing the few contexts that contain each rare shingle. For the second, contexts that
differ only in rare shingles get the same signature (`shape`), and the first one represents the rest as a match source.
A hot key of this kind has few signatures, so it costs only a few rows per context.

A repeated passage produces a hot key for each of its min-hashes, and a text appears under all of them with mostly the
same words. These keys share an `origin`, the text segment where they first occur, so a text emits one posting per rare
shingle for all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.arrays import (
    to_list_array,
    counts_to_bounds,
    factorize,
    segment_ids,
    ranges,
    run_start_mask,
    mix64,
)
from duebook.llm.bloom import BloomFilter
from duebook.llm.frames import (
    block_size,
    iter_chunks,
    replicate_to_join_cells,
    with_computed_columns,
)
from duebook.llm.words import WordBuffer
from duebook.operators.mutations import union_all
from duebook.operators.skew import lookup_join
from duebook.sources.scratch import materialize, materialize_and_measure

if TYPE_CHECKING:
    from duebook.llm.repeated_passages import PassageMatchConfig

# `text` covers the passages, starting at `first`, that have min-hash `value` at position `centre`. `pending` holds the
# offsets, relative to `first`, of the passages that are still unmatched.
CONTEXTS = "doc_id long, version int, value long, centre int, first int, pending array<int>, text string"
MATCHES = (
    "doc_id long, version int, source_id long, source_version int, start int, end int"
)
IN_CELL = ["cell", "doc_id", "version", "first", "centre", "pending", "text"]

# A min-hash with at most this many contexts is processed in a single cell.
LEAST_CROWD = 256

# A shingle is common if at least COMMON_FROM sampled contexts contain it. A shingle that occurs in a full block of
# contexts almost certainly qualifies.
SAMPLED_PER_BLOCK, COMMON_FROM = 16, 6

# Texts are divided into segments (`stretch`) of 256 words.
STRETCH_BITS = 8

SEEKERS_PER_STEP = 1024
PAIRS_PER_STEP = 4096
LONGEST_TURN = 64


def match_pending_passages(contexts: DataFrame, rule: PassageMatchConfig) -> DataFrame:
    """Match pending passages to earlier passages that have the same min-hash at the same offset.

    The input has the `CONTEXTS` schema and the result has the `MATCHES` schema.
    """
    cells = _cells(materialize(contexts, "contexts"), rule).repartition("cell")
    return cells.sortWithinPartitions(IN_CELL[:4]).mapInArrow(
        partial(_search_cells, rule), MATCHES
    )


def meets_similarity_threshold(
    left: np.ndarray, right: np.ndarray, percent: int
) -> np.ndarray:
    """Return a mask of the passage pairs that are anchored at both ends and meet the Jaccard threshold.

    Each row of `left` and `right` holds the shingles of one passage.
    """

    def is_anchored(edge: int) -> np.ndarray:
        return (left[:, edge, None] == right).any(axis=1) | (
            right[:, edge, None] == left
        ).any(axis=1)

    def count_distinct(passages: np.ndarray) -> np.ndarray:
        return 1 + np.count_nonzero(np.diff(np.sort(passages, axis=1), axis=1), axis=1)

    is_match = is_anchored(0) & is_anchored(-1)
    left, right = left[is_match], right[is_match]
    union_size = count_distinct(np.hstack([left, right]))
    is_match[is_match] = (
        100 * (count_distinct(left) + count_distinct(right) - union_size)
        >= percent * union_size
    )
    return is_match


def _cells(contexts: DataFrame, rule: PassageMatchConfig) -> DataFrame:
    """Assign contexts to cells of bounded size so that every passage with a match shares a cell with one."""
    pending_count = F.count_if(F.size("pending") > 0).alias("seekers")
    origin = F.xxhash64(
        F.min("doc_id"), F.min_by(F.shiftright("centre", STRETCH_BITS), "doc_id")
    ).alias("origin")
    needs_search = (
        F.max(F.when(F.size("pending") > 0, F.col("doc_id"))) > F.min("doc_id")
    ).alias("sought")
    key_stats = contexts.groupBy("value").agg(
        F.count("*").alias("crowd"), pending_count, origin, needs_search
    )
    key_stats = key_stats.withColumn("block", block_size("crowd", LEAST_CROWD))
    hot_keys, metrics = materialize_and_measure(
        key_stats.filter("crowd > block"), "crowds", {"values": F.count("*")}
    )
    unsplit = (
        BloomFilter(key_stats.filter("sought"), "value")
        .passing(contexts)
        .withColumn("cell", F.col("value"))
    )
    if not metrics["values"]:
        return unsplit.select(IN_CELL)

    skewed = materialize(
        _with_rare_shingles(
            lookup_join(contexts, hot_keys.filter("seekers > 0"), "value"), rule
        ),
        "shapes",
    )
    signatures = skewed.groupBy("value", "shape").agg(
        F.min(F.struct("doc_id", "holder"))["holder"].alias("holder")
    )
    signatures = materialize(
        signatures.select("value", "holder", F.lit(True).alias("stands_for_all")),
        "first-of-shape",
    )
    rows = lookup_join(
        skewed, signatures.groupBy("value").agg(F.count("*").alias("holders")), "value"
    )
    rows = rows.join(signatures.drop("value"), "holder", "left")
    by_signature = replicate_to_join_cells(
        rows,
        "value",
        "holder",
        seeks=F.size("pending") > 0,
        holds=F.col("stands_for_all"),
    )
    parts = [
        lookup_join(unsplit, hot_keys, "value", "left_anti"),
        _replicate_to_cells(skewed),
        by_signature.withColumn(
            "pending", F.when(F.col("seeks"), F.col("pending")).otherwise(F.array())
        ),
    ]
    return union_all(part.select(IN_CELL) for part in parts)


def _with_rare_shingles(skewed: DataFrame, rule: PassageMatchConfig) -> DataFrame:
    """Add each context's id (`holder`), its `rare` shingles and a hash of its text with those masked (`shape`).

    Common shingles are estimated from a sample. This only affects cell assignment, not whether a passage is matched.
    """

    def tokenize(origins: pa.Array, texts: pa.Array) -> list[pa.Array]:
        shingles, bounds = WordBuffer(texts).shingles(rule.shingle_words)
        return [
            to_list_array(
                bounds,
                shingles.view(np.int64)
                + np.repeat(origins.to_numpy(), np.diff(bounds)),
            )
        ]

    skewed = skewed.withColumn(
        "holder", F.xxhash64("doc_id", "version", "value", "centre", "first")
    )
    skewed = materialize(
        with_computed_columns(
            skewed, tokenize, ["origin", "text"], "tokens array<long>"
        ),
        "tokens",
    )
    sample = skewed.filter(F.pmod("holder", "block") < SAMPLED_PER_BLOCK)
    by_token = sample.select(
        "value", F.explode(F.array_distinct("tokens")).alias("token")
    ).groupBy("value", "token")
    common = by_token.count().filter(F.col("count") >= COMMON_FROM).groupBy("value")
    common = materialize(common.agg(F.collect_list("token").alias("common")), "common")
    rare = F.array_except("tokens", F.coalesce("common", F.array()))

    def mask_rare_token(token: Column) -> Column:
        return F.when(
            F.array_contains("rare", token), F.array_position("rare", token)
        ).otherwise(token)

    signature = F.xxhash64(
        F.col("centre") - F.col("first"), F.transform("tokens", mask_rare_token)
    )
    rows = lookup_join(skewed, common, "value", "left").withColumn("rare", rare)
    return rows.withColumn("shape", signature).drop("tokens", "common")


def _replicate_to_cells(skewed: DataFrame) -> DataFrame:
    """Replicate each context to one `cell` per group of text segments with which it shares a rare shingle."""
    segment_key = F.xxhash64(
        "doc_id", "version", "origin", F.shiftright("first", STRETCH_BITS)
    )
    contexts = skewed.filter(F.size("rare") > 0).withColumn("stretch", segment_key)
    groups = _build_postings(contexts).repartition("token").groupBy("token")
    groups = groups.agg(
        F.sort_array(F.collect_list("stretch")).alias("stretches")
    ).filter(F.size("stretches") > 1)
    # Identify each group by the shingles that occur in exactly that set of segments.
    groups = groups.groupBy("stretches").agg(F.collect_list("token").alias("shared"))
    members = groups.select(F.explode("stretches").alias("stretch"), "shared")
    with_groups = contexts.join(
        members.groupBy("stretch").agg(F.collect_list("shared").alias("meetings")),
        "stretch",
    )
    overlapping_groups = F.filter(
        "meetings", lambda shared: F.arrays_overlap(shared, "rare")
    )
    cells = F.transform(
        overlapping_groups, lambda shared: F.xxhash64("value", F.array_min(shared))
    )
    return with_groups.withColumn("cell", F.explode(cells))


def _build_postings(contexts: DataFrame) -> DataFrame:
    """Return one row per segment (`stretch`) and rare `token`, deduplicated across the segment's windows."""
    per_segment = contexts.groupBy("stretch").agg(
        F.array_distinct(F.flatten(F.collect_list("rare"))).alias("rare")
    )
    return per_segment.select("stretch", F.explode("rare").alias("token"))


def _search_cells(
    rule: PassageMatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in filter(len, map(_filter_searchable_cells, _chunk_by_cell(batches))):
        index = _ContextIndex(rows, rule)
        queries = index.seekers(rows["pending"])
        for offset in range(0, len(queries), SEEKERS_PER_STEP):
            positions = queries[offset : offset + SEEKERS_PER_STEP]
            source_row = index.sources(positions)
            positions, source_row = (
                positions[source_row < len(rows)],
                source_row[source_row < len(rows)],
            )
            row = index.row[positions]
            start = rows["first"].to_numpy()[row] + positions - index.bounds[row]
            run_starts = run_start_mask(
                row, source_row, positions - np.arange(len(positions))
            )
            keys = [
                rows[name].take(side[run_starts])
                for side in (row, source_row)
                for name in ("doc_id", "version")
            ]
            span = [
                pa.array(edge, pa.int32())
                for edge in (
                    start[run_starts],
                    start[np.roll(run_starts, -1)] + rule.words,
                )
            ]
            yield pa.record_batch(
                keys + span,
                ["doc_id", "version", "source_id", "source_version", "start", "end"],
            )


def _filter_searchable_cells(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Keep only the cells that have a pending passage after their first row."""
    is_cell_start = run_start_mask(rows["cell"].to_numpy())
    cell = np.cumsum(is_cell_start)
    is_query = (rows["pending"].value_lengths().to_numpy() > 0) & ~is_cell_start
    return rows.filter(np.bincount(cell, is_query)[cell] > 0)


def _chunk_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rechunk sorted rows so that no cell is split across chunks."""
    buffer = []
    for batch in batches:
        for columns in iter_chunks(batch.columns):
            rows = pa.record_batch(columns, schema=batch.schema)
            last_cell_start = np.flatnonzero(run_start_mask(rows["cell"].to_numpy()))[
                -1
            ]
            if last_cell_start or (buffer and buffer[-1]["cell"][0] != rows["cell"][0]):
                yield pa.concat_batches([*buffer, rows[:last_cell_start]])
                buffer = []
            buffer.append(rows[last_cell_start:])
    if buffer:
        yield pa.concat_batches(buffer)


class _ContextIndex:
    """Inverted shingle index over a chunk of cells. A passage is identified by the position of its first shingle."""

    def __init__(self, rows: pa.RecordBatch, rule: PassageMatchConfig):
        self.rule = rule
        self.doc_ids = rows["doc_id"].to_numpy()
        shingles, self.bounds = WordBuffer(rows["text"]).shingles(rule.shingle_words)
        is_cell_start = run_start_mask(rows["cell"].to_numpy())
        sizes = np.diff(self.bounds)
        cell = np.cumsum(is_cell_start) - 1
        self.row = segment_ids(sizes)
        span = rule.width - 1
        # A token identifies a (shingle, cell) pair. `places` holds offsets aligned on each row's min-hash.
        self.tokens = factorize(factorize(shingles) * len(rows) + cell[self.row])
        self.places = ranges(
            rows["first"].to_numpy() - rows["centre"].to_numpy() + rule.width, sizes
        )

        # A slot is a (cell, aligned offset) pair. It lists the first occurrence of each passage that starts there.
        self.slots, starts = cell[self.row] * 2 * rule.width + self.places, ranges(
            self.bounds[:-1], sizes - span
        )
        prefix_sums = counts_to_bounds(shingles.view(np.int64)).view(np.uint64)
        fingerprints = mix64(
            prefix_sums[starts + rule.width]
            - prefix_sums[starts]
            + self.slots[starts].view(np.uint64)
        )
        fingerprints = mix64(fingerprints + shingles[starts]) + shingles[starts + span]
        starts = starts[run_start_mask(np.maximum.accumulate(factorize(fingerprints)))]
        self.slotted = np.sort(self.slots[starts] * len(shingles) + starts)

        positional_keys = self.tokens * 2 * rule.width + self.places
        by_token = np.argsort(self.tokens, kind="stable")
        by_key = np.argsort(positional_keys, kind="stable")
        self.lists = self.row[
            np.concatenate([by_token, by_key, self.slotted % len(shingles)])
        ]
        self.placed, counts = positional_keys[by_key], np.bincount(self.tokens)
        self.list_starts = counts_to_bounds(counts)
        self.seen_before = np.empty_like(by_token)
        self.seen_before[by_token] = ranges(0, counts)

        # More shingles may go unmatched when the other passage repeats some and so has a smaller shingle set.
        is_repeat = ~run_start_mask(self.tokens[by_token], self.row[by_token])
        repeats = np.bincount(self.row[by_token[is_repeat]], minlength=len(rows))
        min_set_size = (
            rule.width
            - np.maximum.reduceat(repeats, np.flatnonzero(is_cell_start))[cell]
        )
        max_unmatched = (100 * rule.width - rule.percent * min_set_size) // (
            100 + rule.percent
        )
        self.spare = np.minimum(max_unmatched, rule.width * (100 - rule.percent) // 100)

    def seekers(self, pending: pa.Array) -> np.ndarray:
        """Return the positions of the pending passages that have few enough unseen shingles to still match."""
        row = segment_ids(pending.value_lengths().to_numpy())
        positions = self.bounds[row] + pending.flatten().to_numpy()
        cum_unseen = counts_to_bounds(self.seen_before == 0)
        return positions[
            cum_unseen[positions + self.rule.width] - cum_unseen[positions]
            <= self.spare[row]
        ]

    def sources(self, positions: np.ndarray) -> np.ndarray:
        """Return a matching row from an earlier document for each passage, or the row count if there is none."""
        passages = sliding_window_view(self.tokens, self.rule.width)
        no_match = len(self.doc_ids)
        query, cursor, remaining = self._lists_to_try(positions, passages[positions])
        source_rows = np.full(len(positions), no_match)
        batch_size = 1
        while len(query):
            consumed = np.minimum(remaining, batch_size)
            pair_query = np.repeat(query, consumed)
            row = self.lists[ranges(cursor, consumed)]
            query_pos = positions[pair_query]
            row_start = self.bounds[row]
            source_pos = row_start + self.places[query_pos] - self.places[row_start]
            in_bounds = (source_pos >= row_start) & (
                source_pos + self.rule.width <= self.bounds[row + 1]
            )
            pairs = np.flatnonzero(
                in_bounds & (self.doc_ids[row] < self.doc_ids[self.row[query_pos]])
            )
            for offset in range(0, len(pairs), PAIRS_PER_STEP):
                chunk = pairs[offset : offset + PAIRS_PER_STEP]
                hits = chunk[
                    meets_similarity_threshold(
                        passages[query_pos[chunk]],
                        passages[source_pos[chunk]],
                        self.rule.percent,
                    )
                ]
                np.minimum.at(source_rows, pair_query[hits], row[hits])
            active = (remaining > consumed) & (source_rows[query] == no_match)
            query = query[active]
            cursor = (cursor + consumed)[active]
            remaining = (remaining - consumed)[active]
            batch_size = min(2 * batch_size, LONGEST_TURN)
        return source_rows

    def _lists_to_try(
        self, positions: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the slices of `lists` that cover all candidate rows, as arrays of passage index, start and length."""
        width, row = self.rule.width, self.row[positions]
        prior_counts = sliding_window_view(self.seen_before, width)[positions]
        # Prefix filter: a match contains at least one of any `max_unmatched + 1` shingles. Probe the rarest, which have
        # the shortest posting lists.
        order = np.argsort(tokens, axis=1, kind="stable")
        unique = np.empty(tokens.shape, bool)
        np.put_along_axis(
            unique,
            order,
            np.diff(np.take_along_axis(tokens, order, 1), prepend=-1) > 0,
            1,
        )
        max_unmatched = np.minimum(
            self.spare[row], unique.sum(axis=1) * (100 - self.rule.percent) // 100
        )
        rank = np.argsort(
            np.argsort(
                np.where(unique, prior_counts, len(self.tokens)), axis=1, kind="stable"
            ),
            axis=1,
        )
        starts = self.list_starts[tokens]
        counts = prior_counts * (rank <= max_unmatched[:, None])
        for edge in (0, width - 1):
            # If a boundary shingle is unseen, a match must have one of this passage's other shingles at that boundary.
            unseen = np.flatnonzero(prior_counts[:, edge] == 0)
            probe_keys = (
                tokens[unseen] * 2 * width + self.places[positions[unseen] + edge, None]
            )
            low = np.searchsorted(self.placed, probe_keys)
            high = np.searchsorted(self.placed, probe_keys, "right")
            cheaper = (high - low).sum(axis=1) < counts[unseen].sum(axis=1)
            starts[unseen[cheaper]], counts[unseen[cheaper]] = (
                len(self.tokens) + low[cheaper],
                (high - low)[cheaper],
            )
        # When no shingle is rare, it is cheaper to scan all earlier passages in the slot.
        slot_key = self.slots[positions] * len(self.tokens)
        low = np.searchsorted(self.slotted, slot_key)
        high = np.searchsorted(self.slotted, slot_key + positions)
        cheaper = high - low < counts.sum(axis=1)
        counts[cheaper] = 0
        starts[cheaper, 0], counts[cheaper, 0] = (
            2 * len(self.tokens) + low[cheaper],
            (high - low)[cheaper],
        )
        return np.nonzero(counts)[0], starts[counts > 0], counts[counts > 0]
