"""Substring deduplication: remove passages that are exact or near duplicates of passages in an earlier document.

1. For each of several hash functions, compact windows group a text's passages by the min-hash of their shingles.
2. Each window is matched to the first occurrence of its value in the corpus. A passage shared by a third of all
   documents therefore costs one row per document, with no pairwise comparison.
3. An interval join across the hash functions finds passages where enough functions agree on the source position.
   Where they disagree, their values form bands, and each band is matched to its own first occurrence.
4. Both texts are fetched in small tiles, and each candidate passage is verified by comparing shingles.
5. A passage whose min-hashes all recur, but which does not match their first occurrences, may still equal a later
   occurrence. These few are grouped by fingerprint, which guarantees that all exact duplicates are found.
6. Any other unmatched passage is verified against later occurrences of its bands, until one matches or all
   occurrences preceding it are exhausted.

If a min-hash occurs several times in a passage, the passage is aligned on the first occurrence. A passage that only
duplicates an earlier one in the same text is excluded from the search, and is kept or removed along with that one.

Most windows and texts have no duplicates. Bloom filters keep them out of the shuffles but never determine a match.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.llm.arrays import (
    to_list_array,
    counts_to_bounds,
    factorize,
    merge_spans,
    segment_ids,
    ranges,
    run_start_mask,
    mix64,
    segment_sums,
)
from duebook.llm.bloom import BloomFilter
from duebook.llm.compact_windows import build_compact_windows
from duebook.llm.frames import (
    passthrough_column,
    with_passthrough_columns,
    restore_columns,
    flat_map,
    with_computed_columns,
)
from duebook.llm.interval_join import INTERVAL_COLUMNS, RUNS_SCHEMA, join_intervals
from duebook.llm.later_holders import (
    CONTEXTS,
    match_pending_passages,
    meets_similarity_threshold,
)
from duebook.llm.spans import (
    SPANS_SCHEMA,
    merge_word_spans,
    unpack_spans,
    remove_spans_from_texts,
)
from duebook.llm.words import WordBuffer
from duebook.operators.skew import large_lookup_join, lookup_join, with_key_aggregates
from duebook.sources.scratch import (
    compact_scratch,
    materialize,
    materialize_with_cleanup,
)

# A tile holds the words of 256 consecutive passages.
TILE_BITS = 8
TILE = 1 << TILE_BITS

PASSAGES_PER_STEP = 4096

# Number of hash bits shuffled to check whether a hash may have duplicates.
SCREEN_BITS = 40

# A text is keyed by its id and a content hash, which distinguishes texts that share an id.
TEXT_KEY = ["doc_id", "version"]
TILE_KEY = [*TEXT_KEY, "tile"]

# Here `first` and `last` are offsets from `centre`, which keeps the values small.
WINDOWS = "windows array<struct<value: long, family: int, centre: int, first: int, last: int, tied: boolean, leads: boolean>>"
TILES = "doc_id long, version int, tile int, text string"
FINDINGS = "doc_id long, version int, source_id long, source_version int, start int, end int, fingerprint long, near boolean"


@dataclass(frozen=True)
class PassageMatchConfig:
    """Passage matching settings. A passage is `words` consecutive words; longer duplicates are overlapping passages.

    Two passages match if the Jaccard similarity of their `shingle_words`-word shingles is at least `percent`, and at
    each end one of them has a shingle that the other contains. For each band of `agreeing` of its `hashes` min-hashes,
    a passage is verified against earlier passages with the same values in the same positions, until one matches. With
    the defaults, 97% of pairs exactly at the threshold share a band.
    """

    words: int = 50
    shingle_words: int = 5
    percent: int = 80
    hashes: int = 4
    agreeing: int = 2

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.words and 1 <= self.agreeing <= self.hashes
        ):
            raise ValueError(
                "a passage must hold a shingle, and no more functions can agree than there are"
            )

    @property
    def width(self) -> int:
        """The number of shingles in a passage."""
        return self.words - self.shingle_words + 1


def remove_repeated_passages(
    docs: DataFrame, rule: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Remove passages from each row's `text` that match a passage in a document with a lower `doc_id`.

    Words are split on ASCII whitespace and are case-sensitive. Adds `n_words` and the removed code point `spans`, both
    for the original text; `n_removed_words`; the `source_ids` in which the passages were found; and `repeated`, which
    is also true for those sources.

    Duplicates within a document or between rows that share an id are kept; duplicate rows get the same result. Rows
    with a null id are not compared, and null text stays null. Other columns pass through unless they share a name with
    an output column. Texts are never truncated, and empty input returns no rows.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), F.hash("text").alias("version"), "text"
    ).dropna()
    with compact_scratch():
        repeats = materialize_with_cleanup(
            docs.sparkSession, lambda: _find_repeats(texts, rule), "repeats"
        )
    rows = with_passthrough_columns(
        docs, doc_id=F.col("doc_id").cast("long"), version=F.hash("text")
    )
    repeats_filter = BloomFilter(repeats, TEXT_KEY)
    joined = large_lookup_join(
        repeats_filter.passing(rows), repeats, TEXT_KEY, "left", census=rows
    )
    rows = joined.unionByName(repeats_filter.stopped(rows), allowMissingColumns=True)
    rows = rows.withColumn("text", passthrough_column(docs, "text"))
    result_schema = f"text string, n_words long, removed long, spans {SPANS_SCHEMA}"
    rows = with_computed_columns(
        rows, partial(_cut, rule), ["text", "passages"], result_schema
    )
    return restore_columns(
        rows,
        docs,
        text=F.col("text"),
        n_words=F.col("n_words"),
        n_removed_words=F.col("removed"),
        repeated=F.isnotnull("passages"),
        source_ids=F.coalesce("source_ids", F.array()),
        spans=F.col("spans"),
    )


def _find_repeats(texts: DataFrame, rule: PassageMatchConfig) -> DataFrame:
    """Return the `passages` to remove, if any, and their `source_ids` for each text on either side of a match."""
    candidates = materialize_with_cleanup(
        texts.sparkSession, lambda: _generate_candidates(texts, rule), "candidates"
    )
    tiled_candidates = _with_tiles(
        candidates.filter(F.isnull("crowd")).drop("band", "centre", "crowd"),
        texts,
        rule,
    )
    verified = materialize(
        flat_map(tiled_candidates, partial(_verify_candidates, rule), FINDINGS),
        "findings",
    )
    unmatched = verified.filter(F.isnotnull("fingerprint")).drop(
        "source_id", "source_version"
    )
    exact_matches = _with_first_occurrence(
        _filter_recurring_keys(unmatched, "fingerprint"),
        "fingerprint",
        census=unmatched,
    )
    matches = verified.filter(F.isnull("fingerprint")).unionByName(
        exact_matches.filter(F.col("source_id") < F.col("doc_id"))
    )
    matches = materialize(matches.drop("fingerprint"), "matches")
    frequent_hash_tiles = _build_crowded_tiles(
        candidates.filter(F.isnotnull("crowd")), matches, texts, rule
    )
    fallback_matches = match_pending_passages(
        flat_map(frequent_hash_tiles, partial(_extract_contexts, rule), CONTEXTS), rule
    )
    matches = matches.drop("near").unionByName(fallback_matches)
    match_sides = F.array(
        F.struct(*TEXT_KEY, F.struct("start", "end").alias("passage"), "source_id"),
        F.struct(
            *_source_key(), F.lit(None).alias("passage"), F.lit(None).alias("source_id")
        ),
    )
    source_ids = F.sort_array(F.collect_set("source_id")).alias("source_ids")
    return (
        matches.select(F.inline(match_sides))
        .groupBy(TEXT_KEY)
        .agg(F.collect_list("passage").alias("passages"), source_ids)
    )


def _source_key() -> list[Column]:
    return [
        F.col("source_id").alias("doc_id"),
        F.col("source_version").alias("version"),
    ]


def _with_first_occurrence(
    rows: DataFrame,
    key: str,
    *source_cols: str,
    census: DataFrame,
    leads: Column | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Keep rows whose key occurs in several documents, adding the first `leads` row as their source and `extra_aggs`."""
    order = F.col("doc_id") if leads is None else F.when(leads, F.col("doc_id"))
    source_aggs = {
        f"source_{name}": F.min_by(name, order) for name in ("version", *source_cols)
    }
    aggregates = {
        "source_id": F.min("doc_id"),
        **source_aggs,
        **extra_aggs,
        "latest": F.max("doc_id"),
    }
    with_source = with_key_aggregates(rows, key, aggregates, census=census)
    return with_source.filter(F.col("source_id") < F.col("latest")).drop("latest")


def _filter_recurring_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keep all rows whose hash `key` occurs more than once, plus a few false positives."""
    with_prefix = rows.withColumn(
        "_screen", F.shiftrightunsigned(key, 64 - SCREEN_BITS)
    )
    duplicate_prefixes = (
        with_prefix.groupBy("_screen").count().filter(F.col("count") > 1)
    )
    return (
        BloomFilter(duplicate_prefixes, "_screen").passing(with_prefix).drop("_screen")
    )


def _find_matching_runs(texts: DataFrame, rule: PassageMatchConfig) -> DataFrame:
    windows = materialize(
        with_computed_columns(
            texts, partial(_compute_windows, rule), ["text"], WINDOWS
        ).drop("text"),
        "windows",
    )
    windows = windows.select(*TEXT_KEY, F.inline("windows"))
    recurring = _filter_recurring_keys(windows, "value")
    occurrence_count = F.sum(F.col("tied").cast("int") + 1)
    with_source = _with_first_occurrence(
        recurring,
        "value",
        "centre",
        census=windows,
        leads=F.col("leads"),
        crowd=occurrence_count,
    )
    intervals = with_source.groupBy(TEXT_KEY).agg(
        F.collect_set(F.struct(*INTERVAL_COLUMNS))
    )
    return flat_map(
        intervals, partial(join_intervals, rule.hashes, rule.agreeing), RUNS_SCHEMA
    )


def _generate_candidates(texts: DataFrame, rule: PassageMatchConfig) -> DataFrame:
    """Return runs of passages to verify, each against a source at offset `shift`, or by fingerprint if `open` is set.

    Windows with frequent min-hashes (non-null `crowd`) pass through unchanged.
    """
    runs = materialize_with_cleanup(
        texts.sparkSession, lambda: _find_matching_runs(texts, rule), "runs"
    )
    is_band = F.isnotnull("band") & F.isnull("crowd")
    bands = runs.filter(is_band).select(*TEXT_KEY, "band", "centre", "first", "last")
    with_source = _with_first_occurrence(bands, "band", "centre", census=bands)
    shift = (F.col("source_centre") - F.col("centre")).alias("shift")
    tile = F.shiftright("first", TILE_BITS)
    # Bands from the same duplicate overlap, so merge them to verify each tile only once.
    merged = (
        with_source.filter(F.col("source_id") < F.col("doc_id"))
        .groupBy(*TEXT_KEY, "source_id", "source_version", shift, tile.alias("tile"))
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.lit(False).alias("open"),
        )
    )
    return runs.filter(~is_band).unionByName(
        merged.drop("tile"), allowMissingColumns=True
    )


def _extract_requested_tiles(
    requested: DataFrame, texts: DataFrame, rule: PassageMatchConfig
) -> DataFrame:
    """Return one row per requested tile, plus a few false positives. Texts are split map-side, before any shuffle."""
    tiles = flat_map(
        BloomFilter(requested, TEXT_KEY).passing(texts),
        partial(_split_into_tiles, rule),
        TILES,
    )
    return BloomFilter(requested, TILE_KEY).passing(tiles).dropDuplicates(TILE_KEY)


def _build_crowded_tiles(
    windows: DataFrame, matches: DataFrame, texts: DataFrame, rule: PassageMatchConfig
) -> DataFrame:
    """Return each tile that has windows with frequent min-hashes, along with those windows, known matches and text."""
    key = TILE_KEY
    tile_range = F.sequence(
        *(F.shiftright(bound, TILE_BITS) for bound in ("first", "last"))
    )
    windows = windows.withColumn("tile", F.explode(tile_range))
    tiles = _extract_requested_tiles(windows, texts, rule)
    windows = windows.groupBy(key).agg(
        F.collect_list(F.struct("band", "centre", "first", "last")).alias("windows")
    )
    matches = matches.withColumn("tile", F.shiftright("start", TILE_BITS)).groupBy(key)
    matches = matches.agg(
        F.collect_list(F.struct("start", "end", "near")).alias("matches")
    )
    return (
        windows.join(matches, key, "left")
        .join(tiles, key)
        .select(*key, "windows", "matches", "text")
    )


def _with_tiles(
    candidates: DataFrame, texts: DataFrame, rule: PassageMatchConfig
) -> DataFrame:
    """Split candidates at the tile boundaries of both texts, then join each to its own tile and its source's words."""
    segments = candidates
    for name, shift in (("tile", F.lit(0)), ("source_tile", F.col("shift"))):
        tile_range = F.sequence(
            *(
                F.shiftright(F.col(bound) + shift, TILE_BITS)
                for bound in ("first", "last")
            )
        )
        tile_start = F.col(name) * TILE - shift
        clipped = {
            "first": F.greatest("first", tile_start),
            "last": F.least("last", tile_start + TILE - 1),
        }
        segments = segments.withColumn(name, F.explode(tile_range)).withColumns(clipped)
    source_key = ["source_id", "source_version", "source_tile"]
    source_tiles = _extract_requested_tiles(
        segments.select(source_key).toDF(*TILE_KEY).dropna(), texts, rule
    )
    with_source = lookup_join(
        segments, source_tiles.toDF(*source_key, "source_text"), source_key, "left"
    )
    offset = F.col("source_tile") * TILE - F.col("shift")
    source_slice = _slice_tile(
        F.col("source_text"),
        F.col("first") - offset,
        F.col("last") - offset + rule.words,
    )
    joined = with_source.withColumn("source_text", source_slice).join(
        _extract_requested_tiles(segments, texts, rule), TILE_KEY
    )
    return joined.select(F.struct(*candidates.columns), "text", "source_text")


def _slice_tile(tile: Column, start: Column, end: Column) -> Column:
    """Return words `start` to `end - 1` of a tile, clipped to the tile's length."""
    start_prefix, end_prefix = (
        F.call_function("substring_index", tile, F.lit(" "), count)
        for count in (start, end)
    )
    return F.substr(end_prefix.cast("binary"), F.octet_length(start_prefix) + 1).cast(
        "string"
    )


def _compute_windows(rule: PassageMatchConfig, texts: pa.Array) -> list[pa.Array]:
    """Compute each text's compact windows for every hash function. `leads` marks a value's first window in its text."""
    shingles, bounds = WordBuffer(texts).shingles(rule.shingle_words)
    families = [
        build_compact_windows(mix64(shingles + seed), bounds, rule.width)
        for seed in range(rule.hashes)
    ]
    value, centre, first, last, tied = map(np.concatenate, zip(*families, strict=True))
    text_idx = np.searchsorted(bounds, first, "right") - 1
    value = value.view(np.int64)
    fields = {
        "value": value,
        "family": segment_ids([len(family.value) for family in families]),
        "centre": centre - bounds[text_idx],
        "first": first - centre,
        "last": last - centre,
        "tied": tied,
        "leads": run_start_mask(
            np.maximum.accumulate(factorize(factorize(value) * len(bounds) + text_idx))
        ),
    }
    windows = (
        pa.record_batch(fields)
        .to_struct_array()
        .take(np.argsort(text_idx, kind="stable"))
    )
    return [
        to_list_array(
            counts_to_bounds(np.bincount(text_idx, minlength=len(texts))), windows
        )
    ]


def _split_into_tiles(
    rule: PassageMatchConfig, doc_ids: pa.Array, versions: pa.Array, texts: pa.Array
) -> list:
    """Split each text into tiles, normalizing whitespace to a single space between words."""
    words = WordBuffer(texts)
    tile_counts = np.maximum((words.counts - rule.words) // TILE + 1, 0)
    text_idx = segment_ids(tile_counts)
    tile_idx = ranges(0, tile_counts)
    first = words.bounds[text_idx] + tile_idx * TILE
    last = np.minimum(first + TILE + rule.words - 1, words.bounds[text_idx + 1]) - 1
    byte_ranges = zip(words.starts[first], words.ends[last], strict=True)
    tile_texts = [
        b" ".join(words.data[start:end].tobytes().split()) for start, end in byte_ranges
    ]
    return [
        doc_ids.take(text_idx),
        versions.take(text_idx),
        tile_idx,
        pa.array(tile_texts, pa.binary()).view(pa.string()),
    ]


def _verify_candidates(
    rule: PassageMatchConfig,
    candidates: pa.Array,
    texts: pa.Array,
    source_texts: pa.Array,
) -> list:
    """Return one row per run of matching passages, and one row with a fingerprint per unmatched `open` passage."""
    first, last = (candidates.field(name).to_numpy() for name in ("first", "last"))
    shingles, bounds = WordBuffer(texts).shingles(rule.shingle_words)
    source_shingles, source_bounds = WordBuffer(source_texts).shingles(
        rule.shingle_words
    )
    row_idx = segment_ids(last - first + 1)
    start = ranges(first, last - first + 1)
    offsets = bounds[row_idx] + start % TILE
    source_offsets = source_bounds[row_idx] + start - first[row_idx]

    fingerprints = _compute_fingerprints(shingles, offsets, rule.width)
    is_match = np.zeros(len(start), bool)
    comparable = np.flatnonzero(
        source_offsets + rule.width <= source_bounds[row_idx + 1]
    )
    is_match[comparable] = fingerprints[comparable] == _compute_fingerprints(
        source_shingles, source_offsets[comparable], rule.width
    )
    mismatched = comparable[~is_match[comparable]]
    is_near_match = np.zeros(len(start), bool)
    for batch_start in range(0, len(mismatched), PASSAGES_PER_STEP):
        batch = mismatched[batch_start : batch_start + PASSAGES_PER_STEP]
        pair = (
            sliding_window_view(hashes, rule.width)[positions[batch]]
            for hashes, positions in (
                (shingles, offsets),
                (source_shingles, source_offsets),
            )
        )
        is_match[batch] = is_near_match[batch] = meets_similarity_threshold(
            *pair, rule.percent
        )

    match_idx = np.flatnonzero(is_match)
    is_run_start = run_start_mask(
        row_idx[match_idx],
        is_near_match[match_idx],
        match_idx - np.arange(len(match_idx)),
    )
    unresolved_idx = np.flatnonzero(
        ~is_match & np.asarray(candidates.field("open"))[row_idx]
    )
    run_starts = np.append(match_idx[is_run_start], unresolved_idx)
    run_ends = np.append(match_idx[np.roll(is_run_start, -1)], unresolved_idx)
    keys = (
        candidates.field(name).take(row_idx[run_starts])
        for name in (*TEXT_KEY, "source_id", "source_version")
    )
    unmatched_fingerprints = pa.array(
        fingerprints[run_starts], mask=is_match[run_starts]
    )
    return [
        *keys,
        start[run_starts],
        start[run_ends] + rule.words,
        unmatched_fingerprints,
        is_near_match[run_starts],
    ]


def _compute_fingerprints(
    shingles: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    prefix_sums = counts_to_bounds(shingles.view(np.int64))
    return prefix_sums[starts + width] - prefix_sums[starts]


def _extract_contexts(rule: PassageMatchConfig, *columns: pa.Array) -> list:
    """Extract frequent-hash windows from their tiles. A passage is pending unless known matches cover all its words."""
    doc_ids, versions, tiles, windows, matches, texts = columns
    words, flat_windows, row_idx = (
        WordBuffer(texts),
        windows.flatten(),
        segment_ids(windows.value_lengths().to_numpy()),
    )
    tile_starts = tiles.to_numpy().astype(np.int64) * TILE
    first = np.maximum(flat_windows.field("first").to_numpy(), tile_starts[row_idx])
    last = np.minimum(
        flat_windows.field("last").to_numpy(), tile_starts[row_idx] + TILE - 1
    )
    offsets = words.bounds[:-1] - tile_starts
    starts, ends = unpack_spans(matches, offsets)
    low = offsets[row_idx] + first
    high = offsets[row_idx] + last + 1
    is_exact = ~np.asarray(matches.flatten().field("near"))

    # Skip windows covered by exact matches: the first occurrence represents all identical passages.
    uncovered = np.flatnonzero(
        ~_is_covered(low, high, starts[is_exact], ends[is_exact] - rule.words + 1)
    )
    row_idx, low, high = row_idx[uncovered], low[uncovered], high[uncovered]
    positions = ranges(low, high - low)
    is_pending = ~_is_covered(positions, positions + rule.words, starts, ends)
    byte_ranges = zip(words.starts[low], words.ends[high + rule.words - 2], strict=True)
    return [
        *(column.take(row_idx) for column in (doc_ids, versions)),
        *(flat_windows.field(name).take(uncovered) for name in ("band", "centre")),
        first[uncovered],
        to_list_array(
            counts_to_bounds(segment_sums(is_pending, counts_to_bounds(high - low))),
            ranges(0, high - low)[is_pending],
        ),
        pa.array(
            [words.data[start:end].tobytes() for start, end in byte_ranges], pa.binary()
        ).view(pa.string()),
    ]


def _is_covered(
    low: np.ndarray, high: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return whether each span `[low, high)` lies within the union of the spans `[starts, ends)`."""
    starts, ends = merge_spans(starts, ends)
    return high <= np.append(0, ends)[np.searchsorted(starts, low, "right")]


def _cut(rule: PassageMatchConfig, texts: pa.Array, passages: pa.Array) -> list:
    words = WordBuffer(texts)
    offsets = words.bounds + np.arange(len(words.bounds))
    starts, ends = unpack_spans(passages, offsets)
    has_matches = passages.value_lengths().fill_null(0).to_numpy() > 0
    partially_covered = np.flatnonzero(
        has_matches
        & ~_is_covered(offsets[:-1], offsets[:-1] + words.counts, starts, ends)
    )
    text_idx, start = _find_identical_passages(
        rule, texts.take(partially_covered), passages.take(partially_covered)
    )
    duplicate_starts = offsets[partially_covered[text_idx]] + start
    removed_counts, _, spans = merge_word_spans(
        words,
        offsets,
        np.append(starts, duplicate_starts),
        np.append(ends, duplicate_starts + rule.words),
    )
    return [remove_spans_from_texts(texts, spans), words.counts, removed_counts, spans]


def _find_identical_passages(
    rule: PassageMatchConfig, texts: pa.Array, passages: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and word offset of each passage identical to a matched passage in the same text."""
    shingles, bounds = WordBuffer(texts).shingles(rule.shingle_words)
    passage_counts = np.maximum(np.diff(bounds) - rule.width + 1, 0)
    text_idx = segment_ids(passage_counts)
    positions = ranges(bounds[:-1], passage_counts)
    fingerprints = (
        mix64(
            (_compute_fingerprints(shingles, positions, rule.width) + text_idx).view(
                np.uint64
            )
        )
        + shingles[positions]
    )
    group_ids = factorize(mix64(fingerprints) + shingles[positions + rule.width - 1])
    starts, ends = unpack_spans(passages, counts_to_bounds(passage_counts))
    is_match = np.zeros(len(group_ids), bool)
    is_match[group_ids[ranges(starts, ends - starts - rule.words + 1)]] = True
    return (
        text_idx[is_match[group_ids]],
        (positions - bounds[text_idx])[is_match[group_ids]],
    )
