"""Near-duplicate document detection using bottom-k sketches.

Shingles are hashed with a single hash function, and a document's sketch is its k smallest hashes. An inverted index
groups documents by sketch value. The sketch of a pair's union estimates their Jaccard similarity, and the pairs that
pass are verified on their full shingle sets.

Four optimizations keep the cost far below an all-pairs comparison:

- Identical sets are deduplicated first and treated as a single node.
- Similar sketches differ in few values, so they must share one of their rarest. Only that prefix is indexed.
- Documents in posting lists that are still long are reindexed by the rarest shingles of their full sets. There, the
  remaining shingles give an exact upper bound on the overlap (positional filtering), as in Xiao et al., "Efficient
  Similarity Joins for Near Duplicate Detection" (2008).
- Each document is first verified against its best candidates. After that, only pairs in different components are
  verified, and pairs from a long posting list only if `crowded_lists` cannot prune them.

Every candidate pair must pass the sketch filter before it is joined to the full sets.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.money import integer_divide
from duebook.llm.arrays import distinct
from duebook.llm.crowded_lists import parity_bitmap, find_candidate_pairs
from duebook.llm.frames import (
    passthrough_column,
    with_passthrough_columns,
    restore_columns,
    with_computed_columns,
)
from duebook.llm.linking import linked_groups
from duebook.llm.words import LOWERCASE_TABLE, WordBuffer
from duebook.operators.skew import large_lookup_join, lookup_join
from duebook.sources.scratch import materialize, materialize_with_cleanup

SUMMARY = "size long, fingerprint binary, sketch array<long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`%.
    Sketches hold `sketch_size` values. The false negative rate is about `miss_rate` at the threshold, and far lower for
    more similar pairs. Posting lists with more than `short_list` members are resolved on full sets.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_rate: float = 1e-6
    short_list: int = 16

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the threshold is a percentage above 0"
            )
        if self.tolerance >= self.sketch_size:
            raise ValueError(
                "sketches of this size cannot meet the miss rate at so low a threshold"
            )

    @property
    def tolerance(self) -> int:
        """Maximum number of unshared sketch values allowed for a matching pair."""
        size = self.sketch_size
        p_mismatch = 1 - self.percent / 100
        tail_prob = 0.0
        for count in range(size, 0, -1):
            tail_prob += (
                comb(size, count)
                * p_mismatch**count
                * (1 - p_mismatch) ** (size - count)
            )
            if tail_prob > self.miss_rate:
                return count
        return 0


def find_near_duplicate_groups(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` for every input row.

    The component id is the lowest id in the connected component, and that document is the one kept. Texts are split on
    ASCII whitespace with A-Z lowercased. A text shorter than a shingle forms a single shingle. Sets hold 64-bit hashes.

    Null texts and texts with no words never match. Neither do rows with a null id, which are kept with a null
    component. Rows that share an id form one document with the matches of all their texts. Only `doc_id` and `text` are
    read. Texts are never truncated, and empty input returns no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    return materialize_with_cleanup(
        docs.sparkSession, lambda: _groups(texts, rule), "near-duplicates"
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Drop near-duplicates, preserving all columns. Among rows that share an id, keep the text that sorts first."""
    groups = find_near_duplicate_groups(docs, rule)
    rows = with_passthrough_columns(docs, node=F.col("doc_id").cast("long"))
    duplicate_ids = (
        groups.filter(~F.col("kept"))
        .select(F.col("doc_id").alias("node"))
        .hint("shuffle_hash")
    )
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(
            F.asc_nulls_last(passthrough_column(docs, "text"))
        )
    )
    ranked = (
        rows.filter(F.isnotnull("node"))
        .join(duplicate_ids, "node", "left_anti")
        .withColumn("turn", rank)
    )
    return restore_columns(ranked.filter(F.col("turn") == 1), docs).union(
        docs.filter(F.isnull("doc_id"))
    )


def _groups(texts: DataFrame, rule: SimilarityConfig) -> DataFrame:
    sketches = materialize(_with_sketches(texts, rule).drop("text"), "sketches")
    eligible = sketches.filter(F.isnotnull("node") & (F.col("size") > 0))
    set_aggs = (F.first(name).alias(name) for name in ("size", "sketch"))
    sets = eligible.groupBy("fingerprint").agg(
        F.min("node").alias("node"), *set_aggs, F.count("*").alias("copies")
    )
    sets = materialize(sets, "sets")
    canonical = sets.filter(F.col("copies") > 1).select(
        "fingerprint", F.col("node").alias("other")
    )
    exact_edges = lookup_join(
        eligible.select("fingerprint", "node"), canonical, "fingerprint"
    ).select("node", "other")
    groups = linked_groups(exact_edges.union(_find_duplicate_edges(texts, sets, rule)))
    component = F.coalesce("component", "node")
    return lookup_join(sketches, groups, "node", "left").select(
        F.col("node").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("node")).alias("kept"),
    )


def _find_duplicate_edges(
    texts: DataFrame, sets: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return enough verified edges between distinct sets to recover the components of the full similarity graph."""
    postings = _build_sketch_postings(sets, rule)
    is_long = F.col("members") > rule.short_list
    rank = F.row_number().over(Window.partitionBy("node").orderBy("unshared", "other"))
    candidates = _filter_by_estimated_jaccard(
        _pair_short_list_members(postings.filter(~is_long)), sets, rule
    )
    candidates = materialize(
        candidates.select("node", "other", (rank == 1).alias("likeliest")), "likely"
    )
    paired_nodes = candidates.select(
        F.explode(F.array("node", "other")).alias("node"), F.lit(False).alias("crowded")
    )
    to_verify = paired_nodes.union(postings.filter(is_long).select("node", F.lit(True)))
    to_verify = to_verify.groupBy("node").agg(F.max("crowded").alias("crowded"))
    full_sets = materialize(
        _with_shingle_sets(
            large_lookup_join(texts, to_verify, "node").distinct(), rule
        ),
        "suspects",
    )

    long_list_sets = full_sets.filter("crowded")
    members = _build_exact_postings(long_list_sets, rule)
    size_filter = (F.col("size") <= F.col("pivot.reach")) & (
        F.col("pivot.size") <= F.col("reach")
    )
    pivot_pairs = _filter_by_estimated_jaccard(
        members.filter(size_filter).select("node", F.col("pivot.node").alias("other")),
        long_list_sets,
        rule,
    )
    initial_pairs = (
        candidates.filter("likeliest")
        .select("node", "other")
        .union(pivot_pairs.drop("unshared"))
    )
    components = linked_groups(_filter_by_exact_jaccard(initial_pairs, full_sets, rule))

    members = _with_component(members, components, "node", "component")
    members = materialize(
        members.select("value", "node", "tag", "size", "reach", "component"), "members"
    )
    long_list_pairs = _filter_by_estimated_jaccard(
        find_candidate_pairs(
            members,
            long_list_sets.select("node", _shingle_set_tag(), "parity"),
            rule.percent,
        ),
        long_list_sets,
        rule,
    )
    unverified = _with_component(
        candidates.filter(~F.col("likeliest")), components, "node", "component"
    )
    unverified = _with_component(unverified, components, "other", "target").filter(
        F.col("component") != F.col("target")
    )
    return components.union(
        _filter_by_exact_jaccard(
            unverified.select("node", "other").union(long_list_pairs.drop("unshared")),
            full_sets,
            rule,
        )
    )


def _build_sketch_postings(sets: DataFrame, rule: SimilarityConfig) -> DataFrame:
    size = F.col("size")
    ranked = _rank_by_rarity(sets, F.least(size, F.lit(rule.sketch_size)))
    max_unshared = F.least(
        F.lit(rule.tolerance), integer_divide(size * (100 - rule.percent), rule.percent)
    )
    return _with_posting_list_stats(
        ranked.filter(F.col("rarer") <= max_unshared),
        integer_divide(size * 100, rule.percent),
    )


def _build_exact_postings(crowd: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Build posting lists from full shingle sets, with the most representative member of each list as its `pivot`."""
    size = F.col("size")
    ranked = _rank_by_rarity(crowd.withColumn("sketch", F.col("shingles")), size)
    # Positional filter: if this is a pair's rarest shared shingle, the remaining shingles bound the overlap.
    max_overlap = size - F.col("rarer")
    max_match_size = (
        integer_divide(max_overlap * (100 + rule.percent), rule.percent) - size
    )
    pivot = F.min(F.struct("private", "rarer", "node", "tag", "size", "reach")).alias(
        "pivot"
    )
    return _with_posting_list_stats(
        ranked.filter(max_overlap * 100 >= size * rule.percent), max_match_size, pivot
    )


def _rank_by_rarity(sets: DataFrame, length: Column) -> DataFrame:
    """Return one row per set and shared `value`, ranked by ascending document frequency.

    `rarer` counts the set's values that rank before this one, and `private` counts those found in no other set.
    """
    postings = sets.select(
        "node", _shingle_set_tag(), "size", F.explode("sketch").alias("value")
    )
    shared_values = (
        postings.groupBy("value")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    by_rarity = Window.partitionBy("node", "tag").orderBy("holders", "value")
    n_unshared = length - F.count("*").over(
        by_rarity.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    rank_columns = {
        "private": n_unshared,
        "rarer": n_unshared + F.row_number().over(by_rarity) - 1,
    }
    return lookup_join(
        postings, materialize(shared_values, "shared"), "value"
    ).withColumns(rank_columns)


def _shingle_set_tag() -> Column:
    """Return a hash that distinguishes the shingle sets of rows with the same id."""
    return F.hash("fingerprint").alias("tag")


def _with_posting_list_stats(
    postings: DataFrame, max_match_size: Column, *aggs: Column
) -> DataFrame:
    """Drop single-member posting lists, and add each list's size (`members`) and `aggs` to its postings.

    `max_match_size`, stored as `reach`, is the size of the largest set that a member could match through this list.
    """
    postings = materialize(
        postings.withColumn("reach", max_match_size).drop("holders"), "postings"
    )
    list_stats = (
        postings.groupBy("value")
        .agg(F.count("*").alias("members"), *aggs)
        .filter(F.col("members") > 1)
    )
    return materialize(
        lookup_join(
            postings.drop("private", "rarer"), materialize(list_stats, "heads"), "value"
        ),
        "lists",
    )


def _pair_short_list_members(short_lists: DataFrame) -> DataFrame:
    """Self-join short posting lists into size-compatible pairs. Each member yields only a few pairs per list."""
    others = short_lists.select("value", "node", "size", "reach").toDF(
        "value", "other", "other_size", "other_reach"
    )
    size_filter = (F.col("other_size") <= F.col("reach")) & (
        F.col("size") <= F.col("other_reach")
    )
    pairs = short_lists.join(others, "value").filter(
        (F.col("other") < F.col("node")) & size_filter
    )
    return pairs.select("node", "other")


def _with_component(
    rows: DataFrame, components: DataFrame, node: str, name: str
) -> DataFrame:
    return rows.join(components.toDF(node, name), node, "left").withColumn(
        name, F.coalesce(name, node)
    )


def _filter_by_estimated_jaccard(
    pairs: DataFrame, sets: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Keep the pairs that share enough of their union sketch, and add its number of `unshared` values."""
    union_sketch = F.slice(
        F.sort_array(F.array_union("sketch", "other_sketch")), 1, rule.sketch_size
    )
    n_unshared = F.size(
        F.array_except(union_sketch, F.array_intersect("sketch", "other_sketch"))
    )
    is_similar = n_unshared * rule.sketch_size <= rule.tolerance * F.size(union_sketch)
    return (
        _with_both(pairs, sets, "sketch")
        .filter(is_similar)
        .select("node", "other", n_unshared.alias("unshared"))
    )


def _filter_by_exact_jaccard(
    pairs: DataFrame, full_sets: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Keep the pairs whose full shingle sets meet the Jaccard threshold."""
    overlap = F.size(F.array_intersect("shingles", "other_shingles")).cast("long")
    total_size = F.size("shingles").cast("long") + F.size("other_shingles")
    is_match = (100 + rule.percent) * overlap >= rule.percent * total_size
    return (
        _with_both(pairs, full_sets, "shingles")
        .filter(is_match)
        .select("node", "other")
    )


def _with_both(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Deduplicate the pairs, drop self-pairs and look up `column` for both `node` and `other`."""
    pairs = materialize(
        pairs.filter(F.col("node") != F.col("other")).distinct(), "pairs"
    )
    lookup = nodes.select("node", column)
    joined = lookup_join(pairs, lookup.toDF("other", f"other_{column}"), "other")
    return lookup_join(joined, lookup, "node", census=pairs)


def _with_sketches(texts: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Add the `size`, `fingerprint` and bottom-k `sketch` of each text's shingle set."""
    return with_computed_columns(
        texts,
        lambda chunk: _summarize_shingle_sets(_compute_shingle_sets(chunk, rule), rule),
        ["text"],
        SUMMARY,
    )


def _with_shingle_sets(texts: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Add the `_with_sketches` columns, and replace `text` with all `shingles` and their `parity` bitmap."""

    def compute_columns(chunk: pa.Array) -> list[list]:
        sets = _compute_shingle_sets(chunk, rule)
        return [
            *_summarize_shingle_sets(sets, rule),
            sets,
            list(map(parity_bitmap, sets)),
        ]

    return with_computed_columns(
        texts,
        compute_columns,
        ["text"],
        f"{SUMMARY}, shingles array<long>, parity binary",
    ).drop("text")


def _summarize_shingle_sets(
    sets: list[np.ndarray], rule: SimilarityConfig
) -> list[list]:
    return [
        list(map(len, sets)),
        list(map(xxhash.xxh3_128_digest, sets)),
        [hashes[: rule.sketch_size] for hashes in sets],
    ]


def _compute_shingle_sets(texts: pa.Array, rule: SimilarityConfig) -> list[np.ndarray]:
    hashes, bounds = WordBuffer(texts, fold=LOWERCASE_TABLE).shingles(
        rule.shingle_words
    )
    return [
        distinct(hashes[start:end].view(np.int64))
        for start, end in pairwise(bounds.tolist())
    ]
