"""Tests for near-duplicate grouping against a brute-force all-pairs reference."""

from collections import Counter
from itertools import combinations
from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from duebook.llm import near_duplicates as module
from duebook.llm.crowded_lists import parity_bitmap
from duebook.llm.linking import linked_groups
from duebook.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from duebook.llm.queries import near_duplicates
from duebook.operators.components import connected_components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    replace_random_words,
    create_df,
    ascii_lower,
    numbered,
    generate_text,
    runs,
    load_sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_data_folder

BIGRAM_RULE = SimilarityConfig(shingle_words=2)


def reference_connected_components(edges):
    parents = {}

    def find_root(node):
        while node in parents:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        if low != high:
            parents[high] = low
    return find_root


def reference_near_duplicates(rows, config):
    shingle_sets = []
    for doc_id, text, *_ in rows:
        words = split_words(ascii_lower(text))
        shingle_sets.append(
            (
                doc_id,
                (
                    set(
                        map(
                            " ".join, runs(words, min(config.shingle_words, len(words)))
                        )
                    )
                    if words
                    else set()
                ),
            )
        )
    candidates = sorted(
        (
            (doc_id, shingles)
            for doc_id, shingles in shingle_sets
            if shingles and doc_id is not None
        ),
        key=lambda x: len(x[1]),
    )
    find_root = reference_connected_components(
        (left_id, right_id)
        for (left_id, smaller), (right_id, larger) in combinations(candidates, 2)
        if 100 * len(smaller) >= config.percent * len(larger)
        and (100 + config.percent) * len(smaller & larger)
        >= config.percent * (len(smaller) + len(larger))
    )
    return Counter(
        (doc_id, len(shingles), find_root(doc_id), find_root(doc_id) == doc_id)
        for doc_id, shingles in shingle_sets
    )


def groups(spark, rows, config):
    return Counter(
        map(tuple, find_near_duplicate_groups(create_df(spark, rows), config).collect())
    )


@pytest.mark.parametrize("short_list", [2, 16, 1000])
def test_dense_clusters_chains_and_borderline_pairs_match_reference(large, short_list):
    rng = Random(short_list)
    base_text = generate_text(1, 150)
    chain_words = generate_text(2, 400).split()
    texts = [
        replace_random_words(base_text, rng.randint(1, 14), seed) for seed in range(80)
    ]
    texts += [
        " ".join(chain_words[start : start + rng.randint(85, 115)])
        for start in range(0, 300, 6)
    ]
    texts += [" ".join(rng.choices("abcd", k=rng.randint(1, 25))) for _ in range(120)]
    rng.shuffle(texts)
    rows = numbered(texts)
    config = SimilarityConfig(shingle_words=2, short_list=short_list)
    assert groups(large, rows, config) == reference_near_duplicates(rows, config)


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    words_a = generate_text(1, 1004).split()
    words_b = generate_text(2, 1004).split()
    texts = [
        *map(" ".join, [words_a, words_a[:804], words_b, words_b[:803]]),
        "Ab é",
        "aB\té",
        "ab É",
    ]
    result = (
        find_near_duplicate_groups(create_df(spark, numbered(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in result] == [0, 0, 2, 3, 4, 4, 6]


@pytest.fixture
def pairs_fetched(monkeypatch):
    """Count the pairs for which sketches and full shingle sets are fetched, keyed by column."""
    pair_counts = Counter()
    original_fetch = module._with_both

    def fetch_spy(pairs, nodes, column):
        pair_counts[column] += pairs.distinct().count()
        return original_fetch(pairs, nodes, column)

    monkeypatch.setattr(module, "_with_both", fetch_spy)
    return pair_counts


def test_large_group_avoids_all_pairs_comparison(spark, pairs_fetched):
    rows = numbered(
        replace_random_words(generate_text(1, 150), seed % 16, seed)
        for seed in range(600)
    )
    assert groups(spark, rows, BIGRAM_RULE) == reference_near_duplicates(
        rows, BIGRAM_RULE
    )
    assert pairs_fetched["shingles"] < 5 * len(rows)


def test_templated_pages_yield_few_candidates_without_missing_matches(
    spark, pairs_fetched
):
    template = generate_text(1, 200).split()
    choices = np.random.default_rng(0).integers(3, size=(4000, 40))
    pages = (
        [
            word if i % 5 != 2 else f"{word}{page_choices[i // 5]}"
            for i, word in enumerate(template)
        ]
        for page_choices in choices
    )
    rows = numbered(map(" ".join, pages))
    # Each differing choice changes 2 of a page's 199 shingles, so matching pages differ in at most 11 choices.
    adjacency = (
        np.flatnonzero((choices != page_choices).sum(axis=1) <= 11).tolist()
        for page_choices in choices
    )
    find_root = reference_connected_components(
        (src, dst) for src, neighbors in enumerate(adjacency) for dst in neighbors
    )
    expected = Counter(
        (doc_id, 199, find_root(doc_id), find_root(doc_id) == doc_id)
        for doc_id in range(4000)
    )
    assert groups(spark, rows, BIGRAM_RULE) == expected and not all(
        is_kept for *_, is_kept in expected
    )
    assert max(pairs_fetched.values()) < 20 * len(rows)


@given(
    st.sets(st.integers(-(2**63), 2**63 - 1), max_size=15),
    st.sets(st.integers(0, 200), max_size=15),
)
def test_bitmap_hamming_distance_is_bounded_by_symmetric_difference(left, right):
    bitmaps = [
        int.from_bytes(parity_bitmap(np.array(list(values), np.int64)))
        for values in (left, right)
    ]
    assert (bitmaps[0] ^ bitmaps[1]).bit_count() <= len(left ^ right)


def test_handles_edge_case_rows(either):
    long_text = generate_text(1, 100_000)
    rows = numbered(
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            long_text,
            replace_random_words(long_text, 500, 1),
            generate_text(2, 40),
            generate_text(3, 40),
        ]
    )
    rows += [rows[3], (None, long_text, None), (None, None, None)]
    rows += [
        (-5, generate_text(2, 40), None),
        (-5, replace_random_words(generate_text(3, 40), 1, 1), None),
    ]
    assert groups(either, rows, BIGRAM_RULE) == reference_near_duplicates(
        rows, BIGRAM_RULE
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 300)
    rows = [
        (4, text, "a"),
        (4, text, "a"),
        (9, replace_random_words(text, 2, 1), "b"),
        (7, generate_text(2, 9), "c"),
        (None, text, "d"),
    ]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(create_df(spark, rows), "kept")
    )
    assert sorted((row.source, row.kept) for row in deduplicated.collect()) == [
        ("a", "kept"),
        ("c", "kept"),
        ("d", "kept"),
    ]
    assert_conflicting_columns_preserved(deduplicated)


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert drop_near_duplicates(create_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="miss rate"):
        SimilarityConfig(percent=10, sketch_size=16)


@pytest.mark.parametrize("block_links", [20, 1000])
def test_linked_groups_are_independent_of_block_size(spark, block_links):
    rng = Random(0)
    edges = [(rng.randrange(-50, 100), rng.randrange(-50, 100)) for _ in range(90)]
    find_root = reference_connected_components(edges)
    expected = {
        node: find_root(node)
        for edge in edges
        for node in edge
        if find_root(node) != node
    }
    assert (
        dict(
            linked_groups(
                create_df(spark, edges, "a long, b long"), block_links
            ).collect()
        )
        == expected
    )


def test_small_edge_list_is_not_coalesced_to_one_partition(spark):
    edges = spark.range(1, 13, numPartitions=3).selectExpr("id", "id - 1 AS other")
    with patch(
        "duebook.llm.linking.connected_components", wraps=connected_components
    ) as components_spy:
        assert dict(linked_groups(edges).collect()) == dict.fromkeys(range(1, 13), 0)
    assert [
        call.args[0].rdd.getNumPartitions() for call in components_spy.call_args_list
    ] == [3]


def test_sample_corpus_matches_reference(spark):
    result = near_duplicates(spark, get_data_folder("sf0.01")).collect()
    assert Counter(map(tuple, result)) == reference_near_duplicates(
        load_sample_rows("documents", "doc_id", "text"), BIGRAM_RULE
    )
