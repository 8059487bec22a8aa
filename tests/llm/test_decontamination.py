"""Test the FM-index and benchmark contamination search against a brute-force reference."""

import hashlib
import re
from collections import Counter, defaultdict
from random import Random
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm.arrays import ranges
from duebook.llm.decontamination import find_benchmark_text
from duebook.llm.fm_index import FmIndex, build_suffix_array
from duebook.llm.queries import benchmark_overlap
from duebook.llm.spans import remove_spans
from duebook.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_df,
    ascii_lower,
    numbered,
    generate_text,
    runs,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.support import get_data_folder

ITEMS_SCHEMA = "item_id long, text string"
WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SYMBOLS_STRATEGY = st.lists(st.integers(1, 4), max_size=150)


def reference_contamination(docs, items, window=10):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := WORD_PATTERN.findall(ascii_lower(text)):
            for ngram in runs(words, min(window, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text, *_ in docs:
        words = WORD_PATTERN.findall(ascii_lower(text))
        matches = [
            (start, ngram)
            for size in ngram_sizes
            for start, ngram in enumerate(runs(words, size))
            if ngram in item_ids_by_ngram
        ]
        matched_positions = {
            start + offset for start, ngram in matches for offset in range(len(ngram))
        }
        item_ids = {
            str(item_id)
            for _, ngram in matches
            for item_id in item_ids_by_ngram[ngram]
            if item_id is not None
        }
        yield doc_id, len(words), len(matched_positions), ",".join(
            sorted(item_ids)
        ), bool(matched_positions)


def run_contamination_check(spark, docs, items, **options):
    result = find_benchmark_text(
        create_df(spark, docs), create_df(spark, items, ITEMS_SCHEMA), **options
    ).collect()
    for row in result:
        assert (
            sum(
                len(WORD_PATTERN.findall(ascii_lower(row.text[start:end])))
                for start, end in row.spans
            )
            == row.n_hit
        )
    return Counter(
        (row.doc_id, row.n_words, row.n_hit, ",".join(row.item_ids), row.contaminated)
        for row in result
    )


@settings(max_examples=200)
@given(SYMBOLS_STRATEGY)
def test_suffixes_are_sorted(symbols):
    text = [*symbols, 0]
    assert build_suffix_array(np.array(text), 5).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_suffix_array_handles_text_too_long_for_packed_keys():
    text = np.append(np.random.default_rng(0).permutation(2_200_000) + 1, 0)
    assert np.array_equal(build_suffix_array(text, len(text)), np.argsort(text))


@settings(max_examples=200)
@given(SYMBOLS_STRATEGY, st.lists(st.tuples(*[st.integers(1, 6)] * 3), min_size=1))
def test_fm_index_locates_all_occurrences(symbols, patterns):
    index = FmIndex(np.array(symbols, np.int64), 7)
    matched_ids, start_rows, counts = index.search(np.array(patterns))
    occurrences = zip(
        np.repeat(matched_ids, counts).tolist(),
        index.locate(ranges(start_rows, counts)).tolist(),
        strict=True,
    )
    assert sorted(occurrences) == [
        (pattern_id, start)
        for pattern_id, pattern in enumerate(patterns)
        for start, ngram in enumerate(runs(symbols, 3))
        if ngram == pattern
    ]


def test_overlapping_matches_merge_into_one_removable_span(spark):
    texts = [
        "😀 Keep. One, TWO;\nthree four! keep é one two three",
        "one two",
        "three four",
        None,
    ]
    docs = create_df(spark, numbered(texts))
    matches = find_benchmark_text(
        docs,
        create_df(spark, [(10, "one two three"), (9, "two-three-four")], ITEMS_SCHEMA),
        window=3,
    )
    rows = remove_spans(matches).orderBy("doc_id").collect()
    assert [row.text for row in rows] == [
        "😀 Keep. ! keep é ",
        "one two",
        "three four",
        None,
    ]
    assert (rows[0].spans, rows[0].item_ids, rows[0].n_hit) == (
        [(8, 28), (37, 50)],
        ["10", "9"],
        7,
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 200, "block_bytes": 150}])
def test_matches_are_independent_of_shard_and_block_size(spark, sizes):
    rng = Random(0)
    docs = numbered(
        " ".join(rng.choices("abcD", k=rng.randrange(60))) for _ in range(80)
    )
    items = [
        (item_id, ",".join(rng.choices("abCd", k=rng.randint(4, 14))))
        for item_id in range(25)
    ]
    assert run_contamination_check(spark, docs, items, window=6, **sizes) == Counter(
        reference_contamination(docs, items, window=6)
    )


def test_texts_are_materialized_once_regardless_of_block_count(large):
    words = generate_text(1, 40).split()
    items = [
        (start or None, " ".join(words[start : start + 12]))
        for start in range(0, 20, 5)
    ]
    docs = [
        *numbered([*EDGE_CASE_TEXTS, " ".join(words[8:])]),
        *[(None, " ".join(words), None)] * 2,
    ]
    with patch(
        "duebook.llm.decontamination.materialize", wraps=materialize
    ) as materialize_spy:
        assert run_contamination_check(large, docs, items, block_bytes=80) == Counter(
            reference_contamination(docs, items)
        )
    materialized = [call.args for call in materialize_spy.call_args_list]
    assert [
        label for df, label in materialized if "string" in dict(df.dtypes).values()
    ] == ["benchmark", "texts"]
    assert [label for _, label in materialized].count("hits") > 2


def test_matches_reference_on_edge_cases(spark):
    benchmark_text = generate_text(1, 12)
    docs = [
        *numbered(
            [
                *EDGE_CASE_TEXTS,
                f"{generate_text(2, 100_000)} {benchmark_text}",
                "a " * 50_000,
            ]
        ),
        *[(None, benchmark_text, None)] * 2,
    ]
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "one"),
        (4, benchmark_text),
        (4, benchmark_text),
        (5, benchmark_text),
        (6, "a " * 30),
    ]
    assert run_contamination_check(spark, docs, items) == Counter(
        reference_contamination(docs, items)
    )


def test_handles_empty_input_and_conflicting_columns(spark):
    docs = numbered(EDGE_CASE_TEXTS)
    assert run_contamination_check(spark, [], [(1, "a")]) == Counter()
    assert run_contamination_check(spark, docs, []) == Counter(
        reference_contamination(docs, [])
    )
    assert_conflicting_columns_preserved(
        find_benchmark_text(
            with_conflicting_columns(create_df(spark, docs), "spans"),
            create_df(spark, [], ITEMS_SCHEMA),
        )
    )


def test_matches_reference_on_sample_corpus(spark):
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids.split(",")) if item_ids else 0,
            hashlib.sha256(item_ids.encode()).hexdigest(),
            is_contaminated,
        )
        for doc_id, n_words, n_hit, item_ids, is_contaminated in reference_contamination(
            sorted(load_sample_rows("documents", "doc_id", "text")),
            load_sample_rows("benchmark", "item_id", "text"),
        )
    ]
    assert any(row[-1] for row in expected)
    assert (
        benchmark_overlap(spark, get_data_folder("sf0.01"))
        .drop("spans")
        .orderBy("doc_id")
        .collect()
        == expected
    )
