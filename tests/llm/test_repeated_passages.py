"""Tests that exact and near-duplicate passages are removed, and text with no match in an earlier document is kept."""

import re
from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm import later_holders, repeated_passages
from duebook.llm.arrays import counts_to_bounds, mix64
from duebook.llm.compact_windows import build_compact_windows
from duebook.llm.queries import passage_dedup
from duebook.llm.repeated_passages import PassageMatchConfig, remove_repeated_passages
from duebook.llm.words import WordBuffer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_df,
    numbered,
    generate_text,
    runs,
    load_sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_data_folder

REPEATED_PHRASES_STRATEGY = st.lists(
    st.tuples(st.lists(st.integers(0, 9), min_size=1, max_size=8), st.integers(1, 9)),
    max_size=5,
)


def run_passage_removal(spark, texts, config=PassageMatchConfig()):
    return (
        remove_repeated_passages(create_df(spark, numbered(texts)), config)
        .orderBy("doc_id")
        .collect()
    )


def get_removed_words(text, row):
    starts = [word.start() for word in re.finditer(r"[^\x20\x09-\x0D]+", text)]
    removed_indices = {
        index
        for index, start in enumerate(starts)
        if any(low <= start < high for low, high in row.spans)
    }
    assert (row.n_words, row.n_removed_words) == (len(starts), len(removed_indices))
    assert split_words(row.text) == [
        word
        for index, word in enumerate(split_words(text))
        if index not in removed_indices
    ]
    return removed_indices


def assert_exact_repeats_removed(texts, result, width):
    seen = set()
    for text, row in zip(texts, result, strict=True):
        passage_hashes = list(map(hash, runs(split_words(text), width)))
        duplicate_indices = {
            start + offset
            for start, passage_hash in enumerate(passage_hashes)
            if passage_hash in seen
            for offset in range(width)
        }
        assert duplicate_indices <= get_removed_words(text, row), row.doc_id
        seen.update(passage_hashes)


def assert_banded_repeats_removed(texts, result, config):
    """Compare all passage pairs: matches sharing enough min-hashes must be removed, and unmatched text must be kept."""
    seen = set()
    for text, row in zip(texts, result, strict=True):
        shingles, _ = WordBuffer(pa.array([text])).shingles(config.shingle_words)
        passages = []
        required_removals = set()
        allowed_removals = set()
        for start, passage in enumerate(runs(shingles.tolist(), config.width)):
            min_positions = [
                int(mix64(np.array(passage, np.uint64) + seed).argmin())
                for seed in range(config.hashes)
            ]
            signature = frozenset(
                (seed, position, passage[position])
                for seed, position in enumerate(min_positions)
            )
            passages.append((passage, shingle_set := frozenset(passage), signature))
            for prev_passage, prev_set, prev_signature in seen:
                is_anchored = (
                    passage[0] in prev_set or prev_passage[0] in shingle_set
                ) and (passage[-1] in prev_set or prev_passage[-1] in shingle_set)
                if is_anchored and 100 * len(
                    shingle_set & prev_set
                ) >= config.percent * len(shingle_set | prev_set):
                    allowed_removals.update(range(start, start + config.words))
                    if len(signature & prev_signature) >= config.agreeing:
                        required_removals.update(range(start, start + config.words))
        assert (
            required_removals <= get_removed_words(text, row) <= allowed_removals
        ), row.doc_id
        seen.update(passages)


@settings(max_examples=300)
@given(st.lists(REPEATED_PHRASES_STRATEGY, min_size=1, max_size=4), st.integers(1, 24))
def test_each_passage_maps_to_its_min_hash_window_unless_repeated(phrase_specs, width):
    sequences = [
        [value for phrase, repeats in spec for value in phrase * repeats]
        for spec in phrase_specs
    ]
    values = np.array(
        [value for sequence in sequences for value in sequence], np.uint64
    )
    bounds = counts_to_bounds(list(map(len, sequences)))
    windows = zip(*build_compact_windows(values, bounds, width), strict=True)
    actual = [
        (start, value, min_position)
        for value, min_position, low, high, _ in windows
        for start in range(low, high + 1)
    ]
    covered = {start for start, *_ in actual}
    expected = []
    for offset, sequence in zip(bounds, sequences):
        passages = runs(sequence, width)
        for start, passage in enumerate(passages, offset):
            if start in covered or passage not in passages[: start - offset]:
                expected.append(
                    (start, min(passage), start + passage.index(min(passage)))
                )
    assert actual == expected


def test_window_count_is_bounded_for_random_and_constant_input():
    values = np.random.default_rng(0).integers(1 << 60, size=100_000).astype(np.uint64)
    assert (
        len(build_compact_windows(values, np.array([0, 100_000]), 46).value)
        < 2.2 * 100_000 / 46
    )
    assert (
        len(
            build_compact_windows(
                np.ones(100_000, np.uint64), np.array([0, 100_000]), 46
            ).value
        )
        == 1
    )


def test_keeps_first_occurrence_and_overlaps_below_min_length(either):
    passage = generate_text(0, 50)
    texts = [
        f"{generate_text(seed, 7 * seed)}\n{passage}  end{seed}"
        for seed in range(1, 60)
    ]
    texts += [
        f"{generate_text(100, 30)} {passage.split(' ', 1)[1]} {generate_text(101, 30)}",
        generate_text(102, 600),
    ]
    first, *duplicates, short_overlap, unrelated = run_passage_removal(either, texts)
    assert (first.text, first.repeated, first.source_ids) == (texts[0], True, [])
    assert [(row.text, row.source_ids) for row in duplicates] == [
        (text.replace(passage, ""), [0]) for text in texts[1:-2]
    ]
    assert [(row.text, row.repeated) for row in (short_overlap, unrelated)] == [
        (text, False) for text in texts[-2:]
    ]


def test_detects_one_word_edit_without_exact_fifty_word_match(spark):
    originals = [generate_text(seed, 80).split() for seed in range(60)]
    edited = [[*words[:40], "changed", *words[41:]] for words in originals]
    result = run_passage_removal(spark, map(" ".join, originals + edited))
    assert not any(row.n_removed_words for row in result[:60])
    assert sum(row.n_removed_words >= 50 for row in result[60:]) >= 57


def test_near_duplicate_recall_is_at_least_90_percent_per_edit_type(spark):
    def build_passages(words):
        return [(passage, set(passage)) for passage in runs(runs(words, 5), 46)]

    def has_near_duplicate(left_words, right_words):
        return any(
            5 * len(left_set & right_set) >= 4 * len(left_set | right_set)
            and all(left[end] in right_set or right[end] in left_set for end in (0, -1))
            for left, left_set in build_passages(left_words)
            for right, right_set in build_passages(right_words)
        )

    rng, pairs = Random(0), []
    for seed in range(800):
        edit_type, position = seed % 4, rng.randrange(5, 47)
        words = (
            (generate_text(seed, 23).split() * 3)[:52]
            if edit_type == 3
            else generate_text(seed, 52).split()
        )
        replacement = [["changed"], ["added", words[position]], [], ["changed"]][
            edit_type
        ]
        pairs.append((words, [*words[:position], *replacement, *words[position + 1 :]]))
    result = run_passage_removal(
        spark, [" ".join(words) for pair in pairs for words in pair]
    )[1::2]
    for edit_type in range(4):
        detected = [
            row.n_removed_words > 0
            for pair, row in zip(pairs[edit_type::4], result[edit_type::4])
            if has_near_duplicate(*pair)
        ]
        assert len(detected) > 190 and sum(detected) >= 0.9 * len(detected), edit_type


def test_removes_entire_periodic_text_when_first_passages_match(spark):
    phrase = generate_text(0, 23).split()
    source = [*phrase * 2, "changed", *(phrase * 3)[1:]]
    texts = [" ".join(source[8:85]), " ".join(phrase * 200)]
    assert [row.n_removed_words for row in run_passage_removal(spark, texts)] == [
        0,
        4600,
    ]


def test_cell_rows_scale_linearly_and_cell_size_is_bounded(spark, monkeypatch):
    cell_sizes = []
    original_cells = later_holders._cells

    def cells_spy(*args):
        cells = original_cells(*args)
        cell_sizes.append(
            [count for _, count in cells.groupBy("cell").count().collect()]
        )
        return cells

    monkeypatch.setattr(later_holders, "_cells", cells_spy)
    for num_docs in (1500, 3000):
        # Consecutive pairs of documents also share the word before the passage; it must be removed from the later one.
        texts = [
            f"{generate_text(seed, 30)} pair{seed // 2} {generate_text(-1 << 20, 60)} end{seed}"
            for seed in range(num_docs)
        ]
        assert [row.n_removed_words for row in run_passage_removal(spark, texts)] == [
            0,
            61,
            *[60, 61] * (num_docs // 2 - 1),
        ]
    assert sum(cell_sizes[1]) < 2.2 * sum(cell_sizes[0]) and max(cell_sizes[1]) < 500


def test_deduplicates_postings_and_groups_only_windows_sharing_a_rare_shingle(spark):
    # Each window is (doc_id, value, rare shingles). Only shingle 7 appears in two documents.
    windows = [
        (1, 10, [5, 7]),
        (1, 20, [5, 7]),
        (1, 30, [5]),
        (2, 10, [7, 8]),
        (2, 20, [7]),
        (3, 10, [9]),
        (4, 10, []),
    ]
    windows_df = spark.createDataFrame(
        windows, "doc_id long, value long, rare array<long>"
    )
    windows_df = windows_df.selectExpr(
        "*", "0 AS version", "0L AS origin", "0 AS first"
    )
    assert (
        later_holders._build_postings(
            windows_df.withColumnRenamed("doc_id", "stretch")
        ).count()
        == 5
    )
    cells = {}
    for row in later_holders._replicate_to_cells(windows_df).collect():
        cells.setdefault(row.cell, []).append((row.value, row.doc_id))
    assert sorted(map(sorted, cells.values())) == [
        [(10, 1), (10, 2)],
        [(20, 1), (20, 2)],
    ]


def test_detects_near_duplicate_despite_phrases_shared_with_earlier_documents(either):
    originals = [generate_text(seed, 80).split() for seed in range(60)]
    edited = [
        [generate_text(seed, seed), *words[:40], "changed", *words[41:]]
        for seed, words in enumerate(originals, 200)
    ]
    phrases = [
        " ".join(words[start : start + 8])
        for words in originals
        for start in range(0, 76, 4)
    ]
    unrelated = [
        f"{generate_text(seed, 25)} {phrase} {generate_text(seed + 5000, 25)}"
        for seed, phrase in enumerate(phrases, 1000)
    ]
    result = run_passage_removal(
        either, [*unrelated, *map(" ".join, originals + edited)]
    )
    assert not any(row.n_removed_words for row in result[:-60])
    assert (
        sum(
            row.n_removed_words >= 50 and row.source_ids == [row.doc_id - 60]
            for row in result[-60:]
        )
        >= 57
    )


def test_detects_near_duplicate_despite_edited_first_occurrence(spark):
    texts = []
    for words in (generate_text(seed, 50).split() for seed in range(100)):
        texts += map(
            " ".join,
            (
                [*words[:12], "one", *words[13:]],
                words,
                [*words[:36], "other", *words[37:]],
            ),
        )
    result = run_passage_removal(spark, texts)
    assert (
        sum(
            (row.text, row.source_ids) == ("", [row.doc_id - 1]) for row in result[2::3]
        )
        >= 95
    )
    assert_banded_repeats_removed(texts, result, PassageMatchConfig())


def test_variants_match_all_pairs_reference_across_tiles_and_blocks(large, monkeypatch):
    monkeypatch.setattr("duebook.llm.later_holders.LEAST_CROWD", 8)
    rng = Random(0)
    variants = [generate_text(0, 90).split()]
    for _ in range(50):
        words = list(rng.choice(variants))
        for position in rng.sample(range(len(words)), 2):
            words[position : position + 1] = rng.choice(
                [
                    ["one"],
                    ["other"],
                    [],
                    ["one", "more"],
                    words[position : position + 6] * 2,
                ]
            )
        variants.append(words)
    texts = [
        f"{generate_text(seed, 3 if seed % 20 else 240)} {' '.join(words)}"
        for seed, words in enumerate(variants[1:], 1)
    ]
    assert_banded_repeats_removed(
        texts, run_passage_removal(large, texts), PassageMatchConfig()
    )


def test_detects_duplicate_despite_earlier_partial_overlaps(either):
    words = generate_text(0, 50).split()
    partial_overlaps = [
        [*words[:35], generate_text(1, 60)],
        [generate_text(2, 60), *words[15:]],
    ]
    partial_overlaps += [
        [generate_text(seed, 30), *words[1:-1], generate_text(seed + 100, 30)]
        for seed in range(3, 12)
    ]
    texts = [*map(" ".join, partial_overlaps), " ".join(words), " ".join(words)]
    assert [
        (row.n_removed_words, row.source_ids)
        for row in run_passage_removal(either, texts)[-2:]
    ] == [(0, []), (50, [11])]


def test_small_vocabulary_matches_all_pairs_reference(large):
    rng = Random(0)
    config = PassageMatchConfig(words=12, shingle_words=2)
    phrases = [rng.choices("abcdefghijklmnop", k=rng.randint(1, 9)) for _ in range(12)]
    texts = [
        " ".join(sum(rng.choices(phrases, k=rng.randint(0, 70)), [])) for _ in range(12)
    ]
    texts += ["a b " * 200] * 2
    result = run_passage_removal(large, texts, config)
    seen = set()
    assert_exact_repeats_removed(texts, result, config.words)
    for text, row in zip(texts, result):
        passages = [
            frozenset(runs(passage, 2)) for passage in runs(text.split(), config.words)
        ]
        matched = {
            shingle_set
            for shingle_set in passages
            if any(
                5 * len(shingle_set & prev_set) >= 4 * len(shingle_set | prev_set)
                for prev_set in seen
            )
        }
        match_starts = [
            start
            for start, shingle_set in enumerate(passages)
            if shingle_set in matched
        ]
        assert get_removed_words(text, row) <= {
            start + offset for start in match_starts for offset in range(config.words)
        }
        seen.update(passages)


def test_shuffles_only_candidate_windows_and_texts(spark, monkeypatch):
    shuffled_counts = {}

    def track_input_rows(name):
        original_func = getattr(repeated_passages, name)

        def spy(df, *args, **kwargs):
            shuffled_counts.setdefault(name, []).append(df.count())
            return original_func(df, *args, **kwargs)

        monkeypatch.setattr(repeated_passages, name, spy)

    track_input_rows("large_lookup_join")
    track_input_rows("with_key_aggregates")
    # The duplicate spans a tile boundary in its source, whose words are separated by every kind of ASCII whitespace.
    words = generate_text(0, 400).split()
    texts = [
        " \t\n\x0b\x0c\r".join(words),
        *(generate_text(seed, 200) for seed in range(1, 300)),
        " ".join(words[230:330]),
    ]
    assert [row.n_removed_words for row in run_passage_removal(spark, texts)] == [
        0
    ] * 300 + [100]
    assert (
        max(shuffled_counts["large_lookup_join"]) < 20
        and max(shuffled_counts["with_key_aggregates"]) < 400
    )


def test_handles_edge_case_rows(either):
    long_text = generate_text(1, 60_000)
    short_text = generate_text(2, 60)
    rows = [
        *numbered(EDGE_CASE_TEXTS),
        (-3, long_text, None),
        (20, long_text, None),
        (20, long_text, None),
        (20, short_text, None),
    ]
    rows += [(20, f"{short_text} more", None), (None, long_text, None)]
    result = remove_repeated_passages(create_df(either, rows)).collect()
    expected = [
        (doc_id, "" if (doc_id, text) == (20, long_text) else text)
        for doc_id, text, _ in rows
    ]
    assert sorted(((row.doc_id, row.text) for row in result), key=repr) == sorted(
        expected, key=repr
    )


def test_handles_empty_input_and_conflicting_columns(spark):
    assert run_passage_removal(spark, []) == []
    assert_conflicting_columns_preserved(
        remove_repeated_passages(
            with_conflicting_columns(
                create_df(spark, numbered(EDGE_CASE_TEXTS)), "spans"
            )
        )
    )


def test_deduplicates_sample_corpus_passages(spark):
    texts = [
        text for _, text in sorted(load_sample_rows("documents", "doc_id", "text"))
    ]
    result = passage_dedup(spark, get_data_folder("sf0.01")).orderBy("doc_id").collect()
    assert_exact_repeats_removed(texts, result, 50)
    for text, row in zip(texts, result):
        shingle_set = set(runs(split_words(text), 5))
        assert all(
            shingle_set & set(runs(split_words(texts[source_id]), 5))
            and source_id < row.doc_id
            for source_id in row.source_ids
        )
