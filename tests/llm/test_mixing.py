"""Tests that every prefix of the mixed stream stays within one block of each source's target share."""

from collections import Counter
from fractions import Fraction
from itertools import pairwise
from math import ceil, floor

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm import mixing
from duebook.llm.mixing import compute_damped_weights, mix_sources
from duebook.llm.pfair import PfairSchedule, build_fair_schedule
from duebook.llm.queries import source_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_df,
    numbered,
    with_conflicting_columns,
)
from tests.support import get_data_folder


def build_corpus(**sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return [(doc_id, f"text {doc_id}", source) for doc_id, source in enumerate(sources)]


def assert_proportional_mix(sources, weights):
    block_counts = Counter()
    total = sum(weights.values())
    for num_slots, source in enumerate(sources, 1):
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - Fraction(weight * num_slots, total)) < 1
            for name, weight in weights.items()
        )


def get_sources_by_slot(rows):
    slots = sorted({(row.slot, row.source) for row in rows if row.selected})
    assert [slot for slot, _ in slots] == list(range(len(slots)))
    return [source for _, source in slots]


def reference_schedule(weights, length):
    """Yield (slot, source, block index) using naive earliest-deadline-first scheduling."""
    periods = [Fraction(sum(weights), weight) for weight in weights]
    block_counts = Counter()
    for slot in range(length):
        released = (
            source
            for source, period in enumerate(periods)
            if floor(block_counts[source] * period) <= slot
        )
        selected = min(
            released,
            key=lambda source: ceil((block_counts[source] + 1) * periods[source]),
        )
        yield slot, selected, block_counts[selected]
        block_counts[selected] += 1


@settings(max_examples=200)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_schedule_lag_stays_below_one_block(weights):
    assert_proportional_mix(
        [
            source
            for _, source, _ in PfairSchedule(weights).fill(range(2 * sum(weights)))
        ],
        dict(enumerate(weights)),
    )


def test_earliest_deadline_block_is_not_scheduled_before_release():
    assert [
        source for _, source, _ in PfairSchedule([4, 1, 1, 1, 1]).fill(range(8))
    ] == [0, 1, 0, 2, 0, 3, 0, 4]


@settings(max_examples=300)
@given(
    st.lists(st.integers(1, 5) | st.integers(1, 300), min_size=1, max_size=12),
    st.sets(st.integers(1, 199)),
)
def test_partitioned_schedule_matches_sequential_reference(weights, split_points):
    schedule = PfairSchedule(weights)
    slot_ranges = [
        range(*bounds) for bounds in pairwise([0, *sorted(split_points), 200])
    ]
    pending = schedule.chain(slot_ranges, map(schedule.report, slot_ranges))
    assert [
        row for rows in map(schedule.fill, slot_ranges, pending) for row in rows
    ] == list(reference_schedule(weights, 200))


def test_distributed_schedule_matches_sequential_reference(spark):
    weights = [10**30 + 1, 3 * 10**29, 10**27, 7 * 10**26, 2 * 10**28, 1]
    assert sorted(
        build_fair_schedule(spark, weights, 3000, tasks=13).collect()
    ) == list(reference_schedule(weights, 3000))


def test_mix_follows_weights_until_a_source_is_exhausted(either):
    docs = create_df(either, build_corpus(web=200, books=9, code=40, spam=5))
    rows = mix_sources(
        docs, {"web": 0.5, "books": 0.3, "code": 0.2}, block_rows=3, epochs=2
    ).collect()
    assert_proportional_mix(
        get_sources_by_slot(rows), {"web": 5, "books": 3, "code": 2}
    )
    selected = [row for row in rows if row.selected]
    assert Counter(row.source for row in selected) == {
        "web": 33,
        "books": 18,
        "code": 12,
    }
    assert sorted(row.position for row in selected) == list(range(63))
    assert len({(row.doc_id, row.epoch) for row in selected}) == 63
    assert {row.doc_id for row in rows} == set(
        range(254)
    ), "left-over documents are reported too"
    assert {row.source: row.weight for row in rows} == {
        "web": 0.5,
        "books": 0.3,
        "code": 0.2,
        "spam": 0.0,
    }


def test_order_depends_on_seed_not_partitioning(spark, large):
    def collect_order(session, seed):
        return sorted(
            mix_sources(create_df(session, build_corpus(a=30, b=30)), seed=seed)
            .select("position", "doc_id")
            .collect()
        )

    assert collect_order(spark, 1) == collect_order(large, 1) != collect_order(spark, 2)


def test_default_weights_damp_only_large_sources(spark):
    assert compute_damped_weights({"web": 64, "a": 8, "b": 4, "c": 3, None: 1}) == {
        "web": 32,
        "a": 8,
        "b": 4,
        "c": 3,
        None: 1,
    }
    rows = (
        mix_sources(create_df(spark, build_corpus(web=256, a=32, b=16, c=10, d=1)))
        .filter("selected")
        .collect()
    )
    # The second period starts with two web blocks, then stops at the first exhausted source.
    assert Counter(row.source for row in rows) == {
        "web": (32 + 2) * 4,
        "a": 32,
        "b": 16,
        "c": 10,
        "d": 1,
    }


def test_smallest_weight_is_not_rounded_or_dropped(spark):
    weights = {"a": 0.666, "b": 0.333999999, "c": 1e-9}
    rows = mix_sources(
        create_df(spark, build_corpus(a=30, b=30, c=3)), weights, block_rows=1
    ).collect()
    assert {row.source: row.weight for row in rows} == weights
    assert_proportional_mix(
        get_sources_by_slot(rows), {"a": 666_000_000, "b": 333_999_999, "c": 1}
    )


def test_single_document_source_is_scheduled_in_long_stream(spark):
    source_expr = "if(id = 0, 'rare', 'web') AS source"
    docs = spark.range(100_001).selectExpr("id AS doc_id", "'' AS text", source_expr)
    mixed = mix_sources(docs, {"web": 100_000, "rare": 1}, block_rows=1).filter(
        "selected"
    )
    assert mixed.selectExpr(
        "count(DISTINCT slot)", "max(slot)", "min(doc_id)"
    ).first() == (100_001, 100_000, 0)


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 10)
    with pytest.raises(ValueError, match="at most 10 sources"):
        mix_sources(
            create_df(spark, [(doc_id, "", str(doc_id)) for doc_id in range(11)])
        )


def test_handles_edge_case_rows(either):
    rows = [
        *numbered(EDGE_CASE_TEXTS, source=None),
        *[(None, text, "web") for text in EDGE_CASE_TEXTS],
    ]
    mixed = mix_sources(create_df(either, rows * 2), block_rows=1).collect()
    assert Counter(row[:3] for row in mixed) == Counter(rows)
    assert sorted(row.position for row in mixed) == list(range(len(rows)))


def test_handles_empty_input_missing_weights_and_conflicting_columns(spark):
    assert mix_sources(create_df(spark, [])).collect() == []
    assert [
        row.selected
        for row in mix_sources(create_df(spark, build_corpus(a=2)), {"b": 1}).collect()
    ] == [False, False]
    assert_conflicting_columns_preserved(
        mix_sources(
            with_conflicting_columns(
                create_df(spark, build_corpus(a=3, b=2)), "slot", "weight"
            )
        )
    )


def test_mixes_sample_corpus_proportionally(spark):
    rows = source_mix(spark, get_data_folder("sf0.01")).collect()
    assert_proportional_mix(
        get_sources_by_slot(rows),
        {row.source: Fraction(row.weight).limit_denominator() for row in rows},
    )
    assert len(rows) == len({row.doc_id for row in rows}) == 1000
