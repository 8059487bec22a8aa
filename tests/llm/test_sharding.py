"""Tests that shards are contiguous, never split a group, and minimize the maximum shard size."""

import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from duebook.llm.queries import balanced_shards, build_shard_manifest
from duebook.llm.sharding import (
    GroupBoundaries,
    assign_shards,
    find_minimax_cuts,
    write_shards,
)
from duebook.sources.tables import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_df,
    numbered,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_scalable_plan, get_data_folder

TEXT_SHARDING_EXPRS = {"size": "length(text)", "group": "text", "order": "doc_id"}


def shard_by_text(docs_df, num_shards, **options):
    return assign_shards(
        docs_df,
        num_shards,
        **{name: F.expr(expr) for name, expr in TEXT_SHARDING_EXPRS.items()},
        **options,
    )


def compute_optimal_capacity(sizes, num_shards):
    prefix_sums = [0, *accumulate(sizes)]

    @cache
    def min_capacity(num_groups, num_parts):
        if num_parts == 1:
            return prefix_sums[num_groups]
        return min(
            max(
                min_capacity(cut, num_parts - 1),
                prefix_sums[num_groups] - prefix_sums[cut],
            )
            for cut in range(num_groups + 1)
        )

    return min_capacity(len(sizes), num_shards)


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("seed", range(30))
def test_cuts_are_optimal_with_small_fanout(spark, seed):
    rng = Random(seed)
    sizes = [
        rng.choice([0, 1, 1, 2, 3, 8, 20, rng.randrange(400)])
        for _ in range(rng.randint(1, 90))
    ]
    end_offsets = list(accumulate(sizes))
    num_shards = rng.randint(1, 9)
    groups_df = create_literal_df(
        spark, enumerate(end_offsets, 1), "ordinal long, end long"
    )
    cuts = find_minimax_cuts(
        GroupBoundaries(
            groups_df, len(sizes), end_offsets[-1], fanout=rng.choice([2, 3, 10])
        ),
        num_shards,
    )
    assert (
        len(cuts) == num_shards
        and cuts == sorted(cuts)
        and cuts[-1] == end_offsets[-1]
        and set(cuts) <= {0, *end_offsets}
    )
    assert max(
        end - start for start, end in pairwise([0, *cuts])
    ) == compute_optimal_capacity(sizes, num_shards)


def test_skewed_group_is_not_split_and_other_shards_are_balanced(either):
    rows = numbered("copy" if i % 2 == 0 else f"{i:04d}" for i in range(60))
    result = (
        shard_by_text(create_df(either, rows), 4, fanout=4)
        .orderBy("shard", "slot")
        .collect()
    )
    assert [row.doc_id for row in result] == [*range(0, 60, 2), *range(1, 60, 2)]
    assert Counter(row.shard for row in result) == {0: 30, 1: 10, 2: 10, 3: 10}
    assert_contiguous_slots(result)


def test_handles_edge_case_rows_and_more_shards_than_groups(either):
    rows = [
        *numbered(EDGE_CASE_TEXTS),
        (None, None, None),
        (None, "last", None),
        (3, "tie", None),
    ] * 2
    result = (
        shard_by_text(create_df(either, rows), 20).orderBy("shard", "slot").collect()
    )
    assert (
        Counter(row[:3] for row in result) == Counter(rows)
        and result[-1].text == "last"
    )
    assert len({(row.text, row.shard) for row in result}) == len(
        {row.text for row in result}
    )
    assert_contiguous_slots(result)


def test_handles_empty_input_and_conflicting_columns(spark):
    assert shard_by_text(create_df(spark, []), 3).collect() == []
    assert_conflicting_columns_preserved(
        shard_by_text(
            with_conflicting_columns(
                create_df(spark, numbered(EDGE_CASE_TEXTS)), "shard", "slot"
            ),
            2,
        )
    )


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        shard_by_text(create_df(spark, numbered(f"{i:03d}" for i in range(40))), 2),
        f"{tmp_path}/shards",
    )
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    assert [
        doc_id for path in files for doc_id in pq.read_table(path)["doc_id"].to_pylist()
    ] == list(range(40))


def test_null_text_counts_as_zero_bytes(spark):
    row = build_shard_manifest(
        create_df(spark, numbered([None])), 8, F.col("doc_id")
    ).first()
    assert row == (0, 1, 0, "bytes", 0, 0, None)


def test_sample_corpus_shards_are_optimally_balanced(spark):
    manifest_df = balanced_shards(spark, get_data_folder("sf0.001"))
    documents = load_sample_rows("documents", "doc_id", "text", scale="sf0.001")
    assert_scalable_plan(manifest_df)
    rows = manifest_df.orderBy("doc_id").collect()
    group_sizes = Counter()
    shard_sizes = Counter()
    for row, (doc_id, text) in zip(rows, sorted(documents), strict=True):
        assert row[:3] == (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        group_sizes[text] += row.size
        shard_sizes[row.shard] += row.size
    assert max(shard_sizes.values()) == compute_optimal_capacity(
        list(group_sizes.values()), 8
    ) and set(shard_sizes) == set(range(8))
    assert_contiguous_slots(rows)
