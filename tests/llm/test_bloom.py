"""Test that the Bloom filter has no false negatives, even when saturated."""

import pytest

from duebook.llm import bloom
from duebook.llm.bloom import BloomFilter


@pytest.mark.parametrize(("blocks", "most"), [(bloom.MAX_BLOCKS, 2500), (2, 20_000)])
def test_no_false_negatives_and_split_is_disjoint_and_complete(
    spark, monkeypatch, blocks, most
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", blocks)
    df = spark.range(20_000).selectExpr("nullif(id, 0) AS key")
    bloom_filter = BloomFilter(df.filter("key % 10 = 0 OR key IS NULL"), "key")
    passed_keys, rejected_keys = (
        [key for (key,) in apply_filter(df).collect()]
        for apply_filter in (bloom_filter.passing, bloom_filter.stopped)
    )
    assert {None, *range(10, 20_000, 10)} <= set(passed_keys) and len(
        passed_keys
    ) <= most
    assert (
        len(passed_keys) + len(rejected_keys)
        == len({*passed_keys, *rejected_keys})
        == 20_000
    )
