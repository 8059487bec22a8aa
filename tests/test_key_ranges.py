"""Test that keyed writes and lookups touch only the affected ranges, and that external readers see the same table."""

from bisect import bisect_right
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from duebook.operators.ranges import HIGHEST, LOWEST, with_range_lower_bound
from duebook.sources.schemas import BIGINT, Table
from duebook.sources.sizes import is_broadcastable
from duebook.sources.tables import create_literal_df
from duebook.sources.warehouse import MAX_LISTED_KEYS, Warehouse
from tests.support import (
    Stopped,
    sort_nulls_last,
    read_raw_rows,
    plan_of,
    collect_sorted_rows,
    collect_scan_metrics,
    stopping,
)

LEDGER = Table(
    "ledger", {"key": BIGINT, "value": BIGINT}, key=("key",), sought_by="key"
)


def create_keys_df(spark, keys):
    return create_literal_df(spark, zip(keys), "key long")


def create_populated_warehouse(spark, output, row_count, step=1):
    warehouse = Warehouse(spark, output)
    with warehouse.release() as release:
        release.replace_ranges(
            LEDGER,
            spark.range(0, row_count * step, step).selectExpr(
                "id AS key", "0L AS value"
            ),
        )
    return warehouse


def get_ledger_locations(warehouse):
    return warehouse.snapshot().locations(LEDGER)


@pytest.mark.parametrize("count", [1, 2, 5, 8, 300])
def test_each_key_maps_to_its_range_lower_bound(spark, count):
    lower_bounds = [LOWEST, *range(-9, 3 * count - 12, 3)]
    keys = [LOWEST, HIGHEST, *range(-12, 3 * count)]
    expected = [
        (key, lower_bounds[bisect_right(lower_bounds, key) - 1]) for key in keys
    ] + [(None, LOWEST)]
    assert collect_sorted_rows(
        with_range_lower_bound(
            create_keys_df(spark, [*keys, None]), "key", lower_bounds, "low"
        )
    ) == sort_nulls_last(expected)


def test_join_on_lower_bound_does_not_duplicate_search_expression(spark):
    bucketed_df = with_range_lower_bound(
        spark.range(500), "id", [LOWEST, *range(100)], "key"
    )
    assert (
        plan_of(bucketed_df.join(create_keys_df(spark, [7]), "key")).count("CASE WHEN")
        < 20
    )


def test_rewrite_rejects_mismatched_row_count_delta(large, output):
    warehouse = create_populated_warehouse(large, output, 6000)
    keys_df = create_keys_df(large, [0, 5999]).withColumn("gain", F.lit(-1))
    with pytest.raises(ValueError, match="gain"), warehouse.release() as release:
        release.rewrite(LEDGER, keys_df, lambda df: df, gain="gain")
    assert warehouse.version == 1


def test_single_row_upsert_rewrites_only_one_range(large, output):
    warehouse = create_populated_warehouse(large, output, 20_000)
    before = get_ledger_locations(warehouse)
    with warehouse.release() as release:
        release.merge(LEDGER, create_literal_df(large, [(10_000, 1)], LEDGER.schema))
        release.delete(LEDGER, create_keys_df(large, []))
    (replaced_location,) = set(before) - set(get_ledger_locations(warehouse))
    assert len(get_ledger_locations(warehouse)) == len(
        before
    ) > 5 and warehouse.superseded() == [replaced_location]
    assert read_raw_rows(get_ledger_locations(warehouse)) == [
        (key, int(key == 10_000)) for key in range(20_000)
    ]


def test_merge_delete_and_update_match_python_reference(large, output):
    warehouse = create_populated_warehouse(large, output, 6000, step=3)
    rng = Random(0)
    expected = [(key, 0) for key in range(0, 18_000, 3)]
    batches = [
        [None, LOWEST, HIGHEST],
        range(9000),
        rng.sample(range(20_000), 40),
        range(30_000, 38_000),
        [5, 5],
    ]
    for batch_number, (operation, keys) in enumerate(
        zip(["merge", "delete", "update", "merge", "merge"], batches), 1
    ):
        non_null_keys = set(keys) - {None}
        with warehouse.release() as release:
            if operation == "update":
                release.update(
                    LEDGER,
                    create_keys_df(large, keys),
                    {"value": F.col("value") + batch_number},
                )
                expected = [
                    (key, value + batch_number * (key in non_null_keys))
                    for key, value in expected
                ]
            elif operation == "delete":
                release.delete(LEDGER, create_keys_df(large, keys))
                expected = [row for row in expected if row[0] not in non_null_keys]
            else:
                release.merge(
                    LEDGER,
                    create_literal_df(
                        large, [(key, batch_number) for key in keys], LEDGER.schema
                    ),
                )
                expected = [row for row in expected if row[0] not in non_null_keys] + [
                    (key, batch_number) for key in keys
                ]
        assert (
            read_raw_rows(get_ledger_locations(warehouse))
            == collect_sorted_rows(warehouse.read(LEDGER))
            == sort_nulls_last(expected)
        )
    assert (
        max(len(read_raw_rows([folder])) for folder in get_ledger_locations(warehouse))
        < 4000
    )
    assert collect_sorted_rows(
        warehouse.snapshot().seek(LEDGER, create_keys_df(large, [5, 6, HIGHEST]))
    ) == [(5, 5), (5, 5), (HIGHEST, 1)]


def test_small_inserts_preserve_duplicates_and_folder_count(large, output):
    warehouse = Warehouse(large, output)

    def insert_keys(keys):
        with warehouse.release() as release:
            release.insert(
                LEDGER, create_keys_df(large, keys).selectExpr("0L AS value", "key")
            )
        return get_ledger_locations(warehouse)

    with warehouse.release() as release:
        for start in (0, 1):
            release.append(
                LEDGER,
                large.range(start, 6000, 2).selectExpr("id AS key", "0L AS value"),
            )
    before = insert_keys([None, 7, 7])
    after = insert_keys([5999, 9000])
    assert (
        len(after) == len(before) > 3
        and after[:-1] == before[:-1]
        and insert_keys([]) == after
    )
    assert read_raw_rows(after) == sort_nulls_last(
        (key, 0) for key in [*range(6000), None, 7, 7, 5999, 9000]
    )


def test_interrupted_write_leaves_table_unchanged(large, output):
    warehouse = create_populated_warehouse(large, output, 6000)
    before = get_ledger_locations(warehouse)
    with pytest.raises(Stopped), stopping(output), warehouse.release() as release:
        release.delete(LEDGER, create_keys_df(large, range(6000)))
        assert release.read(LEDGER).count() == 0
    assert (
        get_ledger_locations(warehouse) == before and len(read_raw_rows(before)) == 6000
    )


def test_skewed_key_gets_its_own_range(large, output):
    with Warehouse(large, output).release() as release:
        release.replace_ranges(
            LEDGER,
            large.range(30_000).selectExpr(
                "if(id % 3 = 0, 7000, id) AS key", "id AS value"
            ),
        )
    keys_per_range = [
        {key for key, _ in read_raw_rows([folder])}
        for folder in release.locations(LEDGER)
    ]
    assert (
        sum(7000 in range_keys for range_keys in keys_per_range) == 1
        and max(map(len, keys_per_range)) < 5000
    )
    assert len(list(Path(output, LEDGER.name).iterdir())) == 1


def test_seek_prunes_scan_for_existing_and_missing_keys(metered, output):
    snapshot = create_populated_warehouse(metered, output, 300_000, step=2).snapshot()
    existing_keys = range(14, 600_000, 60_000)
    matched_df = snapshot.seek(LEDGER, create_keys_df(metered, existing_keys))
    assert 0 < sum(collect_scan_metrics(matched_df, "numOutputRows")) < 300_000 / 20
    assert collect_sorted_rows(matched_df, "key") == list(zip(existing_keys))
    assert (
        sum(
            collect_scan_metrics(
                snapshot.seek(
                    LEDGER, create_keys_df(metered, [key + 1 for key in existing_keys])
                ),
                "numOutputRows",
            )
        )
        < 3000
    )
    many_keys = range(2 * MAX_LISTED_KEYS)
    assert collect_sorted_rows(
        snapshot.seek(LEDGER, create_keys_df(metered, many_keys)), "key"
    ) == list(zip(many_keys[::2]))


def test_small_input_is_not_broadcastable_after_fan_out(spark, output):
    df = create_populated_warehouse(spark, output, 5000).read(LEDGER)
    assert is_broadcastable(df.groupBy("value").count()) and is_broadcastable(
        df.join(df.select("key"), "key", "left_anti")
    )
    assert not is_broadcastable(df.join(df.withColumnRenamed("key", "other"), "value"))
    assert not is_broadcastable(df.select(F.explode(F.sequence(F.lit(0), "key"))))
