"""Warehouse releases commit changes to multiple tables atomically."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from duebook.errors import ConcurrentPublishError, SchemaMismatchError
from duebook.session import run_concurrently
from duebook.sources.schemas import BIGINT, TEXT, Table
from duebook.sources.tables import create_literal_df
from duebook.sources.warehouse import Warehouse
from tests.support import Stopped, collect_sorted_rows, stopping

LEDGER = Table("ledger", {"key": BIGINT, "value": BIGINT}, key=("key",))
OTHER_TABLE = Table("other", LEDGER.columns)


@pytest.fixture
def warehouse(spark, output):
    return Warehouse(spark, output)


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(spark, values, LEDGER.schema).coalesce(1)


def list_data_dirs(output):
    return {str(path) for path in Path(output).glob("*/data-*")}


def test_unwritten_table_reads_as_empty(warehouse):
    assert (warehouse.version, warehouse.journal, warehouse.superseded()) == (0, {}, [])
    assert warehouse.read(LEDGER).schema == LEDGER.schema
    assert collect_sorted_rows(warehouse.read(LEDGER)) == []


def test_tables_and_journal_commit_atomically(warehouse, rows):
    with warehouse.release() as release:
        release.replace(LEDGER, rows((1, 1)))
        release.append(OTHER_TABLE, rows((2, 2)))
        release.record("job", {"rows": 2})
        assert collect_sorted_rows(release.read(LEDGER)) == [(1, 1)]
        assert (warehouse.snapshot().tables, warehouse.journal) == ({}, {})
    assert (set(warehouse.snapshot().tables), warehouse.journal) == (
        {"ledger", "other"},
        {"job": {"rows": 2}},
    )


def test_readers_have_snapshot_isolation(warehouse, rows):
    snapshot_df = warehouse.publish(LEDGER, rows((1, 1)))
    warehouse.publish(LEDGER, snapshot_df.withColumn("value", F.col("value") + 1))
    assert (
        collect_sorted_rows(snapshot_df)
        == collect_sorted_rows(warehouse.snapshot(1).read(LEDGER))
        == [(1, 1)]
    )
    assert collect_sorted_rows(warehouse.read(LEDGER)) == [(1, 2)]


def test_failed_release_removes_only_its_own_directories(warehouse, rows, output):
    published_df = warehouse.publish(LEDGER, rows((1, 1)))
    dirs_before = list_data_dirs(output)
    with pytest.raises(PySparkException), warehouse.release() as release:
        release.replace(LEDGER, rows((2, 2)))
        release.replace(
            OTHER_TABLE, published_df.filter(F.assert_true(F.col("key") < 0).isNull())
        )
    assert collect_sorted_rows(warehouse.read(LEDGER)) == [(1, 1)]
    assert (warehouse.version, list_data_dirs(output)) == (1, dirs_before)


def test_concurrent_writes_both_roll_back_if_one_fails(spark, warehouse, rows, output):
    with pytest.raises(SchemaMismatchError), warehouse.release() as release:
        invalid_df = spark.range(1)
        valid_df = rows((1, 1))
        run_concurrently(
            spark,
            partial(release.replace, OTHER_TABLE, invalid_df),
            partial(release.replace, LEDGER, valid_df),
        )
    assert (warehouse.version, list_data_dirs(output)) == (0, set())


def test_orphan_files_from_crash_are_ignored_and_listed_as_superseded(
    warehouse, rows, output
):
    warehouse.publish(LEDGER, rows((1, 1)))
    dirs_before = list_data_dirs(output)
    with pytest.raises(Stopped), stopping(output):
        warehouse.publish(LEDGER, rows((2, 2)))
    assert collect_sorted_rows(warehouse.read(LEDGER)) == [(1, 1)]
    assert set(warehouse.superseded()) == list_data_dirs(output) - dirs_before != set()


def test_superseded_directories_respect_release_retention(warehouse, rows):
    for value in range(3):
        warehouse.publish(LEDGER, rows((1, value)))
    assert warehouse.superseded(keep=2) == warehouse.snapshot(1).locations(LEDGER)
    assert (len(warehouse.superseded(keep=1)), warehouse.superseded(keep=9)) == (2, [])


def test_write_conflict_rejects_second_commit(warehouse, rows):
    with pytest.raises(ConcurrentPublishError), warehouse.release() as stale_release:
        stale_release.replace(LEDGER, rows((1, 1)))
        warehouse.publish(LEDGER, rows((2, 2)))
    assert collect_sorted_rows(warehouse.read(LEDGER)) == [(2, 2)]


def test_finds_latest_version_across_many_releases(warehouse):
    for version in range(1, 20):
        with warehouse.release() as release:
            release.record("job", {"turn": version})
        assert (warehouse.version, warehouse.journal["job"]["turn"]) == (
            version,
            version,
        )


def test_append_preserves_existing_directories(warehouse, rows):
    previous_dirs = []
    for key in range(3):
        with warehouse.release() as release:
            assert release.append(LEDGER, rows((key, 0)))["rows"] == 1
        assert release.locations(LEDGER)[:-1] == previous_dirs
        previous_dirs = release.locations(LEDGER)
    assert collect_sorted_rows(warehouse.read(LEDGER)) == [(key, 0) for key in range(3)]


def test_replace_partitions_overwrites_only_listed_partitions(warehouse, rows):
    with warehouse.release() as release:
        release.replace_partitions(LEDGER, rows((1, 0), (2, 0), (3, 0)), "key")
    with warehouse.release() as release:
        release.replace_partitions(LEDGER, rows((2, 5)), "key", [2, 3])
    for unlisted_key in (1, None):
        with pytest.raises(ValueError, match="outside"), warehouse.release() as release:
            release.replace_partitions(LEDGER, rows((unlisted_key, 9)), "key", [2])
    assert collect_sorted_rows(warehouse.read(LEDGER)) == [(1, 0), (2, 5)]
    assert [Path(path).name for path in warehouse.snapshot().locations(LEDGER)] == [
        "key=1",
        "key=2",
    ]
    assert [Path(path).name for path in warehouse.superseded()] == ["key=2", "key=3"]


def test_schema_change_requires_full_overwrite(spark, warehouse, rows):
    warehouse.publish(LEDGER, rows((1, 1)))
    string_key_table = Table("ledger", {"key": TEXT})
    string_key_df = create_literal_df(spark, [("a",)], string_key_table.schema)
    with pytest.raises(SchemaMismatchError), warehouse.release() as release:
        release.append(string_key_table, string_key_df)
    with pytest.raises(SchemaMismatchError):
        warehouse.publish(LEDGER, string_key_df)
    assert collect_sorted_rows(warehouse.publish(string_key_table, string_key_df)) == [
        ("a",)
    ]
