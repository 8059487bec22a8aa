"""Views over warehouse tables can be queried by name from other sessions and are refreshed on every release."""

from pathlib import Path
from uuid import uuid4

import pytest

from duebook.catalog import get_job_sql
from duebook.cli import main
from duebook.errors import Refusal
from duebook.plans.loyalty.points import loyalty_points_upsert
from duebook.plans.loyalty.scoring import POINTS
from duebook.sources.schemas import BIGINT, TIME, Table
from duebook.sources.tables import create_literal_df
from duebook.sources.warehouse import Warehouse
from tests.support import (
    Stopped,
    assert_matches_sql,
    at,
    get_data_folder,
    collect_sorted_rows,
    collect_scan_metrics,
    stopping,
)

LEDGER = Table(
    "ledger", {"key": BIGINT, "value": BIGINT}, key=("key",), sought_by="key"
)
EVENTS = Table("events", {"year": BIGINT, "seen at": TIME})


@pytest.fixture
def database():
    return f"test_{uuid4().hex}"


def ledger(spark, keys, value=0):
    return create_literal_df(spark, [(key, value) for key in keys], LEDGER.schema)


def test_view_reflects_upserts_without_copying_data(large, output, database):
    warehouse = Warehouse(large, f"{output}/it's here")
    reader_session = large.newSession()
    with warehouse.release() as release:
        release.replace_ranges(LEDGER, ledger(large, range(-3000, 3000)))
    files_before = set(Path(output).rglob("*.parquet"))
    warehouse.expose(database)
    assert (
        reader_session.table(f"{database}.ledger").count() == 6000
        and set(Path(output).rglob("*.parquet")) == files_before
    )
    with warehouse.release() as release:
        release.merge(LEDGER, ledger(large, [7], 1))
    assert len(release.locations(LEDGER)) > 3
    assert collect_sorted_rows(reader_session.table(f"{database}.ledger")) == [
        (key, int(key == 7)) for key in range(-3000, 3000)
    ]


def test_view_prunes_partitions_and_preserves_schema_when_empty(
    metered, output, database
):
    warehouse = Warehouse(metered, output)
    events = [(2022, at("2022-12-31 23:59")), (2023, None), (None, None)]
    warehouse.expose(database)
    with warehouse.release() as release:
        release.replace_partitions(
            EVENTS, create_literal_df(metered, events, EVENTS.schema), "year"
        )
    view_df = metered.table(f"{database}.events")
    assert collect_sorted_rows(view_df) == events and collect_scan_metrics(
        view_df.filter("year = 2023"), "numFiles"
    ) == [1]
    warehouse.publish(EVENTS, view_df.limit(0))
    empty_df = metered.table(f"{database}.events")
    assert (
        empty_df.dtypes
        == view_df.dtypes
        == [("year", "bigint"), ("seen at", "timestamp_ntz")]
        and empty_df.isEmpty()
    )


def test_view_stays_stale_after_crash_until_next_release(spark, output, database):
    warehouse = Warehouse(spark, output)
    warehouse.publish(LEDGER, ledger(spark, [1]))
    warehouse.expose(database)
    with pytest.raises(Stopped), stopping(output, published=True):
        warehouse.publish(LEDGER, ledger(spark, [2]))
    assert collect_sorted_rows(spark.table(f"{database}.ledger")) == [(1, 0)]
    with warehouse.release() as release:
        release.record("other work", {})
    assert collect_sorted_rows(spark.table(f"{database}.ledger")) == [(2, 0)]


def test_view_name_conflict_aborts_release(spark, output, database):
    first_warehouse = Warehouse(spark, f"{output}/one")
    second_warehouse = Warehouse(spark, f"{output}/other")
    for warehouse in (first_warehouse, second_warehouse):
        warehouse.expose(database)
    first_warehouse.publish(LEDGER, ledger(spark, [1]))
    spark.sql(f"CREATE VIEW {database}.events AS SELECT 1")
    for table in (LEDGER, EVENTS):
        with pytest.raises(Refusal, match="is taken"):
            second_warehouse.publish(table, create_literal_df(spark, [], table.schema))
    assert not second_warehouse.snapshot().tables and collect_sorted_rows(
        spark.table(f"{database}.ledger")
    ) == [(1, 0)]


def test_job_output_is_queryable_in_warehouse_exposed_via_cli(spark, output, database):
    assert main(["expose", output, database]) == 0
    columns = loyalty_points_upsert(spark, get_data_folder("sf0.01"), output).columns
    points_df = spark.newSession().table(f"{database}.{POINTS.name}").select(columns)
    assert_matches_sql(
        points_df, get_job_sql(loyalty_points_upsert), get_data_folder("sf0.01")
    )
