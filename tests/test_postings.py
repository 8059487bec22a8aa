"""Tests for applying daily batches to the stored instalment table."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from duebook.errors import Refusal
from duebook.operators.mutations import align_by_name
from duebook.operators.skew import HOT_KEY_ROWS_SETTING, TASK_ROWS_SETTING
from duebook.plans.loans.postings import (
    PAYMENTS,
    POSTED_INSTALMENTS,
    UPSERTS,
    open_instalment_postings,
    post_instalment_batch,
)
from duebook.sources.schemas import INSTALMENTS
from duebook.sources.tables import Sources
from duebook.sources.warehouse import Warehouse
from tests.support import (
    Stopped,
    create_large_scale_session,
    append_extract_file,
    read_raw_rows,
    collect_sorted_rows,
    count_file_scans,
    stopping,
)

DAY = date(2024, 6, 10)
ROW_COUNT = 20_000


@pytest.fixture(scope="module")
def sized(spark):
    """Return a session where a batch can be broadcast, but the table exceeds the threshold and spans ten tasks."""
    session = create_large_scale_session(spark)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "40k")
    session.conf.set(HOT_KEY_ROWS_SETTING, "100")
    session.conf.set(TASK_ROWS_SETTING, str(ROW_COUNT // 10))
    return session


@pytest.fixture
def book(extracts):
    """Return a factory for extracts of synthetic loans with ten instalments each, plus any extra rows."""
    rows = [(*divmod(i, 10), None, i) for i in range(ROW_COUNT)]
    return lambda *extra_rows: extracts(cuota_credito_cliente=[*rows, *extra_rows])


@pytest.fixture
def batch(tmp_path_factory):
    def write_batch(upserts=(), payments=()):
        batch_dir = tmp_path_factory.mktemp("batch")
        append_extract_file(batch_dir, UPSERTS, upserts)
        append_extract_file(
            batch_dir,
            PAYMENTS,
            [
                (loan_id, instalment_no, "2024-06-10", 5, balance)
                for loan_id, instalment_no, balance in payments
            ],
        )
        return str(batch_dir)

    return write_batch


def test_batch_applies_upserts_updates_and_deletes_in_order_exactly_once(
    spark, extracts, batch, output
):
    paid_values = (None, 5, "2024-01-01", 5, 0)
    initial_rows = [
        (1, 1, *paid_values),
        (1, 2),
        (1, 2),
        (2, 1),
        (2, 2),
        (3, 1, *paid_values),
        (4, 1, *paid_values),
    ]
    open_instalment_postings(
        spark, extracts(cuota_credito_cliente=initial_rows), output
    )
    upserts = [(4, 1, None, 8), (5, 1, None, 5), (6, 1, None, 5), (None, 1)]
    warehouse = Warehouse(spark, output)
    batch_dir = batch(
        upserts, payments=[(1, 2, 0), (2, 1, 0), (3, 9, 0), (5, 1, 0), (6, 1, 2)]
    )

    with pytest.raises(Stopped), stopping(output):
        post_instalment_batch(spark, batch_dir, output, as_of=DAY)
    assert len(read_raw_rows(warehouse.snapshot().locations(POSTED_INSTALMENTS))) == 6
    for _ in range(2):
        posted_df = post_instalment_batch(spark, batch_dir, output, as_of=DAY)
        assert collect_sorted_rows(
            posted_df, *POSTED_INSTALMENTS.key, "saldo_por_pagar", "posted_on"
        ) == [
            (2, 1, 0, DAY),
            (2, 2, None, None),
            (3, 1, 0, None),
            (4, 1, None, DAY),
            (6, 1, 2, DAY),
        ]
    assert warehouse.version == 2 and read_raw_rows(
        warehouse.snapshot().locations(POSTED_INSTALMENTS)
    ) == collect_sorted_rows(posted_df)
    expected_counts = {
        "inserted": 2,
        "replaced": 1,
        "updated": 4,
        "deleted": 3,
        "rejected": 2,
    }
    assert expected_counts.items() <= warehouse.journal[f"postings/{DAY}"].items()
    for batch_date, rejected_dir in ((DAY, batch()), (date(2024, 6, 9), batch_dir)):
        with pytest.raises(Refusal, match="posted up to 2024-06-10"):
            post_instalment_batch(spark, rejected_dir, output, as_of=batch_date)


def test_batch_rewrites_only_the_affected_range_partition(large, batch, output):
    instalments_df = large.range(20_000).select(
        F.expr("id div 10").alias("nro_solic_credito"), F.expr("id % 10 AS nro_cuota")
    )
    open_instalment_postings(
        large,
        Sources.from_frames(
            {INSTALMENTS.name: align_by_name(instalments_df, INSTALMENTS)}
        ),
        output,
    )
    paths_before = Warehouse(large, output).snapshot().locations(POSTED_INSTALMENTS)
    post_instalment_batch(
        large, batch(payments=[(3, 1, 0), (1999, 77, 0)]), output, as_of=DAY
    )
    paths_after = Warehouse(large, output).snapshot().locations(POSTED_INSTALMENTS)
    assert (
        len(paths_before) > 5
        and paths_after[0] != paths_before[0]
        and paths_after[1:] == paths_before[1:]
    )
    assert len(read_raw_rows(paths_after)) == 20_000


def test_large_table_is_scanned_once_on_initial_load_and_twice_per_batch(
    sized, book, batch, output
):
    extract_dir = book()
    batch_dir = batch(
        payments=[(loan_id, 1, 0) for loan_id in range(0, ROW_COUNT // 10, 3)]
    )
    assert (
        count_file_scans(
            sized, lambda: open_instalment_postings(sized, extract_dir, output), output
        )
        == 1
    )
    assert (
        count_file_scans(
            sized,
            lambda: post_instalment_batch(sized, batch_dir, output, as_of=DAY),
            output,
        )
        == 2
    )
    assert (
        len(
            read_raw_rows(
                Warehouse(sized, output).snapshot().locations(POSTED_INSTALMENTS)
            )
        )
        == ROW_COUNT
    )


def test_partition_row_counts_stay_accurate_with_null_duplicate_and_hot_keys(
    sized, book, batch, output
):
    hot_key_rows = [(700, instalment_no) for instalment_no in range(10, 6000)]
    open_instalment_postings(
        sized,
        book((None, 1), (None, 1), (5, None), (6, None), (900, 1), *hot_key_rows),
        output,
    )
    upserts = [
        (None, 2),
        (7, None),
        (8, 10),
        (8, 10),
        (700, 0),
        (2500, 1),
        *((loan_id, 1) for loan_id in range(3000, 9000)),
    ]
    settlement_payments = [
        (loan_id, instalment_no, 0)
        for loan_id in range(1000, 1700)
        for instalment_no in range(10)
    ]
    payments = [(5, 1, 3), (6, 77, 0), (None, 1, 0), (2500, 1, 0), *settlement_payments]
    post_instalment_batch(sized, batch(upserts, payments), output, as_of=DAY)
    posted_df = post_instalment_batch(sized, batch(), output, as_of=date(2024, 6, 11))

    retained_keys = {
        divmod(i, 10) for i in range(ROW_COUNT) if not 10_000 <= i < 17_000
    } | {(None, 1), (6, None), *hot_key_rows}
    expected_keys = retained_keys | {
        (8, 10),
        *((loan_id, 1) for loan_id in range(3000, 9000)),
    }
    actual_keys = collect_sorted_rows(posted_df, *POSTED_INSTALMENTS.key)
    assert len(actual_keys) == len(expected_keys) and set(actual_keys) == expected_keys
    expected_counts = {
        "inserted": 6002,
        "replaced": 1,
        "updated": 7002,
        "deleted": 7001,
        "rejected": 6,
    }
    assert (
        expected_counts.items()
        <= Warehouse(sized, output).journal[f"postings/{DAY}"].items()
    )
    partitions = json.loads(max(Path(output, "_releases").glob("*.json")).read_text())[
        "parts"
    ][POSTED_INSTALMENTS.name]
    assert len(partitions) > 5 and all(
        0 < partition["rows"] == len(read_raw_rows([f"{output}/{partition['path']}"]))
        for partition in partitions
    )
