"""Tests that batch runs are idempotent: crashes and reruns produce the same summary and tables."""

from datetime import date
from unittest.mock import patch

import pytest

from duebook.plans.batches import runs
from duebook.plans.batches.runs import bank_batch_run, clinic_batch_run
from duebook.sources.warehouse import Warehouse
from tests.support import Stopped, collect_sorted_rows, stopping, write_extracts
from tests.worked_examples import BANK_TABLES, CLINIC_TABLES, with_extra_rows

BANK_SUMMARY = [("deferral", 8, 6, 2, 14, 14_030), ("loyalty", 4, 3, 1, 2, 18_200)]
CLINIC_SUMMARY = [
    ("assignments", 2023, 4, 7, 5, True),
    ("fines", 2023, 5, 25_860, None, True),
]
BATCHES = {
    "bank": (bank_batch_run, BANK_TABLES, BANK_SUMMARY),
    "clinic": (clinic_batch_run, CLINIC_TABLES, CLINIC_SUMMARY),
}


def contents(spark, output):
    snapshot = Warehouse(spark, output).snapshot()
    return (
        snapshot.version,
        snapshot.journal,
        {
            name: collect_sorted_rows(snapshot.read(table))
            for name, table in snapshot.tables.items()
        },
    )


@pytest.fixture(scope="module", params=BATCHES)
def straight_through(request, spark, tmp_path_factory):
    run_batch, tables, expected_summary = BATCHES[request.param]
    folder = write_extracts(tmp_path_factory.mktemp("extracts"), tables)
    output = str(tmp_path_factory.mktemp("output"))
    assert collect_sorted_rows(run_batch(spark, folder, output)) == expected_summary
    return run_batch, folder, expected_summary, contents(spark, output)


def test_batch_recovers_from_crash_before_and_after_each_release(
    spark, straight_through, output
):
    run_batch, folder, expected_summary, expected_state = straight_through
    for version in range(expected_state[0]):
        for published in (False, True):
            with pytest.raises(Stopped), stopping(output, published=published):
                run_batch(spark, folder, output)
            assert Warehouse(spark, output).version == version + published
    assert collect_sorted_rows(run_batch(spark, folder, output)) == expected_summary
    assert contents(spark, output) == expected_state


def test_blocked_assignments_are_retried_without_rerunning_fines(
    spark, extracts, output
):
    tables_with_long_name = with_extra_rows(
        CLINIC_TABLES, medico=[(60, "6", "n" * 60, None, None, None, None, 1)]
    )
    blocked_summary_df = clinic_batch_run(
        spark, extracts(**tables_with_long_name), output
    )
    assert collect_sorted_rows(
        blocked_summary_df, "job", "produced_rows", "published"
    ) == [("assignments", 5, False), ("fines", 5, True)]
    assert list(Warehouse(spark, output).snapshot().tables) == ["pago_moroso"]
    with patch.object(runs, "reload_late_payers") as mock_fines_job:
        assert (
            collect_sorted_rows(
                clinic_batch_run(spark, extracts(**CLINIC_TABLES), output)
            )
            == CLINIC_SUMMARY
        )
    mock_fines_job.assert_not_called()


def test_next_day_bank_batch_counts_all_requests_without_reapplying_them(
    spark, extracts, output
):
    folder = extracts(**BANK_TABLES)
    for day in (15, 16):
        assert (
            collect_sorted_rows(
                bank_batch_run(spark, folder, output, as_of=date(2024, 6, day))
            )
            == BANK_SUMMARY
        )
