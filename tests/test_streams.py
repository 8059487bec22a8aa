"""Tests that streaming output is unaffected by arrival order, micro-batch boundaries, duplicate deliveries and restarts."""

from datetime import date
from decimal import Decimal
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from duebook.catalog import get_job_sql
from duebook.errors import Refusal
from duebook.plans.deferral.assessment import ProductRate
from duebook.plans.deferral.replay import deferral_replay
from duebook.plans.deferral.schedule import OUT_OF_RANGE_DEFERRALS
from duebook.sources import schemas
from duebook.sources.warehouse import Warehouse
from duebook.streaming import bank, clinic
from duebook.streaming.feeds import Pace
from tests.awkward_data import generate_edge_case_rows
from tests.support import (
    assert_matches_sql,
    at,
    append_extract_file,
    collect_sorted_rows,
    submit_selected_jobs,
    stopping,
    write_extracts,
)
from tests.worked_examples import BANK_TABLES

STREAM_SOURCES = {
    bank.stream_loyalty_points: [schemas.LOANS],
    bank.stream_loyalty_requests: [schemas.LOYALTY_REQUESTS],
    bank.stream_instalment_deferral: [schemas.DEFERRAL_REQUESTS],
    clinic.stream_late_payment_fines: [schemas.PAYMENTS],
    clinic.stream_doctor_workload: [schemas.VISITS],
    clinic.stream_visit_settlement: [schemas.VISITS, schemas.PAYMENTS],
}
DECISION_TABLES = {
    bank.stream_loyalty_requests: [bank.POINTS_SERVED, bank.POINTS_REJECTED],
    bank.stream_instalment_deferral: [bank.DEFERRALS_GRANTED, bank.DEFERRALS_REJECTED],
}


def check_out_of_order_batches(spark, job, base_dir):
    tables = generate_edge_case_rows(seed=2)
    stream_inputs = [(table, tables.pop(table.name)) for table in STREAM_SOURCES[job]]
    stream_inputs = [
        (table, Random(0).sample(rows, len(rows))) for table, rows in stream_inputs
    ]
    extract_dir = write_extracts(base_dir / "extracts", tables)
    output = str(base_dir / "output")

    def append_batch(batch_index):
        for table, rows in stream_inputs:
            append_extract_file(extract_dir, table, rows[batch_index::3])

    append_batch(0)
    with pytest.raises(StreamingQueryException, match="Stopped"), stopping(
        output, published=True
    ):
        job(spark, extract_dir, output)
    append_batch(1)
    with pytest.raises(StreamingQueryException, match="Stopped"), stopping(output):
        job(spark, extract_dir, output)
    append_batch(2)
    # On restart, the query must complete the unfinished micro-batch and then process newly arrived files.
    assert_matches_sql(job(spark, extract_dir, output), get_job_sql(job), extract_dir)

    job(spark, extract_dir, output)
    snapshot = Warehouse(spark, output).snapshot()
    assert snapshot.version == 3
    if job in DECISION_TABLES:
        processed_ids = [
            request_id
            for table in DECISION_TABLES[job]
            for (request_id,) in collect_sorted_rows(snapshot.read(table), "request_id")
        ]
        assert sorted(processed_ids) == sorted({row[0] for row in stream_inputs[0][1]})


class TestShuffledDeliveriesWithStopsBeforeAndAfterPublishing:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, request, large, tmp_path_factory):
        base_dir = tmp_path_factory.mktemp("streams")
        yield from submit_selected_jobs(
            request,
            lambda job: check_out_of_order_batches(large, job, base_dir / job.__name__),
        )

    @pytest.mark.parametrize("job", STREAM_SOURCES, ids=lambda job: job.__name__)
    def test_records_are_processed_exactly_once(self, checks, job):
        checks[job].result()


def test_late_request_is_applied_in_event_time_order_and_corrects_later_deferrals(
    spark, extracts, output
):
    extract_dir = extracts(
        **BANK_TABLES | {"deferral_requests": [(1, "2024-03-01", 1, 11, 1)]}
    )
    bank.stream_instalment_deferral(spark, extract_dir, output)
    append_extract_file(
        extract_dir,
        schemas.DEFERRAL_REQUESTS,
        [(2, "2024-01-01", 1, 11, 2), (1, "2024-03-01", 1, 11, 1)],
    )
    assert collect_sorted_rows(
        bank.stream_instalment_deferral(spark, extract_dir, output)
    ) == [(11, 2, 3, 5, at("2024-05-31"), 101)]

    stored_rows = collect_sorted_rows(
        Warehouse(spark, output).read(bank.DEFERRED_INSTALMENTS)
    )
    assert [row[:4] for row in stored_rows[1:]] == [
        row[:4] for row in collect_sorted_rows(deferral_replay(spark, extract_dir))
    ]
    assert [(row[1], row[5]) for row in stored_rows] == [
        (2, 100),
        (3, None),
        (4, 101),
        (5, None),
    ]


def test_numeric_overflow_in_deferral_chain_does_not_block_stream(
    spark, extracts, output
):
    extract_dir = extracts(
        **BANK_TABLES
        | {
            "deferral_requests": [
                (request_id, "2024-01-01", 3, 31, 1) for request_id in range(60)
            ]
        }
    )
    last_instalments_df = bank.stream_instalment_deferral(
        spark, extract_dir, output, rates=[ProductRate("Automo", Decimal(1))]
    )
    assert collect_sorted_rows(last_instalments_df, "last_nro_cuota", "last_value") == [
        (61, None)
    ]
    assert collect_sorted_rows(
        Warehouse(spark, output).read(OUT_OF_RANGE_DEFERRALS), "request_id"
    ) == [(request_id,) for request_id in range(52, 60)]


def test_matches_payments_arriving_before_visit_or_after_visit_expiry(
    spark, extracts, output
):
    extract_dir = extracts(
        atencion=[(1, 1, 1, 1, "2023-01-01")], pago_atencion=[(2, None, "2024-06-02")]
    )
    columns = ("ate_id", "days_to_pay")
    assert collect_sorted_rows(
        clinic.stream_visit_settlement(spark, extract_dir, output), *columns
    ) == [(1, None)]
    append_extract_file(extract_dir, schemas.PAYMENTS, [(1, None, "2023-04-01")])
    append_extract_file(
        extract_dir,
        schemas.VISITS,
        [(2, 1, 1, 1, "2024-06-01"), (3, 1, 1, 1, "2024-03-17")],
    )
    assert collect_sorted_rows(
        clinic.stream_visit_settlement(spark, extract_dir, output), *columns
    ) == [(1, 90), (2, 1)]


def test_pending_visit_is_written_to_settlements_only_after_expiry(
    spark, extracts, output
):
    visits = [
        (1, 1, 1, 1, "2024-06-01"),
        (2, 1, 1, 1, "2024-06-01"),
        (3, 1, 1, 1, "2024-06-10"),
    ]
    extract_dir = extracts(atencion=visits, pago_atencion=[(1, None, "2024-06-02")])
    for as_of, expected_settlements in (
        (date(2024, 6, 15), [(1, 1)]),
        (date(2024, 9, 1), [(1, 1), (2, None)]),
    ):
        clinic.stream_visit_settlement(spark, extract_dir, output, as_of=as_of)
        assert (
            collect_sorted_rows(
                Warehouse(spark, output).read(clinic.SETTLEMENTS),
                "ate_id",
                "days_to_pay",
            )
            == expected_settlements
        )
    with pytest.raises(Refusal, match="already expired"):
        clinic.stream_visit_settlement(spark, extract_dir, output)


def test_new_workload_peak_rewrites_only_the_affected_range_partition(
    large, extracts, output
):
    extract_dir = extracts(
        atencion=[
            (doctor_id, 1, 1, doctor_id or None, "2023-01-01")
            for doctor_id in range(5000)
        ]
    )
    clinic.stream_doctor_workload(large, extract_dir, output)
    paths_before = Warehouse(large, output).snapshot().locations(clinic.WORKLOADS)
    append_extract_file(extract_dir, schemas.VISITS, [(9999, 1, 1, None, "2023-02-01")])
    assert collect_sorted_rows(
        clinic.stream_doctor_workload(large, extract_dir, output), "behind_peak"
    ) == [(0,), *[(1,)] * 4999]
    paths_after = Warehouse(large, output).snapshot().locations(clinic.WORKLOADS)
    assert (
        len(paths_before) > 3
        and paths_after[1:] == paths_before[1:]
        and paths_after[0] != paths_before[0]
    )
    assert large.read.parquet(*paths_after).count() == 5000


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (clinic.stream_late_payment_fines, clinic.POSTED_FINES),
        (clinic.stream_visit_settlement, clinic.PAYMENTS_SEEN),
    ],
    ids=["fines", "payments"],
)
def test_small_batches_are_compacted_into_one_partition(
    spark, awkward, output, job, table
):
    assert_matches_sql(
        job(spark, awkward, output, pace=Pace(files_per_batch=2)),
        get_job_sql(job),
        awkward,
    )
    snapshot = Warehouse(spark, output).snapshot()
    assert (snapshot.version, len(snapshot.locations(table))) == (2, 1)


def test_backlog_is_processed_in_batches_of_configured_size(spark, awkward, output):
    job = clinic.stream_doctor_workload
    assert_matches_sql(
        job(spark, awkward, output, pace=Pace(files_per_batch=1)),
        get_job_sql(job),
        awkward,
    )
    assert Warehouse(spark, output).version == 3


def test_stream_rejects_tables_written_from_another_checkpoint(spark, extracts, output):
    with Warehouse(spark, output).release() as release:
        release.record(
            "stream/doctor_workload", {"checkpoint": "one that was lost", "batch": 0}
        )
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        clinic.stream_doctor_workload(
            spark, extracts(atencion=[(1, 1, 1, 1, "2023-01-01")]), output
        )
