"""Shuffle partition counts scale with row counts to keep tasks small, without affecting results."""

import re
from datetime import date, datetime, timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from duebook.catalog import jobs
from duebook.operators.skew import HOT_KEY_ROWS_SETTING, TASK_ROWS_SETTING
from duebook.plans.loans.instalments import deduplicate_instalments
from duebook.sources import schemas
from duebook.sources.schemas import LOAN_ID_COLUMN
from tests.support import (
    create_large_scale_session,
    plan_of,
    collect_sorted_rows,
    write_extracts,
)

ROWS, TASK_ROWS = 1200, 100
EXPECTED_TASK_COUNT = ROWS // TASK_ROWS


@pytest.fixture(scope="module")
def sized(spark):
    """Return a session with a small target task size and three shuffle partitions, too few for the test data."""
    session = create_large_scale_session(spark)
    session.conf.set(HOT_KEY_ROWS_SETTING, "100")
    session.conf.set(TASK_ROWS_SETTING, str(TASK_ROWS))
    return session


@pytest.fixture(scope="module")
def book(tmp_path_factory):
    """Write synthetic visits and 20-instalment loans. A fifth of the rows belong to one customer or patient."""

    def day(offset):
        return datetime(2022, 12, 1) + timedelta(offset)

    def make_loan_keys(loan_id):
        return {LOAN_ID_COLUMN: loan_id, "nro_cliente": loan_id if loan_id % 5 else 0}

    def make_instalment(loan_id, number):
        paid_at = day(30 * number + loan_id + 1)
        return {
            LOAN_ID_COLUMN: loan_id,
            "nro_cuota": number,
            "fecha_venc_cuota": day(30 * number),
            "fecha_pago_cuota": paid_at,
        }

    loan_ids = range(ROWS // 20)
    tables = [
        (schemas.CODE_LISTS, [{"lista": "credito", "codigo": 1, "nombre": "Consumo"}]),
        (
            schemas.LOANS,
            [
                make_loan_keys(loan_id)
                | {"cod_credito": 1, "fecha_otorga_cred": day(0)}
                for loan_id in loan_ids
            ],
        ),
        (
            schemas.INSTALMENTS,
            [make_instalment(*divmod(i, 20)) | {"valor_cuota": i} for i in range(ROWS)],
        ),
        (
            schemas.DEFERRAL_REQUESTS,
            [
                make_loan_keys(loan_id)
                | {"request_id": loan_id, "cant_postergar": 2, "requested_at": day(400)}
                for loan_id in loan_ids
            ],
        ),
        (
            schemas.VISITS,
            [
                {
                    "ate_id": i,
                    "pac_run": i % 5 and i % 37,
                    "fecha_atencion": day(i // 2),
                }
                for i in range(ROWS)
            ],
        ),
    ]
    rows = {
        table.name: [tuple(map(row.get, table.columns)) for row in records]
        for table, records in tables
    }
    return write_extracts(tmp_path_factory.mktemp("book"), rows, files=3)


@pytest.fixture(scope="module", params=["even", "hot"])
def short_loans(request, tmp_path_factory):
    """Write synthetic loans with one instalment and one request. "hot" skews a fifth of each to one loan and customer."""

    def get_loan_id(i):
        return i if i % 5 or request.param == "even" else 0

    def make_loan_keys(i):
        return {LOAN_ID_COLUMN: i, "nro_cliente": get_loan_id(i)}

    def make_instalment(i):
        due_at = datetime(2023, 1, 1) + timedelta(i % 480)
        paid_at = due_at + timedelta(i % 70) if i % 7 else None
        return {
            LOAN_ID_COLUMN: get_loan_id(i),
            "nro_cuota": i,
            "fecha_venc_cuota": due_at,
            "fecha_pago_cuota": paid_at,
            "valor_cuota": 9,
        }

    loan_fields = {"cod_credito": 1, "fecha_otorga_cred": datetime(2022, 6, 1)}
    requested_at = datetime(2024, 2, 1)
    tables = [
        (schemas.CODE_LISTS, [{"lista": "credito", "codigo": 1, "nombre": "Consumo"}]),
        (schemas.LOANS, [make_loan_keys(i) | loan_fields for i in range(ROWS)]),
        (schemas.INSTALMENTS, list(map(make_instalment, range(ROWS)))),
        (
            schemas.DEFERRAL_REQUESTS,
            [
                make_loan_keys(get_loan_id(i))
                | {"request_id": i, "cant_postergar": 2, "requested_at": requested_at}
                for i in range(ROWS)
            ],
        ),
    ]
    rows = {
        table.name: [tuple(map(row.get, table.columns)) for row in records]
        for table, records in tables
    }
    return write_extracts(tmp_path_factory.mktemp("short_loans"), rows, files=3)


@pytest.fixture
def plans(spark, sized, book):
    """Capture the query plans of a job's writes and result, asserting that its rows match the default session's."""

    def run_job(job_name, *columns, folder=book, **options):
        with patch.object(
            DataFrameWriter,
            "parquet",
            autospec=True,
            side_effect=DataFrameWriter.parquet,
        ) as parquet_spy:
            result_df = jobs()[job_name](sized, folder, **options)
        plan_text = "\n".join(
            map(
                plan_of,
                [*(call.args[0]._df for call in parquet_spy.call_args_list), result_df],
            )
        )
        assert (
            collect_sorted_rows(result_df, *columns)
            == collect_sorted_rows(jobs()[job_name](spark, folder, **options), *columns)
            != []
        )
        return plan_text

    return run_job


def partitions(plan, *keys):
    """Return the partition counts of shuffles that hash-partition on exactly these keys."""
    keys_pattern = "".join(rf"{key}#\d+L?, " for key in keys)
    return {
        int(count)
        for count in re.findall(rf"hashpartitioning\({keys_pattern}(\d+)\)", plan)
    }


def count_sorts_by_key(plan, key):
    """Count the Sort operators in the plan whose leading sort key is `key`."""
    return len(re.findall(rf"\) Sort\n.*\nArguments: \[{key}#", plan))


def test_postings_scale_merge_and_key_range_partitions(plans):
    plan = plans("open_instalment_postings")
    assert partitions(plan, LOAN_ID_COLUMN) == {EXPECTED_TASK_COUNT} and re.search(
        rf"hashpartitioning\(key_range#\d+L, \S+, {EXPECTED_TASK_COUNT}\)", plan
    )


@pytest.mark.parametrize("loan", ["id div 10", "if(id % 2 = 0, -1, id div 10)"])
def test_deduplication_task_count_scales_linearly_with_rows(sized, loan):
    for row_count in (ROWS, 4 * ROWS):
        deduplicated_df = deduplicate_instalments(
            sized.range(row_count).selectExpr(
                f"{loan} AS {LOAN_ID_COLUMN}", "id AS nro_cuota", "id AS value"
            )
        )
        rows_per_task = dict(
            deduplicated_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )
        assert (
            len(rows_per_task) == row_count // TASK_ROWS
            and max(rows_per_task.values()) < 2.5 * TASK_ROWS
        )


def test_history_change_detection_scales_partitions(sized, book, output):
    load_history = jobs()["load_instalment_history"]
    initial_rows = collect_sorted_rows(
        load_history(sized, book, output, as_of=date(2024, 1, 1))
    )
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as parquet_spy:
        assert collect_sorted_rows(load_history(sized, book, output)) == initial_rows
    assert partitions(
        plan_of(parquet_spy.call_args_list[0].args[0]._df), LOAN_ID_COLUMN, "nro_cuota"
    ) == {EXPECTED_TASK_COUNT}


def test_statements_scale_partitions_with_skewed_customer(plans):
    plan = plans("customer_statement")
    assert (
        partitions(plan, LOAN_ID_COLUMN)
        == partitions(plan, "nro_cliente")
        == partitions(plan, "_range")
        == {EXPECTED_TASK_COUNT}
    )


def test_care_episodes_scale_partitions(plans):
    assert EXPECTED_TASK_COUNT in partitions(plans("patient_care_episodes"), "pac_run")


def test_customer_positions_scale_partitions(plans):
    plan = plans("customer_position_at_request")
    assert (
        partitions(plan, LOAN_ID_COLUMN) == {EXPECTED_TASK_COUNT}
        and min(partitions(plan, "~nro_cliente")) >= EXPECTED_TASK_COUNT
    )


def test_instalment_waivers_scale_partitions(plans):
    assert partitions(
        plans("instalment_deferral", as_of=date(2023, 6, 15)),
        LOAN_ID_COLUMN,
        "nro_cuota",
    ) == {EXPECTED_TASK_COUNT}


def test_roll_rates_scale_partitions(plans):
    assert partitions(plans("arrears_roll_rates"), LOAN_ID_COLUMN) == {
        EXPECTED_TASK_COUNT
    }


def test_default_risk_scales_partitions(plans):
    assert partitions(
        plans("loan_default_risk", LOAN_ID_COLUMN, "defaulted"), LOAN_ID_COLUMN
    ) == {EXPECTED_TASK_COUNT}


def test_request_to_loan_join_scales_partitions_without_sorting(plans, short_loans):
    plan = plans("deferral_request_outcomes", folder=short_loans)
    assert count_sorts_by_key(
        plan, LOAN_ID_COLUMN
    ) == 0 and EXPECTED_TASK_COUNT in partitions(plan, LOAN_ID_COLUMN) & partitions(
        plan, "nro_cliente"
    )


def test_roll_rates_sort_once_and_scale_partitions_regardless_of_skew(
    plans, short_loans
):
    plan = plans("arrears_roll_rates", folder=short_loans)
    assert count_sorts_by_key(plan, LOAN_ID_COLUMN) == 1 and partitions(
        plan, LOAN_ID_COLUMN
    ) == {EXPECTED_TASK_COUNT}


def test_default_risk_avoids_sort_merge_joins(plans, short_loans):
    plan = plans("loan_default_risk", LOAN_ID_COLUMN, "defaulted", folder=short_loans)
    assert "SortMergeJoin" not in plan and partitions(plan, LOAN_ID_COLUMN) == {
        EXPECTED_TASK_COUNT
    }
    assert max(partitions(plan, "nro_cliente", "start")) > EXPECTED_TASK_COUNT
