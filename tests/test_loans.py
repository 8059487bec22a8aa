"""Test implied rates against a bisection solver, and loan archiving under interruptions and reruns."""

from random import Random

import numpy as np
import pytest

from duebook.plans.deferral.ledger import ARCHIVE, LIVE_INSTALMENTS
from duebook.plans.deferral.schedule import instalment_deferral
from duebook.plans.loans.archive import settled_loan_archive
from duebook.plans.loans.implied_rate import loan_implied_rate
from duebook.sources.warehouse import Warehouse
from tests.support import (
    Stopped,
    connect_duckdb,
    get_data_folder,
    collect_sorted_rows,
    stopping,
)

SCHEDULES_SQL = """
SELECT nro_solic_credito, monto_solicitado, list(nro_cuota), list(due)
FROM (SELECT nro_solic_credito, nro_cuota, max(valor_cuota) AS due FROM cuota_credito_cliente GROUP BY ALL)
JOIN credito_cliente USING (nro_solic_credito)
WHERE nro_cuota >= 1 AND due > 0 AND monto_solicitado > 0
GROUP BY ALL
ORDER BY 1
"""


def solve_rate_by_bisection(principal, periods, payments):
    if sum(payments) == principal:
        return 0.0
    low, high = -50.0, 50.0
    for _ in range(90):
        midpoint = (low + high) / 2
        log_present_value = np.logaddexp.reduce(
            np.log(payments) - np.array(periods) * midpoint
        )
        low, high = (
            (midpoint, high)
            if log_present_value > np.log(principal)
            else (low, midpoint)
        )
    return pytest.approx(np.expm1(low), rel=1e-9, abs=1e-13)


def assert_rates_match_reference(spark, folder, **options):
    expected = [
        (
            loan_id,
            len(payments),
            sum(payments),
            solve_rate_by_bisection(principal, periods, payments),
        )
        for loan_id, principal, periods, payments in connect_duckdb(folder)
        .sql(SCHEDULES_SQL)
        .fetchall()
    ]
    assert collect_sorted_rows(loan_implied_rate(spark, folder, **options)) == expected


def test_rates_match_reference_on_sample_and_empty_data(spark, empty):
    assert_rates_match_reference(spark, get_data_folder("sf0.01"))
    assert_rates_match_reference(spark, empty)


def test_edge_case_rates_match_reference_when_long_schedules_use_aggregation(
    large, awkward
):
    assert_rates_match_reference(large, awkward, longest_in_row=100)


def test_extreme_rates_converge_without_clamping(spark, extracts):
    schedules = [
        (1, {1: 10**15}),
        (10**15, {1: 1}),
        (10**15, dict.fromkeys(range(1, 241), 1)),
        (1, dict.fromkeys(range(200, 241), 10**12)),
        (240_000_000_001, dict.fromkeys(range(1, 241), 10**9)),
        (239_999_000, dict.fromkeys(range(1, 241), 10**6)),
        (300, {1: 100, 2: 100, 7: 100}),
        (1000, {1: 999, 1200: 10**15}),
        (10**9 + 5, {1: 10**9, 1200: 1}),
        (10**15, {1: 10**14, 1200: 1}),
    ]
    rng = Random(0)
    for _ in range(500):
        payments = {
            rng.randint(1, 1200): int(10 ** rng.uniform(0, 15))
            for _ in range(rng.randint(1, 6))
        }
        schedules.append((int(10 ** rng.uniform(0, 16)), payments))
    folder = extracts(
        credito_cliente=[
            (loan_id, 1, 1, None, principal)
            for loan_id, (principal, _) in enumerate(schedules)
        ],
        cuota_credito_cliente=[
            (loan_id, period, None, payment)
            for loan_id, (_, payments) in enumerate(schedules)
            for period, payment in payments.items()
        ],
    )
    assert_rates_match_reference(spark, folder)


def test_archiving_recovers_from_interruption_and_is_idempotent(
    spark, extracts, output
):
    settled_fields = (None, 5, "2022-12-31 23:59", 5, 0)
    outstanding_fields = (None, 5, "2022-01-01", 4, 1)
    rows = [
        (1, 1, *settled_fields),
        (1, 1, *settled_fields),
        (2, 1, *settled_fields),
        (2, 2, *outstanding_fields),
        (3, 1, *settled_fields),
        (3, 1),
    ]
    folder = extracts(
        cuota_credito_cliente=[*rows, (4, 1, None, 5, "2023-01-01", 5, 0)]
    )
    with pytest.raises(Stopped), stopping(output):
        settled_loan_archive(spark, folder, output)
    for _ in range(2):
        stored_rows = collect_sorted_rows(
            settled_loan_archive(spark, folder, output),
            "nro_solic_credito",
            "stored_in",
        )
        assert stored_rows == [(1, "archive")] * 2 + [
            (loan_id, "live") for loan_id in (2, 2, 3, 3, 4)
        ]
    assert Warehouse(spark, output).version == 1


@pytest.mark.parametrize("next_job", [settled_loan_archive, instalment_deferral])
def test_archived_loan_is_restored_when_later_extract_changes_it(
    spark, extracts, output, next_job
):
    settled_rows = [(loan_id, 1, None, 5, "2022-01-01", 5, 0) for loan_id in (1, 2, 3)]
    settled_loan_archive(spark, extracts(cuota_credito_cliente=settled_rows), output)
    next_job(
        spark,
        extracts(cuota_credito_cliente=[*settled_rows[:2], (1, 2, "2024-07-01", 9)]),
        output,
    )
    warehouse = Warehouse(spark, output)
    assert collect_sorted_rows(
        warehouse.read(LIVE_INSTALMENTS), *LIVE_INSTALMENTS.key
    ) == [(1, 1), (1, 2)]
    assert collect_sorted_rows(warehouse.read(ARCHIVE), *LIVE_INSTALMENTS.key) == [
        (2, 1),
        (3, 1),
    ]
