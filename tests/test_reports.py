"""Tests for reports and data quality checks against hand-calculated results."""

from datetime import date

import pytest

from duebook.catalog import jobs
from tests.support import at, collect_sorted_rows
from tests.worked_examples import (
    BANK_TABLES,
    CLINIC_TABLES,
    STAFF_TABLES,
    with_extra_rows,
)


@pytest.fixture
def run(spark, extracts):
    return lambda job_name, tables: jobs()[job_name](spark, extracts(**tables))


def test_loan_arrears_aging_buckets(run):
    assert collect_sorted_rows(
        run("loan_arrears_aging", BANK_TABLES).filter("nro_cliente IN (1, 5)")
    ) == [
        (11, 1, 200, 2, 200, 136, "over_90"),
        (12, 1, 3000, 1, 3000, 97, "over_90"),
        (13, 1, 0, 0, 0, None, "current"),
        (51, 5, 1050, 1, 1050, 31, "31-60"),
    ]


def test_roll_rates(run):
    assert collect_sorted_rows(
        run("arrears_roll_rates", BANK_TABLES)
        .filter("month_start = '2024-04-01'")
        .drop("month_start")
    ) == [
        ("61-90", "over_90", 3, 1.0),
        ("current", "0-30", 1, 0.5),
        ("current", "current", 1, 0.5),
    ]


def test_customer_statement_with_early_payment(run):
    assert collect_sorted_rows(
        run("customer_statement", BANK_TABLES).filter("nro_cliente = 1")
    ) == [
        (1, 1, at("2024-01-31"), "charge", 11, 1, 100, 100),
        (1, 2, at("2024-02-29"), "charge", 11, 2, 100, 200),
        (1, 3, at("2024-03-01"), "payment", 12, 1, -2000, -1800),
        (1, 4, at("2024-03-10"), "charge", 12, 1, 5000, 3200),
    ]


def test_loan_vintage_default_rates(run):
    vintage_df = run("loan_vintage_defaults", BANK_TABLES).filter(
        "vintage = '2023-05-01' AND months_on_book >= 8"
    )
    assert collect_sorted_rows(vintage_df, "months_on_book", "share") == [
        (8, 0.0),
        (9, 0.5),
        (10, 0.5),
        (11, 0.5),
        (12, 0.75),
    ]


def test_deferral_cashflow_by_month(run):
    assert collect_sorted_rows(run("deferral_cashflow_by_month", BANK_TABLES)) == [
        (date(2024, 1, 1), 3, 3, 2125, 2125, 0),
        (date(2024, 2, 1), 1, 3, 100, 2046, 1946),
        (date(2024, 3, 1), 1, 3, 3000, 1147, -1853),
        (date(2024, 4, 1), 1, 2, 700, 801, 101),
        (date(2024, 5, 1), 1, 2, 1050, 1750, 700),
        (date(2024, 6, 1), 0, 1, 0, 1061, 1061),
    ]


def test_deferral_cost_by_product(run):
    assert collect_sorted_rows(run("deferral_cost_by_product", BANK_TABLES)) == [
        (1, 2, 3, 1202, 2, 1, 100),
        (2, 2, 1, 1061, 11, 1, 3000),
        (3, 1, 2, 2092, 42, 0, 0),
        (4, 1, 1, 700, 0, 0, 0),
    ]


def test_waiver_audit_flags_overwritten_payment(run):
    assert collect_sorted_rows(run("instalment_waiver_audit", BANK_TABLES)) == [
        (11, 1, 2, None, None, None, at("2024-02-29"), 100, 100, False),
        (12, 1, 1, at("2024-03-01"), 2000, 3000, at("2024-03-10"), 5000, 3000, True),
    ]


def test_loyalty_tier_migration(run):
    assert collect_sorted_rows(run("loyalty_tier_migration", BANK_TABLES)) == [
        (1, 0, 1, 1, 0, 2400),
        (2, 0, 1, 1, 0, 11_700),
        (2, 0, 2, 2, 0, 60_000),
        (2, 0, 3, 1, 0, 52_500),
        (2, 1, 0, 1, 6500, 0),
    ]


def test_overdue_bill_counts_change_on_expected_dates(run):
    daily_rows = collect_sorted_rows(
        run("overdue_bills_daily", CLINIC_TABLES).filter("esp_id = 2").drop("esp_id")
    )
    assert [
        (str(row[0]), *row[1:])
        for prev_row, row in zip(daily_rows, daily_rows[1:])
        if row[1:] != prev_row[1:]
    ] == [
        ("2022-12-31", 1, 0),
        ("2023-01-02", 0, 0),
        ("2023-03-02", 2, 0),
        ("2023-03-03", 1, 0),
        ("2023-05-30", 1, 1),
        ("2023-12-21", 2, 1),
        ("2024-01-05", 1, 1),
    ]


def test_workload_ranks_peaks_and_changed_assignments(run):
    assert collect_sorted_rows(run("doctor_workload_rank", CLINIC_TABLES)) == [
        (10, 1, 5, 2, 1, 5 / 12, 4.0),
        (20, 1, 4, 1, 2, 4 / 12, 4.0),
        (30, 2, 0, 0, 1, None, 0.0),
        (40, 1, 3, 1, 3, 3 / 12, 4.0),
        (50, 3, 0, 0, 1, None, 0.0),
    ]
    assert collect_sorted_rows(run("doctor_workload_peaks", CLINIC_TABLES)) == [
        (2022, 1, 1, 1, 1, 4, 4),
        (2023, 12, 5, 1, 5, 4, 2),
    ]
    changes = [
        row[:4]
        for row in collect_sorted_rows(run("community_service_changes", CLINIC_TABLES))
    ]
    assert changes == [(10, "removed", 0, 5), (20, "moved", 0, 4), (30, "added", 1, 0)]


def test_fine_subtotals_by_specialty_and_month(run):
    assert collect_sorted_rows(
        run("fines_by_specialty_month", CLINIC_TABLES).filter("coalesce(esp_id, 2) = 2")
    ) == [
        ("detail", 2, 1, 1, 1, 3, 3300, 0),
        ("detail", 2, 3, 1, 1, 0, 0, 0),
        ("month", None, 1, 1, 1, 3, 3300, 0),
        ("month", None, 3, 4, 2, 24, 22_560, 240),
        ("specialty", 2, None, 2, 1, 3, 3300, 0),
        ("total", None, None, 5, 2, 27, 25_860, 240),
    ]


def test_reconciliation_accounts_for_every_payment_row(run):
    late_payments = [
        (visit_id, "2023-03-01", "2023-03-02") for visit_id in (14, 15, 15, 99)
    ]
    clinic_tables = with_extra_rows(
        CLINIC_TABLES,
        atencion=[(14, 9, 9), (15, 1, 9)],
        pago_atencion=[*late_payments, (8, None, "2023-03-02")],
    )
    assert collect_sorted_rows(run("fines_row_reconciliation", clinic_tables)) == [
        ("fined", 5, 5),
        ("no_due_date", 1, 1),
        ("no_patient", 1, 1),
        ("no_specialty", 2, 1),
        *(
            (outcome, 1, 1)
            for outcome in ("no_visit", "on_time", "other_year", "unpaid")
        ),
    ]


def test_detects_duplicate_keys_and_invalid_schedules(run):
    invalid_rows = [
        (11, 1, "2024-01-31", 100),
        (11, 1, "2024-01-31", 90),
        (21, 3, "2024-01-01", 10, "2024-01-01", 4, 5),
    ]
    bank_tables = with_extra_rows(BANK_TABLES, cuota_credito_cliente=invalid_rows)
    expected_duplicates = [
        ("cuota_credito_cliente", "11/1", 3, 2),
        ("loyalty_requests", "1", 2, 1),
    ]
    assert (
        collect_sorted_rows(run("check_primary_key", bank_tables))
        == expected_duplicates
    )
    assert collect_sorted_rows(run("check_schedule_integrity", bank_tables)) == [
        (11, 4, 0, 1, 0, 0),
        (13, 0, 0, 0, 0, 0),
        (21, 2, 1, 0, 1, 1),
        (61, 0, 0, 0, 0, 0),
    ]


def test_detects_duplicate_visits_orphaned_foreign_keys_and_nulls(run):
    clinic_tables = with_extra_rows(
        CLINIC_TABLES,
        atencion=[(14, 1, 1, 10, "2023-02-01"), (15, 9), (16, 9), (17,)],
        pago_atencion=[(14,)],
    )
    assert collect_sorted_rows(run("check_repeated_visits", clinic_tables)) == [
        (14, 1, 1, at("2023-02-01"), 2, True)
    ]
    assert ("atencion.pac_run", 17, 1, 2, 1) in collect_sorted_rows(
        run("check_references", clinic_tables)
    )
    assert ("atencion", "med_run", 17, 3, 0, 3, False) in collect_sorted_rows(
        run("check_not_null", clinic_tables)
    )


def test_detects_invalid_national_ids(run):
    patients = [(12345678, "5"), (0, "0"), (2, "K"), (3, ""), (6, " k")]
    assert collect_sorted_rows(
        run("check_national_ids", {"paciente": patients}).drop("table_name")
    ) == [
        (0, None, "no_number"),
        (2, "7", "wrong_dv"),
        (3, "5", "no_dv"),
        (6, "K", "format"),
    ]


def test_sort_jobs_return_rows_in_order(either, extracts):
    loans = [
        (1, 1, 1, None),
        (2, 1, 1, "2023-05-01"),
        (3, 1, 1, "2021-01-01"),
        (4, 1, 1, "2022-01-01"),
    ]
    payments = [
        (1, "2023-02-01", "2023-02-02"),
        (2, "2023-01-01", "2023-03-09"),
        (3, "2023-01-01", "2023-03-05"),
    ]
    extract_dir = extracts(credito_cliente=loans, pago_atencion=payments)
    assert [
        row[0] for row in jobs()["sort_single_key"](either, extract_dir).collect()
    ] == [3, 4, 2, 1]
    assert [
        row[0] for row in jobs()["sort_multi_key"](either, extract_dir).collect()
    ] == [3, 2, 1]


def test_detects_oversized_names_login_collisions_and_rule_near_misses(run):
    long_name_tables = BANK_TABLES | {
        "cliente": [(1, 1, "9", "ñ" * 60, None, None, None, 1)]
    }
    assert collect_sorted_rows(run("check_width", long_name_tables)) == [
        ("loyalty_points", 1, "nombre_cliente", 100, 60, 120, True)
    ]
    duplicate_employee_tables = with_extra_rows(
        STAFF_TABLES, empleado=[(140, *STAFF_TABLES["empleado"][0][1:])]
    )
    expected_collisions = [
        ("login", 100, "cmar7*0510", 2, 1),
        ("login", 140, "cmar7*0510", 2, 2),
    ]
    assert (
        collect_sorted_rows(
            run("check_identifier_collisions", duplicate_employee_tables)
        )
        == expected_collisions
    )
    coverage_df = (
        run("check_rule_coverage", CLINIC_TABLES)
        .filter("lista = 'especialidad'")
        .drop("lista")
    )
    assert collect_sorted_rows(coverage_df) == [
        (1, True, False, 2),
        (2, True, False, 10),
        (3, False, True, 1),
    ]
