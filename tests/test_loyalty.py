"""Tests for the loyalty points jobs against hand-computed examples."""

from datetime import date

import pytest

from duebook.plans.customers.identity import customer_identity_groups
from duebook.plans.loyalty.points import (
    LOYALTY_REJECTS,
    loyalty_points,
    loyalty_points_backfill,
    loyalty_points_upsert,
)
from duebook.plans.loyalty.repairs import (
    loyalty_points_by_person,
    loyalty_request_repairs,
)
from duebook.plans.loyalty.reports import loyalty_rule_scenarios, loyalty_year_end_gap
from duebook.plans.loyalty.scoring import PointsRule
from duebook.sources.schemas import LOANS, LOYALTY_REQUESTS
from duebook.sources.warehouse import Warehouse
from tests.support import Stopped, append_extract_file, collect_sorted_rows, stopping
from tests.worked_examples import BANK_TABLES, with_extra_rows

POINTS_COLUMNS = ("nro_cliente", "monto_pesos_todosuma")


def test_points_at_tier_and_year_end_boundaries(spark, extracts):
    rows = loyalty_points(spark, extracts(**BANK_TABLES)).drop("tipo_cliente").collect()
    assert list(map(tuple, rows)) == [
        (1, "10000001-1", "Ana Luz Rojas Vera", 250_000, 2400),
        (2, "10000002-K", "Beto  Soto", 999_999, 11_700),
        (3, "10000003-3", "Eva Sol Torres Mora", 1_000_000, 15_000),
        (4, "10000004-4", "Luis Ivo Perez Mora", 3_000_000, 45_000),
        (5, "10000005-5", "Pablo Ivo Araya Vera", 3_000_001, 52_500),
        (6, "10000006-6", "Jo Luz Li Vera", 0, 0),
    ]


def test_rerun_overwrites_only_rescored_customers(spark, extracts, output):
    input_dir = extracts(**BANK_TABLES)
    initial_rows = collect_sorted_rows(
        loyalty_points(spark, input_dir, output), *POINTS_COLUMNS
    )
    assert (
        collect_sorted_rows(loyalty_points(spark, input_dir, output), *POINTS_COLUMNS)
        == initial_rows
    )

    last_customer_dir = extracts(
        **BANK_TABLES | {"cliente": BANK_TABLES["cliente"][5:]}
    )
    rule = PointsRule(
        lower_bound=100_000, upper_bound=400_000, base=10, extras=(1, 2, 3)
    )
    rescored_df = loyalty_points(
        spark, last_customer_dir, output, as_of=date(2023, 1, 1), rule=rule
    )
    assert collect_sorted_rows(rescored_df, *POINTS_COLUMNS) == [
        *initial_rows[:5],
        (6, 5 * 13),
    ]


def test_upsert_uses_latest_request_and_processes_new_requests(spark, extracts, output):
    input_dir = extracts(**BANK_TABLES)
    assert collect_sorted_rows(
        loyalty_points_upsert(spark, input_dir, output), *POINTS_COLUMNS
    ) == [(2, 11_700), (6, 6500)]
    append_extract_file(
        input_dir,
        LOYALTY_REQUESTS,
        [(5, "2024-04-01", "10000006-6"), (6, "2022-01-01", "10000002-K")],
    )
    assert collect_sorted_rows(
        loyalty_points_upsert(spark, input_dir, output), *POINTS_COLUMNS
    ) == [(2, 11_700), (6, 0)]
    assert collect_sorted_rows(
        Warehouse(spark, output).read(LOYALTY_REJECTS), "request_id", "reason"
    ) == [(4, "not_found")]


def test_restart_processes_requests_added_after_interruption(spark, extracts, output):
    input_dir = extracts(
        **BANK_TABLES | {"loyalty_requests": BANK_TABLES["loyalty_requests"][:1]}
    )
    with pytest.raises(Stopped), stopping(output, published=True):
        loyalty_points_upsert(spark, input_dir, output)
    append_extract_file(input_dir, LOYALTY_REQUESTS, [(5, "2024-04-01", "10000001-1")])
    assert collect_sorted_rows(
        loyalty_points_upsert(spark, input_dir, output), *POINTS_COLUMNS
    ) == [(1, 2400), (2, 11_700)]


def test_backfill_updates_later_totals_and_preserves_earlier_years(
    spark, extracts, output
):
    input_dir = extracts(**BANK_TABLES)
    columns = ("loan_year", "points", "points_to_date")
    loyalty_points_backfill(spark, input_dir, output)
    append_extract_file(input_dir, LOANS, [(14, 1, 1, "2022-06-01", 600_000)])
    backfilled_df = loyalty_points_backfill(spark, input_dir, output, years=[2022])
    assert collect_sorted_rows(backfilled_df.filter("nro_cliente = 1"), *columns) == [
        (2022, 7200, 7200),
        (2023, 2400, 9600),
    ]
    backfilled_df = loyalty_points_backfill(
        spark, input_dir, output, years=[2023], rule=PointsRule(base=0)
    )
    assert collect_sorted_rows(
        backfilled_df.filter("nro_cliente = 1"), "loan_year", "points"
    ) == [(2022, 7200), (2023, 0)]


def test_rule_scenarios_are_configurable(spark, extracts):
    scenarios = {"flat": PointsRule(base=1500, extras=(0, 0, 0))}
    assert collect_sorted_rows(
        loyalty_rule_scenarios(spark, extracts(**BANK_TABLES), scenarios=scenarios)
    ) == [
        ("flat", 0, 1, 3000, 1, 0),
        ("flat", 1, 2, 13_500, 1, 0),
        ("flat", 2, 2, 60_000, 0, 0),
        ("flat", 3, 1, 45_000, 0, 1),
    ]
    assert (
        collect_sorted_rows(
            loyalty_rule_scenarios(spark, extracts(**BANK_TABLES), scenarios={})
        )
        == []
    )


def test_loan_during_last_day_of_year_earns_no_points(spark, extracts):
    assert collect_sorted_rows(
        loyalty_year_end_gap(spark, extracts(**BANK_TABLES))
    ) == [(1, 1, 900_000, 2400, 13_200, False)]


def test_points_rule_rejects_inverted_bounds():
    with pytest.raises(ValueError, match="ascending"):
        PointsRule(lower_bound=5, upper_bound=4)


def test_repairs_normalize_format_but_reject_invalid_check_digit(spark, extracts):
    customers = [(1, 12345678, "5"), (2, 11111111, "1"), (3, 11111111, None)]
    raw_ids = [
        "12345678-5",
        "12.345.678-5",
        "12345679-5",
        "111111111",
        "22222222-2",
        "see attachment",
    ]
    input_dir = extracts(
        catalogo=BANK_TABLES["catalogo"],
        cliente=[(*customer, None, None, None, None, 1) for customer in customers],
        loyalty_requests=[
            (key, "2024-01-01", raw_id) for key, raw_id in enumerate(raw_ids)
        ],
    )
    assert collect_sorted_rows(loyalty_request_repairs(spark, input_dir)) == [
        (1, "repairable", 1, "12345678-5"),
        (2, "wrong_dv", None, None),
        (3, "ambiguous", None, None),
        (4, "not_found", None, None),
        (5, "unreadable", None, None),
    ]


def test_identity_groups_include_transitive_matches(spark, extracts):
    customers = [
        (1, 1000, None, "José", None, "Peña"),
        (2, 1090, None, " JOSE", "", "pena"),
        (3, 1090, None, "Otra", None, "Persona"),
        (4, 2090, None, "otra", None, "persona"),
        (5, 1011, None, "José", None, "Peña"),
        (6, 10000, None, "José", None, "Peña"),
        (7, None, None, "José", None, "Peña"),
        (8, None, None, "José", None, "Peña"),
        (9, 7000, None, "Sola"),
        (10, 7001, None, "Sola"),
    ]
    expected = [(key, 1, 4) for key in range(1, 5)] + [
        (key, key, 1) for key in range(5, 11)
    ]
    assert (
        collect_sorted_rows(
            customer_identity_groups(spark, extracts(cliente=customers))
        )
        == expected
    )


def test_merged_customer_records_can_reach_higher_tier(spark, extracts):
    tables_with_duplicate = with_extra_rows(
        BANK_TABLES,
        cliente=[(7, *BANK_TABLES["cliente"][1][1:])],
        credito_cliente=[(71, 7, 1, "2023-06-01", 1)],
    )
    assert collect_sorted_rows(
        loyalty_points_by_person(spark, extracts(**tables_with_duplicate))
    ) == [(2, 2, 1_000_000, 11_700, 15_000)]
