"""Test instalment deferrals against hand-calculated examples."""

from datetime import date
from decimal import Decimal
from itertools import accumulate

import pytest

from duebook.plans.deferral.assessment import ProductRate, deferral_request_outcomes
from duebook.plans.deferral.ledger import LIVE_INSTALMENTS
from duebook.plans.deferral.offers import deferral_offers
from duebook.plans.deferral.replay import REPLAY_OUT_OF_RANGE, deferral_replay
from duebook.plans.deferral.reports import deferred_schedule_listing
from duebook.plans.deferral.schedule import (
    DEFERRAL_REJECTS,
    OUT_OF_RANGE_DEFERRALS,
    instalment_deferral,
)
from duebook.plans.loans.archive import settled_loan_archive
from duebook.sources.schemas import DEFERRAL_REQUESTS
from duebook.sources.warehouse import Warehouse
from tests.support import (
    at,
    append_extract_file,
    read_exported_rows,
    collect_sorted_rows,
)
from tests.worked_examples import BANK_TABLES, with_extra_rows

UNPAID_FIELDS = (None, None, None, None)


def test_deferral_applies_rates_month_ends_rounding_and_waivers(
    spark, extracts, output
):
    assert collect_sorted_rows(
        instalment_deferral(spark, extracts(**BANK_TABLES), output)
    ) == [
        (11, 1, at("2024-01-31"), 100, *UNPAID_FIELDS),
        (11, 2, at("2024-02-29"), 100, at("2024-02-29"), 100, 0, None),
        (11, 3, at("2024-03-31"), 101, *UNPAID_FIELDS),
        (11, 4, at("2024-04-30"), 101, *UNPAID_FIELDS),
        (12, 1, at("2024-03-10"), 5000, at("2024-03-10"), 5000, 0, 7),
        (21, 1, at("2024-01-30"), 1000, *UNPAID_FIELDS),
        (21, 2, at("2024-02-29"), 1000, *UNPAID_FIELDS),
        (31, 1, at("2024-01-30"), 1025, *UNPAID_FIELDS),
        (31, 2, at("2024-02-29"), 1046, *UNPAID_FIELDS),
        (31, 3, at("2024-03-30"), 1046, *UNPAID_FIELDS),
        (41, 1, at("2024-04-30"), 700, *UNPAID_FIELDS),
        (41, 2, at("2024-05-31"), 700, *UNPAID_FIELDS),
        (51, 1, at("2024-05-15"), 1050, *UNPAID_FIELDS),
        (51, 2, at("2024-06-15"), 1061, *UNPAID_FIELDS),
    ]
    rejects_df = Warehouse(spark, output).read(DEFERRAL_REJECTS)
    assert collect_sorted_rows(rejects_df, "request_id", "reason") == [
        (7, "no_instalments"),
        (8, "not_found"),
    ]


def test_request_gets_first_matching_rejection_reason(spark, extracts):
    request_fields = [
        (1, 11, None),
        (2, 21, None),
        (3, 31, 1),
        (9, 31, 1),
        (None, None, 1),
        (4, 41, -2),
    ]
    requests = [
        (request_id, "2024-06-01", *fields)
        for request_id, fields in enumerate(request_fields)
    ] * 2
    tables = with_extra_rows(
        BANK_TABLES, cuota_credito_cliente=BANK_TABLES["cuota_credito_cliente"][1:2]
    ) | {"deferral_requests": requests}
    outcomes = [
        row[1]
        for row in collect_sorted_rows(
            deferral_request_outcomes(spark, extracts(**tables)),
            "request_id",
            "outcome",
        )
    ]
    assert outcomes == [
        "ambiguous",
        "null_count",
        "duplicate_request",
        "not_found",
        "not_found",
        "accepted",
    ]


def test_as_of_date_and_rates_are_configurable(spark, extracts):
    rates = [ProductRate("emergencia", Decimal("0.1"))]
    outcomes_df = deferral_request_outcomes(
        spark, extracts(**BANK_TABLES), as_of=date(2025, 1, 1), rates=rates
    )
    assert collect_sorted_rows(
        outcomes_df.filter("rate > 0 OR waived"), "nro_solic_credito", "rate"
    ) == [(41, Decimal("0.1"))]


@pytest.mark.parametrize("rate", [0.01, Decimal("-0.01"), Decimal("0.0000001")])
def test_rejects_float_negative_or_overly_precise_rate(rate):
    with pytest.raises(ValueError, match="Decimal"):
        ProductRate("Consumo", rate)


def test_rerun_applies_only_new_requests_to_published_table(either, extracts, output):
    spark, folder = either, extracts(**BANK_TABLES)
    first_run_rows = collect_sorted_rows(instalment_deferral(spark, folder, output))
    assert (
        collect_sorted_rows(instalment_deferral(spark, folder, output))
        == first_run_rows
    )
    assert Warehouse(spark, output).version == 1

    append_extract_file(
        folder,
        DEFERRAL_REQUESTS,
        [BANK_TABLES["deferral_requests"][0], (9, "2024-06-14", 1, 11, 2)],
    )
    assert collect_sorted_rows(instalment_deferral(spark, folder, output)) == [
        *first_run_rows[:3],
        (11, 4, at("2024-04-30"), 101, at("2024-04-30"), 101, 0, None),
        (11, 5, at("2024-05-31"), 102, *UNPAID_FIELDS),
        (11, 6, at("2024-06-30"), 102, *UNPAID_FIELDS),
        *first_run_rows[4:],
    ]
    assert Warehouse(spark, output).read(DEFERRAL_REJECTS).count() == 2


def test_replay_compounds_interest_and_preserves_month_end(spark, extracts):
    requests = [
        (3, "2024-01-01", 3, 31, 1),
        (1, "2024-02-01", 3, 31, 2),
        (2, "2024-02-01", 3, 31, 1),
        (4, "2024-01-01", 1, 11, 2),
        (5, "2024-03-01", 1, 11, 0),
    ]
    assert collect_sorted_rows(
        deferral_replay(
            spark, extracts(**BANK_TABLES | {"deferral_requests": requests})
        )
    ) == [
        (11, 3, at("2024-03-31"), 101, 4, False),
        (11, 4, at("2024-04-30"), 101, 4, True),
        (31, 2, at("2024-02-29"), 1046, 3, False),
        (31, 3, at("2024-03-31"), 1067, 1, False),
        (31, 4, at("2024-04-30"), 1067, 1, False),
        (31, 5, at("2024-05-31"), 1088, 2, False),
    ]


def test_replay_is_exact_until_overflow_and_other_loans_are_unaffected(
    either, extracts, output, caplog
):
    requests = [(request_id, "2024-01-01", 3, 31, 1) for request_id in range(120)] + [
        (999, "2024-01-01", 4, 41, 1)
    ]
    folder = extracts(**BANK_TABLES | {"deferral_requests": requests})
    rates = [ProductRate("Automo", Decimal("0.5"))]
    amounts = list(
        accumulate(range(120), lambda amount, _: (3 * amount + 1) // 2, initial=1025)
    )[1:]
    replayed_rows = collect_sorted_rows(
        deferral_replay(either, folder, output, rates=rates)
    )
    assert [row[3] for row in replayed_rows] == [
        amount if amount < 2**63 else None for amount in amounts
    ] + [700]

    warehouse = Warehouse(either, output)
    overflow_ids = [
        request_id for request_id, amount in enumerate(amounts) if amount >= 2**63
    ]
    reported_rows = collect_sorted_rows(
        warehouse.read(REPLAY_OUT_OF_RANGE), "request_id", "reason"
    )
    assert overflow_ids and reported_rows == [
        (request_id, "out_of_range") for request_id in overflow_ids
    ]
    assert warehouse.journal["replay/2024-06-15"] == {"out_of_range": len(overflow_ids)}
    assert f"out of range: {len(overflow_ids)}" in caplog.text


def test_large_deferral_generates_all_instalments_and_reports_overflow(
    spark, extracts, output
):
    requests = [
        (1, "2024-06-01", 4, 41, 3_600_000),
        (2, "2024-06-01", 6, 61, 1),
        (3, "2024-06-01", 5, 51, 1),
    ]
    tables = with_extra_rows(
        BANK_TABLES, cuota_credito_cliente=[(61, 1, None, 2**63 - 1)]
    ) | {"deferral_requests": requests}
    instalments_df = instalment_deferral(spark, extracts(**tables), output)
    # The maximum representable timestamp falls on 10 January 294247.
    summary_df = instalments_df.filter("nro_solic_credito = 41").selectExpr(
        "count(*)", "count(fecha_venc_cuota)", "max(nro_cuota)"
    )
    assert collect_sorted_rows(summary_df) == [
        (3_600_001, (294_246 - 2024) * 12 + 9, 3_600_001)
    ]
    assert collect_sorted_rows(
        Warehouse(spark, output).read(OUT_OF_RANGE_DEFERRALS), "request_id"
    ) == [(1,), (2,)]


def test_later_extract_merges_new_loans_payments_and_requests(either, extracts, output):
    first_run_rows = instalment_deferral(
        either, extracts(**BANK_TABLES), output
    ).collect()
    paid_row = (31, 1, at("2024-01-30"), 1025, at("2024-06-20"), 1025, 0, 1)
    instalments = [
        paid_row if row[0] == 31 else row
        for row in BANK_TABLES["cuota_credito_cliente"]
    ]
    updated_tables = with_extra_rows(
        BANK_TABLES | {"cuota_credito_cliente": instalments},
        credito_cliente=[(71, 6, 4, "2024-06-16", 900)],
        cuota_credito_cliente=[(71, 1, "2024-07-16", 900), (61, 1, "2024-07-01", 100)],
        deferral_requests=[(9, "2024-06-20", 6, 71, 1)],
    )
    second_run_rows = collect_sorted_rows(
        instalment_deferral(
            either, extracts(**updated_tables), output, as_of=date(2024, 7, 1)
        )
    )
    assert len(second_run_rows) == len(first_run_rows) + 4
    assert set(second_run_rows[:-4]) == {
        paid_row if row[:2] == (31, 1) else tuple(row) for row in first_run_rows
    }
    warehouse = Warehouse(either, output)
    added_df = warehouse.read(LIVE_INSTALMENTS).filter("added_in = 2")
    assert collect_sorted_rows(added_df, "nro_solic_credito", "valor_cuota") == [
        (61, 101),
        (71, 900),
    ]
    assert collect_sorted_rows(
        warehouse.read(DEFERRAL_REJECTS), "run_no", "request_id"
    ) == [(1, 7), (1, 8), (2, 8)]


def test_archived_loan_is_excluded_from_live_table(spark, extracts, output):
    folder = extracts(
        **with_extra_rows(
            BANK_TABLES,
            cuota_credito_cliente=[(61, 1, "2022-12-31", 5, "2022-12-31", 5, 0)],
        )
    )
    settled_loan_archive(spark, folder, output)
    assert (
        instalment_deferral(spark, folder, output)
        .filter("nro_solic_credito = 61")
        .isEmpty()
    )


def test_exported_schedules_are_sorted(either, awkward, output):
    deferred_schedule_listing(either, awkward, output)
    line_keys = [
        (row["nro_solic_credito"], row["line_no"])
        for row in read_exported_rows(output, "deferred_schedule_listing")
    ]
    assert line_keys and line_keys == sorted(set(line_keys))


def test_offers_target_recently_overdue_loans_without_requests(spark, extracts):
    folder = extracts(
        **BANK_TABLES | {"deferral_requests": [(1, "2024-06-01", 4, 41, 1)]}
    )
    assert collect_sorted_rows(deferral_offers(spark, folder)) == [
        (51, 5, 31, 1, Decimal("0.01"), 1061, at("2024-06-15"), 0)
    ]
