"""Tests for loan history lookups and point-in-time customer positions. All customers are fictitious."""

from datetime import timedelta
from random import Random

import pytest

from duebook.errors import Refusal
from duebook.plans.customers import position
from duebook.plans.customers.lookup import customer_loan_lookup
from duebook.plans.customers.position import CustomerPositionQuery
from duebook.sources.tables import Sources, create_literal_df
from duebook.sources.warehouse import Snapshot
from tests.support import (
    Stopped,
    assert_scalable_plan,
    at,
    get_data_folder,
    sort_nulls_last,
    collect_sorted_rows,
    collect_scan_metrics,
    stopping,
)

HISTORY = {
    "catalogo": [(1, "tipo_cliente", "Any")],
    "cliente": [
        (customer_id, national_id, "K", *[None] * 4, customer_type)
        for customer_id, national_id, customer_type in [
            (1, 11, 1),
            (2, 22, 1),
            (3, 22, 1),
            (4, 44, 1),
            (5, 55, 9),
            (6, None, 1),
        ]
    ],
    "credito_cliente": [(10, 1), (11, 1), (12, 1), (20, 2), (30, None)],
    "cuota_credito_cliente": [
        (10, 1, None, 5),
        (10, 17, None, 7),
        (11, 2, None, 5),
        (11, 2, None, 5),
        (99, 1),
    ],
}
RESULT_COLUMNS = (
    "outcome",
    "nro_cliente",
    "nro_solic_credito",
    "nro_cuota",
    "valor_cuota",
)


def test_lookup_distinguishes_missing_unique_and_ambiguous_matches_using_only_stored_history(
    spark, extracts, output, tmp_path
):
    customer_loan_lookup(spark, extracts(**HISTORY), output)
    with pytest.raises(Stopped), stopping(output):
        customer_loan_lookup(spark, extracts(), output, rebuild=True)
    new_session = spark.newSession()
    empty_source = str(tmp_path)
    national_ids = ["11-K", "11-k", "22-K", "44-K", "55-K", "-K", ""]
    result_df = customer_loan_lookup(
        new_session, empty_source, output, national_ids=national_ids
    )
    assert collect_sorted_rows(result_df, "run_cliente", *RESULT_COLUMNS) == [
        ("-K", "no_loans", 6, None, None, None),
        ("11-K", "ambiguous_instalment", 1, 11, 2, None),
        ("11-K", "found", 1, 10, 17, 7),
        ("11-K", "no_instalments", 1, 12, None, None),
        ("11-k", "not_found", None, None, None, None),
        ("22-K", "ambiguous", None, None, None, None),
        ("44-K", "no_loans", 4, None, None, None),
        ("55-K", "not_found", None, None, None, None),
    ]
    assert collect_sorted_rows(
        customer_loan_lookup(new_session, empty_source, output, loans=[10, 10, 30, 99]),
        *RESULT_COLUMNS,
    ) == [
        ("found", 1, 10, 17, 7),
        ("no_instalments", None, 30, None, None),
        ("not_found", None, 99, None, None),
    ]
    with pytest.raises(Refusal, match="not for both"):
        customer_loan_lookup(
            new_session, empty_source, output, national_ids=[], loans=[]
        )


def test_lookup_of_ten_loans_scans_under_ten_percent_of_history(
    metered, output, monkeypatch
):
    sources = Sources.of(metered, get_data_folder("sf0.1"))
    scan_row_counts = []
    original_seek = Snapshot.seek

    def seek_with_metrics(*args):
        df = original_seek(*args)
        scan_row_counts.extend(collect_scan_metrics(df, "numOutputRows"))
        return df

    monkeypatch.setattr(Snapshot, "seek", seek_with_metrics)
    loan_ids = Random(0).sample(
        [
            loan_id
            for (loan_id,) in collect_sorted_rows(sources.loans, "nro_solic_credito")
        ],
        10,
    )
    assert customer_loan_lookup(metered, sources, output, loans=loan_ids).count() == 10
    assert (
        len(scan_row_counts) == 2
        and 0 < sum(scan_row_counts) < sources.instalments.count() / 10
    )


def reference_customer_position(loans, instalments, customer_id, as_of, look_back_days):
    if customer_id is None or as_of is None:
        return 0, 0, None, 0, 0
    customer_loans = {
        loan_id: (granted_at, amount)
        for loan_id, borrower_id, _, granted_at, amount in loans
        if borrower_id == customer_id and granted_at
    }
    customer_loans = {
        loan_id: terms for loan_id, terms in customer_loans.items() if terms[0] < as_of
    }
    recent_amounts = [
        amount
        for granted_at, amount in customer_loans.values()
        if look_back_days is not None
        and as_of - granted_at <= timedelta(look_back_days)
    ]
    overdue_amounts = [
        amount or 0
        for loan_id, _, due_at, amount, paid_at in instalments
        if loan_id in customer_loans
        and due_at
        and due_at < as_of
        and (paid_at is None or paid_at >= as_of)
    ]
    latest_loan_id = max(
        customer_loans,
        key=lambda loan_id: (customer_loans[loan_id][0], loan_id),
        default=None,
    )
    return (
        len(customer_loans),
        sum(filter(None, recent_amounts)),
        latest_loan_id,
        len(overdue_amounts),
        sum(overdue_amounts),
    )


@pytest.mark.parametrize(
    "few_questions", [0, 1000], ids=["running totals", "lateral join"]
)
def test_batch_and_single_position_queries_match_reference(
    large, extracts, monkeypatch, few_questions
):
    monkeypatch.setattr(position, "FEW_QUESTIONS", few_questions)
    # Use few distinct timestamps to force ties. One of these midnights starts a DST gap in the session time zone.
    choice = Random(0).choice
    timestamps = [None, *(at("2023-09-01") + timedelta(day) for day in range(6))]
    loans = [
        (
            loan_id,
            choice([1, 1, 2, None]),
            1,
            choice(timestamps),
            choice([None, -3, 10, 200]),
        )
        for loan_id in range(30)
    ]
    instalments = [
        (n % 32, n, choice(timestamps), choice([None, 1, 20]), choice(timestamps))
        for n in range(150)
    ]
    requests = [
        (
            choice([1, 1, 2, 3, None]),
            choice(timestamps),
            choice([None, -1, 0, 1, 2, 365]),
        )
        for _ in range(150)
    ]

    folder = extracts(credito_cliente=loans, cuota_credito_cliente=instalments)
    position_query = CustomerPositionQuery(Sources.of(large, folder), "asked")
    positions_df = position_query.answer(
        create_literal_df(
            large, requests, "customer long, instant timestamp_ntz, look_back_days int"
        )
    )
    assert_scalable_plan(positions_df)
    assert collect_sorted_rows(positions_df) == sort_nulls_last(
        (*request, *reference_customer_position(loans, instalments, *request))
        for request in requests
    )
    for extra_args, look_back_days in (("", 365), (", look_back_days => 2", 2)):
        single_position_df = large.sql(
            f"SELECT * FROM asked(1, TIMESTAMP_NTZ '2023-09-05'{extra_args})"
        )
        assert collect_sorted_rows(single_position_df) == [
            reference_customer_position(
                loans, instalments, 1, at("2023-09-05"), look_back_days
            )
        ]
