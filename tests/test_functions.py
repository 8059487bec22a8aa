"""Test column functions against Python reference implementations and hand-calculated examples."""

from calendar import monthrange
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import cycle

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct

from duebook.functions import dates, money, text
from duebook.functions.national_id import (
    compute_check_character,
    format_national_id,
    parse_national_id,
)
from duebook.functions.rules import (
    DecisionRule,
    lookup_by_category,
    decide,
    first_match,
    lookup_by_position,
)
from duebook.sources.tables import create_literal_df
from tests.support import at

DATETIME_STRATEGY = st.datetimes(datetime(1900, 1, 1), datetime(2100, 1, 1))


@pytest.fixture(scope="module")
def evaluate(large):
    def evaluate_expression(expression, schema, rows):
        return [
            row[0]
            for row in create_literal_df(large, rows, schema)
            .select(expression)
            .collect()
        ]

    return evaluate_expression


@pytest.fixture(scope="module")
def check(evaluate):
    """Return a helper that checks an expression against cases of the form ``(*inputs, expected)``."""

    def assert_cases(expression, schema, *cases):
        assert evaluate(expression, schema, [case[:-1] for case in cases]) == [
            case[-1] for case in cases
        ]

    return assert_cases


def test_concatenation_treats_null_as_empty_string(check):
    check(
        text.concat_text("a", "b"),
        "a string, b long",
        ("x", 5, "x5"),
        (None, 5, "5"),
        ("x", None, "x"),
    )
    check(
        text.full_name("a", "b", "a"),
        "a string, b string",
        ("x", None, "x  x"),
        (None, "y", " y "),
    )
    check(
        format_national_id("a", "b"),
        "a long, b string",
        (12, "K", "12-K"),
        (None, None, "-"),
    )


def test_slice_text_returns_null_when_start_is_out_of_bounds(check):
    check(
        text.slice_text("a", -3, 2),
        "a string",
        ("Torres", "re"),
        ("𠮷森田", "𠮷森"),
        ("Li", None),
        (None, None),
    )
    check(text.slice_text("a", 3, 2), "a string", ("abc", "c"), ("ab", None))


def test_name_matching_ignores_case_but_not_accents_or_whitespace(check):
    is_listed = text.is_in_ignore_case("a", ["Cirugía (adultos)", "a.b"])
    unmatched_names = [
        "Cirugia (adultos)",
        "Cirugía (adultos) ",
        "Cirugía (adultos)\n",
        "Cirugía adultos",
        "axb",
    ]
    check(
        is_listed,
        "a string",
        ("CIRUGÍA (ADULTOS)", True),
        ("A.B", True),
        *((name, False) for name in unmatched_names)
    )
    check(
        text.contains_ignore_case("a", "Automo"),
        "a string",
        ("de AUTOMOTRIZ", True),
        ("automóvil", False),
        (None, None),
    )


def test_normalize_text_strips_composed_and_decomposed_accents(check):
    check(
        text.normalize_text("a"),
        "a string",
        (" MUÑOZ ", "munoz"),
        ("Mun\u0303oz", "munoz"),
        ("a  b", "a  b"),
    )


def test_bank_year_ends_at_start_of_december_31(check):
    timestamps = [
        at(value)
        for value in (
            "2022-12-31 23:59:59",
            "2023-01-01",
            "2023-12-31",
            "2023-12-31 00:00:01",
        )
    ]
    check(
        dates.in_bank_year(col("a"), 2023),
        "a timestamp_ntz",
        *zip(timestamps, [False, True, True, False])
    )
    check(
        dates.in_any_bank_year(col("a")),
        "a timestamp_ntz",
        *zip(timestamps, [False, True, True, False])
    )
    check(
        dates.in_calendar_year(col("a"), 2023),
        "a timestamp_ntz",
        *zip(timestamps, [False, True, True, True])
    )


def test_add_months_preserves_month_end(check):
    check(
        dates.add_months(col("a"), col("b")),
        "a timestamp_ntz, b long",
        (at("2023-02-28 10:30"), 1, at("2023-03-31 10:30")),
        (at("2024-02-28"), 1, at("2024-03-28")),
        (at("2024-01-30"), 1, at("2024-02-29")),
        (at("2024-01-30"), 2, at("2024-03-30")),
        (None, 1, None),
    )


@given(st.lists(st.tuples(DATETIME_STRATEGY, st.integers(-30, 240)), min_size=20))
def test_add_months_matches_python_reference(evaluate, rows):
    def reference_add_months(timestamp, months):
        year, month = divmod(timestamp.year * 12 + timestamp.month - 1 + months, 12)
        last_day = monthrange(year, month + 1)[1]
        is_month_end = timestamp.day == monthrange(timestamp.year, timestamp.month)[1]
        return timestamp.replace(
            year=year,
            month=month + 1,
            day=last_day if is_month_end else min(timestamp.day, last_day),
        )

    actual = evaluate(
        dates.add_months(col("a"), col("b")), "a timestamp_ntz, b long", rows
    )
    assert actual == [reference_add_months(*row) for row in rows]


@given(st.lists(st.tuples(DATETIME_STRATEGY, DATETIME_STRATEGY), min_size=20))
def test_full_days_between_counts_complete_24_hour_periods(evaluate, rows):
    rows = [
        *rows,
        (at("2023-03-01 23:00"), at("2023-03-02 01:00")),
        (at("2023-09-02 12:00"), at("2023-09-03 12:00")),
    ]
    expected = [
        abs(end - start) // timedelta(1) * (1 if end > start else -1)
        for start, end in rows
    ]
    assert (
        evaluate(
            dates.full_days_between(col("a"), col("b")),
            "a timestamp_ntz, b timestamp_ntz",
            rows,
        )
        == expected
    )


def test_full_years_between_increments_on_anniversary_date(check):
    check(
        dates.full_years_between(col("a"), col("b")),
        "a timestamp_ntz, b timestamp_ntz",
        (at("1958-03-11 23:00"), at("2023-03-11 01:00"), 65),
        (at("1958-03-11"), at("2023-03-10 23:59"), 64),
        (at("1960-02-29"), at("2023-02-28"), 63),
        (at("1960-02-29"), at("2024-02-28"), 63),
        (at("2025-06-14"), at("2024-06-15"), 0),
        (at("2025-06-15"), at("2024-06-15"), -1),
    )


def test_ceil_date_rounds_up_to_midnight(check):
    cases = (at("2023-01-01"), date(2023, 1, 1)), (
        at("2023-01-01 00:00:00.000001"),
        date(2023, 1, 2),
    )
    check(dates.ceil_date(col("a")), "a timestamp_ntz", *cases)


@given(
    st.lists(
        st.tuples(st.integers(-(10**18), 10**18), st.decimals(0, 1, places=6)),
        min_size=20,
    )
)
def test_interest_is_exact_and_rounds_half_away_from_zero(evaluate, rows):
    rows = [*rows, (100, Decimal("0.005")), (-100, Decimal("0.005"))]
    expected = [
        int((amount * (1 + rate)).quantize(1, ROUND_HALF_UP)) for amount, rate in rows
    ]
    assert (
        evaluate(
            money.apply_interest(col("a"), col("b")), "a long, b decimal(9,6)", rows
        )
        == expected
    )


def test_discount_integer_division_and_amount_owed(check):
    discounted = money.apply_discount(col("a"), col("b"))
    check(
        discounted,
        "a long, b decimal(5,2)",
        (1300, Decimal("2.5"), 1268),
        (1300, None, None),
    )
    check(
        money.integer_divide("a", 100),
        "a long",
        (199, 1),
        (-199, -1),
        (2**62 + 199, (2**62 + 199) // 100),
    )
    check(
        money.amount_owed("a", "b"),
        "a long, b long",
        (10, 3, 7),
        (10, 30, 0),
        (10, None, 10),
        (None, None, 0),
    )


@given(st.lists(st.integers(1, 2**63 - 1), min_size=20))
def test_check_character_matches_python_reference(evaluate, numbers):
    def reference_check_character(number):
        check_value = (
            11
            - sum(
                int(digit) * weight
                for digit, weight in zip(str(number)[::-1], cycle(range(2, 8)))
            )
            % 11
        )
        return {10: "K", 11: "0"}.get(check_value, str(check_value))

    actual = evaluate(
        compute_check_character(col("a")),
        "a long",
        [(number,) for number in [*numbers, 0, -5, None]],
    )
    assert actual == [*map(reference_check_character, numbers), None, None, None]


def test_national_ids_are_parsed_leniently(check):
    parseable_ids = ["12345678-K", " 12.345.678-k ", "012345678–K", "12345678K"]
    malformed_ids = ["", "-", "5", "1-2;1-2", "12345678-X", "9" * 30, None]
    cases = [(raw_id, (12345678, "K")) for raw_id in parseable_ids] + [
        (raw_id, (None, None)) for raw_id in malformed_ids
    ]
    check(
        struct(*parse_national_id("a")),
        "a string",
        ("12345678-", (12345678, None)),
        *cases
    )


def test_first_matching_rule_applies_and_null_condition_falls_through(check):
    level = first_match([(col("a") > 5, "high"), (col("a") > 0, "low")], "none")
    check(level, "a long", (9, "high"), (1, "low"), (None, "none"))
    check(first_match([], "none"), "a long", (1, "none"))
    check(
        lookup_by_position([10, 20], col("a")), "a long", (1, 10), (2, 20), (None, None)
    )
    check(
        lookup_by_category("a", {"Uno": 1}, 0),
        "a string",
        ("UNO", 1),
        ("dos", 0),
        (None, 0),
    )
    label = decide(
        "a",
        col("b"),
        [DecisionRule(["a"], "few", up_to=3), DecisionRule(["a", "b"], "any")],
        "other",
    )
    check(
        label, "a string, b long", ("A", 3, "few"), ("a", 4, "any"), ("c", 0, "other")
    )
