"""Tests for range joins and rule tables, checked against brute-force reference implementations."""

from collections import Counter
from itertools import product
from random import Random

import pytest

from duebook.errors import InvalidRulesError, OverlappingTariffError
from duebook.operators import intervals
from duebook.operators.intervals import RangeDimension, range_join
from duebook.operators.ranges import HIGHEST, LOWEST
from duebook.operators.rule_tables import CONTAINS, EQUALS, RULES, RuleTable
from duebook.plans.loyalty.tariff import (
    TARIFF_CONFLICTS,
    LOAN_PRICES,
    TARIFF,
    price_loans,
)
from duebook.plans.rules.decisions import DECISIONS, apply_rule_table
from duebook.sources.tables import create_literal_df
from duebook.sources.warehouse import Warehouse
from tests.support import (
    assert_scalable_plan,
    checking_written_plans,
    append_extract_file,
    collect_sorted_rows,
)

XY_DIMENSIONS = [
    RangeDimension("x", "left", "right"),
    RangeDimension("y", "bottom", "top"),
]
POINTS = "point long, x long, y long"
BOXES = "box long, left long, right long, bottom long, top long"


def test_range_join_matches_brute_force_for_any_range_size(either):
    rng = Random(0)
    powers = [sign * 2**exponent for sign in (1, -1) for exponent in (0, 4, 9, 33, 62)]
    boundary_values = [None, LOWEST, HIGHEST, *powers, *(power - 1 for power in powers)]
    points = [(point_id, *rng.choices(boundary_values, k=2)) for point_id in range(200)]
    boxes = [(box_id, *rng.choices(boundary_values, k=4)) for box_id in range(300)]
    expected = [
        (point_id, box_id)
        for (point_id, x, y), (box_id, left, right, bottom, top) in product(
            points, boxes
        )
        if None not in (x, y, left, right, bottom, top)
        and left <= x <= right
        and bottom <= y <= top
    ]
    joined_df = range_join(
        create_literal_df(either, points, POINTS),
        create_literal_df(either, boxes, BOXES),
        XY_DIMENSIONS,
    )
    assert_scalable_plan(joined_df)
    assert collect_sorted_rows(joined_df, "point", "box") == expected != []


def test_range_join_limits_candidate_pairs_despite_one_very_wide_range(spark):
    corners_df = spark.range(40_000).selectExpr(
        "id", "id % 200 * 7 AS x", "id div 200 * 999 AS y"
    )
    tiles_df = corners_df.selectExpr("id", "x", "x + 6", "y", "y + 998")
    boxes_df = create_literal_df(
        spark, [(-1, LOWEST, HIGHEST, 0, HIGHEST)], BOXES
    ).union(tiles_df)
    points_df = spark.range(1000).selectExpr("id AS point", "id AS x", "id * 199 AS y")
    assert range_join(points_df, boxes_df, XY_DIMENSIONS).count() == 2000
    assert (
        intervals._join_candidates_by_bin(
            points_df, boxes_df, XY_DIMENSIONS, (), "inner"
        ).count()
        < 12_000
    )


def test_tariff_overlap_fails_only_when_a_loan_matches_it_and_preserves_prices(
    spark, extracts, output
):
    def run_pricing(*bands):
        folder = extracts(
            credito_cliente=[
                (loan_id, None, None, *terms) for loan_id, terms in enumerate(loans)
            ]
        )
        append_extract_file(folder, TARIFF, bands)
        return collect_sorted_rows(price_loans(spark, folder, output))

    loans = [
        ("2023-01-01", 250_000),
        ("2023-12-31 23:59:59.999999", 900_000),
        ("2024-01-01", 250_000),
        (None, 5),
    ]
    year_bounds = ("2023-01-01", "2024-01-01")
    warehouse = Warehouse(spark, output)
    tariff = [
        (1, *year_bounds, 250_000, 900_000, 10),
        (2, *year_bounds, 300_000, 400_000, 99),
    ]
    assert run_pricing(*tariff) == [(0, 1, 20), (1, 1, 90), (2, None, 0), (3, None, 0)]
    with pytest.raises(OverlappingTariffError, match="1 loans"):
        run_pricing(*tariff, (3, *year_bounds, 900_000, HIGHEST, 50))
    assert collect_sorted_rows(warehouse.read(TARIFF_CONFLICTS)) == [(1, 1), (1, 3)]
    assert collect_sorted_rows(warehouse.read(LOAN_PRICES), "extra_points") == [
        (0,),
        (0,),
        (20,),
        (90,),
    ]
    assert (
        run_pricing() == [(loan_id, None, 0) for loan_id in range(4)]
        and collect_sorted_rows(warehouse.read(TARIFF_CONFLICTS)) == []
    )


def matches_rule(rule, name, count):
    _, _, match_type, pattern, low, high, _ = rule
    if (
        name is None
        or pattern is None
        or (count is None and (low, high) != (None, None))
    ):
        return False
    name_matches = (
        pattern.lower() == name.lower()
        if match_type == EQUALS
        else pattern.lower() in name.lower()
    )
    return (
        name_matches
        and (low is None or low <= count)
        and (high is None or count <= high)
    )


def test_decisions_rule_counts_and_dead_rules_match_brute_force(large):
    choice = Random(1).choice
    long_pattern = "a very long fragment of a name"
    patterns = ["á", "Á", "áb", "b", "BÁB", "%", long_pattern, f"{long_pattern}s", None]
    bounds = [None, None, 0, 1, 2, 3, 4]
    rules = [
        (
            book,
            number,
            choice([EQUALS, CONTAINS]),
            choice(patterns),
            choice(bounds),
            choice(bounds),
            f"{book}{number}",
        )
        for book in "uvwxyz"
        for number in range(1, 25)
    ]
    rules += [("z", 25, CONTAINS, "", 1, 2, "z25"), ("z", 26, EQUALS, "q", 2, 2, "z26")]
    names = [
        None,
        "",
        "q",
        *(
            template.format(pattern)
            for pattern in patterns[:-1]
            for template in ("{}", "#{}#")
        ),
    ]
    subjects = list(product("tuvwxyz", names, [None, *range(-1, 6)]))

    matching_rules = {
        subject: [
            rule[1]
            for rule in rules
            if rule[0] == subject[0] and matches_rule(rule, *subject[1:])
        ]
        for subject in subjects
    }
    first_matches = {
        subject: min(numbers, default=0) for subject, numbers in matching_rules.items()
    }
    match_counts = Counter(
        (subject[0], number)
        for subject, numbers in matching_rules.items()
        for number in [0, *numbers]
    )
    decision_counts = Counter(
        (subject[0], number) for subject, number in first_matches.items()
    )
    rule_keys = sorted({*match_counts, *(rule[:2] for rule in rules)})

    with checking_written_plans():
        rule_table = RuleTable(
            create_literal_df(
                large, [*rules, ("u", 0, *[None] * 4, "u0")], RULES.schema
            )
        )
        decisions_df, rule_stats_df = rule_table.decide(
            create_literal_df(large, subjects, "book string, name string, count long")
        )
    assert_scalable_plan(rule_stats_df)
    assert {tuple(row[:3]): tuple(row[3:]) for row in decisions_df.collect()} == {
        subject: (
            number,
            f"{subject[0]}{number}" if number or subject[0] == "u" else None,
        )
        for subject, number in first_matches.items()
    }
    assert collect_sorted_rows(rule_stats_df) == [
        (
            *key,
            match_counts[key],
            decision_counts[key],
            key[1] > 0 and not decision_counts[key],
        )
        for key in rule_keys
    ]


@pytest.mark.parametrize(
    ("rule", "fault"),
    [
        (("a", 1, EQUALS), "rule 1 of a occurs more"),
        (("a", 2, "like"), "must test by"),
        (("a", None, EQUALS), "needs"),
    ],
)
def test_rejects_invalid_rule_tables(spark, rule, fault):
    rules = [
        (*rule_fields, "x", None, None, None)
        for rule_fields in [("a", 1, EQUALS), ("b", 1, EQUALS), rule]
    ]
    with pytest.raises(InvalidRulesError, match=fault):
        RuleTable(create_literal_df(spark, rules, RULES.schema))


def test_apply_rule_table_stores_rule_and_result_for_each_subject(
    spark, extracts, output
):
    folder = extracts(
        catalogo=[
            (1, "unidad", "Cirugía"),
            (1, "especialidad", None),
            (1, "credito", "Crédito de consumo"),
        ],
        medico=[
            (doctor_id, *[None] * 6, unit_id)
            for doctor_id, unit_id in [(1, 1), (2, 1), (3, 9)]
        ],
        atencion=[(7, None, 1, 1, "2023-05-01"), (8, None, 9, 2, "2024-05-01")],
        credito_cliente=[(4, None, 1)],
        deferral_requests=[(5, "2024-01-01", None, 4, None)] * 2,
    )
    rules = [
        ("destination", 0, *[None] * 4, "busy"),
        ("destination", 1, EQUALS, "CIRUGÍA", 0, 0, "idle"),
    ]
    append_extract_file(
        folder,
        RULES,
        [
            *rules,
            ("rate", 1, CONTAINS, "Consumo", 1, 9, "0"),
            ("rate", 2, CONTAINS, "Consumo"),
        ],
    )
    assert collect_sorted_rows(
        apply_rule_table(spark, folder, output).filter("book = 'rate'"), "decided"
    ) == [(0,), (0,), (1,)]
    assert collect_sorted_rows(Warehouse(spark, output).read(DECISIONS)) == [
        ("destination", 1, 0, "busy"),
        ("destination", 2, 1, "idle"),
        ("fine", 7, 0, None),
        ("rate", 5, 2, None),
    ]
