"""Build column expressions from declarative business rules.

The first matching rule applies, and a null condition falls through to the next rule.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.functions.text import is_in_ignore_case


@dataclass(frozen=True)
class DecisionRule:
    """A decision table row that maps `categories` to `label`, with an optional inclusive count limit `up_to`."""

    categories: Sequence[str]
    label: str
    up_to: int | None = None


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the value for the first true condition, or the default."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def any_of(conditions: Iterable[Column]) -> Column:
    """Check whether any condition is true, treating null as false."""
    return first_match(((condition, True) for condition in conditions), False)


def lookup_by_position(values: Sequence[Any], position: Column) -> Column:
    """Look up a constant by its 1-based position."""
    # Spark treats an element of a literal array as non-nullable, and would return 0 for a null position.
    return F.when(
        position.isNotNull(), F.element_at(F.lit(list(values)), position.cast("int"))
    )


def lookup_by_category(
    category: Column | str, values: Mapping[str, Any], default: Any
) -> Column:
    """Look up a constant by category name, ignoring case."""
    return first_match(
        (
            (is_in_ignore_case(category, [name]), value)
            for name, value in values.items()
        ),
        default,
    )


def decide(
    category: Column | str, count: Column, rules: Sequence[DecisionRule], default: str
) -> Column:
    """Return the label of the first rule that matches the category (ignoring case) and count, or the default."""

    def build_condition(rule: DecisionRule) -> Column:
        matches_category = is_in_ignore_case(category, rule.categories)
        return (
            matches_category
            if rule.up_to is None
            else matches_category & (count <= rule.up_to)
        )

    return first_match(((build_condition(rule), rule.label) for rule in rules), default)
