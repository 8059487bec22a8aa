"""Exact arithmetic on whole pesos, with no floating-point operations."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return or_zero(F.sum(value))


def integer_divide(amount: Column | str, divisor: int) -> Column:
    """Divide an integer by `divisor`, truncating toward zero."""
    return F.call_function("div", amount, F.lit(divisor))


def round_pesos(amount: Column) -> Column:
    """Round a decimal to whole pesos, with ties rounded away from zero (HALF_UP)."""
    return F.round(amount, 0).cast("long")


def apply_interest(amount: Column, rate: Column) -> Column:
    """Add interest at a decimal rate and round to whole pesos."""
    return round_pesos(amount * (rate + 1))


def try_with_interest(amount: Column, rate: Column) -> Column:
    """Like `apply_interest`, but return null on bigint overflow."""
    return F.round(amount * (rate + 1), 0).try_cast("long")


def apply_discount(amount: Column, percent: Column) -> Column:
    """Discount the amount by a decimal percentage and round to whole pesos."""
    return round_pesos(amount * (100 - percent) * F.lit(Decimal("0.01")))


def amount_owed(due: Column | str, paid: Column | str) -> Column:
    """Return the outstanding balance after a payment. Nulls count as 0, and an overpayment gives 0."""
    return F.greatest(or_zero(due) - or_zero(paid), F.lit(0))
