"""Helpers for the national id (RUN), which consists of a number, a dash and a modulo-11 check character."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.functions.money import integer_divide
from duebook.functions.text import concat_text, null_if_empty

BIGINT_DIGITS = 19
# Check characters, indexed by the weighted digit sum modulo 11.
CHECK_CHARACTERS = "0K987654321"

# Matches a number followed by a dash, a check character, or both.
NATIONAL_ID_PATTERN = r"\A0*([0-9]{1,18})(?=.)-?([0-9K]?)\z"


def format_national_id(number: Column | str, check_char: Column | str) -> Column:
    """Format an id as `number-check_char`, without validating either part."""
    return concat_text(number, F.lit("-"), check_char)


def parse_national_id(raw_id: Column | str) -> tuple[Column, Column]:
    """Parse a manually entered id into its number and check character. Both are null if parsing fails.

    Accepts dots, spaces, leading zeros, a lowercase k, an en or em dash, and a missing dash or check character.
    """
    normalized_id = F.translate(raw_id, "k–— .", "K--")
    number, check_char = (
        null_if_empty(F.regexp_extract(normalized_id, NATIONAL_ID_PATTERN, group))
        for group in (1, 2)
    )
    return number.cast("long"), check_char


def compute_check_character(number: Column) -> Column:
    """Compute the check character for a number, or return null if the number is not positive.

    Digits are weighted 2, 3, 4, 5, 6, 7, 2, 3, ... from the right.
    """
    weighted_digits = (
        integer_divide(number, 10**place) % 10 * (2 + place % 6)
        for place in range(BIGINT_DIGITS)
    )
    position = (reduce(add, weighted_digits) % 11 + 1).cast("int")
    return F.when(number > 0, F.substr(F.lit(CHECK_CHARACTERS), position, F.lit(1)))
