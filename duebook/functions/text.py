"""String helpers that follow source system semantics: empty strings are null, and nulls concatenate as empty."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ACCENTED_LETTERS = "áéíóúüñ"
PLAIN_LETTERS = "aeiouun"
COMBINING_MARKS = "".join(map(chr, range(0x0300, 0x0370)))


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null. Whitespace-only strings are unchanged."""
    return F.nullif(text, F.lit(""))


def concat_text(*parts: Column | str) -> Column:
    """Concatenate strings and integers, skipping nulls."""
    return F.concat_ws("", *parts)


def full_name(*parts: Column | str) -> Column:
    """Join name parts with single spaces. Null parts are treated as empty, so their separators remain."""
    return F.concat_ws(" ", *(F.coalesce(part, F.lit("")) for part in parts))


def slice_text(text: Column | str, start: int, length: int) -> Column:
    """Extract `length` characters from position `start`, where 1 is the first character and -1 the last.

    Returns null if `start` is out of bounds, whereas Spark's `substring` would return the overlapping part.
    """
    return F.when(
        F.length(text) >= max(abs(start), 1), F.substring(text, start, length)
    )


def is_in_ignore_case(text: Column | str, values: Iterable[str]) -> Column:
    """Check whether the text equals any of `values`, ignoring case. Accents and spaces are significant."""
    alternatives = "|".join(map(re.escape, values))
    return _rlike_ignore_case(text, rf"\A(?:{alternatives})\z")


def contains_ignore_case(text: Column | str, substring: str) -> Column:
    """Check whether the text contains a substring, ignoring case. Accents are significant."""
    return _rlike_ignore_case(text, re.escape(substring))


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text, strip precomposed and combining accents, and trim surrounding spaces."""
    return F.trim(
        F.translate(F.lower(text), ACCENTED_LETTERS + COMBINING_MARKS, PLAIN_LETTERS)
    )


def _rlike_ignore_case(text: Column | str, pattern: str) -> Column:
    # Comparing uppercased text would make every executor build Spark's case-mapping tables, which takes seconds.
    return F.rlike(text, F.lit(f"(?iu){pattern}"))
