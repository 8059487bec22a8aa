"""Small synthetic text corpora for the tests."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Sequence
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.sources.tables import create_literal_df
from tests.support import get_data_folder

DOCS_SCHEMA = "doc_id long, text string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Ñandú É 😀 a\x00b",
    "x" * 5000,
    "a a a a a a\n\na a\na a\r\n",
]

# Names of the operators' internal columns, plus one name that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "node",
    "size",
    "group",
    "draw",
    "version",
    "site",
    "page",
    "_salt",
    "_range",
    "_carried_0",
    "a.`b",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate random text that shares no word sequences with text from other seeds."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijñé", k=rng.randint(3, 11)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def runs(words: Sequence[str], ngram_size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]


def numbered(texts: Iterable[str | None], source: str | None = "web") -> list[tuple]:
    return [(doc_id, text, source) for doc_id, text in enumerate(texts)]


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCS_SCHEMA
) -> DataFrame:
    return create_literal_df(spark, rows, schema).repartition(3)


def load_sample_rows(table: str, *columns: str, scale: str = "sf0.01") -> list[tuple]:
    arrow_table = pq.read_table(
        f"{get_data_folder(scale)}/{table}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal and output columns."""
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *output_columns)),
    )


def assert_conflicting_columns_preserved(result: DataFrame) -> None:
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    rows = result.collect()
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )
