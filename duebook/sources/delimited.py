"""CSV reader and writer with options that let names and dates round-trip unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.sources.schemas import TEXT, Table
from duebook.sources.tables import blank_to_null

CORRUPT_RECORD_COLUMN = "raw_text"

# UTF-8 with a header row and day-first timestamps. Quotes are escaped by doubling, so backslashes are literal,
# and leading and trailing whitespace is preserved; Spark's defaults would lose both.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "dd/MM/yyyy HH:mm:ss",
}


def write_delimited(df: DataFrame, folder: str) -> None:
    """Write CSV to a new folder. Nulls and empty strings become empty fields; timestamps are truncated to seconds."""
    df.write.options(**CSV_OPTIONS, emptyValue="").csv(folder)


def read_delimited(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a CSV export using the table's schema. `raw_text` is populated for malformed records.

    The read fails if the header does not match the schema. Fields may contain line breaks, so files are not
    splittable: a large export should be delivered as many files.
    """
    reader = spark.read.schema(table.schema.add(CORRUPT_RECORD_COLUMN, TEXT)).options(
        **CSV_OPTIONS
    )
    reader = reader.options(
        multiLine=True,
        enforceSchema=False,
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
    )
    return blank_to_null(reader.csv(folder), table)
