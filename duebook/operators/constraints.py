"""Data quality checks that report violations of database constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, NumericType, StructField

from duebook.functions.money import total
from duebook.operators.bitmaps import find_duplicate_id_candidates
from duebook.operators.lookups import global_aggregate
from duebook.operators.skew import Keys, key_list, with_key_aggregates
from duebook.sources.schemas import TEXT, Table

MAX_PRECISION_DECIMAL = DecimalType(38, 0)


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count `total_rows`, `null_rows` and `empty_rows` (empty strings) in a single pass, returning one row per column."""
    row_count = F.count("*")
    column_stats = (
        F.struct(
            F.lit(field.name),
            row_count,
            row_count - F.count(field.name),
            (
                F.count_if(F.col(field.name) == "")
                if field.dataType == TEXT
                else F.lit(0).cast("long")
            ),
        )
        for field in df.schema
    )
    counts_df = df.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )
    return counts_df.toDF("column_name", "total_rows", "null_rows", "empty_rows")


def find_duplicate_keys(df: DataFrame, key: Keys) -> DataFrame:
    """Return each duplicate key with its `row_count` and number of distinct rows (`versions`).

    Most keys are unique, so they are filtered out before full rows are compared.
    """
    duplicates_df = with_key_aggregates(df, key, {"row_count": F.count("*")}).filter(
        F.col("row_count") > 1
    )
    return (
        duplicates_df.distinct()
        .groupBy(*key_list(key), "row_count")
        .agg(F.count("*").alias("versions"))
    )


def count_duplicate_ids(df: DataFrame, id_col: str) -> int:
    """Count duplicated non-null ids. If there are none, only one bitmap word per 64 consecutive ids is shuffled."""
    ids_df = df.select(id_col).dropna()
    return (
        0
        if find_duplicate_id_candidates(ids_df, id_col).isEmpty()
        else find_duplicate_keys(ids_df, id_col).count()
    )


def find_oversized_values(
    df: DataFrame, widths: Mapping[str, int], keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per value whose UTF-8 byte length exceeds its column's width, with the source row's `keep_cols`.

    `bytes_only` flags values that would fit if the width were measured in characters.
    """

    def build_length_struct(name: str, width: int) -> Column:
        text = F.col(name).cast("string")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(width).cast("long").alias("max_width"),
            F.length(text).cast("long").alias("n_chars"),
            F.octet_length(text).cast("long").alias("n_bytes"),
        )

    excess_bytes = (
        F.octet_length(F.col(name).cast("string")) - width
        for name, width in widths.items()
    )
    invalid_df = df.filter(F.greatest(F.lit(0), *excess_bytes) > 0)
    lengths_df = invalid_df.select(
        *keep_cols,
        F.inline(
            F.array(
                *(build_length_struct(name, width) for name, width in widths.items())
            )
        ),
    )
    oversized_df = lengths_df.filter(F.col("n_bytes") > F.col("max_width"))
    return oversized_df.withColumn("bytes_only", F.col("n_chars") <= F.col("max_width"))


def compare_row_counts(source_df: DataFrame, result_df: DataFrame) -> DataFrame:
    """Return one row with the source count (`expected_rows`), result count (`actual_rows`) and whether they match."""
    counts_df = result_df.agg(F.count("*").alias("actual_rows"))
    counts_df = counts_df.select(
        global_aggregate(source_df, F.count("*")).alias("expected_rows"), "actual_rows"
    )
    return counts_df.withColumn(
        "passed", F.col("expected_rows") == F.col("actual_rows")
    )


def checksum(columns: Iterable[str]) -> Column:
    """Return an aggregate expression for a string checksum of `columns` that is independent of row order."""
    # xxhash64 skips nulls, so include null flags to detect a value shifting to an adjacent column.
    row_hash = F.xxhash64(
        *(part for name in columns for part in (F.isnull(name), F.col(name)))
    )
    return F.concat_ws("/", F.count("*"), F.sum(row_hash.cast("decimal(19,0)")))


def violation_count_exprs(table: Table) -> dict[str, Column]:
    """Return aggregates that count null and character width violations, treating every column as NOT NULL."""
    null_counts = {
        f"{name} is null": F.count_if(F.isnull(name)) for name in table.columns
    }
    oversized_counts = {
        f"{name} is wider than {width}": F.count_if(
            F.length(F.col(name).cast("string")) > width
        )
        for name, width in table.widths.items()
    }
    return null_counts | oversized_counts


def width_violation_exprs(table: Table, widths: Mapping[str, int]) -> dict[str, Column]:
    """Return a predicate per column in `widths`, in schema order, flagging values with too many code points or digits.

    Trailing spaces count toward the width, unlike in Spark's VARCHAR, which trims them to fit.
    """

    def get_length(name: str) -> Column:
        return F.length(
            name
            if table.columns[name] == TEXT
            else F.translate(F.col(name).cast("string"), "-", "")
        )

    return {
        name: get_length(name) > widths[name]
        for name in table.columns
        if name in widths
    }


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, non-null and distinct counts, and sum of values or string lengths."""

    def build_profile(position: int, field: StructField) -> Column:
        value_or_length = (
            F.length(field.name) if field.dataType == TEXT else F.col(field.name)
        )
        is_summable = field.dataType == TEXT or isinstance(field.dataType, NumericType)
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(position).cast("long").alias("column_no"),
            F.count("*").alias("table_rows"),
            F.count(field.name).alias("filled"),
            F.count_distinct(field.name).alias("distinct_values"),
            (
                total(value_or_length.cast(MAX_PRECISION_DECIMAL))
                if is_summable
                else F.lit(None)
            )
            .cast(MAX_PRECISION_DECIMAL)
            .alias("total"),
        )

    profiles = F.array(
        *(build_profile(position, field) for position, field in enumerate(df.schema, 1))
    )
    return df.agg(profiles.alias("columns")).select(F.inline("columns"))
