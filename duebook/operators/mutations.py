"""Insert, delete, update and upsert as pure transformations that return the updated table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.errors import SchemaMismatchError
from duebook.operators.skew import Keys, key_list, lookup_join
from duebook.sources.schemas import Table


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def align_by_name(rows: DataFrame, table: Table) -> DataFrame:
    """Align rows to a table schema by name, filling missing columns with null and rejecting unknown columns."""
    input_cols = rows.columns
    unknown_cols = [name for name in input_cols if name not in table.columns]
    if unknown_cols:
        raise SchemaMismatchError(
            f"{table.name} has no column {', '.join(unknown_cols)}"
        )
    aligned_df = rows.select(
        *(
            name if name in input_cols else F.lit(None).cast(dtype).alias(name)
            for name, dtype in table.columns.items()
        )
    )
    table.require(aligned_df.schema)
    return aligned_df


def align_by_position(rows: DataFrame, table: Table) -> DataFrame:
    """Align rows to a table schema by position. The column count and data types must match."""
    if len(rows.columns) != len(table.columns):
        raise SchemaMismatchError(
            f"{table.name} has {len(table.columns)} columns, not {len(rows.columns)}"
        )
    aligned_df = rows.toDF(*table.columns)
    table.require(aligned_df.schema)
    return aligned_df


def insert_by_name(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Append `rows` to the target, matching columns by name."""
    return target.unionByName(
        align_by_name(rows, Table.of("the target", target.schema))
    )


def insert_by_position(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Append `rows` to the target, matching columns by position."""
    return target.unionByName(
        align_by_position(rows, Table.of("the target", target.schema))
    )


def delete_by_key(target: DataFrame, keys_df: DataFrame, on: Keys) -> DataFrame:
    """Delete target rows whose key occurs in `keys_df`. Null keys never match."""
    return lookup_join(
        target, _select_distinct_keys(keys_df, on), on, "left_anti"
    ).select(target.columns)


def upsert_by_key(target: DataFrame, rows: DataFrame, on: Keys) -> DataFrame:
    """Upsert `rows`, replacing all target rows with matching keys. Idempotent for non-null keys."""
    return insert_by_name(delete_by_key(target, rows, on), rows)


def update_by_key(
    target: DataFrame, keys_df: DataFrame, on: Keys, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply `assignments` to target rows whose key occurs in `keys_df`.

    Every assignment is evaluated against the row's values before the update.
    """
    flagged_df = lookup_join(
        target,
        _select_distinct_keys(keys_df, on).withColumn("_hit", F.lit(True)),
        on,
        "left",
    )
    updates = {
        name: F.when(F.col("_hit"), expr).otherwise(F.col(name))
        for name, expr in assignments.items()
    }
    return flagged_df.withColumns(updates).select(target.columns)


def _select_distinct_keys(rows: DataFrame, on: Keys) -> DataFrame:
    return rows.select(key_list(on)).distinct()
