"""Instalment deduplication and aggregation helpers that prevent double counting in reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.operators.skew import (
    prepare_shuffle_hash_join,
    repartition_unless_skewed,
    estimate_row_count,
    aggregate_with_skew_handling,
    find_hot_keys,
    repartition_by_row_count,
)
from duebook.sources.schemas import INSTALMENTS, LOAN_ID_COLUMN


def deduplicate_instalments(instalments: DataFrame) -> DataFrame:
    """Deduplicate by loan and instalment number, taking each column's maximum non-null value.

    This gives a paid row precedence over its stale, unpaid version regardless of arrival order.
    The result is partitioned by loan unless there are hot keys. The partition count scales with the row count.
    """
    return deduplicate_with_loan_columns(
        repartition_unless_skewed(
            instalments,
            (
                INSTALMENTS.key
                if find_hot_keys(instalments, LOAN_ID_COLUMN)
                else LOAN_ID_COLUMN
            ),
        )
    )


def deduplicate_with_loan_columns(
    instalments: DataFrame, *loan_columns: str
) -> DataFrame:
    """Deduplicate instalments that include loan-level columns, preserving any partitioning by those columns."""
    key_columns = [*loan_columns, *INSTALMENTS.key]
    value_columns = [name for name in instalments.columns if name not in key_columns]
    return instalments.groupBy(key_columns).agg(
        *(F.max(name).alias(name) for name in value_columns)
    )


def summarise_loans(
    instalments: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Deduplicate instalments and apply an aggregation that returns a few rows per loan.

    A large result is split by loan into small partitions, even if there are hot keys.
    """
    deduplicated = deduplicate_instalments(instalments)
    if not find_hot_keys(instalments, LOAN_ID_COLUMN):
        return aggregate(deduplicated)
    summaries = aggregate_with_skew_handling(
        deduplicated, LOAN_ID_COLUMN, aggregate, census=instalments
    )
    return repartition_by_row_count(
        summaries, LOAN_ID_COLUMN, estimate_row_count(instalments, LOAN_ID_COLUMN)
    )


def join_loans(
    summaries: DataFrame, loans: DataFrame, instalments: DataFrame
) -> DataFrame:
    """Join instalment summaries to loans. Large inputs use a shuffle hash join to avoid a broadcast or sort."""
    row_count = max(
        estimate_row_count(instalments, LOAN_ID_COLUMN),
        estimate_row_count(loans, LOAN_ID_COLUMN),
    )
    return summaries.join(
        prepare_shuffle_hash_join(loans, LOAN_ID_COLUMN, row_count), LOAN_ID_COLUMN
    )
