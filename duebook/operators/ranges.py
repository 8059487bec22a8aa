"""Range helpers for integer keys: split points, range assignment and pushdown filters for point lookups.

Ranges are defined by ascending lower bounds. Each ends where the next begins, and null keys belong to the first.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOWEST, HIGHEST = -(2**63), 2**63 - 1

SAMPLES_PER_SPLIT = 50


def with_range_lower_bound(
    rows: DataFrame, key: str, lower_bounds: Sequence[int], output_col: str
) -> DataFrame:
    """Add the lower bound of each row's range, found by a binary search without a join or a shuffle."""
    bounds_array = F.from_json(F.lit(json.dumps(list(lower_bounds))), "array<long>")
    index = F.col(output_col)
    rows = rows.withColumn(output_col, F.lit(0))
    for bit in reversed(range((len(lower_bounds) - 1).bit_length())):
        next_index = index + (1 << bit)
        rows = rows.withColumn(
            output_col,
            F.when(F.get(bounds_array, next_index) <= F.col(key), next_index).otherwise(
                index
            ),
        )
    # Make the column non-nullable. Otherwise a join would push down a null check that inlines the search
    # expression, tripling in size with each step.
    return rows.withColumn(
        output_col, F.coalesce(F.get(bounds_array, index), F.lit(LOWEST))
    )


def compute_split_points(rows: DataFrame, key: str, rows_per_range: int) -> list[int]:
    """Return split points for ranges of about `rows_per_range` rows. A key with more rows than that is not split."""
    fraction = min(SAMPLES_PER_SPLIT / rows_per_range, 1.0)
    sampled_keys = (
        rows.select(key)
        .dropna()
        .sample(fraction, seed=0)
        .toArrow()[key]
        .sort()
        .to_numpy()
    )
    step = round(rows_per_range * fraction)
    return sorted(
        set(sampled_keys[step : len(sampled_keys) - step // 2 : step].tolist())
    )


def build_pushdown_in_filter(key: str, values: Sequence[int]) -> Column:
    """Express `isin` as an OR tree of equalities that Parquet can check against Bloom filters and page statistics."""

    def build_or_tree(subset: Sequence[int]) -> str:
        mid = len(subset) // 2
        return (
            f"({build_or_tree(subset[:mid])} OR {build_or_tree(subset[mid:])})"
            if mid
            else f"`{key}` = {subset[0]:d}L"
        )

    return F.expr(build_or_tree(values)) if values else F.lit(False)
