"""Range joins in one or more dimensions, implemented as equi-joins on bins.

With only `value BETWEEN low AND high`, Spark compares every row with every range. A single bin size does not help
when range widths vary: small bins replicate wide ranges excessively, and large bins contain too many narrow ranges.
Instead, each range is assigned to the grid whose bin size matches its width, where it spans at most two bins per
dimension, and each row probes one bin in every grid in use. If ranges do not overlap, each bin contains only a few.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.operators.skew import lookup_join
from duebook.sources.scratch import materialize_and_measure

# Bin size grows by a factor of 2^GRID_STEP_BITS from one grid to the next, giving at most 33 grids per dimension.
GRID_STEP_BITS = 2
MAX_GRID_SHIFT = 63


class RangeDimension(NamedTuple):
    """Names of a bigint value column and the range table's inclusive lower and upper bound columns."""

    value: str
    low: str
    high: str


def range_join(
    df: DataFrame,
    ranges_df: DataFrame,
    dimensions: Sequence[RangeDimension],
    on: Sequence[str] = (),
) -> DataFrame:
    """Inner join each row to every range that contains it in all dimensions and matches the join keys in `on`.

    Null values and bounds never match. The ranges are broadcast if they pass the size check; otherwise both sides
    are shuffled by bin, with skewed bins salted.
    """
    return (
        _join_candidates_by_bin(df, ranges_df, dimensions, on, "inner")
        .filter("_holds")
        .drop("_holds")
    )


def range_lookup(
    df: DataFrame,
    ranges_df: DataFrame,
    dimensions: Sequence[RangeDimension],
    columns: Sequence[str],
) -> DataFrame:
    """Add the matching range count (`bands`) and, for a unique match, the range's `columns`. Rows must be distinct."""
    match_count = F.count_if("_holds")
    unique_match_exprs = (
        F.when(match_count == 1, F.max(F.when(F.col("_holds"), F.col(name)))).alias(
            name
        )
        for name in columns
    )
    return (
        _join_candidates_by_bin(df, ranges_df, dimensions, (), "left")
        .groupBy(df.columns)
        .agg(match_count.alias("bands"), *unique_match_exprs)
    )


def _join_candidates_by_bin(
    df: DataFrame,
    ranges_df: DataFrame,
    dimensions: Sequence[RangeDimension],
    on: Sequence[str],
    how: str,
) -> DataFrame:
    """Join rows to candidate ranges in the same bin. `_holds` flags whether the range contains the row."""
    binned_df, metrics = materialize_and_measure(
        _explode_to_bins(ranges_df, dimensions),
        "bins",
        {"grids": F.collect_set("_grid")},
    )
    grids = sorted(map(list, metrics["grids"])) or [[MAX_GRID_SHIFT] * len(dimensions)]
    probe_df = df.withColumn(
        "_grid", F.explode(F.from_json(F.lit(json.dumps(grids)), "array<array<int>>"))
    )
    bin_exprs = {
        f"_bin{index}": _bin(value, index)
        for index, (value, _, _) in enumerate(dimensions)
    }
    # Encode the grid as a single integer to keep the join key fixed-width.
    grid_id = sum(
        F.col("_grid")[index].cast("long") * (MAX_GRID_SHIFT + 1) ** index
        for index in range(len(dimensions))
    )
    probe_df, binned_df = (
        side_df.withColumn("_grid", grid_id)
        for side_df in (probe_df.withColumns(bin_exprs), binned_df)
    )
    in_range = F.lit(True)
    for value, low, high in dimensions:
        in_range &= F.col(value).between(F.col(low), F.col(high))
    return (
        lookup_join(probe_df, binned_df, [*on, "_grid", *bin_exprs], how)
        .withColumn("_holds", in_range)
        .drop("_grid", *bin_exprs)
    )


def _explode_to_bins(
    ranges_df: DataFrame, dimensions: Sequence[RangeDimension]
) -> DataFrame:
    """Return one row per range and bin. `_grid` stores the right shift that maps a value to its bin in each dimension."""

    def get_grid_shift(low: str, high: str) -> Column:
        width = F.col(high).cast("decimal(20,0)") - F.col(low) + 1
        return F.least(
            F.ceil(F.log2(width) / GRID_STEP_BITS) * GRID_STEP_BITS,
            F.lit(MAX_GRID_SHIFT),
        ).cast("int")

    for _, low, high in dimensions:
        ranges_df = ranges_df.filter(F.col(low) <= F.col(high))
    ranges_df = ranges_df.withColumn(
        "_grid", F.array(*(get_grid_shift(low, high) for _, low, high in dimensions))
    )
    for index, (_, low, high) in enumerate(dimensions):
        ranges_df = ranges_df.withColumn(
            f"_bin{index}", F.explode(F.sequence(_bin(low, index), _bin(high, index)))
        )
    return ranges_df


def _bin(column: str, dimension_index: int) -> Column:
    return F.call_function("shiftright", F.col(column), F.col("_grid")[dimension_index])
