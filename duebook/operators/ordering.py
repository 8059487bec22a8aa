"""Sorting, numbering and running totals that never put a table or a hot key into one task.

Rows are cut into ranges of the sort order. Each range is numbered or summed on its own, and then
shifted by what the ranges before it hold.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from duebook.functions.money import or_zero
from duebook.operators.skew import (
    Keys,
    repartition_by_row_count,
    key_list,
    get_shuffle_partitions,
    estimate_partition_count,
    split_by_hot_keys,
)
from duebook.sources.scratch import materialize, materialize_and_measure

SAMPLES_PER_RANGE = 40
JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def ascending(columns: Keys) -> list[Column]:
    """Return sort expressions for the standard output order: ascending, strings by code point, nulls last."""
    return [F.asc_nulls_last(name) for name in key_list(columns)]


def sort_for_output(rows: DataFrame, columns: Keys) -> DataFrame:
    """Sort rows in the standard output order."""
    return rows.orderBy(ascending(columns))


def number_rows(rows: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Assign consecutive row numbers 1..n. The result is in that order both across and within partitions.

    The input is materialized once with a tie-breaker. This fixes the range bounds and sizes, so numbering
    needs no further materialization and is deterministic across task retries.
    """
    tagged_df = rows.withColumn("_tie", F.monotonically_increasing_id())
    materialized_df, metrics = materialize_and_measure(
        tagged_df, "unnumbered", {"rows": F.count("*")}
    )
    if not metrics["rows"]:
        return materialized_df.select(F.col("_tie").alias(output_col), *rows.columns)
    sort_exprs = [
        expr for column in order_by for expr in (F.isnull(column), F.col(column))
    ] + [F.col("_tie")]
    keyed_df = materialized_df.withColumn(
        "_key",
        F.struct(
            *(expr.alias(f"part{index}") for index, expr in enumerate(sort_exprs))
        ),
    )

    num_ranges = max(
        min(get_shuffle_partitions(rows), metrics["rows"] // SAMPLES_PER_RANGE), 2
    )
    ranged_df = _assign_range_ids(
        keyed_df, _sample_range_bounds(keyed_df, metrics["rows"], num_ranges)
    )
    # Collects only one row per shuffle partition, regardless of table size.
    range_sizes = dict(ranged_df.groupBy("_range").count().collect())
    offsets = list(
        accumulate(
            (range_sizes.get(index, 0) for index in range(num_ranges)), initial=0
        )
    )

    range_offset = F.get(
        F.from_json(F.lit(json.dumps(offsets)), "array<long>"), F.col("_range")
    )
    local_row_number = F.row_number().over(
        Window.partitionBy("_range").orderBy(*ascending(order_by), "_tie")
    )
    return ranged_df.repartitionById(num_ranges, "_range").select(
        (range_offset + local_row_number).alias(output_col), *rows.columns
    )


def running_totals(
    rows: DataFrame,
    keys: Keys,
    order_by: Sequence[str],
    measures: Mapping[str, Column],
    *,
    size: str | None = None,
    census: DataFrame | None = None,
) -> DataFrame:
    """Add a cumulative sum of each measure per key, up to and including the current row.

    Summing the constant 1 produces row numbers. `size` names an output column for the key's row count.
    If given, `census` is sampled instead of `rows` to detect hot keys.
    """
    regular_df, hot_df = split_by_hot_keys(rows, keys, census)
    totals_df = running_totals_by_window(regular_df, keys, order_by, measures, size)
    return (
        totals_df
        if hot_df is None
        else totals_df.unionByName(
            running_totals_by_range(hot_df, keys, order_by, measures, size)
        )
    )


def running_totals_by_window(
    rows: DataFrame,
    keys: Keys,
    order_by: Sequence[str],
    measures: Mapping[str, Column],
    size: str | None = None,
) -> DataFrame:
    """Compute `running_totals` with a window, for input known to have no hot keys."""
    window = Window.partitionBy(key_list(keys)).orderBy(ascending(order_by))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total_exprs = {
        name: F.sum(or_zero(expr)).over(cumulative_window)
        for name, expr in measures.items()
    }
    if size:
        total_exprs[size] = F.count("*").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
    return rows.withColumns(total_exprs)


def running_totals_by_range(
    rows: DataFrame,
    keys: Keys,
    order_by: Sequence[str],
    measures: Mapping[str, Column],
    size: str | None = None,
    *,
    count: int = 0,
) -> DataFrame:
    """Compute `running_totals` with range partitioning, for the few hot keys isolated by `split_by_hot_keys`.

    Uses enough ranges to keep tasks small for up to `count` rows.
    """
    keys = key_list(keys)
    # Range bounds are sampled, so materialize the result to give both consumers the same ranges.
    ranged_df = materialize(
        _partition_by_range(rows, [*keys, *order_by], count), "ranges"
    ).withColumn("_key", F.struct(*keys))
    local_totals_df = running_totals_by_window(
        repartition_by_row_count(ranged_df, "_range", count),
        ["_range", *keys],
        order_by,
        measures,
    )
    total_exprs = {name: F.col(name) + or_zero(f"_before_{name}") for name in measures}
    if size:
        total_exprs[size] = F.col("_key_rows")
    joined_df = local_totals_df.join(
        F.broadcast(_compute_range_offsets(ranged_df, measures)), ["_range", "_key"]
    )
    return joined_df.withColumns(total_exprs).select(*rows.columns, *total_exprs)


def _sample_range_bounds(
    keyed_df: DataFrame, row_count: int, num_ranges: int
) -> list[str]:
    """Return JSON-encoded boundary keys for ranges of similar size. They affect load balance only, not results."""
    sample_df = keyed_df.select("_key").sample(
        min(SAMPLES_PER_RANGE * num_ranges / row_count, 1.0), seed=0
    )
    step = F.floor(F.size("keys") / num_ranges) + 1
    bounds = F.filter("keys", lambda _, index: (index + 1) % step == 0)
    json_bounds = F.transform(
        bounds, lambda key: F.to_json(key, JSON_TIMESTAMP_OPTIONS)
    )
    return (
        sample_df.agg(F.sort_array(F.collect_list("_key")).alias("keys"))
        .select(json_bounds)
        .first()[0]
    )


def _assign_range_ids(keyed_df: DataFrame, bounds: Sequence[str]) -> DataFrame:
    """Add each key's `_range` ID by binary search, using one projection per step to allow code generation."""
    ranged_df = keyed_df.withColumn("_range", F.lit(0))
    range_id = F.col("_range")
    bounds_type = ArrayType(keyed_df.schema["_key"].dataType)
    for bit in reversed(range(len(bounds).bit_length())):
        stride = 1 << bit
        pivots = F.from_json(
            F.lit(f"[{','.join(bounds[stride - 1 :: 2 * stride])}]"),
            bounds_type,
            JSON_TIMESTAMP_OPTIONS,
        )
        is_above_pivot = F.get(pivots, F.shiftright(range_id, bit + 1)) < F.col("_key")
        ranged_df = ranged_df.withColumn(
            "_range", F.when(is_above_pivot, range_id + stride).otherwise(range_id)
        )
    return ranged_df


def _partition_by_range(
    rows: DataFrame, order_by: Sequence[str], count: int
) -> DataFrame:
    # Break ties by source partition ID so that large groups of equal rows are also split across ranges.
    tagged_df = rows.withColumn("_origin", F.spark_partition_id())
    sort_exprs = [*ascending(order_by), "_origin"]
    num_partitions = estimate_partition_count(rows, count)
    ranged_df = (
        tagged_df.repartitionByRange(num_partitions, *sort_exprs)
        if num_partitions
        else tagged_df.repartitionByRange(*sort_exprs)
    )
    return ranged_df.drop("_origin").withColumn("_range", F.spark_partition_id())


def _compute_range_offsets(
    ranged_df: DataFrame, measures: Mapping[str, Column]
) -> DataFrame:
    """Compute each key's row count and its totals over the preceding ranges.

    Keys are contiguous, so the output row count is at most the number of ranges plus the number of hot keys.
    """
    subtotals_df = ranged_df.groupBy("_range", "_key").agg(
        F.count("*").alias("_rows"),
        *(F.sum(expr).alias(f"_sum_{name}") for name, expr in measures.items()),
    )
    key_window = Window.partitionBy("_key")
    preceding_window = key_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return subtotals_df.select(
        "_range",
        "_key",
        F.sum("_rows").over(key_window).alias("_key_rows"),
        *(
            F.sum(f"_sum_{name}").over(preceding_window).alias(f"_before_{name}")
            for name in measures
        ),
    )
