"""Generation and analysis of numbered sequences within a key, such as the instalments of a loan.

Rows are processed in blocks of consecutive sequence numbers, so no window or aggregate holds more than one block.
Only one summary per block is compared across blocks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.operators.skew import get_shuffle_partitions

BLOCK_BITS = 16


def explode_by_count(
    rows: DataFrame, count: Column, output_col: str, *, spread: bool = False
) -> DataFrame:
    """Repeat each row `count` times, numbered from 1 in `output_col`. Drop rows whose count is null or below 1.

    Numbers are generated in nested blocks to keep array sizes bounded for any count. With `spread`, the
    blocks are also repartitioned so that a single row's expansion is distributed across tasks.
    """
    rows = rows.filter(count > 0).withColumn(output_col, F.lit(1).cast("long"))
    start = F.col(output_col)
    for step_bits in range(64 - BLOCK_BITS, -1, -BLOCK_BITS):
        if spread and not step_bits:
            rows = rows.repartition(get_shuffle_partitions(rows))
        end = start + F.least(
            count - start, F.lit(min(1 << step_bits + BLOCK_BITS, 1 << 63) - 1)
        )
        rows = rows.withColumn(
            output_col,
            F.explode(F.sequence(start, end, F.lit(1 << step_bits).cast("long"))),
        )
    return rows


def find_consecutive_runs(
    rows: DataFrame,
    key: str,
    sequence_col: str,
    conditions: Mapping[str, Column],
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Find maximal runs of consecutive sequence numbers (gaps and islands).

    Returns one row per run with `first`, `last` and the count of rows satisfying each condition.
    Sequence numbers must be unique within each key.
    """
    sequence_no = F.col(sequence_col)
    block_id = F.shiftright(sequence_no, block_bits)
    blocked_df = rows.withColumn("_block", block_id)
    segment_id = sequence_no - F.row_number().over(
        Window.partitionBy(key, "_block").orderBy(sequence_col)
    )
    segments_df = (
        blocked_df.withColumn("_piece", segment_id)
        .groupBy(key, "_block", "_piece")
        .agg(
            F.min(sequence_col).alias("first"),
            F.max(sequence_col).alias("last"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
        )
    )

    # Interior segments are complete runs, so each gets its own window partition.
    # Segments at a block boundary share one partition per key so they can be merged.
    block_size = 1 << block_bits
    is_at_boundary = (F.pmod("first", F.lit(block_size)) == 0) | (
        F.pmod("last", F.lit(block_size)) == block_size - 1
    )
    segments_df = segments_df.withColumn(
        "_inner", F.when(~is_at_boundary, F.col("first"))
    )
    cumulative_length = F.sum(F.col("last") - F.col("first") + 1).over(
        Window.partitionBy(key, "_inner").orderBy("first")
    )
    return (
        segments_df.withColumn("_run", F.col("last") - cumulative_length)
        .groupBy(key, "_inner", "_run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            *(F.sum(name).alias(name) for name in conditions),
        )
        .drop("_inner", "_run")
    )


def count_reversals(
    rows: DataFrame,
    key: str,
    sequence_col: str,
    value_col: str,
    measures: Mapping[str, Column],
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Return one row per key with its count of `reversals`, `highest` sequence number and the sum of each measure.

    A reversal is a non-null value less than or equal to the previous non-null value in sequence order.
    Sequence numbers must be unique within each key.
    """

    def is_reversal(current_col: str, previous_col: str, window: Window) -> Column:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.col(current_col) <= F.last(previous_col, ignorenulls=True).over(
            preceding_window
        )

    non_null_position = F.when(F.col(value_col).isNotNull(), F.col(sequence_col))
    blocks_df = (
        rows.withColumn("_block", F.shiftright(sequence_col, block_bits))
        .withColumn(
            "_reversed",
            is_reversal(
                value_col,
                value_col,
                Window.partitionBy(key, "_block").orderBy(sequence_col),
            ),
        )
        .groupBy(key, "_block")
        .agg(
            F.count_if("_reversed").alias("reversals"),
            F.max(sequence_col).alias("highest"),
            F.min_by(value_col, non_null_position).alias("_opening"),
            F.max_by(value_col, non_null_position).alias("_closing"),
            *(F.sum(expr).alias(name) for name, expr in measures.items()),
        )
    )
    return (
        blocks_df.withColumn(
            "_reversed",
            is_reversal(
                "_opening", "_closing", Window.partitionBy(key).orderBy("_block")
            ),
        )
        .groupBy(key)
        .agg(
            (F.sum("reversals") + F.count_if("_reversed")).alias("reversals"),
            F.max("highest").alias("highest"),
            *(F.sum(name).alias(name) for name in measures),
        )
    )
