"""DataFrame helpers shared by the operators: chunked processing, passthrough columns and global prefix sums."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duebook.llm.arrays import counts_to_bounds, run_start_mask
from duebook.operators.ordering import running_totals_by_range

# Approximate amount of text a task processes at a time. A single longer text is never split.
CHUNK_BYTES = 1 << 20

# Minimum and maximum block size when splitting the rows of a skewed key.
LEAST_BLOCK, LARGEST_BLOCK = 128, 8192

# Takes one Arrow array per input column, and returns one array or list per output column.
ChunkFunction = Callable[..., Sequence]


def iter_chunks(
    columns: Sequence[pa.Array], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[pa.Array]]:
    """Split a batch into chunks of consecutive rows by string and binary size, to bound memory usage."""
    row_sizes = np.ones(len(columns[0]), np.int64)
    for column in columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    chunk_starts = np.flatnonzero(
        run_start_mask(counts_to_bounds(row_sizes)[:-1] // chunk_bytes)
    )
    for start, end in pairwise([*chunk_starts, len(row_sizes)]):
        yield [column[start:end] for column in columns]


def flat_map(rows: DataFrame, func: ChunkFunction, schema: str) -> DataFrame:
    """Apply `func` to each chunk of rows, producing zero or more output rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch.columns):
                yield _to_record_batch(func(*chunk), arrow_schema)

    return rows.mapInArrow(map_partition, schema)


def with_computed_columns(
    rows: DataFrame,
    func: ChunkFunction,
    input_cols: Sequence[str | Column],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns that `func` computes for each row, replacing existing columns of the same name.

    Only `input_cols` are serialized to the Python worker.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compute_batch(*columns: pa.Array) -> pa.Array:
        results = [
            _to_record_batch(func(*chunk), arrow_schema)
            for chunk in iter_chunks(columns, chunk_bytes)
        ]
        return pa.concat_batches(results).to_struct_array()

    computed = F.arrow_udf(compute_batch, schema)(*input_cols)
    # Wrapping the UDF in a generator (inline) makes it run only once, even if a filter on its result is pushed down.
    return rows.select(
        *(
            _quoted_col(name)
            for _, name in _get_unshadowed_columns(rows, arrow_schema.names)
        ),
        F.inline(F.array(computed)),
    )


def with_passthrough_columns(rows: DataFrame, /, **working_cols: Column) -> DataFrame:
    """Alias the input columns to internal names to avoid collisions, and add the operator's working columns."""
    passthrough_cols = (
        _quoted_col(name).alias(f"_carried_{index}")
        for index, name in enumerate(rows.columns)
    )
    return rows.select(
        *passthrough_cols,
        *(column.alias(name) for name, column in working_cols.items()),
    )


def passthrough_column(rows: DataFrame, name: str) -> Column:
    """Reference an input column after `with_passthrough_columns`, which avoids shuffling a second copy of it."""
    return F.col(
        f"_carried_{[col_name.lower() for col_name in rows.columns].index(name)}"
    )


def restore_columns(
    processed_df: DataFrame, rows: DataFrame, /, **result_cols: Column
) -> DataFrame:
    """Undo `with_passthrough_columns` and append `result_cols`, replacing same-named columns of `rows`."""
    restored_cols = (
        F.col(f"_carried_{index}").alias(name)
        for index, name in _get_unshadowed_columns(rows, list(result_cols))
    )
    return processed_df.select(
        *restored_cols, *(column.alias(name) for name, column in result_cols.items())
    )


def with_prefix_sums(
    rows: DataFrame, order_cols: Sequence[str], sum_exprs: Mapping[str, Column]
) -> DataFrame:
    """Add inclusive prefix sums over the whole DataFrame, computed range by range."""
    return running_totals_by_range(
        rows.withColumn("_whole", F.lit(0)), "_whole", order_cols, sum_exprs
    ).drop("_whole")


def block_size(rows: str, min_size: int = LEAST_BLOCK) -> Column:
    """Return a key's rows per block. Block size and block count both grow with the square root of its row count."""
    return F.least(
        F.greatest(F.ceil(F.sqrt(F.col(rows) * min_size / 8)), F.lit(min_size)),
        F.lit(LARGEST_BLOCK),
    )


def replicate_to_join_cells(
    rows: DataFrame, join_key: str, id_col: str, *, seeks: Column, holds: Column
) -> DataFrame:
    """Replicate rows so that each probe/build pair with the same join key shares one `cell` of about two blocks.

    `seeks` selects probe rows and `holds` selects build rows. Each row must have its key's probe count (`seekers`),
    build count (`holders`) and `block` size. The output column `seeks` is true on probe copies, false on build copies.
    """
    probe_blocks, build_blocks = (
        F.ceil(F.col(count_col) / F.col("block"))
        for count_col in ("seekers", "holders")
    )
    sides = F.array_compact(F.array(F.when(seeks, True), F.when(holds, False)))
    is_probe = F.col("seeks")
    salt = F.xxhash64(id_col)
    other_block = F.col("_other")
    replicated_df = rows.where(F.col("seekers") > 0).withColumn(
        "seeks", F.explode(sides)
    )
    replicated_df = replicated_df.withColumn(
        "_other",
        F.explode(
            F.sequence(
                F.lit(0), F.when(is_probe, build_blocks).otherwise(probe_blocks) - 1
            )
        ),
    )
    cell_index = F.when(
        is_probe, F.pmod(salt, probe_blocks) * build_blocks + other_block
    ).otherwise(other_block * build_blocks + F.pmod(salt, build_blocks))
    return replicated_df.withColumn("cell", F.xxhash64(join_key, cell_index)).drop(
        "_other"
    )


def _to_record_batch(columns: Sequence, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )
        for column, data_type in zip(columns, arrow_schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


def _quoted_col(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _get_unshadowed_columns(
    rows: DataFrame, shadowed_names: Sequence[str]
) -> list[tuple[int, str]]:
    return [
        (index, name)
        for index, name in enumerate(rows.columns)
        if name.lower() not in shadowed_names
    ]
