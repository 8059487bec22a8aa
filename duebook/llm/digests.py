"""Incremental SHA-256 digests of multi-part strings, computed without concatenating the parts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from duebook.llm.frames import iter_chunks

# Each part of an ID list covers a range of 4,096 consecutive IDs.
PART_BITS = 12


def digest_parts(
    parts_df: DataFrame,
    key_col: str,
    text_cols: Sequence[str],
    count_cols: Sequence[str],
) -> DataFrame:
    """Aggregate rows ordered by `part` into one row per key, hashing `text_cols` (SHA-256) and summing `count_cols`.

    Rows flagged `whole` are hashed without a shuffle. SHA-256 is sequential, so the parts of all other keys are sorted
    and streamed one at a time. A null text or count makes that result null. Other columns come from the first part.
    """
    columns = [name for name in parts_df.columns if name not in ("part", "whole")]
    schema = parts_df.select(columns).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def aggregate_parts(rows: Iterator[dict]) -> dict:
        hashers = {name: hashlib.sha256() for name in text_cols}
        sums = dict.fromkeys(count_cols, 0)
        first_row, nulls = {}, {}
        for row in rows:
            first_row = first_row or row
            nulls.update(
                (name, None) for name in (*text_cols, *count_cols) if row[name] is None
            )
            for name in text_cols:
                hashers[name].update((row[name] or "").encode())
            for name in count_cols:
                sums[name] += row[name] or 0
        return (
            first_row
            | sums
            | {name: hasher.hexdigest() for name, hasher in hashers.items()}
            | nulls
        )

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            pa.record_batch(chunk, columns)
            for batch in batches
            for chunk in iter_chunks(batch.columns)
        )
        for _, rows in groupby(
            (row for sub_batch in sub_batches for row in sub_batch.to_pylist()),
            itemgetter(key_col),
        ):
            yield pa.RecordBatch.from_pylist([aggregate_parts(rows)], arrow_schema)

    single_part_df = parts_df.where("whole").withColumns(
        {name: F.sha2(name, 256) for name in text_cols}
    )
    multi_part_df = (
        parts_df.where(~F.col("whole"))
        .repartition(key_col)
        .sortWithinPartitions(key_col, "part")
    )
    return single_part_df.select(columns).union(
        multi_part_df.select(columns).mapInArrow(digest_partition, schema)
    )


def digest_ids(
    df: DataFrame, key_col: str, id_col: str, part_bits: int = PART_BITS
) -> DataFrame:
    """Return one row per key, whose `digest` is the SHA-256 of its distinct IDs, sorted ascending and comma-separated.

    IDs are bucketed by value range. A key's IDs are collected into a single row only if they fit in one part.
    """
    key_window = Window.partitionBy(key_col)
    buckets_df = df.groupBy(key_col, F.shiftright(id_col, part_bits).alias("part")).agg(
        F.collect_set(id_col).alias("ids")
    )
    is_small = F.sum(F.size("ids")).over(key_window) <= 1 << part_bits
    first_part = F.min("part").over(key_window)
    buckets_df = buckets_df.withColumns(
        {
            "whole": is_small,
            "first": first_part,
            "part": F.when(is_small, first_part).otherwise(F.col("part")),
        }
    )
    ids_csv = F.array_join(
        F.sort_array(F.flatten(F.collect_list("ids"))).cast("array<string>"), ","
    )
    part_text = F.concat(
        F.when(F.col("part") > F.min("first"), ",").otherwise(""), ids_csv
    )
    return digest_parts(
        buckets_df.groupBy(key_col, "whole", "part").agg(part_text.alias("digest")),
        key_col,
        ["digest"],
        [],
    )
