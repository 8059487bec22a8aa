"""Bitmap-based distinct counts, duplicate detection and filtering that avoid shuffling one row per id.

Each block of 64 consecutive ids is packed into one word with a bit per id. Ids are sequential, so the
bitmaps are dense and the shuffle is up to 64 times smaller. Sparse ids give the same results, but do
not reduce the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.money import total

WORD_INDEX_SHIFT = 6
BITS_PER_WORD = 1 << WORD_INDEX_SHIFT

# Maximum bitmap filter size in words (16 MB including word indexes). At most one in eight bits is set.
MAX_FILTER_WORDS = 1 << 20


def count_distinct_ids(df: DataFrame, key: str, id_col: str) -> DataFrame:
    """Return the non-null id count (`rows`) and exact distinct id count (`ids`) for each key."""
    bitmap_df = df.groupBy(key, _word(id_col)).agg(
        F.count(id_col).alias("rows"), F.bit_or(_bit_mask(id_col)).alias("bits")
    )
    return bitmap_df.groupBy(key).agg(
        total("rows").alias("rows"), total(F.bit_count("bits")).alias("ids")
    )


def find_duplicate_id_candidates(
    df: DataFrame, id_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return all non-null ids duplicated within `group_cols`, possibly with some false positives.

    Ids that occur an even number of times in a block are duplicates. If one extra row for each of
    them does not account for the block's row count, all ids in the block are returned.
    """
    present_bits = F.bit_or(_bit_mask(id_col))
    even_count_bits = present_bits.bitwiseXOR(F.bit_xor(_bit_mask(id_col)))
    counts_match = F.count(id_col) == F.bit_count(present_bits) + F.bit_count(
        even_count_bits
    )
    return (
        df.groupBy(*group_cols, _word(id_col).alias("_word"))
        .agg(
            F.when(counts_match, even_count_bits)
            .otherwise(present_bits)
            .alias("_suspects")
        )
        .filter(F.col("_suspects") != 0)
        .withColumn("_place", F.explode(F.sequence(F.lit(0), F.lit(BITS_PER_WORD - 1))))
        .filter(F.bit_get("_suspects", "_place") == 1)
        .select(
            *group_cols,
            (F.col("_word") * BITS_PER_WORD + F.col("_place")).alias(id_col),
        )
    )


def prefilter_by_bitmap(
    df: DataFrame, ids_df: DataFrame, id_col: str, count: int
) -> DataFrame:
    """Filter `df` to the `count` ids in `ids_df` using a size-bounded broadcast bitmap. False positives are possible.

    Ids wrap around the bitmap. If there are too many for one bit each, adjacent ids share a bit.
    """
    id_bucket = F.shiftright(
        id_col, (8 * count // (MAX_FILTER_WORDS * BITS_PER_WORD)).bit_length()
    )
    word_index = F.pmod(_word("_coarse"), F.lit(MAX_FILTER_WORDS)).alias("_word")
    bitmap_df = (
        ids_df.withColumn("_coarse", id_bucket)
        .groupBy(word_index)
        .agg(F.bit_or(_bit_mask("_coarse")).alias("_bits"))
    )
    joined_df = (
        df.withColumn("_coarse", id_bucket)
        .select("*", word_index)
        .join(F.broadcast(bitmap_df), "_word")
    )
    return joined_df.filter(
        F.col("_bits").bitwiseAND(_bit_mask("_coarse")) != 0
    ).select(df.columns)


def _word(id_col: str) -> Column:
    return F.shiftright(id_col, WORD_INDEX_SHIFT)


def _bit_mask(id_col: str) -> Column:
    bit_offset = F.col(id_col).bitwiseAND(BITS_PER_WORD - 1).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset)
