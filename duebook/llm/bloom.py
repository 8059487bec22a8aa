"""A Bloom filter that drops rows with no matching join key before they are shuffled."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.operators.bitmaps import WORD_INDEX_SHIFT, BITS_PER_WORD
from duebook.operators.skew import Keys, key_list
from duebook.sources.scratch import materialize_and_measure

# Each key sets a few bits in a single word. At this size, the false positive rate is about 2%.
BITS_PER_KEY, BITS_SET = 12, 3

# The filter is broadcast in 16-word blocks and capped at 32 MB. Past the cap, the false positive rate rises.
BLOCK_WORDS, MAX_BLOCKS = 16, 1 << 18


class BloomFilter:
    """A Bloom filter over the keys of a DataFrame.

    It has no false negatives, so it is safe to apply before an exact join. Key types must match on both sides.
    """

    def __init__(self, build_df: DataFrame, keys: Keys):
        self._hash = F.xxhash64(*key_list(keys))
        hashes = (
            build_df.select(key_list(keys)).distinct().select(self._hash.alias("_hash"))
        )
        hashes, metrics = materialize_and_measure(
            hashes, "wanted", {"keys": F.count("*")}
        )
        num_blocks = min(
            ceil((metrics["keys"] + 1) * BITS_PER_KEY / (BLOCK_WORDS * BITS_PER_WORD)),
            MAX_BLOCKS,
        )
        self._block = F.pmod(F.shiftright("_hash", 32), F.lit(num_blocks))
        in_block_hash = F.pmod(
            "_hash", F.lit(BLOCK_WORDS * BITS_PER_WORD**BITS_SET)
        ).alias("_hash")
        hashes_by_block = hashes.select(
            self._block.alias("_block"), in_block_hash
        ).repartition("_block")
        hashes_by_block = hashes_by_block.withColumns(
            {"word": _word(), "bits": _bits()}
        )
        words = (
            F.expr(f"bit_or(if(word = {index}, bits, 0))")
            for index in range(BLOCK_WORDS)
        )
        self._blocks = hashes_by_block.groupBy("_block").agg(
            F.array(*words).alias("_words")
        )

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return all rows whose key is in the filter, plus a few false positives."""
        return self._tested(rows, passes=True)

    def stopped(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely absent, the complement of `passing`."""
        return self._tested(rows, passes=False)

    def _tested(self, rows: DataFrame, *, passes: bool) -> DataFrame:
        probe_df = rows.withColumn("_hash", self._hash).withColumn(
            "_block", self._block
        )
        might_contain = F.get("_words", _word()).bitwiseAND(_bits()).eqNullSafe(_bits())
        return (
            probe_df.join(F.broadcast(self._blocks), "_block", "left")
            .filter(might_contain == passes)
            .select(rows.columns)
        )


def _hash_bits_sql(index: int, values: int) -> str:
    return f"int(shiftright(_hash, {index * WORD_INDEX_SHIFT}) & {values - 1})"


def _word() -> Column:
    return F.expr(_hash_bits_sql(BITS_SET, BLOCK_WORDS))


def _bits() -> Column:
    return F.expr(
        " | ".join(
            f"shiftleft(1L, {_hash_bits_sql(index, BITS_PER_WORD)})"
            for index in range(BITS_SET)
        )
    )
