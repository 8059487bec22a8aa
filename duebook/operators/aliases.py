"""Pseudonymise ids deterministically with a secret, without a mapping table.

The aliases are a keyed permutation of all bigints: a four-round Feistel network, as in Luby and Rackoff, "How to
Construct Pseudorandom Permutations from Pseudorandom Functions" (1988). A truncated hash would produce collisions
at a few billion ids, whereas a permutation is collision-free.
"""

from __future__ import annotations

import hmac

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEISTEL_ROUNDS = 4
HALF_BITS = 32


def with_aliases(df: DataFrame, column: str, secret: str) -> DataFrame:
    """Pseudonymise a bigint column, preserving nulls. Each column name gets an independent mapping.

    Keys derived from the secret appear in the query plan, so Spark event logs are as sensitive as the secret.
    """
    value = F.col(column)
    high_bits = F.shiftrightunsigned(value, HALF_BITS)
    low_bits = value.bitwiseAND((1 << HALF_BITS) - 1)
    for round_index in range(FEISTEL_ROUNDS):
        round_key = hmac.new(
            secret.encode(), f"{column}/{round_index}".encode(), "sha256"
        ).hexdigest()[:32]
        digest = F.sha2(F.concat(F.lit(round_key), F.hex(low_bits)), 256)
        mask = F.conv(F.substring(digest, 1, HALF_BITS // 4), 16, 10).cast("long")
        df = df.withColumn(
            column,
            F.shiftleft(low_bits, HALF_BITS).bitwiseOR(high_bits.bitwiseXOR(mask)),
        )
    return df
