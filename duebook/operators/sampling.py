"""Exact-size random sampling that is independent of row order and partitioning."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.operators.ordering import running_totals
from duebook.sources.scratch import materialize_if_large


def stratified_sample(
    rows: DataFrame, stratum_col: str, id_col: str, fraction: Decimal | float, seed: int
) -> DataFrame:
    """Sample `fraction` of each stratum, rounded up, and add the stratum's `population` and each row's `weight`.

    Selects the rows with the lowest seeded hashes of `id_col`, which must be unique. Every row in a stratum
    is equally likely to be selected, and the same seed gives the same sample.
    """
    fraction = Decimal(str(fraction))
    if not 0 < fraction <= 1:
        raise ValueError("the share must be above 0 and at most 1")
    hashed_df = materialize_if_large(rows, "population").withColumn(
        "_lot", F.xxhash64(F.lit(seed).cast("long"), id_col)
    )
    ranked_df = running_totals(
        hashed_df,
        stratum_col,
        ["_lot", id_col],
        {"_place": F.lit(1)},
        size="population",
    )
    population = F.col("population")
    sample_size = F.ceil(population * F.lit(fraction)).cast("long")
    weight = (population / sample_size).alias("weight")
    return ranked_df.filter(F.col("_place") <= sample_size).select(
        *rows.columns, population, weight
    )
