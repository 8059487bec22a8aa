"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
edges never grows, no component has to be collected into a single task, and a chain of n nodes
takes O(log n) iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.operators.skew import lookup_join, find_hot_keys_batch
from duebook.sources.scratch import materialize, materialize_and_measure


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Return one row per linked `node` with its `component`, identified by the component's minimum node id.

    The minimum node of each component is omitted from the result.
    """
    pairs_df = links.filter(F.col(left) != F.col(right))
    edges_df = pairs_df.select(
        F.greatest(left, right).alias("high"), F.least(left, right).alias("low")
    )
    edges_df = materialize(edges_df.distinct(), "edges")
    while True:
        find_hot_keys_batch(edges_df, "low", "high")
        rewired_df = _small_star(_large_star(edges_df), census=edges_df)
        edges_df, metrics = materialize_and_measure(
            rewired_df, "edges", {"moved": F.count_if("moved")}
        )
        if not metrics["moved"]:
            return edges_df.select(
                F.col("high").alias("node"), F.col("low").alias("component")
            )


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined_df = lookup_join(
        edges_df,
        _find_min_neighbours(edges_df).withColumnRenamed("high", "low"),
        "low",
        "left",
    )
    return joined_df.select(
        "high",
        F.coalesce("lowest", "low").alias("low"),
        F.isnotnull("lowest").alias("moved"),
    )


def _small_star(edges_df: DataFrame, census: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = lookup_join(
        edges_df, _find_min_neighbours(edges_df), "high", census=census
    )
    needs_rewiring = F.col("low") != F.col("lowest")
    rewired_df = joined_df.select(
        F.when(needs_rewiring, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("lowest").alias("low"),
        (F.col("moved") | needs_rewiring).alias("moved"),
    )
    return rewired_df.groupBy("high", "low").agg(F.max("moved").alias("moved"))
