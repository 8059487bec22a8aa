"""Mix sources to target weights using proportionate-fair (Pfair) scheduling.

Each source is shuffled and split into blocks. The mixed stream has one block per slot, in the order scheduled by
`pfair`. Every source stays less than one block from its target share. Weights are exact at any precision.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from fractions import Fraction
from math import ceil, lcm

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.money import integer_divide
from duebook.llm.frames import with_passthrough_columns, restore_columns
from duebook.llm.pfair import PfairSchedule, build_fair_schedule
from duebook.operators.ordering import running_totals_by_range
from duebook.operators.skew import lookup_join, get_shuffle_partitions
from duebook.sources.scratch import materialize, materialize_and_measure

log = logging.getLogger(__name__)

# Weights are held in an in-memory mapping, so mixes with more sources than this are rejected.
MAX_SOURCES = 1 << 20

Weights = Mapping[str | None, float]
Counts = Mapping[str | None, int]


def mix_sources(
    docs: DataFrame,
    weights: Weights | None = None,
    *,
    source: str = "source",
    block_rows: int = 4,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Interleave documents into a single stream that maintains the target source weights throughout.

    Requires `doc_id`, `text` and the source column. `weights` defaults to the result of `compute_damped_weights`.
    Blocks have `block_rows` documents; the last block of a source may have fewer. The stream ends when any source would
    need more than `epochs` passes over its blocks.

    Returns one row per occurrence of a document in the stream, with its `epoch`, its block's `slot`, its `position` and
    its source's `weight` as a fraction of the slots. Positions order the stream and have gaps after partial blocks. A
    document that is never scheduled, or whose source has no weight, gets one row with `selected` set to false.

    A null source is treated as a regular source. Rows are deduplicated on id, source and text, with nulls comparing
    equal. Other columns pass through unless an output column has the same name. Text length is ignored, and empty input
    returns no rows.
    """
    if block_rows < 1 or epochs < 1:
        raise ValueError("block_rows and epochs must be at least 1")
    sort_hash = F.xxhash64("doc_id", "text", F.lit(seed)).alias("draw")
    # Wrap the join keys in structs so that null sources and null ids still match.
    rows = with_passthrough_columns(
        docs,
        source=F.struct(F.col(source).cast("string").alias("name")),
        draw=F.struct(sort_hash, "doc_id"),
    )
    keys = materialize(rows.select("source", "draw").distinct(), "draws")
    source_sizes = (
        keys.groupBy("source.name")
        .count()
        .orderBy("name")
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(source_sizes) > MAX_SOURCES:
        raise ValueError(
            f"a mix takes at most {MAX_SOURCES} sources; merge the small ones"
        )
    blocks = {name: -(-size // block_rows) for name, size in source_sizes}
    quotas = _compute_quotas(
        compute_damped_weights(blocks) if weights is None else weights, blocks
    )
    plans = _build_source_plans(docs.sparkSession, quotas, blocks)

    ranked = running_totals_by_range(keys, "source", ["draw"], {"rank": F.lit(1)})
    assignments = _assign_documents_to_slots(
        ranked, _schedule_slots(plans, quotas, blocks, epochs), block_rows
    )
    scheduled_docs = rows.dropDuplicates(["source", "draw"]).join(
        assignments, ["source", "draw"], "left"
    )
    return restore_columns(
        lookup_join(scheduled_docs, plans, "source", "left", census=keys),
        docs,
        weight=F.coalesce("weight", F.lit(0.0)),
        selected=F.isnotnull("slot"),
        epoch=F.col("epoch"),
        slot=F.col("slot"),
        position=F.col("position"),
    )


def compute_damped_weights(blocks: Counts) -> Counts:
    """Return weights that scale linearly with source size up to the mean, and with its square root above that."""
    mean_size = sum(blocks.values()) / max(len(blocks), 1)
    return {
        name: min(size, ceil((size * mean_size) ** 0.5))
        for name, size in blocks.items()
    }


def _compute_quotas(weights: Weights, blocks: Counts) -> Counts:
    """Scale the weights of non-empty sources to integers, preserving the exact ratios of their decimal values."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights cannot be negative")
    if missing_sources := [
        name for name, weight in weights.items() if weight and name not in blocks
    ]:
        log.warning("these sources have a weight but no documents: %s", missing_sources)
    exact_weights = {
        name: Fraction(str(weights[name])) for name in blocks if weights.get(name)
    }
    scale = lcm(*(weight.denominator for weight in exact_weights.values()))
    return {name: int(weight * scale) for name, weight in exact_weights.items()}


def _build_source_plans(
    spark: SparkSession, quotas: Counts, blocks: Counts
) -> DataFrame:
    """Return one row per `source` in `quotas`, with its `index`, normalized `weight` and number of `blocks`."""
    total = sum(quotas.values())
    columns = {
        "name": pa.array(list(quotas), pa.string()),
        "index": pa.array(range(len(quotas)), pa.int64()),
        "weight": pa.array([quota / total for quota in quotas.values()], pa.float64()),
        "blocks": pa.array([blocks[name] for name in quotas], pa.int64()),
    }
    return (
        spark.createDataFrame(pa.table(columns))
        .withColumn("source", F.struct("name"))
        .drop("name")
    )


def _schedule_slots(
    plans: DataFrame, quotas: Counts, blocks: Counts, epochs: int
) -> DataFrame:
    """Build the schedule, stopping before the first slot assigned to an exhausted source."""
    weights = list(quotas.values())
    schedule = PfairSchedule(weights)
    horizon = min(
        (
            schedule.deadline(index, epochs * blocks[name])
            for index, name in enumerate(quotas)
        ),
        default=0,
    )
    slots = lookup_join(
        build_fair_schedule(
            plans.sparkSession, weights, horizon, get_shuffle_partitions(plans)
        ),
        plans,
        "index",
    )
    unfilled_slot = F.when(F.col("block") >= epochs * F.col("blocks"), F.col("slot"))
    slots, metrics = materialize_and_measure(
        slots.drop("index", "weight"), "slots", {"length": F.min(unfilled_slot)}
    )
    return slots.filter(F.col("slot") < (metrics["length"] or 0))


def _assign_documents_to_slots(
    ranked: DataFrame, schedule: DataFrame, block_rows: int
) -> DataFrame:
    """Return the epoch, slot and position of each occurrence of a document in the stream."""
    epoch = F.call_function("div", "block", "blocks").cast("int")
    rank = F.col("rank") - 1
    slots = schedule.select(
        "source",
        "slot",
        epoch.alias("epoch"),
        (F.col("block") % F.col("blocks")).alias("block"),
    )
    doc_blocks = ranked.withColumn("block", integer_divide(rank, block_rows))
    assignments = doc_blocks.join(slots.hint("shuffle_hash"), ["source", "block"])
    position = F.col("slot") * block_rows + rank % block_rows
    return assignments.select(
        "source", "draw", "epoch", "slot", position.alias("position")
    )
