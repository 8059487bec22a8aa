"""Approximate visit statistics from fixed-size sketches, computed in one scan without shuffling raw ids."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.dates import year_of
from duebook.functions.rules import lookup_by_position
from duebook.sources.tables import Source, Sources

# A frequent-items sketch that tracks m ids has an error of at most 3.5 / m of the row count. A capacity
# of this factor times 1 / min_share keeps the error below a tenth of min_share.
SKETCH_CAPACITY_FACTOR = 35

# A large scan produces too many sketches for one task to merge, so this many tasks do a partial merge first.
SKETCH_MERGE_TASKS = 256


def approx_distinct_patients(
    spark: SparkSession, source: Source, *, precision_bits: int = 14
) -> DataFrame:
    """Estimate the number of distinct patients per specialty, by year and overall.

    Subtotals merge the HyperLogLog sketches of the detail rows, so a patient counts once at every
    level. The standard error is 1.04 / sqrt(2 ** `precision_bits`), 0.8% by default.
    """
    visits = Sources.of(spark, source).visits.dropna(
        subset=["esp_id", "pac_run", "fecha_atencion"]
    )
    sketches = visits.groupBy(
        "esp_id", year_of("fecha_atencion").alias("visit_year")
    ).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg("pac_run", precision_bits).alias("sketch"),
    )
    return (
        sketches.cube("esp_id", "visit_year")
        .agg(
            lookup_by_position(
                ["detail", "specialty", "year", "total"], F.grouping_id() + 1
            ).alias("level"),
            F.sum("rows").alias("visits"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("patients"),
        )
        .select("level", "esp_id", "visit_year", "visits", "patients")
    )


def approx_frequent_visit_keys(
    spark: SparkSession, source: Source, *, min_share: float = 0.0075
) -> DataFrame:
    """Find patient and doctor ids whose estimated share of a year's visits is at least `min_share`.

    These hot keys are shared ids, such as the walk-in patient or an on-call team, and they distort the peak workload.
    """
    # At most 1 / min_share ids can reach the threshold; add one because the sketch counts null as an id.
    top_k = ceil(1 / min_share) + 1
    max_items_tracked = F.lit(top_k * SKETCH_CAPACITY_FACTOR)

    def build_sketch(column: str) -> Column:
        return F.call_function(
            "approx_top_k_accumulate", column, max_items_tracked
        ).alias(column)

    def estimate_top_k(column: str) -> Column:
        merged = F.call_function("approx_top_k_combine", column, max_items_tracked)
        return F.call_function("approx_top_k_estimate", merged, F.lit(top_k)).alias(
            column
        )

    id_cols = ["pac_run", "med_run"]
    dated_visits = Sources.of(spark, source).visits.filter(
        F.isnotnull("fecha_atencion")
    )
    return (
        dated_visits.withColumn("share", F.spark_partition_id() % SKETCH_MERGE_TASKS)
        .groupBy(year_of("fecha_atencion").alias("visit_year"), "share")
        .agg(F.count("*").alias("rows"), *map(build_sketch, id_cols))
        .groupBy("visit_year")
        .agg(F.sum("rows").alias("year_visits"), *map(estimate_top_k, id_cols))
        .unpivot(["visit_year", "year_visits"], id_cols, "column_name", "frequent")
        .select(
            "visit_year",
            "column_name",
            "year_visits",
            F.inline("frequent").alias("id_value", "est_visits"),
        )
        .filter(
            F.isnotnull("id_value")
            & (F.col("est_visits") >= F.col("year_visits") * min_share)
        )
        .select("visit_year", "column_name", "id_value", "year_visits", "est_visits")
    )
