"""Reports on the doctor workloads that determine community service assignments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.defaults import PROCESS_DATE
from duebook.functions.dates import in_calendar_year, year_of
from duebook.functions.money import or_zero, total, integer_divide
from duebook.functions.rules import first_match
from duebook.operators.lookups import join_code_list, global_aggregate, join_aggregates
from duebook.operators.skew import lookup_join
from duebook.plans.workload.assignment import (
    CURRENT_POLICY,
    ServicePolicy,
    unit_doctors,
    filter_visits_by_year,
)
from duebook.sources.scratch import materialize_and_measure, materialize_if_large
from duebook.sources.tables import Source, Sources


def yearly_workloads(visits: DataFrame) -> DataFrame:
    """Compute `visits` and `last_visit` per `visit_year` and doctor id, including unknown ids. Supports streaming."""
    dated_visits = visits.filter(F.isnotnull("fecha_atencion"))
    return dated_visits.groupBy(
        year_of("fecha_atencion").alias("visit_year"), "med_run"
    ).agg(F.count("*").alias("visits"), F.max("fecha_atencion").alias("last_visit"))


def doctor_workload_peaks(spark: SparkSession, source: Source) -> DataFrame:
    """Find each year's peak workload, the peak among known doctors, and how many doctors are below the overall peak.

    Doctors are first aggregated into a workload histogram. With n visits there are fewer than sqrt(2n)
    distinct workloads, which keeps each year's window partition small.
    """
    sources = Sources.of(spark, source)
    doctors = join_code_list(
        sources.doctors,
        sources.units.withColumn("in_unit", F.lit(True)),
        "uni_id",
        "left",
    )
    histogram = (
        yearly_workloads(sources.visits)
        .join(doctors.withColumn("known", F.lit(True)), "med_run", "left")
        .groupBy("visit_year", "visits")
        .agg(
            F.count("*").alias("ids"),
            F.count("known").alias("known"),
            F.count("in_unit").alias("in_unit"),
        )
        .withColumn("top", F.max("visits").over(Window.partitionBy("visit_year")))
    )
    visits = F.col("visits")
    id_count = F.col("ids")
    at_peak = F.col("visits") == F.col("top")
    yearly_stats = histogram.groupBy("visit_year").agg(
        F.sum(visits * id_count).alias("visits"),
        F.max("top").alias("peak"),
        total(F.when(at_peak, id_count)).alias("peak_holders"),
        or_zero(F.max(F.when(F.col("known") > 0, visits))).alias("known_peak"),
        total(F.when(at_peak, F.col("in_unit"))).alias("busiest"),
        F.sum("in_unit").alias("active"),
    )
    doctor_count = global_aggregate(unit_doctors(sources), F.count("*"))
    count_exprs = {
        "doctors_below": doctor_count - F.col("busiest"),
        "doctors_idle": doctor_count - F.col("active"),
    }
    return yearly_stats.withColumns(count_exprs).drop("busiest", "active")


def doctor_workload_rank(
    spark: SparkSession, source: Source, *, as_of: date = PROCESS_DATE
) -> DataFrame:
    """Rank all doctors within their unit by last year's visits, with their share and the unit's median.

    Ranks and medians are computed from a workload histogram to avoid sorting a whole unit in one task.
    """
    sources = Sources.of(spark, source)
    agg_exprs = {"visits": F.count("*"), "patients": F.count_distinct("pac_run")}
    doctors = unit_doctors(sources).select("med_run", "uni_id")
    last_year_visits = filter_visits_by_year(sources.visits, as_of.year - 1)
    workloads = materialize_if_large(
        join_aggregates(doctors, last_year_visits, "med_run", agg_exprs, unique=True),
        "workloads",
    )

    unit_window = Window.partitionBy("uni_id")
    visits = F.col("visits")
    tie_count = F.col("count")
    running_count = F.col("through")
    unit_size = F.col("size")
    histogram = workloads.groupBy("uni_id", "visits").count()
    histogram = histogram.withColumns(
        {
            "through": F.sum(tie_count).over(unit_window.orderBy(F.desc("visits"))),
            "size": F.sum(tie_count).over(unit_window),
        }
    )

    def get_workload_at(position: Column) -> Column:
        return F.max(F.when(running_count >= position, visits)).over(unit_window)

    rank_stats = histogram.select(
        "uni_id",
        "visits",
        (running_count - tie_count + 1).alias("unit_rank"),
        F.try_divide(visits, F.sum(visits * tie_count).over(unit_window)).alias(
            "unit_share"
        ),
        (
            (
                get_workload_at(integer_divide(unit_size + 1, 2))
                + get_workload_at(integer_divide(unit_size, 2) + 1)
            )
            / 2
        ).alias("unit_median"),
    )
    ranked = lookup_join(workloads, rank_stats, ["uni_id", "visits"])
    return ranked.select(*workloads.columns, "unit_rank", "unit_share", "unit_median")


def community_service_changes(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = PROCESS_DATE,
    policy: ServicePolicy = CURRENT_POLICY,
) -> DataFrame:
    """List the doctors whose assignment was added, removed or moved since the previous year's run."""
    sources = Sources.of(spark, source)
    visit_date = F.col("fecha_atencion")
    run_filters = {
        "before": in_calendar_year(visit_date, as_of.year - 2),
        "after": in_calendar_year(visit_date, as_of.year - 1),
    }
    visit_counts = (
        sources.visits.filter(run_filters["before"] | run_filters["after"])
        .groupBy("med_run")
        .agg(*(F.count_if(in_year).alias(run) for run, in_year in run_filters.items()))
    )
    visit_counts, peaks = materialize_and_measure(
        visit_counts, "workloads", {run: or_zero(F.max(run)) for run in run_filters}
    )

    visit_exprs = {f"visits_{run}": or_zero(run) for run in run_filters}
    destination_exprs = {
        f"destination_{run}": F.when(
            or_zero(run) < peaks[run], policy.destination(or_zero(run))
        )
        for run in run_filters
    }
    before = F.col("destination_before")
    after = F.col("destination_after")
    change_type = first_match(
        [(before.isNull(), "added"), (after.isNull(), "removed")], "moved"
    )
    return (
        unit_doctors(sources)
        .join(visit_counts, "med_run", "left")
        .withColumns(visit_exprs | destination_exprs)
        .filter(~before.eqNullSafe(after))
        .select(
            "med_run",
            change_type.alias("change_type"),
            *visit_exprs,
            *destination_exprs,
        )
    )
