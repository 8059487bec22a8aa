"""Jobs that maintain the loyalty points tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.defaults import PROCESS_DATE
from duebook.functions.dates import year_of
from duebook.operators.constraints import checksum
from duebook.operators.ordering import sort_for_output
from duebook.plans.loyalty.scoring import (
    CURRENT_RULE,
    POINTS,
    PointsRule,
    members,
    resolve_requests,
    score_all_customers,
    score_customer_years,
    yearly_borrowing,
)
from duebook.plans.requests import (
    accepted,
    outcome_count_exprs,
    rejected,
    define_rejects_table,
)
from duebook.sources.schemas import BIGINT, LOYALTY_REQUESTS, Table
from duebook.sources.scratch import materialize, materialize_and_measure, scratch_scope
from duebook.sources.tables import Source, Sources
from duebook.sources.warehouse import Metrics, Warehouse

log = logging.getLogger(__name__)

LOYALTY_REJECTS = define_rejects_table("loyalty_rejects", LOYALTY_REQUESTS)

POINTS_HISTORY = Table(
    "points_history",
    dict.fromkeys(
        ["nro_cliente", "loan_year", "loans", "amount", "points", "points_to_date"],
        BIGINT,
    ),
    key=("nro_cliente", "loan_year"),
)


def loyalty_points(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: date = PROCESS_DATE,
    rule: PointsRule = CURRENT_RULE,
    enforce_widths: bool = False,
) -> DataFrame:
    """Compute every customer's points for the previous year's borrowing.

    Upserts the scores into the points table and returns that table sorted by customer number.
    With `enforce_widths`, this run and all later ones fail if a value exceeds its column width.
    """
    with Warehouse(spark, output).release() as release:
        if enforce_widths:
            release.enforce_widths(POINTS)
        release.merge(
            POINTS, score_all_customers(Sources.of(spark, source), as_of.year - 1, rule)
        )
    return sort_for_output(release.read(POINTS), "nro_cliente")


def loyalty_request_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the matching customer for each points request, or the reason it has no unique match."""
    sources = Sources.of(spark, source)
    return resolve_requests(sources.loyalty_requests, sources).select(
        "request_id", "matches", "outcome", "nro_cliente"
    )


def loyalty_points_upsert(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: date = PROCESS_DATE,
    rule: PointsRule = CURRENT_RULE,
) -> DataFrame:
    """Score customers with a points request, upsert their scores into the points table and return that table.

    Unmatched or ambiguous requests are stored with a rejection reason and do not affect the points table.
    """
    warehouse = Warehouse(spark, output)
    process_loyalty_requests(
        Sources.of(spark, source), warehouse, rule, run=f"loyalty/{as_of}"
    )
    return warehouse.read(POINTS)


def process_loyalty_requests(
    sources: Sources, warehouse: Warehouse, rule: PointsRule, run: str
) -> Metrics:
    """Process requests in one batch per year, oldest first, and record the outcome counts under `run`.

    A request is scored on the year before it was made. Each batch is committed with a checksum of its
    rows. An interrupted run resumes from the first batch that is incomplete or has since changed.
    """
    checkpoint_key = f"{run}/progress"
    request_year = year_of("requested_at")
    with scratch_scope(warehouse.spark):
        resolved = resolve_requests(sources.loyalty_requests, sources)
        metric_exprs = {
            **outcome_count_exprs(),
            "years": F.sort_array(F.collect_set(request_year)),
        }
        outcomes, metrics = materialize_and_measure(resolved, "outcomes", metric_exprs)
        customer_years = (
            accepted(outcomes)
            .select("nro_cliente", (request_year - 1).alias("loan_year"))
            .distinct()
        )
        scores = materialize(
            score_customer_years(customer_years, sources, rule), "scores"
        )

        # Safe to collect: only one row per calendar year.
        checksums_by_year = dict(
            scores.groupBy("loan_year").agg(checksum(POINTS.columns)).collect()
        )
        batches = [[year, checksums_by_year.get(year - 1)] for year in metrics["years"]]
        committed_batches = warehouse.journal.get(checkpoint_key, {}).get("batches", [])
        for batch_number, (year, _) in enumerate(batches, 1):
            if batches[:batch_number] != committed_batches[:batch_number]:
                with warehouse.release() as release:
                    release.merge(POINTS, scores.filter(F.col("loan_year") == year - 1))
                    release.record(checkpoint_key, {"batches": batches[:batch_number]})
        with warehouse.release() as release:
            release.replace(LOYALTY_REJECTS, rejected(outcomes))
            release.record(run, metrics)
            release.forget(checkpoint_key)
    log.info("points requests: %(accepted)d accepted, %(rejected)d rejected", metrics)
    return metrics


def loyalty_points_backfill(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    years: Sequence[int] | None = None,
    rule: PointsRule = CURRENT_RULE,
) -> DataFrame:
    """Backfill the points history for every borrowing year, with each customer's running total.

    The history is partitioned by year. With `years`, partitions before the earliest given year are preserved.
    That year and all later ones are overwritten, because their running totals include its points.
    """
    sources = Sources.of(spark, source)
    history = (
        yearly_borrowing(sources.loans)
        .join(members(sources), "nro_cliente")
        .withColumn("points", rule.points(F.col("amount")))
        .withColumn(
            "points_to_date",
            F.sum("points").over(
                Window.partitionBy("nro_cliente").orderBy("loan_year")
            ),
        )
    )
    with Warehouse(spark, output).release() as release:
        if years:
            known_years = release.read(POINTS_HISTORY).select("loan_year")
            known_years = known_years.union(
                sources.loans.select(year_of("fecha_otorga_cred"))
            ).distinct()
            years = [
                year
                for (year,) in known_years.filter(
                    F.col("loan_year") >= min(years)
                ).collect()
            ]
        if years is not None:
            history = history.filter(F.col("loan_year").isin(list(years)))
        release.replace_partitions(POINTS_HISTORY, history, "loan_year", years)
    return release.read(POINTS_HISTORY)
