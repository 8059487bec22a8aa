"""Apply a batch of deferrals to the instalment table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.defaults import PROCESS_DATE
from duebook.functions.dates import try_add_months
from duebook.functions.money import try_with_interest
from duebook.operators.lookups import ACCEPTED
from duebook.operators.mutations import align_by_name, insert_by_name, update_by_key
from duebook.operators.sequences import BLOCK_BITS, explode_by_count
from duebook.plans.deferral.assessment import (
    DEFERRAL_RATES,
    LAST_INSTALMENT_ALIASES,
    ProductRate,
    assess_requests,
)
from duebook.plans.deferral.ledger import (
    APPENDED_INSTALMENTS,
    WAIVERS,
    read_live_instalments,
    unarchive_changed_loans,
    store_live_instalments,
    apply_waivers,
)
from duebook.plans.requests import (
    accepted,
    outcome_count_exprs,
    rejected,
    define_rejects_table,
    undecided,
)
from duebook.session import run_concurrently
from duebook.sources.schemas import (
    BIGINT,
    DEFERRAL_REQUESTS,
    INSTALMENTS,
    LOAN_ID_COLUMN,
    TEXT,
    Table,
)
from duebook.sources.scratch import materialize_and_measure, scratch_scope
from duebook.sources.tables import Source, Sources
from duebook.sources.warehouse import Metrics, Release, Warehouse

log = logging.getLogger(__name__)

DEFERRAL_REJECTS = Table(
    "deferral_rejects", {**DEFERRAL_REQUESTS.columns, "reason": TEXT, "run_no": BIGINT}
)
APPLIED_DEFERRALS = Table(
    "deferrals_applied", DEFERRAL_REQUESTS.columns, DEFERRAL_REQUESTS.key
)
OUT_OF_RANGE_DEFERRALS = define_rejects_table(
    "deferrals_out_of_range", DEFERRAL_REQUESTS
)


def waiver_update_exprs() -> dict[str, Column]:
    """Return expressions that mark an instalment as paid in full on its due date, overwriting any prior payment."""
    return {
        "fecha_pago_cuota": F.col("fecha_venc_cuota"),
        "monto_pagado": F.col("valor_cuota"),
        "saldo_por_pagar": F.lit(0).cast("long"),
    }


def new_instalments(deferrals: DataFrame, *, spread: bool = False) -> DataFrame:
    """Generate each accepted request's monthly instalments after the last one, all at its value plus interest.

    A value or due date that overflows its type is null; see `out_of_range`.
    """
    return explode_by_count(
        deferrals, F.col("new_instalments"), "step", spread=spread
    ).select(
        LOAN_ID_COLUMN,
        (F.col("last_nro_cuota") + F.col("step")).alias("nro_cuota"),
        try_add_months(F.col("last_due"), F.col("step")).alias("fecha_venc_cuota"),
        try_with_interest(F.col("last_value"), F.col("rate")).alias("valor_cuota"),
    )


def out_of_range(value: Column, final_due: Column) -> Column:
    """Flag requests whose new rows overflow: the value or due date is null although the last instalment's is not."""
    has_overflow = (value.isNull() & F.isnotnull("last_value")) | (
        final_due.isNull() & F.isnotnull("last_due")
    )
    return (F.col("new_instalments") > 0) & has_overflow


def limit_violation_count_exprs() -> dict[str, Column]:
    """Return aggregates that count requests that are `out_of_range` or too `long` to explode in a single task."""
    return {
        "out_of_range": F.count_if("out_of_range"),
        "long": F.count_if(F.col("new_instalments") > 1 << BLOCK_BITS),
    }


def report_out_of_range(requests: DataFrame, count: int) -> DataFrame:
    """Log the number of `out_of_range` requests and return them with a `reason` column for storage."""
    log.log(
        logging.WARNING if count else logging.INFO,
        "deferral requests out of range: %d",
        count,
    )
    return requests.filter("out_of_range").withColumn("reason", F.lit("out_of_range"))


def waived_instalments(deferrals: DataFrame) -> DataFrame:
    """Return the last instalments waived by accepted requests, with their updated values."""
    originals = (
        deferrals.filter("waived")
        .select(LOAN_ID_COLUMN, *LAST_INSTALMENT_ALIASES.values())
        .toDF(LOAN_ID_COLUMN, *LAST_INSTALMENT_ALIASES)
    )
    return originals.withColumns(waiver_update_exprs())


def waive_last_instalments(instalments: DataFrame, deferrals: DataFrame) -> DataFrame:
    """Apply the accepted requests' waivers to the instalments."""
    waived_keys = deferrals.filter("waived").select(
        LOAN_ID_COLUMN, F.col("last_nro_cuota").alias("nro_cuota")
    )
    return update_by_key(
        instalments, waived_keys, INSTALMENTS.key, waiver_update_exprs()
    )


def apply_deferrals(instalments: DataFrame, deferrals: DataFrame) -> DataFrame:
    """Apply accepted requests to the instalment table, flagging inserted rows with `is_new`."""
    existing = waive_last_instalments(instalments, deferrals).withColumn(
        "is_new", F.lit(False)
    )
    return insert_by_name(
        existing, new_instalments(deferrals).withColumn("is_new", F.lit(True))
    )


def instalment_deferral(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: date = PROCESS_DATE,
    rates: Sequence[ProductRate] = DEFERRAL_RATES,
) -> DataFrame:
    """Extend the requested loans, waive repeat borrowers' last instalments and publish the new table.

    Run once per extract with the same output directory. The table is always that extract plus all deferrals so far.
    Each run processes every request that has not been applied yet, and stores rejected requests with their reason.
    """
    warehouse = Warehouse(spark, output)
    apply_deferral_batch(
        Sources.of(spark, source), warehouse, as_of, rates, run=f"deferral/{as_of}"
    )
    return warehouse.read(INSTALMENTS)


def apply_deferral_batch(
    sources: Sources,
    warehouse: Warehouse,
    as_of: date,
    rates: Sequence[ProductRate],
    run: str,
) -> Metrics:
    """Apply pending requests and record metrics for all of the extract's requests under the journal key `run`.

    Reapplying a request would add its instalments and interest twice, so the table and the log of applied requests
    are committed atomically in one release: a request is recorded if and only if it has taken effect. A rerun that
    changes nothing publishes no release.
    """
    with scratch_scope(warehouse.spark), warehouse.release() as release:
        previous_metrics = release.journal.get(run)
        run_number = (
            previous_metrics["run_no"]
            if previous_metrics
            else 1 + sum("run_no" in entry for entry in release.journal.values())
        )
        already_applied_count = _count_already_applied(
            release, sources.deferral_requests
        )
        unarchive_changed_loans(release, sources)
        outcomes, metrics = _assess_pending_requests(release, sources, as_of, rates)
        table_changed = _write_changes(release, sources, outcomes, metrics, run_number)
        run_metrics = {
            "run_no": run_number,
            "accepted": already_applied_count + metrics["accepted"],
            "rejected": metrics["rejected"],
            "out_of_range": metrics["out_of_range"]
            + (previous_metrics["out_of_range"] if previous_metrics else 0),
            "rejects_hash": metrics["rejects_hash"],
        }
        if table_changed or metrics["accepted"] or run_metrics != previous_metrics:
            release.record(run, run_metrics)
        else:
            release.abandon()
    log.info(
        "deferral requests: %(accepted)d accepted, %(rejected)d rejected", run_metrics
    )
    return run_metrics


def _count_already_applied(release: Release, requests: DataFrame) -> int:
    if not release.locations(APPLIED_DEFERRALS):
        return 0
    return (
        release.read(APPLIED_DEFERRALS)
        .join(requests.select("request_id").distinct(), "request_id")
        .count()
    )


def _assess_pending_requests(
    release: Release, sources: Sources, as_of: date, rates: Sequence[ProductRate]
) -> tuple[DataFrame, dict]:
    """Assess pending requests against the live table."""
    requests = undecided(sources.deferral_requests, release, APPLIED_DEFERRALS)
    live_sources = sources.replacing(
        INSTALMENTS, read_live_instalments(release, sources)
    )
    is_accepted = F.col("outcome") == ACCEPTED
    new_value = try_with_interest(F.col("last_value"), F.col("rate"))
    is_out_of_range = is_accepted & out_of_range(
        new_value, try_add_months(F.col("last_due"), F.col("new_instalments"))
    )
    outcomes = assess_requests(requests, live_sources, as_of, rates).withColumn(
        "out_of_range", is_out_of_range
    )
    rejects_hash = F.bit_xor(F.when(~is_accepted, F.xxhash64("request_id", "outcome")))
    return materialize_and_measure(
        outcomes,
        "outcomes",
        {
            **outcome_count_exprs(),
            **limit_violation_count_exprs(),
            "rejects_hash": rejects_hash,
        },
    )


def _write_changes(
    release: Release,
    sources: Sources,
    outcomes: DataFrame,
    metrics: Metrics,
    run_number: int,
) -> bool:
    """Write the live table and this run's records, and return whether the table changed."""
    deferrals = accepted(outcomes)
    run_number_expr = F.lit(run_number).cast("long")
    appended = new_instalments(deferrals, spread=metrics["long"] > 0).withColumn(
        "added_in", run_number_expr
    )
    appended = align_by_name(appended, APPENDED_INSTALMENTS)
    waivers = waived_instalments(deferrals)
    live_instalments = apply_waivers(
        read_live_instalments(release, sources), waivers, sources
    ).unionByName(appended)
    rejects = rejected(outcomes).withColumn("run_no", run_number_expr)
    table_changed, *_ = run_concurrently(
        release.spark,
        partial(
            store_live_instalments,
            release,
            live_instalments,
            changed=metrics["accepted"] > 0,
        ),
        partial(release.append, APPLIED_DEFERRALS, deferrals),
        partial(release.append, APPENDED_INSTALMENTS, appended),
        partial(release.merge, WAIVERS, waivers),
        partial(
            release.replace_partitions,
            DEFERRAL_REJECTS,
            rejects,
            "run_no",
            [run_number],
        ),
    )
    if metrics["out_of_range"]:
        release.append(
            OUT_OF_RANGE_DEFERRALS,
            report_out_of_range(outcomes, metrics["out_of_range"]),
        )
    return table_changed
