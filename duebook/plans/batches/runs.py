"""Restartable batch runs for the bank and the clinic.

A batch is identified by its process date. Completed jobs are recorded in the output directory's journal
and are skipped on a rerun, whether the previous run was interrupted or finished.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.defaults import PROCESS_DATE
from duebook.functions.money import total
from duebook.plans.deferral.assessment import DEFERRAL_RATES, ProductRate
from duebook.plans.deferral.schedule import apply_deferral_batch
from duebook.plans.fines.late_payers import reload_late_payers
from duebook.plans.fines.pricing import DAILY_RATES
from duebook.plans.loyalty.points import process_loyalty_requests
from duebook.plans.loyalty.scoring import CURRENT_RULE, POINTS, PointsRule
from duebook.plans.workload.assignment import (
    CURRENT_POLICY,
    ServicePolicy,
    recreate_assignments,
)
from duebook.sources.schemas import INSTALMENTS, Table
from duebook.sources.tables import Source, Sources, create_literal_df
from duebook.sources.warehouse import Metrics, Warehouse

CLINIC_SUMMARY = "job string, report_year long, produced_rows long, total long, peak_visits long, published boolean"


def bank_batch_run(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: date = PROCESS_DATE,
    rule: PointsRule = CURRENT_RULE,
    rates: Sequence[ProductRate] = DEFERRAL_RATES,
) -> DataFrame:
    """Process the loyalty points requests, then apply the deferrals, and summarise the published tables."""
    sources = Sources.of(spark, source)
    warehouse = Warehouse(spark, output)
    loyalty_run_id = f"bank/{as_of}/loyalty"
    deferral_run_id = f"bank/{as_of}/deferral"
    loyalty_metrics = warehouse.journal.get(loyalty_run_id) or process_loyalty_requests(
        sources, warehouse, rule, loyalty_run_id
    )
    deferral_metrics = warehouse.journal.get(deferral_run_id) or apply_deferral_batch(
        sources, warehouse, as_of, rates, deferral_run_id
    )

    def summarise_job(
        job_name: str, metrics: Metrics, table: Table, amount_column: str
    ) -> DataFrame:
        counts = {"requests": metrics["accepted"] + metrics["rejected"], **metrics}
        return warehouse.read(table).agg(
            F.lit(job_name).alias("job"),
            *(
                F.lit(counts[name]).cast("long").alias(name)
                for name in ("requests", "accepted", "rejected")
            ),
            F.count("*").alias("table_rows"),
            total(amount_column).alias("total_amount"),
        )

    return summarise_job(
        "loyalty", loyalty_metrics, POINTS, "monto_pesos_todosuma"
    ).unionByName(
        summarise_job("deferral", deferral_metrics, INSTALMENTS, "valor_cuota")
    )


def clinic_batch_run(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: date = PROCESS_DATE,
    daily_rates: Mapping[str, int] = DAILY_RATES,
    policy: ServicePolicy = CURRENT_POLICY,
) -> DataFrame:
    """Reload last year's fines, then recreate the doctors' assignments, and report each job's status.

    If assignments fail validation, the fines are not rolled back and the assignments are retried on the next run.
    """
    sources = Sources.of(spark, source)
    warehouse = Warehouse(spark, output)
    year = as_of.year - 1
    fines_run_id = f"clinic/{as_of}/fines"
    assignments_run_id = f"clinic/{as_of}/assignments"

    def is_published(run_id: str) -> bool:
        return warehouse.journal.get(run_id, {}).get("published", False)

    if not is_published(fines_run_id):
        reload_late_payers(sources, warehouse, year, daily_rates, fines_run_id)
    if not is_published(assignments_run_id):
        recreate_assignments(sources, warehouse, year, policy, assignments_run_id)

    journal = warehouse.journal
    metric_names = ("report_year", "rows", "total", "peak", "published")
    metrics_by_job = {
        "fines": journal[fines_run_id],
        "assignments": journal[assignments_run_id],
    }
    return create_literal_df(
        spark,
        [
            (job_name, *map(metrics.get, metric_names))
            for job_name, metrics in metrics_by_job.items()
        ],
        CLINIC_SUMMARY,
    )
