"""Jobs that store and export the clinic's fines."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from duebook.defaults import ACCREDITATION_YEAR
from duebook.functions.dates import year_of
from duebook.functions.money import total
from duebook.operators.ordering import number_rows
from duebook.plans.fines.pricing import (
    DAILY_RATES,
    compute_all_fines,
    compute_fines_for_year,
)
from duebook.sources.schemas import BIGINT, TEXT, TIME, Table
from duebook.sources.tables import Source, Sources
from duebook.sources.warehouse import Metrics, Warehouse

log = logging.getLogger(__name__)

LATE_PAYERS = Table(
    "pago_moroso",
    {
        "pac_run": BIGINT,
        "pac_dv_run": TEXT,
        "pac_nombre": TEXT,
        "ate_id": BIGINT,
        "fecha_venc_pago": TIME,
        "fecha_pago": TIME,
        "dias_morosidad": BIGINT,
        "especialidad_atencion": TEXT,
        "monto_multa": BIGINT,
    },
)

FINES_HISTORY = Table(
    "fines_history",
    {
        "report_year": BIGINT,
        "ate_id": BIGINT,
        "pac_run": BIGINT,
        "fecha_venc_pago": TIME,
        "fecha_pago": TIME,
        "dias_morosidad": BIGINT,
        "monto_multa": BIGINT,
    },
)


def reload_late_payers(
    sources: Sources,
    warehouse: Warehouse,
    year: int,
    daily_rates: Mapping[str, int],
    run: str,
) -> Metrics:
    """Overwrite the late-payer table with a year's fines, keeping its schema, and record metrics under `run`."""
    with warehouse.release() as release:
        fines = compute_fines_for_year(sources, year, daily_rates).select(
            *LATE_PAYERS.columns
        )
        write_metrics = release.reload(
            LATE_PAYERS, fines, {"total": total("monto_multa")}
        )
        metrics = {"report_year": year, **write_metrics, "published": True}
        release.record(run, metrics)
    log.info("fines for %(report_year)d: %(rows)d rows written", metrics)
    return metrics


def late_payment_fines(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    accreditation_year: int = ACCREDITATION_YEAR,
    daily_rates: Mapping[str, int] = DAILY_RATES,
) -> DataFrame:
    """Compute late-payment fines for the year before the accreditation and reload the late-payer table.

    If a patient's age matches multiple discount bands, the job fails and leaves the existing table unchanged.
    """
    warehouse = Warehouse(spark, output)
    year = accreditation_year - 1
    reload_late_payers(
        Sources.of(spark, source), warehouse, year, daily_rates, run=f"fines/{year}"
    )
    return warehouse.read(LATE_PAYERS)


def late_payment_listing(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    accreditation_year: int = ACCREDITATION_YEAR,
    daily_rates: Mapping[str, int] = DAILY_RATES,
) -> DataFrame:
    """Export a numbered listing of late payers, ordered by due time and patient name.

    Reading the exported files in filename order preserves the row order.
    """
    fines = compute_fines_for_year(
        Sources.of(spark, source), accreditation_year - 1, daily_rates
    )
    lines = fines.select(
        "fecha_venc_pago",
        "pac_nombre",
        "pac_run",
        "ate_id",
        "fecha_pago",
        "monto_multa",
    )
    listing = number_rows(
        lines, ["fecha_venc_pago", "pac_nombre", "ate_id", "fecha_pago"], "line_no"
    )
    return Warehouse(spark, output).publish(
        Table.of("late_payment_listing", listing.schema), listing
    )


def rebuild_fines_history(
    sources: Sources,
    warehouse: Warehouse,
    year: int | None = None,
    daily_rates: Mapping[str, int] = DAILY_RATES,
) -> None:
    """Rebuild the full fines history or, if `year` is given, overwrite only that payment year's partition."""
    if year is None:
        fines = compute_all_fines(sources, daily_rates)
        years = None
    else:
        fines = compute_fines_for_year(sources, year, daily_rates)
        years = [year]
    fines_with_year = fines.withColumn("report_year", year_of("fecha_pago"))
    with warehouse.release() as release:
        release.replace_partitions(FINES_HISTORY, fines_with_year, "report_year", years)


def fines_backfill(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    accreditation_year: int = ACCREDITATION_YEAR,
    daily_rates: Mapping[str, int] = DAILY_RATES,
) -> DataFrame:
    """Backfill all payment years if the fines history does not exist, then rebuild the reporting year."""
    sources = Sources.of(spark, source)
    warehouse = Warehouse(spark, output)
    if not warehouse.snapshot().has(FINES_HISTORY):
        rebuild_fines_history(sources, warehouse, daily_rates=daily_rates)
    rebuild_fines_history(sources, warehouse, accreditation_year - 1, daily_rates)
    return warehouse.read(FINES_HISTORY)
