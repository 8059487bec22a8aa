"""Age discount band revisions and schema migration of the late-payer table."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.errors import OverlappingBandsError, SchemaMismatchError
from duebook.functions.money import total
from duebook.operators.mutations import union_all
from duebook.plans.fines.late_payers import LATE_PAYERS
from duebook.plans.fines.pricing import (
    DAILY_RATES,
    compute_fines_for_year,
    get_visits_with_age,
    with_age_discount,
)
from duebook.sources.schemas import AGE_BANDS, BIGINT, PERCENT, Table
from duebook.sources.tables import Source, Sources, create_literal_df
from duebook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

VISIT_DISCOUNTS = Table(
    "visit_discounts",
    {"ate_id": BIGINT, "age": BIGINT, "porcentaje_descto": PERCENT},
    ("ate_id",),
)

COLUMNS_WITHOUT_YEAR = tuple(LATE_PAYERS.columns)
COLUMNS_WITH_YEAR = (*COLUMNS_WITHOUT_YEAR, "report_year")


@dataclass(frozen=True)
class DiscountBand:
    """A `percent` discount on fines for ages from `lowest` to `highest`, inclusive."""

    lowest: int
    highest: int
    percent: Decimal


@dataclass(frozen=True)
class LoadSpec:
    """The payment `year` and `columns` of a fines load. The table schema can change only if `recreate` is set."""

    year: int
    columns: tuple[str, ...] = COLUMNS_WITHOUT_YEAR
    recreate: bool = False


# Adds `report_year`. New-schema loads are rejected before the migration; old-schema loads still work after it.
REPORT_YEAR_MIGRATION = (
    LoadSpec(2021, recreate=True),
    LoadSpec(2022, COLUMNS_WITHOUT_YEAR[::-1]),
    LoadSpec(2023, COLUMNS_WITH_YEAR),
    LoadSpec(2023, COLUMNS_WITH_YEAR, recreate=True),
    LoadSpec(2024),
)


def revise_discount_bands(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    added: Sequence[DiscountBand] = (),
) -> DataFrame:
    """Write the patient age and discount for every visit, using the clinic's bands plus the `added` ones.

    If any age matches multiple bands, raise an error listing those ages and leave the stored table unchanged.
    """
    sources = Sources.of(spark, source)
    bands = sources.age_bands.unionByName(
        create_literal_df(spark, map(astuple, added), AGE_BANDS.schema)
    )
    ambiguous_age = F.when(F.col("bands") > 1, F.col("age"))
    metric_exprs = {
        "visits": F.count(ambiguous_age),
        "ages": F.sort_array(F.collect_set(ambiguous_age)),
    }
    with Warehouse(spark, output).release() as release:
        metrics = release.replace(
            VISIT_DISCOUNTS,
            with_age_discount(get_visits_with_age(sources), bands),
            metric_exprs,
        )
        if metrics["visits"]:
            raise OverlappingBandsError(metrics["visits"], list(metrics["ages"]))
    return release.read(VISIT_DISCOUNTS)


def fines_table_migration(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    loads: Sequence[LoadSpec] = REPORT_YEAR_MIGRATION,
    daily_rates: Mapping[str, int] = DAILY_RATES,
) -> DataFrame:
    """Apply a sequence of loads to the late-payer table and report its state after each.

    A reload incompatible with the stored schema is rejected and logged with its columns; later loads still run.
    """
    sources = Sources.of(spark, source)
    warehouse = Warehouse(spark, output)
    reports = []
    for load_no, load in enumerate(loads, 1):
        fines = compute_fines_for_year(sources, load.year, daily_rates).withColumn(
            "report_year", F.lit(load.year).cast("long")
        )
        accepted = _try_load(warehouse, fines.select(*load.columns), load.recreate)
        table = warehouse.snapshot().tables.get(LATE_PAYERS.name, LATE_PAYERS)
        report = warehouse.read(table).agg(
            F.lit(load_no).cast("long").alias("load_no"),
            F.lit(accepted).alias("accepted"),
            F.lit(",".join(table.columns)).alias("table_columns"),
            F.count("*").alias("table_rows"),
            F.count(
                "report_year" if "report_year" in table.columns else F.lit(None)
            ).alias("rows_with_year"),
            total("monto_multa").alias("fines"),
        )
        reports.append(report)
    return union_all(reports)


def _try_load(warehouse: Warehouse, df: DataFrame, recreate: bool) -> bool:
    try:
        if recreate:
            warehouse.publish(Table.of(LATE_PAYERS.name, df.schema), df)
        else:
            warehouse.reload(LATE_PAYERS, df)
    except SchemaMismatchError as error:
        log.warning("reload refused: %s", error)
        return False
    return True
