"""Publish the results of the five jobs as catalog tables."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.defaults import PROCESS_DATE
from duebook.errors import Refusal, SchemaMismatchError
from duebook.operators.constraints import profile_columns
from duebook.operators.mutations import union_all
from duebook.plans.credentials.derivation import CREDENTIALS
from duebook.plans.credentials.issuing import employee_credentials
from duebook.plans.deferral.schedule import instalment_deferral
from duebook.plans.fines.late_payers import LATE_PAYERS, late_payment_fines
from duebook.plans.loyalty.points import loyalty_points
from duebook.plans.loyalty.scoring import POINTS
from duebook.plans.workload.assignment import (
    ASSIGNMENTS,
    CURRENT_POLICY,
    recreate_assignments,
)
from duebook.session import run_concurrently
from duebook.sources.named_tables import Database, CatalogTable
from duebook.sources.schemas import INSTALMENTS, Table
from duebook.sources.tables import Source, Sources
from duebook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def named_tables_publish(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    database: str = "duebook",
    as_of: date = PROCESS_DATE,
) -> DataFrame:
    """Run the five jobs, recreate their tables in a catalog database, and profile every published column.

    Each job keeps its state in its own subdirectory of `output`. If assignments fail validation, their table is empty.
    Credentials are inserted by position, where a missing column would silently shift values, so the run also
    verifies that their table rejects an insert with too few columns.
    """
    sources = Sources.of(spark, source)
    output_dir = Warehouse(spark, output).folder
    target_db = Database(spark, database, f"{output_dir}/named")
    jobs = [
        (POINTS, partial(loyalty_points, as_of=as_of)),
        (INSTALMENTS, partial(instalment_deferral, as_of=as_of)),
        (CREDENTIALS, partial(employee_credentials, as_of=as_of)),
        (LATE_PAYERS, partial(late_payment_fines, accreditation_year=as_of.year)),
        (ASSIGNMENTS, partial(_get_validated_assignments, year=as_of.year - 1)),
    ]

    def publish_table(table: Table, job: partial[DataFrame]) -> DataFrame:
        result_df = job(spark, sources, f"{output_dir}/{table.name}")
        catalog_table = target_db.table(table.name)
        with target_db.recreating(table) as new_table:
            if table is CREDENTIALS:
                new_table.insert_by_position(result_df)
            else:
                new_table.insert_by_name(result_df.select(result_df.columns[::-1]))
        if table is CREDENTIALS:
            _assert_insert_rejected(
                catalog_table, result_df.select(result_df.columns[:-1])
            )
        rejected_inserts = (
            F.lit(table is CREDENTIALS).cast("long").alias("refused_inserts")
        )
        return profile_columns(catalog_table.read()).select(
            F.lit(table.name).alias("table_name"), "*", rejected_inserts
        )

    return union_all(
        run_concurrently(spark, *(partial(publish_table, *args) for args in jobs))
    )


def _get_validated_assignments(
    spark: SparkSession, sources: Sources, output: str, *, year: int
) -> DataFrame:
    assignments_df, metrics = recreate_assignments(
        sources, Warehouse(spark, output), year, CURRENT_POLICY, f"assignments/{year}"
    )
    return assignments_df if metrics["published"] else assignments_df.limit(0)


def _assert_insert_rejected(table: CatalogTable, df: DataFrame) -> None:
    try:
        table.insert_by_position(df)
    except SchemaMismatchError as exc:
        log.warning("insert refused: %s", exc)
    else:
        raise Refusal(f"{table.name} took rows that lack a column")
