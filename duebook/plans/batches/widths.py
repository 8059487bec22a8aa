"""Load job results into tables that enforce column width constraints."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.defaults import PROCESS_DATE
from duebook.errors import ValueTooWideError
from duebook.functions.rules import any_of
from duebook.operators.constraints import width_violation_exprs
from duebook.operators.mutations import union_all
from duebook.plans.credentials.derivation import CREDENTIALS, derive_credentials
from duebook.plans.loyalty.scoring import POINTS, score_all_customers
from duebook.plans.workload.assignment import ASSIGNMENTS, build_numbered_assignments
from duebook.sources.schemas import Table
from duebook.sources.scratch import materialize_and_measure, scratch_scope
from duebook.sources.tables import Source, Sources
from duebook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def reload_with_width_constraints(
    warehouse: Warehouse, table: Table, df: DataFrame
) -> None:
    """Reload a table, enforcing its column widths on this and all later writes. Values are never truncated."""
    with warehouse.release() as release:
        release.enforce_widths(table)
        release.reload(table, df)


def declared_widths_load(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: date = PROCESS_DATE,
) -> DataFrame:
    """Load points, credentials and assignments with width constraints, and summarise each load attempt.

    Each table is loaded twice: first with only the valid rows, then with all rows. If the second load is rejected,
    the table keeps the first load and the summary lists the columns that violate their constraints.
    """
    sources = Sources.of(spark, source)
    warehouse = Warehouse(spark, output)
    year = as_of.year - 1
    summary_dfs = []
    with scratch_scope(spark):
        results = [
            (POINTS, score_all_customers(sources, year)),
            (CREDENTIALS, derive_credentials(sources.employees, as_of)),
            (ASSIGNMENTS, build_numbered_assignments(sources, year)[0]),
        ]
        for table, result_df in results:
            is_valid = ~any_of(width_violation_exprs(table, table.widths).values())
            df, counts = materialize_and_measure(
                result_df,
                table.name,
                {"fit": F.count_if(is_valid), "all": F.count("*")},
            )
            summary_dfs.append(
                _summarise_load_attempt(
                    warehouse, table, df.filter(is_valid), 1, counts["fit"]
                )
            )
            summary_dfs.append(
                _summarise_load_attempt(warehouse, table, df, 2, counts["all"])
            )
    return union_all(summary_dfs)


def _summarise_load_attempt(
    warehouse: Warehouse, table: Table, df: DataFrame, load_no: int, input_count: int
) -> DataFrame:
    oversized_count, failed_columns = 0, None
    try:
        reload_with_width_constraints(warehouse, table, df)
    except ValueTooWideError as exc:
        log.warning("load refused: %s", exc)
        oversized_count, failed_columns = exc.rows, ",".join(exc.columns)
    return warehouse.read(table).agg(
        F.lit(table.name).alias("table_name"),
        F.lit(load_no).cast("long").alias("load_no"),
        F.lit(input_count).cast("long").alias("offered_rows"),
        F.lit(oversized_count).cast("long").alias("oversized_rows"),
        F.lit(not oversized_count).alias("accepted"),
        F.lit(failed_columns).cast("string").alias("failed_columns"),
        F.count("*").alias("table_rows"),
    )
