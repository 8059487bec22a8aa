"""Jobs that maintain the credentials table. The generated passwords are predictable and not secure."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.defaults import PROCESS_DATE
from duebook.errors import IncompleteRunError
from duebook.functions.dates import start_of_day
from duebook.operators.mutations import align_by_position, union_all
from duebook.plans.credentials.derivation import CREDENTIALS, derive_credentials
from duebook.sources.tables import Source, Sources
from duebook.sources.warehouse import Metrics, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CredentialsRun:
    """Parameters of a credentials run: the process date and an optional inclusive range of employee ids."""

    as_of: date
    id_range: tuple[int, int] | None = None


# A full run, then a run a month later over the employer's usual id range, which no longer covers all employees.
MONTHLY_RUNS = (
    CredentialsRun(date(2024, 5, 15)),
    CredentialsRun(PROCESS_DATE, id_range=(100, 320)),
)


def reload_credentials(
    employees_df: DataFrame,
    warehouse: Warehouse,
    run: CredentialsRun,
    enforce_widths: bool = False,
) -> Metrics:
    """Overwrite the credentials table, keeping its stored schema. Roll back unless the run covers every employee."""
    selected_df = (
        employees_df
        if run.id_range is None
        else employees_df.filter(F.col("id_emp").between(*run.id_range))
    )
    expected_count = employees_df.count()
    with warehouse.release() as release:
        if enforce_widths:
            release.enforce_widths(CREDENTIALS)
        produced_count = release.reload(
            CREDENTIALS, derive_credentials(selected_df, run.as_of)
        )["rows"]
        metrics = {
            "expected_rows": expected_count,
            "produced_rows": produced_count,
            "published": produced_count == expected_count,
        }
        if metrics["published"]:
            release.record(f"credentials/{run.as_of}", metrics)
        else:
            release.abandon()
            log.warning(
                "credentials not published: %d rows for %d employees",
                produced_count,
                expected_count,
            )
    return metrics


def employee_credentials(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: date = PROCESS_DATE,
    id_range: tuple[int, int] | None = None,
    enforce_widths: bool = False,
) -> DataFrame:
    """Derive every employee's login and initial password and reload the table atomically.

    The passwords can be guessed from personal data, so use them for the first sign-in only.
    With `enforce_widths`, this run and all later ones fail if a login or password exceeds its column width.
    """
    warehouse = Warehouse(spark, output)
    run = CredentialsRun(as_of, id_range)
    metrics = reload_credentials(
        Sources.of(spark, source).employees, warehouse, run, enforce_widths
    )
    if not metrics["published"]:
        raise IncompleteRunError(
            "{produced_rows} credentials for {expected_rows} employees".format(
                **metrics
            )
        )
    return warehouse.read(CREDENTIALS)


def employee_credentials_gate(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    runs: Sequence[CredentialsRun] = MONTHLY_RUNS,
) -> DataFrame:
    """Attempt the credentials runs in order and summarise the stored table after each."""
    employees_df = Sources.of(spark, source).employees
    warehouse = Warehouse(spark, output)

    def run_and_summarise(run_no: int, run: CredentialsRun) -> DataFrame:
        metrics = reload_credentials(employees_df, warehouse, run)
        return warehouse.read(CREDENTIALS).agg(
            F.lit(run_no).cast("long").alias("run_no"),
            F.lit(metrics["expected_rows"]).cast("long").alias("expected_rows"),
            F.lit(metrics["produced_rows"]).cast("long").alias("produced_rows"),
            F.lit(metrics["published"]).alias("published"),
            F.count("*").alias("table_rows"),
            F.max(F.right("clave_usuario", F.lit(len("MMYYYY")))).alias("table_period"),
        )

    return union_all(
        [run_and_summarise(run_no, run) for run_no, run in enumerate(runs, start=1)]
    )


def append_missing_credentials(
    employees_df: DataFrame, warehouse: Warehouse, as_of: date
) -> int:
    """Append credentials for employees who have none and return the number of rows appended."""
    with warehouse.release() as release:
        missing_df = employees_df.join(release.read(CREDENTIALS), "id_emp", "left_anti")
        return release.append(
            CREDENTIALS,
            align_by_position(derive_credentials(missing_df, as_of), CREDENTIALS),
        )["rows"]


def credentials_append_new_hires(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: date = PROCESS_DATE,
    first_issue: date = date(2023, 6, 15),
) -> DataFrame:
    """Append credentials for employees who have none, leaving existing credentials unchanged.

    If the table does not exist, it is first backfilled as of `first_issue` for employees hired before that date.
    """
    employees_df = Sources.of(spark, source).employees
    warehouse = Warehouse(spark, output)
    if not warehouse.snapshot().has(CREDENTIALS):
        initial_employees_df = employees_df.filter(
            F.col("fecha_contrato") < start_of_day(first_issue)
        )
        warehouse.publish(
            CREDENTIALS, derive_credentials(initial_employees_df, first_issue)
        )
    log.info(
        "credentials issued to %d employees",
        append_missing_credentials(employees_df, warehouse, as_of),
    )
    return warehouse.read(CREDENTIALS)
