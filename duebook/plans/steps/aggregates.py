"""Aggregation, ranking, row numbering and sorting steps."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.defaults import PROCESS_DATE
from duebook.functions.money import or_zero, total
from duebook.operators import lookups
from duebook.operators.ordering import sort_for_output, number_rows
from duebook.plans.fines.pricing import filter_late_payments
from duebook.plans.loyalty.scoring import filter_loans_by_year
from duebook.plans.workload.assignment import assign_doctors, unit_doctors, workloads
from duebook.sources.tables import Source, Sources


def agg_sum(
    spark: SparkSession, source: Source, *, as_of: date = PROCESS_DATE
) -> DataFrame:
    """Sum last year's loan amounts, returning 0 if there were no loans."""
    return filter_loans_by_year(Sources.of(spark, source).loans, as_of.year - 1).agg(
        total("monto_solicitado").alias("amount")
    )


AGG_SUM_SQL = "SELECT coalesce(sum(amount), 0)::BIGINT AS amount FROM {{yearly_borrowing}} WHERE loan_year = 2023"


def agg_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count total and late payment rows."""
    late_count = F.count_if(F.col("fecha_pago") > F.col("fecha_venc_pago"))
    return Sources.of(spark, source).payments.agg(
        F.count("*").alias("payment_rows"), late_count.alias("late_rows")
    )


AGG_COUNT_SQL = """
SELECT count(*) AS payment_rows, count(*) FILTER (fecha_pago > fecha_venc_pago) AS late_rows FROM pago_atencion
"""


def agg_max(spark: SparkSession, source: Source) -> DataFrame:
    """Return the maximum instalment number and due timestamp across all loans, or nulls if there are no instalments."""
    instalments = Sources.of(spark, source).instalments
    return instalments.agg(
        F.max("nro_cuota").alias("highest_number"),
        F.max("fecha_venc_cuota").alias("latest_due"),
    )


AGG_MAX_SQL = "SELECT max(nro_cuota) AS highest_number, max(fecha_venc_cuota) AS latest_due FROM cuota_credito_cliente"


def agg_group_count(
    spark: SparkSession, source: Source, *, as_of: date = PROCESS_DATE
) -> DataFrame:
    """Count last year's visits per doctor ID, including null and unknown IDs."""
    return workloads(Sources.of(spark, source).visits, as_of.year - 1)


AGG_GROUP_COUNT_SQL = (
    "SELECT med_run, visits FROM {{yearly_workloads}} WHERE visit_year = 2023"
)


def agg_max_of_counts(
    spark: SparkSession, source: Source, *, as_of: date = PROCESS_DATE
) -> DataFrame:
    """Return last year's maximum visit count across doctors, or 0 if there were no visits."""
    return workloads(Sources.of(spark, source).visits, as_of.year - 1).agg(
        or_zero(F.max("visits")).alias("peak")
    )


AGG_MAX_OF_COUNTS_SQL = "SELECT coalesce(max(visits), 0) AS peak FROM {{yearly_workloads}} WHERE visit_year = 2023"


def agg_run_summary(
    spark: SparkSession, source: Source, *, as_of: date = PROCESS_DATE
) -> DataFrame:
    """Preview the assignment job's run summary (year, peak visit count and row count) without publishing."""
    assignments, peak_visits = assign_doctors(Sources.of(spark, source), as_of.year - 1)
    return assignments.agg(
        F.lit(as_of.year - 1).cast("long").alias("report_year"),
        F.lit(peak_visits).cast("long").alias("peak_visits"),
        F.count("*").alias("produced_rows"),
    )


AGG_RUN_SUMMARY_SQL = """
SELECT report_year, peak_visits, produced_rows FROM {{clinic_batch_run}} WHERE job = 'assignments'
"""


def last_row_per_key(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest loan for each customer, by order of entry (highest loan ID)."""
    loans = Sources.of(spark, source).loans
    columns = ["fecha_otorga_cred", "monto_solicitado"]
    return lookups.get_last_row_per_key(
        loans, "nro_cliente", "nro_solic_credito", columns
    ).drop("holders")


LAST_ROW_PER_KEY_SQL = """
SELECT nro_cliente, nro_solic_credito, fecha_otorga_cred, monto_solicitado
FROM credito_cliente
QUALIFY nro_solic_credito = max(nro_solic_credito) OVER (PARTITION BY nro_cliente)
"""


def below_global_max(
    spark: SparkSession, source: Source, *, as_of: date = PROCESS_DATE
) -> DataFrame:
    """Return the workloads strictly below last year's maximum, excluding all rows tied for the maximum."""
    visit_counts = workloads(Sources.of(spark, source).visits, as_of.year - 1)
    return visit_counts.filter(
        F.col("visits") < lookups.global_aggregate(visit_counts, F.max("visits"))
    )


BELOW_GLOBAL_MAX_SQL = "SELECT med_run, visits FROM {{yearly_workloads}} WHERE visit_year = 2023 AND visits < peak"


def ordered_identity(spark: SparkSession, source: Source) -> DataFrame:
    """Assign doctors row numbers 1..n, ordered by unit and first surname."""
    sort_columns = ["unidad", "apaterno", "med_run"]
    return number_rows(
        unit_doctors(Sources.of(spark, source)).select(sort_columns),
        sort_columns,
        "row_id",
    )


ORDERED_IDENTITY_SQL = """
SELECT row_number() OVER (ORDER BY unidad, apaterno, med_run) AS row_id, unidad, apaterno, med_run FROM {{unit_doctors}}
"""


def sort_single_key(spark: SparkSession, source: Source) -> DataFrame:
    """Sort loans by origination timestamp, nulls last."""
    return sort_for_output(Sources.of(spark, source).loans, "fecha_otorga_cred")


SORT_SINGLE_KEY_SQL = (
    "SELECT * FROM credito_cliente ORDER BY fecha_otorga_cred NULLS LAST"
)


def sort_multi_key(spark: SparkSession, source: Source) -> DataFrame:
    """Sort late payments by due timestamp and then by payment timestamp, which is dropped from the output."""
    late_payments = filter_late_payments(Sources.of(spark, source).payments)
    return sort_for_output(
        late_payments, ["fecha_venc_pago", "fecha_pago", "ate_id"]
    ).drop("fecha_pago")


SORT_MULTI_KEY_SQL = """
SELECT ate_id, fecha_venc_pago FROM pago_atencion
WHERE fecha_pago > fecha_venc_pago
ORDER BY fecha_venc_pago, fecha_pago, ate_id
"""
