"""Date arithmetic, extraction and formatting steps."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.defaults import PROCESS_DATE
from duebook.functions.dates import (
    add_months,
    days,
    start_of_day,
    full_days_between,
    full_years_between,
    year_of,
)
from duebook.sources.schemas import INSTALMENTS, LOAN_ID_COLUMN
from duebook.sources.tables import Source, Sources


def date_as_of(
    spark: SparkSession, source: Source, *, as_of: date = PROCESS_DATE
) -> DataFrame:
    """Add the process date to each employee and flag whether their contract has started."""
    process_date = start_of_day(as_of)
    has_started = F.col("fecha_contrato") <= process_date
    return Sources.of(spark, source).employees.select(
        "id_emp", process_date.alias("process_date"), has_started.alias("has_started")
    )


DATE_AS_OF_SQL = """
SELECT id_emp, TIMESTAMP '2024-06-15' AS process_date, fecha_contrato <= process_date AS has_started FROM empleado
"""


def date_trunc_year(spark: SparkSession, source: Source) -> DataFrame:
    """Truncate each loan's origination date to the first day of the year."""
    return Sources.of(spark, source).loans.select(
        LOAN_ID_COLUMN, F.trunc("fecha_otorga_cred", "year").alias("year_start")
    )


DATE_TRUNC_YEAR_SQL = """
SELECT nro_solic_credito, date_trunc('year', fecha_otorga_cred)::DATE AS year_start FROM credito_cliente
"""


def date_add_months(
    spark: SparkSession, source: Source, *, months: int = 1
) -> DataFrame:
    """Add `months` to each due timestamp, preserving end-of-month alignment and the time of day."""
    shifted_due_at = add_months(F.col("fecha_venc_cuota"), F.lit(months))
    return Sources.of(spark, source).instalments.select(
        *INSTALMENTS.key, shifted_due_at.alias("moved_due")
    )


DATE_ADD_MONTHS_SQL = """
SELECT nro_solic_credito, nro_cuota, {{due_months_later}} AS moved_due
FROM (SELECT *, fecha_venc_cuota AS last_due, 1 AS step FROM cuota_credito_cliente)
"""


def date_minus_days(
    spark: SparkSession, source: Source, *, notice_days: int = 1
) -> DataFrame:
    """Compute a reminder timestamp for each payment row, `notice_days` days before it is due."""
    remind_at = F.col("fecha_venc_pago") - days(notice_days)
    return Sources.of(spark, source).payments.select(
        "ate_id", remind_at.alias("remind_at")
    )


DATE_MINUS_DAYS_SQL = (
    "SELECT ate_id, fecha_venc_pago - INTERVAL 1 DAY AS remind_at FROM pago_atencion"
)


def date_whole_days(spark: SparkSession, source: Source) -> DataFrame:
    """Compute how late each payment was in full 24-hour periods; negative if it was early."""
    days_late = full_days_between(F.col("fecha_venc_pago"), F.col("fecha_pago"))
    return Sources.of(spark, source).payments.select(
        "ate_id", days_late.alias("days_late")
    )


DATE_WHOLE_DAYS_SQL = "SELECT ate_id, date_sub('day', fecha_venc_pago, fecha_pago) AS days_late FROM pago_atencion"


def date_whole_years(
    spark: SparkSession, source: Source, *, as_of: date = PROCESS_DATE
) -> DataFrame:
    """Count each employee's completed years of service."""
    years_served = full_years_between(F.col("fecha_contrato"), start_of_day(as_of))
    return Sources.of(spark, source).employees.select(
        "id_emp", years_served.alias("years_served")
    )


DATE_WHOLE_YEARS_SQL = """
SELECT id_emp, {{completed_years}} AS years_served
FROM (SELECT id_emp, fecha_contrato AS since, DATE '2024-06-15' AS until FROM empleado)
"""


def date_extract_year(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the calendar year of each visit."""
    return Sources.of(spark, source).visits.select(
        "ate_id", year_of("fecha_atencion").alias("visit_year")
    )


DATE_EXTRACT_YEAR_SQL = (
    "SELECT ate_id, year(fecha_atencion) AS visit_year FROM atencion"
)


def date_format_month(spark: SparkSession, source: Source) -> DataFrame:
    """Format each employee's hire date as `MMyyyy`."""
    hire_month = F.date_format(F.col("fecha_contrato").cast("date"), "MMyyyy")
    return Sources.of(spark, source).employees.select(
        "id_emp", hire_month.alias("hired_in")
    )


DATE_FORMAT_MONTH_SQL = (
    "SELECT id_emp, strftime(fecha_contrato, '%m%Y') AS hired_in FROM empleado"
)
