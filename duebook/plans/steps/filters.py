"""Column projection and row filtering steps."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.defaults import PROCESS_DATE
from duebook.functions.money import amount_owed
from duebook.functions.national_id import format_national_id
from duebook.functions.text import contains_ignore_case
from duebook.operators.lookups import join_code_list
from duebook.operators.skew import lookup_join
from duebook.plans.fines.pricing import filter_late_payments
from duebook.plans.loyalty.scoring import (
    CURRENT_RULE,
    PointsRule,
    filter_loans_by_year,
    members,
)
from duebook.plans.workload.assignment import filter_visits_by_year
from duebook.sources.schemas import INSTALMENTS, LOAN_ID_COLUMN
from duebook.sources.tables import Source, Sources


def project_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Select each instalment's due timestamp and outstanding amount."""
    due_at = F.col("fecha_venc_cuota").alias("due")
    outstanding = amount_owed("valor_cuota", "monto_pagado").alias("owed")
    return Sources.of(spark, source).instalments.select(
        *INSTALMENTS.key, due_at, outstanding
    )


PROJECT_COLUMNS_SQL = """
SELECT nro_solic_credito, nro_cuota, fecha_venc_cuota AS due,
       greatest(coalesce(valor_cuota, 0) - coalesce(monto_pagado, 0), 0) AS owed
FROM cuota_credito_cliente
"""


def filter_equals(spark: SparkSession, source: Source) -> DataFrame:
    """Return instalments where the amount paid equals the amount due and the balance is zero."""
    is_paid_exactly = (F.col("monto_pagado") == F.col("valor_cuota")) & (
        F.col("saldo_por_pagar") == 0
    )
    return Sources.of(spark, source).instalments.filter(is_paid_exactly)


FILTER_EQUALS_SQL = "SELECT * FROM cuota_credito_cliente WHERE monto_pagado = valor_cuota AND saldo_por_pagar = 0"


def filter_computed_key(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers whose formatted national ID appears in any loyalty request."""
    sources = Sources.of(spark, source)
    customer_ids = sources.customers.select(
        format_national_id("numrun", "dvrun").alias("run_cliente"), "nro_cliente"
    )
    return lookup_join(
        customer_ids,
        sources.loyalty_requests.select("run_cliente").distinct(),
        "run_cliente",
        "left_semi",
    )


FILTER_COMPUTED_KEY_SQL = """
SELECT concat(numrun, '-', dvrun) AS run_cliente, nro_cliente
FROM cliente
WHERE concat(numrun, '-', dvrun) IN (SELECT r.run_cliente FROM loyalty_requests r)
"""


def filter_compare(spark: SparkSession, source: Source) -> DataFrame:
    """Return payments made after their due timestamp."""
    return filter_late_payments(Sources.of(spark, source).payments)


FILTER_COMPARE_SQL = "SELECT * FROM pago_atencion WHERE fecha_venc_pago < fecha_pago"


def filter_between(
    spark: SparkSession, source: Source, *, rule: PointsRule = CURRENT_RULE
) -> DataFrame:
    """Return loans whose individual amount falls in the middle points tier, bounds inclusive."""
    return Sources.of(spark, source).loans.filter(
        F.col("monto_solicitado").between(rule.lower_bound, rule.upper_bound)
    )


FILTER_BETWEEN_SQL = (
    "SELECT * FROM credito_cliente WHERE monto_solicitado BETWEEN 1000000 AND 3000000"
)


def filter_in_list(
    spark: SparkSession,
    source: Source,
    *,
    statuses: Sequence[str] = ("CASADO", "ACUERDO"),
) -> DataFrame:
    """Return employees whose marital status exactly matches one of `statuses`."""
    employees = Sources.of(spark, source).employees
    return employees.filter(F.col("estado_civil").isin(*statuses)).select(
        "id_emp", "estado_civil"
    )


FILTER_IN_LIST_SQL = "SELECT id_emp, estado_civil FROM empleado WHERE estado_civil IN ('CASADO', 'ACUERDO')"


def filter_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Return payment rows with a non-null payment timestamp."""
    return Sources.of(spark, source).payments.filter(F.isnotnull("fecha_pago"))


FILTER_NOT_NULL_SQL = "SELECT * FROM pago_atencion WHERE fecha_pago IS NOT NULL"


def filter_ignore_case(
    spark: SparkSession, source: Source, *, rule: PointsRule = CURRENT_RULE
) -> DataFrame:
    """Return customers whose type earns bonus points, matching the type name case-insensitively."""
    return (
        members(Sources.of(spark, source))
        .filter(rule.earns_extra())
        .select("nro_cliente", "tipo_cliente")
    )


FILTER_IGNORE_CASE_SQL = (
    "SELECT nro_cliente, tipo_cliente FROM {{members}} WHERE independent"
)


def filter_like(
    spark: SparkSession, source: Source, *, substring: str = "Hipotec"
) -> DataFrame:
    """Return loans whose product name contains `substring`, ignoring case. The default matches mortgages."""
    sources = Sources.of(spark, source)
    products = sources.products.filter(
        contains_ignore_case("nombre_credito", substring)
    )
    return join_code_list(sources.loans, products, "cod_credito").select(
        LOAN_ID_COLUMN, "nombre_credito"
    )


FILTER_LIKE_SQL = """
SELECT nro_solic_credito, nombre AS nombre_credito
FROM credito_cliente
JOIN catalogo ON lista = 'credito' AND codigo = cod_credito
WHERE nombre ILIKE '%hipotec%'
"""


def filter_prior_year(
    spark: SparkSession, source: Source, *, as_of: date = PROCESS_DATE
) -> DataFrame:
    """Return loans from the bank's previous year, which has a cutoff of 31 December at 00:00."""
    return filter_loans_by_year(Sources.of(spark, source).loans, as_of.year - 1)


FILTER_PRIOR_YEAR_SQL = """
SELECT * FROM credito_cliente WHERE fecha_otorga_cred BETWEEN TIMESTAMP '2023-01-01' AND TIMESTAMP '2023-12-31'
"""


def filter_calendar_year(
    spark: SparkSession, source: Source, *, as_of: date = PROCESS_DATE
) -> DataFrame:
    """Return visits from the previous calendar year, including all of 31 December."""
    return filter_visits_by_year(Sources.of(spark, source).visits, as_of.year - 1)


FILTER_CALENDAR_YEAR_SQL = "SELECT * FROM atencion WHERE year(fecha_atencion) = 2023"
