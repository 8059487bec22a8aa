"""Exact integer and decimal arithmetic steps."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.money import integer_divide, apply_interest
from duebook.functions.rules import lookup_by_position
from duebook.plans.loyalty.scoring import CURRENT_RULE, PointsRule, yearly_borrowing
from duebook.sources.schemas import INSTALMENTS, LOAN_ID_COLUMN
from duebook.sources.tables import Source, Sources


def math_arithmetic(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each instalment with its payment, returning the balance discrepancy and integer percentage paid."""
    amount_due = F.col("valor_cuota")
    amount_paid = F.col("monto_pagado")
    percent_paid = F.try_divide(
        (amount_paid * 100).cast("decimal(22,0)"), amount_due
    ).cast("long")
    return Sources.of(spark, source).instalments.select(
        *INSTALMENTS.key,
        (amount_paid + F.col("saldo_por_pagar") - amount_due).alias("unexplained"),
        percent_paid.alias("percent_paid"),
    )


MATH_ARITHMETIC_SQL = """
SELECT nro_solic_credito, nro_cuota, monto_pagado + saldo_por_pagar - valor_cuota AS unexplained,
       monto_pagado * 100 // nullif(valor_cuota, 0) AS percent_paid
FROM cuota_credito_cliente
"""


def math_trunc(
    spark: SparkSession, source: Source, *, rule: PointsRule = CURRENT_RULE
) -> DataFrame:
    """Integer-divide each loan amount by the points unit, truncating negative results toward zero."""
    return Sources.of(spark, source).loans.select(
        LOAN_ID_COLUMN, integer_divide("monto_solicitado", rule.unit).alias("units")
    )


MATH_TRUNC_SQL = (
    "SELECT nro_solic_credito, monto_solicitado // 100000 AS units FROM credito_cliente"
)


def math_round(
    spark: SparkSession, source: Source, *, rate: Decimal = Decimal("0.005")
) -> DataFrame:
    """Apply an interest rate to each instalment and round to whole pesos, half away from zero."""
    amount_with_interest = apply_interest(F.col("valor_cuota"), F.lit(rate))
    return Sources.of(spark, source).instalments.select(
        *INSTALMENTS.key, amount_with_interest.alias("raised")
    )


MATH_ROUND_SQL = """
SELECT nro_solic_credito, nro_cuota, round(valor_cuota * 1.005)::BIGINT AS raised FROM cuota_credito_cliente
"""


def math_mod(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the salary remainders used to build credentials. Remainders keep the sign of the dividend."""
    salary = F.col("sueldo_base")
    remainders = (salary % 10).alias("for_login"), ((salary - 1) % 1000).alias(
        "for_password"
    )
    return Sources.of(spark, source).employees.select("id_emp", *remainders)


MATH_MOD_SQL = "SELECT id_emp, sueldo_base % 10 AS for_login, (sueldo_base - 1) % 1000 AS for_password FROM empleado"


def array_lookup(
    spark: SparkSession, source: Source, *, rule: PointsRule = CURRENT_RULE
) -> DataFrame:
    """Look up, by tier number, the bonus points that each customer's yearly borrowing would qualify for."""
    bonus_points = lookup_by_position(rule.extras, rule.tier(F.col("amount"))).cast(
        "long"
    )
    return yearly_borrowing(Sources.of(spark, source).loans).select(
        "nro_cliente", "loan_year", bonus_points.alias("extra")
    )


ARRAY_LOOKUP_SQL = """
SELECT nro_cliente, loan_year,
       CASE WHEN amount < 1000000 THEN 100 WHEN amount <= 3000000 THEN 300 ELSE 550 END::BIGINT AS extra
FROM {{yearly_borrowing}}
WHERE nro_cliente IS NOT NULL
"""
