"""Individual business rules as standalone queries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.defaults import PROCESS_DATE
from duebook.functions import text
from duebook.functions.national_id import format_national_id
from duebook.operators.lookups import join_code_list
from duebook.operators.skew import lookup_join
from duebook.plans.credentials.derivation import (
    build_initial_password,
    login,
    password_letters,
)
from duebook.plans.deferral.assessment import (
    DEFERRAL_RATES,
    ProductRate,
    get_deferral_rate,
)
from duebook.plans.deferral.reports import get_accepted_deferrals
from duebook.plans.deferral.schedule import new_instalments, waive_last_instalments
from duebook.plans.fines.pricing import (
    DAILY_RATES,
    filter_late_payments,
    compute_fines,
    specialty_rates,
)
from duebook.plans.loyalty.scoring import (
    CURRENT_RULE,
    PointsRule,
    members,
    yearly_borrowing,
)
from duebook.plans.steps.joins import join_left_aggregate
from duebook.plans.workload.assignment import (
    CURRENT_POLICY,
    ServicePolicy,
    unit_doctors,
)
from duebook.sources.schemas import LOAN_ID_COLUMN
from duebook.sources.tables import Source, Sources


def tiered_points(
    spark: SparkSession, source: Source, *, rule: PointsRule = CURRENT_RULE
) -> DataFrame:
    """Compute loyalty points per customer and year from the total amount borrowed."""
    sources = Sources.of(spark, source)
    yearly_totals = yearly_borrowing(sources.loans).join(
        members(sources), "nro_cliente"
    )
    return yearly_totals.select(
        "nro_cliente",
        "loan_year",
        "amount",
        rule.points(F.col("amount")).alias("points"),
    )


TIERED_POINTS_SQL = (
    "SELECT nro_cliente, loan_year, amount, points FROM {{loyalty_points_backfill}}"
)


def pattern_rate(
    spark: SparkSession,
    source: Source,
    *,
    rates: Sequence[ProductRate] = DEFERRAL_RATES,
) -> DataFrame:
    """Look up the deferral rate for every request, valid or not, that references a loan with a known product."""
    sources = Sources.of(spark, source)
    requests = sources.deferral_requests
    loan_products = join_code_list(sources.loans, sources.products, "cod_credito")
    joined = lookup_join(
        requests.distinct(),
        loan_products.select(LOAN_ID_COLUMN, "nombre_credito"),
        LOAN_ID_COLUMN,
        census=requests,
    )
    return joined.select(
        "request_id",
        get_deferral_rate("nombre_credito", F.col("cant_postergar"), rates).alias(
            "rate"
        ),
    )


PATTERN_RATE_SQL = """
SELECT DISTINCT request_id, {{rate_for_request}} AS rate
FROM deferral_requests
JOIN credito_cliente USING (nro_solic_credito)
JOIN (SELECT codigo AS cod_credito, nombre AS product FROM catalogo WHERE lista = 'credito') USING (cod_credito)
"""


def extend_schedule(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = PROCESS_DATE,
    rates: Sequence[ProductRate] = DEFERRAL_RATES,
) -> DataFrame:
    """Generate only the instalments that the deferral batch would add."""
    return new_instalments(
        get_accepted_deferrals(Sources.of(spark, source), as_of, rates)
    )


EXTEND_SCHEDULE_SQL = "SELECT * FROM {{appended_instalments}}"


def waive_last_instalment(
    spark: SparkSession, source: Source, *, as_of: date = PROCESS_DATE
) -> DataFrame:
    """Apply only the deferral batch's waivers to the instalment table."""
    sources = Sources.of(spark, source)
    return waive_last_instalments(
        sources.instalments, get_accepted_deferrals(sources, as_of)
    )


WAIVE_LAST_INSTALMENT_SQL = "SELECT * FROM {{instalments_after_waivers}}"


def full_name(spark: SparkSession, source: Source) -> DataFrame:
    """Concatenate each patient's four name parts, keeping the space separator even when a part is null."""
    patient_name = text.full_name("pnombre", "snombre", "apaterno", "amaterno")
    return Sources.of(spark, source).patients.select(
        "pac_run", patient_name.alias("pac_nombre")
    )


FULL_NAME_SQL = """
SELECT pac_run, concat(pnombre, ' ', snombre, ' ', apaterno, ' ', amaterno) AS pac_nombre FROM paciente
"""


def national_id(spark: SparkSession, source: Source) -> DataFrame:
    """Format each customer's national ID."""
    formatted_id = format_national_id("numrun", "dvrun")
    return Sources.of(spark, source).customers.select(
        "nro_cliente", formatted_id.alias("run_cliente")
    )


NATIONAL_ID_SQL = (
    "SELECT nro_cliente, concat(numrun, '-', dvrun) AS run_cliente FROM cliente"
)


def derive_login(
    spark: SparkSession, source: Source, *, as_of: date = PROCESS_DATE
) -> DataFrame:
    """Derive every employee's login."""
    return Sources.of(spark, source).employees.select(
        "id_emp", login(as_of).alias("nombre_usuario")
    )


DERIVE_LOGIN_SQL = "SELECT id_emp, nombre_usuario FROM {{employee_credentials}}"


def surname_letters(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the surname letters used in each employee's password, or null if there are none."""
    letters = text.null_if_empty(password_letters())
    return Sources.of(spark, source).employees.select(
        "id_emp", letters.alias("letters")
    )


SURNAME_LETTERS_SQL = (
    "SELECT id_emp, nullif({{password_letters}}, '') AS letters FROM empleado"
)


def derive_password(
    spark: SparkSession, source: Source, *, as_of: date = PROCESS_DATE
) -> DataFrame:
    """Derive every employee's initial password, which is predictable and therefore not secure."""
    return Sources.of(spark, source).employees.select(
        "id_emp", build_initial_password(as_of).alias("clave_usuario")
    )


DERIVE_PASSWORD_SQL = "SELECT id_emp, clave_usuario FROM {{employee_credentials}}"


def category_rate(
    spark: SparkSession, source: Source, *, daily_rates: Mapping[str, int] = DAILY_RATES
) -> DataFrame:
    """Look up the daily late-payment fine for each visit with a known specialty."""
    sources = Sources.of(spark, source)
    return join_code_list(
        sources.visits, specialty_rates(sources, daily_rates), "esp_id"
    ).select("ate_id", "daily_rate")


CATEGORY_RATE_SQL = (
    "SELECT ate_id, daily_rate FROM atencion JOIN {{specialty_rates}} USING (esp_id)"
)


def discounted_fine(
    spark: SparkSession, source: Source, *, daily_rates: Mapping[str, int] = DAILY_RATES
) -> DataFrame:
    """Compute the fine for each late payment across all years, before and after the age discount."""
    sources = Sources.of(spark, source)
    fines = compute_fines(filter_late_payments(sources.payments), sources, daily_rates)
    return fines.select("ate_id", "age", "full_fine", "monto_multa")


DISCOUNTED_FINE_SQL = """
WITH late AS (SELECT * FROM pago_atencion WHERE fecha_pago > fecha_venc_pago)
SELECT ate_id, age, dias_morosidad * daily_rate AS full_fine, monto_multa FROM {{priced_delays}}
"""


def decision_table(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = PROCESS_DATE,
    policy: ServicePolicy = CURRENT_POLICY,
) -> DataFrame:
    """Assign a destination to each doctor in a known unit, including those with the maximum workload."""
    workloads = join_left_aggregate(spark, source, as_of=as_of)
    return workloads.withColumn("destinacion", policy.destination(F.col("visits")))


DECISION_TABLE_SQL = """
SELECT med_run, unidad, visits, {{destination_for_workload}} AS destinacion
FROM {{doctor_years}}
WHERE visit_year = 2023
"""


def derive_email(
    spark: SparkSession, source: Source, *, policy: ServicePolicy = CURRENT_POLICY
) -> DataFrame:
    """Derive the email address of each doctor in a known unit."""
    doctors = unit_doctors(Sources.of(spark, source))
    return doctors.select(
        "med_run", policy.mail_address().alias("correo_institucional")
    )


DERIVE_EMAIL_SQL = "SELECT med_run, correo_institucional FROM {{unit_doctors}}"
