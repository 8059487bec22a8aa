"""Late-payment fine calculation: full days late times the specialty's daily rate, less an age discount."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.functions.dates import (
    in_calendar_year,
    full_days_between,
    full_years_between,
)
from duebook.functions.money import apply_discount
from duebook.functions.rules import lookup_by_category
from duebook.functions.text import full_name
from duebook.operators.lookups import (
    assert_all_rows,
    join_code_list,
    lookup_band,
    prefilter_by_keys,
)
from duebook.operators.skew import lookup_join
from duebook.sources.schemas import PAYMENTS, PERCENT
from duebook.sources.scratch import materialize
from duebook.sources.sizes import is_broadcastable
from duebook.sources.tables import Sources

# The clinic's fine per day late, in pesos, by specialty. Other specialties are not fined.
DAILY_RATES = {
    "Cirugía General": 1200,
    "Dermatología": 1200,
    "Ortopedia y Traumatología": 1300,
    "Inmunología": 1700,
    "Otorrinolaringología": 1700,
    "Fisiatría": 1900,
    "Medicina Interna": 1900,
    "Medicina General": 1100,
    "Psiquiatría Adultos": 2000,
    "Cirugía Digestiva": 2300,
    "Reumatología": 2300,
}

# Range of ages possible from two dates with four-digit years, even mistyped ones. An age outside it is an error.
AGE_DOMAIN = (-9999, 9999)


def filter_late_payments(payments: DataFrame) -> DataFrame:
    """Return payments made after their due time, with no grace period."""
    return payments.filter(F.col("fecha_pago") > F.col("fecha_venc_pago"))


def bills(payments: DataFrame) -> DataFrame:
    """Return one row per billed visit, with its earliest due time and earliest payment time, if any."""
    return payments.groupBy("ate_id").agg(
        *(F.min(name).alias(name) for name in ("fecha_venc_pago", "fecha_pago"))
    )


def specialty_rates(
    sources: Sources, daily_rates: Mapping[str, int] = DAILY_RATES
) -> DataFrame:
    """Add `daily_rate` to the specialties, so names are matched once per specialty rather than per payment."""
    rate = lookup_by_category("especialidad_atencion", daily_rates, 0)
    return sources.specialties.withColumn("daily_rate", rate.cast("long"))


def with_age_discount(df: DataFrame, age_bands: DataFrame) -> DataFrame:
    """Add the number of `bands` matching each `age`, and its discount: 0 if none match, null if several do."""
    matched = lookup_band(df, "age", age_bands, "anno_ini", "anno_ter", AGE_DOMAIN)
    discount = F.when(F.col("bands") == 0, 0).otherwise(F.col("porcentaje_descto"))
    return matched.withColumn("porcentaje_descto", discount.cast(PERCENT))


def with_age_discount_strict(df: DataFrame, age_bands: DataFrame) -> DataFrame:
    """Apply `with_age_discount`, failing at evaluation time if an age matches multiple bands."""
    error_message = F.format_string("age %d lies in more than one discount band", "age")
    return assert_all_rows(
        with_age_discount(df, age_bands), F.col("bands") <= 1, error_message
    )


def get_visits_with_age(sources: Sources) -> DataFrame:
    """Return visits that have a matching patient, with the patient's `age` on the visit date."""
    visits = lookup_join(
        sources.visits,
        sources.patients.select("pac_run", "fecha_nacimiento"),
        "pac_run",
    )
    return visits.withColumn(
        "age", full_years_between(F.col("fecha_nacimiento"), F.col("fecha_atencion"))
    )


def join_visits_and_patients(
    payments: DataFrame, visits: DataFrame, patients: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join payments to visits and then patients, prefiltering both by join key to reduce the shuffle."""
    if not is_broadcastable(visits):
        # Prefiltering reads the selected payments several times; materialize to avoid repeated full scans.
        payments = materialize(payments, "payments")
    payment_visits = lookup_join(
        payments, prefilter_by_keys(visits, payments, "ate_id"), "ate_id", how
    )
    if not is_broadcastable(patients):
        # The required patient keys, and any skew from a heavily repeated visit, are only known after the join.
        payment_visits = materialize(payment_visits, "billed")
    return lookup_join(
        payment_visits,
        prefilter_by_keys(patients, payment_visits, "pac_run"),
        "pac_run",
        how,
    )


def compute_fines(
    late_payments: DataFrame,
    sources: Sources,
    daily_rates: Mapping[str, int] = DAILY_RATES,
) -> DataFrame:
    """Compute the fine for each late payment with a matching visit, patient and specialty.

    The discount is based on the patient's age on the payment date. If that age matches multiple bands,
    the fine is ambiguous and evaluating the result fails.
    """
    rates = specialty_rates(sources, daily_rates)
    visits = sources.visits.select("ate_id", "pac_run", "esp_id")
    patients = sources.patients.select(
        "pac_run",
        F.col("dv_run").alias("pac_dv_run"),
        full_name("pnombre", "snombre", "apaterno", "amaterno").alias("pac_nombre"),
        "fecha_nacimiento",
    )
    enriched = join_code_list(
        join_visits_and_patients(late_payments, visits, patients), rates, "esp_id"
    )

    paid_at = F.col("fecha_pago")
    days_late = full_days_between(F.col("fecha_venc_pago"), paid_at)
    enriched = enriched.withColumns(
        {
            "age": full_years_between(F.col("fecha_nacimiento"), paid_at),
            "dias_morosidad": days_late,
            "full_fine": days_late * F.col("daily_rate"),
        }
    )
    enriched = with_age_discount_strict(enriched, sources.age_bands)
    return enriched.withColumn(
        "monto_multa", apply_discount(F.col("full_fine"), F.col("porcentaje_descto"))
    )


def compute_fines_for_year(
    sources: Sources, year: int, daily_rates: Mapping[str, int] = DAILY_RATES
) -> DataFrame:
    """Compute fines for late payments made in a calendar year, including duplicate payment rows."""
    late_payments = filter_late_payments(sources.around_year(PAYMENTS, year)).filter(
        in_calendar_year(F.col("fecha_pago"), year)
    )
    return compute_fines(late_payments, sources, daily_rates)


def compute_all_fines(
    sources: Sources, daily_rates: Mapping[str, int] = DAILY_RATES
) -> DataFrame:
    """Compute fines for late payments across all years."""
    return compute_fines(filter_late_payments(sources.payments), sources, daily_rates)
