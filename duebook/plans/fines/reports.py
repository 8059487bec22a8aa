"""Reports on fines for the reporting year."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.defaults import ACCREDITATION_YEAR, PROCESS_DATE
from duebook.functions.dates import in_calendar_year, start_of_day, full_years_between
from duebook.functions.money import total
from duebook.functions.rules import first_match, lookup_by_position
from duebook.operators.bitmaps import count_distinct_ids
from duebook.operators.lookups import join_code_list
from duebook.operators.mutations import union_all
from duebook.operators.sampling import stratified_sample
from duebook.plans.fines.pricing import (
    DAILY_RATES,
    compute_fines_for_year,
    with_age_discount,
    join_visits_and_patients,
)
from duebook.sources.tables import Source, Sources, create_literal_df


def patient_discount_bands(
    spark: SparkSession, source: Source, *, as_of: date = PROCESS_DATE
) -> DataFrame:
    """Look up every patient's age discount, including ages that match no band or multiple bands."""
    sources = Sources.of(spark, source)
    ages = sources.patients.select(
        "pac_run",
        full_years_between(F.col("fecha_nacimiento"), start_of_day(as_of)).alias("age"),
    )
    return with_age_discount(ages, sources.age_bands).select(
        "pac_run", "age", "bands", "anno_ini", "porcentaje_descto"
    )


def fines_by_specialty_month(
    spark: SparkSession,
    source: Source,
    *,
    accreditation_year: int = ACCREDITATION_YEAR,
    daily_rates: Mapping[str, int] = DAILY_RATES,
) -> DataFrame:
    """Aggregate fines and age discount amounts by specialty and month, with subtotals."""
    fines = compute_fines_for_year(
        Sources.of(spark, source), accreditation_year - 1, daily_rates
    )
    aggregations = {
        "payments": F.count("*"),
        "patients": F.count_distinct("pac_run"),
        "days_late": total("dias_morosidad"),
        "fines": total("monto_multa"),
        "discount_given": total(F.col("full_fine") - F.col("monto_multa")),
    }
    level = lookup_by_position(
        ["detail", "specialty", "month", "total"], F.grouping_id() + 1
    )
    return (
        fines.withColumn("pay_month", F.month("fecha_pago").cast("long"))
        .cube("esp_id", "pay_month")
        .agg(
            level.alias("level"),
            *(expr.alias(name) for name, expr in aggregations.items()),
        )
        .select("level", "esp_id", "pay_month", *aggregations)
    )


def top_fined_patients(
    spark: SparkSession,
    source: Source,
    *,
    accreditation_year: int = ACCREDITATION_YEAR,
    daily_rates: Mapping[str, int] = DAILY_RATES,
    top_n: int = 10,
) -> DataFrame:
    """Return the `top_n` patients by total fines in each specialty, for debt collection.

    Spark applies the limit within each partition first, so only the top candidates reach a specialty's task.
    """
    totals = (
        compute_fines_for_year(
            Sources.of(spark, source), accreditation_year - 1, daily_rates
        )
        .groupBy("esp_id", "pac_run", "pac_nombre")
        .agg(
            F.count("*").alias("payments"),
            F.sum("monto_multa").alias("fines"),
            F.max("dias_morosidad").alias("longest_delay"),
        )
        .filter(F.col("fines") > 0)
    )
    rank = F.row_number().over(
        Window.partitionBy("esp_id").orderBy(F.desc("fines"), "pac_run")
    )
    ranked = totals.withColumn("place", rank).filter(F.col("place") <= top_n)
    return ranked.select("esp_id", F.col("place").cast("long"), *totals.columns[1:])


def fines_audit_sample(
    spark: SparkSession,
    source: Source,
    *,
    accreditation_year: int = ACCREDITATION_YEAR,
    daily_rates: Mapping[str, int] = DAILY_RATES,
    fraction: Decimal = Decimal("0.02"),
    seed: int = 42,
) -> DataFrame:
    """Draw a reproducible random sample of fined visits, stratified by specialty, for the accreditation audit.

    `weight` is the number of visits that each sampled visit represents.
    """
    fines = compute_fines_for_year(
        Sources.of(spark, source), accreditation_year - 1, daily_rates
    )
    visits = fines.groupBy("ate_id", "esp_id").agg(total("monto_multa").alias("fines"))
    return stratified_sample(visits, "esp_id", "ate_id", fraction, seed)


def fines_row_reconciliation(
    spark: SparkSession, source: Source, *, accreditation_year: int = ACCREDITATION_YEAR
) -> DataFrame:
    """Reconcile payment row counts by outcome: fined, or the first exclusion reason that applies.

    Most rows are classified by their dates alone; only the rest are joined to visits.
    """
    sources = Sources.of(spark, source)
    due_at = F.col("fecha_venc_pago")
    paid_at = F.col("fecha_pago")
    date_rules = [
        (paid_at.isNull(), "unpaid"),
        (due_at.isNull(), "no_due_date"),
        (paid_at <= due_at, "on_time"),
        (~in_calendar_year(paid_at, accreditation_year - 1), "other_year"),
    ]
    reference_rules = [
        (F.isnull(f"has_{entity}"), f"no_{entity}")
        for entity in ("visit", "patient", "specialty")
    ]

    classified = sources.payments.select(
        "ate_id", first_match(date_rules).alias("outcome")
    )
    present = F.lit(True)
    visits = sources.visits.select(
        "ate_id", "pac_run", "esp_id", present.alias("has_visit")
    )
    patients = sources.patients.select("pac_run", present.alias("has_patient"))
    joined = join_visits_and_patients(
        classified.filter(F.isnull("outcome")), visits, patients, "left"
    )
    joined = join_code_list(
        joined,
        sources.specialties.withColumn("has_specialty", present),
        "esp_id",
        "left",
    )

    outcomes = [name for _, name in date_rules + reference_rules] + ["fined"]
    payment_outcomes = union_all(
        [
            classified.filter(F.isnotnull("outcome")),
            joined.select(
                "ate_id", first_match(reference_rules, "fined").alias("outcome")
            ),
            create_literal_df(
                spark,
                [(None, outcome) for outcome in outcomes],
                "ate_id long, outcome string",
            ),
        ]
    )
    return count_distinct_ids(payment_outcomes, "outcome", "ate_id").toDF(
        "outcome", "payment_rows", "visits"
    )
