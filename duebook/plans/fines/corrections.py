"""Reports on fines that are overcharged or undercharged because of data quality issues."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.dates import year_of
from duebook.functions.money import apply_discount, or_zero, total
from duebook.functions.rules import first_match
from duebook.functions.text import is_in_ignore_case, normalize_text
from duebook.operators.lookups import join_code_list
from duebook.plans.fines.pricing import DAILY_RATES, compute_all_fines
from duebook.sources.tables import Source, Sources


def repeated_fines(
    spark: SparkSession, source: Source, *, daily_rates: Mapping[str, int] = DAILY_RATES
) -> DataFrame:
    """List visits fined more than once because of a duplicate posting or a second payment, with the refund due.

    Covers all years. The refund is the total charged minus the visit's lowest fine.
    """
    charged = total("monto_multa")
    min_fine = or_zero(F.min("monto_multa"))
    return (
        compute_all_fines(Sources.of(spark, source), daily_rates)
        .groupBy("ate_id", "pac_run")
        .agg(
            F.count("*").alias("fined_rows"),
            charged.alias("charged"),
            (charged - min_fine).alias("refund"),
        )
        .filter(F.col("fined_rows") > 1)
    )


def fines_lost_to_spelling(
    spark: SparkSession, source: Source, *, daily_rates: Mapping[str, int] = DAILY_RATES
) -> DataFrame:
    """Compute the fines missed solely because of an accent or whitespace mismatch in the specialty name.

    Returns one row per payment year and specialty.
    """
    sources = Sources.of(spark, source)
    name = F.col("especialidad_atencion")
    intended_rate = first_match(
        (normalize_text(name) == normalize_text(F.lit(key)), rate)
        for key, rate in daily_rates.items()
    )
    misspelled = sources.specialties.filter(~is_in_ignore_case(name, daily_rates))
    corrected_rates = misspelled.select(
        "esp_id", intended_rate.cast("long").alias("intended_rate")
    ).dropna()
    missed_fine = apply_discount(
        F.col("dias_morosidad") * F.col("intended_rate"), F.col("porcentaje_descto")
    )
    return (
        join_code_list(
            compute_all_fines(sources, daily_rates), corrected_rates, "esp_id"
        )
        .groupBy(
            year_of("fecha_pago").alias("report_year"), "esp_id", name, "intended_rate"
        )
        .agg(
            F.count("*").alias("payments"),
            total("dias_morosidad").alias("days_late"),
            total(missed_fine).alias("lost"),
        )
    )
