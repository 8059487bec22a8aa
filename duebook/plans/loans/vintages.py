"""Vintage analysis: compare cumulative loan default rates by origination month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.defaults import HISTORY_START, PROCESS_DATE
from duebook.functions.dates import days, start_of_day, months_since
from duebook.plans.loans.instalments import deduplicate_instalments
from duebook.sources.schemas import LOAN_ID_COLUMN
from duebook.sources.tables import Source, Sources


def loan_vintage_defaults(
    spark: SparkSession,
    source: Source,
    *,
    since: date = HISTORY_START,
    as_of: date = PROCESS_DATE,
    grace_days: int = 30,
) -> DataFrame:
    """Count cumulative defaults for each monthly loan vintage at the end of every completed month.

    A loan defaults the first time an instalment is unpaid past the grace period, and stays in default from then on.
    """
    sources = Sources.of(spark, source)
    month_start = as_of.replace(day=1)
    granted_at = F.col("fecha_otorga_cred")
    deadline = F.col("fecha_venc_cuota") + days(grace_days)
    paid_at = F.col("fecha_pago_cuota")
    defaults = (
        deduplicate_instalments(sources.instalments)
        .filter(
            (deadline < start_of_day(month_start))
            & (paid_at.isNull() | (paid_at > deadline))
        )
        .groupBy(LOAN_ID_COLUMN)
        .agg(F.min(deadline).alias("defaulted_at"))
    )
    months_to_default = F.greatest(
        months_since(since, "defaulted_at") - months_since(since, granted_at), F.lit(0)
    )
    vintage_counts = (
        sources.loans.filter(
            (granted_at >= start_of_day(since))
            & (granted_at < start_of_day(month_start))
        )
        .join(defaults, LOAN_ID_COLUMN, "left")
        .groupBy(
            F.trunc(granted_at, "month").alias("vintage"),
            F.when(F.isnotnull("defaulted_at"), months_to_default).alias("age"),
        )
        .count()
    )

    # The data is now aggregated to one row per (vintage, age), regardless of the number of loans.
    observed_months = F.sequence(
        F.lit(0), -months_since(month_start, "vintage") - 1
    ).cast("array<long>")
    cumulative_defaults = F.sum(
        F.when(F.col("age") <= F.col("months_on_book"), F.col("count")).otherwise(0)
    )
    return (
        vintage_counts.withColumn("months_on_book", F.explode(observed_months))
        .groupBy("vintage", "months_on_book")
        .agg(F.sum("count").alias("loans"), cumulative_defaults.alias("defaulted"))
        .withColumn("share", F.col("defaulted") / F.col("loans"))
    )
