"""Loan arrears reports: aging, roll rates and consecutive late instalments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.defaults import HISTORY_START, PROCESS_DATE
from duebook.functions.dates import start_of_day, months_since, full_days_between
from duebook.functions.money import amount_owed, or_zero
from duebook.functions.rules import first_match
from duebook.operators.sequences import find_consecutive_runs
from duebook.plans.loans.instalments import (
    join_loans,
    deduplicate_instalments,
    summarise_loans,
)
from duebook.sources.schemas import LOAN_ID_COLUMN
from duebook.sources.tables import Source, Sources

# Arrears bucket labels, keyed by maximum days past due (inclusive).
ARREARS_BUCKETS = {30: "0-30", 60: "31-60", 90: "61-90"}


def arrears_bucket(days_past_due: Column) -> Column:
    """Map days past due to an arrears bucket; null means nothing is overdue."""
    cases = [(days_past_due <= limit, name) for limit, name in ARREARS_BUCKETS.items()]
    return first_match([(days_past_due.isNull(), "current"), *cases], "over_90")


def loan_arrears_aging(
    spark: SparkSession, source: Source, *, as_of: date = PROCESS_DATE
) -> DataFrame:
    """Build an aging report of each loan's unpaid instalments at `as_of` to identify deferral candidates."""
    sources = Sources.of(spark, source)
    cutoff = start_of_day(as_of)
    due_at = F.col("fecha_venc_cuota")
    owed = amount_owed(
        "valor_cuota", F.when(F.col("fecha_pago_cuota") < cutoff, F.col("monto_pagado"))
    )
    is_overdue = (owed > 0) & (due_at < cutoff)
    aggregations = {
        "open_amount": F.sum(owed),
        "overdue_instalments": F.count_if(is_overdue),
        "overdue_amount": F.sum(F.when(is_overdue, owed)),
    }
    balances = (
        deduplicate_instalments(sources.instalments)
        .groupBy(LOAN_ID_COLUMN)
        .agg(
            *(expr.alias(name) for name, expr in aggregations.items()),
            full_days_between(F.min(F.when(is_overdue, due_at)), cutoff).alias(
                "days_past_due"
            ),
        )
    )
    return sources.loans.join(balances, LOAN_ID_COLUMN, "left").select(
        LOAN_ID_COLUMN,
        "nro_cliente",
        *(or_zero(name).alias(name) for name in aggregations),
        "days_past_due",
        arrears_bucket(F.col("days_past_due")).alias("bucket"),
    )


def arrears_roll_rates(
    spark: SparkSession,
    source: Source,
    *,
    since: date = HISTORY_START,
    as_of: date = PROCESS_DATE,
) -> DataFrame:
    """Compute loan transition counts and rates between arrears buckets, including closures, for each full month.

    A loan's state depends only on its earliest unpaid due time. Aggregating instalments to that time
    per payment month leaves at most one row per loan and month, and avoids a cross join with a calendar.
    """
    sources = Sources.of(spark, source)
    start_month = since.replace(day=1)
    num_months = (as_of.year - start_month.year) * 12 + as_of.month - start_month.month

    # Offset from `start_month` of the last month that began with the instalment still unpaid.
    open_until = F.least(
        months_since(start_month, "fecha_pago_cuota"), F.lit(num_months)
    )

    def aggregate_by_payment_month(deduplicated: DataFrame) -> DataFrame:
        return (
            deduplicated.filter(F.isnotnull("fecha_venc_cuota") & (open_until >= 0))
            .groupBy(LOAN_ID_COLUMN, open_until.alias("open_until"))
            .agg(F.min("fecha_venc_cuota").alias("due"))
        )

    instalments = sources.instalments
    desc_window = Window.partitionBy(LOAN_ID_COLUMN).orderBy(F.desc("open_until"))
    spans = summarise_loans(instalments, aggregate_by_payment_month).withColumns(
        {
            "earliest": F.min("due").over(desc_window),
            "earliest_after": F.min("due").over(
                desc_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "previous_until": F.lead("open_until", 1, -1).over(desc_window),
        }
    )
    spans = join_loans(
        spans, sources.loans.filter(F.isnotnull("fecha_otorga_cred")), instalments
    )

    month = F.col("month")
    last_open_month = F.col("open_until")
    span_start = (
        F.greatest("previous_until", months_since(start_month, "fecha_otorga_cred")) + 1
    )
    span_end = F.least(last_open_month, F.lit(num_months - 1))
    loan_months = spans.filter(span_start <= span_end).withColumn(
        "month", F.explode(F.sequence(span_start, span_end))
    )

    def get_loan_state(earliest_due: Column, month_offset: Column) -> Column:
        month_start = F.add_months(F.lit(start_month), month_offset).cast(
            "timestamp_ntz"
        )
        days_past_due = F.when(
            earliest_due < month_start, full_days_between(earliest_due, month_start)
        )
        return F.when(earliest_due.isNull(), "closed").otherwise(
            arrears_bucket(days_past_due)
        )

    next_earliest_due = F.when(month < last_open_month, F.col("earliest")).otherwise(
        F.col("earliest_after")
    )
    transitions = loan_months.groupBy(
        F.add_months(F.lit(start_month), month).alias("month_start"),
        get_loan_state(F.col("earliest"), month).alias("from_state"),
        get_loan_state(next_earliest_due, month + 1).alias("to_state"),
    ).agg(F.count("*").alias("loans"))
    from_state_total = F.sum("loans").over(
        Window.partitionBy("month_start", "from_state")
    )
    return transitions.withColumn("share", F.col("loans") / from_state_total)


def late_instalment_streaks(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = PROCESS_DATE,
    min_length: int = 3,
) -> DataFrame:
    """Find runs of consecutive instalments that were missed or paid after their due date."""
    due_at = F.col("fecha_venc_cuota")
    paid_at = F.col("fecha_pago_cuota")
    is_late = (due_at < start_of_day(as_of)) & (
        paid_at.isNull() | (paid_at.cast("date") > due_at.cast("date"))
    )
    late_instalments = deduplicate_instalments(
        Sources.of(spark, source).instalments
    ).filter(is_late)
    length = F.col("last") - F.col("first") + 1
    return (
        find_consecutive_runs(
            late_instalments,
            LOAN_ID_COLUMN,
            "nro_cuota",
            {"still_unpaid": paid_at.isNull()},
        )
        .filter(length >= min_length)
        .select(
            LOAN_ID_COLUMN, "first", "last", length.alias("instalments"), "still_unpaid"
        )
        .withColumnsRenamed({"first": "first_cuota", "last": "last_cuota"})
    )
