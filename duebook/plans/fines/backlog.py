"""Reports on the overdue bill backlog and payment delays."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.defaults import HISTORY_START, PROCESS_DATE
from duebook.functions.dates import ceil_date, start_of_day, full_days_between, year_of
from duebook.functions.money import or_zero
from duebook.operators.skew import lookup_join
from duebook.plans.fines.pricing import (
    DAILY_RATES,
    bills,
    filter_late_payments,
    compute_fines,
)
from duebook.sources.tables import Source, Sources

LONG_OVERDUE_DAYS = 90


def accrued_fines_unpaid(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = PROCESS_DATE,
    daily_rates: Mapping[str, int] = DAILY_RATES,
) -> DataFrame:
    """Compute fines accrued but not yet charged on unpaid overdue bills, as if they were paid on the process date."""
    sources = Sources.of(spark, source)
    cutoff = start_of_day(as_of)
    unpaid = bills(sources.payments).filter(
        F.isnull("fecha_pago") & (F.col("fecha_venc_pago") < cutoff)
    )
    fines = compute_fines(unpaid.withColumn("fecha_pago", cutoff), sources, daily_rates)
    return fines.select(
        "ate_id",
        "pac_run",
        "esp_id",
        "fecha_venc_pago",
        "dias_morosidad",
        "monto_multa",
    )


def overdue_bills_daily(
    spark: SparkSession,
    source: Source,
    *,
    since: date = HISTORY_START,
    as_of: date = PROCESS_DATE,
) -> DataFrame:
    """Count each specialty's overdue bills at the start of every day.

    To avoid exploding a bill into one row per overdue day, emit +1 on the day it enters the backlog and
    -1 on the day it leaves. A running sum over the calendar then gives the daily count.
    """
    sources = Sources.of(spark, source)
    due_at = F.col("fecha_venc_pago")
    first_day = F.lit(since)
    last_day = F.lit(as_of)
    exit_date = F.least(ceil_date(F.col("fecha_pago")), F.date_add(last_day, 1))
    entry_dates = {
        "overdue_bills": F.greatest(F.date_add(due_at.cast("date"), 1), first_day),
        "overdue_90": F.greatest(
            F.date_add(ceil_date(due_at), LONG_OVERDUE_DAYS), first_day
        ),
    }
    overdue_intervals = (
        bills(sources.payments)
        .filter(due_at.isNotNull() & (entry_dates["overdue_bills"] < exit_date))
        .select(
            "ate_id",
            exit_date.alias("leaves"),
            *(
                F.least(entry_date, exit_date).alias(name)
                for name, entry_date in entry_dates.items()
            ),
        )
        .join(sources.visits, "ate_id")
    )

    def build_delta(
        date_col: str, overdue_delta: int, long_overdue_delta: int
    ) -> Column:
        return F.struct(
            F.col(date_col).alias("report_date"),
            F.lit(overdue_delta).alias("overdue_bills"),
            F.lit(long_overdue_delta).alias("overdue_90"),
        )

    events = F.array(
        build_delta("overdue_bills", 1, 0),
        build_delta("overdue_90", 0, 1),
        build_delta("leaves", -1, -1),
    )
    daily_deltas = (
        overdue_intervals.select("esp_id", F.inline(events))
        .groupBy("esp_id", "report_date")
        .agg(*(F.sum(name).alias(name) for name in entry_dates))
    )
    calendar = sources.specialties.select(
        "esp_id", F.explode(F.sequence(first_day, last_day)).alias("report_date")
    )
    cumulative_window = Window.partitionBy("esp_id").orderBy("report_date")
    return calendar.join(daily_deltas, ["esp_id", "report_date"], "left").withColumns(
        {name: or_zero(F.sum(name).over(cumulative_window)) for name in entry_dates}
    )


def approx_days_late_percentiles(
    spark: SparkSession, source: Source, *, accuracy: int = 1000
) -> DataFrame:
    """Estimate the median and tail percentiles of payment delays per specialty and year.

    Each estimate is an observed delay with a relative rank error of at most 1 / `accuracy` within its group.
    """
    sources = Sources.of(spark, source)
    delays = filter_late_payments(sources.payments).select(
        "ate_id",
        year_of("fecha_pago").alias("pay_year"),
        full_days_between(F.col("fecha_venc_pago"), F.col("fecha_pago")).alias("days"),
    )
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx("days", list(percentiles.values()), accuracy)
    return (
        lookup_join(
            delays, sources.visits.select("ate_id", "esp_id").dropna(), "ate_id"
        )
        .groupBy("esp_id", "pay_year")
        .agg(
            F.count("*").alias("payments"),
            F.max("days").alias("max_days"),
            *(estimates[index].alias(name) for index, name in enumerate(percentiles)),
        )
    )


def bill_payment_curve(
    spark: SparkSession, source: Source, *, as_of: date = PROCESS_DATE
) -> DataFrame:
    """Estimate the share of bills still unpaid, by specialty and days past due.

    Late-payment percentiles are optimistic because they exclude unpaid bills. This uses the Kaplan-Meier
    estimator: an unpaid bill is right-censored and counts as `at_risk` for as long as it has been overdue.
    Day 0 includes bills that were paid on time.
    """
    sources = Sources.of(spark, source)
    cutoff = start_of_day(as_of)
    due_at = F.col("fecha_venc_pago")
    paid_at = F.col("fecha_pago")
    days_past_due = F.greatest(
        full_days_between(due_at, F.least(paid_at, cutoff)), F.lit(0)
    )
    exit_counts = (
        bills(sources.payments)
        .filter(due_at < cutoff)
        .join(sources.visits.select("ate_id", "esp_id").dropna(), "ate_id")
        .groupBy("esp_id", days_past_due.alias("days_past_due"))
        .agg(F.count("*").alias("leaving"), F.count_if(paid_at < cutoff).alias("paid"))
    )
    # Each window partition holds only one row per day.
    cumulative_window = Window.partitionBy("esp_id").orderBy("days_past_due")
    at_risk = F.sum("leaving").over(
        Window.partitionBy("esp_id").orderBy(F.desc("days_past_due"))
    )
    share_unpaid = F.product(1 - F.col("paid") / F.col("at_risk")).over(
        cumulative_window
    )
    return exit_counts.withColumn("at_risk", at_risk).select(
        "esp_id", "days_past_due", "at_risk", "paid", share_unpaid.alias("share_unpaid")
    )
