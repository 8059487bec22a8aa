"""Forecast visit demand per specialty to estimate spare doctor capacity."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from duebook.functions.dates import start_of_day
from duebook.functions.money import or_zero
from duebook.operators.lookups import join_code_list
from duebook.sources.schemas import BIGINT, DATE, DOUBLE, Table
from duebook.sources.tables import Source, Sources
from duebook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FORECASTS = Table(
    "visit_forecast",
    {"esp_id": BIGINT, "visit_date": DATE, "actual": BIGINT, "forecast": DOUBLE},
    key=("esp_id", "visit_date"),
)

# Use whole weeks so that weekdays are equally represented in every period being compared.
HORIZON_DAYS = 28
YEAR_DAYS = 364
WEEKDAY_HISTORY_DAYS = 2 * YEAR_DAYS

# Pseudocount that shrinks the weekday and seasonal factors toward 1 when history is sparse.
PRIOR_VISITS = 14


def visit_demand_forecast(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    start: date = date(2024, 5, 18),
) -> DataFrame:
    """Forecast four weeks of daily visits per specialty from the visits before `start`.

    The forecast is the trailing four-week mean multiplied by a weekday factor and a seasonal factor
    (the ratio between the same two four-week periods in prior years). The squared errors of the
    forecast and of the unadjusted mean baseline are recorded in the journal.
    """
    sources = Sources.of(spark, source)
    end = start + timedelta(HORIZON_DAYS)
    visits_df = sources.visits.filter(F.col("fecha_atencion") < start_of_day(end))
    visit_days_df = visits_df.select(
        "esp_id",
        F.datediff("fecha_atencion", F.lit(start)).alias("day"),
        F.lit(1).alias("visits"),
    )
    horizon = F.explode(F.sequence(F.lit(0), F.lit(HORIZON_DAYS - 1)))
    daily_df = (
        join_code_list(visit_days_df, sources.specialties, "esp_id", "left_semi")
        .union(sources.specialties.select("esp_id", horizon, F.lit(0)))
        .groupBy("esp_id", "day")
        .agg(F.sum("visits").alias("actual"))
    )

    actual = F.col("actual")
    error_exprs = {
        name: F.sum((actual - F.col(name)) ** 2) for name in ("forecast", "plain_mean")
    }
    forecast_df = _forecast_daily_visits(daily_df).withColumn(
        "visit_date", F.date_add(F.lit(start), "day")
    )
    with Warehouse(spark, output).release() as release:
        squared_errors = release.replace(FORECASTS, forecast_df, error_exprs)
        release.record(f"quality/{FORECASTS.name}", squared_errors)
    log.info(
        "squared error of the forecast: %(forecast)s; of the plain mean: %(plain_mean)s",
        squared_errors,
    )
    return release.read(FORECASTS)


def _forecast_daily_visits(daily_df: DataFrame) -> DataFrame:
    """Forecast visits for `day` >= 0. Each window partition has at most one row per calendar day."""
    day = F.col("day")
    specialty_window = Window.partitionBy("esp_id")

    def sum_past_visits(
        condition: Column, window: WindowSpec = specialty_window
    ) -> Column:
        return or_zero(
            F.sum(F.when((day < 0) & condition, F.col("actual"))).over(window)
        )

    is_recent = day >= -WEEKDAY_HISTORY_DAYS
    weekday_visits = sum_past_visits(
        is_recent, Window.partitionBy("esp_id", F.pmod(day, F.lit(7)))
    )
    weekday_factor = (7 * weekday_visits + PRIOR_VISITS) / (
        sum_past_visits(is_recent) + PRIOR_VISITS
    )

    # Day offset within a yearly cycle that begins four weeks before `start`. A prior year is
    # included only if the specialty already had visits when that cycle began.
    cycle_day = F.pmod(day + HORIZON_DAYS, F.lit(YEAR_DAYS))
    is_prior_year = (day < -HORIZON_DAYS) & (F.col("first_day") <= day - cycle_day)
    visits_before = sum_past_visits(is_prior_year & (cycle_day < HORIZON_DAYS))
    visits_after = sum_past_visits(
        is_prior_year & cycle_day.between(HORIZON_DAYS, 2 * HORIZON_DAYS - 1)
    )
    seasonal_factor = (visits_after + PRIOR_VISITS) / (visits_before + PRIOR_VISITS)

    trailing_mean = sum_past_visits(day >= -HORIZON_DAYS) / HORIZON_DAYS
    return (
        daily_df.withColumn("first_day", F.min(day).over(specialty_window))
        .withColumns(
            {
                "plain_mean": trailing_mean,
                "forecast": trailing_mean * weekday_factor * seasonal_factor,
            }
        )
        .filter(day >= 0)
    )
