"""Sessionize visits into episodes of care: an initial visit and its follow-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.dates import days
from duebook.operators.skew import (
    estimate_row_count,
    repartition_by_row_count,
    lookup_join,
    split_by_hot_keys,
)
from duebook.sources.scratch import materialize
from duebook.sources.tables import Source, Sources


def patient_care_episodes(
    spark: SparkSession, source: Source, *, gap_days: int = 30
) -> DataFrame:
    """Group each patient's visits into episodes; a gap of more than `gap_days` starts a new one.

    Regular keys need one shuffle and a window. Hot keys, such as the shared id for walk-in patients,
    have too many visits for one window partition and are pre-aggregated by period first.
    """
    if gap_days < 1:
        raise ValueError("the gap between episodes is at least one day")
    visits = Sources.of(spark, source).visits.filter(
        "pac_run IS NOT NULL AND fecha_atencion IS NOT NULL"
    )
    regular_visits, hot_key_visits = split_by_hot_keys(visits, "pac_run")
    regular_visits = repartition_by_row_count(
        regular_visits, "pac_run", estimate_row_count(visits, "pac_run")
    )
    episodes = _aggregate_episodes(
        _assign_episode_numbers(
            regular_visits, "fecha_atencion", "fecha_atencion", gap_days
        )
    )
    if hot_key_visits is None:
        return episodes
    return episodes.unionByName(
        _aggregate_episodes(_assign_episodes_by_period(hot_key_visits, gap_days))
    )


def _assign_episode_numbers(
    intervals: DataFrame, start_col: str, end_col: str, gap_days: int
) -> DataFrame:
    # The default window frame includes ties, so intervals with the same start time share an episode.
    patient_window = Window.partitionBy("pac_run").orderBy(start_col)
    flagged = intervals.withColumn(
        "after_pause",
        F.col(start_col) > F.lag(end_col).over(patient_window) + days(gap_days),
    )
    return flagged.withColumn(
        "episode_no", F.count_if("after_pause").over(patient_window) + 1
    )


def _assign_episodes_by_period(visits: DataFrame, gap_days: int) -> DataFrame:
    """Number episodes using one row per patient and `gap_days` period, since a period cannot span two episodes."""
    visits = visits.withColumn(
        "period", F.floor(F.unix_date(F.col("fecha_atencion").cast("date")) / gap_days)
    )
    periods = visits.groupBy("pac_run", "period").agg(
        F.min("fecha_atencion").alias("first"), F.max("fecha_atencion").alias("last")
    )
    numbered_periods = _assign_episode_numbers(
        periods, "first", "last", gap_days
    ).select("pac_run", "period", "episode_no")
    return lookup_join(
        visits, materialize(numbered_periods, "periods"), ["pac_run", "period"]
    )


def _aggregate_episodes(visits: DataFrame) -> DataFrame:
    return visits.groupBy("pac_run", "episode_no").agg(
        F.min("fecha_atencion").alias("first_visit"),
        F.max("fecha_atencion").alias("last_visit"),
        F.count("*").alias("visits"),
        F.count_distinct("med_run").alias("doctors"),
    )
