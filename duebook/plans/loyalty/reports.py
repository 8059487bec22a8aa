"""Reports for reviewing and calibrating the points rule."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.defaults import PROCESS_DATE
from duebook.functions.dates import in_bank_year, in_calendar_year
from duebook.functions.money import total
from duebook.operators.lookups import join_aggregates
from duebook.plans.loyalty.scoring import (
    CURRENT_RULE,
    PointsRule,
    members,
    score_all_customers,
    yearly_borrowing,
)
from duebook.sources.tables import Source, Sources

SCENARIOS = {
    "current": CURRENT_RULE,
    "wide": PointsRule(lower_bound=2_000_000, upper_bound=6_000_000),
    "steep": PointsRule(base=1100, extras=(100, 450, 900)),
}


def loyalty_rule_scenarios(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = PROCESS_DATE,
    scenarios: Mapping[str, PointsRule] = SCENARIOS,
    rule: PointsRule = CURRENT_RULE,
) -> DataFrame:
    """Evaluate alternative rules in a single pass, reporting total points, gainers and losers by tier.

    Gains and losses are measured against `rule`. Tier 0 contains customers who are ineligible for extra points.
    """
    amount = F.col("monto_solic_creditos")

    def evaluate_scenario(name: str, scenario: PointsRule) -> Column:
        tier = F.when(scenario.earns_extra(), scenario.tier(amount)).otherwise(0)
        return F.struct(F.lit(name), tier, scenario.points(amount))

    baseline_scores = score_all_customers(
        Sources.of(spark, source), as_of.year - 1, rule
    )
    outcomes = F.array(
        *(evaluate_scenario(name, scenario) for name, scenario in scenarios.items())
    )
    outcomes = outcomes.cast("array<struct<scenario string, tier long, points long>>")
    points_delta = F.col("points") - F.col("monto_pesos_todosuma")
    return (
        baseline_scores.select("monto_pesos_todosuma", F.inline(outcomes))
        .groupBy("scenario", "tier")
        .agg(
            F.count("*").alias("customers"),
            F.sum("points").alias("points"),
            F.count_if(points_delta > 0).alias("gainers"),
            F.count_if(points_delta < 0).alias("losers"),
        )
    )


def loyalty_tier_migration(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = PROCESS_DATE,
    rule: PointsRule = CURRENT_RULE,
) -> DataFrame:
    """Count transitions between borrowing tiers over the previous two years, by customer type.

    Tier 0 means no net borrowing.
    """
    sources = Sources.of(spark, source)
    granted_at = F.col("fecha_otorga_cred")
    requested_amount = F.col("monto_solicitado")
    periods = {
        "before": in_bank_year(granted_at, as_of.year - 2),
        "after": in_bank_year(granted_at, as_of.year - 1),
    }
    amount_exprs = {
        name: F.sum(F.when(in_period, requested_amount))
        for name, in_period in periods.items()
    }
    loans = sources.loans.filter(periods["before"] | periods["after"])

    def assign_tier(amount: Column) -> Column:
        return F.when(amount > 0, rule.tier(amount)).otherwise(0).cast("long")

    return (
        join_aggregates(
            members(sources), loans, "nro_cliente", amount_exprs, unique=True
        )
        .groupBy(
            "cod_tipo_cliente",
            *(assign_tier(F.col(name)).alias(f"tier_{name}") for name in periods),
        )
        .agg(
            F.count("*").alias("customers"),
            *(
                F.sum(rule.points(F.col(name))).alias(f"points_{name}")
                for name in periods
            ),
        )
    )


def loyalty_year_end_gap(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = PROCESS_DATE,
    rule: PointsRule = CURRENT_RULE,
) -> DataFrame:
    """Find customers who lose points or a waiver because the bank's year-end cutoff is the start of 31 December."""
    sources = Sources.of(spark, source)
    granted_at = F.col("fecha_otorga_cred")
    is_after_cutoff = ~in_bank_year(granted_at, as_of.year - 1)
    affected = (
        sources.loans.filter(in_calendar_year(granted_at, as_of.year - 1))
        .groupBy("nro_cliente")
        .agg(
            F.count("*").alias("loans"),
            total("monto_solicitado").alias("amount"),
            F.count_if(is_after_cutoff).alias("missed_loans"),
            total(F.when(is_after_cutoff, F.col("monto_solicitado"))).alias(
                "missed_amount"
            ),
        )
        .filter(F.col("missed_loans") > 0)
    )
    amount = F.col("amount")
    loan_count = F.col("loans")
    return affected.join(members(sources), "nro_cliente").select(
        "nro_cliente",
        "missed_loans",
        "missed_amount",
        rule.points(amount - F.col("missed_amount")).alias("points_awarded"),
        rule.points(amount).alias("points_full_year"),
        ((loan_count > 1) & (loan_count - F.col("missed_loans") <= 1)).alias(
            "loses_waiver"
        ),
    )


def approx_borrowing_percentiles(
    spark: SparkSession,
    source: Source,
    *,
    rule: PointsRule = CURRENT_RULE,
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate the tertiles of the amount borrowed, per customer type and year.

    Each estimate is an observed amount with a relative rank error of at most 1 / `accuracy`.
    """
    sources = Sources.of(spark, source)
    amount = F.col("amount")
    tertiles = F.percentile_approx(amount, [1 / 3, 2 / 3], accuracy)
    return (
        yearly_borrowing(sources.loans)
        .filter(amount > 0)
        .join(members(sources), "nro_cliente")
        .groupBy("cod_tipo_cliente", "loan_year")
        .agg(
            F.count("*").alias("borrowers"),
            F.count_if(amount < rule.lower_bound).alias("below_lower"),
            F.count_if(amount > rule.upper_bound).alias("above_upper"),
            tertiles[0].alias("lower_bound"),
            tertiles[1].alias("upper_bound"),
        )
    )
