"""Solve for the implied monthly rate (IRR) at which a loan's instalments repay its principal.

The unknown is `decay`, the absolute value of ln(1 + rate). The log of the instalments' present value is
convex in it, so Newton's method converges from 0 to the unique root. To avoid overflow, instalments are
discounted relative to the first instalment if the rate is positive, and to the last if it is negative.

A schedule typically consists of one run of equal instalments. Each run is summed as a geometric series,
so an iteration evaluates one or two terms per loan rather than one per instalment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.operators.sequences import BLOCK_BITS
from duebook.operators.skew import lookup_join
from duebook.plans.loans.instalments import deduplicate_instalments
from duebook.sources.schemas import LOAN_ID_COLUMN
from duebook.sources.scratch import materialize, materialize_and_measure
from duebook.sources.tables import Source, Sources

# Convergence is quadratic, so one step from a residual this small leaves an error below double precision.
TOLERANCE = 1e-9

# Each step cuts the product of residual and slope by a factor of four, so this suffices for any bigint schedule.
MAX_ITERATIONS = 60


def loan_implied_rate(
    spark: SparkSession, source: Source, *, longest_in_row: int = 1200
) -> DataFrame:
    """Derive each loan's monthly interest rate from its principal and schedule, since no table stores it.

    Schedules with instalment numbers up to `longest_in_row` are collected into an array and solved in one row.
    Longer schedules are solved by iterative distributed aggregation instead.
    """
    sources = Sources.of(spark, source)
    valid_instalments = sources.instalments.select(
        LOAN_ID_COLUMN, "nro_cuota", "valor_cuota"
    ).filter("nro_cuota >= 1 AND valor_cuota > 0")
    runs = _find_constant_value_runs(deduplicate_instalments(valid_instalments))
    run = F.col("run")
    run_total = run["length"] * run["value"]
    schedules = runs.groupBy(LOAN_ID_COLUMN).agg(
        F.sum(run["length"]).alias("instalments"),
        F.sum(run_total).alias("total_due"),
        (
            F.sum(run_total * (run["low"] / 2 + run["high"] / 2)) / F.sum(run_total)
        ).alias("mean_number"),
        F.min(run["low"]).alias("first"),
        F.max(run["high"]).alias("last"),
        F.sort_array(F.collect_list(F.when(run["high"] <= longest_in_row, run))).alias(
            "runs"
        ),
    )
    principals = sources.loans.select(LOAN_ID_COLUMN, "monto_solicitado").filter(
        "monto_solicitado > 0"
    )
    loans = _with_initial_estimate(schedules.join(principals, LOAN_ID_COLUMN))

    is_long = F.col("last") > longest_in_row
    rates = _to_monthly_rates(_solve_per_row(loans.filter(~is_long)))
    if not valid_instalments.filter(F.col("nro_cuota") > longest_in_row).count():
        return rates
    return rates.unionByName(
        _to_monthly_rates(
            _solve_by_aggregation(
                loans.filter(is_long).drop("runs"), runs, valid_instalments
            )
        )
    )


def _find_constant_value_runs(instalments: DataFrame) -> DataFrame:
    """Return one `run` per sequence of consecutive equal instalments, split by block to bound the window size."""
    instalment_no = F.col("nro_cuota")
    with_block = instalments.withColumn(
        "block", F.shiftright(instalment_no, BLOCK_BITS)
    )
    run_id = instalment_no - F.row_number().over(
        Window.partitionBy(LOAN_ID_COLUMN, "block", "valor_cuota").orderBy(
            instalment_no
        )
    )
    run = F.struct(
        F.min(instalment_no).alias("low"),
        F.max(instalment_no).alias("high"),
        F.count("*").alias("length"),
        F.col("valor_cuota").alias("value"),
    )
    grouped = with_block.withColumn("stretch", run_id).groupBy(
        LOAN_ID_COLUMN, "block", "valor_cuota", "stretch"
    )
    return grouped.agg(run.alias("run")).select(LOAN_ID_COLUMN, "run")


def _with_initial_estimate(loans: DataFrame) -> DataFrame:
    """Add `estimate` (one Newton step from 0) and the discounting `origin` (`first`, or `-last` for negative rates)."""
    total_due = F.col("total_due")
    principal = F.col("monto_solicitado")
    residual = F.abs(F.log(total_due / principal))
    origin = F.when(total_due >= principal, F.col("first")).otherwise(-F.col("last"))
    return loans.withColumns(
        {
            "origin": origin,
            "estimate": _build_estimate(residual / F.col("mean_number"), residual),
        }
    )


def _build_estimate(decay: Column, previous_residual: Column) -> Column:
    return F.struct(
        decay.alias("decay"), (F.abs(previous_residual) <= TOLERANCE).alias("solved")
    )


def _to_geometric_series(run: Column) -> Column:
    """Convert a run to a struct of its `distance` from the origin, `length` and `value`."""
    origin = F.col("origin")
    distance = F.when(origin > 0, run["low"]).otherwise(-run["high"]) - origin
    return F.struct(distance, run["length"], run["value"]).cast(
        "struct<distance double, length double, value double>"
    )


def _series_numerator(series: Column, decay: Column) -> Column:
    """Return the numerator of a run's geometric sum. All runs share the denominator, expm1(-decay)."""
    return (
        series["value"]
        * F.exp(-decay * series["distance"])
        * F.expm1(-decay * series["length"])
    )


def _negative_numerator_derivative(series: Column, decay: Column) -> Column:
    """Return the negative derivative of `_series_numerator` with respect to `decay`."""
    distance = series["distance"]
    length = series["length"]
    factor = distance * F.expm1(-decay * length) + length * F.exp(-decay * length)
    return series["value"] * F.exp(-decay * distance) * factor


def _newton_step(decay: Column, numerator: Column, neg_derivative: Column) -> Column:
    origin = F.col("origin")
    residual = (
        F.log(numerator / F.expm1(-decay) / F.col("monto_solicitado")) - origin * decay
    )
    mean_distance = neg_derivative / numerator + 1 / F.expm1(decay)
    return _build_estimate(decay + residual / (origin + mean_distance), residual)


def _solve_per_row(loans: DataFrame) -> DataFrame:
    def update_estimate(estimate: Column, _: Column) -> Column:
        decay, zero = estimate["decay"], F.lit(0.0)
        neg_derivative = F.aggregate(
            "runs",
            zero,
            lambda acc, series: acc + _negative_numerator_derivative(series, decay),
        )
        next_estimate = F.aggregate(
            "runs",
            zero,
            lambda acc, series: acc + _series_numerator(series, decay),
            lambda numerator: _newton_step(decay, numerator, neg_derivative),
        )
        return F.when(estimate["solved"], estimate).otherwise(next_estimate)

    iterations = F.sequence(F.lit(1), F.lit(MAX_ITERATIONS))
    with_series = loans.withColumn("runs", F.transform("runs", _to_geometric_series))
    return with_series.withColumn(
        "estimate", F.aggregate(iterations, "estimate", update_estimate)
    )


def _solve_by_aggregation(
    loans: DataFrame, runs: DataFrame, skew_reference: DataFrame
) -> DataFrame:
    loans = materialize(loans, "rates")
    runs = materialize(
        lookup_join(runs, loans, LOAN_ID_COLUMN, "left_semi", census=skew_reference),
        "runs",
    )
    series = _to_geometric_series(F.col("run"))
    estimate = F.col("estimate")
    decay = estimate["decay"]
    sums = F.sum(_series_numerator(series, decay)).alias("numerator"), F.sum(
        _negative_numerator_derivative(series, decay)
    ).alias("fall")
    next_estimate = F.when(estimate["solved"], estimate).otherwise(
        _newton_step(decay, F.col("numerator"), F.col("fall"))
    )
    for _ in range(MAX_ITERATIONS):
        aggregated = (
            lookup_join(runs, loans, LOAN_ID_COLUMN).groupBy(loans.columns).agg(*sums)
        )
        updated = aggregated.withColumn("estimate", next_estimate).select(loans.columns)
        loans, metrics = materialize_and_measure(
            updated, "rates", {"open": F.count_if(~estimate["solved"])}
        )
        if not metrics["open"]:
            break
    return loans


def _to_monthly_rates(loans: DataFrame) -> DataFrame:
    rate = F.expm1(F.signum("origin") * F.col("estimate.decay"))
    converged_rate = F.when(F.col("estimate.solved"), rate).otherwise(
        F.raise_error("an implied rate did not converge")
    )
    return loans.select(
        LOAN_ID_COLUMN, "instalments", "total_due", converged_rate.alias("monthly_rate")
    )
