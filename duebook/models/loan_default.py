"""Predict default risk for active loans so that a deferral can be offered early."""

from __future__ import annotations

import logging
from dataclasses import asdict
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.dates import days, start_of_day
from duebook.models.logistic import (
    LogisticModel,
    fit_logistic,
    publish_scores,
    smoothed_log_odds,
)
from duebook.operators.skew import aggregate_with_skew_handling, lookup_join
from duebook.plans.loans.instalments import join_loans, summarise_loans
from duebook.sources.schemas import BIGINT, BOOLEAN, DOUBLE, LOAN_ID_COLUMN, Table
from duebook.sources.scratch import materialize, scratch_scope
from duebook.sources.tables import Source, Sources
from duebook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MODEL_KEY = "model/loan_default_risk"
RISK_SCORES = Table(
    "loan_default_risk",
    {LOAN_ID_COLUMN: BIGINT, "defaulted": BOOLEAN, "risk": DOUBLE},
    key=(LOAN_ID_COLUMN,),
)

GRACE_DAYS = 30

# Smoothing priors for loans with little or no history: the rates of instalments paid late and
# beyond the grace period, and the weight of those priors as a number of instalments.
PRIOR_RATES = {"late": 0.2, "missed": 0.05}
PRIOR_INSTALMENTS = 3

# Features use a loan's own payment history plus history aggregated by customer and by product.
PEER_GROUP_KEYS = ("nro_cliente", "cod_credito")
PAYMENT_HISTORY_COLUMNS = ("fallen_due", *PRIOR_RATES)


def loan_default_risk(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    cutoff: date = date(2024, 1, 1),
    until: date = date(2024, 5, 1),
    training_periods: int = 3,
) -> DataFrame:
    """Predict the probability that an instalment due in [`cutoff`, `until`) stays unpaid beyond the grace period.

    The model is trained on earlier periods of the same length, the last of which ends one grace period
    before the cutoff. Features and training labels exclude payments made on or after the cutoff.
    """
    period_length = until - cutoff
    train_end = cutoff - timedelta(GRACE_DAYS)
    train_ranges = [
        (train_end - period_length * (lag + 1), train_end - period_length * lag)
        for lag in range(training_periods)
    ]
    is_training = F.col("start") < start_of_day(cutoff)
    warehouse = Warehouse(spark, output)
    features = _build_features()

    with scratch_scope(spark):
        history_df = _build_loan_history(
            Sources.of(spark, source), cutoff, [*train_ranges, (cutoff, until)]
        )
        active_df = _get_active_loans(materialize(history_df, "loan-records"))
        with warehouse.release() as release:
            release.record(
                MODEL_KEY,
                asdict(
                    fit_logistic(active_df.filter(is_training), "defaulted", features)
                ),
            )
        scores_df = active_df.filter(~is_training).withColumn(
            "risk", LogisticModel(**warehouse.journal[MODEL_KEY]).risk(features)
        )
        log.info(
            "loan default risk: %s",
            publish_scores(warehouse, RISK_SCORES, scores_df, "defaulted"),
        )
    return warehouse.read(RISK_SCORES)


def _build_loan_history(
    sources: Sources, cutoff: date, periods: list[tuple[date, date]]
) -> DataFrame:
    """Return one row per loan and period with its payment history as of `start` and the period's `defaulted` label."""
    due_date = F.col("fecha_venc_cuota")
    start = F.col("start")
    known_payment_date = F.col("known_payment")
    # Null out payments from the cutoff onward before merging versions, so they cannot mask an earlier payment.
    payment_before_cutoff = F.when(
        F.col("fecha_pago_cuota") < start_of_day(cutoff), F.col("fecha_pago_cuota")
    )
    instalments_df = sources.instalments.withColumn(
        "known_payment", payment_before_cutoff
    )
    period_bounds = F.array(
        *(
            F.struct(
                start_of_day(lower).alias("start"), start_of_day(upper).alias("end")
            )
            for lower, upper in periods
        )
    )

    deadline = F.col("deadline")
    is_due = due_date < start
    unpaid_until = F.least(known_payment_date, start)
    payment_date = F.when(start < start_of_day(cutoff), known_payment_date).otherwise(
        F.col("fecha_pago_cuota")
    )

    def aggregate_by_period(merged_df: DataFrame) -> DataFrame:
        return (
            merged_df.filter(due_date < start_of_day(max(end for _, end in periods)))
            .withColumns(
                {
                    "late_from": due_date + days(1),
                    "deadline": due_date + days(GRACE_DAYS),
                }
            )
            .select("*", F.inline(period_bounds))
            .filter(due_date < F.col("end"))
            .groupBy(LOAN_ID_COLUMN, "start")
            .agg(
                F.count_if(is_due).alias("fallen_due"),
                F.count_if(unpaid_until >= F.col("late_from")).alias("late"),
                F.count_if(unpaid_until > deadline).alias("missed"),
                F.count_if(is_due & (unpaid_until == start)).alias("overdue"),
                F.count_if(~is_due).alias("upcoming"),
                F.count_if(~is_due & (unpaid_until == start)).alias("exposed"),
                F.bool_or(
                    ~is_due & (payment_date.isNull() | (payment_date > deadline))
                ).alias("defaulted"),
            )
        )

    history_df = summarise_loans(instalments_df, aggregate_by_period)
    granted_df = join_loans(history_df, sources.loans, instalments_df).filter(
        F.col("fecha_otorga_cred") < start
    )
    return granted_df.select(*history_df.columns, *PEER_GROUP_KEYS)


def _get_active_loans(history_df: DataFrame) -> DataFrame:
    """Return loans with an instalment due in the period, joined to their peer groups' aggregated history."""
    active_df = history_df.filter(F.col("upcoming") > 0)
    for peer_key in PEER_GROUP_KEYS:
        active_df = lookup_join(
            active_df,
            _aggregate_peer_history(history_df, peer_key),
            [peer_key, "start"],
            "left",
            census=history_df,
            own_keys=True,
        )
    return active_df


def _aggregate_peer_history(history_df: DataFrame, peer_key: str) -> DataFrame:
    keys = [peer_key, "start"]
    sum_exprs = [
        F.sum(name).alias(f"{peer_key}_{name}") for name in PAYMENT_HISTORY_COLUMNS
    ]
    return aggregate_with_skew_handling(
        history_df, keys, lambda df: df.groupBy(keys).agg(*sum_exprs)
    )


def _build_features() -> dict[str, Column]:
    features = {
        "overdue": F.least("overdue", F.lit(1)),
        "long_overdue": F.least(F.greatest(F.col("overdue") - 1, F.lit(0)), F.lit(2)),
        "exposed": F.log(F.col("exposed") + 0.1),
    }
    for name, prior in PRIOR_RATES.items():
        features[name] = smoothed_log_odds(
            F.col(name), F.col("fallen_due"), prior, PRIOR_INSTALMENTS
        )
    for peer_key in PEER_GROUP_KEYS:
        # Fall back to the loan's own history when its customer or product is missing.
        late_count, due_count = (
            F.coalesce(f"{peer_key}_{name}", name) for name in ("late", "fallen_due")
        )
        features[f"{peer_key}_late"] = smoothed_log_odds(
            late_count, due_count, PRIOR_RATES["late"], PRIOR_INSTALMENTS
        )
    return features
