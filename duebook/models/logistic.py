"""Logistic regression, fitted by MLlib and applied as a plain column expression."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.money import total
from duebook.sources.schemas import Table
from duebook.sources.scratch import materialize_and_measure
from duebook.sources.warehouse import Metrics, Warehouse

# Round weights so that scores do not depend on floating-point summation order across tasks.
WEIGHT_DECIMALS = 5

# Number of equal-width score bins used for model evaluation.
EVALUATION_BINS = 10_000


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression parameters: an intercept and one weight per named feature."""

    intercept: float
    weights: Mapping[str, float]

    def risk(self, features: Mapping[str, Column]) -> Column:
        """Return the predicted probability. Features must not be null."""
        margin = sum(
            (features[name] * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        return 1 / (1 + F.exp(-margin))


def fit_logistic(
    df: DataFrame, label_col: str, features: Mapping[str, Column]
) -> LogisticModel:
    """Fit a logistic regression on all rows, falling back to the smoothed base rate if either class is absent.

    Features are materialized because the optimiser makes many passes over them.
    """
    examples_df = df.select(
        F.col(label_col).cast("int").alias("label"),
        F.array(*features.values()).alias("features"),
    )
    examples_df, metrics = materialize_and_measure(
        examples_df, "cases", {"cases": F.count("*"), "positives": total("label")}
    )
    row_count = metrics["cases"]
    positives = metrics["positives"]
    if not 0 < positives < row_count:
        return LogisticModel(log((positives + 1) / (row_count - positives + 1)), {})
    train_df = examples_df.withColumn("features", array_to_vector(F.col("features")))
    model = LogisticRegression(regParam=1 / row_count, tol=1e-5).fit(train_df)
    weights = {
        name: round(float(weight), WEIGHT_DECIMALS)
        for name, weight in zip(features, model.coefficients)
    }
    return LogisticModel(round(model.intercept, WEIGHT_DECIMALS), weights)


def smoothed_log_odds(
    successes: Column, trials: Column, prior: float, prior_weight: float
) -> Column:
    """Return the log-odds of a rate, smoothed toward `prior` with `prior_weight` pseudo-observations."""
    return F.log(
        (successes + prior * prior_weight)
        / (trials - successes + (1 - prior) * prior_weight)
    )


def roc_auc(scores_df: DataFrame, label_col: str) -> float | None:
    """Return the ROC AUC of the `risk` scores, or None if either class is absent.

    Uses a histogram of at most `EVALUATION_BINS` + 1 rows to avoid a global sort of the scores.
    """
    label = F.col(label_col)
    histogram_df = scores_df.groupBy(F.rint(F.col("risk") * EVALUATION_BINS)).agg(
        F.count_if(label), F.count_if(~label)
    )
    concordant_pairs, positives, negatives = 0.0, 0, 0
    for _, bin_positives, bin_negatives in sorted(histogram_df.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
    return (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )


def publish_scores(
    warehouse: Warehouse, table: Table, scores_df: DataFrame, label_col: str
) -> Metrics:
    """Publish a table of `risk` scores and record calibration metrics and ROC AUC in the journal."""
    calibration_exprs = {
        "mean_risk": F.avg("risk"),
        "actual_share": F.avg(F.col(label_col).cast("double")),
    }
    with warehouse.release() as release:
        metrics = release.replace(table, scores_df, calibration_exprs)
        metrics["roc_auc"] = roc_auc(release.read(table), label_col)
        release.record(f"quality/{table.name}", metrics)
    return metrics
