"""Predict late payment of clinic bills so that reminders can be sent before fines accrue."""

from __future__ import annotations

import logging
from dataclasses import asdict
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.defaults import PROCESS_DATE
from duebook.functions.dates import start_of_day
from duebook.functions.money import or_zero, total
from duebook.models.logistic import (
    LogisticModel,
    fit_logistic,
    publish_scores,
    smoothed_log_odds,
)
from duebook.operators.skew import lookup_join
from duebook.plans.fines.pricing import bills
from duebook.session import run_concurrently
from duebook.sources.schemas import BIGINT, BOOLEAN, DOUBLE, Table
from duebook.sources.scratch import materialize, scratch_scope
from duebook.sources.tables import Source, Sources
from duebook.sources.warehouse import Metrics, Release, Snapshot, Warehouse

log = logging.getLogger(__name__)

MODEL_KEY = "model/late_payment_risk"
RISK_SCORES = Table(
    "late_payment_risk",
    {"ate_id": BIGINT, "is_late": BOOLEAN, "risk": DOUBLE},
    key=("ate_id",),
)

# Payment history per patient and per specialty is persisted as part of the model.
PAYMENT_HISTORY_TABLES = {
    key: Table(
        f"late_payment_record_by_{key}",
        dict.fromkeys([key, f"{key}_bills", f"{key}_late"], BIGINT),
    )
    for key in ("pac_run", "esp_id")
}

PRIOR_BILLS = 4
STANDARD_TERM_DAYS = 30
MAX_PLAUSIBLE_AGE = 110


def late_payment_risk(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    cutoff: date = date(2024, 1, 1),
    as_of: date = PROCESS_DATE,
) -> DataFrame:
    """Train on bills due before `cutoff` and score bills due in [`cutoff`, `as_of`).

    Features are the payment term, the patient's age, and the historical late payment rates of the
    patient and the specialty. Payments of the scored bills are used only for model evaluation.
    """
    sources = Sources.of(spark, source)
    warehouse = Warehouse(spark, output)
    is_training = F.col("fecha_venc_pago") < start_of_day(cutoff)
    with scratch_scope(spark):
        bills_df = materialize(build_labeled_bills(sources, as_of), "bills")
        _train_model(bills_df.filter(is_training), sources, warehouse)
        scores_df = score_bills(
            bills_df.filter(~is_training), sources, warehouse.snapshot()
        )
        log.info(
            "late payment risk: %s",
            publish_scores(warehouse, RISK_SCORES, scores_df, "is_late"),
        )
    return warehouse.read(RISK_SCORES)


def build_labeled_bills(sources: Sources, due_before: date) -> DataFrame:
    """Return the feature inputs and `is_late` label for each bill that has a visit and is due before `due_before`."""
    due_date = F.col("fecha_venc_pago")
    bills_df = (
        bills(sources.payments)
        .filter(due_date < start_of_day(due_before))
        .join(sources.visits, "ate_id")
    )
    return bills_df.select(
        "ate_id",
        *PAYMENT_HISTORY_TABLES,
        due_date,
        F.datediff(due_date, "fecha_atencion").alias("term_days"),
        F.coalesce(F.col("fecha_pago") > due_date, F.lit(True)).alias("is_late"),
    )


def score_bills(bills_df: DataFrame, sources: Sources, snapshot: Snapshot) -> DataFrame:
    """Score each bill with the saved model, adding a `risk` column."""
    saved_model = snapshot.journal[MODEL_KEY]
    risk = LogisticModel(**saved_model["regression"]).risk(
        _build_features(saved_model["base_rate"], own_bill_counted=False)
    )
    return _join_feature_inputs(bills_df, sources, snapshot).withColumn("risk", risk)


def _train_model(train_df: DataFrame, sources: Sources, warehouse: Warehouse) -> None:
    def write_history(release: Release, key: str) -> Metrics:
        table = PAYMENT_HISTORY_TABLES[key]
        history_df = (
            train_df.groupBy(key)
            .agg(F.count("*"), F.count_if("is_late"))
            .toDF(*table.columns)
        )
        return release.replace(
            table,
            history_df,
            {"bills": total(f"{key}_bills"), "late": total(f"{key}_late")},
        )

    with warehouse.release() as release:
        metrics, _ = run_concurrently(
            warehouse.spark,
            *(partial(write_history, release, key) for key in PAYMENT_HISTORY_TABLES),
        )
        base_rate = (metrics["late"] + 1) / (metrics["bills"] + 2)
        features = _build_features(base_rate, own_bill_counted=True)
        regression = fit_logistic(
            _join_feature_inputs(train_df, sources, release), "is_late", features
        )
        release.record(
            MODEL_KEY, {"base_rate": base_rate, "regression": asdict(regression)}
        )


def _join_feature_inputs(
    bills_df: DataFrame, sources: Sources, snapshot: Snapshot
) -> DataFrame:
    """Add both payment histories and the birth date. Patient data is pre-joined so bills are shuffled only once."""
    birth_dates_df = sources.patients.select("pac_run", "fecha_nacimiento")
    patients_df = snapshot.read(PAYMENT_HISTORY_TABLES["pac_run"]).join(
        birth_dates_df, "pac_run", "full"
    )
    joined_df = lookup_join(
        bills_df, patients_df, "pac_run", "left", census=sources.visits
    )
    return lookup_join(
        joined_df,
        snapshot.read(PAYMENT_HISTORY_TABLES["esp_id"]),
        "esp_id",
        "left",
        census=sources.visits,
    )


def _build_features(base_rate: float, own_bill_counted: bool) -> dict[str, Column]:
    def target_encode(key: str) -> Column:
        bill_count = F.col(f"{key}_bills")
        late_count = F.col(f"{key}_late")
        if own_bill_counted:
            # Leave-one-out: exclude a training bill from its own history to avoid target leakage.
            bill_count = bill_count - 1
            late_count = late_count - F.col("is_late").cast("int")
        return smoothed_log_odds(
            or_zero(late_count), or_zero(bill_count), base_rate, PRIOR_BILLS
        )

    term_days = F.when(F.col("term_days") > 0, F.col("term_days"))
    raw_age = F.year("fecha_venc_pago") - F.year("fecha_nacimiento")
    age = F.when(raw_age.between(0, MAX_PLAUSIBLE_AGE), raw_age)
    return {
        **{f"record_of_{key}": target_encode(key) for key in PAYMENT_HISTORY_TABLES},
        "term": or_zero(F.log(term_days / STANDARD_TERM_DAYS)),
        "age": or_zero(age / MAX_PLAUSIBLE_AGE),
        "age_unknown": age.isNull().cast("int"),
    }
