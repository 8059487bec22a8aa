"""Streaming jobs for clinic visits and payments."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.defaults import PROCESS_DATE
from duebook.errors import Refusal
from duebook.functions.dates import days, start_of_day, full_days_between
from duebook.operators.mutations import align_by_name, union_all, upsert_by_key
from duebook.operators.skew import (
    repartition_unless_skewed,
    lookup_join,
    split_by_hot_keys,
)
from duebook.plans.fines.pricing import DAILY_RATES, filter_late_payments, compute_fines
from duebook.plans.workload.reports import yearly_workloads
from duebook.sources.schemas import BIGINT, BOOLEAN, PAYMENTS, TEXT, TIME, VISITS, Table
from duebook.sources.scratch import materialize
from duebook.sources.tables import Sources
from duebook.sources.warehouse import Release, Snapshot, Warehouse
from duebook.streaming.feeds import (
    AVAILABLE_NOW,
    Pace,
    read_source_stream,
    process_stream,
)

POSTED_FINES = Table(
    "posted_fines",
    {
        **PAYMENTS.columns,
        "pac_run": BIGINT,
        "dias_morosidad": BIGINT,
        "monto_multa": BIGINT,
    },
    key=tuple(PAYMENTS.columns),
    sought_by="ate_id",
)

# `doctor` is a non-null merge key derived from `med_run`, so visits without a doctor can be upserted too.
WORKLOADS = Table(
    "doctor_workloads",
    {
        "visit_year": BIGINT,
        "doctor": TEXT,
        "med_run": BIGINT,
        "visits": BIGINT,
        "last_visit": TIME,
    },
    key=("visit_year", "doctor"),
    sought_by="med_run",
)
PEAKS = Table("workload_peaks", {"visit_year": BIGINT, "peak": BIGINT})

SETTLEMENTS = Table(
    "visit_settlements",
    {
        "ate_id": BIGINT,
        "fecha_atencion": TIME,
        "fecha_pago": TIME,
        "days_to_pay": BIGINT,
    },
    key=("ate_id",),
    sought_by="ate_id",
)
VISITS_IN_TERM = Table(
    "visits_in_term",
    {"ate_id": BIGINT, "fecha_atencion": TIME, "waiting": BOOLEAN},
    ("ate_id",),
    sought_by="ate_id",
)
PAYMENTS_SEEN = Table(
    "payments_seen", {"ate_id": BIGINT, "fecha_pago": TIME}, sought_by="ate_id"
)

# Journal key for the expiry cutoff. Visits before that date have expired.
SETTLEMENT_EXPIRY_KEY = "settlement/expiry"


def stream_late_payment_fines(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    daily_rates: Mapping[str, int] = DAILY_RATES,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Compute fines for late payments as they arrive. Payments are deduplicated with no time limit."""
    warehouse = Warehouse(spark, output)

    def insert_fines(batch_df: DataFrame, release: Release) -> None:
        sources = Sources.of(spark, source)
        new_payments = repartition_unless_skewed(batch_df, "ate_id").distinct()
        if release.has(POSTED_FINES):
            new_payments = new_payments.join(
                release.seek(POSTED_FINES, batch_df),
                list(POSTED_FINES.key),
                "left_anti",
            )
        release.insert(POSTED_FINES, compute_fines(new_payments, sources, daily_rates))

    process_stream(
        filter_late_payments(read_source_stream(spark, source, PAYMENTS, pace)),
        warehouse,
        "late_payment_fines",
        insert_fines,
        pace,
    )
    return warehouse.read(POSTED_FINES)


def stream_doctor_workload(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update each doctor's yearly visit count and report its gap to the yearly peak.

    A new peak changes every gap in that year, so gaps are computed on read. Each micro-batch writes only the
    updated doctors and the yearly peaks, and `get_current_workloads` joins the two.
    """
    warehouse = Warehouse(spark, output)

    def upsert_workloads(updates: DataFrame, release: Release) -> None:
        updates = materialize(updates, "workloads")
        release.merge(
            WORKLOADS, updates.withColumn("doctor", F.concat_ws("", "med_run"))
        )
        # Counts never decrease, so a year's peak is either the stored peak or an updated count.
        peaks = release.read(PEAKS).union(updates.select("visit_year", "visits"))
        release.replace(
            PEAKS, peaks.groupBy("visit_year").agg(F.max("peak").alias("peak"))
        )

    process_stream(
        yearly_workloads(read_source_stream(spark, source, VISITS, pace)),
        warehouse,
        "doctor_workload",
        upsert_workloads,
        pace,
    )
    return get_current_workloads(warehouse.snapshot())


def get_current_workloads(snapshot: Snapshot) -> DataFrame:
    """Return the stored workloads with each one's gap to the yearly peak."""
    # Safe to broadcast: the peaks table has one row per calendar year, regardless of the number of doctors.
    workloads = snapshot.read(WORKLOADS).join(
        F.broadcast(snapshot.read(PEAKS)), "visit_year"
    )
    return workloads.withColumn("behind_peak", F.col("peak") - F.col("visits")).drop(
        "doctor", "peak"
    )


def stream_visit_settlement(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    as_of: date = PROCESS_DATE,
    term_days: int = 90,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Join visits to payments made within the payment term, and report visits that expired unpaid.

    Visits and payments can arrive in either order, so payments are persisted and every visit referenced by a
    micro-batch is recomputed. The output table holds matched and expired visits. Visits whose term extends past
    `as_of` are tracked in a separate table, so a restart with a later date can expire those still unpaid.
    """
    warehouse = Warehouse(spark, output)
    cutoff = as_of - timedelta(term_days)
    is_expired = F.col("fecha_atencion") < start_of_day(cutoff)
    visits = (
        read_source_stream(spark, source, VISITS, pace)
        .select("ate_id", "fecha_atencion")
        .dropna()
    )
    payments = (
        read_source_stream(spark, source, PAYMENTS, pace)
        .select(*PAYMENTS_SEEN.columns)
        .dropna()
    )

    def upsert_settlements(batch_df: DataFrame, release: Release) -> None:
        affected_visits = batch_df.filter(F.isnotnull("fecha_atencion")).select(
            "ate_id", "fecha_atencion"
        )
        release.insert(PAYMENTS_SEEN, batch_df.filter(F.isnotnull("fecha_pago")))
        if release.has(SETTLEMENTS):
            stored_visits = union_all(
                release.seek(table, batch_df).select(affected_visits.columns)
                for table in (SETTLEMENTS, VISITS_IN_TERM)
            )
            affected_visits, stored_payments = affected_visits.unionByName(
                stored_visits
            ).distinct(), release.seek(PAYMENTS_SEEN, batch_df)
        else:
            stored_payments = release.read(PAYMENTS_SEEN)
        settlements = materialize(
            _build_settlements(affected_visits, stored_payments, term_days),
            "settlements",
        )
        is_unpaid = F.isnull("fecha_pago")
        release.merge(SETTLEMENTS, settlements.filter(is_expired | ~is_unpaid))
        visits_in_term = settlements.filter(~is_expired).select(
            *affected_visits.columns, is_unpaid.alias("waiting")
        )
        release.merge(VISITS_IN_TERM, visits_in_term.distinct())
        release.record(SETTLEMENT_EXPIRY_KEY, {"before": str(cutoff)})

    _expire_pending_visits(warehouse, cutoff)
    process_stream(
        visits.unionByName(payments, allowMissingColumns=True),
        warehouse,
        "visit_settlement",
        upsert_settlements,
        pace,
    )
    return warehouse.read(SETTLEMENTS)


def _expire_pending_visits(warehouse: Warehouse, cutoff: date) -> None:
    """Record pending visits as unpaid if their payment term has expired since the previous run."""
    previous_cutoff = warehouse.journal.get(SETTLEMENT_EXPIRY_KEY, {}).get(
        "before", str(cutoff)
    )
    if previous_cutoff > str(cutoff):
        raise Refusal(f"the visits before {previous_cutoff} have already expired")
    if previous_cutoff < str(cutoff):
        with warehouse.release() as release:
            visits = release.read(VISITS_IN_TERM)
            is_expired = F.col("fecha_atencion") < start_of_day(cutoff)
            unpaid_visits = visits.filter(is_expired & F.col("waiting")).drop("waiting")
            release.merge(SETTLEMENTS, align_by_name(unpaid_visits, SETTLEMENTS))
            release.replace(VISITS_IN_TERM, visits.filter(~is_expired))
            release.record(SETTLEMENT_EXPIRY_KEY, {"before": str(cutoff)})


def _build_settlements(
    visits: DataFrame, payments: DataFrame, term_days: int
) -> DataFrame:
    """Left join each visit to its distinct payments within the payment term."""
    visited_at = F.col("fecha_atencion")
    paid_at = F.col("fecha_pago")
    is_within_term = (paid_at >= visited_at) & (paid_at - visited_at <= days(term_days))
    regular_payments, hot_key_payments = split_by_hot_keys(payments, "ate_id")
    distinct_payments = (
        regular_payments.repartition("ate_id")
        .distinct()
        .withColumnRenamed("ate_id", "paid_for")
    )
    settlements = visits.join(
        distinct_payments,
        (F.col("ate_id") == F.col("paid_for")) & is_within_term,
        "left",
    ).drop("paid_for")
    if hot_key_payments is not None:
        hot_key_matches = lookup_join(
            hot_key_payments.distinct(), visits, "ate_id", census=payments
        ).filter(is_within_term)
        settlements = upsert_by_key(
            settlements, materialize(hot_key_matches, "hot-visits"), "ate_id"
        )
    return settlements.withColumn("days_to_pay", full_days_between(visited_at, paid_at))
