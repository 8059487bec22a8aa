"""Streaming versions of the bank's jobs, consuming loans and requests.

By default, each micro-batch looks up customers, loans and instalments in the source extracts, which suits a backfill.
For small, frequent batches, set `history` to an output directory of `bank_history_refresh`. Each batch then reads only
the Parquet pages for its own keys, as of the history store's last refresh.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.defaults import PROCESS_DATE
from duebook.functions.dates import year_of
from duebook.operators.mutations import insert_by_name
from duebook.plans.customers.history import HistoryStoreSources
from duebook.plans.deferral.assessment import (
    DEFERRAL_RATES,
    LAST_INSTALMENT_ALIASES,
    ProductRate,
    assess_requests,
)
from duebook.plans.deferral.replay import replay_deferrals
from duebook.plans.deferral.schedule import (
    OUT_OF_RANGE_DEFERRALS,
    waived_instalments,
    waiver_update_exprs,
)
from duebook.plans.loyalty.scoring import (
    CURRENT_RULE,
    PointsRule,
    members,
    resolve_requests,
    score_customer_years,
    yearly_borrowing,
)
from duebook.plans.requests import DecisionLog, accepted, define_rejects_table
from duebook.sources import schemas
from duebook.sources.schemas import (
    BIGINT,
    BOOLEAN,
    INSTALMENTS,
    LOAN_ID_COLUMN,
    RATE,
    TIME,
    Table,
)
from duebook.sources.scratch import materialize, materialize_if_large
from duebook.sources.tables import Sources
from duebook.sources.warehouse import Release, Snapshot, Warehouse
from duebook.streaming.feeds import (
    AVAILABLE_NOW,
    Pace,
    read_source_stream,
    process_stream,
)

YEARLY_POINTS = Table(
    "yearly_points",
    {
        "nro_cliente": BIGINT,
        "loan_year": BIGINT,
        "amount": BIGINT,
        "waiver_eligible": BOOLEAN,
        "points": BIGINT,
    },
    key=("nro_cliente", "loan_year"),
    sought_by="nro_cliente",
)

REQUESTED_POINTS = Table(
    "requested_points",
    {
        "nro_cliente": BIGINT,
        "requests": BIGINT,
        "last_requested_at": TIME,
        "monto_solic_creditos": BIGINT,
        "monto_pesos_todosuma": BIGINT,
    },
    key=("nro_cliente",),
    sought_by="nro_cliente",
)
POINTS_SERVED = Table(
    "points_requests_served",
    {"request_id": BIGINT, "requested_at": TIME, "nro_cliente": BIGINT},
    key=("request_id",),
    sought_by="request_id",
)
POINTS_REJECTED = define_rejects_table(
    "points_requests_rejected", schemas.LOYALTY_REQUESTS, "request_id"
)
POINTS_LOG = DecisionLog(POINTS_SERVED, POINTS_REJECTED)

DEFERRED_INSTALMENTS = Table(
    "deferred_instalments", INSTALMENTS.columns, INSTALMENTS.key
)
DEFERRALS_GRANTED = Table(
    "deferrals_granted",
    {
        **schemas.DEFERRAL_REQUESTS.columns,
        "product_rate": RATE,
        "rate": RATE,
        "new_instalments": BIGINT,
        "waived": BOOLEAN,
        **{
            name: INSTALMENTS.columns[column]
            for column, name in LAST_INSTALMENT_ALIASES.items()
        },
    },
    key=("request_id",),
    sought_by=LOAN_ID_COLUMN,
)
DEFERRALS_REJECTED = define_rejects_table(
    "deferrals_rejected", schemas.DEFERRAL_REQUESTS, "request_id"
)
DEFERRALS_LOG = DecisionLog(DEFERRALS_GRANTED, DEFERRALS_REJECTED)


def stream_loyalty_points(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    rule: PointsRule = CURRENT_RULE,
    history: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each customer's yearly points as loans arrive. A new loan can change how the whole year is scored."""
    warehouse = Warehouse(spark, output)

    def upsert_yearly_points(batch_df: DataFrame, release: Release) -> None:
        # Materialize once; otherwise every action on the batch would reload and update the state store.
        batch_df = materialize(batch_df, "borrowing")
        sources = _load_static_tables(spark, source, history)
        members_df = members(
            sources, sources.around_keys(schemas.CUSTOMERS, batch_df, "nro_cliente")
        )
        score_exprs = {
            "waiver_eligible": F.col("loans") > 1,
            "points": rule.points(F.col("amount")),
        }
        release.merge(
            YEARLY_POINTS,
            batch_df.join(members_df, "nro_cliente").withColumns(score_exprs),
        )

    process_stream(
        yearly_borrowing(read_source_stream(spark, source, schemas.LOANS, pace)),
        warehouse,
        "loyalty_points",
        upsert_yearly_points,
        pace,
    )
    return warehouse.read(YEARLY_POINTS)


def stream_loyalty_requests(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    rule: PointsRule = CURRENT_RULE,
    history: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Process each incoming points request exactly once. A customer's latest request determines their score."""
    warehouse = Warehouse(spark, output)

    def process_requests(batch_df: DataFrame, release: Release) -> None:
        sources = _load_static_tables(spark, source, history)
        pending_df = POINTS_LOG.undecided(batch_df, release)
        outcomes_df = materialize(resolve_requests(pending_df, sources), "outcomes")
        POINTS_LOG.record(release, outcomes_df)

        accepted_df = accepted(outcomes_df).selectExpr(
            "nro_cliente", "1L AS requests", "requested_at AS last_requested_at"
        )
        existing_df = release.seek(REQUESTED_POINTS, accepted_df)
        totals_df = (
            accepted_df.unionByName(existing_df.select(accepted_df.columns))
            .groupBy("nro_cliente")
            .agg(
                F.sum("requests").alias("requests"),
                F.max("last_requested_at").alias("last_requested_at"),
            )
            .withColumn("loan_year", year_of("last_requested_at") - 1)
        )
        release.merge(
            REQUESTED_POINTS,
            score_customer_years(
                materialize_if_large(totals_df, "tallies"), sources, rule
            ),
        )

    process_stream(
        read_source_stream(spark, source, schemas.LOYALTY_REQUESTS, pace),
        warehouse,
        "loyalty_requests",
        process_requests,
        pace,
    )
    return warehouse.read(REQUESTED_POINTS)


def stream_instalment_deferral(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    as_of: date = PROCESS_DATE,
    rates: Sequence[ProductRate] = DEFERRAL_RATES,
    history: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Apply each incoming deferral request exactly once, and return the final instalment of every deferred loan.

    The loans affected by a batch are recomputed by replaying their granted requests, so a late-arriving request
    is applied in order and the subsequent stored instalments are corrected. If a request overflows the data type of
    an amount or due date, that value becomes null and the request is stored with the reason `out_of_range`.
    """
    warehouse = Warehouse(spark, output)

    def apply_deferrals(batch_df: DataFrame, release: Release) -> None:
        sources = _load_static_tables(spark, source, history)
        pending_df = DEFERRALS_LOG.undecided(batch_df, release)
        outcomes_df = materialize(
            assess_requests(pending_df, sources, as_of, rates, one_per_loan=False),
            "outcomes",
        )
        DEFERRALS_LOG.record(release, outcomes_df)

        granted_df = materialize_if_large(
            release.seek(DEFERRALS_GRANTED, accepted(outcomes_df)), "chains"
        )
        replay_result = replay_deferrals(granted_df, census=granted_df)
        release.merge(
            DEFERRED_INSTALMENTS,
            _build_instalment_changes(granted_df, replay_result.instalments),
            key=[LOAN_ID_COLUMN],
        )
        if replay_result.affected:
            release.merge(OUT_OF_RANGE_DEFERRALS, replay_result.out_of_range)

    process_stream(
        read_source_stream(spark, source, schemas.DEFERRAL_REQUESTS, pace),
        warehouse,
        "instalment_deferral",
        apply_deferrals,
        pace,
    )
    return _get_final_instalments(warehouse.snapshot())


def _load_static_tables(
    spark: SparkSession, source: str, history: str | None
) -> Sources:
    extracts = Sources.of(spark, source)
    return (
        HistoryStoreSources(Warehouse(spark, history).snapshot(), extracts)
        if history
        else extracts
    )


def _build_instalment_changes(
    granted_df: DataFrame, appended_df: DataFrame
) -> DataFrame:
    """Union the original final instalments waived by granted requests with the instalments those requests append."""
    waiver_exprs = {
        name: F.when(F.col("waived"), expr)
        for name, expr in waiver_update_exprs().items()
    }
    appended_df = appended_df.withColumns(waiver_exprs).drop("request_id", "waived")
    return insert_by_name(waived_instalments(granted_df).distinct(), appended_df)


def _get_final_instalments(snapshot: Snapshot) -> DataFrame:
    """Return one row per loan with a granted request, including its current final instalment."""
    loans_df = (
        snapshot.read(DEFERRALS_GRANTED)
        .groupBy(LOAN_ID_COLUMN)
        .agg(
            F.count("*").alias("requests"),
            F.sum("new_instalments").alias("new_instalments"),
            (F.max("last_nro_cuota") + F.sum("new_instalments")).alias("nro_cuota"),
            F.max("last_due").alias("original_due"),
            F.max("last_value").alias("original_value"),
        )
    )
    is_extended = F.col("new_instalments") > 0
    return loans_df.join(
        snapshot.read(DEFERRED_INSTALMENTS), list(INSTALMENTS.key), "left"
    ).select(
        LOAN_ID_COLUMN,
        "requests",
        "new_instalments",
        F.col("nro_cuota").alias("last_nro_cuota"),
        F.when(is_extended, F.col("fecha_venc_cuota"))
        .otherwise(F.col("original_due"))
        .alias("last_due"),
        F.when(is_extended, F.col("valor_cuota"))
        .otherwise(F.col("original_value"))
        .alias("last_value"),
    )
