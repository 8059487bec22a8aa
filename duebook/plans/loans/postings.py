"""Incrementally update the stored instalment table from daily batches of keyed changes.

The table is range-partitioned by loan ID. A batch reads only the loans it references and rewrites only the ranges
it modifies, so its cost scales with the batch size rather than the full history.
"""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.defaults import PROCESS_DATE
from duebook.errors import Refusal
from duebook.functions.money import total
from duebook.operators.constraints import checksum
from duebook.operators.mutations import align_by_name, delete_by_key
from duebook.plans.loans.instalments import (
    deduplicate_instalments,
    deduplicate_with_loan_columns,
)
from duebook.session import run_concurrently
from duebook.sources.schemas import DATE, INSTALMENTS, LOAN_ID_COLUMN, Table
from duebook.sources.scratch import materialize_and_measure, scratch_scope
from duebook.sources.tables import Source, Sources
from duebook.sources.warehouse import Metrics, Release, Warehouse

log = logging.getLogger(__name__)

KEY_COLUMNS = list(INSTALMENTS.key)
TERM_COLUMNS = ("fecha_venc_cuota", "valor_cuota")
PAYMENT_COLUMNS = (
    "fecha_pago_cuota",
    "monto_pagado",
    "saldo_por_pagar",
    "cod_forma_pago",
)

POSTED_INSTALMENTS = Table(
    "posted_instalments",
    {**INSTALMENTS.columns, "posted_on": DATE},
    INSTALMENTS.key,
    sought_by=LOAN_ID_COLUMN,
)

# Input tables for a daily batch.
UPSERTS = Table("instalment_upserts", INSTALMENTS.columns)
PAYMENTS = Table(
    "instalment_payments",
    {name: INSTALMENTS.columns[name] for name in (*KEY_COLUMNS, *PAYMENT_COLUMNS)},
)

JOURNAL_PREFIX = "postings/"


def open_instalment_postings(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Initialize the posted table from a deduplicated full extract. An existing table is left unchanged."""
    warehouse = Warehouse(spark, output)
    if not warehouse.snapshot().has(POSTED_INSTALMENTS):
        with warehouse.release() as release:
            extract = Sources.of(spark, source).instalments
            release.replace_ranges(
                POSTED_INSTALMENTS,
                align_by_name(deduplicate_instalments(extract), POSTED_INSTALMENTS),
                census=extract,
            )
    return warehouse.read(POSTED_INSTALMENTS)


def post_instalment_batch(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: date = PROCESS_DATE,
) -> DataFrame:
    """Apply one day's `instalment_upserts` and `instalment_payments` to the posted table, and return that table.

    Upserts are applied first. Payments then update the four payment columns, and are rejected if their instalment
    does not exist. Finally, a loan that received a payment is deleted if all its balances are now 0; a null balance
    prevents deletion.

    The batch is committed as one release, with its counts recorded in the journal. Replaying a batch is idempotent.
    A different batch dated on or before the latest posted date raises `Refusal`.
    """
    sources = Sources.of(spark, source)
    journal_key = f"{JOURNAL_PREFIX}{as_of}"
    with scratch_scope(spark), Warehouse(spark, output).release() as release:
        inputs = run_concurrently(
            spark,
            *(
                partial(_read_batch_with_checksum, sources, table)
                for table in (UPSERTS, PAYMENTS)
            ),
        )
        (upserts, payments), checksums = zip(*inputs)
        latest_key = max(
            (name for name in release.journal if name.startswith(JOURNAL_PREFIX)),
            default="",
        )
        if journal_key > latest_key:
            release.record(
                journal_key,
                {
                    **_post_batch(release, upserts, payments, as_of),
                    "contents": list(checksums),
                },
            )
        elif release.journal.get(journal_key, {}).get("contents") == list(checksums):
            release.abandon()
        else:
            raise Refusal(
                f"the table is posted up to {latest_key.removeprefix(JOURNAL_PREFIX)}, without this batch"
            )
    counts_format = "%(inserted)d inserted, %(replaced)d replaced, %(updated)d updated, %(deleted)d deleted"
    log.info(
        f"postings of {as_of}: {counts_format}, %(rejected)d rejected",
        release.journal[journal_key],
    )
    return release.read(POSTED_INSTALMENTS)


def _read_batch_with_checksum(sources: Sources, table: Table) -> tuple[DataFrame, str]:
    """Return the batch deduplicated by instalment, and a checksum used to detect replays."""
    deduplicated = deduplicate_with_loan_columns(sources.raw(table))
    materialized, metrics = materialize_and_measure(
        deduplicated, table.name, {"sum": checksum(table.columns)}
    )
    return materialized, metrics["sum"]


def _post_batch(
    release: Release, upserts: DataFrame, payments: DataFrame, posting_date: date
) -> Metrics:
    stored = release.seek(
        POSTED_INSTALMENTS,
        upserts.select(LOAN_ID_COLUMN).union(payments.select(LOAN_ID_COLUMN)),
    )
    was_stored, upserted, paid = map(F.col, ("was_stored", "upserted", "paid"))
    is_valid = (
        (was_stored | upserted) & F.isnotnull(LOAN_ID_COLUMN) & F.isnotnull("nro_cuota")
    )
    count_exprs = {
        "inserted": F.count_if(is_valid & ~was_stored),
        "replaced": F.count_if(upserted & was_stored),
        "updated": F.count_if(is_valid & paid),
        "rejected": F.count_if(~is_valid),
    }
    merged, merge_metrics = materialize_and_measure(
        _apply_changes(stored, upserts, payments, posting_date), "posted", count_exprs
    )

    is_settled = F.bool_or(is_valid & paid) & F.bool_and(
        ~is_valid | F.col("saldo_por_pagar").eqNullSafe(0)
    )
    loans = merged.groupBy(LOAN_ID_COLUMN).agg(
        F.bool_or(is_valid & (upserted | paid)).alias("changed"),
        is_settled.alias("settled"),
        F.count_if(is_valid).alias("rows"),
        F.count_if(was_stored & ~is_valid).alias("unnumbered"),
    )
    delete_count_exprs = {"deleted": total(F.when(F.col("settled"), F.col("rows")))}
    loans, delete_metrics = materialize_and_measure(
        loans.filter("changed"), "loans", delete_count_exprs
    )
    retained = (
        merged.filter(is_valid)
        .join(loans.filter(~F.col("settled")), LOAN_ID_COLUMN, "left_semi")
        .select(*POSTED_INSTALMENTS.columns)
    )

    # Row count delta per changed loan: add inserts; subtract rows with no instalment number, and all others if settled.
    removed_count = F.col("unnumbered") + F.when(
        F.col("settled"), F.col("rows")
    ).otherwise(0)
    row_deltas = loans.select(LOAN_ID_COLUMN, (-removed_count).alias("gain")).union(
        merged.filter(is_valid & ~was_stored).select(LOAN_ID_COLUMN, F.lit(1))
    )
    release.rewrite(
        POSTED_INSTALMENTS,
        row_deltas,
        lambda df: delete_by_key(df, loans, LOAN_ID_COLUMN).unionByName(retained),
        gain="gain",
    )
    return merge_metrics | delete_metrics


def _apply_changes(
    stored: DataFrame, upserts: DataFrame, payments: DataFrame, posting_date: date
) -> DataFrame:
    """Return one row per stored or incoming instalment, with its updated values and change flags."""
    old = F.col("old")
    new = F.col("new")
    payment = F.col("payment")
    versions = (
        stored.select(
            *KEY_COLUMNS,
            F.struct(*TERM_COLUMNS, *PAYMENT_COLUMNS).alias("old"),
            "posted_on",
        )
        .join(
            upserts.select(
                *KEY_COLUMNS, F.struct(*TERM_COLUMNS, *PAYMENT_COLUMNS).alias("new")
            ),
            KEY_COLUMNS,
            "full",
        )
        .join(
            payments.select(*KEY_COLUMNS, F.struct(*PAYMENT_COLUMNS).alias("payment")),
            KEY_COLUMNS,
            "full",
        )
    )
    latest = F.coalesce(new, old)
    has_payment = payment.isNotNull()
    return versions.select(
        *KEY_COLUMNS,
        *(latest[name].alias(name) for name in TERM_COLUMNS),
        *(
            F.when(has_payment, payment[name]).otherwise(latest[name]).alias(name)
            for name in PAYMENT_COLUMNS
        ),
        F.when(new.isNotNull() | has_payment, F.lit(posting_date))
        .otherwise(F.col("posted_on"))
        .alias("posted_on"),
        old.isNotNull().alias("was_stored"),
        new.isNotNull().alias("upserted"),
        has_payment.alias("paid"),
    )
