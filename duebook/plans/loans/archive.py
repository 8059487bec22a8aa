"""Archive old settled loans from the live instalment table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.defaults import PROCESS_DATE
from duebook.functions.dates import start_of_day
from duebook.operators.skew import lookup_join
from duebook.plans.deferral.ledger import (
    ARCHIVE,
    read_live_instalments,
    unarchive_changed_loans,
    store_live_instalments,
)
from duebook.sources.schemas import INSTALMENTS, LOAN_ID_COLUMN
from duebook.sources.scratch import materialize_and_measure, scratch_scope
from duebook.sources.tables import Source, Sources
from duebook.sources.warehouse import Warehouse


def find_settled_loans(instalments: DataFrame, cutoff: date) -> DataFrame:
    """Return IDs of loans with every instalment fully paid before `cutoff`. Nulls count as unsettled."""
    is_settled = (F.col("fecha_pago_cuota") < start_of_day(cutoff)) & (
        F.col("saldo_por_pagar") == 0
    )
    loan_statuses = instalments.groupBy(LOAN_ID_COLUMN).agg(
        (F.count_if(is_settled) == F.count("*")).alias("settled")
    )
    return loan_statuses.filter("settled").select(LOAN_ID_COLUMN)


def settled_loan_archive(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: date = PROCESS_DATE,
) -> DataFrame:
    """Archive loans settled before the start of the previous year, and return both archived and live rows.

    The append and delete commit atomically, so an interruption cannot lose or duplicate rows. An archived loan
    whose rows change in a later extract is re-evaluated and restored to the live table unless it still qualifies.
    """
    sources = Sources.of(spark, source)
    with scratch_scope(spark), Warehouse(spark, output).release() as release:
        unarchived = unarchive_changed_loans(release, sources)
        live_instalments = read_live_instalments(release, sources)
        settled_loans = find_settled_loans(live_instalments, date(as_of.year - 1, 1, 1))
        settled_loans, metrics = materialize_and_measure(
            settled_loans, "settled", {"loans": F.count("*")}
        )
        if metrics["loans"] or not release.has(ARCHIVE):
            release.append(
                ARCHIVE,
                lookup_join(
                    live_instalments,
                    settled_loans,
                    LOAN_ID_COLUMN,
                    "left_semi",
                    census=sources.instalments,
                ),
            )
            release.record(f"archive/{as_of}", metrics)
        has_changes = bool(unarchived or metrics["loans"])
        if not store_live_instalments(
            release, read_live_instalments(release, sources), changed=has_changes
        ):
            release.abandon()
    archived = release.read(ARCHIVE).withColumn("stored_in", F.lit("archive"))
    return archived.unionByName(
        release.read(INSTALMENTS).withColumn("stored_in", F.lit("live"))
    )
