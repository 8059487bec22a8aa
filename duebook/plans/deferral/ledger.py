"""The live instalment table: the bank's latest extract with all job changes applied.

Changes are stored in separate tables, so the live table can be rebuilt from any later extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.operators.constraints import checksum
from duebook.operators.mutations import align_by_name, delete_by_key
from duebook.operators.skew import lookup_join
from duebook.sources.schemas import BIGINT, INSTALMENTS, LOAN_ID_COLUMN, Table
from duebook.sources.scratch import materialize_and_measure
from duebook.sources.tables import Sources
from duebook.sources.warehouse import Release, Snapshot

WAIVED_COLUMNS = ("fecha_pago_cuota", "monto_pagado", "saldo_por_pagar")

# `added_in` is the number of the deferral run that appended a row.
LIVE_INSTALMENTS = Table(
    INSTALMENTS.name, {**INSTALMENTS.columns, "added_in": BIGINT}, INSTALMENTS.key
)
APPENDED_INSTALMENTS = Table("appended_instalments", LIVE_INSTALMENTS.columns)
WAIVERS = Table(
    "waived_instalments",
    {
        name: LIVE_INSTALMENTS.columns[name]
        for name in LIVE_INSTALMENTS.key + WAIVED_COLUMNS
    },
    LIVE_INSTALMENTS.key,
)
ARCHIVE = Table("instalment_archive", INSTALMENTS.columns)


def read_live_instalments(snapshot: Snapshot, sources: Sources) -> DataFrame:
    """Return the extracted and appended instalments with waivers applied, excluding archived loans."""
    instalments = _read_all_instalments(snapshot, sources)
    return (
        delete_by_key(instalments, snapshot.read(ARCHIVE), LOAN_ID_COLUMN)
        if snapshot.locations(ARCHIVE)
        else instalments
    )


def unarchive_changed_loans(release: Release, sources: Sources) -> int:
    """Unarchive loans whose current rows differ from the archived ones, and return the number of loans affected.

    Loans that are no longer in the extract stay archived.
    """
    if not release.locations(ARCHIVE):
        return 0
    archive = release.read(ARCHIVE)
    checksum_expr = checksum(INSTALMENTS.columns)
    archived_checksums = archive.groupBy(LOAN_ID_COLUMN).agg(
        checksum_expr.alias("archived")
    )
    current_checksums = (
        _read_all_instalments(release, sources)
        .groupBy(LOAN_ID_COLUMN)
        .agg(checksum_expr.alias("current"))
    )
    changed_loans = (
        archived_checksums.join(current_checksums, LOAN_ID_COLUMN)
        .filter(F.col("archived") != F.col("current"))
        .select(LOAN_ID_COLUMN)
    )
    changed_loans, metrics = materialize_and_measure(
        changed_loans, "reopened", {"loans": F.count("*")}
    )
    if metrics["loans"]:
        release.replace(ARCHIVE, delete_by_key(archive, changed_loans, LOAN_ID_COLUMN))
    return metrics["loans"]


def apply_waivers(rows: DataFrame, waivers: DataFrame, sources: Sources) -> DataFrame:
    """Overwrite `WAIVED_COLUMNS` in live instalment rows with the values of the matching waiver, if any."""
    waivers = waivers.select(
        *LIVE_INSTALMENTS.key, F.struct(*WAIVED_COLUMNS).alias("set")
    )
    waiver_values = F.col("set")
    overrides = {
        name: F.when(waiver_values.isNull(), F.col(name)).otherwise(waiver_values[name])
        for name in WAIVED_COLUMNS
    }
    joined = lookup_join(
        rows, waivers, LIVE_INSTALMENTS.key, "left", census=sources.instalments
    )
    return joined.withColumns(overrides).select(*LIVE_INSTALMENTS.columns)


def store_live_instalments(release: Release, rows: DataFrame, *, changed: bool) -> bool:
    """Overwrite the stored table unless its checksum matches `rows`, and return whether it was overwritten.

    Set `changed` to skip the comparison when the rows are known to differ.
    """
    journal_key = f"contents/{LIVE_INSTALMENTS.name}"
    checksum_expr = checksum(LIVE_INSTALMENTS.columns)
    if (
        not changed
        and journal_key in release.journal
        and rows.agg(checksum_expr).first()[0] == release.journal[journal_key]["sum"]
    ):
        return False
    release.record(
        journal_key, release.replace(LIVE_INSTALMENTS, rows, {"sum": checksum_expr})
    )
    return True


def _read_all_instalments(snapshot: Snapshot, sources: Sources) -> DataFrame:
    instalments = align_by_name(sources.instalments, LIVE_INSTALMENTS)
    if snapshot.locations(APPENDED_INSTALMENTS):
        instalments = instalments.unionByName(snapshot.read(APPENDED_INSTALMENTS))
    return (
        apply_waivers(instalments, snapshot.read(WAIVERS), sources)
        if snapshot.locations(WAIVERS)
        else instalments
    )
