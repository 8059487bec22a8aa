"""SCD Type 2 history of the instalment table, which the bank updates in place.

Current and closed versions are stored separately, so a load compares two extract-sized tables and only
appends to the closed versions, regardless of how large the history grows.
"""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.defaults import PROCESS_DATE
from duebook.errors import Refusal
from duebook.functions.dates import start_of_day
from duebook.functions.rules import first_match
from duebook.operators.mutations import insert_by_name
from duebook.operators.skew import estimate_row_count, repartition_by_row_count
from duebook.plans.loans.instalments import deduplicate_instalments
from duebook.sources.schemas import INSTALMENTS, LOAN_ID_COLUMN, TEXT, TIME, Table
from duebook.sources.scratch import (
    materialize_and_measure,
    materialize_if_large,
    scratch_scope,
)
from duebook.sources.sizes import is_plain_scan
from duebook.sources.tables import Source, Sources, create_literal_df
from duebook.sources.warehouse import Metrics, Release, Snapshot, Warehouse

log = logging.getLogger(__name__)

CURRENT_VERSIONS = Table(
    "instalment_versions_current", {**INSTALMENTS.columns, "valid_from": TIME}
)
CLOSED_VERSIONS = Table(
    "instalment_versions_ended",
    {**CURRENT_VERSIONS.columns, "valid_to": TIME, "ended_by": TEXT},
)
LOAD_JOURNAL_PREFIX = "instalment-history/"
CHANGE_TYPE_BY_METRIC = {
    "inserted": "insert",
    "updated": "update",
    "deleted": "delete",
    "unchanged": "none",
}


def load_instalment_history(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: date = PROCESS_DATE,
) -> DataFrame:
    """Capture inserts, updates and deletes from a full extract taken at `as_of`, and return the full history.

    Change counts are recorded in the journal. Reloading a date is a no-op; a new date before the latest is rejected.
    """
    warehouse = Warehouse(spark, output)
    load_id = f"{LOAD_JOURNAL_PREFIX}{as_of}"
    if load_id not in warehouse.journal:
        with scratch_scope(spark), warehouse.release() as release:
            if any(
                entry.startswith(LOAD_JOURNAL_PREFIX) and entry > load_id
                for entry in release.journal
            ):
                raise Refusal(
                    f"the history already holds an extract later than {as_of}"
                )
            metrics = _capture_changes(
                release, Sources.of(spark, source).instalments, as_of
            )
            release.record(load_id, metrics)
        log.info("instalments at %s: %s", as_of, metrics)
    return read_instalment_versions(warehouse.snapshot())


def read_instalment_versions(snapshot: Snapshot) -> DataFrame:
    """Read all instalment versions; `valid_to` and `ended_by` are null for current versions."""
    return insert_by_name(
        snapshot.read(CLOSED_VERSIONS), snapshot.read(CURRENT_VERSIONS)
    )


def read_instalments_as_of(snapshot: Snapshot, as_of: date | datetime) -> DataFrame:
    """Read the instalment table according to the latest extract at or before `as_of`. A date is treated as 00:00."""
    timestamp = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    is_valid = (F.col("valid_from") <= timestamp) & (
        F.isnull("valid_to") | (F.col("valid_to") > timestamp)
    )
    return (
        read_instalment_versions(snapshot).filter(is_valid).select(*INSTALMENTS.columns)
    )


def _capture_changes(release: Release, instalments: DataFrame, as_of: date) -> Metrics:
    if not is_plain_scan(instalments):
        # The extract is sampled before deduplication; materialize it to avoid recomputing upstream joins.
        instalments = materialize_if_large(instalments, "extract")
    extract = deduplicate_instalments(instalments)
    current_row_bound = release.row_bound(CURRENT_VERSIONS)
    if not current_row_bound:
        return _load_initial_versions(release, extract, as_of)
    return _merge_snapshot(
        release,
        extract,
        as_of,
        max(estimate_row_count(instalments, LOAN_ID_COLUMN), current_row_bound),
    )


def _load_initial_versions(
    release: Release, extract: DataFrame, as_of: date
) -> Metrics:
    """Load every row as an insert, since there are no current versions to compare or close."""
    release.append(
        CLOSED_VERSIONS, create_literal_df(release.spark, [], CLOSED_VERSIONS.schema)
    )
    write_metrics = release.replace(
        CURRENT_VERSIONS, extract.withColumn("valid_from", start_of_day(as_of))
    )
    return dict.fromkeys(CHANGE_TYPE_BY_METRIC, 0) | {"inserted": write_metrics["rows"]}


def _merge_snapshot(
    release: Release, extract: DataFrame, as_of: date, row_count: int
) -> Metrics:
    key = list(INSTALMENTS.key)
    values = F.struct(*(name for name in INSTALMENTS.columns if name not in key))
    old = F.col("old")
    new = F.col("new")
    change = F.col("change")
    current_versions = repartition_by_row_count(
        release.read(CURRENT_VERSIONS).select(*key, values.alias("old"), "valid_from"),
        key,
        row_count,
    )
    change_type = first_match(
        [(old.isNull(), "insert"), (new.isNull(), "delete"), (old != new, "update")],
        "none",
    )
    # Current versions are unique per key and partitions are sized by row count, so each fits in a hash table.
    diff = current_versions.hint("shuffle_hash").join(
        extract.select(*key, values.alias("new")), key, "full"
    )
    diff = diff.withColumn("change", change_type).withColumn(
        "old", F.when(change != "none", old)
    )
    # Cluster the versions being closed so that filtering on `ends` can skip the other data pages.
    diff = diff.withColumn("ends", old.isNotNull()).sortWithinPartitions("ends")
    metric_exprs = {
        name: F.count_if(change == value)
        for name, value in CHANGE_TYPE_BY_METRIC.items()
    }
    diff, metrics = materialize_and_measure(diff, "changes", metric_exprs)

    closed_versions = diff.filter("ends").withColumns(
        {"valid_to": start_of_day(as_of), "ended_by": change}
    )
    release.append(
        CLOSED_VERSIONS,
        closed_versions.select(*key, "old.*", "valid_from", "valid_to", "ended_by"),
    )
    valid_from = F.when(change == "none", F.col("valid_from")).otherwise(
        start_of_day(as_of)
    )
    release.replace(
        CURRENT_VERSIONS,
        diff.filter(new.isNotNull()).select(
            *key, "new.*", valid_from.alias("valid_from")
        ),
    )
    return metrics
