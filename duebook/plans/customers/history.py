"""Store the bank's history in a layout optimised for key lookups.

Extracts are unsorted and have no column for the formatted national id, so every lookup needs a full scan.
The store range-partitions and sorts each table by its lookup key and adds a Bloom filter. A lookup of a few keys
then reads one page per key, and a large batch scans the matching ranges once.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.errors import Refusal
from duebook.plans.loyalty.scoring import members
from duebook.session import run_concurrently
from duebook.sources.schemas import (
    BIGINT,
    CODE_LISTS,
    CUSTOMERS,
    INSTALMENTS,
    LOAN_ID_COLUMN,
    LOANS,
    TEXT,
    Table,
)
from duebook.sources.tables import Source, Sources, create_literal_df
from duebook.sources.warehouse import Metrics, Snapshot, Warehouse

# `id_hash` is an integer hash of the formatted id, used for range partitioning. Matching still compares the string.
CUSTOMERS_BY_ID = Table(
    "customers_by_national_id",
    {"id_hash": BIGINT, "run_cliente": TEXT, "nro_cliente": BIGINT},
    sought_by="id_hash",
)
CUSTOMERS_BY_NUMBER = Table(
    "customers_by_number", CUSTOMERS.columns, sought_by="nro_cliente"
)
LOANS_BY_CUSTOMER = Table("loans_by_customer", LOANS.columns, sought_by="nro_cliente")
LOANS_BY_NUMBER = Table("loans_by_number", LOANS.columns, sought_by=LOAN_ID_COLUMN)
INSTALMENTS_BY_LOAN = Table(
    "instalments_by_loan", INSTALMENTS.columns, sought_by=LOAN_ID_COLUMN
)
NAMES_BY_CODE = Table("names_by_code", CODE_LISTS.columns, sought_by="codigo")

# Maps each source table name to the lookup tables that hold a full copy of it.
LOOKUP_TABLES_BY_SOURCE = {
    CUSTOMERS.name: (CUSTOMERS_BY_NUMBER,),
    LOANS.name: (LOANS_BY_NUMBER, LOANS_BY_CUSTOMER),
    INSTALMENTS.name: (INSTALMENTS_BY_LOAN,),
    CODE_LISTS.name: (NAMES_BY_CODE,),
}


class HistoryStoreSources(Sources):
    """Sources that read customers, loans, instalments and code lists from the store, other tables from `fallback`."""

    def __init__(self, snapshot: Snapshot, fallback: Sources):
        if not is_history_store_complete(snapshot):
            raise Refusal(
                f"{snapshot.folder} holds no history; run bank_history_refresh first"
            )
        super().__init__(
            lambda table: (
                snapshot.read(LOOKUP_TABLES_BY_SOURCE[table.name][0])
                if table.name in LOOKUP_TABLES_BY_SOURCE
                else fallback.raw(table)
            )
        )
        self._store = snapshot

    def around_keys(self, table: Table, batch_df: DataFrame, key: str) -> DataFrame:
        """Return the rows for a batch's keys, using the lookup table partitioned by `key` if there is one."""
        for lookup_table in LOOKUP_TABLES_BY_SOURCE.get(table.name, ()):
            if lookup_table.sought_by == key:
                return self._store.seek(lookup_table, batch_df)
        return super().around_keys(table, batch_df, key)

    def around_national_ids(self, requests_df: DataFrame) -> DataFrame:
        """Return customers of a known type whose formatted national id has the same hash as a requested id."""
        return self._store.seek(
            CUSTOMERS_BY_NUMBER,
            self._store.seek(CUSTOMERS_BY_ID, with_id_hash(requests_df)),
        )


def is_history_store_complete(snapshot: Snapshot) -> bool:
    """Return whether every history store table has been written."""
    return snapshot.has(CUSTOMERS_BY_ID) and all(
        snapshot.has(table)
        for tables in LOOKUP_TABLES_BY_SOURCE.values()
        for table in tables
    )


def with_id_hash(df: DataFrame) -> DataFrame:
    """Add the `id_hash` lookup key, computed from the formatted national id in `run_cliente`."""
    return df.withColumn("id_hash", F.xxhash64("run_cliente"))


def write_history_store(sources: Sources, warehouse: Warehouse) -> dict[str, Metrics]:
    """Sync the store with an extract in one atomic release, so an interrupted run leaves the previous store intact."""
    table_writes = [(CUSTOMERS_BY_ID, with_id_hash(members(sources)))]
    for table in (CUSTOMERS, LOANS, INSTALMENTS, CODE_LISTS):
        table_writes += [
            (lookup_table, sources.table(table))
            for lookup_table in LOOKUP_TABLES_BY_SOURCE[table.name]
        ]
    with warehouse.release() as release:
        write_metrics = run_concurrently(
            warehouse.spark, *(partial(release.refresh, *args) for args in table_writes)
        )
        metrics_by_table = {
            table.name: counts
            for (table, _), counts in zip(table_writes, write_metrics, strict=True)
        }
        release.record("lookup-store", metrics_by_table)
    return metrics_by_table


def bank_history_refresh(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Refresh the history store from an extract, rewriting only the key ranges that changed.

    Returns one row per table, with its total row count (`stored_rows`) and the rows this run wrote (`written_rows`).
    """
    metrics_by_table = write_history_store(
        Sources.of(spark, source), Warehouse(spark, output)
    )
    rows = (
        (name, counts["rows"], counts["written"])
        for name, counts in metrics_by_table.items()
    )
    return create_literal_df(
        spark, rows, "table_name string, stored_rows long, written_rows long"
    )
