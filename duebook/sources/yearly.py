"""Loans, visits and payments partitioned by calendar year, so that a yearly job scans only its own partition."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.errors import Refusal
from duebook.functions.dates import year_of
from duebook.session import run_concurrently
from duebook.sources.schemas import BIGINT, LOANS, PAYMENTS, VISITS, Table
from duebook.sources.tables import Sources
from duebook.sources.warehouse import Snapshot, Warehouse

YEAR_COLUMN = "fact_year"

FACT_TABLES = (LOANS, VISITS, PAYMENTS)
DATE_COLUMN_BY_TABLE = {
    LOANS.name: "fecha_otorga_cred",
    VISITS.name: "fecha_atencion",
    PAYMENTS.name: "fecha_pago",
}

# Upper bound on the absolute year of any timestamp.
MAX_ABS_YEAR = 300_000


def with_year_partitioning(table: Table) -> Table:
    """Return the year-partitioned definition of a fact table."""
    return Table(f"{table.name}_by_year", {**table.columns, YEAR_COLUMN: BIGINT})


def sync_yearly_partitions(sources: Sources, warehouse: Warehouse) -> None:
    """Atomically sync the three fact tables with an extract. Rows with a null timestamp go to the null partition.

    Only changed years are rewritten. The journal lists them as `changed`, to show which yearly jobs are stale.
    """

    def sync_table(table: Table) -> None:
        df = sources.raw(table).withColumn(
            YEAR_COLUMN, year_of(DATE_COLUMN_BY_TABLE[table.name])
        )
        release.record(
            f"facts/{table.name}",
            release.refresh_partitions(with_year_partitioning(table), df, YEAR_COLUMN),
        )

    with warehouse.release() as release:
        run_concurrently(
            warehouse.spark, *(partial(sync_table, table) for table in FACT_TABLES)
        )


class YearlySources(Sources):
    """Sources for any job, reading the three fact tables from `snapshot` and all other tables from `fallback`."""

    def __init__(self, snapshot: Snapshot, fallback: Sources):
        if not all(
            snapshot.has(with_year_partitioning(table)) for table in FACT_TABLES
        ):
            raise Refusal(f"{snapshot.folder} holds no facts by year")
        super().__init__(
            lambda table: (
                self.dated(table).drop(YEAR_COLUMN)
                if table.name in DATE_COLUMN_BY_TABLE
                else fallback.raw(table)
            )
        )
        self._store = snapshot

    def dated(self, table: Table) -> DataFrame:
        """Read a full fact table, including its `fact_year` partition column."""
        return self._store.read(with_year_partitioning(table))

    def around_year(self, table: Table, year: int) -> DataFrame:
        """Read only the partition for one calendar year, which fully contains the bank's year."""
        return self.dated(table).filter(F.col(YEAR_COLUMN) == year).drop(YEAR_COLUMN)

    def in_years(self, table: Table, years_df: DataFrame) -> DataFrame:
        """Read the rows whose `fact_year` is in `years_df`, using dynamic partition pruning to skip other years."""
        # The filter bounds the broadcast size. Dynamic partition pruning also requires a filter on this join side.
        valid_years_df = years_df.select(F.col(YEAR_COLUMN).cast("long")).filter(
            F.col(YEAR_COLUMN).between(-MAX_ABS_YEAR, MAX_ABS_YEAR)
        )
        return (
            self.dated(table)
            .join(F.broadcast(valid_years_df.distinct()), YEAR_COLUMN, "left_semi")
            .select(*with_year_partitioning(table).columns)
        )
