"""Tables registered in the session catalog, so they can be queried by name in SQL.

Each is an external Parquet table in a new folder, so dropping it removes the catalog entry but never the data files.
Data that is already stored is exposed as a view instead. With a metastore, the entries persist across sessions.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from duebook.errors import Refusal
from duebook.operators.mutations import align_by_name, align_by_position
from duebook.sources.files import Folder, TempFolder
from duebook.sources.schemas import Table


class CatalogTable:
    """A catalog table. Inserts are validated against its schema before any rows are written."""

    def __init__(self, spark: SparkSession, database: str, name: str):
        self.spark = spark
        self.name = name
        self.full_name = f"{quote_identifier(database)}.{quote_identifier(name)}"

    def read(self) -> DataFrame:
        """Read the table through the session catalog."""
        return self.spark.table(self.full_name)

    def insert_by_name(self, df: DataFrame) -> None:
        """Append rows, matching columns by name. Missing columns are filled with null."""
        align_by_name(df, self._declared()).write.insertInto(self.full_name)

    def insert_by_position(self, df: DataFrame) -> None:
        """Append rows, matching columns by position and ignoring their names."""
        align_by_position(df, self._declared()).write.insertInto(self.full_name)

    def _declared(self) -> Table:
        return Table.of(self.name, self.read().schema)


class ManagedView:
    """A view whose comment records its `owner`. Raises if a table or another owner's view already has the name."""

    def __init__(self, spark: SparkSession, full_name: str, owner: str):
        self.spark = spark
        self.full_name = full_name
        self._label = f"kept current by {owner}, query "
        self._comment = self._label
        if spark.catalog.tableExists(full_name):
            self._comment = spark.catalog.getTable(full_name).description or ""
        if not self._comment.startswith(self._label):
            raise Refusal(
                f"the name {full_name} is taken; drop it or choose another database"
            )

    def define(self, query: str) -> None:
        """Create or replace the view in a single statement, unless its query is unchanged."""
        comment = self._label + sha256(query.encode()).hexdigest()
        if comment != self._comment:
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.full_name} COMMENT {_quote_literal(comment)} AS {query}"
            )
            self._comment = comment


class Database:
    """A catalog database, created if it does not exist. New tables store their data under `folder`."""

    def __init__(self, spark: SparkSession, name: str, folder: str):
        self.spark = spark
        self.name = name
        self.folder = Folder(spark, folder).qualified()
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)} LOCATION {_quote_literal(self.folder)}"
        )

    def table(self, name: str) -> CatalogTable:
        """Return a handle to a table in this database."""
        return CatalogTable(self.spark, self.name, name)

    def view(self, name: str) -> ManagedView:
        """Return a handle to a view that only a database with the same folder may replace."""
        return ManagedView(self.spark, self.table(name).full_name, self.folder)

    @contextmanager
    def recreating(self, table: Table) -> Iterator[CatalogTable]:
        """Yield a staging table to populate, then swap it in for any table or view with the target name.

        If the block raises, the existing table is left unchanged.
        """
        staging_table = self.table(f"{table.name}_{uuid4().hex}")
        staging_folder = TempFolder(self.spark, self.folder, table.name)
        staging_folder.create()
        self.spark.catalog.createTable(
            staging_table.full_name, staging_folder.path, "parquet", table.schema
        )
        try:
            yield staging_table
            self._drop(self.table(table.name))
        except Exception:
            self._drop(staging_table)
            staging_folder.remove()
            raise
        self.spark.sql(
            f"ALTER TABLE {staging_table.full_name} RENAME TO {self.table(table.name).full_name}"
        )

    def _drop(self, table: CatalogTable) -> None:
        catalog = self.spark.catalog
        if not catalog.tableExists(table.full_name):
            return
        table_type = catalog.getTable(table.full_name).tableType
        if table_type == "MANAGED":
            # Dropping a managed table deletes its files, which this run does not own, so change its location first.
            if any(
                column.isPartition for column in catalog.listColumns(table.full_name)
            ):
                raise Refusal(
                    f"replacing {table.full_name} would delete its partitions; drop it yourself first"
                )
            placeholder = TempFolder(self.spark, self.folder, "dropped")
            self.spark.sql(
                f"ALTER TABLE {table.full_name} SET LOCATION {_quote_literal(placeholder.path)}"
            )
        self.spark.sql(
            f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {table.full_name}"
        )


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
