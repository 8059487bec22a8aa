"""Access to the source tables, whether they are Parquet extracts, catalog tables or DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duebook.functions.text import null_if_empty
from duebook.operators.lookups import prefilter_by_keys
from duebook.sources import schemas
from duebook.sources.schemas import Table
from duebook.sources.sizes import is_broadcastable


def blank_to_null(df: DataFrame, table: Table) -> DataFrame:
    """Convert empty strings to null, matching the source database's behaviour."""
    if not table.text_columns:
        return df
    return df.withColumns({name: null_if_empty(name) for name in table.text_columns})


def get_extract_path(folder: str, table: Table) -> str:
    """Return the path of a table's extract: a Parquet file or folder named after the table."""
    return f"{folder}/{table.name}.parquet"


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as a run summary, as a local relation to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


class Sources:
    """Reader that exposes the source tables with their declared schemas."""

    def __init__(self, read_fn: Callable[[Table], DataFrame]):
        self._read = read_fn
        self._opened: dict[str, DataFrame] = {}

    @staticmethod
    def of(spark: SparkSession, source: Source, *, verify: bool = False) -> Sources:
        """Open a folder of Parquet extracts. An existing `Sources` instance is returned unchanged.

        With `verify`, the file schemas are read first, and a mismatch raises `SchemaMismatchError`.
        """
        if isinstance(source, Sources):
            return source

        def read_extract(table: Table) -> DataFrame:
            path = get_extract_path(source, table)
            if verify:
                return _declared(spark.read.parquet(path, mergeSchema=True), table)
            return spark.read.schema(table.schema).parquet(path)

        return Sources(read_extract)

    @staticmethod
    def from_catalog(spark: SparkSession, database: str | None = None) -> Sources:
        """Create sources backed by catalog tables or views with matching names."""
        prefix = f"{database}." if database else ""
        return Sources(lambda table: _declared(spark.table(prefix + table.name), table))

    @staticmethod
    def from_frames(dfs: Mapping[str, DataFrame]) -> Sources:
        """Create sources backed by existing DataFrames, keyed by table name."""
        return Sources(lambda table: _declared(dfs[table.name], table))

    def replacing(self, table: Table, df: DataFrame) -> Sources:
        """Return a copy of these sources with one table overridden by `df`."""
        return Sources(
            lambda requested: (
                _declared(df, table)
                if requested.name == table.name
                else self.raw(requested)
            )
        )

    def raw(self, table: Table) -> DataFrame:
        """Return a table without cleaning. Its files are listed once, so a job sees a consistent snapshot."""
        if table.name not in self._opened:
            self._opened[table.name] = self._read(table)
        return self._opened[table.name]

    def table(self, table: Table) -> DataFrame:
        """Return a table with empty strings converted to null."""
        return blank_to_null(self.raw(table), table)

    def around_year(self, table: Table, year: int) -> DataFrame:
        """Return a superset of the year's rows: the full table, unless the source is partitioned by year."""
        return self.table(table)

    def around_keys(self, table: Table, batch_df: DataFrame, key: str) -> DataFrame:
        """Return a superset of the rows matching the batch's keys. Scans the full table unless it is sorted by key."""
        return prefilter_by_keys(self.table(table), batch_df, key)

    def around_national_ids(self, requests_df: DataFrame) -> DataFrame:
        """Return a superset of the customers of a known type whose formatted national ID matches a `run_cliente`."""
        if is_broadcastable(self.customers):
            return self.customers
        # Filter on the number before the dash to enable data skipping in the customer scan.
        keys_df = requests_df.select(
            F.regexp_extract("run_cliente", "^(-?[0-9]+)-", 1)
            .try_cast("long")
            .alias("numrun")
        )
        return prefilter_by_keys(self.customers, keys_df, "numrun").unionByName(
            self.customers.where(F.isnull("numrun"))
        )

    def sql(self, query: str, **parameters: Any) -> DataFrame:
        """Run Spark SQL with `{cliente}`-style placeholders for source tables and `:name` for bound parameters."""
        tables = {
            table.name: self.table(table)
            for table in schemas.SOURCE_TABLES
            if f"{{{table.name}}}" in query
        }
        if not tables:
            raise ValueError(
                "the query names no source table; write a table as {cliente}"
            )
        return next(iter(tables.values())).sparkSession.sql(
            query, args=parameters, **tables
        )

    def code_list(
        self, name: str, code_column: str = "codigo", label_column: str = "nombre"
    ) -> DataFrame:
        """Return one code list from the shared lookup table, with its code and label columns renamed."""
        codes_df = self.table(schemas.CODE_LISTS).where(F.col("lista") == name)
        return codes_df.select("codigo", "nombre").toDF(code_column, label_column)

    @property
    def customer_types(self) -> DataFrame:
        return self.code_list("tipo_cliente", "cod_tipo_cliente", "tipo_cliente")

    @property
    def products(self) -> DataFrame:
        return self.code_list("credito", "cod_credito", "nombre_credito")

    @property
    def specialties(self) -> DataFrame:
        return self.code_list("especialidad", "esp_id", "especialidad_atencion")

    @property
    def units(self) -> DataFrame:
        return self.code_list("unidad", "uni_id", "unidad")

    @property
    def age_bands(self) -> DataFrame:
        return self.table(schemas.AGE_BANDS)

    @property
    def customers(self) -> DataFrame:
        return self.table(schemas.CUSTOMERS)

    @property
    def loans(self) -> DataFrame:
        return self.table(schemas.LOANS)

    @property
    def instalments(self) -> DataFrame:
        return self.table(schemas.INSTALMENTS)

    @property
    def loyalty_requests(self) -> DataFrame:
        return self.table(schemas.LOYALTY_REQUESTS)

    @property
    def deferral_requests(self) -> DataFrame:
        return self.table(schemas.DEFERRAL_REQUESTS)

    @property
    def employees(self) -> DataFrame:
        return self.table(schemas.EMPLOYEES)

    @property
    def patients(self) -> DataFrame:
        return self.table(schemas.PATIENTS)

    @property
    def doctors(self) -> DataFrame:
        return self.table(schemas.DOCTORS)

    @property
    def visits(self) -> DataFrame:
        return self.table(schemas.VISITS)

    @property
    def payments(self) -> DataFrame:
        return self.table(schemas.PAYMENTS)


Source = str | Sources


def _declared(df: DataFrame, table: Table) -> DataFrame:
    table.require(df.schema)
    return df.select(*table.columns)
