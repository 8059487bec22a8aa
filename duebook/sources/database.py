"""Read source tables from a relational database instead of Parquet extracts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, NumericType, TimestampType

from duebook.errors import SchemaMismatchError
from duebook.functions.text import null_if_empty
from duebook.operators.mutations import union_all
from duebook.sources.schemas import BIGINT, CODE_LISTS, TEXT, TIME, Table
from duebook.sources.tables import Sources

# The database has one table per code list, with these code and name columns.
CODE_TABLES = {
    "tipo_cliente": ("cod_tipo_cliente", "nombre_tipo_cliente"),
    "credito": ("cod_credito", "nombre_credito"),
    "especialidad": ("esp_id", "nombre"),
    "unidad": ("uni_id", "nombre"),
}


class DatabaseSources(Sources):
    """Sources backed by a function that reads a table by name, such as a JDBC reader or `spark.table`.

    Only the tables that a job uses are read, so the bank, the employer and the clinic can each have
    their own database.
    """

    def __init__(self, read_table: Callable[[str], DataFrame]):
        super().__init__(self._read_conformed)
        self._read_table = read_table

    def code_list(
        self, name: str, code: str = "codigo", label: str = "nombre"
    ) -> DataFrame:
        code_column, name_column = CODE_TABLES[name]
        entries = self.raw(Table(name, {code_column: BIGINT, name_column: TEXT}))
        return entries.select(code_column, null_if_empty(name_column)).toDF(code, label)

    def _read_conformed(self, table: Table) -> DataFrame:
        if table.name != CODE_LISTS.name:
            return conform_to_schema(self._read_table(table.name), table)
        return conform_to_schema(
            union_all(
                self.code_list(name).withColumn("lista", F.lit(name))
                for name in CODE_TABLES
            ),
            table,
        )


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Conform `df` to a table's schema, matching names case-insensitively and casting numeric and date/time types.

    A lossy numeric cast, such as a fractional peso amount to an integer, fails the read.
    """
    fields_by_name = {field.name.lower(): field for field in df.schema}

    def cast_column(name: str, target_type: DataType) -> Column:
        if name not in fields_by_name:
            raise SchemaMismatchError(f"{table.name}: {name} is missing")
        source_type = fields_by_name[name].dataType
        value = df[fields_by_name[name].name]
        if source_type == target_type or (
            target_type == TIME and isinstance(source_type, DateType | TimestampType)
        ):
            return value.cast(target_type)
        if not (
            isinstance(target_type, NumericType)
            and isinstance(source_type, NumericType)
        ):
            raise SchemaMismatchError(
                f"{table.name}: {name} must be {target_type.simpleString()} but is {source_type.simpleString()}"
            )
        lossy_cast_error = F.raise_error(
            F.concat(F.lit(f"{table.name}.{name} cannot hold "), value.cast("string"))
        )
        return F.when(
            value.try_cast(target_type).eqNullSafe(value), value.try_cast(target_type)
        ).otherwise(lossy_cast_error)

    return df.select(
        *(cast_column(name, dtype).alias(name) for name, dtype in table.columns.items())
    )
