"""Declared schemas and expected primary keys of the twelve source tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from duebook.errors import SchemaMismatchError

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
TEXT = StringType()
TIME = TimestampNTZType()
PERCENT = DecimalType(5, 2)
RATE = DecimalType(9, 6)

# The loan ID, a join key shared by most of the bank's tables.
LOAN_ID_COLUMN = "nro_solic_credito"


@dataclass(frozen=True)
class Table:
    """A table definition: name, column types, expected primary key and maximum column widths.

    Each data file is sorted by `sought_by`, so that selective lookups can skip most of its pages.
    """

    name: str
    columns: Mapping[str, DataType]
    key: tuple[str, ...] = ()
    widths: Mapping[str, int] = field(default_factory=dict)
    sought_by: str | None = None

    @classmethod
    def of(cls, name: str, schema: StructType, key: tuple[str, ...] = ()) -> Table:
        """Create a table definition from an existing schema."""
        return cls(name, {column.name: column.dataType for column in schema}, key)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.columns.items()]
        )

    @property
    def range_key(self) -> str:
        """The integer column used to range-partition the table for lookups and updates by key."""
        return self.sought_by or self.key[0]

    @property
    def text_columns(self) -> list[str]:
        return [name for name, data_type in self.columns.items() if data_type == TEXT]

    def require(self, schema: StructType) -> None:
        """Raise `SchemaMismatchError` if a declared column is missing from `schema` or has a different type."""
        actual_types = {
            column.name: column.dataType.simpleString() for column in schema
        }
        mismatches = [
            f"{name} must be {expected_type.simpleString()} but is {actual_types.get(name, 'missing')}"
            for name, expected_type in self.columns.items()
            if actual_types.get(name) != expected_type.simpleString()
        ]
        if mismatches:
            raise SchemaMismatchError(f"{self.name}: {'; '.join(mismatches)}")


CODE_LISTS = Table(
    "catalogo",
    {"codigo": BIGINT, "lista": TEXT, "nombre": TEXT},
    key=("codigo", "lista"),
)

AGE_BANDS = Table(
    "porc_descto_3ra_edad",
    {"anno_ini": BIGINT, "anno_ter": BIGINT, "porcentaje_descto": PERCENT},
    key=("anno_ini",),
)

CUSTOMERS = Table(
    "cliente",
    {
        "nro_cliente": BIGINT,
        "numrun": BIGINT,
        "dvrun": TEXT,
        "pnombre": TEXT,
        "snombre": TEXT,
        "appaterno": TEXT,
        "apmaterno": TEXT,
        "cod_tipo_cliente": BIGINT,
    },
    key=("nro_cliente",),
)

LOANS = Table(
    "credito_cliente",
    {
        "nro_solic_credito": BIGINT,
        "nro_cliente": BIGINT,
        "cod_credito": BIGINT,
        "fecha_otorga_cred": TIME,
        "monto_solicitado": BIGINT,
    },
    key=("nro_solic_credito",),
)

INSTALMENTS = Table(
    "cuota_credito_cliente",
    {
        "nro_solic_credito": BIGINT,
        "nro_cuota": BIGINT,
        "fecha_venc_cuota": TIME,
        "valor_cuota": BIGINT,
        "fecha_pago_cuota": TIME,
        "monto_pagado": BIGINT,
        "saldo_por_pagar": BIGINT,
        "cod_forma_pago": BIGINT,
    },
    key=("nro_solic_credito", "nro_cuota"),
)

LOYALTY_REQUESTS = Table(
    "loyalty_requests",
    {"request_id": BIGINT, "requested_at": TIME, "run_cliente": TEXT},
    key=("request_id",),
)

DEFERRAL_REQUESTS = Table(
    "deferral_requests",
    {
        "request_id": BIGINT,
        "requested_at": TIME,
        "nro_cliente": BIGINT,
        "nro_solic_credito": BIGINT,
        "cant_postergar": BIGINT,
    },
    key=("request_id",),
)

EMPLOYEES = Table(
    "empleado",
    {
        "id_emp": BIGINT,
        "numrun_emp": BIGINT,
        "dvrun_emp": TEXT,
        "nombre_empleado": TEXT,
        "appaterno": TEXT,
        "estado_civil": TEXT,
        "sueldo_base": BIGINT,
        "fecha_nacimiento": TIME,
        "fecha_contrato": TIME,
    },
    key=("id_emp",),
)

PATIENTS = Table(
    "paciente",
    {
        "pac_run": BIGINT,
        "dv_run": TEXT,
        "pnombre": TEXT,
        "snombre": TEXT,
        "apaterno": TEXT,
        "amaterno": TEXT,
        "fecha_nacimiento": TIME,
    },
    key=("pac_run",),
)

DOCTORS = Table(
    "medico",
    {
        "med_run": BIGINT,
        "dv_run": TEXT,
        "pnombre": TEXT,
        "snombre": TEXT,
        "apaterno": TEXT,
        "amaterno": TEXT,
        "telefono": BIGINT,
        "uni_id": BIGINT,
    },
    key=("med_run",),
)

VISITS = Table(
    "atencion",
    {
        "ate_id": BIGINT,
        "pac_run": BIGINT,
        "esp_id": BIGINT,
        "med_run": BIGINT,
        "fecha_atencion": TIME,
    },
    key=("ate_id",),
)

PAYMENTS = Table(
    "pago_atencion",
    {"ate_id": BIGINT, "fecha_venc_pago": TIME, "fecha_pago": TIME},
    key=("ate_id",),
)

SOURCE_TABLES = (
    CODE_LISTS,
    AGE_BANDS,
    CUSTOMERS,
    LOANS,
    INSTALMENTS,
    LOYALTY_REQUESTS,
    DEFERRAL_REQUESTS,
    EMPLOYEES,
    PATIENTS,
    DOCTORS,
    VISITS,
    PAYMENTS,
)
