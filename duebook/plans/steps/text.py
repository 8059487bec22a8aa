"""Steps that build and transform string columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.money import or_zero
from duebook.functions.text import concat_text, null_if_empty, slice_text
from duebook.sources.schemas import INSTALMENTS
from duebook.sources.tables import Source, Sources


def str_concat(spark: SparkSession, source: Source) -> DataFrame:
    """Format each patient's name as `surname, first name`, treating nulls as empty strings."""
    label = concat_text("apaterno", F.lit(", "), "pnombre")
    return Sources.of(spark, source).patients.select("pac_run", label.alias("label"))


STR_CONCAT_SQL = (
    "SELECT pac_run, concat(apaterno, ', ', pnombre) AS label FROM paciente"
)


def str_upper(spark: SparkSession, source: Source) -> DataFrame:
    """Convert each patient's first surname to uppercase, preserving accents."""
    return Sources.of(spark, source).patients.select(
        "pac_run", F.upper("apaterno").alias("surname")
    )


STR_UPPER_SQL = "SELECT pac_run, upper(nullif(apaterno, '')) AS surname FROM paciente"


def str_lower(spark: SparkSession, source: Source) -> DataFrame:
    """Convert each employee's given names to lowercase, preserving accents."""
    return Sources.of(spark, source).employees.select(
        "id_emp", F.lower("nombre_empleado").alias("given_names")
    )


STR_LOWER_SQL = (
    "SELECT id_emp, lower(nullif(nombre_empleado, '')) AS given_names FROM empleado"
)


def str_substr(spark: SparkSession, source: Source) -> DataFrame:
    """Extract substrings from the start and end of each employee's surname; null if it is too short."""
    return Sources.of(spark, source).employees.select(
        "id_emp",
        slice_text("appaterno", 1, 2).alias("first_two"),
        slice_text("appaterno", 3, 1).alias("third"),
        slice_text("appaterno", -3, 2).alias("before_last"),
    )


STR_SUBSTR_SQL = """
SELECT id_emp, nullif(left(appaterno, 2), '') AS first_two, nullif(substr(appaterno, 3, 1), '') AS third,
       CASE WHEN length(appaterno) >= 3 THEN left(right(appaterno, 3), 2) END AS before_last
FROM empleado
"""


def str_length(spark: SparkSession, source: Source) -> DataFrame:
    """Return the character length of each employee's given names, or null if they are missing."""
    length = F.length("nombre_empleado").cast("long")
    return Sources.of(spark, source).employees.select(
        "id_emp", length.alias("characters")
    )


STR_LENGTH_SQL = (
    "SELECT id_emp, nullif(length(nombre_empleado), 0) AS characters FROM empleado"
)


def str_lpad(spark: SparkSession, source: Source) -> DataFrame:
    """Return the last three digits of each salary, left-padded with zeros."""
    digits = F.lpad((F.col("sueldo_base") % 1000).cast("string"), 3, "0")
    return Sources.of(spark, source).employees.select(
        "id_emp", digits.alias("salary_digits")
    )


STR_LPAD_SQL = "SELECT id_emp, lpad((sueldo_base % 1000)::VARCHAR, 3, '0') AS salary_digits FROM empleado"


def str_rtrim(spark: SparkSession, source: Source) -> DataFrame:
    """Trim trailing spaces from each customer's second surname; null if the result is empty."""
    trimmed = null_if_empty(F.rtrim("apmaterno"))
    return Sources.of(spark, source).customers.select(
        "nro_cliente", trimmed.alias("surname")
    )


STR_RTRIM_SQL = (
    "SELECT nro_cliente, nullif(rtrim(apmaterno, ' '), '') AS surname FROM cliente"
)


def number_to_string(spark: SparkSession, source: Source) -> DataFrame:
    """Cast each doctor's phone number to a string."""
    return Sources.of(spark, source).doctors.select(
        "med_run", F.col("telefono").cast("string").alias("phone")
    )


NUMBER_TO_STRING_SQL = "SELECT med_run, telefono::VARCHAR AS phone FROM medico"


def null_default(spark: SparkSession, source: Source) -> DataFrame:
    """Return the amount paid on each instalment, defaulting null to 0."""
    return Sources.of(spark, source).instalments.select(
        *INSTALMENTS.key, or_zero("monto_pagado").alias("paid")
    )


NULL_DEFAULT_SQL = "SELECT nro_solic_credito, nro_cuota, coalesce(monto_pagado, 0) AS paid FROM cuota_credito_cliente"
