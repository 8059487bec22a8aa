"""Record-level data quality checks: national IDs, loan schedules and duplicate visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.money import amount_owed, or_zero
from duebook.functions.national_id import compute_check_character
from duebook.functions.rules import first_match
from duebook.operators.mutations import union_all
from duebook.operators.sequences import count_reversals
from duebook.operators.skew import (
    repartition_unless_skewed,
    lookup_join,
    with_key_aggregates,
)
from duebook.sources import schemas
from duebook.sources.schemas import LOAN_ID_COLUMN
from duebook.sources.scratch import materialize
from duebook.sources.tables import Source, Sources

# (table, ID number column, check character column) for each table with national IDs.
NATIONAL_ID_COLUMNS = (
    (schemas.CUSTOMERS, "numrun", "dvrun"),
    (schemas.EMPLOYEES, "numrun_emp", "dvrun_emp"),
    (schemas.PATIENTS, "pac_run", "dv_run"),
    (schemas.DOCTORS, "med_run", "dv_run"),
)


def check_national_ids(spark: SparkSession, source: Source) -> DataFrame:
    """List people whose national ID is missing or has an invalid check character; the jobs do not validate it."""
    sources = Sources.of(spark, source)
    national_ids = union_all(
        sources.table(table)
        .select(F.lit(table.name), *table.key, *id_columns)
        .toDF("table_name", "row_id", "number", "dv")
        for table, *id_columns in NATIONAL_ID_COLUMNS
    )
    actual = F.col("dv")
    expected = F.col("expected_dv")
    normalized = F.translate(F.trim(actual), "k", "K")
    error_rules = [
        (expected.isNull(), "no_number"),
        (actual.isNull(), "no_dv"),
        (normalized == expected, "format"),
    ]
    return (
        national_ids.withColumn("expected_dv", compute_check_character(F.col("number")))
        .filter(F.coalesce(actual != expected, F.lit(True)))
        .select(
            "table_name",
            "row_id",
            "expected_dv",
            first_match(error_rules, "wrong_dv").alias("fault"),
        )
    )


def check_schedule_integrity(spark: SparkSession, source: Source) -> DataFrame:
    """List loans whose schedules are empty or have gaps, duplicates, out-of-order dates or incorrect balances."""
    sources = Sources.of(spark, source)
    has_amounts = F.isnotnull("valor_cuota") & F.isnotnull("monto_pagado")
    has_wrong_balance = has_amounts & (
        F.col("saldo_por_pagar") != amount_owed("valor_cuota", "monto_pagado")
    )
    instalments = repartition_unless_skewed(sources.instalments, LOAN_ID_COLUMN)
    instalment_stats = instalments.groupBy(LOAN_ID_COLUMN, "nro_cuota").agg(
        F.count("*").alias("rows"),
        F.max("fecha_venc_cuota").alias("due"),
        F.count_if(has_wrong_balance).alias("wrong"),
    )
    sum_exprs = {
        "instalment_rows": F.col("rows"),
        "regular_numbers": (F.col("nro_cuota") >= 1).cast("int"),
        "repeated_numbers": (F.col("rows") > 1).cast("int"),
        "wrong_balances": F.col("wrong"),
    }
    schedule_stats = count_reversals(
        instalment_stats, LOAN_ID_COLUMN, "nro_cuota", "due", sum_exprs
    )
    violation_counts = {
        "missing_numbers": F.greatest("highest", F.lit(0)) - F.col("regular_numbers"),
        "repeated_numbers": "repeated_numbers",
        "date_reversals": "reversals",
        "wrong_balances": "wrong_balances",
    }
    return (
        schedule_stats.join(
            sources.loans.select(LOAN_ID_COLUMN), LOAN_ID_COLUMN, "full"
        )
        .select(
            LOAN_ID_COLUMN,
            or_zero("instalment_rows"),
            *map(or_zero, violation_counts.values()),
        )
        .toDF(LOAN_ID_COLUMN, "instalment_rows", *violation_counts)
        .filter((F.col("instalment_rows") == 0) | (F.greatest(*violation_counts) > 0))
    )


def check_repeated_visits(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate visits recorded under different IDs, which inflate workloads and can be billed twice.

    Visits are duplicates if patient, time, doctor and specialty match. The lowest ID is treated as the original.
    """
    sources = Sources.of(spark, source)
    visits = with_key_aggregates(
        sources.visits.filter("pac_run IS NOT NULL AND fecha_atencion IS NOT NULL"),
        ["pac_run", "fecha_atencion", "med_run", "esp_id"],
        {"original_ate_id": F.min("ate_id"), "entries": F.count("*")},
    )
    duplicate_group_rows = materialize(
        visits.filter(F.col("entries") > 1), "repeated-entries"
    )

    billed_ids = lookup_join(
        sources.payments.select("ate_id"),
        duplicate_group_rows.select("ate_id"),
        "ate_id",
        "left_semi",
    ).distinct()
    billed_flags = billed_ids.withColumn("billed", F.lit(True))
    duplicates = duplicate_group_rows.filter(
        F.col("ate_id") != F.col("original_ate_id")
    ).join(billed_flags, "ate_id", "left")
    original_billed_flags = billed_flags.toDF("original_ate_id", "original_billed")
    return lookup_join(
        duplicates,
        original_billed_flags,
        "original_ate_id",
        "left",
        census=duplicate_group_rows,
    ).select(
        "ate_id",
        "original_ate_id",
        "pac_run",
        "fecha_atencion",
        "entries",
        (F.isnotnull("billed") & F.isnotnull("original_billed")).alias("billed_twice"),
    )
