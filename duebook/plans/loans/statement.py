"""Customer statements across all of a customer's loans."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.defaults import PROCESS_DATE
from duebook.functions.dates import start_of_day
from duebook.functions.money import or_zero
from duebook.operators.ordering import running_totals_by_range, running_totals_by_window
from duebook.operators.skew import (
    estimate_row_count,
    repartition_by_row_count,
    lookup_join,
    find_hot_keys_batch,
    split_by_hot_keys,
)
from duebook.plans.loans.instalments import deduplicate_with_loan_columns
from duebook.sources.schemas import LOAN_ID_COLUMN
from duebook.sources.scratch import materialize
from duebook.sources.tables import Source, Sources

# When timestamps tie, 'charge' sorts before 'payment'.
LINE_ORDER = ("entry_at", "kind", LOAN_ID_COLUMN, "nro_cuota")


def customer_statement(
    spark: SparkSession, source: Source, *, as_of: date = PROCESS_DATE
) -> DataFrame:
    """List each customer's charges and payments before the process date, with a running balance.

    A group account can be a hot key with a large share of all lines. To handle the skew, its loans are
    split out first and its running balance is computed over range partitions.
    """
    sources = Sources.of(spark, source)
    instalments = sources.instalments
    loan_customers = sources.loans.select(LOAN_ID_COLUMN, "nro_cliente").dropna()
    find_hot_keys_batch(instalments, "nro_cliente", LOAN_ID_COLUMN, via=loan_customers)
    regular_loans, hot_key_loans = split_by_hot_keys(
        loan_customers, "nro_cliente", census=instalments, via=loan_customers
    )
    total_exprs = {"line_no": F.lit(1), "balance": F.col("amount")}
    row_count = estimate_row_count(instalments, LOAN_ID_COLUMN)
    # Deduplication and the running balance share a single shuffle by customer.
    customer_instalments = repartition_by_row_count(
        lookup_join(instalments, regular_loans, LOAN_ID_COLUMN).repartition(
            "nro_cliente"
        ),
        "nro_cliente",
        row_count,
    )
    lines = running_totals_by_window(
        _build_statement_entries(customer_instalments, as_of),
        "nro_cliente",
        LINE_ORDER,
        total_exprs,
    )
    if hot_key_loans is not None:
        hot_key_entries = _build_statement_entries(
            lookup_join(
                instalments, materialize(hot_key_loans, "group-loans"), LOAN_ID_COLUMN
            ),
            as_of,
        )
        lines = lines.unionByName(
            running_totals_by_range(
                hot_key_entries, "nro_cliente", LINE_ORDER, total_exprs, count=row_count
            )
        )
    return lines.select("nro_cliente", "line_no", *LINE_ORDER, "amount", "balance")


def _build_statement_entries(customer_instalments: DataFrame, as_of: date) -> DataFrame:
    """Explode each deduplicated instalment into a charge and a payment, keeping entries dated before `as_of`."""

    def build_entry(kind: str, timestamp_column: str, amount: Column) -> Column:
        return F.struct(
            F.col(timestamp_column).alias("entry_at"),
            F.lit(kind).alias("kind"),
            amount.alias("amount"),
        )

    charge = build_entry("charge", "fecha_venc_cuota", or_zero("valor_cuota"))
    payment = build_entry("payment", "fecha_pago_cuota", -or_zero("monto_pagado"))
    return (
        deduplicate_with_loan_columns(customer_instalments, "nro_cliente")
        .select(
            "nro_cliente",
            LOAN_ID_COLUMN,
            "nro_cuota",
            F.inline(F.array(charge, payment)),
        )
        .filter(F.col("entry_at") < start_of_day(as_of))
    )
