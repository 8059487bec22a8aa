"""Audit and financial impact reports for a batch of deferrals."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.defaults import PROCESS_DATE
from duebook.functions.money import amount_owed, total, apply_interest
from duebook.operators.mutations import union_all
from duebook.operators.ordering import ascending, sort_for_output, running_totals
from duebook.operators.skew import find_hot_keys, lookup_join
from duebook.plans.deferral.assessment import (
    DEFERRAL_RATES,
    ProductRate,
    assess_requests,
)
from duebook.plans.deferral.schedule import apply_deferrals, new_instalments
from duebook.plans.requests import accepted
from duebook.sources.schemas import INSTALMENTS, LOAN_ID_COLUMN, Table
from duebook.sources.scratch import materialize
from duebook.sources.tables import Source, Sources
from duebook.sources.warehouse import Warehouse


def get_accepted_deferrals(
    sources: Sources,
    as_of: date = PROCESS_DATE,
    rates: Sequence[ProductRate] = DEFERRAL_RATES,
) -> DataFrame:
    """Return the requests that the batch would accept, with their terms."""
    return accepted(assess_requests(sources.deferral_requests, sources, as_of, rates))


def instalment_waiver_audit(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: date = PROCESS_DATE,
) -> DataFrame:
    """Publish each waived instalment's old and new values, flagging actual payments that the waiver overwrites."""
    waived = get_accepted_deferrals(Sources.of(spark, source), as_of).filter("waived")
    audit = waived.select(
        LOAN_ID_COLUMN,
        "nro_cliente",
        F.col("last_nro_cuota").alias("nro_cuota"),
        F.col("last_paid_at").alias("old_fecha_pago"),
        F.col("last_paid").alias("old_monto_pagado"),
        F.col("last_balance").alias("old_saldo"),
        F.col("last_due").alias("new_fecha_pago"),
        F.col("last_value").alias("new_monto_pagado"),
        amount_owed("last_value", "last_paid").alias("forgiven"),
        (F.isnotnull("last_paid_at") | F.isnotnull("last_paid")).alias(
            "overwrote_payment"
        ),
    )
    return Warehouse(spark, output).publish(
        Table.of("waiver_audit", audit.schema), audit
    )


def deferred_schedule_listing(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: date = PROCESS_DATE,
    rates: Sequence[ProductRate] = DEFERRAL_RATES,
) -> DataFrame:
    """Export the post-deferral schedule, with line numbers, of every loan referenced by a request.

    When the exported files are read in filename order, rows are sorted by loan and line number.
    """
    sources = Sources.of(spark, source)
    outcomes = materialize(
        assess_requests(sources.deferral_requests, sources, as_of, rates), "outcomes"
    )
    matched_instalments = lookup_join(
        sources.instalments,
        outcomes.select(LOAN_ID_COLUMN).distinct(),
        LOAN_ID_COLUMN,
        "left_semi",
    )
    schedules = apply_deferrals(matched_instalments, accepted(outcomes))
    if not find_hot_keys(sources.instalments, LOAN_ID_COLUMN):
        # Range-partition so that row numbering and output sorting share one shuffle.
        schedules = schedules.repartitionByRange(*ascending(LOAN_ID_COLUMN))
    order_cols = [name for name in INSTALMENTS.columns if name != LOAN_ID_COLUMN]
    listing = running_totals(
        schedules,
        LOAN_ID_COLUMN,
        order_cols,
        {"line_no": F.lit(1)},
        census=sources.instalments,
    )
    table = Table.of("deferred_schedule_listing", listing.schema)
    return Warehouse(spark, output).publish(
        table, sort_for_output(listing, [LOAN_ID_COLUMN, "line_no"])
    )


def deferral_cost_by_product(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = PROCESS_DATE,
    rates: Sequence[ProductRate] = DEFERRAL_RATES,
) -> DataFrame:
    """Aggregate the batch's interest earned and debt forgiven by loan product."""
    instalment_count = F.col("new_instalments")
    last_value = F.col("last_value")
    new_value = apply_interest(last_value, F.col("rate"))
    return (
        get_accepted_deferrals(Sources.of(spark, source), as_of, rates)
        .groupBy("cod_credito")
        .agg(
            F.count("*").alias("requests"),
            total(instalment_count).alias("new_instalments"),
            total(instalment_count * new_value).alias("added_amount"),
            total(instalment_count * (new_value - last_value)).alias("interest"),
            F.count_if("waived").alias("waivers"),
            total(F.when(F.col("waived"), amount_owed(last_value, "last_paid"))).alias(
                "forgiven"
            ),
        )
    )


def deferral_cashflow_by_month(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = PROCESS_DATE,
    rates: Sequence[ProductRate] = DEFERRAL_RATES,
) -> DataFrame:
    """Compare open receivables by due month before and after the batch.

    The batch's deltas are added to the monthly totals, which avoids building the updated table.
    """
    sources = Sources.of(spark, source)
    deferrals = materialize(get_accepted_deferrals(sources, as_of, rates), "deferrals")
    zero, one = F.lit(0), F.lit(1)
    entries = union_all(
        df.toDF("due", "old_rows", "new_rows", "old_open", "change")
        for df in (
            sources.instalments.select(
                "fecha_venc_cuota",
                one,
                zero,
                amount_owed("valor_cuota", "monto_pagado"),
                zero,
            ),
            new_instalments(deferrals).select(
                "fecha_venc_cuota", zero, one, zero, amount_owed("valor_cuota", zero)
            ),
            deferrals.filter("waived").select(
                "last_due", zero, zero, zero, -amount_owed("last_value", "last_paid")
            ),
        )
    )
    return entries.groupBy(F.trunc("due", "month").alias("due_month")).agg(
        F.sum("old_rows").alias("rows_before"),
        (F.sum("old_rows") + F.sum("new_rows")).alias("rows_after"),
        F.sum("old_open").alias("open_before"),
        (F.sum("old_open") + F.sum("change")).alias("open_after"),
        F.sum("change").alias("open_change"),
    )
