"""Replay successive deferrals of a loan, each applied to the result of the previous one.

Requests are never collected and looped over per loan. A request's starting state depends only on three
running totals over the preceding requests: the instalments they added, how many charged interest, and
how many ended on the last day of a month, after which all due dates stay at month end.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.defaults import PROCESS_DATE
from duebook.functions.dates import is_month_end, try_add_months
from duebook.functions.money import or_zero, try_with_interest
from duebook.operators.ordering import running_totals
from duebook.operators.sequences import explode_by_count
from duebook.operators.skew import find_hot_keys
from duebook.plans.deferral.assessment import (
    DEFERRAL_RATES,
    ProductRate,
    assess_requests,
)
from duebook.plans.deferral.schedule import (
    limit_violation_count_exprs,
    out_of_range,
    report_out_of_range,
)
from duebook.plans.requests import accepted, define_rejects_table
from duebook.sources.schemas import DEFERRAL_REQUESTS, LOAN_ID_COLUMN
from duebook.sources.scratch import materialize, materialize_and_measure
from duebook.sources.tables import Source, Sources
from duebook.sources.warehouse import Warehouse

REQUEST_ORDER = ("requested_at", "request_id")
REPLAY_OUT_OF_RANGE = define_rejects_table("replay_out_of_range", DEFERRAL_REQUESTS)


class ReplayResult(NamedTuple):
    """The appended instalments, the requests whose value or due date overflowed, and the count of those requests."""

    instalments: DataFrame
    out_of_range: DataFrame
    affected: int


def replay_deferrals(deferrals: DataFrame, census: DataFrame) -> ReplayResult:
    """Apply each loan's accepted requests in order.

    `waived` flags instalments that are last in the schedule when a repeat borrower makes a later request.
    `census` is the requests DataFrame used to detect hot loan keys.
    """
    instalment_count = F.col("new_instalments")
    total_added = F.col("added")
    last_due = F.col("last_due")
    charges_interest = ((instalment_count > 0) & (F.col("rate") > 0)).cast("int")
    sum_exprs = {
        "turn": F.lit(1),
        "added": instalment_count,
        "charges": charges_interest,
    }
    if find_hot_keys(census, LOAN_ID_COLUMN):
        # Hot keys run in a separate plan branch. Materialize to avoid recomputing the assessment in each branch.
        deferrals = materialize(deferrals, "deferrals")
    sequenced = running_totals(
        deferrals, LOAN_ID_COLUMN, REQUEST_ORDER, sum_exprs, size="turns", census=census
    )

    ends_at_month_end = or_zero(is_month_end(F.col("final_due")).cast("int"))
    sequenced = sequenced.filter(instalment_count > 0).withColumn(
        "final_due", try_add_months(last_due, total_added)
    )
    sequenced = sequenced.withColumn("ends_month", ends_at_month_end)
    sequenced = running_totals(
        sequenced,
        LOAN_ID_COLUMN,
        REQUEST_ORDER,
        {"month_ends": F.col("ends_month")},
        census=census,
    )

    stays_month_end = F.col("month_ends") > F.col("ends_month")
    is_out_of_range = out_of_range(
        F.col("valor_cuota"), try_add_months(last_due, total_added, stays_month_end)
    )
    sequenced = sequenced.withColumn(
        "valor_cuota",
        _apply_compound_interest(
            F.col("last_value"), F.col("product_rate"), F.col("charges")
        ),
    )
    sequenced, metrics = materialize_and_measure(
        sequenced.withColumn("out_of_range", is_out_of_range),
        "turns",
        limit_violation_count_exprs(),
    )

    month_offset = total_added - instalment_count + F.col("step")
    instalments = explode_by_count(
        sequenced, instalment_count, "step", spread=metrics["long"] > 0
    ).select(
        LOAN_ID_COLUMN,
        (F.col("last_nro_cuota") + month_offset).alias("nro_cuota"),
        try_add_months(last_due, month_offset, stays_month_end).alias(
            "fecha_venc_cuota"
        ),
        "valor_cuota",
        "request_id",
        (
            F.col("waived")
            & (month_offset == total_added)
            & (F.col("turn") < F.col("turns"))
        ).alias("waived"),
    )
    return ReplayResult(
        instalments,
        report_out_of_range(sequenced, metrics["out_of_range"]),
        metrics["out_of_range"],
    )


def deferral_replay(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: date = PROCESS_DATE,
    rates: Sequence[ProductRate] = DEFERRAL_RATES,
) -> DataFrame:
    """Replay the request log in order, as successive runs would, and return every instalment it adds.

    An overflow in one loan does not fail the others: a value or due date that overflows its type is null from that
    point on. Affected requests are stored with the reason `out_of_range`, and their count is recorded in the journal.
    """
    sources = Sources.of(spark, source)
    requests = sources.deferral_requests
    result = replay_deferrals(
        accepted(assess_requests(requests, sources, as_of, rates, one_per_loan=False)),
        census=requests,
    )
    with Warehouse(spark, output).release() as release:
        if result.affected or release.has(REPLAY_OUT_OF_RANGE):
            release.replace(REPLAY_OUT_OF_RANGE, result.out_of_range)
        release.record(f"replay/{as_of}", {"out_of_range": result.affected})
    return result.instalments


def _apply_compound_interest(value: Column, rate: Column, periods: Column) -> Column:
    """Compound interest `periods` times, rounding to whole pesos at each step. Return null on bigint overflow.

    The iteration count is bounded regardless of `periods`. A value unchanged by one step is a fixed point.
    Any other value grows geometrically, losing at most half a peso per step to rounding, so it is
    guaranteed to overflow after a few thousand steps.
    """
    first_step_value = try_with_interest(value, rate)
    log_lower_bound = F.log(F.abs(first_step_value) - 0.5 / rate) + (
        periods - 1
    ) * F.log1p(rate)
    iterations = F.when((periods == 0) | first_step_value.eqNullSafe(value), 0).when(
        log_lower_bound <= log(2**64), periods
    )
    return F.aggregate(
        F.array_repeat(rate, iterations.cast("int")), value, try_with_interest
    )
