"""Proactive deferral offers for customers who have not requested one."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.defaults import PROCESS_DATE
from duebook.functions.dates import add_months
from duebook.functions.money import amount_owed, apply_interest
from duebook.plans.deferral.assessment import (
    DEFERRAL_RATES,
    ProductRate,
    assess_requests,
)
from duebook.plans.loans.arrears import loan_arrears_aging
from duebook.plans.requests import accepted
from duebook.sources.schemas import LOAN_ID_COLUMN
from duebook.sources.scratch import materialize
from duebook.sources.tables import Source, Sources


def deferral_offers(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = PROCESS_DATE,
    rates: Sequence[ProductRate] = DEFERRAL_RATES,
    max_days_past_due: int = 90,
) -> DataFrame:
    """Quote a deferral of the overdue instalments for each loan in early arrears that has no request.

    Offers are validated and priced exactly like requests, so each would be accepted on the quoted terms.
    """
    sources = Sources.of(spark, source)
    early_arrears = loan_arrears_aging(spark, sources, as_of=as_of).filter(
        F.col("days_past_due") <= max_days_past_due
    )
    candidates = early_arrears.join(
        sources.deferral_requests.select(LOAN_ID_COLUMN).distinct(),
        LOAN_ID_COLUMN,
        "left_anti",
    )
    proposals = candidates.withColumns(
        {
            "request_id": F.col(LOAN_ID_COLUMN),
            "cant_postergar": F.col("overdue_instalments"),
        }
    )
    offers = accepted(
        assess_requests(materialize(proposals, "proposals"), sources, as_of, rates)
    )

    instalment_count = F.col("new_instalments")
    new_value = apply_interest(F.col("last_value"), F.col("rate"))
    return offers.select(
        LOAN_ID_COLUMN,
        "nro_cliente",
        "days_past_due",
        instalment_count,
        "rate",
        new_value.alias("new_value"),
        add_months(F.col("last_due"), instalment_count).alias("new_last_due"),
        F.when(F.col("waived"), amount_owed("last_value", "last_paid"))
        .otherwise(0)
        .alias("forgiven"),
    )
