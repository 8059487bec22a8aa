"""Validate and price deferral requests without modifying any loans."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.defaults import PROCESS_DATE
from duebook.functions.money import or_zero
from duebook.functions.rules import first_match
from duebook.functions.text import contains_ignore_case
from duebook.operators.lookups import (
    ACCEPTED,
    AMBIGUOUS,
    NOT_FOUND,
    join_code_list,
    get_last_row_per_key,
)
from duebook.operators.skew import (
    prepare_shuffle_hash_join,
    estimate_row_count,
    aggregate_with_skew_handling,
    lookup_join,
    find_hot_keys_batch,
)
from duebook.plans.loyalty.scoring import filter_loans_by_year
from duebook.sources.schemas import INSTALMENTS, LOAN_ID_COLUMN, LOANS, RATE
from duebook.sources.tables import Source, Sources


@dataclass(frozen=True)
class ProductRate:
    """Interest rate on new instalments for products whose name contains `fragment`.

    If `single_is_free` is set, a request for exactly one instalment is interest-free.
    """

    fragment: str
    rate: Decimal
    single_is_free: bool = False

    def __post_init__(self) -> None:
        if (
            not isinstance(self.rate, Decimal)
            or self.rate < 0
            or self.rate != round(self.rate, RATE.scale)
        ):
            raise ValueError(
                f"a rate is a Decimal of at least 0 with at most {RATE.scale} places"
            )


# The bank's deferral rates for mortgages, consumer loans and car loans. The first match wins, and
# other products are interest-free.
DEFERRAL_RATES = (
    ProductRate("Hipotec", Decimal("0.005"), single_is_free=True),
    ProductRate("Consumo", Decimal("0.01")),
    ProductRate("Automo", Decimal("0.02")),
)

# Maps the columns of a loan's last instalment to their aliases in an assessed request.
LAST_INSTALMENT_ALIASES = {
    "nro_cuota": "last_nro_cuota",
    "fecha_venc_cuota": "last_due",
    "valor_cuota": "last_value",
    "fecha_pago_cuota": "last_paid_at",
    "monto_pagado": "last_paid",
    "saldo_por_pagar": "last_balance",
    "cod_forma_pago": "last_method",
}


def product_rate(product: Column | str, rates: Sequence[ProductRate]) -> Column:
    """Return the product's interest rate, ignoring the single-instalment exemption."""
    return first_match(
        ((contains_ignore_case(product, rule.fragment), rule.rate) for rule in rates), 0
    ).cast(RATE)


def get_deferral_rate(
    product: Column | str, instalment_count: Column, rates: Sequence[ProductRate]
) -> Column:
    """Return the interest rate for deferring `instalment_count` instalments of a product."""
    single_is_free = first_match(
        (
            (contains_ignore_case(product, rule.fragment), rule.single_is_free)
            for rule in rates
        ),
        False,
    )
    return (
        F.when(single_is_free & (instalment_count == 1), 0)
        .otherwise(product_rate(product, rates))
        .cast(RATE)
    )


def assess_requests(
    requests: DataFrame,
    sources: Sources,
    as_of: date,
    rates: Sequence[ProductRate] = DEFERRAL_RATES,
    *,
    one_per_loan: bool = True,
) -> DataFrame:
    """Deduplicate requests and add each one's `outcome` and the columns needed to apply it.

    These are the `rate`, the number of `new_instalments`, the loan's last instalment and whether it is
    `waived`. The waiver applies to customers who took out multiple loans in the prior year. With `one_per_loan`,
    multiple requests for the same loan are all rejected, because requests within a batch are unordered.
    """
    prior_year_loans = filter_loans_by_year(
        sources.around_keys(LOANS, requests, "nro_cliente"), as_of.year - 1
    )
    loan_counts = prior_year_loans.groupBy("nro_cliente").count()
    find_hot_keys_batch(requests, "nro_cliente", LOAN_ID_COLUMN)
    df = aggregate_with_skew_handling(
        requests, "nro_cliente", lambda raw_requests: raw_requests.distinct()
    )
    df = lookup_join(df, loan_counts, "nro_cliente", "left", census=requests)
    df = lookup_join(
        df,
        _get_requested_loans(requests, sources),
        LOAN_ID_COLUMN,
        "left",
        census=requests,
        own_keys=True,
    )

    instalment_count = F.col("cant_postergar")
    tie_count = F.col("holders")
    prior_year_loan_count = or_zero("count")
    is_owner = F.coalesce(F.col("owner") == F.col("nro_cliente"), F.lit(False))
    rejection_rules = [
        (~is_owner, NOT_FOUND),
        (tie_count.isNull(), "no_instalments"),
        (tie_count > 1, AMBIGUOUS),
        (instalment_count.isNull(), "null_count"),
        (F.col("contested") & one_per_loan, "duplicate_request"),
    ]
    return df.select(
        *requests.columns,
        first_match(rejection_rules, ACCEPTED).alias("outcome"),
        "cod_credito",
        product_rate("nombre_credito", rates).alias("product_rate"),
        get_deferral_rate("nombre_credito", instalment_count, rates).alias("rate"),
        F.greatest(instalment_count, F.lit(0)).alias("new_instalments"),
        prior_year_loan_count.alias("prior_year_loans"),
        (prior_year_loan_count > 1).alias("waived"),
        *LAST_INSTALMENT_ALIASES.values(),
    )


def _get_requested_loans(requests: DataFrame, sources: Sources) -> DataFrame:
    """Return the requested loans that have a known product, with their `owner` and last instalment.

    `contested` flags loans with more than one distinct request ID.
    """
    has_multiple_requests = (F.min("request_id") != F.max("request_id")).alias(
        "contested"
    )
    requested_loans = aggregate_with_skew_handling(
        requests,
        LOAN_ID_COLUMN,
        lambda df: df.groupBy(LOAN_ID_COLUMN).agg(has_multiple_requests),
    )
    loans = sources.around_keys(LOANS, requests, LOAN_ID_COLUMN).withColumnRenamed(
        "nro_cliente", "owner"
    )
    loans = join_code_list(loans, sources.products, "cod_credito")
    order_col, *value_cols = LAST_INSTALMENT_ALIASES
    last_instalments = get_last_row_per_key(
        sources.around_keys(INSTALMENTS, requests, LOAN_ID_COLUMN),
        LOAN_ID_COLUMN,
        order_col,
        value_cols,
    )
    estimated_rows = estimate_row_count(requests, LOAN_ID_COLUMN)
    matched_loans = prepare_shuffle_hash_join(
        requested_loans, LOAN_ID_COLUMN, estimated_rows
    ).join(loans, LOAN_ID_COLUMN)
    return prepare_shuffle_hash_join(
        matched_loans, LOAN_ID_COLUMN, estimated_rows
    ).join(
        last_instalments.withColumnsRenamed(LAST_INSTALMENT_ALIASES),
        LOAN_ID_COLUMN,
        "left",
    )


def deferral_request_outcomes(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = PROCESS_DATE,
    rates: Sequence[ProductRate] = DEFERRAL_RATES,
) -> DataFrame:
    """Dry-run a batch of deferral requests, returning each outcome and, if accepted, its rate and waiver."""
    sources = Sources.of(spark, source)
    is_accepted = F.col("outcome") == ACCEPTED
    term_cols = ("rate", "new_instalments", "prior_year_loans", "waived")
    return assess_requests(sources.deferral_requests, sources, as_of, rates).select(
        "request_id",
        LOAN_ID_COLUMN,
        "outcome",
        *(F.when(is_accepted, F.col(name)).alias(name) for name in term_cols),
    )


def last_instalment_per_loan(spark: SparkSession, source: Source) -> DataFrame:
    """Find each loan's highest-numbered instalment and any ties that would block a deferral.

    `latest_due` exposes loans where a lower-numbered instalment is due after the last one.
    """
    instalments = Sources.of(spark, source).instalments
    due_col = "fecha_venc_cuota"
    return get_last_row_per_key(
        instalments,
        LOAN_ID_COLUMN,
        "nro_cuota",
        [due_col, "valor_cuota"],
        maxima={"latest_due": due_col},
    )
