"""Extra points per loan, from a tariff whose amount bands change over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.errors import OverlappingTariffError
from duebook.functions.dates import microseconds
from duebook.functions.money import or_zero, integer_divide
from duebook.operators.intervals import RangeDimension, range_join, range_lookup
from duebook.plans.loyalty.scoring import CURRENT_RULE
from duebook.sources.schemas import BIGINT, LOAN_ID_COLUMN, TIME, Table
from duebook.sources.scratch import scratch_scope
from duebook.sources.tables import Source, Sources
from duebook.sources.warehouse import Warehouse

# `min_amount`, `max_amount` and `valid_from` are inclusive; `valid_until` is exclusive.
TARIFF = Table(
    "loan_tariff",
    {
        "band_id": BIGINT,
        "valid_from": TIME,
        "valid_until": TIME,
        "min_amount": BIGINT,
        "max_amount": BIGINT,
        "extra": BIGINT,
    },
)

LOAN_PRICES = Table(
    "loan_prices",
    {
        LOAN_ID_COLUMN: BIGINT,
        "band_id": BIGINT,
        "extra_points": BIGINT,
        "bands": BIGINT,
    },
    key=(LOAN_ID_COLUMN,),
)
TARIFF_CONFLICTS = Table(
    "tariff_conflicts", {LOAN_ID_COLUMN: BIGINT, "band_id": BIGINT}
)

TARIFF_DIMENSIONS = (
    RangeDimension("granted", "first", "last"),
    RangeDimension("monto_solicitado", "min_amount", "max_amount"),
)


def price_loans(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    unit: int = CURRENT_RULE.unit,
) -> DataFrame:
    """Match each loan to a `loan_tariff` band by date and amount, and store the band and the extra points earned.

    Unmatched loans earn 0. If any loan matches multiple bands, the run fails and the stored prices are unchanged;
    the conflicting loans and bands are kept in `tariff_conflicts` until a run succeeds. Overlaps that affect no
    loan are ignored.
    """
    sources = Sources.of(spark, source)
    loans = sources.loans.select(
        LOAN_ID_COLUMN,
        microseconds("fecha_otorga_cred").alias("granted"),
        "monto_solicitado",
    )
    validity_bounds = {
        "first": microseconds("valid_from"),
        "last": F.try_subtract(microseconds("valid_until"), F.lit(1)),
    }
    bands = (
        sources.raw(TARIFF)
        .withColumns(validity_bounds)
        .drop("valid_from", "valid_until")
    )
    extra_points = or_zero(F.col("extra") * integer_divide("monto_solicitado", unit))
    is_ambiguous = F.col("bands") > 1

    with scratch_scope(spark), Warehouse(spark, output).release() as release:
        priced_loans = range_lookup(
            loans, bands, TARIFF_DIMENSIONS, ["band_id", "extra"]
        ).withColumn("extra_points", extra_points)
        metrics = release.replace(
            LOAN_PRICES, priced_loans, {"conflicts": F.count_if(is_ambiguous)}
        )
        if metrics["conflicts"]:
            conflicting_loans = loans.join(
                release.read(LOAN_PRICES).filter(is_ambiguous),
                LOAN_ID_COLUMN,
                "left_semi",
            )
            release.replace(
                TARIFF_CONFLICTS,
                range_join(conflicting_loans, bands, TARIFF_DIMENSIONS),
            )
            release.revert(LOAN_PRICES)
        elif release.has(TARIFF_CONFLICTS):
            release.replace(TARIFF_CONFLICTS, release.read(TARIFF_CONFLICTS).limit(0))
        release.record("tariff", {**metrics, "published": not metrics["conflicts"]})
    if metrics["conflicts"]:
        raise OverlappingTariffError(
            f"{metrics['conflicts']} loans lie in several bands; {TARIFF_CONFLICTS.name} lists them"
        )
    return release.read(LOAN_PRICES).drop("bands")
