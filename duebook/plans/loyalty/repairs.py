"""Find points missed because of data quality issues: mistyped requests and duplicate customer records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.defaults import PROCESS_DATE
from duebook.functions.national_id import compute_check_character, parse_national_id
from duebook.functions.rules import first_match
from duebook.operators.lookups import ACCEPTED, NOT_FOUND, lookup_unique_match
from duebook.plans.customers.identity import customer_identity_groups
from duebook.plans.loyalty.scoring import (
    CURRENT_RULE,
    PointsRule,
    members,
    resolve_requests,
    score_all_customers,
)
from duebook.sources.scratch import materialize_if_large
from duebook.sources.tables import Source, Sources


def loyalty_request_repairs(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest a customer for each unmatched points request, and the national ID to resubmit it with.

    The submitted ID is parsed leniently. If it includes a check character, that must match the number, so a
    mistyped digit does not resolve to the wrong customer. `verdict` gives the reason if a request cannot be repaired.
    """
    sources = Sources.of(spark, source)
    id_number, check_character = parse_national_id("run_cliente")
    unmatched = resolve_requests(sources.loyalty_requests, sources).filter(
        F.col("outcome") == NOT_FOUND
    )
    parsed = unmatched.select(
        "request_id",
        id_number.alias("typed_number"),
        check_character.alias("typed_check"),
    )
    validation_error = first_match(
        [
            (F.isnull("typed_number"), "unreadable"),
            (
                F.col("typed_check") != compute_check_character(F.col("typed_number")),
                "wrong_dv",
            ),
        ]
    )
    validated = parsed.withColumn("fault", validation_error).withColumn(
        "numrun", F.when(F.isnull("fault"), F.col("typed_number"))
    )
    matched = lookup_unique_match(
        materialize_if_large(validated, "typed-ids"),
        members(sources),
        "numrun",
        ["nro_cliente", "run_cliente"],
    )
    outcome = F.when(F.col("outcome") == ACCEPTED, "repairable").otherwise(
        F.col("outcome")
    )
    return matched.select(
        "request_id",
        F.coalesce("fault", outcome).alias("verdict"),
        "nro_cliente",
        "run_cliente",
    )


def loyalty_points_by_person(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = PROCESS_DATE,
    rule: PointsRule = CURRENT_RULE,
) -> DataFrame:
    """Compare the points awarded across a person's duplicate records with what one merged record would earn.

    The combined amount can complete another unit or reach a higher tier. It is eligible for extra points if any
    of the records is.
    """
    sources = Sources.of(spark, source)
    duplicate_customers = customer_identity_groups(spark, sources).filter(
        F.col("group_size") > 1
    )
    person_totals = (
        score_all_customers(sources, as_of.year - 1, rule)
        .join(duplicate_customers, "nro_cliente")
        .groupBy("group_id")
        .agg(
            F.count("*").alias("records"),
            F.sum("monto_solic_creditos").alias("amount"),
            F.sum("monto_pesos_todosuma").alias("points_awarded"),
            F.bool_or(rule.earns_extra()).alias("earns_extra"),
        )
        .filter(F.col("records") > 1)
    )
    pooled_points = rule.points(F.col("amount"), earns_extra=F.col("earns_extra"))
    return person_totals.withColumn("points_pooled", pooled_points).drop("earns_extra")
