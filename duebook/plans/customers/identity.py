"""Entity resolution: find the customer records that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.text import normalize_text
from duebook.operators.components import connected_components
from duebook.operators.skew import lookup_join, with_key_aggregates
from duebook.sources.scratch import materialize_if_large
from duebook.sources.tables import Source, Sources

NAME_COLUMNS = ("pnombre", "snombre", "appaterno", "apmaterno")


def find_mistyped_id_pairs(customers_df: DataFrame) -> DataFrame:
    """Link national ids (`numrun`, `other`) that differ in one digit and have the same customer name.

    Blocking avoids pairwise comparison: each id is exploded into one row per position, with that digit masked.
    Ids with the same masked value differ only there, so a block has at most eleven ids, however common the name.
    """
    normalized_names = (
        normalize_text(F.coalesce(column, F.lit(""))).alias(column)
        for column in NAME_COLUMNS
    )
    people_df = customers_df.select("numrun", *normalized_names).filter(
        "numrun IS NOT NULL AND pnombre != '' AND appaterno != ''"
    )
    people_df = people_df.distinct()
    digits = F.col("numrun").cast("string")
    position = F.col("position")
    masked_df = people_df.withColumn(
        "position", F.explode(F.sequence(F.lit(1), F.length(digits)))
    ).withColumn("blanked", F.overlay(digits, F.lit("_"), position))
    return masked_df.select(
        "numrun",
        F.min("numrun")
        .over(Window.partitionBy("blanked", *NAME_COLUMNS))
        .alias("other"),
    )


def customer_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group customer records that have the same national id, or the same name and ids that differ in one digit.

    Matches are transitive, with no depth limit. The group id is the lowest customer number in the group.
    """
    customers_df = Sources.of(spark, source).customers
    components_df = connected_components(
        find_mistyped_id_pairs(customers_df), "numrun", "other"
    ).withColumnRenamed("node", "numrun")
    linked_df = lookup_join(
        customers_df.select("nro_cliente", "numrun"), components_df, "numrun", "left"
    )
    # Each customer with a null national id forms a separate group.
    identity_keys = {
        "numrun": F.coalesce("component", "numrun"),
        "loner": F.when(F.isnull("numrun"), F.col("nro_cliente")),
    }
    people_df = materialize_if_large(
        linked_df.withColumns(identity_keys).drop("component"), "people"
    )
    group_aggregates = {"group_id": F.min("nro_cliente"), "group_size": F.count("*")}
    return with_key_aggregates(people_df, list(identity_keys), group_aggregates).select(
        "nro_cliente", *group_aggregates
    )
