"""Merge duplicate customer records and update the foreign keys that reference them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.errors import IncompleteRunError
from duebook.functions.national_id import compute_check_character
from duebook.operators.lookups import join_code_list, join_aggregates
from duebook.operators.skew import lookup_join, with_key_aggregates
from duebook.plans.customers.identity import customer_identity_groups
from duebook.sources.schemas import BIGINT, CUSTOMERS, DEFERRAL_REQUESTS, LOANS, Table
from duebook.sources.scratch import materialize, materialize_and_measure, scratch_scope
from duebook.sources.tables import Source, Sources
from duebook.sources.warehouse import Release, Snapshot, Warehouse

MERGED_RECORDS = Table(
    "merged_customers", {**CUSTOMERS.columns, "survivor": BIGINT}, CUSTOMERS.key
)


def customer_records_merge(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Deduplicate customers, reassign loans and deferral requests to the survivors, and summarise each survivor.

    The three tables and the deleted records are published atomically, after validating that no loan or request is
    lost or references a deleted record. Records deleted by earlier runs stay archived with their current survivor.
    """
    sources = Sources.of(spark, source)
    with scratch_scope(spark), Warehouse(spark, output).release() as release:
        customers_df = sources.raw(CUSTOMERS)
        deleted_df = customers_df.join(
            _build_survivor_mapping(spark, sources), "nro_cliente"
        )
        deleted_df, metrics = materialize_and_measure(
            deleted_df, "deleted", {"deleted": F.count("*")}
        )
        release.replace(
            MERGED_RECORDS,
            deleted_df.unionByName(
                _carry_forward_merged_records(release, customers_df, deleted_df)
            ),
        )
        survivor_mapping_df = release.read(MERGED_RECORDS).select(
            "nro_cliente", "survivor"
        )
        release.replace(
            CUSTOMERS,
            customers_df.join(survivor_mapping_df, "nro_cliente", "left_anti"),
        )
        for table in (LOANS, DEFERRAL_REQUESTS):
            _reassign_to_survivors(
                release, table, sources.raw(table), survivor_mapping_df
            )
        release.record("customer-merge", metrics)
    return _summarise_survivors(release)


def _build_survivor_mapping(spark: SparkSession, sources: Sources) -> DataFrame:
    """Map each duplicate record to its `survivor`.

    Survivorship prefers a known customer type, then a valid check character, then the lowest (oldest) customer number.
    """
    duplicates_df = customer_identity_groups(spark, sources).filter(
        F.col("group_size") > 1
    )
    known_types_df = sources.customer_types.select(
        "cod_tipo_cliente", F.lit(True).alias("typed")
    )
    candidates_df = join_code_list(
        sources.customers.join(duplicates_df, "nro_cliente"),
        known_types_df,
        "cod_tipo_cliente",
        "left",
    )
    has_invalid_id = F.coalesce(
        F.col("dvrun") != compute_check_character(F.col("numrun")), F.lit(True)
    )
    sort_key = F.struct(
        F.isnull("typed").alias("untyped"),
        has_invalid_id.alias("faulty"),
        "nro_cliente",
    )
    candidates_df = materialize(
        candidates_df.select("nro_cliente", "group_id", sort_key.alias("standing")),
        "records",
    )
    mapping_df = with_key_aggregates(
        candidates_df, "group_id", {"survivor": F.min_by("nro_cliente", "standing")}
    )
    return mapping_df.filter(F.col("nro_cliente") != F.col("survivor")).select(
        "nro_cliente", "survivor"
    )


def _carry_forward_merged_records(
    snapshot: Snapshot, customers_df: DataFrame, deleted_df: DataFrame
) -> DataFrame:
    """Return previously merged records absent from the extract, remapping any whose survivor this run deletes."""
    archived_df = snapshot.read(MERGED_RECORDS).join(
        customers_df, "nro_cliente", "left_anti"
    )
    survivor_updates_df = deleted_df.select("nro_cliente", "survivor").toDF(
        "survivor", "heir"
    )
    joined_df = lookup_join(archived_df, survivor_updates_df, "survivor", "left")
    return joined_df.withColumn("survivor", F.coalesce("heir", "survivor")).drop("heir")


def _reassign_to_survivors(
    release: Release, table: Table, df: DataFrame, survivor_mapping_df: DataFrame
) -> None:
    joined_df = lookup_join(df, survivor_mapping_df, "nro_cliente", "left")
    write_metrics = release.replace(
        table,
        joined_df.withColumn("nro_cliente", F.coalesce("survivor", "nro_cliente")),
    )
    orphans_df = lookup_join(
        release.read(table), survivor_mapping_df, "nro_cliente", "left_semi"
    )
    if write_metrics["rows"] != df.count() or not orphans_df.isEmpty():
        raise IncompleteRunError(
            f"merging would lose rows of {table.name}, or leave them with a deleted customer"
        )


def _summarise_survivors(snapshot: Snapshot) -> DataFrame:
    aggregation_specs = [
        (
            snapshot.read(MERGED_RECORDS).select(
                F.col("survivor").alias("nro_cliente")
            ),
            {"records": F.count("*")},
        ),
        (
            snapshot.read(LOANS),
            {"loans": F.count("*"), "amount": F.sum("monto_solicitado")},
        ),
        (
            snapshot.read(DEFERRAL_REQUESTS),
            {"requests": F.count_distinct("request_id")},
        ),
    ]
    summary_df = snapshot.read(CUSTOMERS).select("nro_cliente", "numrun")
    for fact_df, aggregates in aggregation_specs:
        summary_df = join_aggregates(
            summary_df, fact_df, "nro_cliente", aggregates, unique=True
        )
    return summary_df.withColumn("records", F.col("records") + 1)
