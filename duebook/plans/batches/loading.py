"""Load raw extracts into typed, deduplicated tables and reconcile row counts."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.operators.bitmaps import find_duplicate_id_candidates
from duebook.operators.mutations import union_all
from duebook.operators.skew import lookup_join, with_key_aggregates
from duebook.session import run_concurrently
from duebook.sources.delimited import CORRUPT_RECORD_COLUMN, read_delimited
from duebook.sources.schemas import PATIENTS, SOURCE_TABLES, TEXT, Table
from duebook.sources.scratch import materialize, materialize_and_measure, scratch_scope
from duebook.sources.tables import Source, Sources, blank_to_null, create_literal_df
from duebook.sources.warehouse import Metrics, Release, Warehouse

log = logging.getLogger(__name__)

QUARANTINE = Table("quarantine", {"table_name": TEXT, "reason": TEXT, "record": TEXT})
RECORD_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

LOAD_SUMMARY_SCHEMA = "table_name string, rows_read long, copies_dropped long, rows_quarantined long, rows_loaded long, texts_nulled long"


def get_loaded_table(table: Table) -> Table:
    """Return the definition of the target table that a source table is loaded into."""
    return replace(table, name=f"loaded_{table.name}")


def malformed(table: Table) -> Table:
    """Return the definition of the quarantine table for a source table's malformed records."""
    return replace(QUARANTINE, name=f"malformed_{table.name}")


def get_loaded_sources(spark: SparkSession, output: str) -> Sources:
    """Return `Sources` backed by the loaded tables in `output`, so any job can use them instead of raw extracts."""
    snapshot = Warehouse(spark, output).snapshot()

    def read_loaded_table(table: Table) -> DataFrame:
        if not snapshot.has(get_loaded_table(table)):
            raise LookupError(f"{table.name} has not been loaded into {output}")
        return snapshot.read(get_loaded_table(table))

    return Sources(read_loaded_table)


def source_tables_load(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load all extracts into tables with unique keys and return a row count reconciliation.

    Exact duplicates are dropped, and conflicting rows that share a key are all quarantined. An
    extract with a missing or wrongly typed column is rejected. All tables from the previous load
    are replaced in one atomic commit.
    """
    sources = Sources.of(spark, source, verify=True)
    raw_dfs = run_concurrently(
        spark, *(partial(sources.raw, table) for table in SOURCE_TABLES)
    )
    with scratch_scope(spark), Warehouse(spark, output).release() as release:
        results = run_concurrently(
            spark,
            *(
                partial(_load_table, release, *args)
                for args in zip(SOURCE_TABLES, raw_dfs)
            ),
        )
        conflict_dfs = [df for _, df in results if df is not None] or [
            create_literal_df(spark, [], QUARANTINE.schema)
        ]
        count_exprs = {
            table.name: F.count_if(F.col("table_name") == table.name)
            for table in SOURCE_TABLES
        }
        quarantine_counts = release.replace(
            QUARANTINE, union_all(conflict_dfs), count_exprs
        )

    def build_summary_row(table: Table, metrics: Metrics) -> tuple:
        rows_read = metrics["rows_read"]
        rows_loaded = metrics["rows_loaded"]
        rows_quarantined = quarantine_counts[table.name]
        return (
            table.name,
            rows_read,
            rows_read - rows_loaded - rows_quarantined,
            rows_quarantined,
            rows_loaded,
            metrics["texts_nulled"],
        )

    return create_literal_df(
        spark,
        [
            build_summary_row(table, result[0])
            for table, result in zip(SOURCE_TABLES, results)
        ],
        LOAD_SUMMARY_SCHEMA,
    )


def _load_table(
    release: Release, table: Table, raw: DataFrame
) -> tuple[Metrics, DataFrame | None]:
    """Deduplicate and write one table. Return its metrics and, if it has duplicate keys, the rows to quarantine.

    Duplicate keys are detected with bitmaps, so a table without duplicates is copied without shuffling its rows.
    """
    empty_string_count = sum(
        (F.count_if(F.col(name) == "") for name in table.text_columns), F.lit(0)
    )
    metrics = (
        raw.agg(
            F.count("*").alias("rows_read"), empty_string_count.alias("texts_nulled")
        )
        .first()
        .asDict()
    )

    cleaned_df = blank_to_null(raw, table)
    quarantine_df = None
    *group_columns, id_column = sorted(
        table.key, key=lambda name: name not in table.text_columns
    )
    candidates_df = find_duplicate_id_candidates(cleaned_df, id_column, group_columns)
    candidates_df, candidate_metrics = materialize_and_measure(
        candidates_df, "suspect-keys", {"keys": F.count("*")}
    )
    if candidate_metrics["keys"]:
        versions_df = lookup_join(
            cleaned_df, candidates_df, table.key, "left_semi"
        ).distinct()
        versions_df = with_key_aggregates(
            versions_df, table.key, {"_versions": F.count("*")}, census=cleaned_df
        )
        versions_df = materialize(versions_df, "versions")
        has_conflict = F.col("_versions") > 1
        record_json = F.to_json(F.struct(*table.columns), RECORD_JSON_OPTIONS)
        quarantine_df = _to_quarantine_rows(
            versions_df.filter(has_conflict), table, "conflicting_key", record_json
        )
        deduplicated_df = versions_df.filter(~has_conflict).drop("_versions")
        cleaned_df = lookup_join(
            cleaned_df, candidates_df, table.key, "left_anti"
        ).unionByName(deduplicated_df)
    return {
        **metrics,
        "rows_loaded": release.replace(get_loaded_table(table), cleaned_df)["rows"],
    }, quarantine_df


def load_delimited_extract(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    table: Table = PATIENTS,
) -> DataFrame:
    """Load a directory of CSV files into a typed table (patients by default).

    Records that do not match the schema are quarantined with their raw text, never loaded with nulls.
    """
    with scratch_scope(spark), Warehouse(spark, output).release() as release:
        records_df = materialize(read_delimited(spark, source, table), "records")
        quarantine_df = _to_quarantine_rows(
            records_df.filter(F.isnotnull(CORRUPT_RECORD_COLUMN)),
            table,
            "malformed",
            F.col(CORRUPT_RECORD_COLUMN),
        )
        load_metrics, quarantine_metrics = run_concurrently(
            spark,
            partial(
                release.replace,
                get_loaded_table(table),
                records_df.filter(F.isnull(CORRUPT_RECORD_COLUMN)),
            ),
            partial(release.replace, malformed(table), quarantine_df),
        )
    log.info(
        "%s: %d records loaded, %d quarantined",
        table.name,
        load_metrics["rows"],
        quarantine_metrics["rows"],
    )
    return release.read(get_loaded_table(table))


def _to_quarantine_rows(
    df: DataFrame, table: Table, reason: str, record: Column
) -> DataFrame:
    return df.select(F.lit(table.name), F.lit(reason), record).toDF(*QUARANTINE.columns)
