"""Data quality checks for the source tables: completeness, key uniqueness and referential integrity."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.money import total
from duebook.operators.bitmaps import find_duplicate_id_candidates
from duebook.operators.constraints import count_missing_values, find_duplicate_keys
from duebook.operators.lookups import prefilter_by_keys
from duebook.operators.mutations import union_all
from duebook.session import run_concurrently
from duebook.sources import schemas
from duebook.sources.schemas import Table
from duebook.sources.scratch import materialize
from duebook.sources.sizes import has_small_input
from duebook.sources.tables import Source, Sources

# Tables whose primary key is not enforced by the source system.
TABLES_WITH_UNENFORCED_KEYS = (
    schemas.INSTALMENTS,
    schemas.PAYMENTS,
    schemas.LOYALTY_REQUESTS,
    schemas.DEFERRAL_REQUESTS,
)

# Each entry is (child table, foreign key column, parent table).
FOREIGN_KEYS = (
    (schemas.LOANS, "nro_cliente", schemas.CUSTOMERS),
    (schemas.DEFERRAL_REQUESTS, "nro_cliente", schemas.CUSTOMERS),
    (schemas.INSTALMENTS, "nro_solic_credito", schemas.LOANS),
    (schemas.DEFERRAL_REQUESTS, "nro_solic_credito", schemas.LOANS),
    (schemas.VISITS, "pac_run", schemas.PATIENTS),
    (schemas.VISITS, "med_run", schemas.DOCTORS),
    (schemas.PAYMENTS, "ate_id", schemas.VISITS),
)

# Maps each code list to the table and column that reference it.
CODE_LIST_REFERENCES = {
    "tipo_cliente": (schemas.CUSTOMERS, "cod_tipo_cliente"),
    "credito": (schemas.LOANS, "cod_credito"),
    "especialidad": (schemas.VISITS, "esp_id"),
    "unidad": (schemas.DOCTORS, "uni_id"),
}


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Count nulls and empty strings in every column of every source table. Both are violations."""
    sources = Sources.of(spark, source)
    counts = union_all(
        _with_table_name(table, count_missing_values(sources.raw(table)))
        for table in schemas.SOURCE_TABLES
    )
    violations = F.col("null_rows") + F.col("empty_rows")
    return counts.withColumns({"violations": violations, "passed": violations == 0})


def check_primary_key(spark: SparkSession, source: Source) -> DataFrame:
    """List duplicate keys, distinguishing exact duplicates (one version) from conflicting rows (multiple versions)."""
    sources = Sources.of(spark, source)

    def find_table_duplicates(table: Table) -> DataFrame:
        key_text = F.concat_ws("/", *table.key).alias("key_text")
        df, (*group_columns, id_column) = sources.raw(table), table.key
        if not has_small_input(df):
            # Use bitmaps to find the few candidate duplicate keys, so that only their rows are shuffled.
            candidate_keys = materialize(
                find_duplicate_id_candidates(df, id_column, group_columns),
                "suspect-keys",
            )
            df = materialize(
                prefilter_by_keys(df, candidate_keys, table.key[0]), "suspects"
            )
        return _with_table_name(
            table,
            find_duplicate_keys(df, table.key).select(
                key_text, "row_count", "versions"
            ),
        )

    return union_all(
        run_concurrently(
            spark,
            *(
                partial(find_table_duplicates, table)
                for table in TABLES_WITH_UNENFORCED_KEYS
            ),
        )
    )


def check_references(spark: SparkSession, source: Source) -> DataFrame:
    """Count null and orphaned values for every foreign key; inner joins silently drop these rows.

    Rows are pre-aggregated by key before the join, so a skewed key is joined only once.
    """
    sources = Sources.of(spark, source)
    row_count = F.col("count")
    is_null = F.isnull("value")
    is_orphaned = ~is_null & F.isnull("target")
    metrics = (
        total(row_count).alias("total_rows"),
        total(F.when(is_null, row_count)).alias("null_rows"),
        total(F.when(is_orphaned, row_count)).alias("dangling_rows"),
        F.count_if(is_orphaned).alias("dangling_values"),
    )

    def check_foreign_key(
        table: Table, column: str, parent_keys: DataFrame
    ) -> DataFrame:
        value_counts = sources.raw(table).groupBy(column).count().toDF("value", "count")
        joined = value_counts.join(
            parent_keys.toDF("target"), F.expr("value = target"), "left"
        )
        return joined.agg(F.lit(f"{table.name}.{column}").alias("link"), *metrics)

    table_checks = [
        check_foreign_key(table, column, sources.raw(parent).select(*parent.key))
        for table, column, parent in FOREIGN_KEYS
    ]
    code_list_checks = [
        check_foreign_key(*reference, sources.code_list(name).select("codigo"))
        for name, reference in CODE_LIST_REFERENCES.items()
    ]
    return union_all(table_checks + code_list_checks)


def _with_table_name(table: Table, df: DataFrame) -> DataFrame:
    return df.select(F.lit(table.name).alias("table_name"), "*")
