"""Store the fact tables partitioned by year and summarise each partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.dates import in_any_bank_year
from duebook.operators.mutations import union_all
from duebook.sources.schemas import LOANS, PAYMENTS, VISITS, Table
from duebook.sources.tables import Source, Sources
from duebook.sources.warehouse import Warehouse
from duebook.sources.yearly import (
    DATE_COLUMN_BY_TABLE,
    YEAR_COLUMN,
    YearlySources,
    sync_yearly_partitions,
)


def yearly_fact_store(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Partition loans, visits and payments by year, and report each year's stored rows and those the yearly jobs use.

    The jobs use loans up to 31 December at 00:00, all visits, and late payments. To run a job against the store,
    pass it `YearlySources`, or use `--facts` on the command line.
    """
    sources = Sources.of(spark, source)
    warehouse = Warehouse(spark, output)
    sync_yearly_partitions(sources, warehouse)
    yearly_sources = YearlySources(warehouse.snapshot(), sources)
    summary_specs = [
        (LOANS, in_any_bank_year(F.col("fecha_otorga_cred")), "nro_cliente"),
        (VISITS, F.isnotnull("fecha_atencion"), "med_run"),
        (PAYMENTS, F.col("fecha_pago") > F.col("fecha_venc_pago"), "ate_id"),
    ]
    return union_all(
        _summarise_table_by_year(yearly_sources, *spec) for spec in summary_specs
    )


def _summarise_table_by_year(
    yearly_sources: YearlySources, table: Table, job_filter: Column, key_column: str
) -> DataFrame:
    event_time = F.when(job_filter, F.col(DATE_COLUMN_BY_TABLE[table.name]))
    summary_df = (
        yearly_sources.dated(table)
        .groupBy(YEAR_COLUMN)
        .agg(
            F.count("*").alias("stored_rows"),
            F.count_if(job_filter).alias("job_rows"),
            F.count_distinct(F.when(job_filter, F.col(key_column))).alias("job_keys"),
            F.min(event_time).alias("first_at"),
            F.max(event_time).alias("last_at"),
        )
    )
    return summary_df.select(F.lit(table.name).alias("table_name"), "*")
