"""Source tables bucketed on their join keys, for running many jobs on one extract.

Most of a job's cost is shuffling visits and payments by visit id, or loans and instalments by loan id.
Bucketing does that shuffle once. Spark stores bucket metadata in its catalog, so the copies are catalog tables.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from duebook.operators.skew import find_hot_keys, get_shuffle_partitions
from duebook.session import run_concurrently
from duebook.sources import schemas
from duebook.sources.schemas import Table
from duebook.sources.tables import Sources

log = logging.getLogger(__name__)

# Tables that are joined or grouped on their first key column.
BUCKETED_TABLES = (
    schemas.CUSTOMERS,
    schemas.LOANS,
    schemas.INSTALMENTS,
    schemas.DOCTORS,
    schemas.VISITS,
    schemas.PAYMENTS,
)


def create_bucketed_copy(
    sources: Sources, database: str, tables: Sequence[Table] = schemas.SOURCE_TABLES
) -> Sources:
    """Copy the raw source tables into `database`, where they must not already exist, and return the copies as `Sources`.

    There is one bucket per shuffle partition, so jobs should use the same shuffle partition count. A table
    with a hot key is copied without bucketing, because each bucket is read by a single task.
    """
    extracts = [(table, sources.raw(table)) for table in tables]
    spark = extracts[0][1].sparkSession
    run_concurrently(
        spark, *(partial(_copy, df, table, database) for table, df in extracts)
    )
    return Sources.from_catalog(spark, database)


def _copy(rows: DataFrame, table: Table, database: str) -> None:
    bucket_key = table.key[0]
    num_buckets = get_shuffle_partitions(rows)
    writer = rows.write
    if table in BUCKETED_TABLES and find_hot_keys(rows, bucket_key):
        log.warning(
            "%s is not bucketed, because a value of %s is hot", table.name, bucket_key
        )
    elif table in BUCKETED_TABLES:
        writer = (
            rows.repartition(num_buckets, bucket_key)
            .write.bucketBy(num_buckets, bucket_key)
            .sortBy(*table.key)
        )
    writer.saveAsTable(f"{database}.{table.name}", format="parquet")
