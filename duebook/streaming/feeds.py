"""Structured Streaming helpers that commit each micro-batch to the warehouse exactly once."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from duebook.errors import StaleCheckpointError
from duebook.sources.files import Folder
from duebook.sources.schemas import Table
from duebook.sources.scratch import scratch_scope
from duebook.sources.tables import blank_to_null
from duebook.sources.warehouse import Release, Warehouse


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a stream.

    If `every` is unset, the stream processes all available files and stops; the next run resumes from the
    checkpoint. With an interval such as "1 minute", it runs indefinitely on a processing-time trigger.
    """

    files_per_batch: int = 1000
    every: str | None = None


AVAILABLE_NOW = Pace()


def read_source_stream(
    spark: SparkSession, source_dir: str, table: Table, trigger: Pace
) -> DataFrame:
    """Read a source table as a stream using its declared schema."""
    # Override maxFileAge: by default Spark skips files more than a week older than the newest one it has seen.
    reader = spark.readStream.schema(table.schema).options(
        maxFilesPerTrigger=trigger.files_per_batch, maxFileAge="36500d"
    )
    # Use a glob pattern so the path can match either a single file or a directory.
    return blank_to_null(
        reader.parquet(f"{source_dir}/{{{table.name}.parquet}}"), table
    )


def process_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, Release], None],
    trigger: Pace,
) -> None:
    """Run `process_batch` on each micro-batch and commit its changes together with the batch ID.

    Spark can replay the last batch after a restart; the stored ID shows whether it was already committed. Batch
    IDs are scoped to a checkpoint, so the stream fails if the tables were written from a different checkpoint.
    """
    journal_key = f"stream/{name}"
    checkpoint = Folder(warehouse.spark, f"{warehouse.folder}/_streams/{name}")

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(checkpoint.read_text("metadata"))["id"]
        last_commit = warehouse.journal.get(
            journal_key, {"checkpoint": query_id, "batch": -1}
        )
        if last_commit["checkpoint"] != query_id or batch_id - last_commit[
            "batch"
        ] not in (0, 1):
            raise StaleCheckpointError(
                f"the tables in {warehouse.folder} were fed from another checkpoint of {name}"
            )
        if batch_id == last_commit["batch"]:
            # A replayed batch must still be evaluated so that Spark saves its streaming state.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(warehouse.spark), warehouse.release() as release:
            process_batch(batch_df, release)
            release.record(journal_key, {"checkpoint": query_id, "batch": batch_id})

    writer = stream.writeStream.outputMode("update").foreachBatch(commit_batch)
    writer = (
        writer.trigger(processingTime=trigger.every)
        if trigger.every
        else writer.trigger(availableNow=True)
    )
    query = writer.option(
        "checkpointLocation", f"{warehouse.folder}/_streams/{name}"
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
