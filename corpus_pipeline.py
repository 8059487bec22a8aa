"""Pipeline that turns raw documents into a sharded training mix.

Each stage reads the output of the previous stage. Each result is materialized as Parquet and read back, so
losing an executor only recomputes part of the current stage, never the upstream stages.

The first stage drops null and empty texts, and the second drops duplicate rows. Rows are not dropped for a null id,
language or source. Every stage processes texts of any length without truncation, returns no rows for empty input,
and passes extra columns through; the last stage overwrites any that share a name with its output columns.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm.decontamination import find_benchmark_text
from duebook.llm.line_frequency import apply_line_rules
from duebook.llm.mixing import mix_sources
from duebook.llm.near_duplicates import drop_near_duplicates
from duebook.llm.queries import read_corpus_table, shard_documents
from duebook.llm.sharding import write_shards
from duebook.sources.scratch import materialize_with_cleanup, new_scratch_path

SHARDS = 8
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's frequent lines, and drop documents that are short, repetitive or lost too much text."""
    filtered_df = apply_line_rules(_alias_extra_columns(docs)).filter("kept")
    return _restore_document_columns(
        filtered_df.withColumn("n_chars", F.length("text").cast("long")), docs
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose five-word shingles overlap by 80% or more, keeping the lowest id per group.

    Null and empty texts are not treated as near-duplicates and are kept. Only one row is kept per id.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text. Removing only the match would leave the adjacent answer.

    Null and empty texts never match, and duplicate rows are either all kept or all dropped.
    """
    flagged_df = find_benchmark_text(
        _alias_extra_columns(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _restore_document_columns(flagged_df.filter(~F.col("contaminated")), docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the largest sources, and sort the selected documents so that sources are interleaved.

    Null and empty texts get no special handling, and duplicate rows count once. A null source forms its own group.
    """
    return _restore_document_columns(
        mix_sources(_alias_extra_columns(docs)).filter("selected").orderBy("position"),
        docs,
    )


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents, in stored order, into shards that each have the same source mix.

    Adds `size`, `text_crc32`, `shard` and `slot`. Every row is assigned a slot, identical texts go to the same shard,
    and null text is treated as empty.
    """
    stored_order = F.struct(
        F.input_file_name().alias("file"),
        F.input_file_block_start().alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    return shard_documents(docs, SHARDS, stored_order)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str, output_path: str | None = None) -> DataFrame:
    """Run all stages on the documents in a directory, write the shards, and return the written rows.

    `output_path` must be a new directory. Each shard is written to a `shard=<n>` partition, whose files, sorted by
    name, contain the cleaned documents in slot order. Defaults to a scratch directory that lasts for the session.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_path = output_path or new_scratch_path(spark, "shards")
    for name, stage in STAGES:
        docs = materialize_with_cleanup(
            spark, partial(stage, spark, docs, sf_dir), name
        )
    write_shards(docs, output_path)
    return spark.read.schema(docs.schema).parquet(output_path)


def _alias_extra_columns(docs: DataFrame) -> DataFrame:
    """Rename extra columns so that an operator's output columns cannot overwrite them."""
    names = (
        name if name in DOCUMENT_COLUMNS else f"_further_{index}"
        for index, name in enumerate(docs.columns)
    )
    return docs.toDF(*names)


def _restore_document_columns(result_df: DataFrame, docs: DataFrame) -> DataFrame:
    return result_df.select(_alias_extra_columns(docs).columns).toDF(*docs.columns)
