"""Queries that run each operator on a directory of corpus tables and return metrics describing the result.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality), `benchmark` (item_id,
text), `pages` (page_id, url, html), `conversations` (conv_id, turn, role, text) and `embeddings` (vec_id, embedding),
each stored as `<source>/<name>.parquet`.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.llm.archive_reader import read_web_archives, resolve_revisits
from duebook.llm.archive_writer import write_web_archives
from duebook.llm.chat_layouts import with_canonical_turns
from duebook.llm.chat_template import format_chats, collect_turns, parse_chats
from duebook.llm.decontamination import find_benchmark_text
from duebook.llm.digests import digest_ids, digest_parts
from duebook.llm.frames import (
    passthrough_column,
    with_passthrough_columns,
    restore_columns,
)
from duebook.llm.line_frequency import apply_line_rules
from duebook.llm.mixing import mix_sources
from duebook.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from duebook.llm.prefix_trie import PrefixTrie, build_prefix_trie
from duebook.llm.quality_classifier import fit_quality_model, score_quality
from duebook.llm.repeated_passages import remove_repeated_passages
from duebook.llm.sharding import assign_shards
from duebook.llm.site_style_tree import extract_main_text
from duebook.llm.token_files import read_token_files, write_token_files
from duebook.llm.tokenizing import SharedTokenizer
from duebook.llm.whitening import fit_whitening, identity_error, apply_whitening
from duebook.sources.scratch import materialize, new_scratch_path


def read_corpus_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def line_quality(spark: SparkSession, source: str) -> DataFrame:
    """Apply the base quality rules to each document and check what remains after removing its source's frequent lines."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    result_cols = (
        "base_failed",
        "kept",
        "depleted",
        "n_removed_lines",
        "n_removed_words",
    )
    return apply_line_rules(read_corpus_table(spark, source, "documents")).select(
        "doc_id", *count_cols, *result_cols
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Train a quality model without the labels of the `held_out` third, then score every document."""
    docs = read_corpus_table(spark, source, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(True))
    model = fit_quality_model(
        docs, read_corpus_table(spark, source, "labels").filter(~held_out)
    )
    return score_quality(docs.withColumn("held_out", held_out), model).drop("text")


def conversation_digests(spark: SparkSession, source: str) -> DataFrame:
    """Format each conversation, parse the formatted text back, and compute digests of the result."""
    parts = collect_turns(read_corpus_table(spark, source, "conversations"))
    messages = F.transform(
        "turns",
        lambda turn: F.struct(
            turn["role"].alias("role"), turn["text"].alias("content")
        ),
    )
    records = parts.withColumn(
        "record", F.to_json(F.struct(messages.alias("messages")))
    )
    return compute_chat_digests(records.drop("turns"), in_parts=True)


def compute_chat_digests(records: DataFrame, *, in_parts: bool = False) -> DataFrame:
    """Format JSON records in any supported layout, parse them back, and compute digests per `conv_id`.

    Each record is a full conversation or, with `in_parts`, a chunk with `part` and `whole` from `collect_turns`.
    """
    if not in_parts:
        records = records.withColumns({"part": F.lit(0), "whole": F.lit(True)})
    chats = parse_chats(
        format_chats(with_canonical_turns(records), continued=F.col("part") > 0).drop(
            "turns"
        )
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parts = chats.select(
        "conv_id",
        "part",
        "whole",
        F.array_size("turns").cast("long").alias("n_turns"),
        F.array_join(lines, "").alias("lines"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        "loss_text",
        F.length("formatted").cast("long").alias("formatted_chars"),
        "layout",
        "fingerprint",
    )
    digests = digest_parts(
        parts,
        "conv_id",
        ["lines", "loss_text"],
        ["n_turns", "loss_chars", "formatted_chars"],
    )
    return digests.withColumnsRenamed(
        {"lines": "turns_sha256", "loss_text": "loss_sha256"}
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document a position in a stream that downsamples the largest sources, or mark it as unused."""
    return mix_sources(
        read_corpus_table(spark, source, "documents").select("doc_id", "source", "text")
    ).drop("text")


def balanced_shards(spark: SparkSession, source: str, *, shards: int = 8) -> DataFrame:
    """Partition documents in id order into shards of similar byte size, keeping identical texts together."""
    return build_shard_manifest(
        read_corpus_table(spark, source, "documents"), shards, F.col("doc_id")
    )


def build_shard_manifest(docs: DataFrame, shards: int, order: Column) -> DataFrame:
    """Return each document's shard, slot, size and text checksum. Null text is treated as empty."""
    return _build_manifest(docs, shards, order).drop("place")


def shard_documents(docs: DataFrame, shards: int, order: Column) -> DataFrame:
    """Add `size`, `text_crc32`, `shard` and `slot` to the full document rows. `order` must be unique per row.

    Shard boundaries are computed from digests, so the texts themselves are shuffled only once.
    """
    rows = materialize(with_passthrough_columns(docs, place=order), "placed")
    texts = rows.select(
        "place",
        *(passthrough_column(docs, name).alias(name) for name in ("doc_id", "text")),
    )
    assigned = rows.join(
        _build_manifest(texts, shards, F.col("place")).hint("shuffle_hash"), "place"
    )
    return restore_columns(
        assigned,
        docs,
        **{name: F.col(name) for name in ("size", "text_crc32", "shard", "slot")},
    )


def _build_manifest(docs: DataFrame, shards: int, order: Column) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        order.alias("place"),
    )
    assigned = assign_shards(
        rows, shards, size=F.col("size"), group=F.col("digest"), order=F.col("place")
    )
    size_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id",
        "size",
        "text_crc32",
        size_metric,
        "shard",
        "slot",
        grown_shard,
        "place",
    )


def near_duplicates(
    spark: SparkSession,
    source: str,
    *,
    rule: SimilarityConfig = SimilarityConfig(shingle_words=2),
) -> DataFrame:
    """Label each document with the lowest id in its near-duplicate group."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, source, "documents"), rule
    )


def passage_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove passages that already appear in an earlier document."""
    return remove_repeated_passages(
        read_corpus_table(spark, source, "documents").select("doc_id", "text")
    )


def token_checksums(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    tokenizer_folder: str | None = None,
    tokenizer_file: str = "word_bpe_49k.json",
    wordwise: bool = True,
    end_id: int = 1,
) -> DataFrame:
    """Write token files, read them back, and checksum each document. `tokenizer_folder` defaults to `$TOKENIZER_DIR`."""
    tokenizer_path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], tokenizer_file
    )
    tokenizer = SharedTokenizer(spark, tokenizer_path, wordwise=wordwise)
    output = output or new_scratch_path(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, source, "documents"), output, tokenizer, end_id
    )
    return read_token_files(spark, output).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = extract_main_text(read_corpus_table(spark, source, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Report the benchmark items each document overlaps with, and the matching spans."""
    docs = read_corpus_table(spark, source, "documents").select("doc_id", "text")
    return find_benchmark_text(
        docs, read_corpus_table(spark, source, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "spans",
    )


def conversation_prefixes(spark: SparkSession, source: str) -> DataFrame:
    """List each distinct conversation prefix with the number of tokens that sharing it would save."""
    return summarize_trie(
        build_prefix_trie(read_corpus_table(spark, source, "conversations"))
    )


def summarize_trie(trie: PrefixTrie) -> DataFrame:
    """Return each node's statistics and a digest of the ids of the conversations that end at it."""
    ending_digests = digest_ids(trie.endings, "node", "conv_id").hint("shuffle_hash")
    stat_cols = (
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
    )
    digest = F.coalesce("digest", F.sha2(F.lit(""), 256))
    return trie.nodes.join(ending_digests, "node", "left").select(
        *stat_cols, digest.alias("ends_sha256"), "n_words"
    )


def archived_pages(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Round-trip pages through packaged web archives and return payload sizes and digests, resolving revisit records."""
    output = output or new_scratch_path(spark, "archives")
    write_web_archives(read_corpus_table(spark, source, "pages"), output)
    payload_metrics = {
        "payload_bytes": F.octet_length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = read_web_archives(spark, output).withColumns(payload_metrics)
    records = materialize(
        records.select("page_id", *payload_metrics, "record_type", "declared_digest"),
        "records",
    )
    return resolve_revisits(records, *payload_metrics).select(
        "page_id", *payload_metrics, "record_type", "refers_to"
    )


def whitened_embeddings(
    spark: SparkSession,
    source: str,
    *,
    components: int = 32,
    steps: int = 64,
    zero_point: int = 1_000_000,
) -> DataFrame:
    """Quantize embeddings to `floor(steps * value) + zero_point` and whiten them, one row per vector and component.

    Invalid vectors are dropped. `deviation` is the squared distance from the mean of all `n` vectors, times n squared.
    It is exact, or null on bigint overflow.
    """

    def quantize(value: Column) -> Column:
        scaled = value.cast("double") * steps
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled) + zero_point)

    vectors = read_corpus_table(spark, source, "embeddings")
    vectors = materialize(
        vectors.select("vec_id", F.transform("embedding", quantize).alias("embedding")),
        "fixed",
    )
    model = fit_whitening(vectors, components)
    whitened = apply_whitening(vectors, model).withColumn(
        "deviation", _squared_deviation(vectors, model.count, len(model.origin))
    )
    return whitened.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(
            F.lit(model.explained.tolist()).cast("array<double>"), F.col("pos")
        ).alias("explained"),
        F.lit(identity_error(vectors, model)).alias("identity_error"),
    )


def _squared_deviation(vectors: DataFrame, count: int, dimension: int) -> Column:
    valid_vectors = vectors.filter(
        (F.size("embedding") == dimension) & F.forall("embedding", F.isnotnull)
    )
    sums = (
        valid_vectors.select(F.posexplode("embedding"))
        .groupBy("pos")
        .agg(F.try_sum("col"))
        .collect()
    )
    totals = F.lit([total for _, total in sorted(sums)]).cast("array<long>")
    deviations = F.zip_with(
        "embedding",
        totals,
        lambda value, total: F.try_subtract(F.try_multiply(value, F.lit(count)), total),
    )
    return F.aggregate(
        deviations,
        F.lit(0).cast("long"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )
