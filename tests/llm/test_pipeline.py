"""Tests that each corpus pipeline stage removes exactly the bad data injected for it."""

from collections import Counter
from zlib import crc32

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    create_df,
    generate_text,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.support import get_data_folder

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_QUESTION = generate_text(-1000, 20)


def write_corpus(spark, folder, rows):
    docs = create_df(
        spark,
        [(doc_id, text, None, source, None) for doc_id, text, source in rows],
        DOCUMENTS_SCHEMA,
    )
    with_conflicting_columns(
        docs, "kept", "contaminated", "position", "selected"
    ).write.parquet(f"{folder}/documents.parquet")
    create_df(
        spark, [(1, BENCHMARK_QUESTION)], "item_id long, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_produces_expected_output(large, tmp_path):
    clean_rows = [
        (doc_id, generate_text(doc_id, 200), "web" if doc_id % 4 else "books")
        for doc_id in range(160)
    ]
    bad_rows = [
        (200, replace_random_words(clean_rows[1][1], 2, seed=1), "web"),
        (201, clean_rows[2][1], None),
        (
            300,
            f"{generate_text(300, 90)} {BENCHMARK_QUESTION.replace(' ', ', ')}",
            "books",
        ),
        *((400 + i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    boilerplate_rows = [
        (doc_id, f"{text}\nSent from a made-up phone", source)
        for doc_id, text, source in clean_rows
    ]
    write_corpus(
        large,
        tmp_path,
        [
            *boilerplate_rows,
            boilerplate_rows[0],
            *bad_rows,
            (None, generate_text(500, 200), None),
        ],
    )

    docs = large.read.parquet(f"{tmp_path}/documents.parquet")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(large, docs, str(tmp_path))
        assert name == "sharding" or result.dtypes == docs.dtypes
        result.write.parquet(f"{tmp_path}/{name}")
        docs = large.read.parquet(f"{tmp_path}/{name}")
        stage_outputs[name] = pq.read_table(
            sorted(tmp_path.glob(f"{name}/*.parquet"))
        ).to_pylist()
    ids_by_stage = {
        name: [row["doc_id"] for row in rows] for name, rows in stage_outputs.items()
    }

    assert Counter(ids_by_stage["quality_rules"]) == Counter(
        [*range(160), 0, 200, 201, 300, None]
    )
    assert Counter(ids_by_stage["near_dedup"]) == Counter([*range(160), 300, None])
    assert Counter(ids_by_stage["decontamination"]) == Counter([*range(160), None])
    assert all(
        "phone" not in row["text"] and row["n_chars"] == len(row["text"])
        for row in stage_outputs["mixing"]
    )
    assert all(
        row["kept"] == "kept" and row["position"] == "position"
        for row in stage_outputs["mixing"]
    )
    # The 30 web blocks are damped to a weight of 21; one more web block starts the second period.
    assert Counter(row["source"] for row in stage_outputs["mixing"]) == {
        "web": (21 + 1) * 4,
        "books": 40,
        None: 1,
    }
    assert Counter(row["source"] for row in stage_outputs["mixing"][:24]) == {
        "web": 16,
        "books": 8,
    }
    sharded_rows = sorted(
        stage_outputs["sharding"], key=lambda row: (row["shard"], row["slot"])
    )
    assert [row["doc_id"] for row in sharded_rows] == ids_by_stage["mixing"] and {
        row["shard"] for row in sharded_rows
    } == set(range(8))


def test_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_downstream_stages_handle_edge_case_rows(spark, tmp_path, name, stage):
    rows = [
        (doc_id, text, None)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, generate_text(1, 100_000)])
    ]
    rows += [(None, None, None), rows[3]]
    write_corpus(spark, tmp_path, rows)
    result = stage(
        spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path)
    )
    expected = rows[:-1] if name in ("near_dedup", "mixing") else rows
    assert Counter(
        map(tuple, result.select("doc_id", "text", "source").collect())
    ) == Counter(expected)


def test_sample_corpus_shards_contain_cleaned_texts_in_slot_order(spark, tmp_path):
    rows = corpus_pipeline.run(
        spark, get_data_folder("sf0.01"), f"{tmp_path}/shards"
    ).collect()
    assert (
        600
        < len(rows)
        == len({row.doc_id for row in rows})
        == len({row.text_crc32 for row in rows})
    )
    checksums = {(row.shard, row.slot): row.text_crc32 for row in rows}
    originals = load_sample_rows("documents", "text")
    written_texts = {
        (shard, slot): text
        for shard in range(8)
        for slot, text in enumerate(
            pq.read_table(sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet")))[
                "text"
            ]
        )
    }
    assert {
        key: crc32(text.as_py().encode()) for key, text in written_texts.items()
    } == checksums
    assert {(row.text,) for row in rows} - set(originals)
