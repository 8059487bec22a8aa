"""Test the line-frequency quality rules against a pure-Python reference."""

import re
from collections import Counter, defaultdict

from duebook.llm.line_frequency import LineThresholds, apply_line_rules
from duebook.llm.queries import line_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_df,
    ascii_lower,
    numbered,
    generate_text,
    runs,
    load_sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_data_folder


def reference_text_stats(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_counts = Counter(runs(words, 3))
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(runs(words, 3))
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def reference_line_filter(rows, thresholds=LineThresholds()):
    def normalize_line(line):
        return tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                re.sub("[0-9]", "0", ascii_lower(line)),
            )
        )

    texts_by_host = defaultdict(set)
    texts_by_host_line = defaultdict(set)
    for _, text, host in rows:
        texts_by_host[host].add(text)
        for line in filter(None, map(normalize_line, (text or "").split("\n"))):
            texts_by_host_line[host, line].add(text)
    for doc_id, text, host in rows:
        max_doc_frequency, lines = max(
            thresholds.max_documents, thresholds.max_share * len(texts_by_host[host])
        ), (text or "").split("\n")
        removed_lines = [
            line
            for line in lines
            if len(texts_by_host_line[host, normalize_line(line)]) > max_doc_frequency
        ]
        stats = reference_text_stats(text)
        n_removed_words = len(split_words(" ".join(removed_lines)))
        is_depleted = n_removed_words > 0 and (
            stats[0] - n_removed_words < thresholds.min_words
            or n_removed_words > thresholds.max_loss * stats[0]
        )
        cleaned_text = text and "\n".join(
            line for line in lines if line not in removed_lines
        )
        yield doc_id, host, *stats, cleaned_text, len(
            removed_lines
        ), n_removed_words, is_depleted, not (is_depleted or stats[-1])


def test_removes_frequent_lines_and_rejects_documents_left_too_short(either):
    notice = "Accept all cookies, or read notice {} first"
    rows = [
        (doc_id, f"{generate_text(doc_id, 60)}\n{notice.format(doc_id)}\n---", "shop")
        for doc_id in range(4)
    ]
    rows += [
        (
            4,
            f"ACCEPT  all cookies or read notice 7 first!\n{generate_text(4, 45)}",
            "shop",
        ),
        (5, f"{notice.format(1)}\n{generate_text(5, 60)}", "blog"),
        *((doc_id, generate_text(6, 60), "shop") for doc_id in range(6, 30)),
    ]
    result = {
        row.doc_id: row
        for row in apply_line_rules(
            create_df(either, rows), LineThresholds(max_documents=4)
        ).collect()
    }
    assert (result[0].text, result[0].n_removed_words, result[0].kept) == (
        f"{generate_text(0, 60)}\n---",
        8,
        True,
    )
    assert (result[4].text, result[4].base_failed, result[4].kept) == (
        generate_text(4, 45),
        False,
        False,
    )
    assert result[5].text == rows[5][1], "another host has its own counts"
    assert (result[6].n_removed_lines, result[6].kept) == (
        0,
        True,
    ), "copies are one document"


def test_line_is_removed_only_if_it_also_exceeds_max_share(spark):
    rows = numbered(
        f"{generate_text(seed, 5)}\n{'rare' if seed < 4 else 'common'}"
        for seed in range(10)
    )
    result = apply_line_rules(
        create_df(spark, rows), LineThresholds(max_documents=1, max_share=0.4)
    )
    assert [row.n_removed_lines for row in result.orderBy("doc_id").collect()] == [
        0
    ] * 4 + [1] * 6


def test_matches_reference_on_edge_cases(either):
    boilerplate_docs = [
        (7, f"menu\n{generate_text(seed, 55)}\nmenu", None) for seed in range(30)
    ]
    long_doc = (None, "\n".join(["menu", generate_text(99, 3)] * 20_000), None)
    rows = [
        *numbered(EDGE_CASE_TEXTS),
        *boilerplate_docs,
        boilerplate_docs[0],
        long_doc,
        (None, "menu", None),
        (None, "menu", None),
    ]
    assert Counter(
        map(tuple, apply_line_rules(create_df(either, rows)).collect())
    ) == Counter(reference_line_filter(rows))


def test_handles_empty_input_and_conflicting_columns(spark):
    assert apply_line_rules(create_df(spark, [])).collect() == []
    assert_conflicting_columns_preserved(
        apply_line_rules(
            with_conflicting_columns(
                create_df(spark, numbered(EDGE_CASE_TEXTS)), "kept", "N_Words"
            )
        )
    )


def test_matches_reference_on_sample_corpus(spark):
    rows = reference_line_filter(
        load_sample_rows("documents", "doc_id", "text", "source")
    )
    expected = [
        (doc_id, *stats, is_kept, is_depleted, n_removed_lines, n_removed_words)
        for doc_id, _, *stats, _, n_removed_lines, n_removed_words, is_depleted, is_kept in rows
    ]
    assert sorted(
        map(tuple, line_quality(spark, get_data_folder("sf0.01")).collect())
    ) == sorted(expected)
