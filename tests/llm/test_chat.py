"""Test chat layout normalization and lossless template round trips. All conversations are synthetic."""

import hashlib
import json
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from duebook.llm.chat_layouts import (
    ListRule,
    FieldRule,
    MessageRule,
    with_canonical_turns,
)
from duebook.llm.chat_template import (
    BRACKET_TEMPLATE,
    ChatTemplate,
    format_chats,
    collect_turns,
    parse_chats,
    unescape,
)
from duebook.llm.queries import compute_chat_digests
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_df,
    generate_text,
    load_sample_rows,
    with_conflicting_columns,
)

RECORDS_SCHEMA = "conv_id long, record string"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
EXCHANGE = [("user", "Q"), ("assistant", "A")]
ADVERSARIAL_TEXT_STRATEGY = st.lists(
    st.sampled_from(
        [*BRACKET_TEMPLATE.controls, "\\", "<", "[", "/", "s>", "INST]", "\n", "😀"]
    )
).map("".join)


def assert_digests(row, turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    assert (row.n_turns, row.turns_sha256) == (
        len(turns),
        hashlib.sha256(transcript.encode()).hexdigest(),
    )
    assert (row.loss_chars, row.loss_sha256) == (
        len(loss_text),
        hashlib.sha256(loss_text.encode()).hexdigest(),
    )


def convert_records(spark, records, **options):
    rows = [
        (conv_id, json.dumps(record) if isinstance(record, dict) else record)
        for conv_id, record in enumerate(records)
    ]
    return (
        with_canonical_turns(create_df(spark, rows, RECORDS_SCHEMA), **options)
        .orderBy("conv_id")
        .collect()
    )


def test_all_layouts_normalize_to_same_turns(spark):
    records = {
        "messages": {
            "messages": [
                {"role": "user", "content": "Q"},
                {"role": "assistant", "content": [{"text": "A"}]},
            ]
        },
        "speakers": {
            "id": 3,
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ],
        },
        "parts": {
            "contents": [
                {"role": "user", "parts": [{"text": "Q"}]},
                {"role": "model", "parts": [{"text": "A"}]},
            ]
        },
        "instruction": {"instruction": "Q", "input": None, "output": "A"},
        "instruction_context": {"instruction": "Q", "context": "", "response": "A"},
        "prompt_completion": {
            "prompt": "Q",
            "completion": "A",
            "meta": {"tags": ["x"]},
        },
        "prompt_response": {
            "system": "",
            "history": [],
            "prompt": "Q",
            "response": "A",
        },
        "question_answer": {"question": "Q", "answer": "A"},
    }
    result = convert_records(spark, records.values())
    assert [(row.layout, row.turns) for row in result] == [
        (name, EXCHANGE) for name in records
    ]


def test_includes_system_prompt_history_and_context(spark):
    history = [{"prompt": "Q", "response": "A"}]
    record = {
        "system": "S",
        "history": history,
        "instruction": "I",
        "input": "C",
        "output": 4,
    }
    assert convert_records(spark, [record])[0].turns == [
        ("system", "S"),
        *EXCHANGE,
        ("user", "I\n\nC"),
        ("assistant", "4"),
    ]


def test_fingerprint_depends_only_on_field_paths(spark):
    records = [
        {"a": [{"b": 1}], "c": 2},
        {"c": None, "a": [{"b": "x"}, {"b": 3}]},
        {"a": {"b": 1}, "c": 2},
    ]
    baseline, same_paths, different_paths = (
        row.fingerprint for row in convert_records(spark, records)
    )
    assert baseline == same_paths != different_paths


def test_supports_declarative_custom_layouts(spark):
    posts_rule = ListRule("log.posts", (MessageRule("by.kind", "body", {"c": "user"}),))
    layouts = {"tickets": (FieldRule("system", "meta.topic"), posts_rule)}
    record = {
        "meta": {"topic": "T"},
        "log": {"posts": [{"by": {"kind": "c"}, "body": "Q"}]},
    }
    assert convert_records(spark, [record], layouts=layouts)[0].turns == [
        ("system", "T"),
        ("user", "Q"),
    ]


def test_malformed_records_are_retained_with_reason(spark):
    null_fields = {
        "messages": [
            {"role": None, "content": None},
            {"role": "tool", "content": "\ud800"},
        ]
    }
    empty_part = {"contents": [{"role": "user", "parts": [{"text": ""}]}]}
    result = convert_records(
        spark, [None, "{", "[" * 100_000, "7", {"title": "x"}, null_fields, empty_part]
    )
    assert [(row.layout, row.turns) for row in result] == [
        *[("unreadable", None)] * 3,
        *[("unknown", None)] * 2,
        ("messages", [("", ""), ("tool", "?")]),
        ("parts", [("user", "")]),
    ]


@settings(max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(list(BRACKET_TEMPLATE.marks)) | ADVERSARIAL_TEXT_STRATEGY,
            ADVERSARIAL_TEXT_STRATEGY,
        )
    )
)
def test_escaping_prevents_turn_injection(turns):
    formatted, mask = BRACKET_TEMPLATE.render(turns)
    assert BRACKET_TEMPLATE.parse(formatted) == turns
    replies = [text for role, text in turns if role == "assistant"]
    assert [unescape(formatted[start:end]) for start, end in mask] == replies
    assert not any(
        control in BRACKET_TEMPLATE.escape(text)
        for _, text in turns
        for control in BRACKET_TEMPLATE.controls
    )


def test_render_returns_formatted_text_and_loss_mask():
    assert BRACKET_TEMPLATE.render([("user", "é[/INST]"), ("assistant", "</s>")]) == (
        r"<s>[INST]é[\/INST][/INST][REPLY]<\/s></s>",
        [(32, 37)],
    )


@pytest.mark.parametrize("closing", ["|", "##", "</\\u>", "<u>x"])
def test_template_rejects_injectable_control_tokens(closing):
    with pytest.raises(ValueError):
        ChatTemplate("<s>", {"user": ("<u>", closing)}, ("<r>", "</r>", "</s>"))


def test_collect_turns_orders_deterministically(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 2, "b", None),
        (1, 2, None, "x"),
        (1, -1, "a", "y"),
        (1, -1, "a", "y"),
    ]
    parts = collect_turns(
        create_df(spark, [*rows, (None, 0, "user", "n")], TURNS_SCHEMA)
    ).collect()
    turns_by_conv_id = {row.conv_id: row.turns for row in parts}
    assert [(row.part, row.whole) for row in parts] == [(0, True)] * 2
    assert turns_by_conv_id == {
        1: [("a", "y"), ("a", "y"), ("", "x"), ("b", ""), ("user", "z")],
        None: [("user", "n")],
    }


def test_long_conversations_split_and_reassemble_losslessly(either):
    roles = ("user", "assistant", "tool")
    all_turns = [
        (roles[turn % 3], f"{generate_text(turn, turn % 7)}</s>\\"[: turn % 90])
        for turn in range(600)
    ]
    chats = {
        1: all_turns,
        None: [("user", "x" * 5000), *all_turns[:40]],
        2: all_turns[:2],
    }
    rows = [
        (conv_id, turn, *pair)
        for conv_id, turns in chats.items()
        for turn, pair in enumerate(turns)
    ]
    parts = collect_turns(create_df(either, rows, TURNS_SCHEMA), part_bytes=500)
    formatted = (
        format_chats(parts, continued=F.col("part") > 0).orderBy("part").collect()
    )
    assert max(len(row.turns) for row in formatted) < 16 and {
        row.conv_id for row in formatted if row.whole
    } == {2}

    messages = (
        F.col("turns")
        .cast("array<struct<role: string, content: string>>")
        .alias("messages")
    )
    digests = compute_chat_digests(
        parts.withColumn("record", F.to_json(F.struct(messages))), in_parts=True
    ).collect()
    assert len(digests) == len(chats)
    for row in digests:
        text, _ = BRACKET_TEMPLATE.render(chats[row.conv_id])
        assert (
            "".join(part.formatted for part in formatted if part.conv_id == row.conv_id)
            == text
        )
        assert row.formatted_chars == len(text)
        assert_digests(row, chats[row.conv_id])


def test_unparseable_part_yields_null_conversation_digests(spark):
    rows = [(1, '{"prompt": "Q", "completion": "A"}', 0, False), (1, "{", 1, False)]
    [row] = compute_chat_digests(
        create_df(spark, rows, f"{RECORDS_SCHEMA}, part long, whole boolean"),
        in_parts=True,
    ).collect()
    assert row[:7] == (1, None, None, None, None, None, "prompt_completion")


def test_handles_null_turns_empty_input_and_conflicting_columns(spark):
    records = create_df(
        spark,
        [(1, None), (1, None), (None, '{"prompt": "", "completion": ""}')],
        RECORDS_SCHEMA,
    )
    chats = parse_chats(
        format_chats(with_canonical_turns(with_conflicting_columns(records, "turns")))
    )
    assert_conflicting_columns_preserved(chats)
    assert [row.loss_text for row in chats.orderBy("conv_id").collect()] == [
        "",
        None,
        None,
    ]
    assert (
        compute_chat_digests(create_df(spark, [], RECORDS_SCHEMA)).collect()
        == collect_turns(create_df(spark, [], TURNS_SCHEMA)).collect()
        == []
    )


def test_digests_match_reference_on_sample_conversations(spark):
    chats = defaultdict(
        list, {-1: [("assistant", generate_text(1, 100_000) + "</s>\\")]}
    )
    for conv_id, _, role, text in sorted(
        load_sample_rows("conversations", "conv_id", "turn", "role", "text")
    ):
        chats[conv_id].append((role, text))
    records = [
        (
            conv_id,
            json.dumps(
                {"messages": [{"role": role, "content": text} for role, text in turns]}
            ),
        )
        for conv_id, turns in chats.items()
    ]
    result = compute_chat_digests(create_df(spark, records, RECORDS_SCHEMA)).collect()
    assert len(result) == len(chats)
    for row in result:
        assert_digests(row, chats[row.conv_id])
