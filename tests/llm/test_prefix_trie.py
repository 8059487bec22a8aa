"""Tests for the aggregated prefix trie against a turn-by-turn reference. All conversations are synthetic."""

from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest

from duebook.llm.digests import digest_ids
from duebook.llm.prefix_trie import build_prefix_trie
from duebook.llm.queries import conversation_prefixes, summarize_trie
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    load_sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import checking_written_plans, get_data_folder, collect_sorted_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def hash_sorted_ids(ids):
    return sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def reference_trie(conversations):
    ids_by_prefix = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    nodes = []
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        child_stats, conv_ids = children[prefix], ids_by_prefix[prefix]
        leaf_count = sum(leaf_count for leaf_count, _ in child_stats) or 1
        saved_words = sum(saved_words for _, saved_words in child_stats) + (
            len(conv_ids) - 1
        ) * len(split_words(prefix[-1][1] if prefix else ""))
        terminal_digest = hash_sorted_ids(
            conv_id
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(prefix)
        )
        parent_id = min(ids_by_prefix[prefix[:-1]]) if prefix else None
        nodes.append(
            (
                min(conv_ids),
                len(prefix),
                parent_id,
                len(conv_ids),
                len(child_stats),
                leaf_count,
                saved_words,
                terminal_digest,
            )
        )
        children[prefix[:-1]].append((leaf_count, saved_words))
    return sorted(nodes)


def collect_summary_rows(nodes):
    return collect_sorted_rows(nodes.drop("n_words"))


def build_trie_summary(spark, conversations, **options):
    rows = [
        (conv_id, 10 * turn, *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]
    ids = create_df(spark, [(conv_id,) for conv_id in conversations], "conv_id long")
    with checking_written_plans():
        trie = build_prefix_trie(create_df(spark, rows, TURNS_SCHEMA), ids, **options)
    return collect_summary_rows(summarize_trie(trie))


def test_summary_matches_hand_computed_example(spark):
    greeting = ("user", "hello there")
    answer = ("assistant", "how can I help")
    alt_answer = ("assistant", "hi")
    nodes = build_trie_summary(
        spark,
        {
            7: [greeting, answer],
            3: [greeting, alt_answer],
            9: [greeting, answer],
            5: [greeting],
            8: [],
        },
    )
    assert nodes == [
        (3, 0, None, 5, 1, 2, 10, hash_sorted_ids([8])),
        (3, 1, 3, 4, 2, 2, 10, hash_sorted_ids([5])),
        (3, 2, 3, 1, 0, 1, 0, hash_sorted_ids([3])),
        (7, 2, 3, 2, 0, 1, 4, hash_sorted_ids([7, 9])),
    ]


@pytest.mark.parametrize(("session", "block_turns"), [("spark", 1), ("large", 3)])
def test_handles_branching_at_any_depth_across_blocks(request, session, block_turns):
    rng = Random(block_turns)
    turns = [(role, text) for role in ("user", "") for text in ("a b", "c", "")]
    paths = [rng.choices(turns, k=150), []]
    for _ in range(120):
        paths.append(
            rng.choice(paths)[: rng.randrange(14)]
            + rng.choices(turns, k=rng.randrange(4))
        )
    paths += [paths[0][:6]] * 60 + [paths[0][:149]]
    conversations = dict(
        zip(rng.sample(range(-200, 200), len(paths)), paths, strict=True)
    )
    assert build_trie_summary(
        request.getfixturevalue(session), conversations, block_turns=block_turns
    ) == reference_trie(conversations)


def test_identical_blocks_with_reordered_prefixes_are_not_merged(spark):
    turn_a = ("user", "one")
    turn_b = ("user", "two")
    suffix = [("assistant", "the same")] * 3
    conversations = {
        1: [turn_a, turn_b, *suffix],
        2: [turn_b, turn_a, *suffix],
        3: [("use", "rone"), turn_b, *suffix],
    }
    assert build_trie_summary(spark, conversations, block_turns=2) == reference_trie(
        conversations
    )


def test_sample_conversations_match_reference(spark):
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        load_sample_rows("conversations", "conv_id", "turn", "role", "text")
    ):
        conversations[conv_id].append((role, text))
    assert collect_summary_rows(
        conversation_prefixes(spark, get_data_folder("sf0.01"))
    ) == reference_trie(conversations)


def test_handles_nulls_ties_duplicates_long_texts_and_conflicting_columns(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 400_000]
    prefix = [
        (None, None, None),
        (1, "b", "tied"),
        (1, "a", "tied"),
        (2, "a", "twice"),
        (2, "a", "twice"),
    ]
    rows = [
        (conv_id, *turn)
        for conv_id, text in enumerate(texts * 2)
        for turn in [*prefix, (3, "user", text)]
    ]
    turns = with_conflicting_columns(
        create_df(spark, [*rows, (None, 0, "user", "lost")], TURNS_SCHEMA),
        "depth",
        "length",
        "id",
        "anchor",
    )
    sorted_prefix = [
        ("", ""),
        ("a", "tied"),
        ("b", "tied"),
        ("a", "twice"),
        ("a", "twice"),
    ]
    expected = {
        conv_id: [*sorted_prefix, ("user", text or "")]
        for conv_id, text in enumerate(texts * 2)
    }
    assert collect_summary_rows(
        summarize_trie(build_prefix_trie(turns))
    ) == reference_trie(expected)


def test_empty_input_has_no_root_and_empty_conversations_end_at_root(spark):
    assert build_trie_summary(spark, {}) == []
    assert build_trie_summary(spark, {4: [], 2: []}) == [
        (2, 0, None, 2, 0, 1, 0, hash_sorted_ids([2, 4]))
    ]


def test_chunked_id_digest_matches_reference(spark):
    ids_by_key = {
        "long": range(-40, 400, 3),
        "scattered": [2**62, -(2**62), 10, 9],
        "single": [5],
    }
    df = create_df(
        spark,
        [(key, id_value) for key, ids in ids_by_key.items() for id_value in ids],
        "key string, id long",
    )
    assert dict(digest_ids(df, "key", "id", part_bits=3).collect()) == {
        key: hash_sorted_ids(ids) for key, ids in ids_by_key.items()
    }
