"""Build a trie of conversation prefixes and count the tokens that prefix sharing would save.

Each conversation is pivoted into rows of positional columns, one turn id per column. A ROLLUP over those columns groups
the conversations by all their prefixes at once, and the grouping id gives each group's depth. A conversation longer
than one block of columns continues in the next block, keyed by the last node of the previous one.

A turn's id depends on its depth, and a node's key is the sum of the ids on its path. Every block's key is therefore
a running total, and all blocks are rolled up together regardless of conversation length. No text is shuffled.

Subtree aggregates need no recursion either. Each node is attributed to its member with the lowest `conv_id`, and a
second ROLLUP sums the attributed values over the members of every shared node.
"""

from __future__ import annotations

from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.money import or_zero, integer_divide
from duebook.operators.ordering import running_totals
from duebook.operators.skew import large_lookup_join, lookup_join
from duebook.sources.scratch import materialize

BLOCK_TURNS = 8
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Ids are 96 bits, so a key can hold the sum of a billion of them without overflowing.
ID_HALF_DIGITS = 12
KEY_TYPE = "decimal(38, 0)"


class PrefixTrie(NamedTuple):
    """`nodes` has one row per distinct prefix. `endings` has one row per `conv_id`, with its terminal `node`."""

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    block_turns: int = BLOCK_TURNS,
) -> PrefixTrie:
    """Build a trie from rows of `conv_id`, `turn`, `role` and `text`. The root is at depth 0 and has no text.

    A node's members are the conversations that start with its prefix. Each node has a key (`node`), a `parent` key,
    a `depth`, the lowest member id of the node (`conv_id`) and of its parent (`parent_conv_id`), a member count
    (`n_convs`), `n_children`, and the word count of its last turn (`n_words`). For its subtree, including the node
    itself, `n_leaves` counts the leaves and `saved_tokens` counts the words saved by reading each node only once.

    Turns are ordered by `turn` (nulls first), then by role and by a digest of the full, untruncated text. Duplicate
    rows become consecutive turns. A null role or text is treated as empty, and rows with a null `conv_id` are dropped.
    `conversations` may list additional ids that have no turns. Empty input produces no nodes, not even a root. Other
    columns are ignored.
    """
    if not 1 <= block_turns <= 60:
        raise ValueError("a block holds 1 to 60 turns")
    blocks = materialize(_blocks(turns, conversations, block_turns), "blocks")
    member_aggs = "min(conv_id) AS conv_id, count(*) AS n_convs, max(length) AS longest"
    prefixes = materialize(
        _rollup_by_node(blocks, block_turns, member_aggs), "prefixes"
    )
    shared = materialize(
        _aggregate_shared_nodes(blocks, prefixes, block_turns), "shared"
    )

    # The subtree of a single-member node never branches.
    has_child = F.col("longest") > F.col("depth")
    unshared_stats = {
        "n_children": has_child.cast("long"),
        "n_leaves": F.lit(1),
        "saved_tokens": F.lit(0),
    }
    nodes = shared.unionByName(
        prefixes.filter(F.col("n_convs") == 1)
        .withColumns(unshared_stats)
        .select(shared.columns)
    )
    parents = shared.select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")
    )
    parent_conv_id = F.when(
        F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id")
    ).alias("parent_conv_id")
    nodes = lookup_join(nodes, parents, "parent", "left", census=prefixes).select(
        "conv_id",
        "depth",
        parent_conv_id,
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        "n_words",
        "node",
        "parent",
    )
    last_blocks = blocks.filter(F.col("length") <= F.col("start") + block_turns)
    return PrefixTrie(
        nodes,
        last_blocks.select("conv_id", _sum_along_path("id", block_turns).alias("node")),
    )


def _blocks(turns: DataFrame, conversations: DataFrame | None, width: int) -> DataFrame:
    """Return one row per conversation and block, with its `start` depth, the `anchor` node there, and its turns."""
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    digests = turns.filter(F.isnotnull("conv_id")).select(
        F.col("conv_id").cast("long"),
        F.isnotnull("turn").alias("numbered"),
        "turn",
        role.alias("role"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long").alias("words"),
    )
    sort_keys = ["numbered", "turn", "role", "digest"]
    ranked_turns = running_totals(
        digests, "conv_id", sort_keys, {"depth": F.lit(1)}, size="length"
    )
    ranked_turns = ranked_turns.select(
        "conv_id", "depth", "length", "words", _turn_id().alias("id")
    )
    if conversations is not None:
        roots = conversations.select(F.col("conv_id").cast("long")).dropna()
        ranked_turns = ranked_turns.unionByName(roots, allowMissingColumns=True)

    offset = F.col("depth") - 1

    def pivot_turn(position: int) -> Column:
        values = {
            name: F.max(F.when(offset % width == position, F.col(name)))
            for name in ("id", "words")
        }
        return F.when(
            values["id"].isNotNull(),
            F.struct(*(value.alias(name) for name, value in values.items())),
        )

    blocks = ranked_turns.groupBy(
        "conv_id", or_zero(integer_divide(offset, width) * width).alias("start")
    ).agg(
        or_zero(F.max("length")).alias("length"),
        or_zero(F.sum("id")).alias("id"),
        or_zero(F.sum("words")).alias("words"),
        *(
            pivot_turn(position).alias(name)
            for position, name in enumerate(_turn_column_names(width))
        ),
    )
    cumulative_columns = {"ids_so_far": F.col("id"), "words_so_far": F.col("words")}
    anchor = F.struct(
        (F.col("ids_so_far") - F.col("id")).cast(KEY_TYPE).alias("id"),
        (F.col("words_so_far") - F.col("words")).alias("words"),
    )
    with_totals = running_totals(
        blocks, "conv_id", ["start"], cumulative_columns, census=digests
    )
    return with_totals.select(
        "conv_id",
        "length",
        "words",
        "start",
        anchor.alias("anchor"),
        *_turn_column_names(width),
    )


def _rollup_by_node(blocks: DataFrame, width: int, aggregates: str) -> DataFrame:
    """Return one row per node, with SQL `aggregates` over its members and its ancestors' word count (`words_above`)."""
    turn_columns = ", ".join(_turn_column_names(width))
    groups = blocks.sparkSession.sql(
        f"""
        SELECT start, anchor, {turn_columns}, {width} - bit_count(grouping_id()) AS level, {aggregates}
        FROM {{blocks}}
        GROUP BY start, anchor, ROLLUP({turn_columns})
        """,
        blocks=blocks,
    )
    # Null turns are padding, and level 0 of a later block duplicates the last node of the previous block.
    last_turn = F.get(F.array(*_turn_column_names(width)), F.col("level") - 1)
    depth = F.col("start") + F.col("level")
    node = _sum_along_path("id", width)
    words = or_zero(last_turn["words"])
    node_columns = {
        "node": node,
        "parent": (node - last_turn["id"]).cast(KEY_TYPE),
        "depth": depth,
        "n_words": words,
        "words_above": _sum_along_path("words", width) - words,
    }
    nodes = groups.filter(last_turn.isNotNull() | (depth == 0)).withColumns(
        node_columns
    )
    return nodes.drop("start", "anchor", "level", *_turn_column_names(width))


def _aggregate_shared_nodes(
    blocks: DataFrame, prefixes: DataFrame, width: int
) -> DataFrame:
    """Return the nodes with multiple members, along with their child counts and subtree aggregates."""
    attributed = large_lookup_join(
        blocks, _attribute_nodes_to_conversations(blocks, prefixes), "conv_id"
    )
    shared_depth = F.col("length") - F.col("unshared") - F.col("start")
    shared_turns = {
        name: F.when(shared_depth > position, F.col(name))
        for position, name in enumerate(_turn_column_names(width))
    }
    subtrees = _rollup_by_node(
        attributed.filter(shared_depth >= 0).withColumns(shared_turns),
        width,
        "min(conv_id) AS conv_id, count(*) AS n_convs, sum(leaves) AS n_leaves, "
        "sum(spared) - min_by(spared, conv_id) AS spared",
    )
    # Every member except the lowest id also saves the ancestors' words. Subtract them, as they are outside the subtree.
    saved_tokens = F.col("spared") - (F.col("n_convs") - 1) * F.col("words_above")
    child_counts = prefixes.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children")
    )
    nodes = subtrees.join(child_counts.hint("shuffle_hash"), "node", "left")
    return nodes.withColumns(
        {"n_children": or_zero("n_children"), "saved_tokens": saved_tokens}
    ).drop("spared", "words_above")


def _attribute_nodes_to_conversations(
    blocks: DataFrame, prefixes: DataFrame
) -> DataFrame:
    """Count each conversation's attributed `leaves` and `unshared` nodes, and its words saved by sharing (`spared`)."""
    attributed = prefixes.select(
        "conv_id",
        (-F.col("n_words")).alias("words"),
        (F.col("longest") == F.col("depth")).alias("leaf"),
        (F.col("n_convs") == 1).alias("alone"),
    )
    return (
        attributed.unionByName(
            blocks.select("conv_id", "words"), allowMissingColumns=True
        )
        .groupBy("conv_id")
        .agg(
            F.sum("words").alias("spared"),
            F.count_if("leaf").alias("leaves"),
            F.count_if("alone").alias("unshared"),
        )
    )


def _turn_id() -> Column:
    digest = F.sha2(
        F.concat("digest", F.concat_ws(" ", "depth", "role").cast("binary")), 256
    )
    high, low = (
        F.conv(F.substring(digest, start, ID_HALF_DIGITS), 16, 10).cast("long")
        for start in (1, 1 + ID_HALF_DIGITS)
    )
    return (high.cast("decimal(15, 0)") * 16**ID_HALF_DIGITS + low).cast(KEY_TYPE)


def _sum_along_path(field: str, width: int) -> Column:
    """Sum `field` over all turns from the root to the row's last turn."""
    return reduce(
        add,
        (or_zero(F.col(name)[field]) for name in _turn_column_names(width)),
        F.col("anchor")[field],
    )


def _turn_column_names(width: int) -> list[str]:
    return [f"turn_{position}" for position in range(1, width + 1)]
