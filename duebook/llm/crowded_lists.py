"""Generate candidate pairs from inverted lists that are too long to self-join, such as those of templated pages.

Each set is summarized as a bitmap in which each bit is the parity of the shingles that hash to it. The Hamming distance
between two bitmaps is a lower bound on the size of the sets' symmetric difference, so comparing a few machine words
can prune a pair with no false negatives.
See Sandes, Teodoro and Melo, "Bitmap Filter: Speeding up Exact Set Similarity Joins with Bitwise Operations" (2020).

Each list is filtered in join cells of bounded size, and only the remaining pairs are emitted as rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.frames import block_size, replicate_to_join_cells
from duebook.operators.skew import lookup_join
from duebook.sources.scratch import materialize

BITS_PER_SHINGLE = 4
MAX_BITS = 1 << 16
WORDS_PER_STEP = 1 << 20


def parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build the parity bitmap of a set of hashes. Its length is a power of two, so it can be XOR-folded to a shorter one."""
    num_bits = min(1 << (BITS_PER_SHINGLE * len(shingles) | 63).bit_length(), MAX_BITS)
    return np.packbits(
        np.bincount(shingles & num_bits - 1, minlength=num_bits) & 1
    ).tobytes()


def find_candidate_pairs(
    postings: DataFrame, bitmaps: DataFrame, threshold_pct: int
) -> DataFrame:
    """Find (`node`, `other`) pairs that share a list, are in different components and may meet the Jaccard threshold.

    `postings` holds each list's `value` and its nodes, with their `size`, `reach` (the largest set size they can match)
    and `component`. `bitmaps` holds the `parity` bitmap for each `node` and `tag`. Only nodes outside a list's largest
    component probe for matches, so a large cluster of near-duplicates is never compared with itself.
    """
    component_stats = postings.groupBy("value", "component").agg(
        F.count("*").alias("members"),
        F.min("size").alias("least"),
        F.max("reach").alias("most"),
    )
    list_stats = component_stats.groupBy("value").agg(
        F.sum("members").alias("holders"),
        (F.sum("members") - F.max("members")).alias("seekers"),
        F.max_by("component", "members").alias("core"),
        F.min("least").alias("least"),
        F.max("most").alias("most"),
    )
    list_stats = list_stats.filter(
        (F.col("seekers") > 0) & (F.col("least") <= F.col("most"))
    )
    candidates = lookup_join(
        postings,
        materialize(
            list_stats.withColumn("block", block_size("holders")), "open-lists"
        ),
        "value",
    )
    candidates = candidates.filter(
        (F.col("least") <= F.col("reach")) & (F.col("size") <= F.col("most"))
    )
    candidates = candidates.join(bitmaps, ["node", "tag"]).withColumn(
        "outside", F.col("component") != F.col("core")
    )
    cells = replicate_to_join_cells(
        candidates, "value", "node", seeks=F.col("outside"), holds=F.lit(True)
    )
    cells = cells.select(
        "cell", "seeks", "outside", "node", "size", "reach", "component", "parity"
    )
    return cells.groupBy("cell").applyInArrow(
        lambda cell: _screen(cell, threshold_pct), "node long, other long"
    )


def _screen(cell: pa.Table, threshold_pct: int) -> pa.Table:
    _, is_probe, outside_largest, node, size, max_match_size, component, parity = (
        column.to_numpy() for column in cell.columns
    )
    bitmaps = [np.frombuffer(buffer, np.uint64) for buffer in parity]
    lengths = np.array(list(map(len, bitmaps)))
    pairs = [np.zeros((2, 0), np.int64)]
    # Compare each pair at the length of its shorter bitmap.
    for length in np.unique(lengths).tolist():
        is_eligible = (lengths == length) | (
            (lengths > length) & (size <= max_match_size[lengths == length].max())
        )
        probe_rows, build_rows = np.flatnonzero(is_eligible & is_probe), np.flatnonzero(
            is_eligible & ~is_probe
        )
        probe_bitmaps, build_bitmaps = (
            _fold_bitmaps(bitmaps, side, length) for side in (probe_rows, build_rows)
        )
        step = max(WORDS_PER_STEP // max(build_bitmaps.size, 1), 1)
        for start in range(0, len(probe_rows), step):
            probe_batch = probe_rows[start : start + step]
            distance = np.bitwise_count(
                probe_bitmaps[:, start : start + step, None] ^ build_bitmaps[:, None]
            ).sum(0, dtype=np.int32)
            scaled_max_distance = (size[probe_batch, None] + size[build_rows]) * (
                100 - threshold_pct
            )
            left, right = np.nonzero(
                distance * (100 + threshold_pct) <= scaled_max_distance
            )
            probe = probe_batch[left]
            build = build_rows[right]
            sizes_compatible = (size[probe] <= max_match_size[build]) & (
                size[build] <= max_match_size[probe]
            )
            dedup_mask = (~outside_largest[build] | (node[build] < node[probe])) & (
                np.minimum(lengths[probe], lengths[build]) == length
            )
            pairs.append(
                node[
                    np.stack([probe, build])[
                        :,
                        sizes_compatible
                        & dedup_mask
                        & (component[probe] != component[build]),
                    ]
                ]
            )
    return pa.table(list(np.hstack(pairs)), ["node", "other"])


def _fold_bitmaps(
    bitmaps: list[np.ndarray], indices: np.ndarray, length: int
) -> np.ndarray:
    """XOR-fold the selected bitmaps to `length` words and return a matrix with one column per bitmap."""
    folded = [
        np.bitwise_xor.reduce(bitmaps[index].reshape(-1, length)) for index in indices
    ]
    return np.array(folded, np.uint64).reshape(-1, length).T.copy()
