"""Connected components over an edge list of document ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from duebook.operators.components import connected_components

# Approximate limit on the number of edges (16 bytes each) that a task buffers at a time.
EDGES_PER_BLOCK = 1_000_000


def linked_groups(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Map each `node` of a two-column edge list to its `component`, the lowest connected id. Root nodes are omitted.

    Each block of edges is first reduced to star graphs within its partition. Shuffles then merge the stars.
    """

    def reduce_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            n_edges += len(batch)
            if n_edges > edges_per_block:
                yield _reduce_to_stars(pa.concat_batches(buffer))
                buffer, n_edges = [], 0
        if buffer:
            yield _reduce_to_stars(pa.concat_batches(buffer))

    star_edges = edges.mapInArrow(reduce_blocks, "node long, component long")
    return connected_components(star_edges, "node", "component")


def _reduce_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.stack([column.to_numpy() for column in edges.columns]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_non_root = nodes != nodes[roots]
    return pa.record_batch(
        {"node": nodes[is_non_root], "component": nodes[roots[is_non_root]]}
    )
