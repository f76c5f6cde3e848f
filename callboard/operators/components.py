"""Connected components by iterative randomized contraction.

In each iteration, every task runs union-find on its edges, one bounded chunk at a time, and labels
each local component with its node of lowest random priority. Components that share a node become
the edges of the next, smaller graph. An iteration removes at least a quarter of the nodes in
expectation, regardless of topology (Boegeholz, Brand and Todor, "In-database connected component
analysis", 2020), and nearly all of them when connected nodes have nearby IDs.
"""

import sys
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.operators.skew import with_group_totals
from callboard.workspace import materialize

# Pickle this module's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Edges a task holds in memory at once, regardless of partition size: about 50 MB of arrays.
CHUNK_EDGES = 250_000


def connected_components(
    edges: DataFrame, *, chunk_edges: int = CHUNK_EDGES
) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest ID in that component.

    ``edges`` must have two bigint columns. Nodes without an edge to another node are omitted.
    """
    leaders = component_leaders(edges, chunk_edges=chunk_edges)
    return with_group_totals(leaders, ["leader"], component=F.min("node")).drop(
        "leader"
    )


def component_leaders(edges: DataFrame, *, chunk_edges: int = CHUNK_EDGES) -> DataFrame:
    """Like :func:`connected_components`, but ``leader`` is an arbitrary ID in the component."""
    edges = edges.toDF("a", "b").filter("a != b")
    label_stack = []
    for seed in count():
        candidates = materialize(_chunk_leaders(edges, seed, chunk_edges))
        preferred_leader = F.max(F.struct("is_home", "leader"))["leader"]
        label_stack.append(
            materialize(
                candidates.groupBy("node").agg(preferred_leader.alias("leader"))
            )
        )
        conflicts = candidates.join(
            label_stack[-1].toDF("node", "chosen"), "node"
        ).filter("leader != chosen")
        edges = materialize(conflicts.selectExpr("leader AS a", "chosen AS b"))
        if edges.isEmpty():
            break

    labels = label_stack.pop()
    for previous_labels in reversed(label_stack):
        joined = previous_labels.join(labels.toDF("leader", "final"), "leader", "left")
        labels = materialize(
            joined.selectExpr("node", "coalesce(final, leader) AS leader")
        )
    return labels


def _chunk_leaders(edges: DataFrame, seed: int, chunk_edges: int) -> DataFrame:
    """Return each node's local ``leader`` for every chunk that contains the node."""

    def find_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, chunk_edges):
            sources, targets = (column.to_numpy() for column in chunk.columns)
            yield from _local_leaders(sources, targets, seed).to_batches()

    return (
        edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        .distinct()
        .orderBy("node", "neighbour")
        .mapInArrow(find_leaders, "node bigint, leader bigint, is_home boolean")
    )


def iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    """Yield tables of up to ``chunk_size`` rows, reading at most one batch ahead."""
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else []), batch]
        )
        while len(buffer) >= chunk_size:
            yield buffer[:chunk_size]
            buffer = buffer[chunk_size:]
    if buffer:
        yield buffer


def _local_leaders(sources: np.ndarray, targets: np.ndarray, seed: int) -> pa.Table:
    """Find each node's leader within one chunk. ``is_home`` marks the nodes in ``sources``."""
    nodes, endpoint_indices = np.unique(
        np.concatenate([sources, targets]), return_inverse=True
    )
    multiplier = np.random.default_rng(seed).integers(
        2**64, dtype=np.uint64
    ) | np.uint64(1)
    by_priority = np.argsort(nodes.astype(np.uint64) * multiplier)
    nodes, (left, right) = nodes[by_priority], np.argsort(by_priority)[
        endpoint_indices
    ].reshape(2, -1)

    parent = np.arange(len(nodes))
    while (parent[left] != parent[right]).any():
        roots = parent[left], parent[right]
        np.minimum.at(parent, np.maximum(*roots), np.minimum(*roots))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    is_source = np.bincount(left, minlength=len(nodes)) > 0
    return pa.table({"node": nodes, "leader": nodes[parent], "is_home": is_source})
