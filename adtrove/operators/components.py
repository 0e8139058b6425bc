"""Compute connected components of members that share links, using iterative graph contraction.

In each iteration, every task runs union-find on its local edges and picks a root for each local component.
A node assigned different roots by different tasks connects those roots, and these edges form the smaller
graph for the next iteration. A high-degree node yields a single row per task regardless of its degree, and
roots are chosen by a hash that is reseeded every iteration, so even a path graph shrinks by a constant factor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrove.operators.skew import join_small_lookup
from adtrove.session import checkpoint

# Bytes of edge data that a task buffers in memory at a time.
CHUNK_BYTES = 128 << 20

_MEMBER, _LINK = "m", "l"


def connected_components(memberships: DataFrame, member: str, link: str) -> DataFrame:
    """Group the values of the string column `member` that are connected through shared values of `link`.

    Returns one row per distinct member and one per distinct link, with the other column null. Two rows
    have the same `component` if and only if they are connected. Null links create no connections.
    """
    member_node = F.concat(F.lit(_MEMBER), member)
    link_node = F.coalesce(F.concat(F.lit(_LINK), link), member_node)
    labels = component_labels(
        memberships.select(member_node.alias("a"), link_node.alias("b"))
    )
    value = F.substr("node", F.lit(2))
    is_member = F.col("node").startswith(_MEMBER)
    return labels.select(
        F.when(is_member, value).alias(member),
        F.when(~is_member, value).alias(link),
        "component",
    )


def component_labels(edges: DataFrame) -> DataFrame:
    """Label each `node` of the edge list (columns a and b) with a representative node as its `component`."""
    # Sort so that a retried task produces the same chunks and roots. Later iterations read from checkpoints.
    edges = edges.sortWithinPartitions(F.xxhash64("a"), "a", "b")

    label_stack = []
    while True:
        contracted = checkpoint(_contract(edges, seed=len(label_stack)))
        label_stack.append(
            contracted.filter("is_first").select(
                "node", F.col("leader").alias("component")
            )
        )
        root_edges = contracted.filter(F.col("root") != F.col("leader"))
        if root_edges.isEmpty():
            break
        # No repartition needed: a node's root edges share a partition, so one task can merge them all at once.
        edges = root_edges.select(F.col("root").alias("a"), F.col("leader").alias("b"))

    labels = label_stack.pop()
    for previous_labels in reversed(label_stack):
        relabelled = join_small_lookup(
            previous_labels, labels.toDF("component", "merged"), ["component"]
        )
        labels = relabelled.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    # Callers read the labels more than once, so checkpoint to avoid recomputing the chain of joins.
    return checkpoint(labels) if label_stack else labels


def _contract(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node with all of its local roots, and the root with the lowest hash rank as its leader."""
    rank_columns = {
        f"rank_{endpoint}": F.xxhash64(F.lit(seed), endpoint) for endpoint in ("a", "b")
    }
    schema = edges.select(F.col("a").alias("node"), F.col("a").alias("root")).schema
    local_roots = edges.withColumns(rank_columns).mapInArrow(
        _find_roots_by_chunk, schema
    )
    rank_window = Window.partitionBy("node").orderBy(
        F.xxhash64(F.lit(seed), "root"), "root"
    )
    return local_roots.withColumns(
        {
            "leader": F.first("root").over(rank_window),
            "is_first": F.row_number().over(rank_window) == 1,
        }
    )


def _find_roots_by_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk, buffered_bytes = [], 0
    for batch in batches:
        chunk.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= CHUNK_BYTES:
            yield from _find_roots(pa.Table.from_batches(chunk))
            chunk, buffered_bytes = [], 0
    if chunk:
        yield from _find_roots(pa.Table.from_batches(chunk))


def _find_roots(edges: pa.Table, batch_size: int = 10_000) -> Iterator[pa.RecordBatch]:
    """Run union-find on `edges`, mapping each node to the node with the lowest rank in its local component."""
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[codes] = np.concatenate([edges["rank_a"], edges["rank_b"]])
    rank_order = np.argsort(ranks)
    nodes = endpoints.dictionary.take(rank_order)
    a, b = np.split(np.argsort(rank_order)[codes], 2)

    parent = np.arange(len(nodes))
    while (unmerged := parent[a] != parent[b]).any():
        a, b = parent[a[unmerged]], parent[b[unmerged]]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent

    for start in range(0, len(nodes), batch_size):
        batch_slice = slice(start, start + batch_size)
        yield pa.record_batch(
            {"node": nodes[batch_slice], "root": nodes.take(parent[batch_slice])}
        )
