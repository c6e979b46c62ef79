"""Scalable graph reachability: connected components and root finding in parent-pointer forests.

Each task first contracts bounded chunks of its own partition in memory, and joins complete the
work across chunks. The iteration count is logarithmic in the graph size, and each iteration is
materialized, so neither a long chain nor a lost executor forces a job to restart.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, min_by, xxhash64

from salesmart.operators.joins import lookup
from salesmart.operators.rows import union_by_name
from salesmart.runtime import (
    materialize,
    release_materialized,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

# Maximum number of edges a task holds in memory at once.
EDGES_PER_CHUNK = 1_000_000

Batches = Iterator[pa.RecordBatch]


def _iter_chunks(batches: Batches, chunk_size: int) -> Iterator[np.ndarray]:
    """Yield a partition of integers in chunks of up to ``chunk_size`` rows, one array per column."""
    buffered = []
    for batch in batches:
        buffered.append(np.array([values.to_numpy() for values in batch.columns]))
        while sum(part.shape[1] for part in buffered) > chunk_size:
            combined = np.hstack(buffered)
            yield combined[:, :chunk_size]
            buffered = [combined[:, chunk_size:]]
    if buffered:
        yield np.hstack(buffered)


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node from 0 to ``num_nodes`` - 1 with the lowest node in its component."""
    labels = np.arange(num_nodes)
    while (labels[src] != labels[dst]).any():
        src_labels, dst_labels = labels[src], labels[dst]
        np.minimum.at(
            labels,
            np.maximum(src_labels, dst_labels),
            np.minimum(src_labels, dst_labels),
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _propose_leaders(batches: Batches, piece_size: int) -> Batches:
    """Yield each node with the lowest-hash node reachable from it within a chunk of edges."""
    for src, dst, src_hash, dst_hash in _iter_chunks(batches, piece_size):
        hashed_nodes = np.column_stack([np.r_[src_hash, dst_hash], np.r_[src, dst]])
        nodes, endpoint_indices = np.unique(hashed_nodes, axis=0, return_inverse=True)
        leaders = nodes[
            local_connected_components(
                len(nodes), *np.split(endpoint_indices.ravel(), 2)
            )
        ]
        yield pa.record_batch(
            {"node": nodes[:, 1], "leader": leaders[:, 1], "hash": leaders[:, 0]}
        )


def _contract_neighbours(edges: DataFrame, seed: int, piece_size: int) -> DataFrame:
    """Assign each node to a ``group`` of connected nodes, identified by its lowest node ID.

    A node's leader has the lowest hash among itself, its neighbours and any other nodes reachable
    within its chunks. Rehashing on each iteration shrinks any graph by a constant fraction, whereas
    choosing the lowest ID can converge slowly on a chain (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020).
    """
    propose_leaders = functools.partial(_propose_leaders, piece_size=piece_size)
    leaders = (
        edges.select("a", "b", *(xxhash64(lit(seed), endpoint) for endpoint in "ab"))
        .mapInArrow(propose_leaders, "node bigint, leader bigint, hash bigint")
        .groupBy("node")
        .agg(min_by("leader", "hash").alias("leader"))
    )
    leaders = materialize(leaders, "leaders")
    group_ids = leaders.groupBy("leader").agg(F.min("node").alias("group"))
    groups = materialize(lookup(leaders, group_ids, "leader").drop("leader"), "groups")
    release_materialized(leaders)
    return groups


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(ordered.where("a != b").distinct(), "links")


def connected_components(
    edges: DataFrame, piece_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return each ``node`` of a two-column edge list with its ``component``, the lowest reachable ID.

    Nodes that have only self-loops are omitted.
    """
    edges = _normalize_edges(edges.toDF("a", "b"))
    contractions = []
    while not edges.isEmpty():
        contractions.append(_contract_neighbours(edges, len(contractions), piece_size))
        previous = edges
        for endpoint in "ab":
            edges = lookup(edges, contractions[-1].toDF(endpoint, "group"), endpoint)
            edges = edges.drop(endpoint).withColumnRenamed("group", endpoint)
        edges = _normalize_edges(edges)
        release_materialized(previous)

    labels = contractions.pop() if contractions else edges
    for groups in reversed(contractions):
        previous = labels
        labelled = lookup(groups, labels.toDF("group", "component"), "group")
        component = coalesce("component", "group").alias("component")
        labels = materialize(labelled.select("node", component), "components")
        release_materialized(previous, groups)
    return labels.toDF("node", "component")


def add_component_id(
    nodes: DataFrame, key: str, edges: DataFrame, output_col: str
) -> DataFrame:
    """Add the lowest ID reachable from each node's ``key``. Isolated nodes get their own key."""
    labelled = lookup(nodes, connected_components(edges).toDF(key, output_col), key)
    return materialize(
        labelled.withColumn(output_col, coalesce(output_col, key)), "components"
    )


def _compress_paths(batches: Batches, piece_size: int) -> Batches:
    """Follow parent pointers in each sorted chunk until they reach a root or leave the chunk."""
    for node, parent in _iter_chunks(batches, piece_size):
        node_idx = np.arange(len(node))
        parent_idx = np.searchsorted(node, parent).clip(max=len(node) - 1)
        ancestor_idx = np.where(node[parent_idx] == parent, parent_idx, node_idx)
        hops = (ancestor_idx != node_idx).astype(np.int64)
        while (ancestor_idx[ancestor_idx] != ancestor_idx).any():
            hops = hops + hops[ancestor_idx]
            ancestor_idx = ancestor_idx[ancestor_idx]
        root = parent[ancestor_idx]
        done = root == node[ancestor_idx]
        yield pa.record_batch(
            {"node": node, "root": root, "hops": hops + ~done, "done": done}
        )


def find_roots(pointers: DataFrame, piece_size: int = EDGES_PER_CHUNK) -> DataFrame:
    """Return ``node``, ``root`` and ``hops`` for a forest of ``node`` and ``parent`` (null at roots).

    Paths that leave their chunk's ID range are resolved by pointer jumping, which doubles the
    distance covered on each iteration. Only unresolved nodes are advanced.
    """
    compress_paths = functools.partial(_compress_paths, piece_size=piece_size)
    compressed = (
        pointers.select("node", coalesce("parent", "node"))
        .repartitionByRange("node")
        .sortWithinPartitions("node")
        .mapInArrow(
            compress_paths, "node bigint, root bigint, hops bigint, done boolean"
        )
    )
    current = materialize(compressed, "pointers")
    resolved = []
    while not (pending := current.where("NOT done")).isEmpty():
        next_pointers = union_by_name([*resolved, current]).toDF(
            "root", "next_root", "next_hops", "next_done"
        )
        resolved.append(current.where("done"))
        advanced = lookup(pending, next_pointers, "root", "inner").selectExpr(
            "node", "next_root AS root", "hops + next_hops AS hops", "next_done AS done"
        )
        current = materialize(advanced, "pointers")
    return union_by_name([*resolved, current]).drop("done")
