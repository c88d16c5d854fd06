"""Distributed connected components using partition-local graph contraction."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, explode, sort_array

from rationlens.llm.ragged import splitmix64
from rationlens.llm.tasks import Columns, map_partitions
from rationlens.operators.joins import join_lookup
from rationlens.sources.scratch import materialize, materialize_with_count

EDGES_PER_TASK = 1_000_000

_BYTES_PER_PAIR = 32


def connected_components(
    edges: DataFrame, *, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the edges (``a``, ``b``) with the smallest node ID in its ``component``.

    Edges are partitioned evenly regardless of node degree, and each task contracts the components in its partition.
    Nodes that appear in several partitions link those components, and these links form the next pass's smaller graph.
    """
    roots = _find_roots(edges, edges_per_task, 0)
    min_nodes, count = materialize_with_count(
        roots.groupBy("root").agg(F.min("node").alias("component")), "least_nodes"
    )
    return join_lookup(
        roots, min_nodes, ["root"], lookup_bytes=count * _BYTES_PER_PAIR
    ).select("node", "component")


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, for an in-memory graph on nodes ``0 .. num_nodes - 1``."""
    roots = np.arange(num_nodes)
    while (cross_edges := np.flatnonzero(roots[src] != roots[dst])).size:
        src = roots[src[cross_edges]]
        dst = roots[dst[cross_edges]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _find_roots(edges: DataFrame, edges_per_task: int, depth: int) -> DataFrame:
    edges, num_edges = materialize_with_count(edges.select("a", "b"), "edges")
    num_partitions = max(1, math.ceil(num_edges / edges_per_task))

    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        edge_batches = [np.stack([batch["a"], batch["b"]]) for batch in batches]
        if edge_batches:
            nodes, endpoints = np.unique(
                np.concatenate(edge_batches, axis=1), return_inverse=True
            )
            # Randomize roots on every pass. Picking the smallest node would shorten an ordered chain by only one.
            rank = np.argsort(
                np.argsort(splitmix64(splitmix64(nodes) + np.uint64(depth)))
            )
            nodes_by_rank = nodes[np.argsort(rank)]
            yield nodes_by_rank, nodes_by_rank[
                find_local_roots(len(nodes), *rank[endpoints.reshape(2, -1)])
            ]

    local_roots = map_partitions(
        edges.repartition(num_partitions), contract_partition, "node long, root long"
    )
    if num_partitions == 1:
        return materialize(local_roots, "roots")
    node_roots = materialize(
        local_roots.groupBy("node").agg(sort_array(collect_set("root")).alias("roots")),
        "roots",
    )
    first_root = col("roots")[0]
    root_edges = (
        node_roots.select(first_root.alias("a"), explode("roots").alias("b"))
        .where("a != b")
        .distinct()
    )
    root_mapping = materialize(
        _find_roots(root_edges, edges_per_task, depth + 1), "roots"
    ).toDF("below", "root")
    resolved = join_lookup(
        node_roots.select("node", first_root.alias("below")),
        root_mapping,
        ["below"],
        "left",
    )
    return resolved.select("node", coalesce("root", "below").alias("root"))
