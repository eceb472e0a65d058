"""Distributed connected components over an edge list of bigint node ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.llm.batches import coalesce_batches
from examlake.operators.joins import join_dimension
from examlake.session import materialize

EDGES_PER_TASK = 1 << 20
EDGE_SCHEMA = "node long, root long"
_EDGE_BYTES = 16


def contract_to_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a graph to one edge from each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]


def _contract_partitions(edges: DataFrame, links_per_task: int) -> DataFrame:
    """Contract the edges within each partition to stars, in batches of bounded size."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches, links_per_task * _EDGE_BYTES):
            node, root = contract_to_stars(
                table["node"].to_numpy(), table["root"].to_numpy()
            )
            yield pa.record_batch({"node": node, "root": root})

    num_partitions = 1 + edges.count() // links_per_task
    return materialize(
        edges.coalesce(num_partitions).mapInArrow(contract, EDGE_SCHEMA), "stars"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("uses"), F.bool_or("points").alias("points")
    )
    return degrees.where("points AND uses > 1").isEmpty()


def _hook_and_jump(edges: DataFrame) -> DataFrame:
    """Hook each node's other roots to its smallest, then pointer-jump the node to its grandparent."""
    parents = materialize(
        edges.groupBy("node").agg(F.min("root").alias("parent")), "parents"
    )
    hooked = (
        join_dimension(edges, parents, "node", spread_by="root")
        .where("root != parent")
        .selectExpr("root AS node", "parent AS root")
    )
    grandparents = parents.selectExpr("node AS parent", "parent AS grandparent")
    jumped = join_dimension(
        parents, grandparents, "parent", "left", spread_by="node"
    ).selectExpr("node", "coalesce(grandparent, parent) AS root")
    return hooked.unionByName(jumped).distinct()


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each `node` with its `root`, the smallest node in its connected component.

    `edges` holds undirected `node, root` pairs. The roots themselves get no output row. Each
    iteration is materialized, so losing an executor only reruns its tasks. Adjacency lists are never
    collected: minima are aggregated map-side, and the joins salt the root of a large component.
    """
    while True:
        edges = _contract_partitions(materialize(edges, "links"), links_per_task)
        if _is_star_forest(edges):
            return edges
        edges = _hook_and_jump(edges)
