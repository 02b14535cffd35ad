"""Distributed connected components for graphs that may not fit in a single task."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from larderlab.operators.joins import join_skewed
from larderlab.runtime import materialize, materialize_with_count

# Target number of edges that a task contracts at once.
LINKS_PER_TASK = 500_000


def _build_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Build an edge from each non-root node to the smallest node in its local component."""
    endpoints = np.stack([column.to_numpy() for column in edges.columns])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        endpoints = root[endpoints]
    is_child = root != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "root": nodes[root[is_child]]})


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract edges into fewer, shorter paths without a shuffle, preserving the components."""
    edges_per_task = LINKS_PER_TASK

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_task:
                yield _build_star_edges(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _build_star_edges(pa.Table.from_batches(buffer))

    materialized_df, num_edges = materialize_with_count(edges)
    num_partitions = max(1, math.ceil(num_edges / edges_per_task))
    return materialize(
        materialized_df.coalesce(num_partitions).mapInArrow(
            contract, "node long, root long"
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with the smallest node in its component as ``root``.

    ``edges`` has two integer columns. Each iteration attaches every node to its smallest parent's
    parent and redirects its other edges to the parents (Liu and Tarjan, 2019). Path lengths halve,
    the edge count never grows, and skew-aware joins spread a large component over many tasks.
    """
    node, root = col("node"), col("root")
    while True:
        forest = _contract_edges(edges)
        with_self_loops = forest.unionByName(forest.select(root.alias("node"), root))
        parents = materialize(
            with_self_loops.groupBy(node).agg(
                F.min(root).alias("parent"),
                (F.min(root) == F.max(root)).alias("settled"),
            )
        )
        if parents.filter(~col("settled")).isEmpty():
            return parents.select(node, col("parent").alias("root"))
        node_parents = parents.select(node, "parent")
        root_parents = parents.select(node.alias("root"), col("parent").alias("target"))
        with_parent = materialize(join_skewed(forest, node_parents, ["node"], ["root"]))
        with_target = join_skewed(with_parent, root_parents, ["root"], ["node"])
        origin = when(root == col("parent"), node).otherwise(col("parent"))
        edges = with_target.select(origin.alias("origin"), "target").distinct()
