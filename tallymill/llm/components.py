"""Distributed connected components, for graphs that need not fit on a single machine.

This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). Between steps, each task runs union-find on the edges in its
partition, which eliminates most iterations.
"""

from collections.abc import Iterator
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.frames import checkpoint, join_skewed

EDGE_SCHEMA = "high long, low long"
# Approximate number of edges a task buffers before merging them.
_MERGED_EDGES = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has two integer columns and is undirected. Self-loops and duplicates are ignored.
    """
    for step in cycle((_large_star, _small_star)):
        edges = checkpoint(
            edges.distinct().mapInArrow(_merge_locally, EDGE_SCHEMA), "edges"
        )
        nodes = checkpoint(_compute_node_stats(edges), "nodes")
        # Converged to a forest of stars once every node with a smaller neighbour has degree 1.
        if nodes.filter(
            (F.col("root") < F.col("node")) & (F.col("degree") > 1)
        ).isEmpty():
            return nodes.select("node", "root")
        edges = step(edges, nodes)


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each pair of indexes and return new ``roots``, the lowest index in each item's set."""
    roots = roots.copy()
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots


def star_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to its root. ``roots`` indexes into ``nodes``."""
    is_child = nodes != nodes[roots]
    return pa.record_batch({"high": nodes[is_child], "low": nodes[roots[is_child]]})


def _merge_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_edges(buffer: list[np.ndarray]) -> pa.RecordBatch:
        nodes, endpoints = np.unique(np.hstack(buffer).ravel(), return_inverse=True)
        return star_edges(
            nodes, union_sets(np.arange(len(nodes)), *endpoints.reshape(2, -1))
        )

    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(
            np.array([column.to_numpy() for column in batch.columns], np.int64)
        )
        n_edges += batch.num_rows
        if n_edges >= _MERGED_EDGES:
            yield merge_edges(buffer)
            buffer, n_edges = [], 0
    if n_edges:
        yield merge_edges(buffer)


def _compute_node_stats(edges: DataFrame) -> DataFrame:
    """Return each node's ``degree`` and ``root``, the minimum of itself and its neighbours."""
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("root"), F.count("*").alias("degree")
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its root."""
    by_low = edges.withColumnRenamed("low", "node")
    return join_skewed(by_low, nodes, ["node"], "degree").select("high", "root")


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its root."""
    by_high = edges.withColumnRenamed("high", "node")
    relinked = join_skewed(by_high, nodes, ["node"], "degree").select("low", "root")
    return relinked.union(nodes.select("node", "root")).filter(
        F.col("low") != F.col("root")
    )
