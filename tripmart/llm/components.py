"""Local and distributed connected components. A component's id is its smallest node id."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, when

from tripmart.llm.tasks import Columns, map_batches
from tripmart.operators.joins import broadcast_if_small
from tripmart.workspace import materialize

EDGE_SCHEMA = "node long, other long"

_MAX_BUFFERED_BATCHES = 100


def compute_spanning_edges(src: np.ndarray, dst: np.ndarray) -> list[np.ndarray]:
    """Return one edge from each non-root node to its root, preserving connectivity with fewer edges than nodes."""
    node_ids, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(node_ids))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
    is_non_root = roots != np.arange(len(node_ids))
    return [node_ids[is_non_root], node_ids[roots[is_non_root]]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for each node of the edges `(node, other)`, excluding component roots.

    In each iteration a node's parent is its smallest neighbour. Parent edges are redirected to the grandparent (pointer
    jumping) and other edges move to their endpoints' parents, so even a chain converges in O(log n) iterations.
    Adjacency lists are never collected: the only aggregate is a min. The result is materialized and broadcast if small.
    """
    edges = _reduce_edges_per_partition(edges)
    while True:
        parents = broadcast_if_small(
            edges.groupBy("node").agg(F.min("other").alias("parent"))
        )
        with_parents = edges.join(parents, "node").join(
            parents.toDF("other", "other_parent"), "other", "left"
        )
        is_parent_edge = col("other") == col("parent")
        if with_parents.filter(~is_parent_edge | isnotnull("other_parent")).isEmpty():
            return parents.toDF("node", "component")
        new_src = when(is_parent_edge, col("node")).otherwise(col("parent"))
        edges = _reduce_edges_per_partition(
            with_parents.select(
                new_src.alias("node"), coalesce("other_parent", "other").alias("other")
            )
        )


def _reduce_edges_per_partition(edges: DataFrame) -> DataFrame:
    """Materialize `compute_spanning_edges` per partition. Every output edge points from a larger to a smaller node."""

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        while buffered := list(islice(batches, _MAX_BUFFERED_BATCHES)):
            yield compute_spanning_edges(
                *(
                    column.to_numpy()
                    for column in pa.Table.from_batches(buffered).columns
                )
            )

    return materialize(
        map_batches(edges.select("node", "other"), reduce_batches, EDGE_SCHEMA)
    )
