"""Connected components, computed locally with NumPy or distributed with iterative joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least

from clickmill.operators.joins import (
    MaterializedTable,
    materialize_table,
    estimate_size_bytes,
)
from clickmill.storage import checkpoint_frame, checkpoint_with_metrics


def local_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in the connected component of each node in `range(n_nodes)`."""
    root = np.arange(n_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        left, right = root[left], root[right]
        left, right = left[left != right], right[left != right]
    return root


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with the smallest node id in its `component`. `edges` has two bigint columns.

    Alternates large-star and small-star steps until every component is a star (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014). Both only aggregate minima, so a high-degree node's edges are
    never collected in a single task.
    """
    edges = edges.toDF("node", "other").filter("node != other")
    while True:
        symmetric_edges = edges.union(edges.select("other", "node"))
        nodes = symmetric_edges.groupBy("node").agg(
            least("node", F.min("other")).alias("component"),
            ((F.min("other") > col("node")) | (F.min("other") == F.max("other"))).alias(
                "in_star"
            ),
        )
        nodes, metrics = checkpoint_with_metrics(
            nodes,
            rows=count("*"),
            size=estimate_size_bytes(nodes),
            done=count_if("in_star"),
        )
        components = MaterializedTable(
            nodes.drop("in_star"), metrics["rows"], metrics["size"]
        )
        if metrics["done"] == metrics["rows"]:
            return components.frame
        large_star = (
            symmetric_edges.filter("other > node")
            .join(components.joinable, "node")
            .select("other", "component")
        )
        min_neighbors = materialize_table(
            large_star.groupBy("other").agg(F.min("component").alias("lowest"))
        )
        small_star = (
            large_star.join(min_neighbors.joinable, "other")
            .select("component", "lowest")
            .union(min_neighbors.frame)
        )
        edges = checkpoint_frame(
            small_star.toDF("node", "other").filter("node != other").distinct()
        )
