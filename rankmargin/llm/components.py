"""Connected components, each labeled by its minimum node id."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmargin.plans.frames import aggregate_after_skew_join
from rankmargin.plans.workspace import checkpoint, checkpoint_with


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given edges from a node to a smaller root.

    Returns one row per non-root node. Alternates large-star and small-star steps (Kiveris et al.,
    2014) until each component is a star, which takes a logarithmic number of iterations even on a
    path graph. Edges are only aggregated or joined, so the edges of a high-degree node do not need
    to fit in a single task.
    """
    while True:
        edges = checkpoint(edges.distinct())
        symmetric_edges = edges.selectExpr(
            "stack(2, node, root, root, node) AS (end, other)"
        )
        node_stats, metrics = checkpoint_with(
            symmetric_edges.groupBy("end").agg(
                F.min("other").alias("least"), F.count("*").alias("degree")
            ),
            unsettled=F.expr("count_if(least < end AND degree > 1)"),
        )
        if not metrics["unsettled"]:
            return edges
        large_star_edges = edges.join(node_stats, F.expr("root = end")).selectExpr(
            "node", "least(root, least) AS root"
        )
        min_roots = aggregate_after_skew_join(
            large_star_edges, ["node"], F.min("root").alias("lowest")
        )
        edges = large_star_edges.join(min_roots, "node").selectExpr(
            "if(root = lowest, node, root) AS node", "lowest AS root"
        )


def local_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the minimum node id in each node's component, for an in-memory edge list."""
    root = np.arange(num_nodes)
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
    return root
