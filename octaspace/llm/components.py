"""Connected components of a link table, computed with joins and aggregations only."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from octaspace.operators.graphs import connected


def local_roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest member of the component of each of ``count`` nodes, for links between positions."""
    root = np.arange(count)
    while True:
        a, b = root[left], root[right]
        apart = a != b
        if not apart.any():
            return root
        np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while True:
            above = root[root]
            if np.array_equal(above, root):
                break
            root = above


def named_components(nodes: DataFrame, links: DataFrame, node: str, first: str) -> DataFrame:
    """``node``, ``root`` and ``component_id`` of each row of ``nodes``.

    ``nodes`` has one row per node, with the smallest id in ``first``;
    ``component_id`` is the smallest of these in the component, and null when no
    node there has one. ``links`` holds pairs ``a``, ``b`` of nodes.
    """
    roots = connected(links)
    known = nodes.join(roots, nodes[node] == roots["node"], "left").select(nodes[node].alias("_node"), first, F.coalesce("root", nodes[node]).alias("root"))
    names = known.groupBy("root").agg(F.min(first).alias("component_id"))
    return known.join(names, "root").select(F.col("_node").alias(node), "root", "component_id")
