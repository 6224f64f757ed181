"""Distributed connected components, computed without collecting the edges on one machine."""

import numpy as np
from pyspark.sql import DataFrame

from tickloom.functions.sql import aliased_columns
from tickloom.llm.frames import salted_join
from tickloom.operators.reuse import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, the smallest reachable node. Component roots are omitted.

    ``links`` has the columns ``node`` and ``other``. Large-star and small-star steps (Kiveris et al., 2014) reduce
    the graph to a star forest. Each step takes a minimum per node and joins it back, so a high-degree node's edges
    are pre-aggregated before the shuffle, and its join is salted. Each iteration's edges are written to shared storage.
    """
    oriented_edges = links.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS parent"
    )
    edges = stored(oriented_edges.filter("node <> parent").distinct())
    while not _is_star_forest(edges):
        edges = stored(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "component")


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node reachable from each node of an in-memory graph with ids in ``[0, num_nodes)``."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    endpoints = edges.selectExpr(
        "explode(array(node, parent)) AS centre", "parent AS lesser"
    )
    stars = endpoints.groupBy(*aliased_columns(parent="centre")).agg(
        *aliased_columns(lowest="min(lesser)", count="count_if(centre = lesser)")
    )
    return salted_join(edges, stars.filter("count > 0"), "parent").selectExpr(
        "node", "lowest AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(
        edges.groupBy("node").agg(*aliased_columns(lowest="min(parent)")), "node"
    )
    return joined.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with exactly one parent."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (node, parents)")
    role_counts = endpoints.groupBy("node").agg(
        *aliased_columns(ties="sum(parents) + max(1 - parents)")
    )
    return role_counts.filter("ties > 1").count() == 0
