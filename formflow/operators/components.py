"""Connected components of records linked by shared values, directly or transitively."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formflow.operators.joins import skew_safe_join
from formflow.storage.scratch import ScratchDirectory, materialize


def build_edges_from_links(node_links: DataFrame) -> DataFrame:
    """Build an edge from each ``node`` to the smallest node with the same ``link``, avoiding all-pairs edges."""
    min_nodes = node_links.groupBy("link").agg(F.expr("min(node) AS parent"))
    return (
        skew_safe_join(node_links, min_nodes, "link")
        .filter("node <> parent")
        .select("node", "parent")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest node connected to it. These root nodes are omitted.

    Edges run from a ``node`` to a smaller ``parent``. This alternates the large-star and small-star steps
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Path lengths halve with each
    iteration, the edge count never grows, and a node's neighbours are only ever aggregated to their minimum.
    """
    with ScratchDirectory(edges.sparkSession) as scratch:
        edges = scratch.store(edges.distinct())
        while not _is_star_forest(edges):
            edges = scratch.store(_small_star(scratch.store(_large_star(edges))))
        return materialize(edges.withColumnRenamed("parent", "component"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(has_parent) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.expr("min(parent) AS lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest parent of its parent, if there is one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return (
        skew_safe_join(edges, grandparents, "parent", "left")
        .selectExpr("node", "coalesce(lowest, parent) AS parent")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's smallest parent and attach its other parents to that one."""
    parents = skew_safe_join(edges, _get_min_parents(edges), "node")
    return parents.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()
