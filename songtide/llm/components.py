"""Connected components by alternating large-star and small-star (Kiveris et al., 2014).

Edges point from a ``node`` to a smaller ``parent``. Neither step increases the edge count or
collects adjacency lists: minima are aggregated map-side and joined back with a splittable join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count

from songtide.operators.joins import join_lookup
from songtide.sources.scratch import Scratch


def connected_components(pairs: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each ``node`` of edges ``a``, ``b`` to its ``component``, the smallest reachable node.

    Nodes can be of any orderable type. The root of each component is omitted from the result.
    """
    directed = pairs.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    edges = scratch.save(directed)
    while not _is_star_forest(edges):
        edges = scratch.save(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "component")


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``."""
    labelled = join_lookup(df, components, ["node"])
    return labelled.withColumn("component", coalesce("component", "node"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    min_parents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = join_lookup(edges, min_parents, ["parent"])
    return joined.selectExpr("node", "coalesce(lowest, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_lookup(edges, _get_min_parents(edges), ["node"], "inner")
    child_expr = "if(parent = lowest, node, parent) AS node"
    return joined.selectExpr(child_expr, "lowest AS parent").distinct()


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    is_non_star = bool_or("is_child") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_non_star.alias("tangled"))
        .filter("tangled")
        .count()
        == 0
    )
