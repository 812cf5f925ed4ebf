"""Cluster bucketed candidates into connected components without an all-pairs comparison.

Two nodes have an edge if they share a bucket and pass verification. Each member is first compared
with its bucket's pivot, which connects a large cluster of near-duplicates in linear time. Pairs
that are already connected cannot change the result, so only cross-component pairs are searched
after that. The result is identical to verifying every pair in every bucket.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from songtide.llm.components import connected_components, with_component
from songtide.operators.joins import join_lookup
from songtide.sources.scratch import Scratch

Transform = Callable[[DataFrame], DataFrame]


def drop_singleton_buckets(entries: DataFrame) -> DataFrame:
    """Keep only the entries whose ``bucket`` has more than one row."""
    shared_buckets = (
        entries.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    return join_lookup(
        entries, shared_buckets.hint("shuffle_hash"), ["bucket"], "left_semi"
    )


def cluster_bucket_members(
    members: DataFrame,
    verify: Transform,
    scratch: Scratch,
    find_edges: Transform | None = None,
) -> DataFrame:
    """Return the ``connected_components`` of the edges among distinct ``bucket``, ``node`` rows.

    ``verify`` takes candidate pairs ``a``, ``b``, possibly with duplicates, and returns those that
    match. For buckets that still span several components, it receives the cross-component pairs,
    unless ``find_edges`` is given. ``find_edges`` instead receives those buckets' members with
    their ``component``, the bucket's ``members`` and ``outsiders`` counts, and ``is_outsider``,
    which is true for nodes outside the bucket's largest component.
    """
    pivots = members.groupBy("bucket").agg(
        F.min("node").alias("a"), count("*").alias("members")
    )
    non_pivots = scratch.save(
        join_lookup(members, pivots, ["bucket"], "inner").filter("node != a")
    )
    components = connected_components(
        verify(non_pivots.selectExpr("a", "node AS b")), scratch
    )
    unresolved = scratch.save(
        _find_unresolved_members(non_pivots.filter("members > 2"), components)
    )
    if unresolved.isEmpty():
        return components
    edges = scratch.save(
        find_edges(unresolved)
        if find_edges
        else verify(_build_cross_component_pairs(unresolved))
    )
    return (
        components
        if edges.isEmpty()
        else connected_components(edges.union(components), scratch)
    )


def with_pair_attribute(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Join a column of ``nodes`` to both sides of each pair, as ``a_COLUMN`` and ``b_COLUMN``."""
    for side in "ab":
        attributes = nodes.selectExpr(f"node AS {side}", f"{column} AS {side}_{column}")
        pairs = join_lookup(pairs, attributes, [side], "inner")
    return pairs


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    labelled = with_component(members.select("bucket", "node"), components)
    component_sizes = labelled.groupBy("bucket", "component").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.sum("count").alias("members"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
        F.max(struct("count", "component"))["component"].alias("largest"),
    )
    unresolved = join_lookup(
        labelled, bucket_stats.filter("outsiders > 0"), ["bucket"], "inner"
    )
    return unresolved.withColumn("is_outsider", expr("component != largest")).drop(
        "largest"
    )


def _build_cross_component_pairs(members: DataFrame) -> DataFrame:
    """Build each bucket's cross-component pairs ``a``, ``b``, with ``a`` outside the largest."""
    outsiders = members.filter("is_outsider").selectExpr(
        "bucket", "node AS a", "component AS own"
    )
    pairs = outsiders.join(members, "bucket").filter(
        "NOT is_outsider OR own < component"
    )
    return pairs.selectExpr("a", "node AS b")
