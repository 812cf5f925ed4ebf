"""Operators on a graph in which the members of each group form a clique.

``memberships`` has one row per ``group`` and ``member``. Edges are never materialised, because a
group of n members would produce O(n^2) of them.
"""

from __future__ import annotations

import itertools
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from songtide.operators.joins import join_lookup
from songtide.sources.scratch import Scratch


def count_partners(memberships: DataFrame) -> DataFrame:
    """Count the distinct other members that share a group with each ``member``, as ``partners``.

    A member's largest group (``home``) is counted from its size. For its other groups, only the
    members outside that largest group need to be enumerated.
    """
    group_sizes = memberships.groupBy("group").agg(count("*").alias("size"))
    largest_groups = (
        join_lookup(memberships, group_sizes, ["group"])
        .groupBy("member")
        .agg(F.max(struct("size", "group")).alias("largest"))
        .selectExpr("member", "largest.group AS home", "largest.size - 1 AS partners")
    )
    other_groups = join_lookup(memberships, largest_groups, ["member"], "inner").filter(
        "group != home"
    )
    external_members = (
        other_groups.select("home", "group")
        .distinct()
        .join(memberships.selectExpr("group", "member AS stranger"), "group")
        .join(
            memberships.selectExpr("group AS home", "member AS stranger"),
            ["home", "stranger"],
            "left_anti",
        )
    )
    extra_partners = (
        other_groups.join(external_members, ["home", "group"])
        .select("member", "stranger")
        .distinct()
    )
    return (
        largest_groups.select("member", "partners")
        .union(extra_partners.selectExpr("member", "1L"))
        .groupBy("member")
        .agg(F.sum("partners").alias("partners"))
    )


def shortest_paths(
    memberships: DataFrame, sources: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each ``member`` reachable from ``sources``, with ``hops`` and its smallest predecessor.

    Runs a breadth-first search with one pass per hop. The graph is undirected, so a revisited
    member must be in one of the last two levels, and earlier levels need not be checked.
    """
    frontier = sources.selectExpr("member", "0 AS hops", "string(NULL) AS via")
    search_id, level_names = uuid.uuid4().hex, []
    for hops in itertools.count(1):
        level_names.append(f"{search_id}-{hops}")
        frontier = scratch.save(frontier, level_names[-1])
        if frontier.isEmpty():
            return scratch.read(level_names, frontier.schema)
        frontier_groups = (
            memberships.join(frontier, "member", "left_semi")
            .groupBy("group")
            .agg(F.min("member").alias("via"))
        )
        frontier = (
            join_lookup(memberships, frontier_groups, ["group"], "inner")
            .select("member", lit(hops).alias("hops"), "via")
            .union(scratch.read(level_names[-2:], frontier.schema))
            .groupBy("member")
            .agg(F.min("hops").alias("hops"), F.min("via").alias("via"))
            .filter(col("hops") == hops)
        )
