"""Graph helpers for track credits. Artists are keyed by id because names are not unique."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    count,
    explode,
    size,
    sort_array,
)

from songtide.operators.joins import join_lookup


def get_lineups(tracks: DataFrame) -> DataFrame:
    """Return each distinct set of artists on a track as the sorted ``members`` of a ``group``."""
    members = sort_array(array_distinct(array_compact("artists.id")))
    return (
        tracks.groupBy(members.alias("members"))
        .agg(F.min("id").alias("group"))
        .filter(size("members") > 0)
    )


def explode_memberships(lineups: DataFrame) -> DataFrame:
    """Explode line-ups into one row per ``group`` and ``member``."""
    return lineups.select("group", explode("members").alias("member"))


def build_star_edges(lineups: DataFrame) -> DataFrame:
    """Build edges to each line-up's first member from the others, weighted by line-up size."""
    return lineups.selectExpr(
        "members[0] AS other", "bigint(size(members)) AS weight", "members"
    ).selectExpr("explode(slice(members, 2, size(members))) AS node", "other", "weight")


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions."""
    return edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)", "weight"
    )


def label_clusters(artists: DataFrame, clusters: DataFrame) -> DataFrame:
    """Label each ``member`` with its cluster's ``smallest`` member id and ``size``.

    An artist missing from ``clusters`` uses its own id as the cluster id.
    """
    assignments = artists.join(
        clusters.toDF("member", "cluster"), "member", "left"
    ).withColumn("cluster", coalesce("cluster", "member"))
    cluster_stats = assignments.groupBy("cluster").agg(
        F.min("member").alias("smallest"), count("*").alias("size")
    )
    return join_lookup(assignments, cluster_stats, ["cluster"]).drop("cluster")
