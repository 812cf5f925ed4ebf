"""Detection of scenes: communities of artists who mostly collaborate with each other."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    collect_set,
    count,
    lit,
    size,
    struct,
    xxhash64,
)

from songtide.network.credits import get_lineups, explode_memberships, label_clusters
from songtide.operators.clustering import louvain_clusters
from songtide.operators.joins import join_lookup
from songtide.sources.scratch import Scratch, materialise

log = logging.getLogger(__name__)


class SceneClustering(NamedTuple):
    """Each artist's scene, and the clustering's modularity on the unweighted graph."""

    artists: DataFrame
    modularity: float


def find_scenes(tracks: DataFrame) -> SceneClustering:
    """Cluster all artists into scenes, each identified by its smallest artist id."""
    with Scratch(tracks.sparkSession) as scratch:
        lineups = scratch.save(get_lineups(tracks))
        credits = explode_memberships(lineups.filter(size("members") > 1))
        artist_nodes = scratch.save(_group_equivalent_artists(credits))
        clusters, modularity = louvain_clusters(
            _build_weighted_edges(credits, artist_nodes), scratch
        )
        assignments = join_lookup(artist_nodes, clusters, ["node"]).select(
            "member", "cluster"
        )
        all_artists = explode_memberships(lineups).select("member").distinct()
        artists = materialise(label_clusters(all_artists, assignments))
    log.info("the scenes have a modularity of %.3f", modularity)
    return SceneClustering(
        artists.toDF("artist_id", "scene_id", "scene_size"), modularity
    )


def _group_equivalent_artists(credits: DataFrame) -> DataFrame:
    """Group artists with identical credits into supernodes, as ``member``, ``node`` and ``size``.

    There is always an optimal clustering that keeps such artists together, so this loses no
    modularity and reduces a large ensemble to a single node.
    """
    credits_hash = struct(*[bit_xor(xxhash64(lit(seed), "group")) for seed in (1, 2)])
    members = credits.groupBy("member").agg(credits_hash.alias("credits"))
    supernodes = members.groupBy("credits").agg(
        F.min("member").alias("node"), count("*").alias("size")
    )
    return join_lookup(members, supernodes, ["credits"]).drop("credits")


def _build_weighted_edges(credits: DataFrame, artist_nodes: DataFrame) -> DataFrame:
    """Build supernode edges and self-loops, weighted by their number of ordered artist pairs."""
    by_lineup = join_lookup(credits, artist_nodes, ["member"]).groupBy("group")
    return (
        by_lineup.agg(collect_set(struct("node", "size")).alias("acts"))
        .selectExpr("acts", "inline(acts)")
        .selectExpr("node", "size", "inline(acts) AS (other, other_size)")
        .selectExpr(
            "node", "other", "size * (other_size - int(node = other)) AS weight"
        )
        .distinct()
    )
