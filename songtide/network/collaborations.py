"""Connected components, shortest paths and PageRank on the artist collaboration graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, desc, expr, nullif

from songtide.network.credits import (
    add_reverse_edges,
    get_lineups,
    explode_memberships,
    label_clusters,
    build_star_edges,
)
from songtide.operators.clustering import connected_components
from songtide.operators.memberships import count_partners, shortest_paths
from songtide.operators.pagerank import pagerank
from songtide.sources.scratch import Scratch, materialise


def collaboration_groups(tracks: DataFrame) -> DataFrame:
    """Return each artist's connected component and number of direct collaborators."""
    with Scratch(tracks.sparkSession) as scratch:
        lineups = scratch.save(get_lineups(tracks))
        components = scratch.save(
            connected_components(add_reverse_edges(build_star_edges(lineups)), scratch)
        )
        artists = scratch.save(count_partners(explode_memberships(lineups)))
        return materialise(
            label_clusters(artists, components).selectExpr(
                "member AS artist_id",
                "smallest AS group_id",
                "size AS group_size",
                "partners AS collaborators",
            )
        )


def collaboration_distances(tracks: DataFrame, master: DataFrame) -> DataFrame:
    """Return each artist's hops and predecessor on a shortest path from the most posted artist."""
    with Scratch(tracks.sparkSession) as scratch:
        lineups = scratch.save(get_lineups(tracks))
        artists = explode_memberships(lineups).select("member").distinct()
        post_counts = master.groupBy(col("artist_id").alias("member")).agg(
            count_distinct("post_id").alias("posts")
        )
        source = (
            artists.join(post_counts, "member", "left")
            .orderBy(desc("posts"), "member")
            .limit(1)
        )
        memberships = scratch.save(
            explode_memberships(lineups.filter("size(members) > 1"))
        )
        paths = shortest_paths(memberships, source, scratch)
        return materialise(
            artists.join(paths, "member", "left").toDF(
                "artist_id", "hops", "via_artist_id"
            )
        )


def artist_influence(tracks: DataFrame) -> DataFrame:
    """Compute each artist's PageRank over edges from lead artists to featured artists.

    ``featured_on`` counts the tracks on which the artist is featured.
    """
    credits = (
        tracks.selectExpr(
            "get(artists, 0).id AS lead", "array_distinct(artists.id) AS credited"
        )
        .selectExpr("lead", "explode(credited) AS other")
        .filter("other IS NOT NULL")
        .groupBy(nullif("lead", "other").alias("node"), "other")
        .agg(count("*").alias("weight"))
    )
    with Scratch(tracks.sparkSession) as scratch:
        credits = scratch.save(credits)
        artists = scratch.save(
            credits.groupBy("other")
            .agg(expr("sum(IF(node IS NULL, 0L, weight))"))
            .toDF("node", "featured_on")
        )
        ranks = pagerank(artists, credits.filter("node IS NOT NULL"), scratch).join(
            artists, "node"
        )
        return materialise(ranks.toDF("artist_id", "influence", "featured_on"))
