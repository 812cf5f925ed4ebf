"""Artist rankings based on the scores of the posts that credit them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    posexplode,
)

from songtide.operators.joins import join_lookup
from songtide.operators.ranking import with_running_total
from songtide.sources.scratch import Scratch


def build_artist_leaderboard(master: DataFrame) -> DataFrame:
    """Rank all credited artist names by total score, counting a post once regardless of role.

    Ranks are computed over the distinct point totals, so ties share a rank and the long tail of
    artists with equal points is never sorted.
    """
    artist_names = concat(array("artist_name"), "supporting_artists")
    credits = master.select(
        "post_id",
        "subreddit",
        "score",
        posexplode(artist_names).alias("billing", "artist"),
    ).filter("artist != ''")
    artist_scores = (
        credits.groupBy("artist", "post_id")
        .agg(
            expr("bool_or(billing = 0) AS leads"),
            expr("bool_or(billing > 0) AS supports"),
            F.max("score").alias("score"),
        )
        .groupBy("artist")
        .agg(
            count_if("leads").alias("lead_posts"),
            count_if("supports").alias("supporting_posts"),
            F.sum("score").alias("points"),
        )
    )
    community_counts = credits.groupBy("artist").agg(
        count_distinct("subreddit").alias("communities")
    )
    scratch = Scratch(master.sparkSession)
    artists = scratch.save(artist_scores.join(community_counts, "artist"))
    tie_counts = artists.groupBy("points").agg(count("*").alias("tied"))
    cumulative_counts = with_running_total(
        tie_counts, [desc("points")], "tied", "as_good", scratch
    )
    return join_lookup(artists, cumulative_counts, ["points"]).selectExpr(
        "artist",
        "lead_posts",
        "supporting_posts",
        "communities",
        "points",
        "as_good - tied + 1 AS place",
    )
