"""Post-level reports.

Rows are pre-aggregated to one per post and day, so a post's window partition is bounded by the
number of days.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    expr,
    first,
    lag,
    max_by,
    min_by,
    struct,
    unix_date,
)

from songtide.catalog.lookup import SONG_KEY, with_song_key
from songtide.functions.titles import title_tag
from songtide.operators.ranking import first_per_group, top_overall, top_per_group
from songtide.schemas import MASTER_KEY


def current_top_posts(
    master: DataFrame, start_date: date, top_n: int = 10
) -> DataFrame:
    """Return each community's top matched posts whose current snapshot is in the given week."""
    in_week = col("_meta_dt").between(start_date, start_date + timedelta(days=6))
    snapshots = master.filter(in_week).filter("_meta_is_current AND is_found")
    text_cols = ["title", "artist_name", "track_name"]
    dedup_order = [desc("_meta_dt"), desc("score"), *map(asc_nulls_last, text_cols)]
    posts = first_per_group(snapshots, ["subreddit", "post_id"], dedup_order)
    top_posts = top_per_group(posts, ["subreddit"], [desc("score"), "post_id"], top_n)
    return top_posts.select("subreddit", "place", *MASTER_KEY, *text_cols, "score")


def summarise_post_lifecycle(master: DataFrame) -> DataFrame:
    """Return each post's first, last and peak day, and how often it reappeared after a gap."""
    days_since_previous = datediff(
        "_meta_dt", lag("_meta_dt").over(_post_history_window())
    )
    return (
        _aggregate_snapshots(master)
        .withColumn("came_back", days_since_previous > 1)
        .groupBy("post_id")
        .agg(
            F.min("subreddit").alias("subreddit"),
            F.min("_meta_dt").alias("first_dt"),
            F.max("_meta_dt").alias("last_dt"),
            count("*").alias("days_listed"),
            min_by("score", "_meta_dt").alias("first_score"),
            max_by("score", "_meta_dt").alias("last_score"),
            F.max("score").alias("peak_score"),
            max_by("_meta_dt", struct("score", -unix_date("_meta_dt"))).alias(
                "peak_dt"
            ),
            count_if("came_back").alias("comebacks"),
            bool_or("is_found").alias("ever_found"),
        )
    )


def post_daily_change(master: DataFrame) -> DataFrame:
    """Compute each post's score change since its previous snapshot, in total and per day."""
    history_window = _post_history_window()
    return (
        _aggregate_snapshots(master)
        .select(
            *MASTER_KEY,
            "score",
            datediff("_meta_dt", first("_meta_dt").over(history_window)).alias(
                "age_days"
            ),
            lag("_meta_dt").over(history_window).alias("previous_dt"),
            (col("score") - lag("score").over(history_window)).alias("score_change"),
        )
        .withColumn(
            "change_per_day", col("score_change") / datediff("_meta_dt", "previous_dt")
        )
    )


def summarise_title_tags(master: DataFrame) -> DataFrame:
    """Aggregate posts, matches and scores by community and leading tag of a post's first title."""
    return (
        master.groupBy("subreddit", "post_id")
        .agg(
            F.min(struct("_meta_dt", "title"))["title"].alias("title"),
            F.max("score").alias("peak_score"),
            bool_or("is_found").alias("is_found"),
        )
        .groupBy("subreddit", title_tag(col("title")).alias("tag"))
        .agg(
            count("*").alias("posts"),
            count_if("is_found").alias("found_posts"),
            avg("peak_score").alias("mean_peak_score"),
        )
    )


def get_top_unmatched_songs(master: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the most posted songs that never matched, revealing catalog or title parsing gaps."""
    # Matched rows only serve to exclude their song, so collapse them into one row per spelling.
    masked_keys = [
        expr(f"IF(is_found, NULL, {key}) AS {key}") for key in ("post_id", "subreddit")
    ]
    name_cols = ["parsed_artist", "parsed_track"]
    parsed = master.dropna(subset=name_cols)
    posts = parsed.groupBy(*name_cols, "is_found", *masked_keys).agg(
        F.max("score").alias("score"), F.max("_meta_dt").alias("_meta_dt")
    )
    songs = (
        with_song_key(posts, *name_cols)
        .dropna(subset=SONG_KEY)
        .groupBy(col("artist_key").alias("artist"), col("track_key").alias("track"))
        .agg(
            count_distinct("post_id").alias("posts"),
            count_distinct("subreddit").alias("communities"),
            F.max("score").alias("best_score"),
            F.max("_meta_dt").alias("last_dt"),
            bool_or("is_found").alias("ever_found"),
        )
    )
    order_by = [desc("posts"), desc("best_score"), "artist", "track"]
    return top_overall(
        songs.filter("NOT ever_found").drop("ever_found"), order_by, top_n
    )


def _aggregate_snapshots(master: DataFrame) -> DataFrame:
    return master.groupBy(*MASTER_KEY).agg(
        F.max("score").alias("score"),
        F.min("subreddit").alias("subreddit"),
        bool_or("is_found").alias("is_found"),
    )


def _post_history_window() -> WindowSpec:
    return Window.partitionBy("post_id").orderBy("_meta_dt")
