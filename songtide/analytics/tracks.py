"""Track-level reports: charts, trends and spread across communities."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lag,
    lead,
    lit,
    row_number,
    sort_array,
    struct,
    unix_date,
)

from songtide.functions.dates import week_start
from songtide.operators.joins import join_lookup
from songtide.operators.ranking import (
    with_row_number,
    top_overall,
    top_per_group,
    with_previous_row,
)
from songtide.sources.scratch import Scratch, materialise
from songtide.sources.tables import TableSpec, Warehouse

DIGESTS = TableSpec(
    "new_track_digest",
    {
        "week_start": "date",
        "subreddit": "string",
        "new_tracks": "bigint",
        "first_anywhere": "bigint",
        "top_track_ids": "array<string>",
        "top_scores": "array<bigint>",
    },
    partition="week_start",
)


def build_weekly_chart(master: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each community's weekly top tracks with their previous-week rank among all its tracks.

    The previous rank is the count of tracks ranked at or above the track, which avoids a full sort.
    """
    week_key = ["subreddit", "week_start"]
    weekly_points = materialise(
        _filter_matched(master)
        .groupBy(
            "subreddit",
            week_start("_meta_dt").alias("week_start"),
            "track_id",
            "post_id",
        )
        .agg(F.max("score").alias("score"))
        .groupBy(*week_key, "track_id")
        .agg(F.sum("score").alias("points"), count("*").alias("posts"))
    )
    chart = top_per_group(weekly_points, week_key, [desc("points"), "track_id"], top_n)
    previous_week = weekly_points.selectExpr(
        "subreddit",
        "date_add(week_start, 7) AS week_start",
        "track_id",
        "points AS old_points",
    )
    peers = previous_week.selectExpr(
        *week_key, "track_id AS rival", "old_points AS rival_points"
    )
    previous_ranks = (
        join_lookup(
            peers, chart.join(previous_week, [*week_key, "track_id"]), week_key, "inner"
        )
        .filter(
            "rival_points > old_points OR (rival_points = old_points AND rival <= track_id)"
        )
        .groupBy(*week_key, "track_id")
        .agg(count("*").cast("int").alias("previous_place"))
    )
    return chart.join(previous_ranks, [*week_key, "track_id"], "left").select(
        *week_key, "place", "track_id", "points", "posts", "previous_place"
    )


def find_trending_tracks(
    master: DataFrame, start_date: date, baseline_weeks: int = 4, top_n: int = 100
) -> DataFrame:
    """Find the tracks with the highest lift in new posts for the week beginning ``start_date``.

    Lift compares posts per week against the baseline period, with add-one smoothing on every week
    so that a single first post does not count as a trend.
    """
    end_date = start_date + timedelta(days=6)
    baseline_start = start_date - timedelta(weeks=baseline_weeks)
    is_recent = col("posted") >= start_date
    lift = (
        baseline_weeks
        * (col("recent_posts") + 1)
        / (col("earlier_posts") + baseline_weeks)
    )
    tracks = (
        _filter_matched(master)
        .filter(col("_meta_dt") <= end_date)
        .groupBy("track_id", "post_id")
        .agg(F.min("_meta_dt").alias("posted"))
        .filter(col("posted") >= baseline_start)
        .groupBy("track_id")
        .agg(
            count_if(is_recent).alias("recent_posts"),
            count_if(~is_recent).alias("earlier_posts"),
        )
        .filter("recent_posts > 0")
        .withColumn("lift", lift)
    )
    return top_overall(tracks, [desc("lift"), desc("recent_posts"), "track_id"], top_n)


def build_new_track_digest(
    master: DataFrame, start_date: date, top_n: int = 5
) -> DataFrame:
    """Return the top tracks that each community active in the week listed for the first time."""
    history = master.filter(col("_meta_dt") < start_date + timedelta(days=7))
    new_tracks = (
        _filter_matched(history)
        .groupBy("subreddit", "track_id")
        .agg(F.min("_meta_dt").alias("first_dt"), F.max("score").alias("score"))
        .filter(col("first_dt") >= start_date)
    )
    global_first_seen = (
        _filter_matched(history)
        .groupBy("track_id")
        .agg(F.min("_meta_dt").alias("debut"))
    )
    counts = (
        join_lookup(new_tracks, global_first_seen, ["track_id"])
        .groupBy("subreddit")
        .agg(
            count("*").alias("new_tracks"),
            count_if(col("debut") >= start_date).alias("first_anywhere"),
        )
    )
    top_tracks = (
        top_per_group(new_tracks, ["subreddit"], [desc("score"), "track_id"], top_n)
        .groupBy("subreddit")
        .agg(
            sort_array(collect_list(struct("place", "track_id", "score"))).alias("best")
        )
    )
    active_communities = (
        history.filter(col("_meta_dt") >= start_date).select("subreddit").distinct()
    )
    return active_communities.join(
        counts.join(top_tracks, "subreddit"), "subreddit", "left"
    ).selectExpr(
        "subreddit",
        "coalesce(new_tracks, 0L) AS new_tracks",
        "coalesce(first_anywhere, 0L) AS first_anywhere",
        "coalesce(best.track_id, array()) AS top_track_ids",
        "coalesce(best.score, array()) AS top_scores",
    )


def publish_digest(
    master: DataFrame, warehouse: Warehouse, start_date: date
) -> DataFrame:
    """Write the week's subscriber digest and return the stored rows."""
    table = warehouse.table(DIGESTS)
    table.overwrite(
        build_new_track_digest(master, start_date).withColumn(
            "week_start", lit(start_date)
        )
    )
    return table.read([start_date]).drop("week_start")


def track_spread(master: DataFrame) -> DataFrame:
    """Rank each track's communities by first-seen date, for tracks listed in more than one."""
    order_by = ["first_dt", "subreddit"]
    first_seen = (
        _filter_matched(master)
        .groupBy("track_id", "subreddit")
        .agg(F.min("_meta_dt").alias("first_dt"))
    )
    scratch = Scratch(master.sparkSession)
    ranked = with_row_number(first_seen, ["track_id"], order_by, "arrival_no", scratch)
    origins = ranked.groupBy("track_id").agg(
        F.min(struct(*order_by)).alias("debut"), count("*").alias("communities")
    )
    return join_lookup(
        ranked, origins.filter("communities > 1"), ["track_id"], "inner"
    ).selectExpr(
        "track_id",
        "subreddit",
        "first_dt",
        "int(arrival_no) AS arrival_no",
        "debut.subreddit AS origin",
        "datediff(first_dt, debut.first_dt) AS days_after_origin",
        "communities",
    )


def find_track_reposts(master: DataFrame, within_days: int = 30) -> DataFrame:
    """Find posts made at most ``within_days`` after a community's previous post of that track."""
    group_cols = ["subreddit", "track_id"]
    order_by = ["first_dt", "post_id", "peak_score"]
    posts = (
        _filter_matched(master)
        .groupBy(*group_cols, "post_id")
        .agg(F.min("_meta_dt").alias("first_dt"), F.max("score").alias("peak_score"))
    )
    return (
        with_previous_row(
            posts, group_cols, order_by, "previous", Scratch(master.sparkSession)
        )
        .selectExpr(
            *posts.columns,
            "previous.post_id AS previous_post_id",
            "previous.peak_score AS previous_peak_score",
            "datediff(first_dt, previous.first_dt) AS days_since",
        )
        .filter(col("days_since") <= within_days)
    )


def find_listing_streaks(master: DataFrame) -> DataFrame:
    """Find runs of consecutive days on which a community listed a track in any post."""
    track_day_key = ["subreddit", "track_id", "_meta_dt"]
    date_window = Window.partitionBy("subreddit", "track_id").orderBy("_meta_dt")
    # Gaps and islands: date minus row number is constant across consecutive days.
    streak_id = unix_date("_meta_dt") - row_number().over(date_window)
    streaks = (
        _filter_matched(master)
        .select(*track_day_key)
        .distinct()
        .withColumn("streak", streak_id)
    )
    return (
        _filter_matched(master)
        .groupBy(*track_day_key, "post_id")
        .agg(F.max("score").alias("score"))
        .join(streaks, track_day_key)
        .groupBy("subreddit", "track_id", "streak")
        .agg(
            F.min("_meta_dt").alias("start_dt"),
            F.max("_meta_dt").alias("end_dt"),
            expr("datediff(max(_meta_dt), min(_meta_dt)) + 1 AS streak_days"),
            count_distinct("post_id").alias("posts"),
            F.max("score").alias("best_score"),
        )
        .drop("streak")
    )


def build_popularity_history(master: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each track's popularity; ``valid_to`` is exclusive."""
    history_window = Window.partitionBy("track_id").orderBy("_meta_dt")
    daily_popularity = (
        master.dropna(subset=["track_id", "track_popularity"])
        .groupBy("track_id", "_meta_dt")
        .agg(F.max("track_popularity").alias("popularity"))
        .withColumns(
            {
                "change": col("popularity") - lag("popularity").over(history_window),
                "day_no": row_number().over(history_window),
                "days": count("*").over(Window.partitionBy("track_id")),
            }
        )
    )
    next_start = coalesce(lead("day_no").over(history_window), col("days") + 1)
    return daily_popularity.filter("change IS DISTINCT FROM 0").select(
        "track_id",
        col("_meta_dt").alias("valid_from"),
        lead("_meta_dt").over(history_window).alias("valid_to"),
        "popularity",
        "change",
        (next_start - col("day_no")).alias("days_observed"),
    )


def _filter_matched(master: DataFrame) -> DataFrame:
    return master.filter("track_id IS NOT NULL")
