"""Read-only checks that reconcile the landing zones with each other and with the master table."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    expr,
    lag,
    row_number,
    when,
)

from songtide.functions.dates import Days, is_on_days
from songtide.schemas import MASTER_KEY
from songtide.sources.landing import Landings
from songtide.sources.records import POSTS, TRACKS, parse_lines, read_rows, find_rejects


def find_landing_rejects(landings: Landings, days: Days = None) -> DataFrame:
    """Return the unreadable files and lines in both landing zones, with the rejection reason."""
    post_rejects, track_rejects = (
        find_rejects(landing.files(days), line_format, landing.hidden_files(days))
        for landing, line_format in zip(landings, (POSTS, TRACKS))
    )
    return post_rejects.unionByName(track_rejects)


def validate_days(landings: Landings, days: Days = None) -> DataFrame:
    """Count valid and invalid lines per landed day and report whether a strict load would pass."""
    post_files = landings.posts.files(days)
    track_files = landings.tracks.files(days)
    lines = parse_lines(post_files, POSTS).unionByName(
        parse_lines(track_files, TRACKS), allowMissingColumns=True
    )
    conditions = {
        "post_rows": "landing = 'posts' AND reason IS NULL",
        "track_rows": "landing = 'tracks' AND reason IS NULL",
        "bad_post_lines": "landing = 'posts' AND reason IS NOT NULL",
        "bad_track_lines": "landing = 'tracks' AND reason IS NOT NULL",
    }
    sum_exprs = [expr(f"coalesce(sum({name}), 0L) AS {name}") for name in conditions]
    counts_by_post = (
        lines.groupBy("dt", "post_id", "sub")
        .agg(
            *[expr(f"count_if({cond}) AS {name}") for name, cond in conditions.items()]
        )
        .groupBy("dt", "post_id")
        .agg(
            *sum_exprs,
            expr("sum(post_rows * IF(track_rows > 1, 2, 1)) > 1 AS repeated"),
        )
    )
    # Include days whose files are all empty.
    landed_days = post_files.select("dt").union(track_files.select("dt")).dropna()
    return (
        counts_by_post.unionByName(landed_days, allowMissingColumns=True)
        .groupBy("dt")
        .agg(*sum_exprs, count_if("repeated").alias("repeated_keys"))
        .selectExpr(
            "*", "bad_post_lines + bad_track_lines + repeated_keys = 0 AS passes"
        )
    )


def preview_upsert(
    staged: DataFrame, master: DataFrame, days: Collection[date]
) -> DataFrame:
    """Report whether upserting ``staged`` would insert, replace or keep each key in ``days``.

    ``history_rows`` counts the post's rows on other days whose flags the load would recompute.
    """
    in_slice = is_on_days("_meta_dt", days)
    old_scores = master.filter(in_slice).selectExpr(*MASTER_KEY, "score AS old_score")
    new_scores = staged.selectExpr(*MASTER_KEY, "score AS new_score")
    key_stats = (
        old_scores.unionByName(new_scores, allowMissingColumns=True)
        .groupBy(*MASTER_KEY)
        .agg(
            count("old_score").alias("stored_rows"),
            F.max("old_score").alias("old_score"),
            F.max("new_score").alias("new_score"),
        )
        .withColumn(
            "staged_days", count("new_score").over(Window.partitionBy("post_id"))
        )
    )
    history = (
        master.filter(~in_slice).groupBy("post_id").agg(count("*").alias("other_rows"))
    )
    return key_stats.join(history, "post_id", "left").selectExpr(
        *MASTER_KEY,
        "CASE WHEN stored_rows = 0 THEN 'insert' WHEN new_score IS NULL THEN 'keep' "
        "ELSE 'replace' END AS action",
        "stored_rows",
        "old_score",
        "new_score",
        "IF(staged_days > 0, coalesce(other_rows, 0L), 0L) AS history_rows",
    )


def check_landing_completeness(landings: Landings, master: DataFrame) -> DataFrame:
    """Count the posts looked up and loaded per landing folder, and report the next pending step."""
    key_columns = ["dt", "sub", "post_id"]
    posts = (
        _get_valid_line_keys(landings)
        .groupBy(*key_columns)
        .agg(
            bool_or("is_post").alias("is_post"),
            expr("bool_or(NOT is_post) AS is_looked_up"),
        )
        .filter("is_post")
    )
    loaded_keys = master.selectExpr(
        "_meta_dt AS dt", "post_id", "true AS is_loaded"
    ).distinct()
    return (
        posts.join(loaded_keys, ["dt", "post_id"], "left")
        .groupBy("dt", "sub")
        .agg(
            count("*").alias("posts"),
            count_if("is_looked_up").alias("looked_up"),
            count("is_loaded").alias("loaded"),
        )
        .selectExpr(
            "*",
            "CASE WHEN looked_up < posts THEN 'lookup' WHEN loaded < posts THEN 'load' "
            "ELSE 'none' END AS next_step",
        )
    )


def find_orphan_track_rows(landings: Landings) -> DataFrame:
    """Find track lines with no matching post.

    A lookup that runs past midnight can write its file to the next day's partition, so
    ``belongs_to_dt`` is set to the previous day if the post landed then without track lines.
    """
    key_stats = (
        _get_valid_line_keys(landings)
        .groupBy("sub", "post_id", "dt")
        .agg(
            bool_or("is_post").alias("has_post"),
            expr("count_if(NOT is_post) AS line_count"),
            F.min("track_id").alias("track_id"),
        )
    )
    unmatched_day = when(col("line_count") == 0, col("dt"))
    prev_day = lag(unmatched_day).over(
        Window.partitionBy("sub", "post_id").orderBy("dt")
    )
    return (
        key_stats.withColumn(
            "belongs_to_dt", when(datediff("dt", prev_day) == 1, prev_day)
        )
        .filter("NOT has_post")
        .select("dt", "sub", "post_id", "line_count", "track_id", "belongs_to_dt")
    )


def find_collection_gaps(master: DataFrame, posts: DataFrame) -> DataFrame:
    """Find date gaps in each subreddit's history and count the days with landed posts per gap."""
    days = (
        master.selectExpr("subreddit", "_meta_dt AS day", "true AS is_stored")
        .union(posts.selectExpr("sub", "dt", "false"))
        .groupBy("subreddit", "day")
        .agg(bool_or("is_stored").alias("is_stored"))
    )
    day_window = Window.partitionBy("subreddit").orderBy("day")
    prev_stored_day = lag("day").over(day_window)
    # Row numbers between two consecutive stored days belong to days that landed but weren't loaded.
    landed_days_in_gap = col("position") - lag("position").over(day_window) - 1
    return (
        days.withColumn("position", row_number().over(day_window))
        .filter("is_stored")
        .select(
            "subreddit",
            date_add(prev_stored_day, 1).alias("gap_start"),
            date_sub("day", 1).alias("gap_end"),
            (datediff("day", prev_stored_day) - 1).alias("missing_days"),
            landed_days_in_gap.alias("landed_days"),
        )
        .filter("missing_days > 0")
    )


def _get_valid_line_keys(landings: Landings) -> DataFrame:
    """Return the keys of valid post and track lines, with ``is_post`` indicating the source."""
    posts = read_rows(landings.posts.files(), POSTS)
    tracks = read_rows(landings.tracks.files(), TRACKS)
    return tracks.selectExpr(
        "dt", "sub", "post_id", "track_id", "false AS is_post"
    ).union(posts.selectExpr("dt", "sub", "post_id", "NULL", "true"))
