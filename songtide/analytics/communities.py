"""Community-level reports.

The table may be heavily skewed towards one community. Rows are always pre-aggregated by a finer
key, so a single task only receives its partial sums, one row per day or one row per distinct score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    col,
    count_distinct,
    count_if,
    date_add,
    explode,
    expr,
    lit,
    rank,
    stddev_pop,
    trunc,
    unix_date,
    when,
)

from songtide.functions.numbers import all_finite, finite_or_null, log_score
from songtide.operators.set_similarity import find_similar_sets
from songtide.schemas import FEATURES, MOOD_FEATURES
from songtide.sources.tables import TableSpec, Warehouse

_COMMUNITY_DAY_KEY = ["subreddit", "_meta_dt"]

DAILY_SUMMARY = TableSpec(
    "community_daily_summary",
    {
        "subreddit": "string",
        "_meta_dt": "date",
        "posts": "bigint",
        "parsed_posts": "bigint",
        "found_posts": "bigint",
        "new_posts": "bigint",
        "tracks": "bigint",
        "total_score": "bigint",
        "median_score": "double",
        "found_rate": "double",
        "month": "date",
    },
    partition="month",
)


def build_daily_summary(master: DataFrame) -> DataFrame:
    """Aggregate post volume, match rates and scores per community and day."""
    track_counts = master.groupBy(*_COMMUNITY_DAY_KEY).agg(
        count_distinct("track_id").alias("tracks")
    )
    summary = (
        _aggregate_daily_scores(master)
        .join(track_counts, _COMMUNITY_DAY_KEY)
        .join(_count_new_posts(master), _COMMUNITY_DAY_KEY, "left")
    )
    return summary.selectExpr(
        *_COMMUNITY_DAY_KEY,
        "posts",
        "parsed_posts",
        "found_posts",
        "coalesce(new_posts, 0L) AS new_posts",
        "tracks",
        "total_score",
        "median_score",
        "found_posts / posts AS found_rate",
    )


def publish_daily_summary(master: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the dashboard's summary table and return the stored rows."""
    table = warehouse.table(DAILY_SUMMARY)
    table.overwrite(
        build_daily_summary(master).withColumn("month", trunc("_meta_dt", "month"))
    )
    return table.read().drop("month")


def build_match_funnel(master: DataFrame) -> DataFrame:
    """Count parsed, searched and matched posts by community and month; ``*`` marks a total.

    Posts are deduplicated per grouping set, so one listed in two months counts once in the totals.
    """
    steps = {
        "parsed": "is_parsed",
        "searched": "parsed_artist IS NOT NULL AND parsed_track IS NOT NULL",
        "found": "is_found",
    }
    levels = [["subreddit", "month"], ["subreddit"], ["month"], []]
    return (
        master.groupBy(
            "subreddit", trunc("_meta_dt", "month").alias("month"), "post_id"
        )
        .agg(
            *[
                expr(f"bool_or({condition}) AS {step}")
                for step, condition in steps.items()
            ]
        )
        .groupingSets(
            [[*level, "post_id"] for level in levels], "subreddit", "month", "post_id"
        )
        .agg(*[bool_or(step).alias(step) for step in steps])
        .groupBy("subreddit", "month")
        .agg(
            F.count("*").alias("posts"), *[count_if(step).alias(step) for step in steps]
        )
        .selectExpr(
            "IF(subreddit IS NULL, IF(month IS NULL, 'all', 'month'), "
            "IF(month IS NULL, 'community', 'community_month')) AS level",
            "coalesce(subreddit, '*') AS subreddit",
            "coalesce(date_format(month, 'yyyy-MM'), '*') AS month",
            "posts",
            *steps,
            "parsed / posts AS parse_rate",
            "try_divide(found, searched) AS hit_rate",
        )
    )


def compute_listing_turnover(master: DataFrame) -> DataFrame:
    """Count posts that entered, left and stayed in each listing since the previous calendar day."""
    return (
        master.select(
            "subreddit", "post_id", "_meta_dt", explode(lit([0, 1])).alias("age")
        )
        .groupBy("subreddit", date_add("_meta_dt", "age").alias("_meta_dt"), "post_id")
        .agg(expr("bool_or(age = 0) AS today"), expr("bool_or(age = 1) AS yesterday"))
        .groupBy(*_COMMUNITY_DAY_KEY)
        .agg(
            expr("count_if(NOT yesterday) AS entered"),
            expr("count_if(NOT today) AS dropped"),
            expr("count_if(today AND yesterday) AS stayed"),
        )
        .filter("entered + stayed > 0 AND dropped + stayed > 0")
        .selectExpr("*", "entered / (entered + stayed) AS turnover")
    )


def build_audio_profile(master: DataFrame) -> DataFrame:
    """Compute audio feature statistics over each community's tracks, plus the global mean."""
    matched = master.filter("track_id IS NOT NULL")
    profile = (
        _get_max_feature_values(matched, ["subreddit", "track_id"], FEATURES)
        .groupBy("subreddit", "feature")
        .agg(
            F.count("*").alias("tracks"),
            avg("value").alias("mean_value"),
            stddev_pop("value").alias("stddev_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    global_means = (
        _get_max_feature_values(matched, ["track_id"], FEATURES)
        .groupBy("feature")
        .agg(avg("value").alias("overall_mean"))
    )
    return profile.join(broadcast(global_means), "feature").select(
        *profile.columns, "overall_mean"
    )


def compute_mood_trend(master: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute moving averages of the mood features, counting a track once per day it is listed."""
    daily_totals = (
        master.filter(col("track_id").isNotNull() & all_finite(*MOOD_FEATURES))
        .groupBy(*_COMMUNITY_DAY_KEY, "track_id")
        .agg(*[F.max(name).alias(name) for name in MOOD_FEATURES])
        .groupBy(*_COMMUNITY_DAY_KEY)
        .agg(
            F.count("*").alias("tracks"),
            *[F.sum(name).alias(name) for name in MOOD_FEATURES],
        )
    )
    date_window = Window.partitionBy("subreddit").orderBy(unix_date("_meta_dt"))
    rolling_window = date_window.rangeBetween(1 - window_days, 0)
    track_days = F.sum("tracks").over(rolling_window)
    means = [
        (F.sum(name).over(rolling_window) / track_days).alias(name)
        for name in MOOD_FEATURES
    ]
    return daily_totals.select(
        *_COMMUNITY_DAY_KEY, track_days.alias("track_days"), *means
    )


def compute_feature_score_correlation(master: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each track feature with log post score, per community."""
    feature_cols = ["track_popularity", *FEATURES]
    posts = (
        master.withColumn("track_popularity", col("track_popularity").cast("double"))
        .groupBy("subreddit", "post_id")
        .agg(
            log_score(F.max("score")).alias("y"),
            *[F.max(finite_or_null(name)).alias(name) for name in feature_cols],
        )
    )
    is_defined = expr("count(*) >= 3 AND min(x) < max(x) AND min(y) < max(y)")
    coefficient = expr("try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))")
    return (
        posts.unpivot(["subreddit", "y"], feature_cols, "feature", "x")
        .filter("x IS NOT NULL")
        .groupBy("subreddit", "feature")
        .agg(
            F.count("*").alias("posts"),
            when(is_defined, coefficient).alias("correlation"),
        )
    )


def compute_community_overlap(
    master: DataFrame, min_jaccard: float = 0.15
) -> DataFrame:
    """Return all community pairs whose track sets meet the Jaccard similarity threshold."""
    community_tracks = master.selectExpr("subreddit AS owner", "track_id AS item")
    return find_similar_sets(community_tracks, min_jaccard).toDF(
        "community_a", "community_b", "tracks_a", "tracks_b", "shared_tracks", "jaccard"
    )


def _aggregate_daily_scores(master: DataFrame) -> DataFrame:
    """Aggregate post counts and scores per listing, with an exact median from a score histogram."""
    counts = {
        "posts": F.count("*"),
        "parsed_posts": count_if("is_parsed"),
        "found_posts": count_if("is_found"),
    }
    day_window = Window.partitionBy(*_COMMUNITY_DAY_KEY)
    midpoint_offset = 2 * F.sum("posts").over(day_window.orderBy("score")) - F.sum(
        "posts"
    ).over(day_window)
    median_bounds = [
        expr(f"min(score) FILTER (WHERE past_half {op} 0)") for op in (">=", ">")
    ]
    return (
        master.groupBy(*_COMMUNITY_DAY_KEY, "post_id")
        .agg(*[F.max(name).alias(name) for name in ("score", "is_parsed", "is_found")])
        .groupBy(*_COMMUNITY_DAY_KEY, "score")
        .agg(*[count.alias(name) for name, count in counts.items()])
        .withColumn("past_half", midpoint_offset)
        .groupBy(*_COMMUNITY_DAY_KEY)
        .agg(
            *[F.sum(name).alias(name) for name in counts],
            expr("sum(score * posts) AS total_score"),
            sum(bound / 2 for bound in median_bounds).alias("median_score"),
        )
    )


def _count_new_posts(master: DataFrame) -> DataFrame:
    """Count the posts in each listing that no community listed on an earlier day."""
    return (
        master.groupBy("post_id", "subreddit")
        .agg(F.min("_meta_dt").alias("_meta_dt"))
        .withColumn(
            "arrival", rank().over(Window.partitionBy("post_id").orderBy("_meta_dt"))
        )
        .filter("arrival = 1")
        .groupBy(*_COMMUNITY_DAY_KEY)
        .agg(F.count("*").alias("new_posts"))
    )


def _get_max_feature_values(
    df: DataFrame, keys: list[str], features: Sequence[str]
) -> DataFrame:
    """Return one row per key and ``feature`` with its maximum finite ``value``."""
    max_exprs = [F.max(finite_or_null(name)).alias(name) for name in features]
    max_values = df.groupBy(*keys).agg(*max_exprs)
    return max_values.unpivot(keys, list(features), "feature", "value").filter(
        "value IS NOT NULL"
    )
