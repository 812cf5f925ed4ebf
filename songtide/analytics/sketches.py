"""Approximate aggregates using fixed-size, mergeable sketches.

Each scans its input once and shuffles only the sketches.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    trunc,
    when,
    xxhash64,
)

from songtide.functions.dates import week_start
from songtide.sources.tables import TableSpec, Table

_SKETCH_COLUMNS = {"posts": "post_id", "tracks": "track_id", "artists": "artist_id"}
# 2**14 registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# The rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# A frequent-items sketch of this size overcounts by less than 0.04% of the rows.
_MAX_TRACKED_ITEMS = 10_000

DAILY_SKETCHES = TableSpec(
    "daily_sketches",
    {"_meta_dt": "date", **dict.fromkeys(_SKETCH_COLUMNS, "binary"), "month": "date"},
    partition="month",
)


def store_daily_sketches(df: DataFrame, table: Table) -> None:
    """Upsert daily HyperLogLog sketches of distinct posts, tracks and artists.

    ``df`` must contain complete days.
    """

    def build_sketch(name: str) -> Column:
        id_col = col(_SKETCH_COLUMNS[name])
        # Hash first, because the sketch ignores empty strings.
        hashed_id = when(id_col.isNotNull(), xxhash64(id_col))
        return hll_sketch_agg(hashed_id, _REGISTER_BITS).alias(name)

    daily_sketches = df.groupBy("_meta_dt").agg(*map(build_sketch, _SKETCH_COLUMNS))
    table.upsert(
        daily_sketches.withColumn("month", trunc("_meta_dt", "month")), ["_meta_dt"]
    )


def estimate_library_size(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct post, track and artist counts in an inclusive date range, as one row."""
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in _SKETCH_COLUMNS
    ]
    return sketches.filter(col("_meta_dt").between(start_date, end_date)).agg(
        *estimates
    )


def estimate_weekly_library_size(sketches: DataFrame) -> DataFrame:
    """Estimate weekly and cumulative distinct counts of posts, tracks and artists."""
    weekly_sketches = sketches.groupBy(week_start("_meta_dt").alias("week_start")).agg(
        *[hll_union_agg(name).alias(name) for name in _SKETCH_COLUMNS]
    )
    cumulative_window = Window.orderBy("week_start")
    return weekly_sketches.select(
        "week_start",
        *[hll_sketch_estimate(name).alias(name) for name in _SKETCH_COLUMNS],
        *[
            hll_sketch_estimate(hll_union_agg(name).over(cumulative_window)).alias(
                f"{name}_to_date"
            )
            for name in _SKETCH_COLUMNS
        ],
    )


def estimate_score_quantiles(master: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 scores for each community."""
    quantiles = percentile_approx("score", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        master.groupBy("subreddit")
        .agg(count("*").alias("row_count"), quantiles.alias("q"))
        .selectExpr(
            "subreddit", "row_count", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )


def find_heavy_hitter_tracks(
    master: DataFrame, min_share: float = 0.005, margin: float = 0.0005
) -> DataFrame:
    """Find tracks that account for at least ``min_share`` of a week's matched rows.

    The threshold is lowered by ``margin``, which exceeds the sketch's error, so there are no false
    negatives.
    """
    threshold = min_share - margin
    max_items = math.ceil(1 / (threshold - margin))
    frequent_items = expr(f"approx_top_k(track_id, {max_items}, {_MAX_TRACKED_ITEMS})")
    return (
        master.filter("track_id IS NOT NULL")
        .groupBy(week_start("_meta_dt").alias("week_start"))
        .agg(frequent_items.alias("frequent"), count("*").alias("week_rows"))
        .select(
            "week_start",
            inline("frequent").alias("track_id", "estimated_rows"),
            "week_rows",
        )
        .filter(col("estimated_rows") >= threshold * col("week_rows"))
    )
