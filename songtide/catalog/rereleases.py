"""Distinguish re-releases of a recording from other recordings of the same song."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lag

from songtide.catalog.lookup import SONG_KEY, get_catalog_songs, release_sort_key
from songtide.operators.joins import join_lookup


def group_rereleases(tracks: DataFrame, tolerance_ms: int = 2000) -> DataFrame:
    """Return each track with its recording's canonical release and release count.

    Releases of a song are the same recording if they are transitively linked by durations within
    the tolerance. Durations are split into tolerance-wide buckets. Tracks in a bucket always share
    a recording, so gap detection needs only one row per bucket and no pairwise comparison.
    """
    releases = get_catalog_songs(tracks).withColumn(
        "band", floor(col("duration_ms") / (tolerance_ms + 1))
    )
    bucket_key = [*SONG_KEY, "band"]
    buckets = (
        releases.dropna(subset=bucket_key)
        .groupBy(*bucket_key)
        .agg(
            F.min("duration_ms").alias("shortest"),
            F.max("duration_ms").alias("longest"),
            F.min(release_sort_key()).alias("best"),
            count("*").alias("releases"),
        )
    )
    duration_window = Window.partitionBy(*SONG_KEY).orderBy("band")
    recording_window = Window.partitionBy(*SONG_KEY, "recording")
    groups = (
        buckets.withColumn(
            "gap", col("shortest") - lag("longest").over(duration_window)
        )
        .withColumn(
            "recording", count_if(col("gap") > tolerance_ms).over(duration_window)
        )
        .select(
            *bucket_key,
            F.min("best").over(recording_window)["id"].alias("canonical_id"),
            F.sum("releases").over(recording_window).alias("group_size"),
        )
    )
    return join_lookup(releases, groups, bucket_key).selectExpr(
        "id AS track_id",
        "coalesce(canonical_id, id) AS canonical_id",
        "coalesce(group_size, 1L) AS group_size",
    )
