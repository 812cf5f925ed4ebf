"""Rebuild the track landing zone from logged catalog service responses, without a catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    format_string,
    lit,
    max_by,
    struct,
    when,
)

from songtide.catalog.requests import SEARCH_FORMAT
from songtide.catalog.responses import flatten_details, parse_search_responses
from songtide.functions.dates import is_on_days, utc_date
from songtide.ingest.tracks import cast_to_track_lines
from songtide.operators.joins import join_lookup
from songtide.schemas import FEATURES, FOLDER_KEY, TRACK_LINE
from songtide.sources.landing import LINES_PER_FILE, FolderLanding
from songtide.sources.scratch import Scratch
from songtide.sources.tables import partition_values

_DETAIL_COLUMNS = [name for name in TRACK_LINE if name not in ("post_id", "track_id")]


def replay_lookups(
    master: DataFrame, searches: DataFrame, details: DataFrame, landing: FolderLanding
) -> None:
    """Write a track record for each stored post on the dates that have logged searches.

    Each post gets that date's latest search hit for its song, or the smallest such track ID if its
    rows refer to several songs. Track details are the latest as of that date, preferring versions
    with audio features. Failed and malformed responses are skipped.
    """
    searches = searches.withColumn("dt", utc_date("requested_at"))
    posts = master.filter(is_on_days("_meta_dt", partition_values(searches, "dt")))
    with Scratch(landing.spark) as scratch:
        post_tracks = scratch.save(_with_search_hits(posts, searches))
        num_parts = ceil(count("*") / LINES_PER_FILE).alias("parts")
        target_folders = (
            post_tracks.groupBy(*FOLDER_KEY).agg(num_parts).withColumn("part", lit(0))
        )
        enriched = join_lookup(
            post_tracks, _get_details_as_of(post_tracks, details), ["dt", "track_id"]
        )
        part = expr("pmod(hash(post_id), parts)")
        lines = join_lookup(enriched, target_folders, FOLDER_KEY).withColumn(
            "part", part
        )
        landing.land(lines, TRACK_LINE, order="post_id", due=target_folders)


def _with_search_hits(posts: DataFrame, searches: DataFrame) -> DataFrame:
    hits = (
        parse_search_responses(searches)
        .filter("outcome = 'found'")
        .groupBy("dt", "search_text")
        .agg(max_by("track_id", struct("requested_at", "request_id")).alias("track_id"))
    )
    has_song = expr("parsed_track IS NOT NULL AND parsed_artist IS NOT NULL")
    search_text = format_string(SEARCH_FORMAT, "parsed_track", "parsed_artist")
    queries = posts.filter("post_id != '' AND subreddit != ''").select(
        col("_meta_dt").alias("dt"),
        col("subreddit").alias("sub"),
        "post_id",
        when(has_song, search_text).alias("search_text"),
    )
    results = join_lookup(queries, hits, ["dt", "search_text"])
    return results.groupBy(*FOLDER_KEY, "post_id").agg(
        F.min("track_id").alias("track_id")
    )


def _get_details_as_of(post_tracks: DataFrame, details: DataFrame) -> DataFrame:
    """Return each track's preferred details as of every date on which it was matched or fetched."""
    has_features = coalesce(*FEATURES).isNotNull()
    version = struct(
        has_features, "requested_at", "batch_id", "item_no", *_DETAIL_COLUMNS
    )
    detail_versions = cast_to_track_lines(flatten_details(details)).select(
        "track_id", utc_date("requested_at").alias("dt"), version.alias("version")
    )
    return (
        detail_versions.unionByName(
            post_tracks.select("track_id", "dt"), allowMissingColumns=True
        )
        .filter("track_id IS NOT NULL")
        .groupBy("track_id", "dt")
        .agg(F.max("version").alias("version"))
        .withColumn(
            "version",
            F.max("version").over(Window.partitionBy("track_id").orderBy("dt")),
        )
        .select("track_id", "dt", *[f"version.{name}" for name in _DETAIL_COLUMNS])
    )
