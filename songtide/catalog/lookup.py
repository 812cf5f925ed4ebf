"""Exact lookup of songs by artist and track name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from songtide.functions.numbers import descending_sort_key
from songtide.functions.text import match_key
from songtide.operators.joins import join_lookup
from songtide.operators.projection import with_columns_no_pushdown

SONG_KEY = ["artist_key", "track_key"]


def with_song_key(
    df: DataFrame, artist: Column | str, track: Column | str
) -> DataFrame:
    """Add normalised artist and track join keys; a key is null if its name is missing or blank."""
    return with_columns_no_pushdown(
        df, artist_key=match_key(artist), track_key=match_key(track)
    )


def get_catalog_songs(tracks: DataFrame) -> DataFrame:
    """Return catalog tracks with a song key derived from the lead artist and track name."""
    return with_song_key(tracks, expr("get(artists, 0).name"), "name")


def release_sort_key() -> Column:
    """Return a key that sorts the preferred release first: highest popularity, then smallest id."""
    return struct(
        descending_sort_key(col("popularity")).alias("rank"), "id", "popularity"
    )


def select_preferred_releases(tracks: DataFrame) -> DataFrame:
    """Return one row per song with its preferred release and the number of candidate releases."""
    return (
        get_catalog_songs(tracks)
        .dropna(subset=SONG_KEY)
        .groupBy(*SONG_KEY)
        .agg(F.min(release_sort_key()).alias("best"), count("*").alias("candidates"))
        .selectExpr(*SONG_KEY, "best.id AS track_id", "best.popularity", "candidates")
    )


def look_up_tracks(df: DataFrame, tracks: DataFrame) -> DataFrame:
    """Look up ``artist`` and ``track``, adding the ``track_id`` and number of ``candidates``.

    Releases are deduplicated to one per song before the join, which avoids a many-to-many fan-out
    between a popular song's posts and releases.
    """
    joined = join_lookup(
        with_song_key(df, "artist", "track"),
        select_preferred_releases(tracks),
        SONG_KEY,
    )
    return joined.selectExpr(
        *df.columns, "track_id", "coalesce(candidates, 0L) AS candidates"
    )
