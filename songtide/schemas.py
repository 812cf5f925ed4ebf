"""Declared schemas, as ordered mappings from column name to Spark SQL type."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

Columns = Mapping[str, str]

MOOD_FEATURES = ("danceability", "energy", "valence", "tempo")
FEATURES = (
    *MOOD_FEATURES,
    "loudness",
    "speechiness",
    "instrumentalness",
    "acousticness",
    "liveness",
)
FEATURE_COLUMNS = dict.fromkeys(FEATURES, "double")

RUN_CONFIGS = {"config_id": "bigint", "dt": "date", "config_json": "string"}

# The fields of a config entry and of the post task created from it.
POST_TASK = {
    "sub": "string",
    "playlist": "string",
    "uri": "string",
    "post_count": "bigint",
}

TASK_MESSAGES = {
    "message_id": "bigint",
    "topic": "string",
    "published_at": "timestamp",
    "payload": "string",
}

LISTINGS = {
    "post_id": "string",
    "sub": "string",
    "fetched_at": "timestamp",
    "list_rank": "bigint",
    "title": "string",
    "score": "bigint",
    "upvote_ratio": "double",
}

CATALOG_TRACKS = {
    "id": "string",
    "name": "string",
    "popularity": "bigint",
    "duration_ms": "bigint",
    "album": "struct<id string, name string>",
    "artists": "array<struct<id string, name string>>",
}

AUDIO_FEATURES = {"id": "string", **FEATURE_COLUMNS, "duration_ms": "bigint"}

SEARCH_RESPONSES = {
    "request_id": "bigint",
    "requested_at": "timestamp",
    "search_text": "string",
    "response_json": "string",
}

DETAIL_RESPONSES = {
    "batch_id": "bigint",
    "requested_at": "timestamp",
    "track_ids": "string",
    "tracks_json": "string",
    "features_json": "string",
}

PLAYLIST_TRACKS = {"uri": "string", "slot": "bigint", "track_id": "string"}

ARCHIVED_FILES = {
    "file_path": "string",
    "written_at": "timestamp",
    "file_text": "string",
}

# The partition columns of a landing zone: date and community.
FOLDER_KEY = ["dt", "sub"]

# The fields of a line in a post landing file, in file order.
POST_LINE = {
    "post_id": "string",
    "title": "string",
    "subreddit": "string",
    "score": "bigint",
    "upvote_ratio": "double",
    "artist": "string",
    "track": "string",
}

# The fields of a line in a track landing file, in file order.
TRACK_LINE = {
    "post_id": "string",
    "track_id": "string",
    "track_name": "string",
    "track_popularity": "double",
    "album_name": "string",
    "album_id": "string",
    "artist_name": "string",
    "artist_id": "string",
    "supporting_artists": "string",
    **FEATURE_COLUMNS,
    "duration_ms": "double",
}

# The master table's columns, in the order that dashboards expect.
MASTER_ROW = {
    "post_id": "string",
    "subreddit": "string",
    "title": "string",
    "score": "bigint",
    "upvote_ratio": "double",
    "parsed_track": "string",
    "parsed_artist": "string",
    "is_parsed": "boolean",
    "is_found": "boolean",
    "track_id": "string",
    "track_name": "string",
    "track_popularity": "bigint",
    "album_id": "string",
    "album_name": "string",
    "artist_id": "string",
    "artist_name": "string",
    "supporting_artists": "array<string>",
    **FEATURE_COLUMNS,
    "track_duration_seconds": "bigint",
    "_meta_dt": "date",
    "_meta_is_current": "boolean",
    "_meta_is_original": "boolean",
}
# The match method and similarity score for tracks not found by the exact lookup.
FUZZY_MATCH_COLUMNS = {"match_method": "string", "match_score": "double"}
MASTER_KEY = ["post_id", "_meta_dt"]
MASTER_FLAGS = ("_meta_is_current", "_meta_is_original")
MASTER_REQUIRED = (
    "post_id",
    "subreddit",
    "title",
    "score",
    "upvote_ratio",
    "is_parsed",
    "is_found",
    "supporting_artists",
    "_meta_dt",
    *MASTER_FLAGS,
)


def to_ddl(columns: Columns) -> str:
    """Return the schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def empty_dataframe(spark: SparkSession, columns: Columns) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from downstream plans."""
    null_exprs = [
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in columns.items()
    ]
    return spark.range(0).selectExpr(*null_exprs).filter("false")
