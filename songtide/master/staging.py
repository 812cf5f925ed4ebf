"""Transform raw landing records into the master schema, with one row per post and day."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    expr,
    lit,
    split,
)

from songtide.functions.dates import Days
from songtide.functions.numbers import nearest_integer, round_to_seconds
from songtide.operators.joins import join_lookup, split_by_bloom_filter
from songtide.operators.ranking import first_per_group
from songtide.schemas import FEATURES, MASTER_FLAGS, MASTER_KEY, MASTER_ROW
from songtide.sources.landing import Landings
from songtide.sources.records import (
    POSTS,
    REJECT_COLUMNS,
    TRACKS,
    parse_lines,
    find_skipped_files,
)
from songtide.sources.scratch import Scratch

# The master columns that come from the catalog, in table order.
TRACK_COLUMNS = (
    "track_id",
    "track_name",
    "track_popularity",
    "album_id",
    "album_name",
    "artist_id",
    "artist_name",
    "supporting_artists",
    *FEATURES,
    "track_duration_seconds",
)

_LANDED_KEY = ["dt", "post_id"]
_LINE_KEY = ["_meta_dt", "subreddit", "post_id"]


class StagedSlice(NamedTuple):
    """The rows to load, and every rejected line or skipped file with its reason."""

    rows: DataFrame
    set_aside: DataFrame


def get_dedup_order(columns: Iterable[str] = MASTER_ROW) -> list[Column]:
    """Return the deduplication order: highest score, then catalog matches, then other columns."""
    columns = [name for name in columns if name not in MASTER_KEY]
    priority_columns = [name for name in ("score", "is_found") if name in columns]
    tiebreakers = [name for name in columns if name not in priority_columns]
    return [*map(desc, priority_columns), *map(asc_nulls_last, tiebreakers)]


def build_staged_rows(landings: Landings, days: Days) -> DataFrame:
    """Return the slice's deduplicated posts, left-joined to tracks, with master flags false."""
    posts = parse_lines(landings.posts.files(days), POSTS)
    tracks = parse_lines(landings.tracks.files(days), TRACKS)
    return _join_and_deduplicate(posts, tracks).selectExpr(*MASTER_ROW)


def stage(landings: Landings, days: Days, scratch: Scratch) -> StagedSlice:
    """Materialise the slice's staged rows and report rejected lines and skipped files.

    Files are parsed once. Only lines with a potentially duplicate key are ranked and have their raw
    text shuffled. For all others, the parsed values are shuffled once, to join posts and tracks.
    """
    parsed, rejects = [], []
    for landing, line_format in zip(landings, (POSTS, TRACKS)):
        files = landing.files(days)
        parsed.append(parse_lines(files, line_format))
        files_to_check = files.filter(lit(days is None))
        rejects.append(
            find_skipped_files(files_to_check, line_format, landing.hidden_files(days))
        )
    lines = scratch.save(DataFrame.unionByName(*parsed, allowMissingColumns=True))
    valid = lines.filter("reason IS NULL")
    duplicate_keys = scratch.save(
        valid.groupBy("landing", *_LANDED_KEY).count().filter("count > 1")
    )
    possible_duplicates, unique_lines = split_by_bloom_filter(
        valid, duplicate_keys, _LANDED_KEY
    )
    possible_duplicates = scratch.save(possible_duplicates)
    deduped = scratch.save(
        _join_and_deduplicate(*_split_by_landing(possible_duplicates))
    )
    posts, tracks = _split_by_landing(unique_lines)
    unique_rows = _join_tracks(posts, _extract_track_values(tracks))
    rows = scratch.save(
        unique_rows.selectExpr(*MASTER_ROW).union(deduped.selectExpr(*MASTER_ROW))
    )
    superseded = _find_superseded_lines(possible_duplicates, deduped)
    for df in (
        lines.filter("reason IS NOT NULL"),
        superseded.fillna({"reason": "repeated_key"}),
    ):
        rejects.append(df.select(*REJECT_COLUMNS))
    return StagedSlice(rows, reduce(DataFrame.union, rejects))


def _split_by_landing(lines: DataFrame) -> list[DataFrame]:
    return [lines.filter(col("landing") == name) for name in Landings._fields]


def _join_and_deduplicate(post_lines: DataFrame, track_lines: DataFrame) -> DataFrame:
    """Return one staged row per key, with references to its source post and track lines.

    Track deduplication does not depend on the post line, so it runs first. This avoids a
    many-to-many join when both sides have duplicates.
    """
    order = [*get_dedup_order(TRACK_COLUMNS), "track_line"]
    joined = _join_tracks(
        post_lines,
        first_per_group(_extract_track_values(track_lines), _LINE_KEY, order),
    )
    return first_per_group(joined, MASTER_KEY, [*get_dedup_order(), "post_line"])


def _join_tracks(post_lines: DataFrame, tracks: DataFrame) -> DataFrame:
    posts = post_lines.filter("reason IS NULL").selectExpr(
        "dt AS _meta_dt",
        "sub AS subreddit",
        "post_id",
        "title",
        "score",
        "upvote_ratio",
        "track AS parsed_track",
        "artist AS parsed_artist",
        "track IS NOT NULL OR artist IS NOT NULL AS is_parsed",
        *[f"false AS {flag}" for flag in MASTER_FLAGS],
        "struct(file_path, line_no) AS post_line",
    )
    return join_lookup(posts, tracks, _LINE_KEY).withColumns(
        {
            "is_found": col("track_id").isNotNull(),
            "supporting_artists": coalesce("supporting_artists", array()),
        }
    )


def _extract_track_values(track_lines: DataFrame) -> DataFrame:
    conversions = {
        "track_popularity": nearest_integer(col("track_popularity")),
        "track_duration_seconds": round_to_seconds(col("duration_ms")),
        "supporting_artists": coalesce(split("supporting_artists", ", "), array()),
    }
    return (
        track_lines.filter("reason IS NULL")
        .withColumns(conversions)
        .selectExpr(
            "dt AS _meta_dt",
            "sub AS subreddit",
            "post_id",
            *TRACK_COLUMNS,
            "struct(file_path, line_no) AS track_line",
        )
    )


def _find_superseded_lines(lines: DataFrame, deduped: DataFrame) -> DataFrame:
    """Return the valid lines that were dropped during deduplication."""
    retained = deduped.selectExpr(
        "_meta_dt AS dt",
        "post_id",
        "subreddit AS chosen_sub",
        "post_line",
        "track_line",
    )
    is_superseded = expr(
        "struct(file_path, line_no) != "
        "CASE WHEN landing = 'posts' THEN post_line WHEN sub = chosen_sub THEN track_line END"
    )
    return lines.join(retained, _LANDED_KEY).filter(is_superseded)
