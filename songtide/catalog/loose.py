"""Fallback matching for posts the exact lookup missed: fuzzy match, then title keyword search."""

from __future__ import annotations

from pyspark.sql import DataFrame

from songtide.catalog.fuzzy import find_fuzzy_matches
from songtide.catalog.lookup import SONG_KEY, with_song_key
from songtide.catalog.search import match_by_coverage
from songtide.operators.joins import join_lookup
from songtide.sources.scratch import materialise

# A match depends only on these columns.
TITLE_KEY = ["title", "parsed_artist", "parsed_track"]


def find_loose_matches(unmatched: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return ``track_id``, ``match_method`` and ``match_score`` for each title key with a match.

    The score is the edit distance for a ``fuzzy`` match and the coverage for a ``search`` match.
    """
    titles = materialise(unmatched.select(*TITLE_KEY, "is_found").distinct())
    fuzzy_lookup = find_fuzzy_matches(titles, tracks).toDF(
        *SONG_KEY, "track_id", "distance"
    )
    joined = join_lookup(
        with_song_key(titles, "parsed_artist", "parsed_track"), fuzzy_lookup, SONG_KEY
    )
    fuzzy_matches = joined.filter("track_id IS NOT NULL").selectExpr(
        *TITLE_KEY,
        "track_id",
        "'fuzzy' AS match_method",
        "double(distance) AS match_score",
    )
    remaining = joined.filter("track_id IS NULL").select(*TITLE_KEY)
    search_lookup = match_by_coverage(remaining.select("title").distinct(), tracks)
    search_matches = join_lookup(remaining, search_lookup, ["title"], "inner")
    return fuzzy_matches.union(
        search_matches.selectExpr(*TITLE_KEY, "track_id", "'search'", "coverage")
    )
