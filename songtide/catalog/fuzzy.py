"""Fuzzy matching for misspelt songs that the exact lookup missed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, desc_nulls_last, expr, lit

from songtide.catalog.lookup import SONG_KEY, select_preferred_releases, with_song_key
from songtide.operators.edit_distance import find_candidate_pairs
from songtide.operators.projection import with_columns_no_pushdown
from songtide.operators.ranking import first_per_group
from songtide.sources.scratch import Scratch, materialise


def find_fuzzy_matches(
    master: DataFrame, tracks: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Find the nearest catalog track within ``max_edits`` of each unmatched song, if any.

    ``distance`` is the sum of the Levenshtein distances of the normalised artist and track names.
    Ties are broken by highest popularity. The nearest-neighbour search is exact.
    """
    unmatched = with_song_key(
        master.filter("NOT is_found"), "parsed_artist", "parsed_track"
    )
    with Scratch(master.sparkSession) as scratch:
        songs = scratch.save(select_preferred_releases(tracks).drop("candidates"))
        queries = (
            unmatched.select(*SONG_KEY)
            .dropna()
            .distinct()
            .join(songs, SONG_KEY, "left")
        )
        queries = scratch.save(
            queries.drop("popularity").toDF("artist", "track", "track_id")
        )
        # The edit distance of the concatenated names never exceeds the sum of their distances.
        misspelt = queries.filter("track_id IS NULL").drop("track_id")
        probes = misspelt.withColumn("text", concat("artist", "track"))
        pairs = find_candidate_pairs(
            probes, songs.withColumn("text", concat(*SONG_KEY)), max_edits, scratch
        )
        exact_matches = queries.filter("track_id IS NOT NULL").withColumn(
            "distance", lit(0)
        )
        return materialise(
            exact_matches.union(
                _select_nearest_match(pairs, max_edits).select(*exact_matches.columns)
            )
        )


def _select_nearest_match(pairs: DataFrame, max_edits: int) -> DataFrame:
    def edit_distance(name: str) -> Column:
        # With a threshold, levenshtein exits early and returns -1 for pairs that exceed it.
        return expr(
            f"IF({name} = {name}_key, 0, levenshtein({name}, {name}_key, {max_edits}))"
        )

    scored_pairs = with_columns_no_pushdown(
        pairs, artist_edits=edit_distance("artist"), track_edits=edit_distance("track")
    )
    matches = (
        scored_pairs.filter("artist_edits >= 0 AND track_edits >= 0")
        .withColumn("distance", col("artist_edits") + col("track_edits"))
        .filter(col("distance") <= max_edits)
    )
    order_by = ["distance", desc_nulls_last("popularity"), "track_id"]
    return first_per_group(matches, ["artist", "track"], order_by)
