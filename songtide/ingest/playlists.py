"""Sync playlists with the songs in their community's listing."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from songtide.catalog.lookup import look_up_tracks
from songtide.functions.dates import is_in_date_range
from songtide.functions.titles import extract_artist_and_track
from songtide.ingest.config import get_effective_tasks
from songtide.ingest.listings import get_requested_posts
from songtide.operators.ranking import with_row_number
from songtide.schemas import FOLDER_KEY, PLAYLIST_TRACKS
from songtide.sources.scratch import Scratch
from songtide.sources.tables import TableSpec, Warehouse

# A playlist must always hash to the same bucket, so do not change this while a table exists.
NUM_BUCKETS = 8

# Each refreshed playlist has a placeholder row with a null slot, so empty ones are represented.
PLAYLISTS = TableSpec(
    "playlists", {**PLAYLIST_TRACKS, "bucket": "int"}, partition="bucket"
)
PLAYLIST_UPDATES = TableSpec(
    "playlist_updates",
    {
        "dt": "date",
        "uri": "string",
        "sub": "string",
        "playlist": "string",
        "track_ids": "array<string>",
    },
    partition="dt",
)


def store_playlists(entries: DataFrame, warehouse: Warehouse) -> None:
    """Upsert the playlists in ``entries``, replacing all of their existing rows."""
    bucket = pmod(xxhash64("uri"), lit(NUM_BUCKETS)).cast("int")
    warehouse.table(PLAYLISTS).upsert(entries.withColumn("bucket", bucket), ["uri"])


def read_playlists(warehouse: Warehouse) -> DataFrame:
    """Read all playlist entries, excluding placeholder rows."""
    return (
        warehouse.table(PLAYLISTS)
        .read()
        .filter("slot IS NOT NULL")
        .select(*PLAYLIST_TRACKS)
    )


@dataclass(frozen=True)
class PlaylistRefresh:
    """Refreshes the playlists configured for a day with the tracks matched in their listings."""

    configs: DataFrame
    listings: DataFrame
    tracks: DataFrame
    day: date

    def apply(self, warehouse: Warehouse) -> None:
        """Replace each playlist's entries and record its new track list as an outgoing update.

        Each update is a single row whose size is bounded by the playlist's ``post_count``.
        """
        with Scratch(warehouse.spark) as scratch:
            entries = scratch.save(self._entries(self._playlists(scratch), scratch))
            entry = when(col("slot").isNotNull(), struct("slot", "track_id"))
            updates = entries.groupBy("dt", "uri", "sub", "playlist").agg(
                sort_array(collect_list(entry))["track_id"].alias("track_ids")
            )
            warehouse.table(PLAYLIST_UPDATES).overwrite(updates)
            store_playlists(entries, warehouse)

    def changes(self, existing_entries: DataFrame) -> DataFrame:
        """Return the tracks that the refresh would add, remove or move in each playlist."""
        scratch = Scratch(existing_entries.sparkSession)
        playlists = self._playlists(scratch)
        old_entries = existing_entries.join(playlists, "uri", "left_semi")
        new_entries = self._entries(playlists, scratch)
        combined = old_entries.selectExpr(
            "uri", "track_id", "slot AS old_slot"
        ).unionByName(
            new_entries.selectExpr("uri", "track_id", "slot AS new_slot"),
            allowMissingColumns=True,
        )
        change_type = (
            when(col("old_slot").isNull(), "added")
            .when(col("new_slot").isNull(), "removed")
            .otherwise("moved")
        )
        return (
            combined.filter("track_id IS NOT NULL")
            .groupBy("uri", "track_id")
            .agg(
                F.min("old_slot").alias("old_slot"), F.min("new_slot").alias("new_slot")
            )
            .filter("old_slot IS DISTINCT FROM new_slot")
            .select(
                "uri", "track_id", change_type.alias("change"), "old_slot", "new_slot"
            )
        )

    def _playlists(self, scratch: Scratch) -> DataFrame:
        return scratch.save(
            get_effective_tasks(self.configs, self.day, "uri").drop("payload")
        )

    def _entries(self, playlists: DataFrame, scratch: Scratch) -> DataFrame:
        """Build the new playlist entries, plus one null-slot placeholder row per playlist.

        Within a community, a shorter playlist is a prefix of a longer one, so tracks are looked
        up and ranked once per community, regardless of how many playlists follow it.
        """
        max_counts = playlists.groupBy(*FOLDER_KEY).agg(
            F.max("post_count").alias("post_count")
        )
        daily_listings = self.listings.filter(
            is_in_date_range("fetched_at", self.day, self.day)
        )
        posts = get_requested_posts(daily_listings, max_counts, scratch).withColumns(
            extract_artist_and_track(col("title"))
        )
        matched_tracks = (
            look_up_tracks(posts, self.tracks)
            .filter("track_id IS NOT NULL")
            .groupBy(col("sub").alias("community"), "track_id")
            .agg(F.min("place").alias("place"))
        )
        ranked_tracks = with_row_number(
            matched_tracks, ["community"], ["place"], "slot", scratch
        )
        # Bin the range join by bit length so short playlists skip most rows of a long listing.
        binned = playlists.selectExpr(
            "*", "explode(sequence(1, length(bin(post_count)))) AS bits"
        )
        join_condition = (
            "community = sub AND length(bin(place)) = bits AND place <= post_count"
        )
        entries = ranked_tracks.join(binned, expr(join_condition))
        return entries.select(*playlists.columns, "slot", "track_id").unionByName(
            playlists, allowMissingColumns=True
        )
