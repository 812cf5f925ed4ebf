"""The pipeline as three chained streams: task messages trigger post ingestion, post files trigger
the track lookup, and both post and track files trigger an upsert into the master table.

The file streams only identify which folders changed. Those folders are then read in full from the
landing zone, so results do not depend on micro-batch boundaries, and no stream has to buffer posts
in state while waiting for their tracks. The listings and catalog are reloaded for every batch, so
long-running streams pick up new data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from songtide.ingest.posts import process_post_tasks
from songtide.ingest.tracks import land_tracks
from songtide.master.load import QUARANTINE, load_slice
from songtide.operators.joins import anti_join
from songtide.schemas import FOLDER_KEY
from songtide.sources.dataset import DataSet
from songtide.sources.landing import FolderLanding, Landing, Landings
from songtide.sources.scratch import Scratch
from songtide.sources.tables import Table, Warehouse, partition_values
from songtide.streaming.runner import start_stream


def ingest_posts(
    messages: DataFrame,
    dataset: DataSet,
    landing: FolderLanding,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Process post tasks as they arrive. A late task never overwrites a newer task's output."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        process_post_tasks(batch_df, dataset.read("hot_listings"), landing, warehouse)

    return start_stream(messages, process_batch, warehouse, "ingest_posts", every)


def ingest_tracks(
    post_landing: Landing,
    dataset: DataSet,
    track_landing: FolderLanding,
    warehouse: Warehouse,
    every: str | None = None,
    done: Landing | None = None,
) -> StreamingQuery:
    """Look up tracks for each folder with a new post file, skipping folders already in ``done``."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with Scratch(warehouse.spark) as scratch:
            changed_df = scratch.save(post_landing.with_full_names(batch_df.distinct()))
            days = partition_values(changed_df, "dt")
            if done is not None:
                changed_df = scratch.save(
                    anti_join(changed_df, done.files(days), FOLDER_KEY)
                )
                days = partition_values(changed_df, "dt")
            if days:
                files_df = post_landing.files(days).join(
                    changed_df, FOLDER_KEY, "left_semi"
                )
                land_tracks(files_df, dataset.catalog(), track_landing)

    folders_df = post_landing.arrivals().select(*FOLDER_KEY)
    return start_stream(folders_df, process_batch, warehouse, "ingest_tracks", every)


def upsert_master(
    landings: Landings, master: Table, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Load each day that receives a file, however late, without waiting for matching tracks.

    Duplicates of a post can be in any folder for that day, so the whole day is staged. Only rows
    that differ from the existing ones count as changes.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        if days := partition_values(batch_df, "dt"):
            load_slice(landings, master, warehouse.table(QUARANTINE), days)

    arrivals_df = landings.posts.arrivals().unionByName(landings.tracks.arrivals())
    return start_stream(
        arrivals_df.select("dt"), process_batch, warehouse, "upsert_master", every
    )
