"""Track ingestion: look up each landed post's track and write its details to the landing zone."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, expr, xxhash64

from songtide.catalog.dimension import build_track_dimension
from songtide.catalog.lookup import look_up_tracks
from songtide.functions.dates import Days, utc_date
from songtide.ingest import messages
from songtide.operators.joins import join_lookup, semi_join, anti_join
from songtide.schemas import FOLDER_KEY, TRACK_LINE
from songtide.sources.dataset import Catalog
from songtide.sources.landing import (
    LINES_PER_FILE,
    FolderLanding,
    Landing,
    Landings,
    with_partition_columns,
)
from songtide.sources.records import POSTS, TRACKS, parse_lines, read_rows
from songtide.sources.scratch import Scratch
from songtide.sources.tables import TableSpec, Warehouse, partition_values

log = logging.getLogger(__name__)

REQUESTED_FILES = TableSpec(
    "requested_post_files",
    {"dt": "date", "sub": "string", "file_path": "string"},
    partition="dt",
)
TASKS_WITHOUT_FILE = TableSpec(
    "track_tasks_without_file",
    {
        "message_id": "bigint",
        "published_at": "timestamp",
        "blob_path": "string",
        "dt": "date",
    },
    partition="dt",
)


def process_track_tasks(
    deliveries: DataFrame,
    post_landing: Landing,
    catalog: Catalog,
    track_landing: FolderLanding,
    warehouse: Warehouse,
) -> None:
    """Write the tracks for the requested post files, and record tasks whose file is missing.

    A track folder is overwritten in full, so it is rebuilt from every file ever requested for it.
    This allows the tasks for one folder's files to arrive in different runs.
    """
    requests_table = warehouse.table(REQUESTED_FILES)
    with Scratch(warehouse.spark) as scratch:
        track_messages = deliveries.filter(col("topic") == messages.TRACK_TOPIC)
        decoded = scratch.save(messages.decode_unique_messages(track_messages))
        messages.store_dead_letters(decoded, warehouse)
        tasks = messages.filter_valid_tasks(decoded, messages.TRACK_TOPIC)
        tasks = with_partition_columns(tasks.withColumn("file_path", col("blob_path")))
        days = partition_values(tasks, "dt")
        files = post_landing.files(days)
        _report_missing_files(anti_join(tasks, files, ["file_path"]), warehouse)
        batch_requests = tasks.select(*REQUESTED_FILES.columns).dropna().distinct()
        requests_table.append(
            anti_join(batch_requests, requests_table.read(days), ["file_path"])
        )
        requested_files = semi_join(requests_table.read(days), tasks, FOLDER_KEY)
        land_tracks(
            files.join(requested_files, "file_path", "left_semi"),
            catalog,
            track_landing,
        )


def rebuild_missing_tasks(deliveries: DataFrame, landings: Landings) -> DataFrame:
    """Build a track task for each post file that has pending lookups but no valid task.

    Otherwise, a lost or corrupted message would mean its posts are never looked up.
    """
    track_messages = deliveries.filter(col("topic") == messages.TRACK_TOPIC)
    queued_tasks = messages.filter_valid_tasks(
        messages.decode_unique_messages(track_messages), messages.TRACK_TOPIC
    )
    pending_files = (
        _find_pending_lookups(landings)
        .selectExpr(*FOLDER_KEY, "file_path AS blob_path")
        .distinct()
    )
    missing_tasks = anti_join(pending_files, queued_tasks, ["blob_path"])
    return missing_tasks.withColumn(
        "payload", messages.encode_track_task_payload(col("blob_path"), col("sub"))
    )


def land_tracks(
    post_files: DataFrame, catalog: Catalog, landing: FolderLanding
) -> None:
    """Overwrite the track folders for these post files with one line per post, matched or not."""
    posts = parse_lines(post_files, POSTS).filter("reason IS NULL")
    _land_lookups(posts, post_files.filter("dt IS NOT NULL"), catalog, landing)


def process_pending_lookups(
    landings: Landings, catalog: Catalog, landing: FolderLanding, days: Days = None
) -> None:
    """Look up landed posts with no track line and write the results to a separate landing zone."""
    with Scratch(landing.spark) as scratch:
        posts = scratch.save(_find_pending_lookups(landings, days))
        _land_lookups(
            posts, posts.select(*FOLDER_KEY, "file_path").distinct(), catalog, landing
        )


def cast_to_track_lines(track_details: DataFrame) -> DataFrame:
    """Cast flattened track rows to the column types of the landing schema."""
    return track_details.withColumns(
        {
            "supporting_artists": array_join("supporting_artists", ", "),
            "track_popularity": col("track_popularity").cast("double"),
            "duration_ms": col("duration_ms").cast("double"),
        }
    )


def _find_pending_lookups(landings: Landings, days: Days = None) -> DataFrame:
    join_keys = [*FOLDER_KEY, "post_id"]
    posts = parse_lines(landings.posts.files(days), POSTS).filter("reason IS NULL")
    songs = posts.select(*join_keys, "file_path", "line_no", "artist", "track")
    return anti_join(songs, read_rows(landings.tracks.files(days), TRACKS), join_keys)


def _land_lookups(
    posts: DataFrame, files: DataFrame, catalog: Catalog, landing: FolderLanding
) -> None:
    """Write each post's track, using the smallest id if duplicate lines match different tracks."""
    # Distribute a large folder across tasks by source file, splitting oversized files further.
    part_id = expr(f"xxhash64(file_path) ^ (line_no div {LINES_PER_FILE})")
    lookups = (
        look_up_tracks(posts, catalog.tracks)
        .groupBy(*FOLDER_KEY, "post_id")
        .agg(F.min("track_id").alias("track_id"), F.min(part_id).alias("part"))
    )
    lines = join_lookup(
        lookups, cast_to_track_lines(build_track_dimension(catalog)), ["track_id"]
    )
    expected_parts = files.withColumn("part", xxhash64("file_path"))
    landing.land(lines, TRACK_LINE, order="post_id", due=expected_parts)


def _report_missing_files(tasks: DataFrame, warehouse: Warehouse) -> None:
    table = warehouse.table(TASKS_WITHOUT_FILE)
    tasks_with_date = tasks.withColumn("dt", utc_date("published_at"))
    if missing_count := table.insert_new(tasks_with_date, ["message_id"]).rows:
        log.warning("%d tasks name no post file, see %s", missing_count, table.path)
