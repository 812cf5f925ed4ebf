"""Post ingestion: select each requested listing's top posts, parse titles and write the files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from songtide.functions.dates import Days, is_in_date_range, utc_date
from songtide.functions.numbers import all_finite
from songtide.functions.text import single_line
from songtide.functions.titles import extract_artist_and_track
from songtide.ingest import messages
from songtide.ingest.listings import get_requested_posts
from songtide.schemas import FOLDER_KEY, POST_LINE
from songtide.sources.landing import LINES_PER_FILE, FolderLanding
from songtide.sources.scratch import Scratch
from songtide.sources.tables import TableSpec, Warehouse, partition_values

REJECTED_POSTS = TableSpec(
    "rejected_posts",
    {
        "dt": "date",
        "sub": "string",
        "post_id": "string",
        "title": "string",
        "score": "bigint",
        "upvote_ratio": "double",
        "reason": "string",
    },
    partition="dt",
)
ANSWERED_POST_TASKS = TableSpec(
    "answered_post_tasks",
    {
        "dt": "date",
        "sub": "string",
        "published_at": "timestamp",
        "message_id": "bigint",
        "post_count": "bigint",
    },
    partition="dt",
)
TRACK_TASK_OUTBOX = TableSpec(
    "track_task_outbox",
    {"dt": "date", "sub": "string", "blob_path": "string", "payload": "string"},
    partition="dt",
)


def process_post_tasks(
    deliveries: DataFrame,
    listings: DataFrame,
    landing: FolderLanding,
    warehouse: Warehouse,
) -> None:
    """Write the requested posts to the landing zone and queue a track lookup for each file.

    Each folder holds the output of the latest task for its day and community. Tasks are marked
    completed last, so an interrupted run can simply be retried. After a successful run,
    redelivered and superseded tasks are no-ops.
    """
    completed_table = warehouse.table(ANSWERED_POST_TASKS)
    with Scratch(warehouse.spark) as scratch:
        decoded = scratch.save(messages.decode_unique_messages(deliveries))
        messages.store_dead_letters(decoded, warehouse)
        tasks = messages.filter_valid_tasks(decoded, messages.POST_TOPIC)
        tasks = tasks.withColumn("dt", utc_date("published_at"))
        days = partition_values(tasks, "dt")
        tasks = scratch.save(_find_pending_tasks(tasks, completed_table.read(days)))
        if tasks.isEmpty():
            return
        listings_in_range = listings.filter(
            is_in_date_range("fetched_at", days[0], days[-1])
        )
        land_posts(tasks, listings_in_range, landing, warehouse)
        queue_track_tasks(tasks, days, landing, warehouse)
        completed_table.append(tasks)


def land_posts(
    tasks: DataFrame, listings: DataFrame, landing: FolderLanding, warehouse: Warehouse
) -> None:
    """Overwrite each task's folder with its posts, quarantining any missing a required value."""
    with Scratch(warehouse.spark) as scratch:
        posts = scratch.save(get_requested_posts(listings, tasks, scratch))
        posts = posts.withColumn("reason", _rejection_reason())
        rejected = posts.filter("reason IS NOT NULL")
        warehouse.table(REJECTED_POSTS).insert_new(
            rejected, [*FOLDER_KEY, "post_id", "reason"]
        )
        lines = (
            posts.filter("reason IS NULL")
            .withColumns({"title": single_line("title"), "subreddit": col("sub")})
            .withColumns(extract_artist_and_track(col("title")))
            .withColumn("part", expr(f"(place - 1) div {LINES_PER_FILE}"))
        )
        landing.land(
            lines, POST_LINE, order="place", due=tasks.withColumn("part", lit(0))
        )


def queue_track_tasks(
    tasks: DataFrame, days: Days, landing: FolderLanding, warehouse: Warehouse
) -> None:
    """Queue one track task per file in the tasks' folders, replacing their old outbox entries."""
    landed_files = landing.files(days).join(tasks, FOLDER_KEY, "left_semi")
    payload = messages.encode_track_task_payload(col("file_path"), col("sub"))
    track_tasks = landed_files.withColumns(
        {"blob_path": col("file_path"), "payload": payload}
    )
    warehouse.table(TRACK_TASK_OUTBOX).upsert(track_tasks, FOLDER_KEY)


def _find_pending_tasks(tasks: DataFrame, completed_tasks: DataFrame) -> DataFrame:
    """Return the latest task for each folder, unless it is already completed."""
    columns = list(ANSWERED_POST_TASKS.columns)
    all_tasks = tasks.select(*columns, lit(False).alias("done")).unionByName(
        completed_tasks.withColumn("done", lit(True))
    )
    latest_task = F.max(struct("published_at", "message_id", "done", "post_count"))
    return (
        all_tasks.groupBy(*FOLDER_KEY)
        .agg(latest_task.alias("task"))
        .filter("NOT task.done")
        .select(*FOLDER_KEY, "task.*")
        .select(*columns)
    )


def _rejection_reason() -> Column:
    return (
        when(col("post_id") == "", "no_post_id")
        .when(expr("coalesce(title, '') = ''"), "no_title")
        .when(col("score").isNull(), "no_score")
        .when(~all_finite("upvote_ratio"), "no_upvote_ratio")
    )
