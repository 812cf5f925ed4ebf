"""Task queue messages. Post tasks request a community's posts; track tasks, a file's lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, when

from songtide.functions import payloads
from songtide.functions.dates import utc_date
from songtide.operators.projection import with_columns_no_pushdown
from songtide.schemas import POST_TASK, TASK_MESSAGES
from songtide.sources.tables import TableSpec, Warehouse

# Topic names and track task payload keys must match those used by the queue's other clients.
POST_TOPIC = "post_tasks"
TRACK_TOPIC = "track_tasks"
FILE_KEY = "reddit_blob"
COMMUNITY_KEY = "subreddit"

DEAD_LETTERS = TableSpec(
    "dead_letters", {**TASK_MESSAGES, "status": "string", "dt": "date"}, partition="dt"
)


def decode(messages: DataFrame) -> DataFrame:
    """Add ``status`` and the task fields to each message. Stateless, so it supports streaming.

    The status is ``other_topic``, ``undecodable``, ``incomplete`` or ``valid``.
    """
    is_post = col("topic") == POST_TOPIC
    is_track = col("topic") == TRACK_TOPIC

    def extract_text(matches_topic: Column, key: str) -> Column:
        return when(matches_topic, payloads.json_text("task", f"$.{key}"))

    task_fields = {
        "sub": coalesce(
            extract_text(is_post, "sub"), extract_text(is_track, COMMUNITY_KEY)
        ),
        "playlist": extract_text(is_post, "playlist"),
        "uri": extract_text(is_post, "uri"),
        "post_count": when(is_post, payloads.json_integer("task", "$.post_count")),
        "blob_path": extract_text(is_track, FILE_KEY),
    }
    status = (
        when(~(is_post | is_track), "other_topic")
        .when(col("task").isNull(), "undecodable")
        .when(expr("sub != '' AND (post_count >= 0 OR blob_path != '')"), "valid")
        .otherwise("incomplete")
    )
    text_df = with_columns_no_pushdown(
        messages, task_text=payloads.payload_text(col("payload"))
    )
    task_schema = dict.fromkeys([*POST_TASK, FILE_KEY, COMMUNITY_KEY])
    return (
        payloads.with_json_object(text_df, "task", col("task_text"), task_schema)
        .withColumns(task_fields)
        .select(*messages.columns, status.alias("status"), *task_fields)
    )


def decode_unique_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate and decode messages, recording each one's delivery count in ``deliveries``."""
    return decode(messages.groupBy(*TASK_MESSAGES).agg(count("*").alias("deliveries")))


def filter_valid_tasks(decoded: DataFrame, topic: str) -> DataFrame:
    """Return the valid messages for the given topic."""
    return decoded.filter((col("topic") == topic) & (col("status") == "valid"))


def store_dead_letters(decoded: DataFrame, warehouse: Warehouse) -> None:
    """Write each invalid message and its payload to the dead-letter table once, for inspection."""
    invalid_messages = decoded.filter("status IN ('undecodable', 'incomplete')")
    dead_letters = invalid_messages.withColumn("dt", utc_date("published_at"))
    warehouse.table(DEAD_LETTERS).insert_new(dead_letters, ["message_id"])


def encode_track_task_payload(file_path: Column, community: Column) -> Column:
    """Encode the payload that requests a track lookup for a landed post file."""
    return payloads.encode_payload(
        file_path.alias(FILE_KEY), community.alias(COMMUNITY_KEY)
    )
