"""Streaming monitors for the task queues, listings and landing zones. Late data is never dropped.

Only the landing monitor keeps streaming state, with one row per folder. State for posts and
messages would grow without bound, so each of their micro-batches is aggregated independently and
merged into a table, reading only the affected date or bucket partitions.
"""

from __future__ import annotations

from datetime import time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    greatest,
    lit,
    struct,
    trunc,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from songtide.functions.dates import is_on_days, utc_date, utc_hour, utc_instant
from songtide.functions.numbers import descending_sort_key
from songtide.functions.text import match_key
from songtide.functions.titles import extract_artist
from songtide.ingest.messages import decode_unique_messages
from songtide.operators.projection import with_columns_no_pushdown
from songtide.schemas import FOLDER_KEY
from songtide.sources.landing import CombinedLanding, Landings
from songtide.sources.tables import TableSpec, Warehouse
from songtide.streaming.runner import start_stream

# Start time of the daily load, in UTC.
LOAD_TIME = time(1, 30)
# A post must always hash to the same bucket, so do not change this for an existing table.
POST_BUCKETS = 16

MESSAGE_DELIVERIES = TableSpec(
    "message_deliveries",
    {
        "batch_no": "bigint",
        "message_id": "bigint",
        "topic": "string",
        "published_at": "timestamp",
        "status": "string",
        "deliveries": "bigint",
        "dt": "date",
    },
    partition="dt",
)
MESSAGE_HEALTH = TableSpec(
    "message_health",
    {
        "topic": "string",
        "hour_start": "timestamp",
        "deliveries": "bigint",
        "messages": "bigint",
        "redeliveries": "bigint",
        "undecodable": "bigint",
        "incomplete": "bigint",
        "dt": "date",
    },
    partition="dt",
)
POST_STATE = TableSpec(
    "post_state",
    {
        "post_id": "string",
        "sub": "string",
        "first_seen": "timestamp",
        "last_seen": "timestamp",
        "best_rank": "bigint",
        "peak_score": "bigint",
        "last_rank": "bigint",
        "last_score": "bigint",
        "bucket": "int",
    },
    partition="bucket",
)
LANDING_READINESS = TableSpec(
    "landing_readiness",
    {
        "dt": "date",
        "sub": "string",
        "posts_at": "timestamp",
        "tracks_at": "timestamp",
        "lookup_seconds": "double",
        "status": "string",
        "month": "date",
    },
    partition="month",
)
ARTIST_MENTIONS = TableSpec(
    "artist_mentions",
    {"dt": "date", "artist": "string", "post_id": "string", "sub": "string"},
    partition="dt",
)
ARTIST_BUZZ = TableSpec(
    "artist_buzz",
    {
        "window_start": "date",
        "artist": "string",
        "posts": "bigint",
        "communities": "bigint",
    },
    partition="window_start",
)


def watch_messages(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Count deliveries, redeliveries and invalid messages per topic and publish hour."""
    delivery_log = warehouse.table(MESSAGE_DELIVERIES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deliveries_df = decode_unique_messages(batch_df).withColumns(
            {"batch_no": lit(batch_id).cast("bigint"), "dt": utc_date("published_at")}
        )
        if days := delivery_log.insert_new(
            deliveries_df, ["batch_no", "message_id"]
        ).partitions:
            warehouse.table(MESSAGE_HEALTH).overwrite(
                _aggregate_hourly_health(delivery_log.read(days))
            )

    return start_stream(messages, process_batch, warehouse, MESSAGE_HEALTH.name, every)


def watch_posts(
    listings: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    buckets: int = POST_BUCKETS,
) -> StreamingQuery:
    """Track each post's best rank and peak score, along with its latest rank and score.

    Every aggregate is a min or max, so merging batches is idempotent and order-independent.
    """
    observations_df = listings.selectExpr(
        "post_id",
        "sub",
        *[f"fetched_at AS {name}" for name in ("first_seen", "last_seen")],
        *[f"list_rank AS {name}" for name in ("best_rank", "last_rank")],
        *[f"score AS {name}" for name in ("peak_score", "last_score")],
        f"int(pmod(xxhash64(post_id), {buckets})) AS bucket",
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        warehouse.table(POST_STATE).upsert(
            _merge_post_states(batch_df), ["post_id"], _merge_post_states
        )

    return start_stream(
        observations_df, process_batch, warehouse, POST_STATE.name, every
    )


def watch_landings(
    landings: Landings,
    warehouse: Warehouse,
    every: str | None = None,
    load_time: time = LOAD_TIME,
) -> StreamingQuery:
    """Report whether each folder's post and track files both arrived in time for the daily load."""
    posts_df = landings.posts.arrivals().selectExpr(
        *FOLDER_KEY, "written_at AS posts_at"
    )
    tracks_df = landings.tracks.arrivals().selectExpr(
        *FOLDER_KEY, "written_at AS tracks_at"
    )
    status = (
        when(col("posts_at").isNull(), "no_posts")
        .when(col("tracks_at").isNull(), "no_tracks")
        .when(
            greatest("posts_at", "tracks_at") <= utc_instant("dt", load_time), "ready"
        )
        .otherwise("late")
    )
    latency = (unix_micros("tracks_at") - unix_micros("posts_at")) / 1_000_000
    readiness_df = (
        posts_df.unionByName(tracks_df, allowMissingColumns=True)
        .filter("dt IS NOT NULL")
        .groupBy(*FOLDER_KEY)
        .agg(F.max("posts_at").alias("posts_at"), F.max("tracks_at").alias("tracks_at"))
        .withColumns(
            {"lookup_seconds": latency, "status": status, "month": trunc("dt", "month")}
        )
    )

    def process_batch(changed_df: DataFrame, _batch_id: int) -> None:
        resolved_df = CombinedLanding(*landings).with_full_names(changed_df)
        warehouse.table(LANDING_READINESS).upsert(resolved_df, FOLDER_KEY)

    return start_stream(
        readiness_df, process_batch, warehouse, LANDING_READINESS.name, every
    )


def watch_artists(
    listings: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    window_days: int = 3,
) -> StreamingQuery:
    """Count distinct posts and communities mentioning each artist over windows that slide daily."""
    mentions_table = warehouse.table(ARTIST_MENTIONS)
    columns = list(ARTIST_MENTIONS.columns)
    offsets = [timedelta(days=offset) for offset in range(window_days)]

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        parsed_df = with_columns_no_pushdown(
            batch_df, artist=match_key(extract_artist(col("title")))
        )
        mentions_df = (
            parsed_df.withColumn("dt", utc_date("fetched_at"))
            .select(*columns)
            .dropna()
            .distinct()
        )
        days = mentions_table.insert_new(mentions_df, columns).partitions
        if start_dates := {day - offset for day in days for offset in offsets}:
            counts_df = (
                mentions_table.read(
                    {start + offset for start in start_dates for offset in offsets}
                )
                .selectExpr(
                    "*",
                    f"explode(sequence(dt - {window_days - 1}, dt)) AS window_start",
                )
                .filter(is_on_days("window_start", start_dates))
                .groupBy("window_start", "artist")
                .agg(
                    count_distinct("post_id").alias("posts"),
                    count_distinct("sub").alias("communities"),
                )
            )
            warehouse.table(ARTIST_BUZZ).overwrite(counts_df)

    return start_stream(listings, process_batch, warehouse, ARTIST_BUZZ.name, every)


def _merge_post_states(states: DataFrame) -> DataFrame:
    """Merge state records into one row per post."""
    latest_first_key = struct(
        -unix_micros("last_seen"),
        "last_rank",
        descending_sort_key(col("last_score")),
        "sub",
        "last_score",
    )
    merged_df = states.groupBy("post_id", "bucket").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min("best_rank").alias("best_rank"),
        F.max("peak_score").alias("peak_score"),
        F.min(latest_first_key).alias("newest"),
    )
    return merged_df.select("*", "newest.*")


def _aggregate_hourly_health(deliveries_df: DataFrame) -> DataFrame:
    group_keys = ["dt", "topic", "hour_start"]
    return (
        deliveries_df.withColumn("hour_start", utc_hour("published_at"))
        .groupBy(*group_keys, "message_id", "status")
        .agg(F.sum("deliveries").alias("deliveries"))
        .groupBy(*group_keys)
        .agg(
            F.sum("deliveries").alias("deliveries"),
            count("*").alias("messages"),
            expr("sum(deliveries - 1) AS redeliveries"),
            expr("count_if(status = 'undecodable') AS undecodable"),
            expr("count_if(status = 'incomplete') AS incomplete"),
        )
    )
