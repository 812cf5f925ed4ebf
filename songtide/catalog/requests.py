"""Plan deduplicated requests to the catalog service."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    format_string,
    lit,
    max_by,
    posexplode,
    sort_array,
    split,
    struct,
)

from songtide.catalog.responses import flatten_details, parse_search_responses
from songtide.operators.joins import anti_join
from songtide.operators.ranking import with_row_number
from songtide.schemas import FEATURES, FOLDER_KEY
from songtide.sources.scratch import Scratch
from songtide.sources.tables import TableSpec, Warehouse

# The service's search query format (track, artist) and its maximum number of ids per request.
SEARCH_FORMAT = "track:%s%%20artist:%s"
BATCH_SIZE = 50

DETAIL_REQUESTS = TableSpec(
    "detail_requests",
    {"dt": "date", "batch_no": "bigint", "id_list": "string"},
    partition="dt",
)


def find_pending_searches(
    posts: DataFrame, tracks: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return the searches needed for landed posts with no track record, with any cached hit."""
    parsed_posts = posts.dropna(subset=["artist", "track"])
    pending_posts = anti_join(parsed_posts, tracks, [*FOLDER_KEY, "post_id"])
    searches = pending_posts.groupBy(
        format_string(SEARCH_FORMAT, "track", "artist").alias("search_text")
    ).agg(count_distinct("post_id").alias("posts"), F.min("dt").alias("first_dt"))
    cached_hits = (
        parse_search_responses(responses)
        .filter("outcome = 'found'")
        .groupBy("search_text")
        .agg(
            max_by("track_id", struct("requested_at", "request_id")).alias(
                "cached_track_id"
            )
        )
    )
    return searches.join(cached_hits, "search_text", "left")


def find_missing_details(responses: DataFrame) -> DataFrame:
    """Find requested tracks whose details or audio features were never returned."""
    requested = responses.select(
        "requested_at", explode(split("track_ids", ",")).alias("track_id")
    )
    returned = flatten_details(responses).select(
        "track_id", coalesce(*FEATURES).isNotNull().alias("is_measured")
    )
    return (
        requested.unionByName(returned, allowMissingColumns=True)
        .filter("track_id != ''")
        .groupBy("track_id")
        .agg(
            count("requested_at").alias("attempts"),
            F.max("requested_at").alias("last_requested_at"),
            bool_or("is_measured").alias("is_measured"),
        )
        .filter("attempts > 0 AND is_measured IS NOT TRUE")
        .withColumn("missing", expr("IF(is_measured IS NULL, 'details', 'features')"))
        .drop("is_measured")
    )


def build_detail_batches(
    df: DataFrame, scratch: Scratch, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Group distinct track ids into comma-separated batches; only the last may be partial."""
    ids = (
        df.filter("track_id != '' AND NOT contains(track_id, ',')")
        .select("track_id")
        .distinct()
    )
    return (
        with_row_number(ids, [], ["track_id"], "position", scratch)
        .groupBy(expr(f"(position - 1) div {batch_size} + 1").alias("batch_no"))
        .agg(array_join(sort_array(collect_list("track_id")), ",").alias("id_list"))
    )


def queue_detail_requests(df: DataFrame, warehouse: Warehouse, day: date) -> None:
    """Write the day's detail requests, one row per batch."""
    with Scratch(warehouse.spark) as scratch:
        batches = build_detail_batches(df, scratch).withColumn("dt", lit(day))
        warehouse.table(DETAIL_REQUESTS).overwrite(batches)


def explode_batches(batches: DataFrame) -> DataFrame:
    """Return one row per track with its batch and slot, used to match responses to requests."""
    exploded_ids = posexplode(split("id_list", ",")).alias("index", "track_id")
    return batches.select("*", exploded_ids).selectExpr(
        "track_id", "batch_no", "index + 1 AS slot", "id_list"
    )
