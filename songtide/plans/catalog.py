"""Plans for catalog lookups and for processing the catalog's request and response logs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from songtide.catalog import (
    dimension,
    fuzzy,
    lookup,
    requests,
    rereleases,
    responses,
    search,
)
from songtide.ingest.listings import extract_songs
from songtide.plans.sandbox import resolve_warehouse
from songtide.sources.dataset import DataSet
from songtide.sources.records import POSTS, TRACKS, read_rows


def catalog_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best catalog match for each artist and track parsed from a listing title."""
    data = DataSet(spark, data_dir)
    return lookup.look_up_tracks(
        extract_songs(data.read("hot_listings")), data.read("catalog_tracks")
    )


def track_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalise the catalog and its audio features into one row per track."""
    return dimension.build_track_dimension(DataSet(spark, data_dir).catalog())


def catalog_rerelease_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each track to the canonical release of its recording."""
    return rereleases.group_rereleases(DataSet(spark, data_dir).read("catalog_tracks"))


def fuzzy_catalog_match(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Find the closest catalog track within edit distance ``max_edits`` of each unmatched song."""
    data = DataSet(spark, data_dir)
    return fuzzy.find_fuzzy_matches(
        data.read("post_master"), data.read("catalog_tracks"), max_edits
    )


def catalog_relevance_search(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return the top catalog tracks by text relevance for each unmatched title."""
    data = DataSet(spark, data_dir)
    titles = search.get_unmatched_titles(data.read("post_master"))
    return search.search(titles, data.read("catalog_tracks"), count)


def search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending searches for landed posts, with any hit from an earlier search."""
    data = DataSet(spark, data_dir)
    post_landing, track_landing = data.landings()
    return requests.find_pending_searches(
        read_rows(post_landing.files(), POSTS),
        read_rows(track_landing.files(), TRACKS),
        data.read("search_responses"),
    )


def search_top_hit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged search's outcome (hit, miss or failure) and its top track, if any."""
    hits = responses.parse_search_responses(
        DataSet(spark, data_dir).read("search_responses")
    )
    return hits.select("request_id", "track_id", "error_status", "outcome")


def detail_request_batches(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2024, 4, 1),
    warehouse: str | None = None,
) -> DataFrame:
    """Queue a day's detail requests for all known tracks, and return their batch positions."""
    target_warehouse = resolve_warehouse(spark, warehouse)
    requests.queue_detail_requests(
        DataSet(spark, data_dir).read("post_master"), target_warehouse, day
    )
    return requests.explode_batches(
        target_warehouse.table(requests.DETAIL_REQUESTS).read([day])
    )


def detail_response_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the logged detail responses into one row per returned track."""
    detail_responses = DataSet(spark, data_dir).read("detail_responses")
    return responses.flatten_details(detail_responses).drop("requested_at")


def detail_retry_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tracks to retry because their details or features are missing from all responses."""
    return requests.find_missing_details(
        DataSet(spark, data_dir).read("detail_responses")
    )
