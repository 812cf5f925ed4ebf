"""Build each community's daily listing from the raw fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last

from songtide.functions.dates import utc_date
from songtide.functions.titles import extract_artist_and_track
from songtide.operators.joins import join_lookup
from songtide.operators.projection import with_columns_no_pushdown
from songtide.operators.ranking import first_per_group, with_row_number, top_per_group
from songtide.schemas import FOLDER_KEY
from songtide.sources.scratch import Scratch

_LISTING_ORDER = ["list_rank", "post_id"]
_COLUMNS = [*FOLDER_KEY, "place", "post_id", "title", "score", "upvote_ratio"]


def get_top_posts(listings: DataFrame, count: int = 100) -> DataFrame:
    """Return the top ``count`` posts of each daily listing."""
    posts = _deduplicate_listed_posts(listings, _get_latest_fetches(listings))
    return top_per_group(posts, FOLDER_KEY, _LISTING_ORDER, count).select(*_COLUMNS)


def get_requested_posts(
    listings: DataFrame, tasks: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the top ``post_count`` posts for each task, given one task per date and community.

    A task may request millions of posts, so row numbers are assigned in blocks.
    """
    fetches = _get_latest_fetches(listings).join(
        tasks.select(*FOLDER_KEY, "post_count"), FOLDER_KEY
    )
    ranked = with_row_number(
        _deduplicate_listed_posts(listings, fetches),
        FOLDER_KEY,
        _LISTING_ORDER,
        "place",
        scratch,
    )
    return ranked.filter("place <= post_count").select(*_COLUMNS)


def parse_titles(listings: DataFrame) -> DataFrame:
    """Return each post's distinct titles with the parsed artist and track."""
    titles = listings.select("post_id", "title").dropna(subset="title").distinct()
    return titles.withColumns(extract_artist_and_track(col("title")))


def extract_songs(listings: DataFrame) -> DataFrame:
    """Return the distinct (artist, track) pairs from titles that contain both."""
    titles = listings.select("title").distinct()
    return (
        with_columns_no_pushdown(titles, **extract_artist_and_track(col("title")))
        .drop("title")
        .dropna()
        .distinct()
    )


def _get_latest_fetches(listings: DataFrame) -> DataFrame:
    """Return the latest fetch per date and community, which fully supersedes earlier ones."""
    by_day = listings.groupBy(utc_date("fetched_at").alias("dt"), "sub")
    return by_day.agg(F.max("fetched_at").alias("fetched_at"))


def _deduplicate_listed_posts(listings: DataFrame, fetches: DataFrame) -> DataFrame:
    """Deduplicate the posts in each given fetch, as pagination can repeat a post at another rank."""
    order = [
        "list_rank",
        desc_nulls_last("score"),
        asc_nulls_last("title"),
        asc_nulls_last("upvote_ratio"),
    ]
    fetch_key = ["sub", "fetched_at"]
    fetched_posts = join_lookup(listings, fetches, fetch_key, "inner")
    return first_per_group(fetched_posts, [*fetch_key, "post_id"], order)
