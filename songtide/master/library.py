"""Incrementally maintain the library of all matched tracks.

Distinct counts are not additive across merges, so a second table stores the distinct posts,
subreddits and days for each track. All other aggregates are a minimum or maximum, which makes
merges idempotent and order-independent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod, struct, xxhash64

from songtide.sources.scratch import Scratch
from songtide.sources.tables import TableSpec, Warehouse, partition_values

# A track's hash bucket must be stable, so do not change this for an existing library.
NUM_BUCKETS = 8

_DISTINCT_COUNT_EXPRS = {
    "posts": "post_id",
    "communities": "subreddit",
    "days_listed": "string(_meta_dt)",
}

LIBRARY = TableSpec(
    "track_library",
    {
        "track_id": "string",
        "track_name": "string",
        "artist_name": "string",
        "first_dt": "date",
        "last_dt": "date",
        "first_community": "string",
        **dict.fromkeys(_DISTINCT_COUNT_EXPRS, "bigint"),
        "best_score": "bigint",
        "bucket": "int",
    },
    partition="bucket",
)
SIGHTINGS = TableSpec(
    "track_sightings",
    {"track_id": "string", "kind": "string", "member": "string", "bucket": "int"},
    partition="bucket",
)


def read_library(warehouse: Warehouse) -> DataFrame:
    """Return one row per track with its latest names and cumulative statistics."""
    return warehouse.table(LIBRARY).read().drop("bucket")


def merge_into_library(rows: DataFrame, warehouse: Warehouse) -> None:
    """Merge master rows into the library, recounting and upserting only the affected tracks."""
    library = warehouse.table(LIBRARY)
    sightings = warehouse.table(SIGHTINGS)
    matched = rows.filter("track_id IS NOT NULL").withColumn(
        "bucket", pmod(xxhash64("track_id"), lit(NUM_BUCKETS)).cast("int")
    )
    with Scratch(warehouse.spark) as scratch:
        entries = scratch.save(_merge_entries(_to_library_entries(matched)))
        buckets = partition_values(entries, "bucket")

        def read_sightings() -> DataFrame:
            return sightings.read(buckets).join(entries, "track_id", "left_semi")

        incoming = _build_sightings(matched).distinct()
        sightings.append(
            incoming.join(read_sightings(), list(SIGHTINGS.columns), "left_anti")
        )
        count_exprs = [
            count_if(col("kind") == kind).alias(kind) for kind in _DISTINCT_COUNT_EXPRS
        ]
        counts = read_sightings().groupBy("track_id").agg(*count_exprs)
        library.upsert(
            entries.drop(*_DISTINCT_COUNT_EXPRS).join(counts, "track_id"),
            ["track_id"],
            _merge_entries,
        )


def _build_sightings(matched: DataFrame) -> DataFrame:
    wide_rows = matched.selectExpr(
        "track_id",
        "bucket",
        *[f"{expr} AS {kind}" for kind, expr in _DISTINCT_COUNT_EXPRS.items()],
    )
    return wide_rows.unpivot(
        ["track_id", "bucket"], list(_DISTINCT_COUNT_EXPRS), "kind", "member"
    )


def _to_library_entries(matched: DataFrame) -> DataFrame:
    """Convert each master row to an unaggregated library entry."""
    return matched.selectExpr(
        "track_id",
        "bucket",
        "track_name",
        "artist_name",
        "_meta_dt AS first_dt",
        "_meta_dt AS last_dt",
        "subreddit AS first_community",
        "score AS best_score",
        *[f"1L AS {kind}" for kind in _DISTINCT_COUNT_EXPRS],
    )


def _merge_entries(entries: DataFrame) -> DataFrame:
    """Aggregate to one entry per track. Counts never decrease, so the maximum is the latest."""
    latest_names = F.expr(
        "min(struct(-unix_date(last_dt), track_name IS NULL, track_name, "
        "artist_name IS NULL, artist_name, last_dt))"
    )
    return (
        entries.groupBy("track_id")
        .agg(
            latest_names.alias("latest"),
            F.min(struct("first_dt", "first_community")).alias("debut"),
            *[
                F.max(name).alias(name)
                for name in ("best_score", "bucket", *_DISTINCT_COUNT_EXPRS)
            ],
        )
        .select(
            "*", "latest.track_name", "latest.artist_name", "latest.last_dt", "debut.*"
        )
        .drop("latest", "debut")
    )
