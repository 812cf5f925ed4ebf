"""Repair data quality issues left in the master table by earlier loads.

Each repair rewrites only the daily partitions with changed rows and returns a report of the
changes. Repairs are idempotent, except for ``repair_quotes``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    sha2,
    struct,
    to_json,
    trunc,
    when,
)

from songtide.catalog.dimension import build_track_dimension
from songtide.catalog.lookup import SONG_KEY, select_preferred_releases, with_song_key
from songtide.catalog.loose import TITLE_KEY, find_loose_matches
from songtide.functions.dates import is_on_days
from songtide.functions.numbers import round_to_seconds
from songtide.functions.text import is_csv_quoted, unquote
from songtide.master.snapshots import (
    apply_corrections,
    compute_flag_corrections,
    upsert_snapshots,
)
from songtide.master.staging import TRACK_COLUMNS, get_dedup_order
from songtide.operators.joins import join_lookup, semi_join, split_by_bloom_filter
from songtide.operators.ranking import first_per_group
from songtide.schemas import FUZZY_MATCH_COLUMNS, MASTER_FLAGS, MASTER_KEY, MASTER_ROW
from songtide.sources.dataset import Catalog
from songtide.sources.scratch import Scratch, materialise
from songtide.sources.tables import FILE_COLUMN, TableSpec, Table, partition_values

QUOTABLE_COLUMNS = (
    "title",
    "parsed_artist",
    "parsed_track",
    "track_name",
    "album_name",
)

# Identical rows are stored once with a copy count. Removals are rare, so partition by month.
REMOVED_ROWS = TableSpec(
    "removed_master_rows",
    {**MASTER_ROW, "copies": "bigint", "row_hash": "string", "month": "date"},
    partition="month",
)

_IS_INCOMPLETE = (
    "track_id IS NOT NULL AND (liveness IS NULL OR track_duration_seconds IS NULL)"
)
_IS_UNMATCHED = (
    "NOT is_found AND parsed_artist IS NOT NULL AND parsed_track IS NOT NULL"
)


def count_pending_repairs(master: DataFrame, catalog: Catalog) -> DataFrame:
    """Count the rows each repair would change per stored day. A count is 0 after its repair."""
    is_quoted = reduce(or_, [is_csv_quoted(col(name)) for name in QUOTABLE_COLUMNS])
    count_exprs = {"stored_rows": count("*"), "quoted_rows": count_if(is_quoted)}
    daily_counts = (
        master.groupBy(*MASTER_KEY)
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
        .groupBy("_meta_dt")
        .agg(
            *[F.sum(name).alias(name) for name in count_exprs],
            F.expr("sum(stored_rows - 1) AS surplus_rows"),
        )
    )
    fillable = _fill_missing_features(
        master.filter(_IS_INCOMPLETE), catalog.features
    ).filter("was_filled")
    unmatched = with_song_key(
        master.filter(_IS_UNMATCHED), "parsed_artist", "parsed_track"
    )
    matchable = semi_join(
        unmatched, select_preferred_releases(catalog.tracks), SONG_KEY
    )
    misflagged = compute_flag_corrections(master.withColumn(FILE_COLUMN, lit("any")))
    pending_counts = {
        "fillable_rows": fillable.groupBy("_meta_dt").count(),
        "matchable_rows": matchable.groupBy("_meta_dt").count(),
        "misflagged_rows": misflagged.groupBy("_meta_dt").sum("rows_changed"),
    }
    for name, counts in pending_counts.items():
        daily_counts = daily_counts.join(
            counts.toDF("_meta_dt", name), "_meta_dt", "left"
        )
    return daily_counts.fillna(0)


def repair_flags(master: Table) -> DataFrame:
    """Recompute the snapshot flags of all posts. Returns the corrected keys and their new flags."""
    existing = master.read_for_update(with_file=True)
    corrections = materialise(compute_flag_corrections(existing))
    if days := partition_values(corrections, "_meta_dt"):
        master.rewrite(
            apply_corrections(
                existing.filter(is_on_days("_meta_dt", days)), corrections
            )
        )
    rows_changed = F.sum("rows_changed").alias("rows_changed")
    return corrections.groupBy(*MASTER_KEY, *MASTER_FLAGS).agg(rows_changed)


def remove_duplicates(master: Table, archive: Table) -> DataFrame:
    """Deduplicate by key, keeping the top-ranked row and recomputing its post's flags.

    Removed rows are saved to ``archive``. Returns the duplicate keys with their ``copies``.
    """
    existing = master.read_for_update(with_file=True)
    copies = count("*").alias("copies")
    duplicate_keys = materialise(
        existing.groupBy(*MASTER_KEY).agg(copies).filter("copies > 1")
    )
    with Scratch(master.spark) as scratch:
        versions = scratch.save(
            semi_join(existing, duplicate_keys, MASTER_KEY)
            .groupBy(*MASTER_ROW, *FUZZY_MATCH_COLUMNS)
            .agg(copies)
            .withColumn(
                "row_hash",
                sha2(to_json(struct(*MASTER_ROW, *FUZZY_MATCH_COLUMNS)), 256),
            )
        )
        deduped = scratch.save(
            first_per_group(versions, MASTER_KEY, [*get_dedup_order(), "row_hash"])
        )
        duplicates = (
            versions.join(
                deduped.selectExpr("row_hash", "1 AS kept"), "row_hash", "left"
            )
            .withColumn("copies", F.expr("copies - coalesce(kept, 0)"))
            .withColumn("month", trunc("_meta_dt", "month"))
        )
        archive.insert_new(duplicates.filter("copies > 0"), ["row_hash"])
        upsert_snapshots(master, existing, deduped.drop("copies", "row_hash"))
    return duplicate_keys


def backfill_columns(master: Table, features: DataFrame) -> DataFrame:
    """Backfill missing liveness and duration from the audio features.

    Returns both values and a ``was_filled`` flag for every row that has a track.
    """
    fill_features = partial(_fill_missing_features, features=features)
    existing = master.read_for_update()
    matched = existing.filter("track_id IS NOT NULL")
    columns = ["track_id", "liveness", "track_duration_seconds", "was_filled"]
    report = materialise(fill_features(matched).select(*MASTER_KEY, *columns))
    _rewrite_changed_partitions(
        master, existing, report.filter("was_filled"), _IS_INCOMPLETE, fill_features
    )
    return report


def rematch(master: Table, catalog: Catalog) -> DataFrame:
    """Retry the catalog lookup for parsed but unmatched posts. Returns the newly matched rows."""
    existing = master.read_for_update()
    unmatched = with_song_key(
        existing.filter(_IS_UNMATCHED), "parsed_artist", "parsed_track"
    )
    matches = semi_join(
        select_preferred_releases(catalog.tracks), unmatched, SONG_KEY
    ).select(*SONG_KEY, "track_id")
    return _store_matches(master, existing, matches, SONG_KEY, catalog).selectExpr(
        *MASTER_ROW
    )


def fuzzy_match_posts(master: Table, catalog: Catalog) -> DataFrame:
    """Fuzzy-match parsed but unmatched posts by spelling, falling back to title tokens.

    Each match is stored with its ``match_method`` and ``match_score``, which persist until a load
    replaces the row. Returns the newly matched rows.
    """
    existing = master.read_for_update()
    matches = find_loose_matches(existing.filter(_IS_UNMATCHED), catalog.tracks)
    return _store_matches(master, existing, matches, TITLE_KEY, catalog)


def repair_quotes(master: Table) -> DataFrame:
    """Strip one layer of CSV quoting from the text columns. Returns the repaired values.

    Unlike the other repairs, this is not idempotent and should run only once: legitimately quoted
    text would lose another layer of quotes on each run.
    """
    quote_checks = {name: is_csv_quoted(col(name)) for name in QUOTABLE_COLUMNS}
    updates = {
        name: when(is_quoted, unquote(col(name))).otherwise(col(name))
        for name, is_quoted in quote_checks.items()
    }
    updates["values_fixed"] = sum(
        is_quoted.cast("int") for is_quoted in quote_checks.values()
    )
    repaired = master.read_for_update().withColumns(updates)
    report = materialise(
        repaired.filter("values_fixed > 0").select(*MASTER_KEY, *updates)
    )
    if days := partition_values(report, "_meta_dt"):
        master.rewrite(repaired.filter(is_on_days("_meta_dt", days)))
    return report


def _fill_missing_features(rows: DataFrame, features: DataFrame) -> DataFrame:
    """Fill null liveness and duration values, setting ``was_filled`` if either was filled."""
    feature_lookup = features.select(
        col("id").alias("track_id"),
        F.expr("nanvl(liveness, NULL) AS known_liveness"),
        round_to_seconds(col("duration_ms")).alias("known_seconds"),
    )
    was_filled = F.expr(
        "(liveness IS NULL AND known_liveness IS NOT NULL) OR "
        "(track_duration_seconds IS NULL AND known_seconds IS NOT NULL)"
    )
    updates = {
        "liveness": coalesce("liveness", "known_liveness"),
        "track_duration_seconds": coalesce("track_duration_seconds", "known_seconds"),
        "was_filled": was_filled,
    }
    return rows.join(feature_lookup, "track_id", "left").withColumns(updates)


def _store_matches(
    master: Table,
    existing: DataFrame,
    matches: DataFrame,
    join_keys: list[str],
    catalog: Catalog,
) -> DataFrame:
    """Update unmatched rows with track details by joining to ``matches`` on ``join_keys``."""
    columns = [
        *TRACK_COLUMNS,
        *(name for name in FUZZY_MATCH_COLUMNS if name in matches.columns),
    ]
    updates = {name: F.expr(f"IF(hit IS NULL, {name}, hit.{name})") for name in columns}
    with Scratch(master.spark) as scratch:
        matches = scratch.save(matches)
        ids = matches.selectExpr("track_id AS id")
        pruned_catalog = Catalog(
            *[split_by_bloom_filter(table, ids, ["id"]).candidates for table in catalog]
        )
        track_dim = build_track_dimension(pruned_catalog).withColumn(
            "track_duration_seconds", round_to_seconds(col("duration_ms"))
        )
        enriched = join_lookup(matches, track_dim, ["track_id"], "inner")
        match_lookup = scratch.save(
            enriched.select(*join_keys, struct(*columns).alias("hit"))
        )
        unmatched = with_song_key(
            existing.filter(_IS_UNMATCHED), "parsed_artist", "parsed_track"
        )
        candidates, non_candidates = split_by_bloom_filter(
            unmatched, match_lookup, join_keys
        )
        joined = scratch.save(
            join_lookup(candidates, match_lookup, join_keys)
            .withColumns({**updates, "is_found": col("hit").isNotNull()})
            .selectExpr(*existing.columns)
        )
        newly_matched = materialise(joined.filter("is_found"))
        if days := partition_values(newly_matched, "_meta_dt"):
            unchanged = existing.filter(f"NOT ({_IS_UNMATCHED})").union(
                non_candidates.select(*existing.columns)
            )
            needs_rewrite = is_on_days("_meta_dt", days)
            master.rewrite(
                joined.filter(needs_rewrite), unchanged.filter(needs_rewrite)
            )
    return newly_matched


def _rewrite_changed_partitions(
    master: Table,
    existing: DataFrame,
    changed_rows: DataFrame,
    predicate: str,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite the daily partitions that contain ``changed_rows``.

    Only rows matching ``predicate`` are passed to ``transform``, so the rest skip its join.
    """
    if days := partition_values(changed_rows, "_meta_dt"):
        rows = existing.filter(is_on_days("_meta_dt", days))
        updated = transform(rows.filter(predicate)).selectExpr(*rows.columns)
        master.rewrite(rows.filter(f"NOT ({predicate})").unionByName(updated))
