"""Update the master table while maintaining each post's current and original snapshot flags.

Pinned posts are listed every day, so the posts in a single load span every daily partition.
Changes are therefore planned on the four key and flag columns, and only partitions with changed
rows are rewritten. A daily load rewrites today's and yesterday's partitions, and rerunning it
rewrites none.

Duplicate rows are pre-aggregated into counts before the shuffle. The plan is keyed by file, so
duplicates keep their stored distribution when it is applied, which avoids skew.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct

from songtide.functions.dates import Days, is_on_days
from songtide.operators.joins import join_lookup, split_by_bloom_filter
from songtide.schemas import (
    FUZZY_MATCH_COLUMNS,
    MASTER_FLAGS,
    MASTER_KEY,
    MASTER_REQUIRED,
    MASTER_ROW,
)
from songtide.sources.scratch import Scratch
from songtide.sources.tables import FILE_COLUMN, TableSpec, Table

MASTER = TableSpec(
    "post_master",
    MASTER_ROW,
    partition="_meta_dt",
    cluster=("subreddit", "post_id"),
    annotations=FUZZY_MATCH_COLUMNS,
)

# Incoming rows have not been written yet, so their file column is empty.
_IS_INCOMING = f"{FILE_COLUMN} = ''"
_KEY_AND_FILE = [*MASTER_KEY, FILE_COLUMN]


class InvalidRowsError(ValueError):
    """Raised when rows fail validation, before anything is written."""


class UpsertResult(NamedTuple):
    """The number of rows upserted and the daily partitions that were rewritten."""

    rows: int
    days: list[date]


def upsert_snapshots(
    master: Table, existing: DataFrame, rows: DataFrame, compare_days: Days = ()
) -> UpsertResult:
    """Upsert materialised rows by key and recompute their posts' snapshot flags.

    ``existing`` holds the table's rows with ``FILE_COLUMN``. An incoming row replaces all existing
    rows with its key, but on ``compare_days`` a row identical to the existing one is a no-op.
    Other posts are left unchanged, even if their flags are incorrect.
    Raises ``InvalidRowsError`` if ``rows`` has a duplicate key or a null required value.
    """
    incoming = rows.withColumn(FILE_COLUMN, lit(""))
    candidates = split_by_bloom_filter(existing, rows, ["post_id"]).candidates
    history = _count_key_copies(candidates, compare_days).join(
        rows.select("post_id"), "post_id", "left_semi"
    )
    with Scratch(master.spark) as scratch:
        plan = scratch.save(
            _plan_upsert(history.unionByName(_count_key_copies(incoming, None)))
        )
        key_count, duplicate_count, incomplete_count, days = plan.selectExpr(
            f"count_if({_IS_INCOMING})",
            f"count_if({_IS_INCOMING} AND rows_changed > 1)",
            f"count_if({_IS_INCOMING} AND is_incomplete)",
            f"sort_array(collect_set(IF(is_replaced OR NOT {_IS_INCOMING}, _meta_dt, NULL)))",
        ).first()
        if duplicate_count or incomplete_count:
            raise InvalidRowsError(
                f"{duplicate_count} keys repeat and {incomplete_count} lack a required value"
            )
        if days:
            affected, unchanged = split_by_bloom_filter(
                existing.filter(is_on_days("_meta_dt", days)), plan, _KEY_AND_FILE
            )
            upserts = split_by_bloom_filter(
                incoming, plan.filter("is_replaced"), MASTER_KEY
            ).candidates
            combined = affected.unionByName(upserts, allowMissingColumns=True)
            master.rewrite(apply_corrections(combined, plan), unchanged)
    return UpsertResult(key_count, days)


def compute_flag_corrections(existing: DataFrame) -> DataFrame:
    """Return the corrected flags and ``rows_changed`` for each misflagged key and file."""
    return _plan_upsert(_count_key_copies(existing, ()))


def apply_corrections(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Apply the planned flags, keeping incoming rows for replaced keys and existing rows otherwise."""
    corrected_flags = struct(*MASTER_FLAGS).alias("right_flags")
    flag_updates = {
        flag: coalesce(f"right_flags.{flag}", flag) for flag in MASTER_FLAGS
    }
    return (
        join_lookup(
            rows,
            plan.select(*_KEY_AND_FILE, corrected_flags, "is_replaced"),
            _KEY_AND_FILE,
        )
        .filter(f"coalesce(is_replaced, false) = ({_IS_INCOMING})")
        .withColumns(flag_updates)
        .selectExpr(*rows.columns)
    )


def _count_key_copies(rows: DataFrame, compare_days: Days) -> DataFrame:
    """Count ``copies`` by key, file and flags, and also by ``content`` hash on ``compare_days``."""
    hash_columns = ", ".join(name for name in MASTER_ROW if name not in MASTER_FLAGS)
    is_incomplete = " OR ".join(f"{name} IS NULL" for name in MASTER_REQUIRED)
    hash_expr = f"IF({is_incomplete}, 'incomplete', sha2(to_json(struct({hash_columns})), 256)) AS content"
    group_keys = [*MASTER_KEY, FILE_COLUMN, *MASTER_FLAGS]
    should_compare = is_on_days("_meta_dt", compare_days)
    return (
        rows.filter(should_compare)
        .selectExpr(*group_keys, hash_expr)
        .union(rows.filter(~should_compare).selectExpr(*group_keys, "'unread'"))
        .groupBy(*group_keys, "content")
        .agg(count("*").alias("copies"))
    )


def _plan_upsert(key_counts: DataFrame) -> DataFrame:
    """Build a plan of all incoming keys and the existing keys that need replacing or new flags."""
    post_window = Window.partitionBy("post_id")
    day = col("_meta_dt")
    over_key = "OVER (PARTITION BY post_id, _meta_dt)"
    is_unchanged = f"sum(copies) {over_key} = 2 AND min(content) {over_key} = max(content) {over_key}"
    return (
        key_counts.withColumns(
            {
                "stored": struct(*MASTER_FLAGS),
                "_meta_is_current": day == F.max(day).over(post_window),
                "_meta_is_original": day == F.min(day).over(post_window),
            }
        )
        .withColumn(
            "is_replaced",
            expr(f"bool_or({_IS_INCOMING}) {over_key} AND NOT ({is_unchanged})"),
        )
        .filter(
            f"is_replaced OR {_IS_INCOMING} OR stored != struct({', '.join(MASTER_FLAGS)})"
        )
        .groupBy(*MASTER_KEY, FILE_COLUMN, *MASTER_FLAGS, "is_replaced")
        .agg(
            F.sum("copies").alias("rows_changed"),
            expr("bool_or(content = 'incomplete') AS is_incomplete"),
        )
    )
