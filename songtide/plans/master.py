"""Plans that load and repair the master table."""

from __future__ import annotations

from contextlib import suppress
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from songtide.functions.dates import day_range
from songtide.ingest import retention
from songtide.ingest.tracks import process_pending_lookups
from songtide.master import audits, library, repairs
from songtide.master.load import (
    QUARANTINE,
    insert_missing_rows,
    load_slice,
    quarantine_lines,
)
from songtide.master.snapshots import MASTER
from songtide.master.staging import stage, build_staged_rows
from songtide.operators.joins import join_lookup, semi_join, split_by_bloom_filter
from songtide.plans.sandbox import Sandbox
from songtide.schemas import MASTER_KEY
from songtide.sources.dataset import DataSet
from songtide.sources.drills import StoppedWrite, FaultInjectingTable
from songtide.sources.landing import CombinedLanding, Landings
from songtide.sources.records import POSTS, read_rows
from songtide.sources.scratch import Scratch, materialise


def master_staging(
    spark: SparkSession,
    data_dir: str,
    slice_start: date = date(2024, 3, 31),
    slice_end: date = date(2024, 4, 5),
) -> DataFrame:
    """Return the staged rows for a date range, and quarantine invalid and redundant lines."""
    days = day_range(slice_start, slice_end)
    staged = stage(DataSet(spark, data_dir).landings(), days, Scratch(spark))
    quarantine_lines(staged.set_aside, Sandbox.create(spark).table(QUARANTINE), days)
    return staged.rows


def upsert_preview(
    spark: SparkSession,
    data_dir: str,
    slice_start: date = date(2024, 3, 31),
    slice_end: date = date(2024, 4, 1),
) -> DataFrame:
    """Preview what upserting a date range would insert, replace and keep."""
    data = DataSet(spark, data_dir)
    days = day_range(slice_start, slice_end)
    return audits.preview_upsert(
        build_staged_rows(data.landings(), days), data.read("post_master"), days
    )


def master_daily_upsert(
    spark: SparkSession, data_dir: str, day: date = date(2024, 4, 1)
) -> DataFrame:
    """Upsert one day of landed data, and return the full master table."""
    data = DataSet(spark, data_dir)
    sandbox = Sandbox.create(spark)
    master = sandbox.copy_master(data)
    load_slice(data.landings(), master, sandbox.table(QUARANTINE), [day])
    return master.read()


def master_backfill(
    spark: SparkSession,
    data_dir: str,
    slice_start: date = date(2024, 2, 12),
    slice_end: date = date(2024, 2, 14),
) -> DataFrame:
    """Backfill a date range, and return the full history of its posts."""
    data = DataSet(spark, data_dir)
    sandbox = Sandbox.create(spark)
    master = sandbox.copy_master(data)
    days = day_range(slice_start, slice_end)
    load_slice(data.landings(), master, sandbox.table(QUARANTINE), days)
    landed_posts = read_rows(data.landings().posts.files(days), POSTS)
    return semi_join(master.read(), landed_posts, ["post_id"])


def master_upsert_restart(
    spark: SparkSession,
    data_dir: str,
    slice_start: date = date(2024, 3, 31),
    slice_end: date = date(2024, 4, 4),
) -> DataFrame:
    """Test recovery: inject a failure partway through a load, rerun it, and return the table."""
    data = DataSet(spark, data_dir)
    sandbox = Sandbox.create(spark)
    master = sandbox.copy_master(data)
    days = day_range(slice_start, slice_end)
    with suppress(StoppedWrite):
        load_slice(
            data.landings(),
            FaultInjectingTable.of(master),
            sandbox.table(QUARANTINE),
            days,
        )
    load_slice(data.landings(), master, sandbox.table(QUARANTINE), days)
    return master.read()


def master_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore both landing zones to directories, and run a full load into a new master table."""
    archives = DataSet(spark, data_dir).landings()
    sandbox = Sandbox.create(spark)
    landings = Landings(*map(sandbox.restore, archives, Landings._fields))
    master = sandbox.table(MASTER)
    load_slice(landings, master, sandbox.table(QUARANTINE))
    return master.read()


def master_catch_up(
    spark: SparkSession,
    data_dir: str,
    slice_start: date = date(2024, 1, 1),
    slice_end: date = date(2024, 3, 31),
) -> DataFrame:
    """Insert late-arriving rows, and return the history of the affected posts."""
    data = DataSet(spark, data_dir)
    sandbox = Sandbox.create(spark)
    master = sandbox.copy_master(data)
    days = day_range(slice_start, slice_end)
    inserted_rows = insert_missing_rows(
        data.landings(), master, sandbox.table(QUARANTINE), days
    )
    flagged_rows = inserted_rows.withColumn("was_added", lit(True))
    return _get_marked_post_histories(master.read(), flagged_rows, "was_added", False)


def quoted_landing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run pending lookups for quoted landing files, load them, and return their posts' history."""
    data = DataSet(spark, data_dir)
    sandbox = Sandbox.create(spark)
    quoted_landings = data.landings(quoted=True)
    track_landing = sandbox.landing("tracks")
    process_pending_lookups(quoted_landings, data.catalog(), track_landing)
    combined_landings = Landings(
        quoted_landings.posts, CombinedLanding(quoted_landings.tracks, track_landing)
    )
    master = sandbox.copy_master(data)
    load_slice(combined_landings, master, sandbox.table(QUARANTINE))
    post_ids = materialise(
        read_rows(quoted_landings.posts.files(), POSTS).select("post_id")
    )
    return semi_join(
        split_by_bloom_filter(master.read(), post_ids, ["post_id"]).candidates,
        post_ids,
        ["post_id"],
    )


def retained_landing_load(
    spark: SparkSession,
    data_dir: str,
    now: datetime = datetime(2024, 4, 14, 12, tzinfo=timezone.utc),
    max_age_days: int = retention.MAX_AGE_DAYS,
) -> DataFrame:
    """Expire old files, run a catch-up load from the same file store, and report on each folder."""
    data = DataSet(spark, data_dir)
    sandbox = Sandbox.create(spark)
    file_store = sandbox.table(retention.FILE_STORE)
    master = sandbox.copy_master(data)
    retention.store_files(data.landings(), file_store)
    return retention.load_retained(
        file_store, master, sandbox.table(QUARANTINE), now, max_age_days
    )


def master_repairs_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each repair would change, per day in the master table."""
    data = DataSet(spark, data_dir)
    return repairs.count_pending_repairs(data.read("post_master"), data.catalog())


def master_flag_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the current and original flags for all posts, and return the corrections."""
    return repairs.repair_flags(
        Sandbox.create(spark).copy_master(DataSet(spark, data_dir))
    )


def master_duplicate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the master table by key, and return the history of the affected posts."""
    sandbox = Sandbox.create(spark)
    master = sandbox.copy_master(DataSet(spark, data_dir))
    duplicate_keys = repairs.remove_duplicates(
        master, sandbox.table(repairs.REMOVED_ROWS)
    )
    return _get_marked_post_histories(master.read(), duplicate_keys, "copies", 1)


def master_column_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill liveness and duration, and return both for every row that has a track."""
    data = DataSet(spark, data_dir)
    master = Sandbox.create(spark).copy_master(data)
    return repairs.backfill_columns(master, data.read("audio_features"))


def master_rematch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry the catalog lookup for unmatched songs, and return the newly matched rows."""
    data = DataSet(spark, data_dir)
    return repairs.rematch(Sandbox.create(spark).copy_master(data), data.catalog())


def master_loose_match_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store fuzzy matches for posts with misspelt or inexact titles, and return the stored rows."""
    data = DataSet(spark, data_dir)
    master = Sandbox.create(spark).copy_master(data)
    repairs.fuzzy_match_posts(master, data.catalog())
    return master.read_annotated().filter("match_method IS NOT NULL")


def master_quote_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove leftover file quoting from the master table, and return the repaired values."""
    return repairs.repair_quotes(
        Sandbox.create(spark).copy_master(DataSet(spark, data_dir))
    )


def track_library(
    spark: SparkSession, data_dir: str, merge_from: date = date(2024, 3, 25)
) -> DataFrame:
    """Build the track library from rows before ``merge_from``, merge in the rest, and return it."""
    master = DataSet(spark, data_dir).read("post_master")
    sandbox = Sandbox.create(spark)
    library.merge_into_library(master.filter(col("_meta_dt") < merge_from), sandbox)
    library.merge_into_library(master.filter(col("_meta_dt") >= merge_from), sandbox)
    return library.read_library(sandbox)


def _get_marked_post_histories(
    master: DataFrame, markers: DataFrame, name: str, default: bool | int
) -> DataFrame:
    """Return the full history of the posts in ``markers``, with column ``name`` joined by key.

    Rows whose master key is not in ``markers`` get ``default`` in that column.
    """
    histories = semi_join(master, markers, ["post_id"])
    return join_lookup(histories, markers.select(*MASTER_KEY, name), MASTER_KEY).fillna(
        {name: default}
    )
