"""Retention policy for raw files. It never applies to the master table.

The file store is partitioned by write date, so a run rewrites only the partitions that contain
expiring files. An expired file keeps its metadata row, with its text set to null.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    floor,
    lit,
    octet_length,
    timestamp_micros,
    unix_micros,
    when,
)

from songtide.functions.dates import SECONDS_PER_DAY, utc_date
from songtide.master.audits import check_landing_completeness
from songtide.master.load import insert_missing_rows
from songtide.schemas import ARCHIVED_FILES, FOLDER_KEY
from songtide.sources.landing import ArchivedLanding, Landings, with_partition_columns
from songtide.sources.tables import TableSpec, Table

MAX_AGE_DAYS = 730

FILE_STORE = TableSpec(
    "landed_files",
    {
        "landing": "string",
        **ARCHIVED_FILES,
        "size_bytes": "bigint",
        "written_on": "date",
    },
    partition="written_on",
)


def store_files(landings: Landings, store: Table) -> None:
    """Append landed files that are not yet in the store. Expired files are not restored."""
    posts = landings.posts.files().withColumn("landing", lit("posts"))
    tracks = landings.tracks.files().withColumn("landing", lit("tracks"))
    entries = posts.unionByName(tracks).withColumns(
        {
            "size_bytes": octet_length("file_text").cast("bigint"),
            "written_on": utc_date("written_at"),
        }
    )
    existing = store.read_for_update()
    store.append(
        entries.join(existing, ["landing", "file_path", "written_at"], "left_anti")
    )


def get_retained_landings(store: Table) -> Landings:
    """Return the unexpired files as landing zones, for use in backfills and audits."""
    return Landings(
        *[ArchivedLanding(store.spark, store.path, name) for name in Landings._fields]
    )


def expire_files(store: Table, now: datetime, max_age_days: int = MAX_AGE_DAYS) -> int:
    """Purge the text of files at least ``max_age_days`` old at ``now``; return the file count."""
    if now.tzinfo is None:
        raise ValueError("the time that ages are measured from needs a time zone")
    if max_age_days < 1:
        raise ValueError("the age limit must be at least one day")
    cutoff = timestamp_micros(
        unix_micros(lit(now)) - _days_to_microseconds(max_age_days)
    )
    is_expired = col("written_at") <= cutoff
    expired = store.read_for_update().filter(
        is_expired & (col("written_on") <= utc_date(cutoff))
    )
    stats = expired.filter("file_text IS NOT NULL").agg(
        count("*"), collect_set("written_on")
    )
    file_count, days = stats.first()
    if file_count:
        retained_text = when(~is_expired, col("file_text"))
        store.rewrite(store.read(days).withColumn("file_text", retained_text))
    return file_count


def build_retention_report(store: Table, now: datetime) -> DataFrame:
    """Return the age, size and deletion status of every file ever stored."""
    return store.read().select(
        "landing",
        "file_path",
        _age_in_days(now).alias("age_days"),
        "size_bytes",
        col("file_text").isNull().alias("deleted"),
    )


def load_retained(
    store: Table,
    master: Table,
    quarantine: Table,
    now: datetime,
    max_age_days: int = MAX_AGE_DAYS,
) -> DataFrame:
    """Expire old files, then backfill missing master table rows from the retained files.

    Returns a summary for each folder that ever had a file: its file counts, the number of posts
    in its retained files, and its row counts in the master table.
    """
    expire_files(store, now, max_age_days)
    landings = get_retained_landings(store)
    inserted = insert_missing_rows(landings, master, quarantine)
    master_df = master.read()
    keys = [col("_meta_dt").alias("dt"), col("subreddit").alias("sub")]
    by_folder = (
        with_partition_columns(store.read())
        .filter("dt IS NOT NULL")
        .groupBy(*FOLDER_KEY)
    )
    summary = by_folder.agg(
        expr("count_if(file_text IS NULL) AS files_deleted"),
        count("file_text").alias("files_kept"),
    )
    for counts in (
        check_landing_completeness(landings, master_df).select(
            *FOLDER_KEY, "posts", "looked_up"
        ),
        master_df.groupBy(*keys).agg(count("*").alias("master_rows")),
        inserted.groupBy(*keys).agg(
            count("*").alias("rows_added"), count_if("is_found").alias("found_added")
        ),
    ):
        summary = summary.join(counts, FOLDER_KEY, "left")
    return summary.fillna(0)


def _days_to_microseconds(days: int) -> int:
    return days * SECONDS_PER_DAY * 1_000_000


def _age_in_days(now: datetime) -> Column:
    elapsed_micros = unix_micros(lit(now)) - unix_micros("written_at")
    return floor(elapsed_micros / _days_to_microseconds(1))
