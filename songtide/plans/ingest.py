"""Ingestion plans that turn configs, messages and listings into landing files and playlists."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from songtide.ingest import config, listings, messages, playlists, retention
from songtide.ingest.daily import DailyRun
from songtide.ingest.logged_lookups import replay_lookups
from songtide.ingest.posts import process_post_tasks
from songtide.ingest.tracks import process_track_tasks, rebuild_missing_tasks
from songtide.operators.joins import semi_join
from songtide.plans.sandbox import Sandbox
from songtide.sources.dataset import DataSet
from songtide.sources.records import POSTS, TRACKS, read_rows


def config_fanout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue one encoded post task per configured community, and return the outbox."""
    data = DataSet(spark, data_dir)
    sandbox = Sandbox.create(spark)
    config.queue_post_tasks(data.read("run_configs"), sandbox)
    return sandbox.table(config.POST_TASK_OUTBOX).read()


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated messages with their task and status, and dead-letter invalid ones."""
    decoded = messages.decode_unique_messages(
        DataSet(spark, data_dir).read("task_messages")
    )
    messages.store_dead_letters(decoded, Sandbox.create(spark))
    return decoded.drop("payload")


def listing_top_posts(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return the top ``count`` posts from the latest fetch per community and day."""
    return listings.get_top_posts(DataSet(spark, data_dir).read("hot_listings"), count)


def title_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the artist and track from each listing title."""
    return listings.parse_titles(DataSet(spark, data_dir).read("hot_listings"))


def post_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the queued post tasks, and return the landed rows."""
    data = DataSet(spark, data_dir)
    sandbox = Sandbox.create(spark)
    landing = sandbox.landing("posts")
    process_post_tasks(
        data.read("task_messages"), data.read("hot_listings"), landing, sandbox
    )
    return read_rows(landing.files(), POSTS)


def track_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the queued track tasks, and return the landed rows."""
    data = DataSet(spark, data_dir)
    sandbox = Sandbox.create(spark)
    landing = sandbox.landing("tracks")
    task_messages = data.read("task_messages")
    process_track_tasks(
        task_messages, data.landings().posts, data.catalog(), landing, sandbox
    )
    return read_rows(landing.files(), TRACKS)


def lookup_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the track landing zone from the response logs, and return the landed rows."""
    data = DataSet(spark, data_dir)
    landing = Sandbox.create(spark).landing("tracks")
    logs = data.read("search_responses"), data.read("detail_responses")
    replay_lookups(data.read("post_master"), *logs, landing)
    return read_rows(landing.files(), TRACKS)


def lost_track_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the track tasks to resend for post files that have no valid task message."""
    data = DataSet(spark, data_dir)
    return rebuild_missing_tasks(data.read("task_messages"), data.landings())


def daily_run_end_to_end(
    spark: SparkSession, data_dir: str, day: date = date(2024, 4, 12)
) -> DataFrame:
    """Run the daily pipeline from config to master table, and return its posts' full history."""
    data = DataSet(spark, data_dir)
    sandbox = Sandbox.create(spark)
    daily_run = DailyRun(
        configs=data.read("run_configs"),
        listings=data.read("hot_listings"),
        catalog=data.catalog(),
        posts=sandbox.landing("posts"),
        tracks=sandbox.landing("tracks"),
        master=sandbox.copy_master(data),
        warehouse=sandbox,
    )
    daily_run.run(day)
    landed_posts = read_rows(daily_run.posts.files([day]), POSTS)
    return semi_join(daily_run.master.read(), landed_posts, ["post_id"])


def playlist_refresh_job(
    spark: SparkSession, data_dir: str, day: date = date(2024, 4, 14)
) -> DataFrame:
    """Refresh the playlists configured for a day, and return the entries of all playlists."""
    data = DataSet(spark, data_dir)
    sandbox = Sandbox.create(spark)
    playlists.store_playlists(data.read("playlist_tracks"), sandbox)
    _build_playlist_refresh(data, day).apply(sandbox)
    return playlists.read_playlists(sandbox)


def playlist_changes(
    spark: SparkSession, data_dir: str, day: date = date(2024, 4, 14)
) -> DataFrame:
    """Return the tracks that a day's playlist refresh would add, remove or move."""
    data = DataSet(spark, data_dir)
    return _build_playlist_refresh(data, day).changes(data.read("playlist_tracks"))


def landing_retention_job(
    spark: SparkSession,
    data_dir: str,
    now: datetime = datetime(2024, 4, 14, 12, tzinfo=timezone.utc),
    max_age_days: int = retention.MAX_AGE_DAYS,
) -> DataFrame:
    """Expire old files in both landing zones, and report what was deleted and retained."""
    file_store = Sandbox.create(spark).table(retention.FILE_STORE)
    retention.store_files(DataSet(spark, data_dir).landings(), file_store)
    retention.expire_files(file_store, now, max_age_days)
    return retention.build_retention_report(file_store, now)


def _build_playlist_refresh(data: DataSet, day: date) -> playlists.PlaylistRefresh:
    return playlists.PlaylistRefresh(
        data.read("run_configs"),
        data.read("hot_listings"),
        data.read("catalog_tracks"),
        day,
    )
