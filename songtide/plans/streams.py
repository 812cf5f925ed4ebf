"""Streaming plans that replay a dataset's history, restarting the query between input batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from songtide.plans.sandbox import Sandbox
from songtide.sources.dataset import DataSet
from songtide.sources.records import POSTS, TRACKS, read_rows
from songtide.streaming import jobs, monitors
from songtide.streaming.replay import replay


def stream_post_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest posts as their task messages arrive, and return the landed rows."""
    data = DataSet(spark, data_dir)
    sandbox = Sandbox.create(spark)
    landing = sandbox.landing("posts")
    for source in replay(data, "task_messages"):
        jobs.ingest_posts(
            source.stream("task_messages"), data, landing, sandbox
        ).awaitTermination()
    return read_rows(landing.files(), POSTS)


def stream_track_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up songs as post files arrive, skipping processed folders, and return the new rows."""
    data = DataSet(spark, data_dir)
    sandbox = Sandbox.create(spark)
    existing_landing = data.landings().tracks
    landing = sandbox.landing("tracks")
    for source in replay(data, "post_files"):
        post_landing = source.landings().posts
        jobs.ingest_tracks(
            post_landing, data, landing, sandbox, done=existing_landing
        ).awaitTermination()
    return read_rows(landing.files(), TRACKS)


def stream_master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into the master table as post and track files arrive, and return the table."""
    data = DataSet(spark, data_dir)
    sandbox = Sandbox.create(spark)
    master = sandbox.copy_master(data)
    for source in replay(data, "post_files", "track_files"):
        jobs.upsert_master(source.landings(), master, sandbox).awaitTermination()
    return master.read()


def stream_message_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered and invalid messages by hour as they arrive, and return the table."""
    sandbox = Sandbox.create(spark)
    for source in replay(DataSet(spark, data_dir), "task_messages"):
        monitors.watch_messages(
            source.stream("task_messages"), sandbox
        ).awaitTermination()
    return sandbox.table(monitors.MESSAGE_HEALTH).read().drop("dt")


def stream_post_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each post's latest state and peak values as fetches arrive, and return the table."""
    sandbox = Sandbox.create(spark)
    for source in replay(DataSet(spark, data_dir), "hot_listings"):
        monitors.watch_posts(source.stream("hot_listings"), sandbox).awaitTermination()
    return sandbox.table(monitors.POST_STATE).read().drop("bucket")


def stream_landing_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match post and track files as they arrive, and report which folders were ready on time."""
    sandbox = Sandbox.create(spark)
    for source in replay(DataSet(spark, data_dir), "post_files", "track_files"):
        monitors.watch_landings(source.landings(), sandbox).awaitTermination()
    return sandbox.table(monitors.LANDING_READINESS).read().drop("month")


def stream_artist_buzz(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each artist's posts and communities in sliding windows, and return the table."""
    sandbox = Sandbox.create(spark)
    for source in replay(DataSet(spark, data_dir), "hot_listings"):
        monitors.watch_artists(
            source.stream("hot_listings"), sandbox
        ).awaitTermination()
    return sandbox.table(monitors.ARTIST_BUZZ).read()
