"""Plans that read landing files and reconcile them with each other and the master table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from songtide.master import audits
from songtide.master.load import QUARANTINE, quarantine_lines
from songtide.plans.sandbox import Sandbox
from songtide.sources.dataset import DataSet
from songtide.sources.records import POSTS, TRACKS, read_quoted_rows, read_rows


def post_landing_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the post landing zone to a directory, and parse its valid lines into typed rows."""
    landing = Sandbox.create(spark).restore(
        DataSet(spark, data_dir).landings().posts, "posts"
    )
    return read_rows(landing.files(), POSTS)


def track_landing_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the track landing zone to a directory, and parse its valid lines into typed rows."""
    landing = Sandbox.create(spark).restore(
        DataSet(spark, data_dir).landings().tracks, "tracks"
    )
    return read_rows(landing.files(), TRACKS)


def post_landing_read_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived post files with quote handling to recover titles with tabs or line breaks."""
    return read_quoted_rows(DataSet(spark, data_dir).landings().posts.files(), POSTS)


def landing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unreadable files and lines, and return them with the rejection reason."""
    quarantine = Sandbox.create(spark).table(QUARANTINE)
    quarantine_lines(
        audits.find_landing_rejects(DataSet(spark, data_dir).landings()), quarantine
    )
    return quarantine.read().drop("dt")


def slice_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each landed day would pass a strict load."""
    return audits.validate_days(DataSet(spark, data_dir).landings())


def landing_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pipeline step to resume from for each landed day and community."""
    data = DataSet(spark, data_dir)
    return audits.check_landing_completeness(data.landings(), data.read("post_master"))


def orphan_track_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed track rows that have no matching post."""
    return audits.find_orphan_track_rows(DataSet(spark, data_dir).landings())


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each community's missing days, and flag those that landing files could backfill."""
    data = DataSet(spark, data_dir)
    posts = read_rows(data.landings().posts.files(), POSTS)
    return audits.find_collection_gaps(data.read("post_master"), posts)
