"""Plans for the dashboard reports built from the master table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from songtide.analytics import artists, communities, posts, sketches, tracks
from songtide.plans.sandbox import resolve_warehouse
from songtide.sources.dataset import DataSet

# Default week start date for the weekly reports.
REPORT_WEEK = date(2024, 3, 25)


def community_daily_summary(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Publish each community's daily volume, match rate and scores, and return the table."""
    master = _read_master(spark, data_dir)
    return communities.publish_daily_summary(
        master, resolve_warehouse(spark, warehouse)
    )


def match_funnel_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parsed, searched and matched posts by community and month, with rollup totals."""
    return communities.build_match_funnel(_read_master(spark, data_dir))


def listing_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day-over-day turnover of each community's listing."""
    return communities.compute_listing_turnover(_read_master(spark, data_dir))


def community_audio_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each community's audio features with the baseline for all posted music."""
    return communities.build_audio_profile(_read_master(spark, data_dir))


def community_mood_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven-day averages of each community's mood features."""
    return communities.compute_mood_trend(_read_master(spark, data_dir))


def feature_score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate track features with post scores in each community."""
    return communities.compute_feature_score_correlation(_read_master(spark, data_dir))


def community_overlap(
    spark: SparkSession, data_dir: str, min_jaccard: float = 0.15
) -> DataFrame:
    """Find community pairs whose posted tracks have a Jaccard similarity >= ``min_jaccard``."""
    return communities.compute_community_overlap(
        _read_master(spark, data_dir), min_jaccard
    )


def current_top_posts(
    spark: SparkSession, data_dir: str, week: date = REPORT_WEEK
) -> DataFrame:
    """Return the current snapshots of each community's top ten matched posts for a week."""
    return posts.current_top_posts(_read_master(spark, data_dir), week)


def post_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each post's listing history, from its first snapshot to its last."""
    return posts.summarise_post_lifecycle(_read_master(spark, data_dir))


def post_daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each post's rate of score change between consecutive snapshots."""
    return posts.post_daily_change(_read_master(spark, data_dir))


def title_tag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise usage, matches and scores for each community's top title tags."""
    return posts.summarise_title_tags(_read_master(spark, data_dir))


def top_unmatched_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most posted songs that never matched the catalog."""
    return posts.get_top_unmatched_songs(_read_master(spark, data_dir))


def weekly_track_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each community's weekly top ten tracks, with the previous week's ranks."""
    return tracks.build_weekly_chart(_read_master(spark, data_dir))


def trending_tracks(
    spark: SparkSession, data_dir: str, week: date = REPORT_WEEK
) -> DataFrame:
    """Find the 100 tracks whose weekly post count rose most against the previous four weeks."""
    return tracks.find_trending_tracks(_read_master(spark, data_dir), week)


def new_track_digest(
    spark: SparkSession,
    data_dir: str,
    week: date = REPORT_WEEK,
    warehouse: str | None = None,
) -> DataFrame:
    """Publish each community's top new tracks for a week, and return the records."""
    return tracks.publish_digest(
        _read_master(spark, data_dir), resolve_warehouse(spark, warehouse), week
    )


def track_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each track was first posted and how long it took to reach other communities."""
    return tracks.track_spread(_read_master(spark, data_dir))


def track_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reposts of a track in the same community within 30 days."""
    return tracks.find_track_reposts(_read_master(spark, data_dir))


def track_listing_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each track's streaks of consecutive days in a community's listing."""
    return tracks.find_listing_streaks(_read_master(spark, data_dir))


def track_popularity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each track's catalog popularity was unchanged."""
    return tracks.build_popularity_history(_read_master(spark, data_dir))


def artist_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all artists by the scores of the posts that credit them in any role."""
    return artists.build_artist_leaderboard(_read_master(spark, data_dir))


def approx_library_size(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Store daily sketches, and estimate distinct posts, tracks and artists from those alone."""
    table = resolve_warehouse(spark, warehouse).table(sketches.DAILY_SKETCHES)
    sketches.store_daily_sketches(_read_master(spark, data_dir), table)
    return sketches.estimate_weekly_library_size(table.read())


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate score quantiles for each community."""
    return sketches.estimate_score_quantiles(_read_master(spark, data_dir))


def approx_heavy_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter tracks in each week's listings, with estimated row counts."""
    return sketches.find_heavy_hitter_tracks(_read_master(spark, data_dir))


def _read_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataSet(spark, data_dir).read("post_master")
