"""Report tests on small inputs with hand-computed results, covering ties, nulls and boundaries.

Day 0 is Sunday, 31 March 2024, so the reports' default week is days -6 to 0.
"""

from __future__ import annotations

import math

import pytest

from songtide.plans import analytics
from songtide.schemas import MOOD_FEATURES
from tests.builders import day, append_input_rows, collect_sorted_rows, snapshot


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a report on the given master rows and collects sorted results."""

    def run_report(plan, *master_rows):
        return collect_sorted_rows(
            plan(spark, append_input_rows(tmp_path, post_master=master_rows))
        )

    return run_report


def make_track_snapshot(post_id, number, track_id, score=1, **overrides):
    return snapshot(post_id, number, track_id=track_id, score=score, **overrides)


def test_daily_summary_deduplicates_posts(report):
    result = report(
        analytics.community_daily_summary,
        snapshot("a", 0, subreddit="pop"),
        snapshot("a", 1, score=4, is_parsed=True),
        make_track_snapshot("a", 1, "t1", 2),
        snapshot("b", 1, score=1),
    )
    assert result == [
        ("pop", day(0), 1, 0, 0, 1, 0, 1, 1.0, 0.0),
        ("rock", day(1), 2, 1, 1, 1, 1, 5, 2.5, 0.5),
    ]


def test_funnel_counts_post_in_each_month_but_once_in_totals(report):
    parsed_fields = {"is_parsed": True, "parsed_artist": "Ana", "parsed_track": "One"}
    result = report(
        analytics.match_funnel_rollup,
        snapshot("a", 0),
        make_track_snapshot("a", 1, "t1", **parsed_fields),
    )
    unparsed_metrics = (1, 0, 0, 0, 0.0, None)
    matched_metrics = (1, 1, 1, 1, 1.0, 1.0)
    assert result == [
        ("all", "*", "*", *matched_metrics),
        ("community", "rock", "*", *matched_metrics),
        ("community_month", "rock", "2024-03", *unparsed_metrics),
        ("community_month", "rock", "2024-04", *matched_metrics),
        ("month", "*", "2024-03", *unparsed_metrics),
        ("month", "*", "2024-04", *matched_metrics),
    ]


def test_turnover_skips_first_days_and_days_after_a_gap(report):
    listings = {1: "abc", 2: "ccd", 4: "d"}
    rows = [
        snapshot(post_id, day_offset)
        for day_offset, post_ids in listings.items()
        for post_id in post_ids
    ]
    assert report(analytics.listing_turnover, *rows) == [("rock", day(2), 1, 2, 1, 0.5)]


def test_audio_profile_uses_max_finite_value_per_track(report):
    result = report(
        analytics.community_audio_profile,
        *[
            make_track_snapshot("a", 1, "t1", energy=value)
            for value in (0.0, 0.25, math.nan, math.inf)
        ],
        make_track_snapshot("b", 1, "t2", energy=0.75),
        make_track_snapshot("c", 1, "t1", energy=0.5, subreddit="pop"),
        snapshot("d", 1, energy=1.0),
    )
    assert result == [
        ("pop", "energy", 1, 0.5, 0.0, 0.5, 0.5, 0.625),
        ("rock", "energy", 2, 0.5, 0.25, 0.25, 0.75, 0.625),
    ]


def test_mood_trend_averages_track_days_over_rolling_seven_day_window(report):
    observations = [
        (1, "t1", 0.0),
        (1, "t1", 1.0),
        (1, "t2", 1.0),
        (7, "t1", 4.0),
        (8, "t3", 6.0),
    ]
    rows = [
        make_track_snapshot("p", n, track_id, **dict.fromkeys(MOOD_FEATURES, value))
        for n, track_id, value in observations
    ]
    assert [row[1:4] for row in report(analytics.community_mood_trend, *rows)] == [
        (day(1), 2, 1.0),
        (day(7), 3, 2.0),
        (day(8), 2, 5.0),
    ]


def test_correlation_requires_three_posts_and_nonzero_variance(report):
    result = report(
        analytics.feature_score_correlation,
        make_track_snapshot("a", 1, "t", -5, energy=0.75, tempo=9.0, valence=0.1),
        make_track_snapshot("b", 1, "t", 1, energy=0.5, tempo=9.0, valence=0.2),
        make_track_snapshot("c", 1, "t", 3, energy=0.25, tempo=9.0, valence=math.nan),
    )
    assert [row[1:] for row in result] == [
        ("energy", 3, pytest.approx(-1)),
        ("tempo", 3, None),
        ("valence", 2, None),
    ]


def test_overlap_threshold_is_inclusive(report):
    tracks_by_sub = {"a": range(20), "B": range(3), "c": range(18, 20)}
    rows = [
        make_track_snapshot("p", 1, f"t{n}", subreddit=sub)
        for sub, tracks in tracks_by_sub.items()
        for n in tracks
    ]
    assert report(analytics.community_overlap, *rows) == [("B", "a", 3, 20, 3, 0.15)]


def test_top_posts_use_stored_current_flag_within_week(report):
    current_flag = {"_meta_is_current": True}
    result = report(
        analytics.current_top_posts,
        *[
            make_track_snapshot(post_id, n, "t", 5, **current_flag)
            for post_id, n in zip("wbax", (-7, -6, 0, 1))
        ],
        make_track_snapshot("a", -1, "t", 9, **current_flag),
        make_track_snapshot("stale", 0, "t", 9),
        snapshot("unfound", 0, "c", score=9),
    )
    assert [(*row[1:4], row[-1]) for row in result] == [
        (1, "a", day(0), 5),
        (2, "b", day(-6), 5),
    ]


def test_lifecycle_breaks_peak_score_ties_by_earliest_date(report):
    scores = [(1, 2), (2, 7), (2, 3), (5, 7), (6, 4)]
    rows = [snapshot("p", day_offset, score=score) for day_offset, score in scores]
    result = report(
        analytics.post_lifecycle,
        *rows,
        make_track_snapshot("p", 1, "t", subreddit="Rock"),
    )
    assert result == [("p", "Rock", day(1), day(6), 4, 2, 4, 7, day(2), 1, True)]


def test_daily_change_is_averaged_over_date_gap(report):
    rows = [
        snapshot("p", day_offset, score=score)
        for day_offset, score in [(1, 9), (1, 2), (5, 3)]
    ]
    assert report(analytics.post_daily_change, *rows) == [
        ("p", day(1), 9, 0, None, None, None),
        ("p", day(5), 3, 4, day(1), -6, -1.5),
    ]


def test_tag_summary_uses_earliest_title_per_post(report):
    result = report(
        analytics.title_tag_summary,
        snapshot("a", 1, title="[ FRESH ] x"),
        make_track_snapshot("a", 2, "t", 4, title="[old] x"),
        snapshot("b", 1, title="[fresh]"),
        snapshot("c", 1, title=" [fresh]"),
    )
    assert result == [("rock", "", 1, 0, 1.0), ("rock", "fresh", 2, 1, 2.5)]


def test_unmatched_songs_exclude_songs_matched_at_least_once(report):
    songs = [
        ("a", "ANA ", None),
        ("b", "ana", None),
        ("c", "Bo", None),
        ("d", "bo", "t"),
    ]
    songs += [("e", " ", None), ("f", "Cy", None), ("f", "Cy", None)]
    rows = [
        make_track_snapshot(
            post_id, 1, track_id, parsed_artist=artist, parsed_track="One"
        )
        for post_id, artist, track_id in songs
    ]
    assert report(analytics.top_unmatched_songs, *rows) == [
        (1, "ana", "one", 2, 1, 1, day(1)),
        (2, "cy", "one", 1, 1, 1, day(1)),
    ]


def test_weekly_chart_reports_previous_rank_outside_top_ten(report):
    previous_week = [make_track_snapshot(name, 0, name) for name in "abcdefghijkl"]
    current_week = [
        make_track_snapshot("p", 1, "l", 3),
        make_track_snapshot("p", 7, "l", 5),
        make_track_snapshot("q", 2, "l"),
        make_track_snapshot("r", 1, "z"),
    ]
    result = report(analytics.weekly_track_chart, *previous_week, *current_week)
    assert [row[3] for row in result[:10]] == list("abcdefghij")
    assert result[10:] == [
        ("rock", day(1), 1, "l", 6, 2, 12),
        ("rock", day(1), 2, "z", 1, 1, None),
    ]


def test_trending_tracks_count_posts_by_first_seen_date(report):
    first_seen_days = {"a": -35, "b": -34, "c": -7, "d": -6, "e": 0, "f": 1}
    rows = [
        make_track_snapshot(post_id, day_offset, "t1")
        for post_id, day_offset in first_seen_days.items()
    ]
    extra_rows = [
        make_track_snapshot("a", 0, "t1"),
        make_track_snapshot("g", 0, "t0"),
        make_track_snapshot("h", -7, "t2"),
    ]
    result = report(analytics.trending_tracks, *rows, *extra_rows)
    assert result == [(1, "t1", 2, 2, 2.0), (2, "t0", 1, 0, 2.0)]


def test_digest_distinguishes_new_to_community_from_globally_new(report):
    result = report(
        analytics.new_track_digest,
        *[
            make_track_snapshot("a", day_offset, "known", subreddit="pop")
            for day_offset in (-7, 0)
        ],
        make_track_snapshot("b", -6, "known", 5),
        make_track_snapshot("c", 0, "fresh", 5),
        make_track_snapshot("c", 1, "fresh", 99),
    )
    assert result == [("pop", 0, 0, [], []), ("rock", 2, 1, ["fresh", "known"], [5, 5])]


def test_track_spread_breaks_origin_ties_by_subreddit_name(report):
    appearances = [(1, "a"), (1, "B"), (4, "A"), (5, "a")]
    rows = [
        make_track_snapshot("p", day_offset, "t", subreddit=sub)
        for day_offset, sub in appearances
    ]
    assert report(
        analytics.track_spread, *rows, make_track_snapshot("q", 1, "local")
    ) == [
        ("t", "A", day(4), 3, "B", 3, 3),
        ("t", "B", day(1), 1, "B", 0, 3),
        ("t", "a", day(1), 2, "B", 0, 3),
    ]


def test_repost_requires_previous_post_within_thirty_days(report):
    posts = [("a", 1, 1), ("a", 2, 8), ("b", 1, 2), ("c", 31, 3), ("d", 62, 4)]
    rows = [
        make_track_snapshot(post_id, day_offset, "t", score)
        for post_id, day_offset, score in posts
    ]
    assert [row[2:] for row in report(analytics.track_reposts, *rows)] == [
        ("b", day(1), 2, "a", 8, 0),
        ("c", day(31), 3, "b", 2, 30),
    ]


def test_listing_streak_spans_posts_and_ends_at_date_gap(report):
    listings = [("a", 1, 3), ("b", 2, 5), ("b", 2, 5), ("b", 4, 9)]
    rows = [
        make_track_snapshot(post_id, day_offset, "t", score)
        for post_id, day_offset, score in listings
    ]
    assert [row[2:] for row in report(analytics.track_listing_streaks, *rows)] == [
        (day(1), day(2), 2, 2, 5),
        (day(4), day(4), 1, 1, 9),
    ]


def test_missing_observations_do_not_close_popularity_interval(report):
    observations = [(1, 50), (1, 10), (2, None), (4, 50), (5, 40), (9, 50)]
    rows = [
        make_track_snapshot("p", day_offset, "t", track_popularity=value)
        for day_offset, value in observations
    ]
    assert report(analytics.track_popularity_history, *rows) == [
        ("t", day(1), day(5), 50, None, 2),
        ("t", day(5), day(9), 40, -10, 1),
        ("t", day(9), None, 50, 10, 1),
    ]


def test_artists_with_equal_points_share_rank(report):
    result = report(
        analytics.artist_leaderboard,
        make_track_snapshot(
            "p",
            1,
            "t",
            5,
            artist_name="Ana",
            supporting_artists=["Ana", "Bo", "Bo", ""],
        ),
        make_track_snapshot("p", 2, "t", 2, artist_name="Cy"),
    )
    assert result == [
        ("Ana", 1, 1, 1, 5, 1),
        ("Bo", 0, 1, 1, 5, 1),
        ("Cy", 1, 0, 1, 2, 3),
    ]
