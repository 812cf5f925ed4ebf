"""Compare sketch estimates with exact results on data whose cardinality exceeds sketch capacity."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from songtide.analytics import sketches
from songtide.plans.analytics import approx_library_size
from songtide.sources.scratch import materialise
from tests.builders import day, append_input_rows, collect_sorted_rows, snapshot

ROW_COUNT = 300_000


@pytest.fixture(scope="module")
def rows():
    """Generate two weeks of skewed data, with a third of the rows in one subreddit."""
    rng = np.random.default_rng(1)
    return pd.DataFrame(
        {
            "_meta_dt": [
                day(day_number)
                for day_number in rng.integers(1, 15, ROW_COUNT).tolist()
            ],
            "subreddit": rng.choice(["hot"] * 5 + list("abcdefghij"), ROW_COUNT),
            "post_id": rng.integers(0, ROW_COUNT, ROW_COUNT).astype(str),
            "track_id": rng.zipf(1.15, ROW_COUNT).astype(str),
            "artist_id": rng.choice(["", "a", None], ROW_COUNT),
            "score": rng.lognormal(5, 2, ROW_COUNT).astype(int),
        }
    )


@pytest.fixture(scope="module")
def master(spark, rows):
    return materialise(spark.createDataFrame(pa.table(rows)))


def test_estimates_library_size_from_stored_daily_sketches(warehouse, rows, master):
    def count_distinct(start_day, end_day):
        period_rows = rows[rows["_meta_dt"].between(day(start_day), day(end_day))]
        return [
            period_rows[column].nunique()
            for column in ("post_id", "track_id", "artist_id")
        ]

    table = warehouse.table(sketches.DAILY_SKETCHES)
    for date_filter in ("_meta_dt <= '2024-04-09'", "_meta_dt >= '2024-04-09'"):
        sketches.store_daily_sketches(master.where(date_filter), table)
    first_week, second_week = collect_sorted_rows(
        sketches.estimate_weekly_library_size(table.read())
    )
    assert (first_week[0], second_week[0]) == (day(1), day(8))
    assert second_week[1:] == pytest.approx(
        count_distinct(8, 14) + count_distinct(1, 14), rel=0.03
    )
    range_estimates = sketches.estimate_library_size(
        table.read(), day(3), day(9)
    ).first()
    assert list(range_estimates) == pytest.approx(count_distinct(3, 9), rel=0.03)


def test_week_without_tracks_has_zero_track_count(spark, tmp_path):
    input_dir = append_input_rows(
        tmp_path, post_master=[snapshot("p", 7), snapshot("p", 7)]
    )
    assert collect_sorted_rows(approx_library_size(spark, input_dir)) == [
        (day(1), 1, 0, 0, 1, 0, 0)
    ]


def test_quantiles_stay_within_rank_error_bounds(rows, master):
    quantile_rows = sketches.estimate_score_quantiles(master).collect()
    assert len(quantile_rows) == 11
    for subreddit, count, *estimates in quantile_rows:
        scores = rows.score[rows.subreddit == subreddit]
        assert count == len(scores)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (scores == estimate).any()
            assert (scores < estimate).mean() <= quantile + 0.002
            assert (scores <= estimate).mean() >= quantile - 0.002


def test_heavy_hitters_include_frequent_tracks_and_exclude_rare_tracks(rows, master):
    week_rows = rows[rows["_meta_dt"] >= day(8)]
    exact_shares = {
        key: count / len(week_rows)
        for key, count in Counter(week_rows.track_id).items()
    }
    heavy_hitters_df = sketches.find_heavy_hitter_tracks(master).where(
        "week_start = '2024-04-08'"
    )
    estimates = {
        row.track_id: row.estimated_rows / row.week_rows
        for row in heavy_hitters_df.collect()
    }
    assert {key for key, share in exact_shares.items() if share >= 0.005} <= set(
        estimates
    )
    assert all(exact_shares[key] >= 0.004 for key in estimates)
    assert all(
        abs(estimate - exact_shares[key]) <= 0.001
        for key, estimate in estimates.items()
    )
