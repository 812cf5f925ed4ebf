"""Tests for audits on small inputs with hand-computed results. Malformed lines are synthetic."""

from __future__ import annotations

import json

from songtide.plans import catalog, landing, master
from tests.builders import (
    make_timestamp,
    day,
    append_input_rows,
    make_landed_file,
    post_line,
    collect_sorted_rows,
    snapshot,
)


def test_upsert_preview_classifies_keys_as_insert_replace_or_keep(spark, tmp_path):
    master_rows = [
        snapshot("a", -1),
        snapshot("a", 0, score=3),
        snapshot("a", 0, subreddit="pop"),
    ]
    data_dir = append_input_rows(
        tmp_path,
        post_master=[*master_rows, snapshot("b", -1), snapshot("b", 0)],
        post_files=[
            make_landed_file(day_number, post_line("a", 3)) for day_number in (0, 1, 2)
        ],
        track_files=[],
    )
    assert collect_sorted_rows(master.upsert_preview(spark, data_dir)) == [
        ("a", day(0), "replace", 2, 3, 3, 1),
        ("a", day(1), "insert", 0, None, 3, 1),
        ("b", day(0), "keep", 1, 1, None, 0),
    ]


def test_slice_validation_requires_no_malformed_lines_or_duplicate_keys(
    spark, tmp_path
):
    posts = [
        make_landed_file(1, *map(post_line, "abc"), "cut\toff"),
        make_landed_file(1, post_line("a"), sub="pop"),
    ]
    tracks = [
        make_landed_file(
            1, "b\tt1", "b\tt2", "c\tt1", "orphan\tt1", "orphan\tt1", "\tt1"
        ),
        make_landed_file(2),
    ]
    data_dir = append_input_rows(tmp_path, post_files=posts, track_files=tracks)
    assert collect_sorted_rows(landing.slice_validation(spark, data_dir)) == [
        (day(1), 4, 5, 1, 1, 2, False),
        (day(2), 0, 0, 0, 0, 0, True),
    ]


def test_landing_partition_resumes_at_first_incomplete_step(spark, tmp_path):
    data_dir = append_input_rows(
        tmp_path,
        post_files=[
            make_landed_file(day_number, post_line("a"), post_line("a"))
            for day_number in (1, 2, 3)
        ],
        track_files=[
            make_landed_file(1, "a\tt1", sub="Rock"),
            make_landed_file(2, "a\tNone"),
            make_landed_file(3, "a\tt1"),
        ],
        post_master=[snapshot("a", 1), snapshot("a", 3, subreddit="pop")],
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(landing.landing_completeness(spark, data_dir))
    ] == [
        (1, 0, 1, "lookup"),
        (1, 1, 0, "load"),
        (1, 1, 1, "none"),
    ]


def test_orphan_is_attributed_to_previous_day_only_if_missing_there(spark, tmp_path):
    late_file = make_landed_file(2, "a\tNone", "a\tt2", "a\tT3", "b\tNone")
    posts = [make_landed_file(1, post_line("a"), post_line("b"))]
    data_dir = append_input_rows(
        tmp_path,
        post_files=posts,
        track_files=[make_landed_file(1, "b\tt1"), late_file],
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(landing.orphan_track_rows(spark, data_dir))
    ] == [
        ("a", 3, "T3", day(1)),
        ("b", 1, None, None),
    ]


def test_gap_backfill_requires_valid_lines_with_exact_subreddit_name(spark, tmp_path):
    posts = [
        make_landed_file(2, post_line("a")),
        make_landed_file(3),
        make_landed_file(4, post_line("a"), sub="Rock"),
    ]
    master_rows = [snapshot("a", day_number) for day_number in (1, 5, 5, 6, 8)]
    data_dir = append_input_rows(tmp_path, post_files=posts, post_master=master_rows)
    assert collect_sorted_rows(landing.collection_gaps(spark, data_dir)) == [
        ("rock", day(2), day(4), 3, 1),
        ("rock", day(7), day(7), 1, 0),
    ]


def test_track_is_retried_until_audio_features_are_received(spark, tmp_path):
    tracks_json = json.dumps({"tracks": [{"id": "t1"}, {"id": "t2"}, None]})
    features_json = json.dumps({"audio_features": [{"energy": 0.5}]})
    responses = [
        (1, make_timestamp(1), "t1,t3", None, None),
        (2, make_timestamp(2), "t1,t2,t3", tracks_json, features_json),
    ]
    retries_df = catalog.detail_retry_tracks(
        spark, append_input_rows(tmp_path, detail_responses=responses)
    )
    actual = collect_sorted_rows(retries_df, "track_id", "attempts", "missing")
    assert actual == [("t2", 1, "features"), ("t3", 2, "details")]
