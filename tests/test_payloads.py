"""Tests for malformed and duplicate-key JSON under Spark's defaults. All payloads are synthetic."""

from __future__ import annotations

import base64

from songtide.plans import catalog, ingest
from tests.builders import make_timestamp, day, append_input_rows, collect_sorted_rows

TWICE = '"other": 1, "other": {"a": 1, "a": 2}'


def test_message_decode_handles_duplicate_keys_and_invalid_payloads(spark, tmp_path):
    tasks = [
        '{TWICE, "sub": 2007, "post_count": 5}',
        '{"sub": "old", "sub": "new", "post_count": "5"}',
        '{"sub": {"name": "rock"}, "post_count": 5}',
        '{TWICE, "sub": "rock", "post_count": 5} x',
        "{'sub': 'rock', 'post_count': 5}",
    ]
    payloads = [
        base64.b64encode(task.replace("TWICE", TWICE).encode()).decode()
        for task in tasks
    ]
    messages = [
        (message_id, "post_tasks", make_timestamp(1), payload)
        for message_id, payload in enumerate(payloads)
    ]
    decoded_df = ingest.message_decode(
        spark, append_input_rows(tmp_path, task_messages=messages)
    )
    assert collect_sorted_rows(
        decoded_df, "message_id", "status", "sub", "post_count"
    ) == [
        (0, "valid", "2007", 5),
        (1, "incomplete", "new", None),
        (2, "incomplete", None, 5),
        (3, "undecodable", None, None),
        (4, "undecodable", None, None),
    ]


def test_search_top_hit_classifies_response_outcomes(spark, tmp_path):
    expected = {
        '{TWICE, "tracks": {"items": [{TWICE, "id": "t1"}, 5]}}': ("t1", None, "found"),
        '{TWICE, "tracks": {"items": [null, {"id": "t1"}]}}': (None, None, "no_hit"),
        '{"tracks": 5, "error": {TWICE, "status": 429}}': (None, 429, "error"),
        '{"tracks": {"items": [{"id": {"a": 1}}]}}': (None, None, "no_hit"),
        '{"tracks": {"items": [{"id": "t1"}]}},"end of document"': (
            None,
            None,
            "malformed",
        ),
        '{"tracks": {"items": [{"id": "t1"}]}},"end of document"]': (
            None,
            None,
            "malformed",
        ),
        '{TWICE, "tracks": {"items": [{"id": "t1"}]}': (None, None, "malformed"),
    }
    responses = [
        (n, make_timestamp(1), "", body.replace("TWICE", TWICE))
        for n, body in enumerate(expected)
    ]
    hits_df = catalog.search_top_hit(
        spark, append_input_rows(tmp_path, search_responses=responses)
    )
    assert [row[1:] for row in collect_sorted_rows(hits_df)] == list(expected.values())


def test_config_fanout_skips_non_object_entries(spark, tmp_path):
    entries_json = '[7, null, {TWICE, "sub": "a", "uri": "u"}]'
    config_json = (
        f'{{TWICE, "uri": null, "playlists": {entries_json}, "post_count": 3}}'
    )
    input_dir = append_input_rows(
        tmp_path, run_configs=[(1, day(1), config_json.replace("TWICE", TWICE))]
    )
    tasks_df = ingest.config_fanout_job(spark, input_dir)
    assert collect_sorted_rows(tasks_df, "entry_no", "sub", "uri", "post_count") == [
        (3, "a", "u", 3)
    ]


def test_detail_response_flatten_handles_duplicate_keys_and_null_items(spark, tmp_path):
    artists_json = '[{TWICE, "id": "a1", "name": "Ana"}, {"name": "Bo"}]'
    track_json = (
        f'{{TWICE, "id": "t1", "album": {{"id": "l1"}}, "artists": {artists_json}}}'
    )
    tracks_json = f'{{"tracks": [null, {track_json}]}}'
    features_json = (
        '{"audio_features": [null, {TWICE, "energy": 0.25, "duration_ms": 1500}]}'
    )
    responses = [
        (
            1,
            make_timestamp(1),
            "",
            *(body.replace("TWICE", TWICE) for body in (tracks_json, features_json)),
        )
    ]
    flattened_df = catalog.detail_response_flatten(
        spark, append_input_rows(tmp_path, detail_responses=responses)
    )
    columns = [
        "item_no",
        "album_id",
        "artist_name",
        "supporting_artists",
        "energy",
        "duration_ms",
    ]
    assert collect_sorted_rows(flattened_df, *columns) == [
        (2, None, "Ana", ["Bo"], 0.25, 1500)
    ]
