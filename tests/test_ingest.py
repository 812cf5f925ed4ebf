"""Tests for the ingest jobs' side outputs and rerun behavior."""

from __future__ import annotations

import base64
import json
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest

from songtide.ingest import config, messages, playlists, posts, retention, tracks
from songtide.ingest.daily import STAGES, DailyRun, IncompleteLandingError
from songtide.master.load import QUARANTINE
from songtide.master.snapshots import MASTER
from songtide.plans.ingest import lookup_replay_job
from songtide.schemas import LISTINGS, PLAYLIST_TRACKS, RUN_CONFIGS, TASK_MESSAGES
from songtide.sources.dataset import DataSet
from songtide.sources.records import POSTS, TRACKS, read_rows
from tests.builders import (
    make_timestamp,
    list_data_files,
    day,
    append_input_rows,
    make_dataframe,
    make_landed_file,
    listed,
    post_line,
    make_post_task,
    collect_sorted_rows,
    make_run_config,
    snapshot,
    track,
    make_track_task,
)


@pytest.fixture
def data(spark, tmp_path):
    input_dir = append_input_rows(
        tmp_path / "data",
        run_configs=[make_run_config(1, 1, 10, rock="u1", quiet="u2")],
        hot_listings=[
            listed("p1", 1, "Bo - Two"),
            listed("p2", 2, None),
            listed("p3", 3, "no song"),
            listed("p4", 4, "[FRESH] ANA - one"),
            listed("p5", 5, "bo - two"),
        ],
        catalog_tracks=[
            track("t1", "One", "Ana", "Bo", "Cy"),
            track("t2", "Two", "Bo"),
        ],
        audio_features=[{"id": "t1", "energy": 0.5, "duration_ms": 1500}],
        post_files=[
            make_landed_file(1, post_line("p1"), name="a"),
            make_landed_file(
                1,
                post_line("p2", name="Other"),
                name="b",
                written_at=make_timestamp(1, 1, 1),
            ),
        ],
        track_files=[make_landed_file(1, "é", written_at=make_timestamp(-30))],
    )
    return DataSet(spark, input_dir)


def test_queueing_is_idempotent_and_reports_invalid_configs(spark, warehouse, caplog):
    # The second config is intentionally truncated.
    config_rows = [
        make_run_config(1, 1, 5, rock="u1"),
        (2, day(1), '{"post_c'),
        (3, day(1), None),
    ]
    for _ in range(2):
        config.queue_post_tasks(
            make_dataframe(spark, RUN_CONFIGS, config_rows), warehouse
        )
    [(payload,)] = collect_sorted_rows(
        warehouse.table(config.POST_TASK_OUTBOX).read(), "payload"
    )
    expected_task = {
        "sub": "rock",
        "playlist": "best of rock",
        "uri": "u1",
        "post_count": 5,
    }
    assert json.loads(base64.b64decode(payload)) == expected_task
    rejected_df = warehouse.table(config.REJECTED_CONFIGS).read()
    assert collect_sorted_rows(rejected_df, "config_id", "reason") == [
        (2, "malformed"),
        (3, "missing"),
    ]
    assert "2 configurations cannot be read" in caplog.text


def test_top_level_settings_override_entry_settings(spark, tmp_path):
    entries = [{"sub": ""}, {"sub": 2007, "uri": "own", "post_count": 3}]
    path = tmp_path / "config.json"
    path.write_text(
        json.dumps({"post_count": 9, "uri": None, "playlists": entries}, indent=2)
    )
    tasks_df = config.build_post_tasks(
        config.read_config_file(spark, str(path), day(1))
    )
    assert collect_sorted_rows(tasks_df, "entry_no", "sub", "uri", "post_count") == [
        (2, "2007", "own", 9)
    ]


def test_post_tasks_write_posts_rejects_dead_letters_and_outbox_once(
    spark, data, warehouse
):
    landing = warehouse.landing("posts")
    deliveries = [
        make_post_task(1, make_timestamp(1), 3),
        make_post_task(1, make_timestamp(1), 3),
        make_post_task(2, make_timestamp(1, 2), -1),
    ]
    queue_df = make_dataframe(spark, TASK_MESSAGES, deliveries)
    posts.process_post_tasks(queue_df, data.read("hot_listings"), landing, warehouse)
    files_before = list_data_files(warehouse.root)
    posts.process_post_tasks(queue_df, data.read("hot_listings"), landing, warehouse)

    assert files_before <= list_data_files(warehouse.root)
    assert collect_sorted_rows(read_rows(landing.files(), POSTS), "post_id") == [
        ("p1",),
        ("p3",),
    ]
    rejected_df = warehouse.table(posts.REJECTED_POSTS).read()
    assert collect_sorted_rows(rejected_df, "post_id", "reason") == [("p2", "no_title")]
    dead_letters_df = warehouse.table(messages.DEAD_LETTERS).read()
    assert collect_sorted_rows(dead_letters_df, "message_id", "status", "payload") == [
        (2, "incomplete", deliveries[2][3])
    ]
    [(path,)] = collect_sorted_rows(
        warehouse.table(posts.TRACK_TASK_OUTBOX).read(), "blob_path"
    )
    assert Path(urlparse(path).path).is_file()


def test_large_listing_is_limited_to_requested_post_count(
    spark, warehouse, as_on_a_cluster
):
    ranks = {f"p{i}": i % 7 for i in range(3000)}
    listings_df = make_dataframe(
        spark, LISTINGS, [listed(*item) for item in ranks.items()]
    )
    queue_df = make_dataframe(
        spark, TASK_MESSAGES, [make_post_task(1, make_timestamp(1), 2000)]
    )
    landing = warehouse.landing("posts")
    posts.process_post_tasks(queue_df, listings_df, landing, warehouse)
    expected = sorted(ranks, key=lambda post_id: (ranks[post_id], post_id))[:2000]
    assert collect_sorted_rows(read_rows(landing.files(), POSTS), "post_id") == sorted(
        zip(expected)
    )


def test_outbox_feeds_downstream_job(spark, data, warehouse):
    def read_outbox_messages(outbox, topic):
        payloads = collect_sorted_rows(warehouse.table(outbox).read(), "payload")
        rows = [
            (message_id, topic, make_timestamp(1), *payload)
            for message_id, payload in enumerate(payloads)
        ]
        return make_dataframe(spark, TASK_MESSAGES, rows)

    post_landing = warehouse.landing("posts")
    track_landing = warehouse.landing("tracks")
    config.queue_post_tasks(data.read("run_configs"), warehouse)
    queue_df = read_outbox_messages(config.POST_TASK_OUTBOX, messages.POST_TOPIC)
    posts.process_post_tasks(
        queue_df, data.read("hot_listings"), post_landing, warehouse
    )
    queue_df = read_outbox_messages(posts.TRACK_TASK_OUTBOX, messages.TRACK_TOPIC)
    tracks.process_track_tasks(
        queue_df, post_landing, data.catalog(), track_landing, warehouse
    )
    tracks_df = read_rows(track_landing.files(), TRACKS)
    assert collect_sorted_rows(
        tracks_df, "post_id", "track_id", "supporting_artists", "duration_ms"
    ) == [
        ("p1", "t2", None, 200_000.0),
        ("p3", None, None, None),
        ("p4", "t1", "Bo, Cy", 1500.0),
        ("p5", "t2", None, 200_000.0),
    ]


def test_track_tasks_for_one_partition_can_span_runs(spark, data, warehouse):
    track_landing = warehouse.landing("tracks")
    post_landing = data.landings().posts
    for message_id, name in enumerate(["a", "b", "a"]):
        tasks = [
            make_track_task(message_id, make_landed_file(1, name=name)["file_path"]),
            make_track_task(9, "nowhere"),
        ]
        queue_df = make_dataframe(spark, TASK_MESSAGES, tasks)
        tracks.process_track_tasks(
            queue_df, post_landing, data.catalog(), track_landing, warehouse
        )
    tracks_df = read_rows(track_landing.files(), TRACKS)
    assert collect_sorted_rows(tracks_df, "post_id", "track_id") == [
        ("p1", "t1"),
        ("p2", None),
    ]
    missing_file_df = warehouse.table(tracks.TASKS_WITHOUT_FILE).read()
    assert collect_sorted_rows(missing_file_df, "message_id", "blob_path") == [
        (9, "nowhere")
    ]


def test_rebuilds_missing_task_in_multi_file_partition(spark, tmp_path):
    files = [
        make_landed_file(1, post_line(name), name=name)
        for name in ("done", "lost", "queued")
    ]
    input_dir = append_input_rows(
        tmp_path,
        post_files=[*files, make_landed_file(1)],
        track_files=[make_landed_file(1, "done\tNone")],
    )
    queue_df = make_dataframe(
        spark, TASK_MESSAGES, [make_track_task(1, files[2]["file_path"])]
    )
    rebuilt_df = tracks.rebuild_missing_tasks(
        queue_df, DataSet(spark, input_dir).landings()
    )
    [(path, payload)] = collect_sorted_rows(rebuilt_df, "blob_path", "payload")
    assert path == files[1]["file_path"]
    assert json.loads(base64.b64decode(payload)) == {
        messages.FILE_KEY: path,
        "subreddit": "rock",
    }


def test_lookup_replay_is_point_in_time_correct(spark, warehouse, tmp_path):
    def make_search_response(request_id, timestamp, *track_ids):
        response = {"tracks": {"items": [{"id": track_id} for track_id in track_ids]}}
        return request_id, timestamp, "track:One%20artist:Ana", json.dumps(response)

    def make_detail_response(batch_id, day_number, name, features):
        responses = {"tracks": [{"id": "t1", "name": name}]}, {
            "audio_features": [features]
        }
        return batch_id, make_timestamp(day_number), "t1", *map(json.dumps, responses)

    parsed_names = {"parsed_artist": "Ana", "parsed_track": "One"}
    hits = [
        make_search_response(day_number, make_timestamp(day_number, 2), "t1")
        for day_number in (1, 2, 4)
    ]
    input_dir = append_input_rows(
        tmp_path,
        post_master=[
            snapshot("p", day_number, **parsed_names) for day_number in range(1, 6)
        ],
        search_responses=[
            *hits,
            make_search_response(7, make_timestamp(1), "t0"),
            make_search_response(8, make_timestamp(1, 3)),
            make_search_response(9, make_timestamp(5)),
        ],
        detail_responses=[
            make_detail_response(1, 2, "bare", None),
            make_detail_response(2, 3, "with\tsound", {"energy": 0.5}),
            make_detail_response(3, 4, "later", None),
        ],
    )
    assert collect_sorted_rows(
        lookup_replay_job(spark, input_dir), "dt", "track_id", "track_name"
    ) == [
        (day(1), "t1", None),
        (day(2), "t1", "bare"),
        (day(4), "t1", "with sound"),
        (day(5), None, None),
    ]


def test_daily_run_requires_complete_landings_and_resumes_from_any_stage(
    data, warehouse
):
    master = warehouse.table(MASTER)
    landings = warehouse.landing("posts"), warehouse.landing("tracks")
    inputs = data.read("run_configs"), data.read("hot_listings"), data.catalog()
    daily_run = DailyRun(*inputs, *landings, master, warehouse)
    for stage in STAGES[:2]:
        with pytest.raises(IncompleteLandingError, match=f"stage {stage}"):
            daily_run.run(day(1), ["load"])
        daily_run.run(day(1), [stage])
    assert not master.exists()
    daily_run.run(day(1), ["load"])
    stepwise_rows = collect_sorted_rows(master.read())
    assert [row[0] for row in stepwise_rows] == ["p1", "p3", "p4", "p5"]
    daily_run.run(day(1))
    assert collect_sorted_rows(master.read()) == stepwise_rows


def test_refresh_overwrites_or_clears_only_configured_playlists(spark, data, warehouse):
    existing_rows = [
        ("u1", 7, "old"),
        ("u2", 1, "old"),
        ("u3", 1, None),
        ("u3", 2, "kept"),
    ]
    playlists.store_playlists(
        make_dataframe(spark, PLAYLIST_TRACKS, existing_rows), warehouse
    )
    inputs = map(data.read, ["run_configs", "hot_listings", "catalog_tracks"])
    refresh = playlists.PlaylistRefresh(*inputs, day(1))
    refresh.apply(warehouse)
    entries_df = playlists.read_playlists(warehouse)
    assert collect_sorted_rows(entries_df) == [
        ("u1", 1, "t2"),
        ("u1", 2, "t1"),
        *existing_rows[2:],
    ]
    updates_df = warehouse.table(playlists.PLAYLIST_UPDATES).read()
    assert collect_sorted_rows(updates_df, "uri", "track_ids") == [
        ("u1", ["t2", "t1"]),
        ("u2", []),
    ]
    assert refresh.changes(entries_df).isEmpty()


def test_files_expire_at_max_age_and_are_not_reingested(data, warehouse):
    store = warehouse.table(retention.FILE_STORE)
    now = make_timestamp(1) + timedelta(days=730)
    retention.store_files(data.landings(), store)
    assert retention.expire_files(store, now) == 2
    retention.store_files(data.landings(), store)
    assert retention.expire_files(store, now) == 0
    report_df = retention.build_retention_report(store, now)
    assert collect_sorted_rows(report_df, "landing", "age_days", "deleted") == [
        ("posts", 729, False),
        ("posts", 730, True),
        ("tracks", 761, True),
    ]
    retained_df = read_rows(retention.get_retained_landings(store).posts.files(), POSTS)
    assert collect_sorted_rows(retained_df, "post_id") == [("p2",)]
    assert retention.get_retained_landings(store).tracks.files().isEmpty()


def test_master_is_backfilled_from_retained_files(data, warehouse):
    store = warehouse.table(retention.FILE_STORE)
    now = make_timestamp(1) + timedelta(days=730)
    master = warehouse.table(MASTER)
    quarantine = warehouse.table(QUARANTINE)
    retention.store_files(data.landings(), store)
    for expected_inserts in (1, 0):
        report_df = retention.load_retained(store, master, quarantine, now)
        assert collect_sorted_rows(report_df) == [
            (day(1), "rock", 2, 1, 1, 0, 1, expected_inserts, 0)
        ]
    assert collect_sorted_rows(master.read(), "post_id") == [("p2",)]


def test_expire_files_rejects_invalid_arguments(warehouse):
    store = warehouse.table(retention.FILE_STORE)
    with pytest.raises(ValueError, match="time zone"):
        retention.expire_files(store, make_timestamp(1).replace(tzinfo=None))
    with pytest.raises(ValueError, match="age limit"):
        retention.expire_files(store, make_timestamp(1), max_age_days=0)
