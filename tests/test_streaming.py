"""Test streaming jobs and monitors with late data, duplicate deliveries and replayed batches."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from songtide.ingest.posts import TRACK_TASK_OUTBOX
from songtide.master.snapshots import MASTER
from songtide.plans import sql
from songtide.sources.dataset import DataSet
from songtide.sources.drills import FaultInjectingTable
from songtide.sources.landing import Landings
from songtide.sources.records import POSTS, TRACKS, read_rows
from songtide.streaming import jobs, monitors
from tests.builders import (
    make_timestamp,
    list_data_files,
    day,
    append_input_rows,
    read_input_rows,
    make_landed_file,
    listed,
    post_line,
    make_post_task,
    collect_sorted_rows,
    track,
)
from tests.compare import assert_matches, connect

MONITORS = {
    "stream_message_health": (
        monitors.watch_messages,
        monitors.MESSAGE_HEALTH,
        ["task_messages"],
    ),
    "stream_post_state": (monitors.watch_posts, monitors.POST_STATE, ["hot_listings"]),
    "stream_artist_buzz": (
        monitors.watch_artists,
        monitors.ARTIST_BUZZ,
        ["hot_listings"],
    ),
    "stream_landing_readiness": (
        monitors.watch_landings,
        monitors.LANDING_READINESS,
        ["post_files", "track_files"],
    ),
}


@pytest.fixture
def inbox(spark, tmp_path):
    """Return a dataset seeded with listings and a catalog that tests can append rows to."""
    input_dir = append_input_rows(
        tmp_path,
        hot_listings=[listed(f"p{rank}", rank) for rank in (1, 2, 3)],
        catalog_tracks=[track("t1", "One", "Ana"), track("t0", "Zero", "Ana")],
        audio_features=[],
    )
    return DataSet(spark, input_dir)


def delete_last_commit(warehouse, query_name):
    """Force a replay of the last batch by simulating a crash before its checkpoint commit."""
    commits_dir = Path(warehouse.path(f"checkpoints/{query_name}/commits"))
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", MONITORS)
def test_monitors_ignore_arrival_order_and_replays(
    spark, odd_dir, warehouse, tmp_path, name
):
    start_monitor, table_spec, input_tables = MONITORS[name]
    rows_by_table = {table: read_input_rows(odd_dir, table) for table in input_tables}
    for rows in rows_by_table.values():
        random.Random(1).shuffle(rows)
    dataset = DataSet(spark, str(tmp_path))
    for batch_index in range(3):
        append_input_rows(
            tmp_path,
            **{table: rows[batch_index::3] for table, rows in rows_by_table.items()},
        )
        source = (
            dataset.stream(*input_tables)
            if len(input_tables) == 1
            else dataset.landings()
        )
        start_monitor(source, warehouse).awaitTermination()
        if batch_index == 1:
            delete_last_commit(warehouse, table_spec.name)
    columns = connect(odd_dir).sql(sql.build_statement(name)).columns
    assert_matches(
        warehouse.table(table_spec).read().select(*columns),
        sql.build_statement(name),
        odd_dir,
    )


def test_latest_post_task_takes_precedence_regardless_of_arrival_order(
    inbox, warehouse, tmp_path
):
    landing = warehouse.landing("posts")

    def ingest_and_count_posts(*task_args):
        append_input_rows(tmp_path, task_messages=[make_post_task(*task_args)])
        query = jobs.ingest_posts(
            inbox.stream("task_messages"), inbox, landing, warehouse
        )
        query.awaitTermination()
        return read_rows(landing.files(), POSTS).count()

    assert ingest_and_count_posts(5, make_timestamp(1, 2), 2) == 2
    delete_last_commit(warehouse, "ingest_posts")
    assert ingest_and_count_posts(6, make_timestamp(1, 1), 3) == 2
    assert ingest_and_count_posts(7, make_timestamp(1, 2), 0) == 0
    outbox_df = warehouse.table(TRACK_TASK_OUTBOX).read()
    assert collect_sorted_rows(outbox_df, "blob_path") == collect_sorted_rows(
        landing.files(), "file_path"
    )


def test_track_lookup_covers_all_partition_files_across_batches(
    inbox, warehouse, tmp_path
):
    append_input_rows(
        tmp_path, track_files=[make_landed_file(1, sub="done", file_text="")]
    )
    landing = warehouse.landing("tracks")
    first_batch = [
        make_landed_file(1, post_line("p1", name="Zero")),
        make_landed_file(1, post_line("x"), sub="done"),
    ]
    for files in (
        first_batch,
        [make_landed_file(1, post_line("p1"), post_line("p2"), name="b")],
    ):
        append_input_rows(tmp_path, post_files=files)
        posts, existing_tracks = inbox.landings()
        jobs.ingest_tracks(
            posts, inbox, landing, warehouse, done=existing_tracks
        ).awaitTermination()
    tracks_df = read_rows(landing.files(), TRACKS)
    assert collect_sorted_rows(tracks_df, "post_id", "track_id") == [
        ("p1", "t0"),
        ("p2", "t1"),
    ]


def test_upsert_master_handles_out_of_order_tracks_and_interrupted_write(
    inbox, warehouse, tmp_path
):
    master = warehouse.table(MASTER)
    append_input_rows(
        tmp_path,
        post_files=[make_landed_file(2, post_line("p"))],
        track_files=[make_landed_file(1, "p\tearly")],
    )
    jobs.upsert_master(inbox.landings(), master, warehouse).awaitTermination()
    columns = ["_meta_dt", "track_id", "_meta_is_original"]
    assert collect_sorted_rows(master.read(), *columns) == [(day(2), None, True)]

    append_input_rows(
        tmp_path,
        post_files=[make_landed_file(1, post_line("p"))],
        track_files=[make_landed_file(2, "p\tlate")],
    )
    with pytest.raises(StreamingQueryException, match="StoppedWrite"):
        jobs.upsert_master(
            inbox.landings(), FaultInjectingTable.of(master), warehouse
        ).awaitTermination()
    jobs.upsert_master(inbox.landings(), master, warehouse).awaitTermination()
    assert collect_sorted_rows(master.read(), *columns) == [
        (day(1), "early", True),
        (day(2), "late", False),
    ]


def test_streaming_pipeline_runs_end_to_end_through_landing_directories(
    inbox, warehouse, tmp_path
):
    landings = Landings(warehouse.landing("posts"), warehouse.landing("tracks"))
    master = warehouse.table(MASTER)
    for post_count in (1, 3):
        append_input_rows(
            tmp_path,
            task_messages=[make_post_task(post_count, make_timestamp(1), post_count)],
        )
        messages = inbox.stream("task_messages")
        jobs.ingest_posts(messages, inbox, landings.posts, warehouse).awaitTermination()
        jobs.ingest_tracks(
            landings.posts, inbox, landings.tracks, warehouse
        ).awaitTermination()
        jobs.upsert_master(landings, master, warehouse).awaitTermination()
        assert collect_sorted_rows(master.read(), "track_id") == [("t1",)] * post_count
        # By the time these batches are replayed, the files they reference will have been replaced.
        delete_last_commit(warehouse, "ingest_tracks")
        delete_last_commit(warehouse, "upsert_master")


def test_streams_handle_long_and_escaped_subreddit_names(inbox, warehouse, tmp_path):
    long_name, special_char_name = "a" * 260, ":" * 90
    tasks = [
        make_post_task(1, make_timestamp(1), 1, long_name),
        make_post_task(2, make_timestamp(1), 1, special_char_name),
    ]
    append_input_rows(
        tmp_path, task_messages=tasks, hot_listings=[listed("p", 1, sub=long_name)]
    )
    landings = Landings(warehouse.landing("posts"), warehouse.landing("tracks"))
    messages = inbox.stream("task_messages")
    jobs.ingest_posts(messages, inbox, landings.posts, warehouse).awaitTermination()
    jobs.ingest_tracks(
        landings.posts, inbox, landings.tracks, warehouse
    ).awaitTermination()
    monitors.watch_landings(landings, warehouse).awaitTermination()
    assert collect_sorted_rows(
        read_rows(landings.tracks.files(), TRACKS), "sub", "track_id"
    ) == [(long_name, "t1")]
    readiness_df = warehouse.table(monitors.LANDING_READINESS).read()
    assert collect_sorted_rows(readiness_df, "sub", "status") == [
        (special_char_name, "late"),
        (long_name, "late"),
    ]


def test_single_post_batch_rewrites_only_affected_bucket(inbox, warehouse, tmp_path):
    table = warehouse.table(monitors.POST_STATE)
    monitors.watch_posts(inbox.stream("hot_listings"), warehouse).awaitTermination()
    files_before = list_data_files(table.path)
    append_input_rows(
        tmp_path, hot_listings=[listed("p1", 9, fetched_at=make_timestamp(2))]
    )
    query = monitors.watch_posts(inbox.stream("hot_listings"), warehouse)
    query.awaitTermination()
    assert not query.lastProgress["stateOperators"]
    assert len(files_before) > len(files_before - list_data_files(table.path)) == 1
    assert collect_sorted_rows(table.read(), "best_rank", "last_rank") == [
        (1, 9),
        (2, 2),
        (3, 3),
    ]
