"""End-to-end CLI tests that run commands against a single warehouse, as a scheduler would."""

from __future__ import annotations

import pytest

from songtide import cli
from songtide.analytics.communities import DAILY_SUMMARY
from songtide.ingest import config, playlists, retention
from songtide.master import library
from songtide.master.snapshots import MASTER
from songtide.streaming import monitors
from tests.builders import (
    make_timestamp,
    day,
    append_input_rows,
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
def songtide(warehouse, tmp_path):
    """Return a function that runs a CLI command, supplying the path options it accepts."""
    post_fields = {
        "parsed_artist": "Ana",
        "parsed_track": "One",
        "title": '"Ana - ""One"""',
    }
    data_dir = append_input_rows(
        tmp_path / "data",
        run_configs=[make_run_config(1, 1, 1, rock="u1")],
        task_messages=[
            make_post_task(1, make_timestamp(1), 2),
            make_track_task(2, make_landed_file(2)["file_path"]),
        ],
        hot_listings=[listed("p1", 1), listed("p2", 2, "no song")],
        catalog_tracks=[track("t1", "One", "Ana")],
        audio_features=[{"id": "t1", "liveness": 0.5}],
        post_files=[make_landed_file(2, post_line("late"))],
        post_master=[
            *[snapshot("p1", 0, **post_fields)] * 2,
            snapshot("p0", 0, track_id="t1"),
        ],
    )
    default_paths = {
        "--data": data_dir,
        "--warehouse": warehouse.root,
        "--posts": f"{tmp_path}/posts/{{folder}}/*.tsv",
        "--tracks": f"{tmp_path}/tracks/{{folder}}/*.txt",
    }

    def run_command(command_line):
        command, *args = command_line.split()
        accepted_options = cli.COMMANDS[getattr(cli, command.replace("-", "_"))]
        path_args = [
            f"{option}={default_paths[option]}"
            for option in accepted_options
            if option in default_paths
        ]
        cli.main([command, *path_args, *args])

    return run_command


def test_daily_pipeline_runs_from_config_to_report(
    spark, songtide, warehouse, tmp_path
):
    (tmp_path / "config.json").write_text(make_run_config(1, 1, 2, rock="u1")[2])
    songtide(f"daily --day 2024-04-01 --config {tmp_path}/config.json")
    songtide("refresh-playlists --day 2024-04-01")
    songtide("update-library --slice-start 2024-04-01")
    songtide("expire --now 2024-04-01T00:00Z")
    report_path = f"{tmp_path}/top"
    songtide(
        f"run current_top_posts week=2024-04-01 --data {warehouse.root} --output {report_path}"
    )
    assert collect_sorted_rows(warehouse.table(MASTER).read(), "post_id") == [
        ("p1",),
        ("p2",),
    ]
    assert collect_sorted_rows(playlists.read_playlists(warehouse)) == [("u1", 1, "t1")]
    assert collect_sorted_rows(
        library.read_library(warehouse), "track_id", "first_dt"
    ) == [("t1", day(1))]
    assert warehouse.table(retention.FILE_STORE).read().dropna().count() == 2
    assert collect_sorted_rows(spark.read.parquet(report_path), "place", "post_id") == [
        (1, "p1")
    ]


def test_pipeline_stages_run_individually(spark, songtide, warehouse, tmp_path):
    archive_option = f"--posts {tmp_path}/data/post_files.parquet"
    songtide("queue-tasks --day 2024-04-01")
    songtide("ingest-posts")
    songtide(f"ingest-tracks {archive_option}")
    songtide("load --strict --table trial --register trial_master")
    assert collect_sorted_rows(spark.table("trial_master"), "post_id") == [
        ("p1",),
        ("p2",),
    ]
    slice_options = "--slice-start 2024-04-01 --slice-end 2024-04-02"
    songtide(f"load-missing --table trial {slice_options} {archive_option}")
    assert ("late", "t1") in collect_sorted_rows(
        warehouse.table(MASTER, "trial").read(), "post_id", "track_id"
    )
    assert warehouse.table(config.POST_TASK_OUTBOX).read().count() == 1


def test_loads_and_lookups_read_from_file_store(songtide, warehouse, tmp_path):
    store_path = f"{tmp_path}/store"
    now_option = "--now 2024-04-03T00:00Z"
    store_options = f"--posts store:{store_path} --tracks store:{store_path}"
    songtide(
        f"expire {now_option} --store {store_path} --posts {tmp_path}/data/post_files.parquet"
    )
    songtide(f"load-retained {now_option} --store {store_path}")
    assert collect_sorted_rows(
        warehouse.table(MASTER).read(), "post_id", "track_id"
    ) == [("late", None)]
    lookups_glob = f"{tmp_path}/lookups/{{folder}}/*.tsv"
    songtide(
        f"take-over --quoted {store_options} --lookups {lookups_glob} --slice-start 2024-04-02"
    )
    assert collect_sorted_rows(
        warehouse.table(MASTER).read(), "post_id", "track_id"
    ) == [("late", "t1")]
    songtide(
        f"stream-tracks --posts {tmp_path}/data/post_files.parquet --done {lookups_glob}"
    )
    assert not (tmp_path / "tracks").exists()


def test_repair_commands_fix_imported_table(songtide, warehouse):
    songtide("import-master")
    with pytest.raises(FileExistsError):
        songtide("import-master")
    for repair in ("flags", "duplicates", "quotes", "matches", "columns"):
        songtide(f"repair-{repair}")
    master_df = warehouse.table(MASTER).read()
    assert collect_sorted_rows(
        master_df, "post_id", "title", "track_id", "liveness", "_meta_is_current"
    ) == [
        ("p0", "Ana - One", "t1", 0.5, True),
        ("p1", 'Ana - "One"', "t1", 0.5, True),
    ]


def test_streaming_and_monitor_commands_populate_tables(songtide, warehouse):
    for command in ("stream-posts", "stream-tracks", "stream-master", "monitor"):
        songtide(command)
    assert collect_sorted_rows(warehouse.table(MASTER).read(), "track_id") == [
        ("t1",),
        (None,),
    ]
    readiness_df = warehouse.table(monitors.LANDING_READINESS).read()
    assert collect_sorted_rows(readiness_df, "dt", "sub", "status") == [
        (day(1), "rock", "late")
    ]


def test_published_report_can_be_saved_to_warehouse(songtide, warehouse):
    songtide(f"run community_daily_summary warehouse={warehouse.root}")
    assert collect_sorted_rows(
        warehouse.table(DAILY_SUMMARY).read(), "subreddit", "posts"
    ) == [("rock", 2)]


def test_plans_are_listed_with_descriptions(capsys):
    cli.main(["plans"])
    assert "title_parse: The artist and track" in capsys.readouterr().out


def test_rejects_invalid_arguments(songtide):
    with pytest.raises(SystemExit):
        songtide("load --slice-end 2024-04-01")
    with pytest.raises(ValueError, match="takes"):
        songtide("run trending_tracks month=2024-04-01")
