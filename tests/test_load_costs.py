"""Tests for the shuffle and sort costs of a load. All IDs and titles are synthetic."""

from __future__ import annotations

import random

from songtide.master.snapshots import MASTER
from songtide.master.staging import stage
from songtide.schemas import MASTER_ROW
from songtide.session import default_setting
from songtide.sources import tables
from songtide.sources.dataset import DataSet
from tests.builders import (
    list_data_files,
    append_input_rows,
    make_dataframe,
    make_landed_file,
    post_line,
    collect_sorted_rows,
    snapshot,
)
from tests.costs import measured


def test_rows_with_unique_keys_are_shuffled_once(
    spark, scratch, tmp_path, as_on_a_cluster
):
    rng = random.Random(1)
    track_names = {f"p{n}": rng.randbytes(500).hex() for n in range(1000)}
    post_file = make_landed_file(1, *map(post_line, track_names), post_line("p0", 0))
    track_file = make_landed_file(
        1,
        *[f"{post_id}\tt\t{name}" for post_id, name in track_names.items()],
        "p1\tNone",
    )
    dataset = DataSet(
        spark,
        append_input_rows(tmp_path, post_files=[post_file], track_files=[track_file]),
    )
    with measured(spark) as metrics:
        staged = stage(dataset.landings(), None, scratch)
        assert collect_sorted_rows(staged.set_aside, "line_text", "reason") == [
            (post_line("p0", 0), "repeated_key"),
            ("p1\tNone", "repeated_key"),
        ]
    assert collect_sorted_rows(staged.rows, "post_id", "track_name") == sorted(
        track_names.items()
    )
    assert 0 < metrics.shuffled < 1.5 * sum(map(len, track_names.values()))


def test_rewrite_sorts_in_small_tasks_regardless_of_max_partition_bytes(
    spark, warehouse, configure, monkeypatch
):
    master = warehouse.table(MASTER)
    snapshots_df = make_dataframe(
        spark, MASTER_ROW, [snapshot(f"p{n}", 1) for n in range(2000)]
    )
    master.append(snapshots_df)
    monkeypatch.setattr(tables, "_ROWS_PER_SORT", 100)
    configure({"spark.sql.files.maxPartitionBytes": "1g"})
    with default_setting(spark, "spark.sql.files.minPartitionNum", 1):
        master.rewrite(master.read().limit(0), kept=master.read())
    assert collect_sorted_rows(master.read()) == collect_sorted_rows(snapshots_df)
    assert len(list_data_files(master.path)) == 5
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1g"
