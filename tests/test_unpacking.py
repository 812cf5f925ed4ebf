"""Test unpacking an archive into a mounted directory tree. All files are synthetic."""

from __future__ import annotations

from pathlib import Path

from songtide.session import shuffle_partitions
from songtide.sources.dataset import DataSet
from songtide.sources.records import TRACKS, read_rows
from tests.builders import (
    list_data_files,
    day,
    append_input_rows,
    make_landed_file,
    collect_sorted_rows,
)


def test_restore_limits_date_partitions_written_per_task(spark, warehouse, tmp_path):
    files = [make_landed_file(n % 20, f"p{n}\tNone", sub=str(n)) for n in range(600)]
    archive = (
        DataSet(spark, append_input_rows(tmp_path, track_files=files)).landings().tracks
    )
    landing = warehouse.restore(archive, "tracks")
    paths = map(Path, list_data_files(landing.root))
    partition_task_pairs = {(path.parts[0], path.name.split("-")[1]) for path in paths}
    assert len(partition_task_pairs) < 20 + shuffle_partitions(spark)
    expected = sorted((day(n % 20), str(n), f"p{n}") for n in range(len(files)))
    assert (
        collect_sorted_rows(read_rows(landing.files(), TRACKS), "dt", "sub", "post_id")
        == expected
    )
