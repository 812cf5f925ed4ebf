"""Test distributed reads of a mounted directory against Spark's file source, on synthetic files."""

from __future__ import annotations

from songtide.sources import walking
from songtide.sources.landing import FolderLanding
from songtide.sources.records import POSTS, read_rows
from tests.builders import day, post_line, collect_sorted_rows


def write_file(root, relative_path, content):
    path = root / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def test_read_tree_matches_spark_binary_file_source(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(walking, "_BYTES_PER_BATCH", 300)
    monkeypatch.setattr(walking, "_PATHS_PER_BATCH", 2)
    visible_paths = [
        "top",
        "a/one",
        "a/b c%20/語",
        "a/b/c/d/deep",
        "_k=v/two",
        "a/b/_k=v",
    ]
    hidden_paths = [
        "_SUCCESS",
        ".x",
        "_aliases/x",
        "a/.tmp/x",
        "a/b/_x",
        "a/b/.k=v",
        "a/b/x._COPYING_",
    ]
    for path in (*visible_paths, *hidden_paths):
        write_file(tmp_path, path, path.encode() * 10 + b"\xff\x00")
    write_file(tmp_path, "a/b/empty", b"")
    actual_df = walking.read_tree(spark, str(tmp_path), 2)
    expected_df = spark.read.load(str(tmp_path), "binaryFile", recursiveFileLookup=True)
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        expected_df, *actual_df.columns
    )
    write_file(tmp_path, "a/b/later", b"x")
    assert actual_df.count() == len(visible_paths)


def test_full_landing_scan_plan_does_not_grow_with_file_count(spark, tmp_path):
    for n in range(1000):
        write_file(
            tmp_path,
            f"dt={day(1)}/sub={n}/data.tsv",
            f"header\n{post_line(f'p{n}')}".encode(),
        )
    files_df = FolderLanding(spark, str(tmp_path)).files()
    assert len(files_df.inputFiles()) <= max(8, spark.sparkContext.defaultParallelism)
    expected = sorted((day(1), str(n), f"p{n}") for n in range(1000))
    assert (
        collect_sorted_rows(read_rows(files_df, POSTS), "dt", "sub", "post_id")
        == expected
    )
