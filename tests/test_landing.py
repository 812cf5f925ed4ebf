"""Tests for writing and reading landing files. All malformed input is synthetic."""

from __future__ import annotations

import csv
import io
import random
from hashlib import sha256
from pathlib import Path

import pytest

from songtide.plans.landing import post_landing_read_quoted
from songtide.schemas import ARCHIVED_FILES, POST_LINE
from songtide.sources import landing as landing_module
from songtide.sources.landing import FolderLanding, with_partition_columns
from songtide.sources.records import (
    POSTS,
    TRACKS,
    read_quoted_rows,
    read_rows,
    find_rejects,
)
from tests.builders import (
    list_data_files,
    day,
    make_dataframe,
    read_input_rows,
    make_landed_file,
    post_line,
    collect_sorted_rows,
)

LINE_COLUMNS = {
    "dt": "date",
    "sub": "string",
    **POST_LINE,
    "part": "int",
    "place": "int",
}


def files(spark, *archived_files):
    return with_partition_columns(make_dataframe(spark, ARCHIVED_FILES, archived_files))


def land(landing, *rows, due=()):
    lines = [(*row, 0, position) for position, row in enumerate(rows)]
    partitions = [
        {"dt": dt, "sub": sub, "part": 0}
        for dt, sub in {*due, *(row[:2] for row in rows)}
    ]
    spark = landing.spark
    landing.land(
        make_dataframe(spark, LINE_COLUMNS, lines),
        POST_LINE,
        "place",
        make_dataframe(spark, LINE_COLUMNS, partitions),
    )


def make_post(post_id, day_number=1, sub="rock", title="A - B"):
    return day(day_number), sub, post_id, title, sub, -1, 1e-9, None, title


def test_reader_pads_and_truncates_rows_and_handles_mixed_line_endings(spark):
    text = (
        'head\r\np1\t"T\\\ts\t+1\t.5\rp2\tNA\ts\t2\t1e0\t a \t\textra\n\np3\tT\ts\t3\t1'
    )
    posts_df = read_rows(
        files(spark, make_landed_file(1, sub="2007", file_text=text)), POSTS
    )
    assert collect_sorted_rows(posts_df) == [
        (day(1), "2007", "p1", '"T\\', "s", 1, 0.5, None, None),
        (day(1), "2007", "p2", "NA", "s", 2, 1.0, " a ", None),
        (day(1), "2007", "p3", "T", "s", 3, 1.0, None, None),
    ]


def test_rejects_include_line_number_and_reason(spark):
    invalid_lines = [
        post_line("p", score) for score in ("1.0", " 1", "1L", 2**63)
    ] + ["p\tT\ts\t1\t1d"]
    file = make_landed_file(1, post_line("good"), "", "p\t\ts\tx\t1", *invalid_lines)
    bad_path_file = make_landed_file(
        1, post_line("p"), file_path="landing/dt=2024-02-30/sub=rock/data.tsv"
    )
    assert collect_sorted_rows(
        find_rejects(files(spark, file, bad_path_file), POSTS),
        "line_no",
        "reason",
        "line_text",
    ) == [
        (0, "bad_path", None),
        (4, "missing_required", "p\t\ts\tx\t1"),
        *[(5 + index, "bad_number", line) for index, line in enumerate(invalid_lines)],
    ]


def test_legacy_null_markers_are_column_specific(spark):
    file = make_landed_file(
        1, "p1\tNone\tNone\tNaN", "None\tNaN\tNaN\t1.5E1", "p3\tt\tn\tnan"
    )
    tracks_df = read_rows(files(spark, file), TRACKS)
    assert collect_sorted_rows(
        tracks_df, "post_id", "track_id", "track_name", "track_popularity"
    ) == [
        ("None", "NaN", "NaN", 15.0),
        ("p1", None, "None", None),
    ]


def test_quoted_reader_round_trips_csv_writer_output(spark):
    rng = random.Random(1)

    def make_random_text():
        return "".join(rng.choices('a "\t\r\n\\é', k=rng.randint(1, 6)))

    rows = [
        (
            f"p{i}",
            make_random_text(),
            "s",
            i,
            0.5,
            make_random_text(),
            make_random_text(),
        )
        for i in range(3000)
    ]
    rows.append(("long", 'a"\n' * 100_000, "s", 1, 0.5, None, None))
    buffer = io.StringIO()
    csv.writer(buffer, delimiter="\t").writerows([POST_LINE, *rows])
    posts_df = read_quoted_rows(
        files(spark, make_landed_file(1, file_text=buffer.getvalue())), POSTS
    )
    assert collect_sorted_rows(posts_df, *POST_LINE) == sorted(rows)


def test_quoted_reader_drops_malformed_records(spark):
    lines = [
        'p1\t"a"b\ts\t1\t1',
        'p2\ta"b\ts\t1\t1',
        'p3\t"open\ts\t1\t1',
        "p4\tlost\ts\t1\t1",
    ]
    posts_df = read_quoted_rows(files(spark, make_landed_file(1, *lines)), POSTS)
    assert collect_sorted_rows(posts_df, "post_id", "title") == [("p2", 'a"b')]


def test_quoted_reader_matches_csv_reader_on_realistic_files(spark, data_dir):
    def iter_valid_records(text):
        reader = csv.reader(io.StringIO(text, newline=""), delimiter="\t", strict=True)
        while True:
            try:
                yield from reader
                return
            except csv.Error:
                continue

    # Mask embedded tabs and line endings so the unquoted reader can validate the same records.
    masks = str.maketrans("\t\r\n", "⇥⇤⏎")
    archived_files = read_input_rows(data_dir, "post_files")
    for file in archived_files:
        records = iter_valid_records(file["file_text"])
        lines = (
            "\t".join(field.translate(masks) for field in record) for record in records
        )
        file["file_text"] = "\n".join(lines)
    actual = [
        tuple(
            value.translate(masks) if isinstance(value, str) else value for value in row
        )
        for row in post_landing_read_quoted(spark, data_dir).collect()
    ]
    expected = collect_sorted_rows(read_rows(files(spark, *archived_files), POSTS))
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_text_and_subreddit_names_round_trip(warehouse):
    titles = [' "a" ', "\\", "#x", "'", "a,b", "\x00", "﻿😀", " \x85", "null"]
    subs = ["2007", "007", "a b+c%20", "x/y:z=*", "Ünï", "_hidden", ".", "Rock", "rock"]
    rows = [make_post(title, sub=sub, title=title) for title in titles for sub in subs]
    landing = warehouse.landing("posts")
    land(landing, *rows)
    assert collect_sorted_rows(read_rows(landing.files(), POSTS)) == sorted(rows)


def test_path_unsafe_partition_values_round_trip(warehouse):
    long_name = "a" * 260
    subs = [
        long_name,
        ":" * 90,
        "語" * 84,
        "b" * 251,
        "nul\x00",
        "~" + sha256(long_name.encode()).hexdigest(),
    ]
    landing = warehouse.landing("posts")
    land(landing, *[make_post("old", sub=sub) for sub in subs])
    land(landing, make_post("new", sub=long_name), due=[(day(1), "?" * 90)])
    expected = sorted([(long_name, "new"), *[(sub, "old") for sub in subs[1:]]])
    for source in (landing, warehouse.restore(landing, "copy")):
        assert (
            collect_sorted_rows(read_rows(source.files(), POSTS), "sub", "post_id")
            == expected
        )
        assert {row.sub for row in source.files([day(1)]).collect()} == {
            *subs,
            "?" * 90,
        }


def test_external_landing_reads_paths_literally_and_reports_hidden_files(
    spark, tmp_path
):
    partition_dir = tmp_path / "dt=2024-04-01" / "sub=a%20b"
    partition_dir.mkdir(parents=True)
    for name in ("data.tsv", "_more.tsv", ".more.txt", "_SUCCESS"):
        (partition_dir / name).write_text(f"header\n{post_line(name)}\n")
    landing = FolderLanding(spark, str(tmp_path), escaped=False)
    assert collect_sorted_rows(read_rows(landing.files(), POSTS), "sub", "post_id") == [
        ("a%20b", "data.tsv")
    ]
    rejected_df = find_rejects(landing.files(), POSTS, landing.hidden_files([day(1)]))
    assert [
        (Path(path).name, reason)
        for path, reason in collect_sorted_rows(rejected_df, "file_path", "reason")
    ] == [
        (".more.txt", "hidden_name"),
        ("_more.tsv", "hidden_name"),
    ]
    with pytest.raises(ValueError, match="dialect"):
        land(landing, make_post("p"))


def test_landing_writes_unquoted_tsv_in_listing_order(warehouse):
    landing = warehouse.landing("posts")
    land(landing, make_post("z", title='"a"\tb'), make_post("a"))
    [name] = list_data_files(landing.root)
    assert name.startswith("dt=2024-04-01/sub=rock/") and name.endswith(".tsv")
    assert Path(landing.root, name).read_text().splitlines() == [
        "post_id\ttitle\tsubreddit\tscore\tupvote_ratio\tartist\ttrack",
        'z\t"a" b\trock\t-1\t1.0E-9\t\t"a" b',
        "a\tA - B\trock\t-1\t1.0E-9\t\tA - B",
    ]


def test_landing_overwrites_only_target_partitions(warehouse):
    landing = warehouse.landing("posts")
    land(
        landing,
        make_post("old"),
        make_post("other day", 2),
        make_post("other", sub="pop"),
        make_post("x", sub="ska"),
    )
    land(landing, make_post("new"), due=[(day(1), "ska")])
    posts_df = read_rows(landing.files(), POSTS)
    assert collect_sorted_rows(posts_df, "post_id") == [
        ("new",),
        ("other",),
        ("other day",),
    ]


def test_large_partition_is_split_into_multiple_files(warehouse, monkeypatch):
    monkeypatch.setattr(landing_module, "LINES_PER_FILE", 10)
    landing = warehouse.landing("posts")
    land(landing, *[make_post(f"p{i}") for i in range(25)])
    assert len(list_data_files(landing.root)) == 3
    assert read_rows(landing.files(), POSTS).count() == 25


def test_date_filter_prunes_other_partitions(warehouse):
    landing = warehouse.landing("posts")
    land(landing, make_post("a", 1), make_post("b", 2))
    [input_file] = landing.files([day(2), day(3)]).inputFiles()
    assert "dt=2024-04-02" in input_file
    assert landing.files([day(3)]).isEmpty()
    assert warehouse.landing("never written").files().isEmpty()


@pytest.mark.parametrize("ending", [".csv", ".json", ".tsv", ".txt"])
def test_supported_file_extensions(spark, tmp_path, ending):
    landing = FolderLanding.from_template(
        spark, f"{tmp_path}/v1.0/{{folder}}/data{ending}"
    )
    land(landing, make_post("p"))
    assert [Path(name).suffix for name in list_data_files(landing.root)] == [ending]


@pytest.mark.parametrize(
    "template", ["/a/x.tsv", "/a/{folder}/x.parquet", "/a/{folder}/tsv"]
)
def test_template_requires_placeholder_and_supported_extension(spark, template):
    with pytest.raises(ValueError):
        FolderLanding.from_template(spark, template)
