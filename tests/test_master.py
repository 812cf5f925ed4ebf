"""Tests for loading and repairing the master table. Malformed lines and rows are synthetic."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from songtide.ingest.tracks import process_pending_lookups
from songtide.master import library, repairs
from songtide.master.load import QUARANTINE, insert_missing_rows, load_slice
from songtide.master.snapshots import MASTER, InvalidRowsError, upsert_snapshots
from songtide.plans import sql
from songtide.schemas import MASTER_ROW
from songtide.sources.dataset import DataSet
from songtide.sources.drills import StoppedWrite, FaultInjectingTable
from songtide.sources.landing import CombinedLanding, Landings
from tests.builders import (
    list_data_files,
    day,
    append_input_rows,
    make_dataframe,
    make_landed_file,
    post_line,
    collect_sorted_rows,
    snapshot,
    track,
)
from tests.compare import assert_matches


@pytest.fixture
def stored(spark, warehouse):
    """Return a factory that seeds a master table with the given rows."""

    def seed_master(*rows, name=None):
        master = warehouse.table(MASTER, name)
        master.append(make_dataframe(spark, MASTER_ROW, rows))
        return master

    return seed_master


@pytest.fixture
def archive(spark, tmp_path):
    """Return a factory that builds landings from the given post and track files."""

    def make_landings(*post_files, track_files=(), name="data"):
        input_dir = append_input_rows(
            tmp_path / name, post_files=post_files, track_files=track_files
        )
        return DataSet(spark, input_dir).landings()

    return make_landings


@pytest.fixture
def quarantine(warehouse):
    return warehouse.table(QUARANTINE)


def collect_history(master):
    """Return sorted (post ID, day number, score, flags) tuples; "c" is current, "o" is original."""
    return sorted(
        (
            row.post_id,
            (row["_meta_dt"] - day(0)).days,
            row.score,
            "c" * row["_meta_is_current"] + "o" * row["_meta_is_original"],
        )
        for row in master.read().collect()
    )


def test_daily_load_rewrites_only_current_and_previous_day(stored, archive, quarantine):
    master = stored(
        snapshot("pinned", 1, "o"), snapshot("pinned", 2), snapshot("pinned", 3, "c")
    )
    files_before = list_data_files(master.path)
    landings = archive(
        make_landed_file(4, post_line("pinned"), post_line("new")),
        make_landed_file(5, post_line("x")),
    )
    report = load_slice(landings, master, quarantine, [day(4)])
    assert (report.rows_loaded, report.days_rewritten) == (2, [day(3), day(4)])
    assert len(files_before & list_data_files(master.path)) == 2
    assert [flags for *_, flags in collect_history(master)] == ["co", "o", "", "", "c"]


def test_load_upserts_by_key_and_preserves_other_rows_in_partition(
    stored, archive, quarantine
):
    master = stored(
        snapshot("again", 1, "co", subreddit="Other"),
        snapshot("again", 1, "co", score=2),
        snapshot("gone", 1),
        snapshot("gone", 1),
    )
    landings = archive(make_landed_file(1, post_line("again", 7)))
    for _ in range(2):
        load_slice(landings, master, quarantine, [day(1)])
        assert collect_history(master) == [
            ("again", 1, 7, "co"),
            ("gone", 1, 1, ""),
            ("gone", 1, 1, ""),
        ]


def test_identical_reload_rewrites_only_partitions_with_stale_flags(
    stored, archive, quarantine
):
    master = stored(snapshot("p", 1, "co"))
    landings = archive(
        make_landed_file(2, post_line("p")),
        track_files=[make_landed_file(2, "p\tt1\tOne")],
    )
    assert load_slice(landings, master, quarantine, [day(2)]).days_rewritten == [
        day(1),
        day(2),
    ]
    files_before = list_data_files(master.path)
    assert load_slice(landings, master, quarantine).rows_loaded == 1
    assert list_data_files(master.path) == files_before
    stored(snapshot("p", 0))
    assert load_slice(landings, master, quarantine, [day(2)]).days_rewritten == [
        day(0),
        day(1),
    ]
    assert [flags for *_, flags in collect_history(master)] == ["o", "", "c"]


def test_clean_reload_clears_quarantine_only_for_reloaded_days(
    warehouse, archive, quarantine
):
    master = warehouse.table(MASTER)
    load_slice(
        archive(make_landed_file(1, "cut\toff"), make_landed_file(2, "cut\toff")),
        master,
        quarantine,
    )
    load_slice(
        archive(make_landed_file(1, post_line("p")), name="again"),
        master,
        quarantine,
        [day(1)],
    )
    assert collect_sorted_rows(quarantine.read(), "dt") == [(day(2),)]


def test_quoted_landing_migration_preserves_values(
    spark, warehouse, quarantine, tmp_path
):
    quoted_record = 'p1\t"a\t""b""\r\nc"\trock\t1\t0.5\tAna\t"12"" Mix"'
    post_file = make_landed_file(
        1, quoted_record, post_line("p2"), 'p3\t"a"b\trock\t1\t0.5', post_line("p4")
    )
    input_dir = append_input_rows(
        tmp_path,
        post_files=[post_file],
        track_files=[make_landed_file(1, "p2\tNone", 'p4\told\t"two\nlines"')],
        catalog_tracks=[track("t1", '12" Mix', "Ana"), track("t2", "One", "Ana")],
        audio_features=[],
    )
    dataset = DataSet(spark, input_dir)
    master = warehouse.table(MASTER)
    legacy_landings = dataset.landings(quoted=True)
    lookup_landing = warehouse.landing("new")
    for expected_days in ([day(1)], []):
        process_pending_lookups(legacy_landings, dataset.catalog(), lookup_landing)
        combined_landings = Landings(
            legacy_landings.posts,
            CombinedLanding(legacy_landings.tracks, lookup_landing),
        )
        assert (
            load_slice(combined_landings, master, quarantine).days_rewritten
            == expected_days
        )
    assert collect_sorted_rows(
        master.read(), "post_id", "title", "track_id", "track_name"
    ) == [
        ("p1", 'a\t"b"\r\nc', "t1", '12" Mix'),
        ("p2", "Ana - One", None, None),
        ("p4", "Ana - One", "old", "two\nlines"),
    ]
    assert collect_sorted_rows(quarantine.read(), "line_no", "reason") == [
        (4, "bad_quoting")
    ]


def test_days_may_be_loaded_in_any_order(stored, archive, quarantine):
    landings = archive(
        *[
            make_landed_file(day_number, post_line("p", day_number))
            for day_number in (1, 2, 4)
        ]
    )
    bulk_master, incremental_master = (
        stored(snapshot("p", 3, "co"), name=name) for name in "ab"
    )
    load_slice(landings, bulk_master, quarantine)
    for day_number in (2, 4, 1):
        load_slice(landings, incremental_master, quarantine, [day(day_number)])
    expected = [("p", 1, 1, "o"), ("p", 2, 2, ""), ("p", 3, 1, ""), ("p", 4, 4, "c")]
    assert (
        collect_history(bulk_master) == collect_history(incremental_master) == expected
    )


def test_empty_slice_writes_nothing(stored, archive, quarantine):
    master = stored(snapshot("p", 1))
    files_before = list_data_files(master.path)
    assert (
        load_slice(
            archive(make_landed_file(2)), master, quarantine, [day(2), day(3)]
        ).rows_loaded
        == 0
    )
    assert list_data_files(master.path) == files_before


def test_every_line_is_loaded_or_quarantined(warehouse, archive, quarantine):
    post_file = make_landed_file(
        1, post_line("p", 1), post_line("p", 5), post_line("p", 5), "cut\toff"
    )
    track_file = make_landed_file(1, "p\tNone", "p\tt1\tOne\t41.5", "p\tt0\tOne\tmany")
    master = warehouse.table(MASTER)
    report = load_slice(
        archive(post_file, track_files=[track_file]), master, quarantine, [day(1)]
    )
    assert collect_sorted_rows(
        master.read(), "score", "track_id", "track_popularity"
    ) == [(5, "t1", 42)]
    assert report.lines_quarantined == 5
    assert collect_sorted_rows(quarantine.read(), "landing", "line_no", "reason") == [
        ("posts", 2, "repeated_key"),
        ("posts", 4, "repeated_key"),
        ("posts", 5, "missing_required"),
        ("tracks", 2, "repeated_key"),
        ("tracks", 4, "bad_number"),
    ]


def test_strict_load_fails_before_writing(warehouse, archive, quarantine):
    landings = archive(
        make_landed_file(1, post_line("p")),
        make_landed_file(2, post_line("p"), post_line("p")),
    )
    master = warehouse.table(MASTER)
    with pytest.raises(InvalidRowsError, match="2024-04-02 .* 1 repeated keys"):
        load_slice(landings, master, quarantine, strict=True)
    assert not master.exists()
    assert (
        load_slice(landings, master, quarantine, [day(1)], strict=True).rows_loaded == 1
    )


@pytest.mark.parametrize("other", [snapshot("p", 1), snapshot("q", 1, title=None)])
def test_upsert_rejects_duplicate_keys_and_missing_values(spark, warehouse, other):
    master = warehouse.table(MASTER)
    updates_df = make_dataframe(spark, MASTER_ROW, [snapshot("p", 1), other])
    with pytest.raises(InvalidRowsError):
        upsert_snapshots(master, master.read_for_update(with_file=True), updates_df)
    assert not master.exists()


def test_next_job_completes_interrupted_load(stored, archive, quarantine):
    master = stored(snapshot("p", 1, "co"), snapshot("other", 2, "co"))
    landings = archive(
        make_landed_file(2, post_line("p")), make_landed_file(3, post_line("later"))
    )
    with pytest.raises(StoppedWrite):
        load_slice(landings, FaultInjectingTable.of(master), quarantine, [day(2)])
    assert collect_history(master) == [("other", 2, 1, "co"), ("p", 1, 1, "o")]
    load_slice(landings, master, quarantine, [day(3)])
    assert collect_history(master)[1:] == [
        ("other", 2, 1, "co"),
        ("p", 1, 1, "o"),
        ("p", 2, 1, "c"),
    ]


def test_files_are_range_partitioned_and_sorted_by_subreddit(stored, as_on_a_cluster):
    master = stored(
        *[snapshot(f"p{n}", 1, subreddit=f"s{n * 7 % 40:02}") for n in range(200)]
    )
    files = [
        pq.ParquetFile(f"{master.path}/{name}")
        for name in sorted(list_data_files(master.path))
    ]
    subreddits = [
        name for file in files for name in file.read()["subreddit"].to_pylist()
    ]
    assert len(files) > 1 and subreddits == sorted(subreddits)


def test_insert_missing_rows_is_idempotent(stored, archive, quarantine):
    master = stored(snapshot("p", 2, "co"))
    landings = archive(
        make_landed_file(1, post_line("p", 5)), make_landed_file(2, post_line("p", 6))
    )
    assert insert_missing_rows(landings, master, quarantine).count() == 1
    assert insert_missing_rows(landings, master, quarantine).isEmpty()
    assert collect_history(master) == [("p", 1, 5, "o"), ("p", 2, 1, "c")]


def test_flag_repair_is_persisted(stored):
    master = stored(snapshot("p", 1, "co"), snapshot("p", 2), snapshot("p", 2, "c"))
    assert collect_sorted_rows(repairs.repair_flags(master), "rows_changed") == [
        (1,),
        (1,),
    ]
    assert collect_history(master) == [
        ("p", 1, 1, "o"),
        ("p", 2, 1, "c"),
        ("p", 2, 1, "c"),
    ]
    assert repairs.repair_flags(master).isEmpty()


def test_deduplication_records_all_removed_rows(stored, warehouse):
    master = stored(
        *[snapshot("p", 1, score=score) for score in (1, 1, 2, 2)], snapshot("q", 1)
    )
    audit_table = warehouse.table(repairs.REMOVED_ROWS)
    assert collect_sorted_rows(repairs.remove_duplicates(master, audit_table)) == [
        ("p", day(1), 4)
    ]
    assert collect_history(master) == [("p", 1, 2, "co"), ("q", 1, 1, "")]
    assert collect_sorted_rows(audit_table.read(), "score", "copies") == [
        (1, 2),
        (2, 1),
    ]


def test_column_backfill_fills_only_nulls(spark, stored, tmp_path):
    feature_rows = [{"id": "t1", "liveness": 0.9, "duration_ms": 2500}]
    features_df = DataSet(
        spark, append_input_rows(tmp_path, audio_features=feature_rows)
    ).read("audio_features")
    master = stored(
        snapshot("a", 1, track_id="t1", liveness=0.1),
        snapshot("b", 1, track_id="t1", liveness=0.1, track_duration_seconds=7),
        snapshot("c", 1, track_id="t2"),
        snapshot("d", 1),
        snapshot("e", 2, track_id="t1"),
    )
    assert (
        repairs.backfill_columns(master, features_df).filter("was_filled").count() == 2
    )
    assert collect_sorted_rows(
        master.read(), "post_id", "liveness", "track_duration_seconds"
    ) == [
        ("a", 0.1, 3),
        ("b", 0.1, 7),
        ("c", None, None),
        ("d", None, None),
        ("e", 0.9, 3),
    ]


def test_rematch_updates_only_unmatched_rows(spark, stored, tmp_path):
    tracks = [track("t1", "One", "Ana", "B, C")]
    input_dir = append_input_rows(tmp_path, catalog_tracks=tracks, audio_features=[])
    parsed_names = {"parsed_artist": "ANA ", "parsed_track": " one"}
    master = stored(
        snapshot("a", 1, **parsed_names),
        snapshot("b", 1, track_id="old", **parsed_names),
        snapshot("c", 1, parsed_artist="Ana", parsed_track="Other", track_name="kept"),
        snapshot("d", 1),
    )
    catalog = DataSet(spark, input_dir).catalog()
    assert repairs.rematch(master, catalog).count() == 1
    assert collect_sorted_rows(
        master.read(), "post_id", "is_found", "track_name", "supporting_artists"
    ) == [
        ("a", True, "One", ["B, C"]),
        ("b", True, None, []),
        ("c", False, "kept", []),
        ("d", False, None, []),
    ]
    assert repairs.rematch(master, catalog).isEmpty()


def test_fuzzy_matches_retain_method_and_score(
    spark, stored, archive, quarantine, tmp_path
):
    tracks = [
        track("t1", "Harbour Lights Again", "Owls"),
        track("t2", "Night Owls", "The Owls"),
    ]
    catalog = DataSet(
        spark, append_input_rows(tmp_path, catalog_tracks=tracks, audio_features=[])
    ).catalog()
    unmatched_names = {"parsed_artist": "x", "parsed_track": "y"}
    master = stored(
        snapshot(
            "a",
            1,
            title="the night owls",
            parsed_artist="owl",
            parsed_track="harbor lights again",
        ),
        snapshot("b", 1, title="OWLS: harbour lights", **unmatched_names),
        snapshot("c", 1, title="owls at night", **unmatched_names),
        snapshot("d", 1, title="the night owls"),
    )
    assert repairs.fuzzy_match_posts(master, catalog).count() == 2
    assert repairs.fuzzy_match_posts(master, catalog).isEmpty()
    load_slice(archive(make_landed_file(2, post_line("a"))), master, quarantine)
    annotated_df = master.read_annotated()
    assert collect_sorted_rows(
        annotated_df, "post_id", "track_id", "match_method", "match_score"
    ) == [
        ("a", "t1", "fuzzy", 2.0),
        ("a", None, None, None),
        ("b", "t1", "search", 0.75),
        ("c", None, None, None),
        ("d", None, None, None),
    ]


def test_repairs_reduce_pending_counts_to_zero(spark, stored, warehouse, tmp_path):
    feature_rows = [{"id": "t1", "liveness": 0.9}]
    input_dir = append_input_rows(
        tmp_path,
        catalog_tracks=[track("t1", "One", "Ana")],
        audio_features=feature_rows,
    )
    catalog = DataSet(spark, input_dir).catalog()
    master = stored(
        *[snapshot("twice", 1, "co", title='"12"" Mix"')] * 2,
        *[
            snapshot(track_id, 1, "co", track_id=track_id)
            for track_id in ("t1", "unmeasured")
        ],
        *[
            snapshot(name, 1, parsed_artist="Ana", parsed_track=name)
            for name in ("One", "Unknown")
        ],
    )
    assert collect_sorted_rows(
        repairs.count_pending_repairs(master.read(), catalog)
    ) == [(day(1), 6, 2, 1, 1, 1, 2)]
    repairs.repair_quotes(master)
    repairs.remove_duplicates(master, warehouse.table(repairs.REMOVED_ROWS))
    repairs.backfill_columns(master, catalog.features)
    repairs.rematch(master, catalog)
    repairs.repair_flags(master)
    assert collect_sorted_rows(
        repairs.count_pending_repairs(master.read(), catalog)
    ) == [(day(1), 5, 0, 0, 0, 0, 0)]


def test_library_merge_rewrites_only_affected_bucket(spark, warehouse):
    rows = [snapshot(f"p{i}", 1, track_id=f"t{i}") for i in range(100)]
    library.merge_into_library(make_dataframe(spark, MASTER_ROW, rows), warehouse)
    files_before = list_data_files(warehouse.root)
    library.merge_into_library(
        make_dataframe(spark, MASTER_ROW, [snapshot("p7", 2, track_id="t7")]), warehouse
    )
    assert len(files_before - list_data_files(warehouse.root)) == 1
    entries_df = library.read_library(warehouse).filter("days_listed > 1")
    assert collect_sorted_rows(entries_df, "track_id", "posts", "last_dt") == [
        ("t7", 1, day(2))
    ]


def test_quote_repair_is_persisted(stored):
    master = stored(
        snapshot("a", 1, title='"12"" Mix"'), snapshot("b", 1, title='"Quoted"')
    )
    assert collect_sorted_rows(
        repairs.repair_quotes(master), "post_id", "values_fixed"
    ) == [("a", 1)]
    assert collect_sorted_rows(master.read(), "post_id", "title") == [
        ("a", '12" Mix'),
        ("b", '"Quoted"'),
    ]


def test_library_merge_is_order_independent_and_idempotent(spark, odd_dir, warehouse):
    master_df = DataSet(spark, odd_dir).read("post_master")
    for date_filter in (
        "_meta_dt >= '2024-03-20'",
        "_meta_dt <= '2024-03-26'",
        "_meta_dt > '2024-03-01'",
    ):
        library.merge_into_library(master_df.filter(date_filter), warehouse)
    assert_matches(
        library.read_library(warehouse), sql.build_statement("track_library"), odd_dir
    )
