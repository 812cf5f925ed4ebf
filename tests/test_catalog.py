"""Tests for exact, fuzzy and keyword catalog search, and for catalog API request batching."""

from __future__ import annotations

import math

from songtide.catalog import fuzzy, lookup, requests, rereleases, search
from songtide.plans.catalog import detail_request_batches
from songtide.schemas import CATALOG_TRACKS, MASTER_ROW
from songtide.sources.dataset import DataSet
from tests.builders import (
    make_dataframe,
    read_input_rows,
    collect_sorted_rows,
    snapshot,
    track,
)


def test_lookup_prefers_most_popular_track_and_breaks_ties_by_lowest_id(spark):
    releases = [("a", None), ("c", 9), ("b", 9), ("B", 1)]
    catalog = [
        track(track_id, "ONE ", "Ana", popularity=popularity)
        for track_id, popularity in releases
    ]
    catalog += [
        track("guest", "One", "Bo", "Ana", popularity=99),
        track("blank", " ", " "),
    ]
    songs_df = make_dataframe(
        spark, {"artist": "string", "track": "string"}, [("ana\t", " one"), (" ", " ")]
    )
    result_df = lookup.look_up_tracks(
        songs_df, make_dataframe(spark, CATALOG_TRACKS, catalog)
    )
    assert collect_sorted_rows(result_df) == [
        (" ", " ", None, 0),
        ("ana\t", " one", "b", 4),
    ]


def test_rereleases_are_grouped_transitively_by_duration(spark):
    durations = {"a": 1000, "b": 3000, "c": 5000, "d": 7001, "e": None}
    catalog = [
        track(track_id, "One", "Ana", duration_ms=duration)
        for track_id, duration in durations.items()
    ]
    groups_df = rereleases.group_rereleases(
        make_dataframe(spark, CATALOG_TRACKS, catalog)
    )
    assert [row[1:] for row in collect_sorted_rows(groups_df)] == [("a", 3)] * 3 + [
        ("d", 1),
        ("e", 1),
    ]


def test_fuzzy_match_sums_artist_and_track_edit_distances(spark):
    catalog = [
        track("t1", "Sunrise", "Anabel"),
        track("t2", "Sunrises", "Anabel", popularity=99),
    ]
    parsed_songs = [
        ("ANABEL ", "Sunrise"),
        ("Anäbel", "Sunris😀"),
        ("Anabel", "Sunrisez"),
        ("Anabe", "lSunrise"),
        ("Anab", "elSunrise"),
        ("Anbael", "Sunris"),
        ("", "Sunrise"),
    ]
    rows = [
        snapshot("p", 1, parsed_artist=artist, parsed_track=name)
        for artist, name in parsed_songs
    ]
    master_df = make_dataframe(spark, MASTER_ROW, rows)
    tracks_df = make_dataframe(spark, CATALOG_TRACKS, catalog)
    assert collect_sorted_rows(fuzzy.find_fuzzy_matches(master_df, tracks_df)) == [
        ("anabe", "lsunrise", "t1", 2),
        ("anabel", "sunrise", "t1", 0),
        ("anabel", "sunrisez", "t2", 1),
        ("anäbel", "sunris😀", "t1", 2),
    ]


def test_search_requires_artist_and_track_tokens_in_any_order(spark):
    catalog = [
        track("studio", "Harbour Lights", "The Owls"),
        track("live", "Harbour Lights (Live)", "The Owls"),
        *[track(f"other{i}", f"The Song {i}", "The Band") for i in range(20)],
    ]
    titles = [
        "wow, HARBOUR LIGHTS by owls",
        "Owls live: harbour lights",
        "Owls on the road",
        "",
    ]
    hits_df = search.search(
        make_dataframe(spark, {"title": "string"}, zip(titles)),
        make_dataframe(spark, CATALOG_TRACKS, catalog),
    )
    assert collect_sorted_rows(hits_df, "title", "place", "track_id") == [
        (titles[1], 1, "live"),
        (titles[1], 2, "studio"),
        (titles[0], 1, "studio"),
        (titles[0], 2, "live"),
    ]


def test_search_does_not_truncate_long_titles_or_track_names(spark):
    filler = " ".join(f"w{i}" for i in range(30_000))
    catalog_df = make_dataframe(
        spark, CATALOG_TRACKS, [track("t1", "One", "Ana"), track("t2", filler, "Bo")]
    )
    titles_df = make_dataframe(
        spark, {"title": "string"}, zip([f"{filler} ana one", f"{filler} bo"])
    )
    hits_df = search.search(titles_df, catalog_df)
    assert collect_sorted_rows(hits_df, "track_id", "coverage") == [
        ("t1", 1.0),
        ("t2", 1.0),
    ]


def test_top_search_hits_agree_with_historical_matches(spark, data_dir):
    dataset = DataSet(spark, data_dir)
    tracks_df = dataset.read("catalog_tracks")
    songs_by_id = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            lookup.get_catalog_songs(tracks_df), "id", *lookup.SONG_KEY
        )
    }
    matched_df = (
        dataset.read("post_master")
        .filter("is_found")
        .select("title", "track_id")
        .distinct()
    )
    hits_df = search.search(matched_df.select("title").distinct(), tracks_df, count=1)
    top_hits = {
        title: songs_by_id[track_id]
        for title, track_id in collect_sorted_rows(hits_df, "title", "track_id")
    }
    is_correct = [
        top_hits.get(title) == songs_by_id.get(track_id, ())
        for title, track_id in collect_sorted_rows(matched_df)
    ]
    assert sum(is_correct) / len(is_correct) >= 0.9


def test_each_track_is_requested_once_in_minimum_number_of_batches(spark, data_dir):
    ids = {row["track_id"] for row in read_input_rows(data_dir, "post_master")} - {None}
    rows = detail_request_batches(spark, data_dir).collect()
    assert sorted(row.track_id for row in rows) == sorted(ids)
    assert all(row.id_list.split(",")[row.slot - 1] == row.track_id for row in rows)
    assert len({(row.batch_no, row.id_list) for row in rows}) == math.ceil(
        len(ids) / 50
    )
    assert max(row.slot for row in rows) == 50


def test_batches_skip_invalid_ids(spark, scratch):
    ids_df = make_dataframe(
        spark, {"track_id": "string"}, zip([*"dcabAa", "", "a,b", None])
    )
    assert collect_sorted_rows(requests.build_detail_batches(ids_df, scratch, 3)) == [
        (1, "A,a,b"),
        (2, "c,d"),
    ]
