"""Tests for the artist network on worst-case graphs: long chains, hubs and very large cliques."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from songtide.network import collaborations
from songtide.network.scenes import find_scenes
from songtide.plans import network, sql
from songtide.schemas import CATALOG_TRACKS
from tests.builders import (
    append_input_rows,
    make_dataframe,
    read_input_rows,
    collect_sorted_rows,
    snapshot,
    track,
)
from tests.compare import assert_matches


def catalog(lineups):
    return [track(f"t{index}", "One", *lineup) for index, lineup in enumerate(lineups)]


def extract_artist_ids(tracks):
    return [
        [artist and artist["id"] for artist in row["artists"] or []] for row in tracks
    ]


def reference_pagerank(lineups):
    artists = sorted({artist for lineup in lineups for artist in lineup} - {None})
    index = {artist: position for position, artist in enumerate(artists)}
    weights = np.zeros((len(artists), len(artists)))
    for lead, *guests in (lineup for lineup in lineups if lineup and lineup[0]):
        for guest in set(guests) - {lead, None}:
            weights[index[guest], index[lead]] += 1
    transitions = np.where(weights.any(axis=0), weights, 1)
    coefficients = np.eye(len(artists)) - 0.85 * transitions / transitions.sum(axis=0)
    ranks = np.linalg.solve(coefficients, np.full(len(artists), 0.15 / len(artists)))
    return artists, ranks, weights.sum(axis=1)


def modularity(lineups, scene_by_artist):
    edges = {
        pair
        for lineup in lineups
        for pair in itertools.permutations(set(lineup) - {None}, 2)
    }
    internal_edge_count = sum(
        scene_by_artist[src] == scene_by_artist[dst] for src, dst in edges
    )
    scene_degrees = Counter(scene_by_artist[src] for src, _ in edges)
    return internal_edge_count / len(edges) - sum(
        (degree / len(edges)) ** 2 for degree in scene_degrees.values()
    )


def test_long_chain_forms_one_connected_component(spark):
    artist_ids = [f"a{index:04}" for index in range(1000)]
    random.Random(1).shuffle(artist_ids)
    tracks = make_dataframe(
        spark,
        CATALOG_TRACKS,
        catalog([*itertools.pairwise(artist_ids), ["solo", "solo"]]),
    )
    groups = collaborations.collaboration_groups(tracks).drop("artist_id")
    expected = {("a0000", 1000, 2): 998, ("a0000", 1000, 1): 2, ("solo", 1, 0): 1}
    assert Counter(collect_sorted_rows(groups)) == expected


def test_large_overlapping_lineups_are_counted_without_enumerating_pairs(spark):
    large_lineup = [f"c{index:05}" for index in range(30_000)]
    tracks = make_dataframe(
        spark,
        CATALOG_TRACKS,
        catalog([[*large_lineup, "x"], [*large_lineup[1:], "y"], ["y", "z"]]),
    )
    groups = collaborations.collaboration_groups(tracks)
    assert Counter(collect_sorted_rows(groups, "group_size", "collaborators")) == {
        (30_003, 30_001): 29_999,
        (30_003, 30_000): 3,
        (30_003, 1): 1,
    }


@pytest.mark.parametrize(
    "name", ["artist_collaboration_groups", "artist_collaboration_distance"]
)
def test_plan_matches_sql_on_random_graph_with_hub_and_chain(
    spark, tmp_path, as_on_a_cluster, name
):
    rng = random.Random(1)
    artists = [f"a{index}" for index in range(150)]
    lineups = [
        rng.choices([*artists, None], k=rng.choice([0, 1, 2, 2, 3, 6]))
        for _ in range(70)
    ]
    lineups += [["hub", artist] for artist in artists[:20]] + [
        ["hub", "x"],
        ["x", "y"],
        ["y", "z"],
    ]
    posts = [
        ("p1", "z"),
        ("p2", "z"),
        *[("p3", "a1")] * 3,
        *zip("abc", ["unlisted"] * 3),
    ]
    master_rows = [snapshot(post_id, 1, artist_id=artist) for post_id, artist in posts]
    input_dir = append_input_rows(
        tmp_path, catalog_tracks=catalog(lineups), post_master=master_rows
    )
    assert_matches(
        getattr(network, name)(spark, input_dir), sql.build_statement(name), input_dir
    )


@pytest.mark.parametrize("source", ["data_dir", "odd_dir"])
def test_influence_matches_reference_pagerank_within_tolerance(spark, request, source):
    input_dir = request.getfixturevalue(source)
    artists, ranks, featured_counts = reference_pagerank(
        extract_artist_ids(read_input_rows(input_dir, "catalog_tracks"))
    )
    actual_artists, influence, featured_on = zip(
        *collect_sorted_rows(network.artist_influence(spark, input_dir))
    )
    assert list(actual_artists) == artists and list(featured_on) == list(
        featured_counts
    )
    assert np.allclose(influence, ranks, rtol=0.0051, atol=0)
    assert sum(influence) == pytest.approx(1)


def test_scenes_have_high_modularity_and_are_independent_of_row_order(spark, data_dir):
    tracks = read_input_rows(data_dir, "catalog_tracks")
    scenes = find_scenes(
        make_dataframe(spark, CATALOG_TRACKS, reversed(tracks)).repartition(5)
    )
    rows = collect_sorted_rows(scenes.artists)
    assert rows == collect_sorted_rows(network.artist_scenes(spark, data_dir))
    scene_by_artist = {artist: scene for artist, scene, _ in rows}
    assert scenes.modularity == pytest.approx(
        modularity(extract_artist_ids(tracks), scene_by_artist)
    )
    assert scenes.modularity >= 0.55


def test_find_scenes_recovers_planted_partition(spark):
    planted_scenes = [[f"{scene}{index}" for index in range(6)] for scene in "abcd"]
    lineups = [
        pair for scene in planted_scenes for pair in itertools.combinations(scene, 2)
    ]
    large_lineup = [f"e{index:02}" for index in range(14)]
    lineups += [large_lineup, ["a5", "b5"], ["b4", "e13"], ["solo", None], []]
    scenes = find_scenes(make_dataframe(spark, CATALOG_TRACKS, catalog(lineups)))
    expected = [*planted_scenes, large_lineup, ["solo"]]
    assert collect_sorted_rows(scenes.artists) == [
        (artist, scene[0], len(scene)) for scene in expected for artist in scene
    ]


def test_dense_scenes_of_duets_are_not_split(spark):
    planted_scenes = [
        [f"{scene}{index:03}" for index in range(120)] for scene in "abcd"
    ]
    duets = [
        pair for scene in planted_scenes for pair in itertools.combinations(scene, 2)
    ]
    scenes = find_scenes(make_dataframe(spark, CATALOG_TRACKS, catalog(duets)))
    assert collect_sorted_rows(scenes.artists) == [
        (artist, scene[0], 120) for scene in planted_scenes for artist in scene
    ]
    assert scenes.modularity == pytest.approx(0.75)


@pytest.mark.parametrize("credits", [12, 13])
def test_cross_scene_compilations_do_not_merge_scenes(spark, credits):
    planted_scenes = [
        [f"{scene}-{index}" for index in range(40)] for scene in range(credits)
    ]
    lineups = [
        pair for scene in planted_scenes for pair in itertools.combinations(scene, 2)
    ]
    scenes = find_scenes(
        make_dataframe(
            spark, CATALOG_TRACKS, catalog([*lineups, *zip(*planted_scenes)])
        )
    )
    assert scenes.modularity >= 0.66


def test_graph_without_edges_yields_singleton_scenes(spark):
    scenes = find_scenes(
        make_dataframe(spark, CATALOG_TRACKS, catalog([["a"], ["b", "b"], []]))
    )
    assert (collect_sorted_rows(scenes.artists), scenes.modularity) == (
        [("a", "a", 1), ("b", "b", 1)],
        0,
    )
