"""Tests for connected components and bucket-based candidate search."""

from __future__ import annotations

import itertools
import random

from songtide.llm.buckets import cluster_bucket_members
from songtide.llm.components import connected_components
from tests.builders import make_dataframe, collect_sorted_rows
from tests.llm.builders import find_connected_components

MEMBER_SCHEMA = {"bucket": "bigint", "node": "bigint"}


def expected_child_root_pairs(nodes, edges):
    return sorted(
        pair
        for pair in find_connected_components(nodes, edges).items()
        if pair[0] != pair[1]
    )


def test_handles_chains_hubs_self_loops_and_duplicate_edges(spark, scratch):
    chain = random.Random(1).sample(range(-100, 100), 60)
    edges = [*itertools.pairwise(chain), *[(900, spoke) for spoke in range(200, 900)]]
    edges += [(1000, 1000), (1001, 1002), (1002, 1001), (1001, 1002)]
    actual = connected_components(
        make_dataframe(spark, {"a": "bigint", "b": "bigint"}, edges), scratch
    )
    assert collect_sorted_rows(actual) == expected_child_root_pairs(
        range(-100, 1003), edges
    )


def test_clusters_match_brute_force_when_pivots_have_no_matches(spark, scratch):
    rng = random.Random(1)
    buckets = [[0, *rng.sample(range(1, 200), 9)] for _ in range(30)]
    members = [(bucket, node) for bucket, nodes in enumerate(buckets) for node in nodes]
    pairs = [pair for nodes in buckets for pair in itertools.combinations(nodes[1:], 2)]

    def verify_pairs(candidates):
        return candidates.filter("a > 0 AND b > 0 AND (a + b) % 11 = 0")

    actual = cluster_bucket_members(
        make_dataframe(spark, MEMBER_SCHEMA, members), verify_pairs, scratch
    )
    assert collect_sorted_rows(actual) == expected_child_root_pairs(
        range(200), [pair for pair in pairs if sum(pair) % 11 == 0]
    )


def test_comparisons_stay_linear_for_large_bucket_with_outlier(spark, scratch):
    candidate_counts = []

    def verify_pairs(candidates):
        candidate_counts.append(candidates.count())
        return candidates.filter("a < 2000 AND b < 2000")

    actual = cluster_bucket_members(
        make_dataframe(spark, MEMBER_SCHEMA, [(1, n) for n in range(2001)]),
        verify_pairs,
        scratch,
    )
    assert collect_sorted_rows(actual) == [(node, 0) for node in range(1, 2000)]
    assert sum(candidate_counts) < 4000
