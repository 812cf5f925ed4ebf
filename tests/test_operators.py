"""Tests comparing the generic operators with brute-force results on multi-partition data."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, spark_partition_id

from songtide.operators import joins, ranking, set_similarity
from songtide.operators.edit_distance import find_candidate_pairs
from songtide.operators.neighbours import nearest_neighbours
from tests.builders import make_dataframe, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

POINT_SCHEMA = {"id": "string", "point": "array<double>"}


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for char_a in a:
        previous_row, row = row, [row[0] + 1]
        for column, char_b in enumerate(b):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[column + 1] + 1,
                    previous_row[column] + (char_a != char_b),
                )
            )
    return row[-1]


def test_null_join_keys_never_match(spark):
    schema = {"a": "string", "b": "int"}
    df = make_dataframe(spark, schema, [("x", 1), ("x", 1), ("x", None), ("y", 1)])
    lookup_df = make_dataframe(
        spark, {**schema, "value": "int"}, [("x", 1, 7), ("x", None, 8)]
    )
    joined_df = joins.join_lookup(df, lookup_df, ["a", "b"])
    assert collect_sorted_rows(joined_df, "value") == [(7,), (7,), (None,), (None,)]
    assert collect_sorted_rows(joins.semi_join(df, lookup_df, ["a", "b"])) == [
        ("x", 1),
        ("x", 1),
    ]
    assert collect_sorted_rows(joins.anti_join(df, lookup_df, ["a", "b"])) == [
        ("x", None),
        ("y", 1),
    ]


def test_skewed_key_is_split_when_joined_to_own_aggregate(spark, configure):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )
    joined_df = joins.join_lookup(df, df.groupBy("key").count(), ["key"])
    partition_stats = (
        joined_df.groupBy(spark_partition_id())
        .agg(count("count"), F.max("id"))
        .collect()
    )
    assert sum(stats[1] for stats in partition_stats) == 60_000
    assert max(stats[1] for stats in partition_stats) < 10_000


def test_skewed_group_is_ordered_across_partitions(spark, scratch):
    rng = random.Random(1)
    pairs = [
        (rng.choice(["hot", f"g{value % 50}"]), value) for value in range(-1500, 1500)
    ]
    df = make_dataframe(
        spark, {"group": "string", "value": "int"}, rng.sample(pairs, len(pairs))
    )
    numbered_df = ranking.with_row_number(df, ["group"], ["value"], "number", scratch)
    lagged_df = ranking.with_previous_row(
        numbered_df, ["group"], ["value"], "before", scratch
    )
    expected = []
    for group, members in itertools.groupby(sorted(pairs), key=lambda pair: pair[0]):
        values = [value for _, value in members]
        expected += zip(
            itertools.repeat(group), values, itertools.count(1), [None, *values]
        )
    assert (
        collect_sorted_rows(lagged_df, "group", "value", "number", "before.value")
        == expected
    )
    for result in (numbered_df, lagged_df):
        rows_with_partition = result.withColumn("task", spark_partition_id()).collect()
        assert len({row.task for row in rows_with_partition if row.group == "hot"}) > 1


def test_running_total_accumulates_across_partitions(spark, scratch):
    values = sorted(random.Random(1).sample(range(-20_000, 20_000), 500), reverse=True)
    df = make_dataframe(spark, {"value": "bigint"}, zip(values))
    totals_df = ranking.with_running_total(
        df, [desc("value")], "value", "total", scratch
    )
    assert collect_sorted_rows(totals_df) == sorted(
        zip(values, itertools.accumulate(values))
    )


@pytest.mark.parametrize("threshold", [0.15, 0.5, 1.0])
def test_find_similar_sets_matches_brute_force_jaccard(spark, monkeypatch, threshold):
    monkeypatch.setattr(set_similarity, "_TILE", 8)
    rng = random.Random(1)
    weights = [1 / rank for rank in range(1, 61)]
    sets = [
        set(rng.choices(range(60), weights, k=rng.randint(1, 30))) for _ in range(120)
    ]
    sets += sets[:2]
    memberships = [
        (owner, item) for owner, items in enumerate(sets) for item in [*items, None]
    ]
    df = make_dataframe(
        spark, {"owner": "int", "item": "int"}, memberships + memberships[:50]
    )
    expected = [
        (i, j, len(a), len(b), len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2)
        if len(a & b) / len(a | b) >= threshold
    ]
    assert (
        collect_sorted_rows(set_similarity.find_similar_sets(df, threshold)) == expected
    )


@pytest.mark.parametrize(("max_edits", "crowd"), [(1, 2), (2, 2), (2, 1000)])
def test_candidates_include_all_pairs_within_edit_distance(
    spark, scratch, max_edits, crowd
):
    rng = random.Random(max_edits)
    left, right = (
        {"".join(rng.choices("ab😀", k=rng.randint(0, 9))) for _ in range(200)}
        for _ in range(2)
    )
    right |= {f"étude 😀 no. {number} in c" for number in range(0, 3000, 37)}
    typo_templates = [
        "étude no. {} in c",
        "étude 😀 no. {} in c#",
        "tude 😀 no. {}in c",
    ]
    left |= {
        template.format(number)
        for template in typo_templates
        for number in (74, 740, 1480, 1481)
    }
    probes_df = make_dataframe(
        spark, {"probe": "string", "text": "string"}, zip(left, left)
    )
    entries_df = make_dataframe(
        spark, {"entry": "string", "text": "string"}, zip(right, right)
    )
    candidates = collect_sorted_rows(
        find_candidate_pairs(
            probes_df, entries_df, max_edits, scratch, crowd
        ).distinct()
    )
    expected = {
        pair
        for pair in itertools.product(left, right)
        if edit_distance(*pair) <= max_edits
    }
    assert expected <= set(candidates)


def test_common_prefix_does_not_cause_candidate_explosion(spark, scratch):
    rng = random.Random(1)
    suffixes = ["".join(rng.choices("abcdefgh", k=12)) for _ in range(2000)]
    texts = [f"the most prolific artist {suffix}" for suffix in suffixes]
    df = make_dataframe(spark, {"number": "int", "text": "string"}, enumerate(texts))
    pairs_df = find_candidate_pairs(df, df.toDF("other", "text"), 2, scratch)
    assert pairs_df.where("number = other").distinct().count() == len(texts)
    assert pairs_df.count() < 100 * len(texts)


def test_nearest_neighbours_handles_clusters_duplicates_and_outlier(spark, scratch):
    rng = np.random.default_rng(1)
    sparse_cluster = rng.normal(size=(8000, 9))
    dense_cluster = 1 + rng.normal(size=(8000, 9)) / 1e4
    points = np.vstack(
        [sparse_cluster, dense_cluster, np.zeros((8000, 9)), np.full((1, 9), 1e6)]
    )
    df = make_dataframe(
        spark,
        POINT_SCHEMA,
        [(str(index), list(point)) for index, point in enumerate(points)],
    )
    result, repartitioned_result = (
        nearest_neighbours(input_df, 5, scratch)
        .toPandas()
        .astype({"id": int, "neighbour": int})
        .sort_values(["id", "place"], ignore_index=True)
        for input_df in (df, df.repartition(3))
    )
    assert result.equals(repartitioned_result)
    neighbours = result.neighbour.to_numpy().reshape(len(points), 5)
    distances = result.distance.to_numpy().reshape(len(points), 5)

    assert all(
        len({point_id, *neighbour_ids}) == 6
        for point_id, neighbour_ids in enumerate(neighbours)
    )
    assert np.allclose(
        distances, np.linalg.norm(points[:, None] - points[neighbours], axis=2)
    )
    assert (np.diff(distances, axis=1) >= 0).all()
    for start in (0, 8000, 16000):
        query_ids = range(start, start + 100)
        kth_distances = np.array(
            [np.sort(np.linalg.norm(points - points[i], axis=1))[5] for i in query_ids]
        )
        assert (
            distances[query_ids] <= kth_distances[:, None] * (1 + 1e-9)
        ).mean() >= 0.9


@pytest.mark.parametrize("size", [0, 1, 3])
def test_nearest_neighbours_returns_all_other_points_when_fewer_than_k(
    spark, scratch, size
):
    df = make_dataframe(
        spark,
        POINT_SCHEMA,
        [(str(index), [float(index), 0.0]) for index in range(size)],
    )
    expected = sorted(itertools.permutations(map(str, range(size)), 2))
    assert (
        collect_sorted_rows(nearest_neighbours(df, 5, scratch), "id", "neighbour")
        == expected
    )
