"""Tests for source mixing: targets, and the totals and probabilities pivotal rounding preserves."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from songtide.llm.mixing import mix_sources, assign_cyclic_weights
from songtide.llm.queries import build_training_mix
from tests.builders import collect_sorted_rows
from tests.llm.builders import make_documents, table

WEIGHT_SCHEMA = {"source": "string", "weight": "float64"}


def test_assigns_source_weights_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "a10", "a2", "～", "😀", None]
    docs = make_documents(
        spark, [(1, "", source) for source in sources * 2] + [(None, "", "A")]
    )
    assert dict(assign_cyclic_weights(docs, (3, 1, 2)).collect()) == dict(
        zip(sources, [3, 1, 2] * 3)
    )


def test_redistributes_excess_from_capped_sources(spark, only_native_plans):
    sizes = {"a": 10, "b": 400, "c": 290, None: 300}
    rows = [
        (doc_id, "w " * size, source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    actual = collect_sorted_rows(
        build_training_mix(make_documents(spark, rows)),
        "source",
        "source_size",
        "target",
        "taken",
    )
    assert actual[1][:3] == ("b", 400, 300) and actual[1][3] in (0, 400)
    assert [actual[0], *actual[2:]] == [
        ("a", 10, 20, 20),
        ("c", 290, 580, 580),
        (None, 300, 600, 600),
    ]


def test_tree_rounding_preserves_totals_and_probabilities_across_partitionings(
    spark, as_on_a_cluster
):
    rng = random.Random(1)
    sources = ["hot"] * 4000 + [f"s{i % 20}" for i in range(1000)]
    rows = [
        (n, "w " * rng.choice([1, 5, 40]), source) for n, source in enumerate(sources)
    ]
    weights = table(
        spark, WEIGHT_SCHEMA, [("hot", 130.0), *[(f"s{n}", 1.0) for n in range(20)]]
    )
    actual = collect_sorted_rows(
        mix_sources(make_documents(spark, rows), weights, 1.2, fan_in=8)
    )
    repartitioned_mix = mix_sources(
        make_documents(spark, rows[::-1]).repartition(5), weights, 1.2, fan_in=8
    )
    assert actual == collect_sorted_rows(repartitioned_mix) and len(actual) == len(rows)
    sampled_word_counts = defaultdict(int)
    hot_copies = defaultdict(list)
    for _, size, source_size, target, num_words, copies, source in actual:
        assert num_words == size * copies and abs(copies - target / source_size) < 1
        sampled_word_counts[source, target] += num_words
        if source == "hot":
            hot_copies[size, target / source_size].append(copies)
    assert all(
        abs(num_words - target) < 40
        for (_, target), num_words in sampled_word_counts.items()
    )
    assert all(
        abs(np.mean(copies) - rate) < 0.04 for (_, rate), copies in hot_copies.items()
    )


def test_handles_edge_case_rows_and_weights(spark):
    rows = [
        (1, None, "a"),
        (2, " \t\x0b", "a"),
        *[(3, "x\xa0y z", "a")] * 2,
        (4, "w " * 199_998, "a"),
    ]
    rows += [
        (5, "", "empty"),
        (6, "w", "unweighted"),
        (7, "w", "negative"),
        (None, "w", "a"),
    ]
    weights = [
        ("a", 1.0),
        ("a", None),
        ("empty", 5.0),
        ("negative", -1.0),
        ("absent", 9.0),
    ]
    actual = mix_sources(
        make_documents(spark, rows), table(spark, WEIGHT_SCHEMA, weights), volume=3
    )
    assert collect_sorted_rows(actual, "doc_id", "size", "target", "copies") == [
        (1, 0, 400_000, 0),
        (2, 0, 400_000, 0),
        (3, 2, 400_000, 2),
        (4, 199_998, 400_000, 2),
        (5, 0, 0, 0),
        (6, 1, 0, 0),
        (7, 1, 0, 0),
    ]


def test_empty_input(spark):
    assert build_training_mix(make_documents(spark, [])).isEmpty()


def test_rejects_fan_in_of_one(spark):
    with pytest.raises(ValueError):
        mix_sources(
            make_documents(spark, []), table(spark, WEIGHT_SCHEMA, []), fan_in=1
        )
