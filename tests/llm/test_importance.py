"""Tests for importance resampling: weights, sampling distribution and held-out selection."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import numpy as np
import pytest

from songtide.llm.corpus import read_table
from songtide.llm.importance import (
    fit_log_ratios,
    compute_importance_weights,
    resample,
    resample_by_quality,
)
from tests.builders import collect_sorted_rows
from tests.llm.builders import EDGE_CASE_TEXTS, make_documents, table, split_terms

LABEL_SCHEMA = {"doc_id": "int64", "quality": "int32"}
WEIGHT_SCHEMA = {"doc_id": "int64", "log_weight": "float64"}


def features(text):
    terms = split_terms((text or "").encode())
    return Counter([*terms, *itertools.pairwise(terms)])


def test_weights_match_log_likelihood_ratios_of_full_text(spark):
    texts = [
        "good words, good",
        "BUY!! now!!",
        "good words " * 400_000 + "now",
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (0, texts[0])]
    num_buckets = 2**20
    docs = make_documents(spark, rows)
    actual = compute_importance_weights(
        docs, fit_log_ratios(docs.filter("doc_id = 0"), docs, num_buckets)
    )
    raw_counts = sum((features(text) for _, text in rows), Counter())
    target_counts = features(texts[0]) + features(texts[0])

    def compute_log_ratio(feature):
        raw_probability = (raw_counts[feature] + 1) / (raw_counts.total() + num_buckets)
        return math.log(
            (target_counts[feature] / raw_probability + num_buckets)
            / (target_counts.total() + num_buckets)
        )

    expected = [
        (doc_id, sum(n * compute_log_ratio(f) for f, n in features(text).items()))
        for doc_id, text in rows
    ]
    assert np.allclose(collect_sorted_rows(actual), sorted(expected))


def test_small_sample_is_proportional_to_weights(spark):
    weights = spark.range(60_000).selectExpr(
        "id AS doc_id", "ln(1 + id % 3) AS log_weight"
    )
    sample_counts = Counter(
        doc_id % 3
        for (doc_id,) in collect_sorted_rows(
            resample(weights, 3000).filter("kept"), "doc_id"
        )
    )
    assert sample_counts.total() == 3000
    assert [sample_counts[0], sample_counts[1], sample_counts[2]] == pytest.approx(
        [500, 1000, 1500], abs=90
    )


def test_resample_handles_ties_and_duplicate_ids(spark):
    weights = table(
        spark, WEIGHT_SCHEMA, [(3, 1e30), (2, 1e30), (1, 1e30), (1, -1e30), (2, 1e30)]
    )
    actual = collect_sorted_rows(resample(weights, 1), "doc_id", "rank", "kept")
    assert actual == [(1, 3, False), (2, 1, True), (3, 2, False)]


def test_selection_agrees_with_held_out_labels(spark, data_dir):
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    resampled = resample_by_quality(docs, labels.filter("doc_id % 3 > 0"))
    held_out = resampled.join(labels.filter("doc_id % 3 = 0"), "doc_id")
    keep_rates_df = (
        held_out.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
    )
    keep_rates = dict(keep_rates_df.collect())
    assert keep_rates[1] >= 0.95 and keep_rates[0] <= 0.2


def test_keeps_all_edge_case_documents_without_valid_labels(spark):
    docs = make_documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (0, None), (None, "no id")]
    )
    resampled = resample_by_quality(
        docs, table(spark, LABEL_SCHEMA, [(1, None), (None, 0)])
    )
    assert collect_sorted_rows(resampled, "doc_id", "kept") == [
        (n, True) for n in range(len(EDGE_CASE_TEXTS))
    ]


def test_empty_input(spark):
    assert resample_by_quality(
        make_documents(spark, []), table(spark, LABEL_SCHEMA, [(1, 1)])
    ).isEmpty()
