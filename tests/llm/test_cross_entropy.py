"""Tests for cross-entropy difference scores against leave-one-out reference models."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from songtide.llm import cross_entropy
from songtide.llm.corpus import read_table
from songtide.llm.cross_entropy import NgramModel, compute_cross_entropy_difference
from tests.builders import read_input_rows, collect_sorted_rows
from tests.llm.builders import EDGE_CASE_TEXTS, make_documents, split_terms


def expected_scores(rows, target_ids, model):
    doc_terms = [split_terms((text or "").encode().lower()) for _, text in rows]
    target_indices = [
        index for index, (doc_id, _) in enumerate(rows) if doc_id in target_ids
    ]
    term_counts = Counter(term for terms in doc_terms for term in terms)
    vocabulary = {
        term for term, count in term_counts.items() if count >= model.min_count
    }

    def count_ngrams(terms):
        tokens = (
            ["end"] * (model.order - 1)
            + [t if t in vocabulary else "?" for t in terms]
            + ["end"]
        )
        return Counter(zip(*[tokens[shift:] for shift in range(model.order)]))

    doc_ngrams = list(map(count_ngrams, doc_terms))

    def count_tokens(train_indices):
        return max(sum(doc_ngrams[index].total() for index in train_indices), 1)

    def compute_entropy(index, train_indices):
        ngram_counts = Counter()
        context_counts = Counter()
        scale = count_tokens(target_indices) / count_tokens(train_indices)
        for other_index in set(train_indices) - {index}:
            for ngram, count in doc_ngrams[other_index].items():
                for start in range(model.order):
                    ngram_counts[ngram[start:]] += count * scale
                    context_counts[ngram[start:-1]] += count * scale
        bits = 0
        for ngram, count in doc_ngrams[index].items():
            probability = 1 / (len(vocabulary) + 2)
            for start in reversed(range(model.order)):
                ngram_count = ngram_counts[ngram[start:]]
                context_count = context_counts[ngram[start:-1]]
                probability = (ngram_count + model.prior * probability) / (
                    context_count + model.prior
                )
            bits -= count * math.log2(probability)
        return bits / doc_ngrams[index].total()

    entropies = [
        (compute_entropy(n, target_indices), compute_entropy(n, range(len(rows))))
        for n in range(len(rows))
    ]
    return sorted(
        (row[0], ngrams.total(), t, b, t - b)
        for row, ngrams, (t, b) in zip(rows, doc_ngrams, entropies)
    )


@pytest.mark.parametrize(("order", "targets"), [(1, 12), (2, 12), (3, 12), (2, 0)])
def test_scores_match_leave_one_out_models(spark, monkeypatch, order, targets):
    monkeypatch.setattr(cross_entropy, "_TOKENS_PER_SHARD", 20_000)
    rng = random.Random(1)
    terms = ["a", "B", "b", "c,", "!!", "é", *map(str, range(20))]
    sizes = [*range(1, 40), 100_000]
    texts = [" ".join(rng.choices(terms, [9] * 6 + [1] * 20, k=size)) for size in sizes]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    rows.append(rows[5])
    model = NgramModel(order=order, prior=3.0)
    in_target = when(col("doc_id") < targets, True)
    actual = compute_cross_entropy_difference(
        make_documents(spark, [*rows, (None, "a")]), in_target, model
    )
    assert np.allclose(
        collect_sorted_rows(actual), expected_scores(rows, range(targets), model)
    )


def test_large_vocabulary_counts_each_repeated_term_separately(spark, monkeypatch):
    monkeypatch.setattr(cross_entropy, "_TOKENS_PER_SHARD", 100_000)
    common_text = " ".join(f"w{i}" for i in range(260_000))
    rows = list(
        enumerate(
            [
                "rare words",
                "rare words too",
                f"{common_text} {common_text} {common_text}",
            ]
        )
    )
    model = NgramModel(prior=3.0)
    actual = compute_cross_entropy_difference(
        make_documents(spark, rows), col("doc_id") < 2, model
    )
    assert np.allclose(
        collect_sorted_rows(actual), expected_scores(rows, range(2), model)
    )


def test_ngrams_wider_than_64_bits_get_distinct_keys():
    tokens = np.random.default_rng(1).integers(1, 9, 3_000)
    tokens[tokens > 4] <<= 32
    chunk = {"tokens": cross_entropy._pack(tokens), "lengths": [len(tokens)]}
    keys = cross_entropy._extract_ngrams(chunk, 3, 36)[0].ravel()
    padded = [1, 1, *tokens]
    ngrams = [
        tuple(padded[i + 3 - n : i + 3]) for n in (1, 2, 3) for i in range(len(tokens))
    ]
    assert len(set(keys)) == len(set(ngrams)) == len(set(zip(keys, ngrams)))


def test_scores_documents_with_no_terms(spark):
    rows = [(0, ""), (1, None), (2, " ")]
    actual = compute_cross_entropy_difference(
        make_documents(spark, rows), col("doc_id") < 2
    )
    assert np.allclose(
        collect_sorted_rows(actual), expected_scores(rows, range(2), NgramModel())
    )


def test_held_out_good_documents_score_lower_than_bad_ones(spark, data_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_input_rows(data_dir, "labels")
    }
    train_ids = [doc_id for doc_id, label in labels.items() if label][::2]
    docs = read_table(spark, data_dir, "documents")
    scores = dict(
        collect_sorted_rows(
            compute_cross_entropy_difference(docs, col("doc_id").isin(train_ids)),
            "doc_id",
            "score",
        )
    )
    held_out = [
        (scores[doc_id], labels[doc_id]) for doc_id in labels.keys() - train_ids
    ]
    good_scores, bad_scores = (
        np.array([score for score, label in held_out if label == quality])
        for quality in (1, 0)
    )
    assert (good_scores[:, None] < bad_scores).mean() >= 0.9


def test_empty_input(spark):
    assert compute_cross_entropy_difference(
        make_documents(spark, []), lit(True)
    ).isEmpty()


def test_rejects_unsupported_ngram_order():
    with pytest.raises(ValueError):
        NgramModel(order=4)
