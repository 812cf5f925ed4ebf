"""Tests for MinHash deduplication against brute-force Jaccard similarity of full shingle sets."""

from __future__ import annotations

import itertools
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from songtide.llm import minhash, queries, sql
from songtide.llm.minhash import (
    MinHashConfig,
    find_near_duplicates,
    compute_shingle_sets,
)
from tests.builders import collect_sorted_rows
from tests.compare import assert_matches
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    generate_words,
    find_connected_components,
    split_words,
)


def make_shingles(text, shingle_size):
    words = split_words(text)
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(1, len(words) - shingle_size + 1))
    } - {()}


def expected_groups(rows, shingle_size):
    shingle_sets = [
        (doc_id, make_shingles(text, shingle_size))
        for doc_id, text in rows
        if doc_id is not None
    ]
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in itertools.combinations(
            shingle_sets, 2
        )
        if (overlap := len(left & right))
        and 100 * overlap >= 80 * (len(left) + len(right) - overlap)
    ]
    shingle_counts = dict(
        sorted((doc_id, len(shingles)) for doc_id, shingles in shingle_sets)
    )
    roots = find_connected_components(shingle_counts, edges)
    return [
        (doc_id, count, roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, count in shingle_counts.items()
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aAbé \n\xa0", max_size=14), min_size=2, max_size=4),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, shingle_size):
    hashed = [
        set(shingles)
        for shingles in compute_shingle_sets(
            pa.array(["skipped", *texts])[1:], shingle_size
        )
    ]
    unhashed = [make_shingles(text, shingle_size) for text in texts]
    for i, j in itertools.product(range(len(texts)), repeat=2):
        assert len(hashed[i] & hashed[j]) == len(unhashed[i] & unhashed[j])


def test_handles_large_clusters_chains_long_texts_and_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(minhash, "_TILE_SIDE", 16)
    monkeypatch.setattr(minhash, "_TILE_SHINGLES", 600)
    rng = random.Random(1)
    base_doc = generate_words(rng, 120)
    long_doc = generate_words(rng, 60_000)
    prefix = generate_words(rng, 60)
    variants = [
        replace_random_words(rng, base_doc, rng.randint(1, 4)) for _ in range(150)
    ]
    chain = itertools.accumulate(
        range(8),
        lambda previous, _: replace_random_words(rng, previous, 2),
        initial=generate_words(rng, 120),
    )
    shared_prefix_docs = [prefix + generate_words(rng, 15) for _ in range(40)]
    long_docs = [
        long_doc,
        replace_random_words(rng, long_doc, 100),
        long_doc[:40_000] + generate_words(rng, 20_000),
    ]
    texts = [
        *map(" ".join, [*variants, *chain, *shared_prefix_docs, *long_docs]),
        *EDGE_CASE_TEXTS * 2,
        "A  b",
        "a b",
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -3))
    rows += [rows[0], (500, "a b"), (500, "one id with two texts here"), (None, "a b")]
    assert collect_sorted_rows(
        find_near_duplicates(make_documents(spark, rows))
    ) == expected_groups(rows, 5)


def test_similarity_threshold_is_inclusive(spark):
    rng = random.Random(1)
    originals = [generate_words(rng, 101) for _ in range(100)]
    texts = [*originals, *[words[: 81 - i % 2] for i, words in enumerate(originals)]]
    actual = find_near_duplicates(
        make_documents(spark, enumerate(map(" ".join, texts))), MinHashConfig(2)
    )
    assert collect_sorted_rows(actual.filter("NOT kept"), "component_id") == list(
        zip(range(0, 100, 2))
    )


def test_empty_input(spark):
    assert find_near_duplicates(make_documents(spark, [])).isEmpty()


def test_rejects_zero_threshold():
    with pytest.raises(ValueError):
        MinHashConfig(threshold=0)


def test_query_matches_reference_sql(spark, data_dir):
    actual = queries.find_near_duplicate_groups(spark, data_dir)
    assert_matches(actual, sql.NEAR_DUPLICATE_GROUPS, data_dir)
