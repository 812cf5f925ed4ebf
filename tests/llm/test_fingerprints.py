"""Tests for fingerprints against a reference SimHash, and Hamming search against brute force."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest
import xxhash

from songtide.llm.fingerprints import (
    fingerprint_documents,
    cluster_fingerprints,
    find_within_radius,
)
from songtide.llm.hamming import BlockTables
from tests.builders import collect_sorted_rows
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    hamming_distance,
    make_documents,
    replace_random_words,
    compute_majority_bits,
    generate_words,
    to_signed_int64,
    find_connected_components,
    table,
    split_words,
)

FINGERPRINT_SCHEMA = {"doc_id": "int64", "fingerprint": "int64"}


def reference_simhash(text):
    word_counts = Counter(split_words(text)).items()
    return compute_majority_bits(
        [
            (xxhash.xxh3_64_intdigest(w), n.bit_length() * min(len(w), 12))
            for w, n in word_counts
        ]
    )


def generate_clustered_fingerprints(rng, count):
    centers = [rng.getrandbits(64) for _ in range(12)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(count)
    )
    return [to_signed_int64(rng.choice(centers) ^ mask) for mask in flip_masks]


def test_fingerprints_match_reference_simhash_of_full_text(spark):
    rng = random.Random(1)
    words = generate_words(rng, 400)
    texts = [
        words,
        replace_random_words(rng, words, 1),
        replace_random_words(rng, words, 200),
        generate_words(rng, 400),
    ]
    texts += [
        rng.choices(words, k=700_000) + generate_words(rng, 3000),
        ["tie", "two"],
        ["x" * 99, "yyyyyyy"] * 3,
    ]
    rows = list(enumerate([*map(" ".join, texts), *EDGE_CASE_TEXTS]))
    rows.insert(1, rows[0])
    actual = collect_sorted_rows(
        fingerprint_documents(make_documents(spark, [*rows, (None, "no id")]))
    )
    assert actual == [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    one_edit_dist, half_edited_dist, unrelated_dist = (
        hamming_distance(actual[0][1], other) for _, other in actual[2:5]
    )
    assert one_edit_dist <= 3 < half_edited_dist < unrelated_dist


@pytest.mark.parametrize(
    "tables", [BlockTables(), BlockTables(0, 1), BlockTables(5, 7)]
)
def test_block_tables_find_all_fingerprints_within_radius(spark, tables):
    stored = generate_clustered_fingerprints(random.Random(1), 300)
    probes = [*stored[::20], stored[0], None]
    actual = find_within_radius(
        *(
            table(spark, FINGERPRINT_SCHEMA, enumerate(side))
            for side in (probes, stored)
        ),
        tables,
    )
    pairs = {
        (probe, candidate, hamming_distance(probe, candidate))
        for probe in probes[:-1]
        for candidate in stored
    }
    assert collect_sorted_rows(actual) == sorted(
        pair for pair in pairs if pair[2] <= tables.radius
    )


def test_clusters_are_connected_components_within_hamming_radius(spark):
    fingerprints = generate_clustered_fingerprints(random.Random(2), 400)
    pairs = itertools.combinations(range(400), 2)
    roots = find_connected_components(
        range(400),
        [
            (a, b)
            for a, b in pairs
            if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
        ],
    )
    cluster_sizes = Counter(roots.values())
    actual = cluster_fingerprints(
        table(
            spark,
            FINGERPRINT_SCHEMA,
            [*enumerate(fingerprints), (None, 1), (400, None)],
        )
    )
    assert collect_sorted_rows(actual) == sorted(
        {(fingerprints[n], root, cluster_sizes[root]) for n, root in roots.items()}
    )


def test_empty_input(spark):
    assert cluster_fingerprints(
        fingerprint_documents(make_documents(spark, []))
    ).isEmpty()


def test_block_count_must_exceed_radius():
    with pytest.raises(ValueError):
        BlockTables(radius=4, blocks=4)
