"""Tests for exact deduplication against a pure-Python reference implementation."""

from __future__ import annotations

import hashlib
import itertools

from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list

from songtide.llm import queries, sql
from songtide.llm.exact_dedup import find_exact_duplicates
from tests.builders import collect_sorted_rows
from tests.compare import assert_matches
from tests.llm.builders import EDGE_CASE_TEXTS, make_documents


def expected_groups(rows):
    distinct_docs = {
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    }
    expected = []
    for doc_id, text in distinct_docs:
        matching_ids = [
            other_id for other_id, other_text in distinct_docs if other_text == text
        ]
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.append(
            (
                doc_id,
                max(matching_ids),
                len(matching_ids),
                doc_id == max(matching_ids),
                digest,
            )
        )
    return sorted(expected)


def test_groups_short_texts_and_edge_cases_with_small_blocks(spark, only_native_plans):
    texts = [
        "".join(chars)
        for size in range(8)
        for chars in itertools.product("a ", repeat=size)
    ]
    rows = list(
        enumerate([*texts, *EDGE_CASE_TEXTS, *texts[::3], *["crowd"] * 300], -5)
    )
    rows += [rows[200], rows[200], (7, "another text under one id"), (None, "a")]
    assert collect_sorted_rows(
        find_exact_duplicates(make_documents(spark, rows), block_bytes=2)
    ) == expected_groups(rows)


def test_distinguishes_near_identical_long_texts_and_hash_collisions(spark):
    candidates = spark.range(400_000).selectExpr("concat('text', id) AS text")
    texts_by_hash = candidates.groupBy(F.hash("text")).agg(
        collect_list("text").alias("texts")
    )
    colliding_texts = texts_by_hash.filter("size(texts) > 1").first().texts
    long_text = "é" * 30_000
    variants = [
        long_text,
        long_text + "x",
        "x" + long_text[1:],
        long_text[:17_001] + "e" + long_text[17_002:],
        long_text,
    ]
    rows = list(enumerate([*variants, *colliding_texts]))
    assert collect_sorted_rows(
        find_exact_duplicates(make_documents(spark, rows))
    ) == expected_groups(rows)


def test_empty_input(spark):
    assert find_exact_duplicates(make_documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    actual = queries.find_exact_duplicate_groups(spark, data_dir)
    assert_matches(actual, sql.EXACT_DUPLICATE_GROUPS, data_dir)
