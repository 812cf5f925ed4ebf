"""Tests for tokenization against the tokenizer's output, and for packing bounds and round trips."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from songtide.llm import queries
from songtide.llm.configurations import (
    find_best_configurations,
    plan_sequences,
    solve_relaxation,
)
from songtide.llm.packing import assemble_sequences, pack_pieces
from songtide.llm.tokens import tokenize_documents
from tests.builders import collect_sorted_rows
from tests.costs import measured
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    assert_contiguous_packing,
    make_documents,
    generate_words,
    table,
)

PIECE_SCHEMA = {"doc_id": "int64", "piece": "int32", "length": "int64"}
# Fragments that affect byte-level token boundaries: whitespace, contractions and a special token.
TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0   　.'7é語😀»",
    " ",
    "'s",
    "word",
    "<|endoftext|>",
]


def expected_pieces(rows, path, capacity):
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(0, end - capacity)
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    np.array(token_ids[start:end], "<u4").tobytes(),
                )
            )
    return sorted(expected)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piece_token_ids_match_tokenizer_output(spark, tokenizer_path, name):
    rng = random.Random(1)
    path = os.path.join(os.path.dirname(tokenizer_path), name)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 20))) for _ in range(3000)
    ]
    rows = list(
        enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                " ".join(generate_words(rng, 20_000)),
                "z" * 5000,
            ]
        )
    )
    rows.append(rows[0])
    actual = tokenize_documents(
        make_documents(spark, [*rows, (None, "no id")]), path, 16, 2
    )
    assert collect_sorted_rows(actual) == expected_pieces(rows, path, 16)


def test_packing_round_trip_preserves_all_pieces(
    spark, tokenizer_path, as_on_a_cluster
):
    rng = random.Random(1)
    texts = [" ".join(generate_words(rng, rng.randint(0, 40))) for _ in range(200)]
    rows = [*enumerate([*texts, *EDGE_CASE_TEXTS]), *[(500, "a repeated row")] * 100]
    packed = pack_pieces(
        tokenize_documents(make_documents(spark, rows), tokenizer_path, 64, 2), 64
    )
    assert_contiguous_packing(packed.collect(), 64)
    unpacked = [
        (doc_id, token_bytes[4 * start : 4 * end])
        for _, token_bytes, doc_ids, offsets in assemble_sequences(packed).collect()
        for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], 64])
    ]
    assert Counter(unpacked) == Counter(
        row[::4] for row in expected_pieces(rows, tokenizer_path, 64)
    )


def test_packs_corpus_with_minimal_padding(spark, data_dir):
    pieces = queries.pack_documents(spark, data_dir).collect()
    assert (
        assert_contiguous_packing(pieces, 1024)
        <= 1.005 * sum(piece.length for piece in pieces) / 1024
    )


def test_preserves_extra_columns_and_null_keys(spark):
    pieces = table(spark, PIECE_SCHEMA, [(1, 0, 3), (None, None, 1), (2, 0, 4)])
    packed = pack_pieces(pieces, 4)
    assert set(packed.columns) == {*pieces.columns, "sequence_id"}
    assert assert_contiguous_packing(packed.collect(), 4) == 2


@pytest.mark.parametrize("length", [None, 0, 5])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(table(spark, PIECE_SCHEMA, [(1, 0, 3), (2, 0, length)]), 4)


def test_empty_input(spark):
    assert queries.build_packing_layout(make_documents(spark, [])).isEmpty()


@settings(deadline=None, database=None, max_examples=40)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 50, 10**11]), min_size=1, max_size=24))
def test_plan_assigns_each_piece_exactly_once(counts):
    plan = plan_sequences(np.array([0, *counts]))
    assigned_counts = [0] * len(counts)
    for configuration, num_sequences in plan.items():
        assert 0 < sum(configuration) <= len(counts) and num_sequences > 0
        for length in configuration:
            assigned_counts[length - 1] += num_sequences
    assert assigned_counts == counts


def test_linear_program_solves_best_fit_decreasing_worst_case():
    # Johnson's example: 9,000 sequences suffice, but best-fit decreasing uses 11,000.
    histogram = np.zeros(1025, np.int64)
    histogram[[513, 258, 257, 254]] = [6000, 6000, 6000, 12_000]
    assert sum(solve_relaxation(histogram).values()) == pytest.approx(9000, rel=0.005)
    assert plan_sequences(histogram).total() <= 9010


def test_plan_is_near_optimal_when_perfect_packing_exists():
    length_pairs = np.sort(np.random.default_rng(1).integers(257, 384, (20_000, 2)))
    lengths = np.concatenate([*length_pairs.T, 1024 - length_pairs.sum(axis=1)])
    assert (
        plan_sequences(np.bincount(lengths, minlength=1025)).total() <= 1.005 * 20_000
    )


def test_pricing_finds_best_configuration_containing_each_length():
    prices = np.array([0, 0, 0.3, 0.35, 0, 0.75, 0, 0.9, 0, 0])

    def solve_knapsack(capacity):
        return max(
            (
                prices[length] + solve_knapsack(capacity - length)
                for length in range(1, capacity + 1)
            ),
            default=0,
        )

    for length, configuration in zip(
        (2, 3, 5, 7), find_best_configurations(prices), strict=True
    ):
        assert length in configuration and sum(configuration) <= 9
        assert math.isclose(
            prices[list(configuration)].sum(),
            prices[length] + solve_knapsack(9 - length),
        )


def test_passthrough_columns_are_written_once_and_preserved_per_piece(spark):
    rng = random.Random(1)
    rows = [(i // 2, 0, 1 + i % 7, rng.randbytes(4000)) for i in range(1000)]
    pieces = table(spark, {**PIECE_SCHEMA, "token_ids": "binary"}, rows)
    with measured(spark) as metrics:
        packed = pack_pieces(pieces, 16).collect()
    assert sorted((*piece[:3], bytes(piece.token_ids)) for piece in packed) == sorted(
        rows
    )
    assert_contiguous_packing(packed, 16)
    assert metrics.written < 1.5 * 4000 * len(rows)
