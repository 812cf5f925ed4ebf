"""Tests for near-duplicate fingerprint search, checked against a brute-force pairwise comparison."""

from __future__ import annotations

import itertools
import math
import random

import pytest

from songtide.llm import probing
from tests.builders import make_dataframe, collect_sorted_rows
from tests.costs import measured
from tests.llm.builders import hamming_distance, to_signed_int64


@pytest.mark.parametrize("radius", [2, 10])
def test_finds_all_close_pairs_except_within_same_group(
    spark, scratch, monkeypatch, radius
):
    monkeypatch.setattr(probing, "_TILE", 8)
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    bit_masks = [1 << bit for bit in range(64)]
    fingerprints = {
        to_signed_int64(centre ^ sum(rng.sample(bit_masks, rng.randint(0, 8))))
        for _ in range(400)
    }
    rows = [(value, rng.choice([None, None, 1, 2])) for value in sorted(fingerprints)]
    expected = [
        (a, b)
        for (a, group_a), (b, group_b) in itertools.combinations(rows, 2)
        if hamming_distance(a, b) <= radius and (group_a is None or group_a != group_b)
    ]
    df = make_dataframe(spark, {"fingerprint": "bigint", "crowd": "bigint"}, rows)
    assert (
        collect_sorted_rows(probing.find_close_fingerprints(df, radius, scratch))
        == expected
    )


@pytest.mark.parametrize("blocks", [3, 4, 5, 6])
def test_finds_pairs_in_same_or_adjacent_bands_for_any_block_width(
    spark, scratch, monkeypatch, blocks
):
    monkeypatch.setattr(probing, "_BLOCK_BITS", (64 / blocks, 64 / blocks))
    monkeypatch.setattr(probing, "_SHARD", 64)
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    bit_masks = [1 << bit for bit in range(64)]
    fingerprints = {
        to_signed_int64(centre ^ sum(rng.sample(bit_masks, rng.randint(3, 7))))
        for _ in range(300)
    }
    rows = [(value, None, rng.randint(-1, 2)) for value in sorted(fingerprints)]
    expected = [
        (a, b)
        for (a, _, band_a), (b, _, band_b) in itertools.combinations(rows, 2)
        if hamming_distance(a, b) <= 10 and abs(band_a - band_b) <= 1
    ]
    df = make_dataframe(
        spark, {"fingerprint": "bigint", "crowd": "bigint", "band": "int"}, rows
    )
    assert (
        collect_sorted_rows(probing.find_close_fingerprints(df, 10, scratch))
        == expected
    )


def test_fingerprints_are_not_shuffled_per_probe(spark, scratch):
    df = spark.range(20_000).selectExpr(
        "xxhash64(id) AS fingerprint", "bigint(NULL) AS crowd"
    )
    with measured(spark) as metrics:
        probing.find_close_fingerprints(df, 10, scratch).count()
    assert metrics.shuffled < 500 * 20_000


def test_candidate_pair_fraction_decreases_with_input_size():
    def candidate_fraction(num_fingerprints):
        blocks = probing._plan_blocks(num_fingerprints, 10)
        return sum(
            len(probing._build_flip_masks(range(bits), max_flips)) / 2**bits
            for _, bits, max_flips in blocks
        )

    assert (
        candidate_fraction(10**4)
        > 5 * candidate_fraction(10**6)
        > 25 * candidate_fraction(10**8)
    )


@pytest.mark.parametrize(("blocks", "radius"), [(5, 10), (4, 8), (5, 15)])
def test_finds_pairs_with_evenly_spread_bit_flips_using_fewer_probes(
    spark, scratch, monkeypatch, blocks, radius
):
    monkeypatch.setattr(probing, "_BLOCK_BITS", (64 / blocks, 64 / blocks))
    rng = random.Random(1)
    flips_per_block = radius // blocks
    boundaries = [math.ceil(64 * i / blocks) for i in range(blocks + 1)]
    bit_ranges = [range(*bounds) for bounds in itertools.pairwise(boundaries)]
    pairs = []
    for _ in range(300):
        value = rng.getrandbits(64)
        flip_mask = sum(
            1 << bit
            for block in bit_ranges
            for bit in rng.sample(block, flips_per_block)
        )
        pairs.append(
            tuple(sorted([to_signed_int64(value), to_signed_int64(value ^ flip_mask)]))
        )
    rows = [(value, None) for pair in pairs for value in pair]
    df = make_dataframe(spark, {"fingerprint": "bigint", "crowd": "bigint"}, rows)
    all_pairs = itertools.combinations(sorted(value for value, _ in rows), 2)
    expected = [pair for pair in all_pairs if hamming_distance(*pair) <= radius]
    assert set(pairs) <= set(expected)
    assert (
        collect_sorted_rows(probing.find_close_fingerprints(df, radius, scratch))
        == expected
    )
    block_plan = probing._plan_blocks(len(rows), radius)
    probes = sum(
        len(probing._build_flip_masks(range(bits), max_flips))
        for _, bits, max_flips in block_plan
    )
    baseline_probes = sum(
        len(probing._build_flip_masks(block, flips_per_block - (i > 0)))
        for i, block in enumerate(bit_ranges)
    )
    assert probes < 0.8 * baseline_probes
