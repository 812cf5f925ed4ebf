"""Tests for shard balance, record positions and minimal data movement during rebalancing."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pytest

from songtide.llm import queries, sharding
from tests.builders import read_input_rows, collect_sorted_rows
from tests.llm.builders import EDGE_CASE_TEXTS, make_documents


@pytest.fixture
def records(spark):
    rng = random.Random(1)
    texts = [f"{i}" + "é" * rng.randint(0, 60) for i in range(4000)]
    rows = list(
        enumerate([*texts, *["a third of the rows " * 3] * 2000, *EDGE_CASE_TEXTS * 3])
    )
    return sharding.build_document_records(
        make_documents(spark, [*rows, rows[0], (None, "no id")])
    )


def measure_shard_skew(assigned_df):
    sizes = [size for _, size in assigned_df.groupBy("shard").sum("size").collect()]
    return len(sizes), (max(sizes) - min(sizes)) / (sum(sizes) / len(sizes))


def test_shards_are_balanced_and_only_oversized_group_is_split(
    spark, records, tmp_path
):
    assigned_df = sharding.assign_shards(
        records, sharding.rebalance(records, f"{tmp_path}/map", 8)
    )
    assert measure_shard_skew(assigned_df) == (8, pytest.approx(0, abs=0.01))
    shards_per_text = Counter(
        text for text, _ in assigned_df.select("text", "shard").distinct().collect()
    )
    assert sorted(shards_per_text.values())[-2:] == [1, 8]
    sharding.write_shards(sharding.with_positions(assigned_df), f"{tmp_path}/shards")
    written_rows = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/shards"), "shard", "position"
    )
    counts = Counter(shard for shard, _ in written_rows)
    assert counts.total() == 6031
    assert written_rows == [
        (shard, position) for shard in range(8) for position in range(counts[shard])
    ]


def test_rebalancing_moves_few_slots_and_keeps_old_versions(spark, records, tmp_path):
    initial, unchanged, scaled_up, scaled_down = (
        sharding.rebalance(records, str(tmp_path), n) for n in (8, 8, 9, 7)
    )

    def get_moved_slots(before, after):
        slots = zip(before.shard_of_slot, after.shard_of_slot, after.slot_bytes)
        return [(old, new, size) for old, new, size in slots if old != new]

    assert not get_moved_slots(initial, unchanged)
    assert {new for _, new, _ in get_moved_slots(unchanged, scaled_up)} == {8}
    assert {old for old, _, _ in get_moved_slots(scaled_up, scaled_down)} == {7, 8}
    for shard_map in (scaled_up, scaled_down):
        skew_stats = measure_shard_skew(sharding.assign_shards(records, shard_map))
        assert skew_stats == (shard_map.shards, pytest.approx(0, abs=0.01))
    loaded_maps = [
        sharding.load_shard_map(spark, str(tmp_path), version)
        for version in (1, None, 5)
    ]
    assert loaded_maps == [initial, scaled_down, None]


def test_oversized_document_gets_dedicated_shard(spark, tmp_path):
    records = sharding.build_document_records(
        make_documents(spark, enumerate(["x" * 10**6, *"abcdef"]))
    )
    assigned_df = sharding.assign_shards(
        records, sharding.rebalance(records, str(tmp_path), 3)
    )
    assert collect_sorted_rows(
        assigned_df.groupBy("shard").sum("size").drop("shard")
    ) == [(51,), (51,), (10**6 + 16,)]


def test_handles_empty_input(spark, tmp_path):
    records = sharding.build_document_records(make_documents(spark, []))
    shard_map = sharding.rebalance(records, str(tmp_path), 4)
    assert set(Counter(shard_map.shard_of_slot).values()) == {sharding.NUM_SLOTS // 4}
    assert sharding.with_positions(sharding.assign_shards(records, shard_map)).isEmpty()


def test_every_document_is_assigned_to_exactly_one_shard(spark, data_dir):
    sharded_df = queries.shard_documents(spark, data_dir)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_input_rows(data_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert collect_sorted_rows(sharded_df, "doc_id", "size", "text_crc32") == sorted(
        expected
    )
    assert measure_shard_skew(sharded_df) == (40, pytest.approx(0, abs=0.01))
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_sorted_rows(sharded_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
