"""Shard records using fixed virtual slots and a persisted, versioned slot-to-shard map.

A record's slot depends only on its content. Rebalancing updates only the map, so adding shards or
data moves a few whole slots and leaves all other records in place.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    from_json,
    get,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from songtide.llm.corpus import select_valid_documents
from songtide.operators.ranking import with_row_number
from songtide.sources import folders
from songtide.sources.scratch import Scratch, materialise

NUM_SLOTS = 8192
RECORD_OVERHEAD_BYTES = 16

_SHARD_MAP_SCHEMA = "version int, shards int, shard_of_slot array<int>, slot_bytes array<long>, spread array<long>"


@dataclass(frozen=True)
class ShardMap:
    """One version of the shard map. ``spread`` lists the keys of groups too large for one shard."""

    version: int
    shards: int
    shard_of_slot: list[int]
    slot_bytes: list[int]
    spread: list[int]


def build_document_records(docs: DataFrame) -> DataFrame:
    """Build records with ``doc_id``, ``text``, ``size`` in bytes and a text hash ``group_key``."""
    size = octet_length("text").cast("long") + RECORD_OVERHEAD_BYTES
    return select_valid_documents(docs).withColumns(
        {"size": size, "group_key": xxhash64("text")}
    )


def load_shard_map(
    spark: SparkSession, map_dir: str, version: int | None = None
) -> ShardMap | None:
    """Load a shard map version (the latest by default), or return None if it does not exist."""
    if not folders.exists(spark, map_dir):
        return None
    versions = spark.read.schema(_SHARD_MAP_SCHEMA).parquet(map_dir)
    candidates = (
        versions if version is None else versions.filter(col("version") == version)
    )
    row = candidates.orderBy(desc("version")).first()
    return ShardMap(*row) if row else None


def rebalance(
    records: DataFrame,
    map_dir: str,
    num_shards: int,
    num_slots: int = NUM_SLOTS,
    tolerance: float = 0.01,
) -> ShardMap:
    """Rebalance slots by byte size and append a new shard map version to ``map_dir``.

    ``records`` must be the full output of ``build_document_records``. Slots move only while the
    largest and smallest shards differ by more than ``tolerance`` times the mean shard size. The
    first version fixes ``num_slots``. Identical texts share a slot unless their total size exceeds
    the mean shard size; such a group is hashed by ``doc_id`` from then on. Concurrent writers are
    not supported.
    """
    spark = records.sparkSession
    previous_map = load_shard_map(spark, map_dir) or ShardMap(
        0, 0, [num_shards] * num_slots, [], []
    )
    num_slots = len(previous_map.shard_of_slot)
    if not 0 < num_shards <= num_slots:
        raise ValueError(f"need between 1 and {num_slots} shards")
    target_bytes = (records.agg(F.sum("size")).first()[0] or 0) / num_shards
    # Safe to collect: fewer than num_shards groups can exceed the mean shard size.
    group_sizes = records.groupBy("group_key").agg(F.sum("size").alias("bytes"))
    oversized = group_sizes.filter(col("bytes") > target_bytes).collect()
    skewed_keys = sorted(
        {*previous_map.spread, *(group.group_key for group in oversized)}
    )
    bytes_by_slot = dict(
        records.groupBy(_virtual_slot(num_slots, skewed_keys)).sum("size").collect()
    )
    slot_bytes = [bytes_by_slot.get(slot, 0) for slot in range(num_slots)]
    shard_of_slot = _balance_slots(
        previous_map.shard_of_slot, slot_bytes, num_shards, tolerance * target_bytes
    )
    new_map = ShardMap(
        previous_map.version + 1, num_shards, shard_of_slot, slot_bytes, skewed_keys
    )
    spark.createDataFrame([astuple(new_map)], _SHARD_MAP_SCHEMA).repartition(
        1
    ).write.parquet(map_dir, mode="append")
    return new_map


def assign_shards(records: DataFrame, shard_map: ShardMap) -> DataFrame:
    """Set each record's ``virtual_slot`` and ``shard``, without a shuffle."""
    slot = _virtual_slot(len(shard_map.shard_of_slot), shard_map.spread)
    shard_lookup = from_json(lit(str(shard_map.shard_of_slot)), "array<int>")
    return records.withColumns({"virtual_slot": slot, "shard": get(shard_lookup, slot)})


def with_positions(assigned: DataFrame) -> DataFrame:
    """Add a contiguous, 0-based ``position`` within each shard, ordered by slot, ID and group key.

    Duplicate rows get consecutive positions.
    """
    sort_keys = ["virtual_slot", "doc_id", "group_key"]
    wrapped = assigned.drop("position").select(
        "shard", *sort_keys, struct("*").alias("record")
    )
    with Scratch(assigned.sparkSession) as scratch:
        ranked = with_row_number(wrapped, ["shard"], sort_keys, "place", scratch)
        return materialise(ranked.selectExpr("record.*", "place - 1 AS position"))


def write_shards(assigned: DataFrame, output_dir: str) -> None:
    """Write records to a new directory partitioned by ``shard``; large shards use several tasks."""
    assigned.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)


def _virtual_slot(num_slots: int, skewed_keys: Sequence[int]) -> Column:
    group_key = col("group_key")
    slot_key = when(group_key.isin(list(skewed_keys)), xxhash64("doc_id")).otherwise(
        group_key
    )
    return pmod(slot_key, lit(num_slots)).cast("int")


def _balance_slots(
    shard_of_slot: Sequence[int],
    slot_bytes: Sequence[int],
    num_shards: int,
    max_imbalance: float,
) -> list[int]:
    """Place unassigned slots on the least-loaded shard, largest first, then reduce the imbalance."""
    slots_by_shard: list[list[int]] = [[] for _ in range(num_shards)]
    unassigned = []
    for slot, shard in enumerate(shard_of_slot):
        (slots_by_shard[shard] if shard < num_shards else unassigned).append(slot)
    loads = [sum(slot_bytes[slot] for slot in slots) for slots in slots_by_shard]

    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in sorted(unassigned, key=lambda slot: -slot_bytes[slot]):
        if not slot_bytes[slot]:
            slots_by_shard[slot % num_shards].append(slot)
            continue
        shard = load_heap[0][1]
        slots_by_shard[shard].append(slot)
        loads[shard] += slot_bytes[slot]
        heapq.heapreplace(load_heap, (loads[shard], shard))

    source_shards = set(range(num_shards))
    while source_shards:
        source, target = max(source_shards, key=loads.__getitem__), loads.index(
            min(loads)
        )
        imbalance = loads[source] - loads[target]
        movable = [
            slot for slot in slots_by_shard[source] if 0 < slot_bytes[slot] < imbalance
        ]
        if imbalance <= max_imbalance or not movable:
            source_shards.remove(source)
            continue
        ideal_move_bytes = min(imbalance / 2, loads[source] - sum(loads) / num_shards)
        slot = min(movable, key=lambda slot: abs(slot_bytes[slot] - ideal_move_bytes))
        slots_by_shard[source].remove(slot)
        slots_by_shard[target].append(slot)
        loads[source] -= slot_bytes[slot]
        loads[target] += slot_bytes[slot]
    assignments = {
        slot: shard for shard, slots in enumerate(slots_by_shard) for slot in slots
    }
    return [assignments[slot] for slot in range(len(slot_bytes))]
