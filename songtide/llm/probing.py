"""Find all fingerprint pairs within a large Hamming radius using multi-index hashing.

Following Norouzi et al. (2012), each fingerprint is split into blocks with their own search radii,
chosen so that any pair within the overall radius matches on at least one block. Fingerprints are
bucketed by block value, and each bucket is compared with itself and with the buckets within that
block's radius. Buckets are shuffled as bounded-size tiles, replicated once per probed shard, and
only matching pairs are stored.

Larger inputs use fewer, wider blocks, which reduces the fraction of pairs compared: at a radius of
ten bits it is about 1/30 with six blocks, 1/70 with five, 1/150 with four and 1/800 with three.
The number of comparisons is still superlinear in the input size, and quadratic for a fixed block
count.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce
from itertools import combinations, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    xxhash64,
)

from songtide.llm.hamming import BITS, distance
from songtide.operators.joins import join_lookup
from songtide.session import default_setting, shuffle_partitions
from songtide.sources.scratch import Scratch

# Target fingerprints per bucket. Determines the block width, clamped to the _BLOCK_BITS range.
_BUCKET_SIZE = 16
_BLOCK_BITS = (8, 22)
# Maximum probes per bucket. Blocks are narrowed to stay within this limit.
_PROBES = 4096
_TILE = 512
# Approximate maximum fingerprints per shard, since each task holds its shards in memory.
_SHARD = 2**19
# Each shard probe shuffles a copy of the tiles, so probing in passes bounds peak disk usage.
_TRIPS_PER_PASS = 16
# Creating a row costs more than a comparison, so batch this many probe fingerprints per row.
_PROBES_PER_ROW = 8
_CO_PARTITION_CONF = "spark.sql.requireAllClusterKeysForCoPartition"


class _Block(NamedTuple):
    """A SQL ``key`` expression whose lowest ``bits`` are probed within radius ``allowance``."""

    key: str
    bits: int
    allowance: int


def find_close_fingerprints(
    points: DataFrame, radius: int, scratch: Scratch
) -> DataFrame:
    """Return the distinct ``fingerprint`` pairs ``a`` < ``b`` within Hamming distance ``radius``.

    Points with the same non-null ``crowd`` are not compared with each other. If an integer ``band``
    column is present, only points in the same or adjacent bands are compared.
    """
    spark = points.sparkSession
    if "band" not in points.columns:
        points = points.withColumn("band", lit(0))
    band_stats = (
        points.groupBy("band").count().agg(F.sum("count"), F.max("count")).first()
    )
    num_points, max_band_size = (size or 1 for size in band_stats)
    blocks = _plan_blocks(max_band_size, radius)
    num_partitions = max(
        shuffle_partitions(spark), math.ceil(num_points * len(blocks) / _SHARD)
    )
    num_shards = math.ceil(num_partitions * max_band_size / (num_points * len(blocks)))
    shard_bits = min(num_shards.bit_length(), *[block.bits for block in blocks])
    shard_probes = [
        (block_id, mask)
        for block_id, block in enumerate(blocks)
        for mask in _build_flip_masks(range(shard_bits), block.allowance)
    ]
    tiles = scratch.save(_build_tiles(points, blocks, num_partitions, scratch))
    pair_dfs = []
    # Tiles already partitioned by shard can be joined on shard and key without another shuffle.
    with default_setting(spark, _CO_PARTITION_CONF, "false"):
        for start in range(0, len(shard_probes), _TRIPS_PER_PASS):
            candidates = _join_probes_to_tiles(
                tiles,
                blocks,
                shard_probes[start : start + _TRIPS_PER_PASS],
                shard_bits,
                num_partitions,
            )
            pair_dfs.append(scratch.save(_filter_close_pairs(candidates, radius)))
    return reduce(DataFrame.union, pair_dfs).distinct()


def _plan_blocks(num_points: int, radius: int) -> list[_Block]:
    """Choose blocks for ``num_points`` so every pair within ``radius`` matches on at least one."""

    def count_probes(num_blocks: int) -> int:
        return sum(
            math.comb(math.ceil(BITS / num_blocks), bits)
            for bits in range(radius // num_blocks + 1)
        )

    min_bits, max_bits = _BLOCK_BITS
    num_blocks = round(
        BITS / min(max(math.log2(num_points / _BUCKET_SIZE), min_bits), max_bits)
    )
    while count_probes(num_blocks) > _PROBES:
        num_blocks += 1
    offsets = [math.ceil(BITS * i / num_blocks) for i in range(num_blocks + 1)]
    widths = [end - start for start, end in pairwise(offsets)]
    keys = [
        f"shiftright(fingerprint, {offset}) & {2**bits - 1}"
        for offset, bits in zip(offsets, widths)
    ]

    def build_blocks(max_distance: int) -> list[_Block]:
        block_radii = [
            (max_distance - i) // num_blocks
            for i in range(min(num_blocks, max_distance + 1))
        ]
        return list(map(_Block, keys, widths, block_radii))

    block_radius = radius // num_blocks
    probe_bits = widths[0] - num_blocks
    if radius % num_blocks or block_radius < 2 or probe_bits <= num_blocks:
        return build_blocks(radius)
    # Blocks for ``radius - 1`` miss only pairs that differ by exactly ``block_radius`` per block.
    # All block parities then change in the same way, giving key bits that need no probing.
    parities = [f"(bit_count({key}) & 1)" for key in keys]
    if block_radius % 2:
        parities = [f"({parity} ^ {parities[0]})" for parity in parities[1:]]
    parity_bits = [
        f"({parity} << {probe_bits + i})" for i, parity in enumerate(parities)
    ]
    parity_block = _Block(
        " | ".join([f"(fingerprint & {2**probe_bits - 1})", *parity_bits]),
        probe_bits,
        block_radius,
    )
    return [*build_blocks(radius - 1), parity_block]


def _build_flip_masks(positions: Iterable[int], max_flips: int) -> list[int]:
    """Return all bitmasks with at most ``max_flips`` of the given bit positions set."""
    bits = [1 << position for position in positions]
    return [
        sum(subset)
        for count in range(max_flips + 1)
        for subset in combinations(bits, count)
    ]


def _to_sql_array(values: Iterable) -> str:
    return f"array({', '.join(map(str, values))})"


def _build_tiles(
    points: DataFrame, blocks: list[_Block], num_partitions: int, scratch: Scratch
) -> DataFrame:
    """Group fingerprints by ``band``, ``block``, ``key`` and ``crowd``, salting large buckets.

    Most buckets fit in one tile, and grouping by one packed key is far cheaper than by several.
    """
    keys = _to_sql_array(block.key for block in blocks)
    entries = points.selectExpr("*", f"posexplode({keys}) AS (block, key)").selectExpr(
        "(bigint(band) << 32) | (block << 24) | key AS bucket", "crowd", "fingerprint"
    )
    tile_counts = entries.groupBy("bucket").agg(
        ceil(F.count("*") / _TILE).alias("parts")
    )
    entries = entries.join(
        scratch.save(tile_counts.filter("parts > 1")), "bucket", "left"
    )
    is_unsplit = expr("crowd IS NULL AND parts IS NULL")
    salt = pmod(xxhash64("fingerprint"), coalesce("parts", lit(1))).alias("part")
    fingerprints = collect_list("fingerprint").alias("fingerprints")
    unsplit_tiles = (
        entries.filter(is_unsplit)
        .repartition(num_partitions, "bucket")
        .groupBy("bucket")
        .agg(fingerprints)
    )
    split_tiles = (
        entries.filter(~is_unsplit).groupBy("bucket", "crowd", salt).agg(fingerprints)
    )
    return unsplit_tiles.unionByName(split_tiles, allowMissingColumns=True).selectExpr(
        "int(bucket >> 32) AS band",
        "int((bucket >> 24) & 255) AS block",
        f"int(bucket & {2**24 - 1}) AS key",
        "crowd",
        "fingerprints",
    )


def _join_probes_to_tiles(
    tiles: DataFrame,
    blocks: list[_Block],
    shard_probes: list[tuple],
    shard_bits: int,
    num_partitions: int,
) -> DataFrame:
    """Join probes ``a0``, ``a1``, ... to the ``fingerprints`` of each candidate tile.

    The lowest ``shard_bits`` of a key identify its shard. A shard probe is a block index and a flip
    mask for those bits. The other bits are flipped after the shuffle, within the remaining radius.
    """

    def repartition_by_shard(df: DataFrame) -> DataFrame:
        shard = F.hash("block", "band", col("key").bitwiseAND(2**shard_bits - 1))
        return df.withColumn("shard", shard).repartition(num_partitions, "shard")

    shard_masks = _to_sql_array(
        _to_sql_array(mask for block_id, mask in shard_probes if block_id == i)
        for i in range(len(blocks))
    )
    local_masks = _to_sql_array(
        _to_sql_array(
            _to_sql_array(_build_flip_masks(range(shard_bits, bits), max_flips))
            for max_flips in range(block_radius, -1, -1)
        )
        for _, bits, block_radius in blocks
    )
    tiles = tiles.filter(col("block").between(shard_probes[0][0], shard_probes[-1][0]))
    replicated_tiles = (
        tiles.selectExpr("*", f"explode({shard_masks}[block]) AS far")
        .selectExpr("*", "explode(array(0, 1)) AS step")
        .filter("step > 0 OR key ^ far >= key")
        .withColumns({"key": expr("key ^ far"), "band": expr("band + step")})
    )
    probe_cols = [f"a{n}" for n in range(_PROBES_PER_ROW)]
    # The final 0 is unreachable but makes the column non-nullable, so comparisons skip null checks.
    probe_exprs = [
        f"coalesce(get(fingerprints, at + {n}), fingerprints[at], 0)"
        for n in range(_PROBES_PER_ROW)
    ]
    probes = (
        repartition_by_shard(replicated_tiles)
        .selectExpr(
            "*",
            f"explode(sequence(0, size(fingerprints) - 1, {_PROBES_PER_ROW})) AS at",
        )
        .withColumns(dict(zip(probe_cols, map(expr, probe_exprs))))
        .selectExpr("*", f"explode({local_masks}[block][bit_count(far)]) AS near")
        .filter("step > 0 OR far > 0 OR key ^ near >= key")
        .selectExpr("shard", "key ^ near AS key", "crowd AS own", *probe_cols)
    )
    candidates = probes.join(
        repartition_by_shard(tiles).hint("shuffle_hash"), ["shard", "key"]
    )
    return candidates.filter("own IS NULL OR own IS DISTINCT FROM crowd").select(
        *probe_cols, "fingerprints"
    )


def _filter_close_pairs(candidates: DataFrame, radius: int) -> DataFrame:
    """Compare probes with ``fingerprints`` and return the pairs ``a`` < ``b`` within ``radius``."""
    probe_cols = candidates.drop("fingerprints").columns
    any_close = " OR ".join(
        f"bit_count({name} ^ b) <= {radius} AND {name} != b" for name in probe_cols
    )
    return (
        candidates.selectExpr(*probe_cols, "explode(fingerprints) AS b")
        .filter(any_close)
        .selectExpr(f"explode({_to_sql_array(probe_cols)}) AS a", "b")
        .filter(distance(col("a"), col("b")).between(1, radius))
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    )
