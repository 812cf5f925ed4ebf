"""Permuted block tables for 64-bit fingerprints (Manku, Jain and Das Sarma, 2007)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, pairwise

from pyspark.sql import Column
from pyspark.sql.functions import array, bit_count, explode, lit, xxhash64

BITS = 64


def distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return bit_count(left.bitwiseXOR(right))


@dataclass(frozen=True)
class BlockTables:
    """Hash tables where any two fingerprints within ``radius`` bits share at least one bucket.

    Such fingerprints differ in at most ``radius`` of their ``blocks`` blocks, so there is one table
    keyed on each combination of ``blocks - radius`` blocks. More blocks give more tables with
    longer keys, and therefore fewer false positives. For n fingerprints, a key should have roughly
    log2(n) bits or more.
    """

    radius: int = 3
    blocks: int = 6

    def __post_init__(self) -> None:
        if not 0 <= self.radius < self.blocks <= BITS:
            raise ValueError(f"need 0 <= radius < blocks <= {BITS}")

    def masks(self) -> list[int]:
        """Return the bitmask of each table's key as a signed 64-bit integer."""
        offsets = [BITS * block // self.blocks for block in range(self.blocks + 1)]
        block_masks = [(1 << end) - (1 << start) for start, end in pairwise(offsets)]
        masks = map(sum, combinations(block_masks, self.blocks - self.radius))
        return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]

    def keys(self, fingerprint: Column) -> list[Column]:
        """Return the fingerprint's bucket key for each table."""
        masks = [lit(mask).cast("long") for mask in self.masks()]
        return [xxhash64(mask, fingerprint.bitwiseAND(mask)) for mask in masks]

    def buckets(self, fingerprint: Column) -> Column:
        """Explode the fingerprint into one ``bucket`` row per table."""
        return explode(array(*self.keys(fingerprint))).alias("bucket")
