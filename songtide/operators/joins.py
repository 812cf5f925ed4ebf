"""Joins that tolerate skewed keys.

Adaptive query execution splits a skewed partition only if both sides of the join come directly from
a shuffle and the next step does not rely on the join's partitioning. A side that was just
aggregated by the same keys has no shuffle of its own, so the hot key would go to one task. Packing
the join keys into a struct avoids both problems. Spark still broadcasts a side that it measures to
be small, and as in any equi-join, null keys never match.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
_BLOOM_FILTER_WORDS = 2**20


class BloomSplit(NamedTuple):
    """Rows that may have a join match (``candidates``) and rows that cannot (``rest``)."""

    candidates: DataFrame
    rest: DataFrame


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup with few rows per key."""
    key_struct = f"struct({', '.join(keys)})"
    value_cols = [name for name in lookup.columns if name not in keys]
    keyed_lookup = lookup.dropna(subset=list(keys)).selectExpr(
        f"{key_struct} AS _key", *value_cols
    )
    return df.join(keyed_lookup, expr(f"{key_struct} = _key"), how).drop("_key")


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys occur in ``other``. Both sides may be skewed."""
    return join_lookup(df, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys do not occur in ``other``. Both sides may be skewed."""
    return join_lookup(df, other.select(*keys).distinct(), keys, "left_anti")


def split_by_bloom_filter(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> BloomSplit:
    """Split ``df`` without shuffling it, so that a join with ``other`` shuffles only candidates.

    Each key in ``other`` sets one bit in a broadcast Bloom filter of bounded size. False positives
    increase as the filter fills, but there are no false negatives. Key types must match on both
    sides.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = expr(f"pmod(shiftright({key_hash}, 6), {_BLOOM_FILTER_WORDS})")
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    bloom_filter = other.groupBy(word_index.alias("_word")).agg(
        expr(f"bit_or({bit_mask}) AS _bits")
    )
    joined = df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_match = expr(f"(coalesce(_bits, 0L) & {bit_mask}) != 0")
    return BloomSplit(
        *[
            joined.filter(condition).drop("_word", "_bits")
            for condition in (might_match, ~might_match)
        ]
    )
