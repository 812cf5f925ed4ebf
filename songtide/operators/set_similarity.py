"""An exact Jaccard self-join by prefix filtering (Bayardo, Ma and Srikant, 2007).

A self-join on every shared item would approach a cross join because of very frequent items.
Each set is therefore split into a prefix of its rarer items and a suffix of its most frequent
items, too small to reach the threshold by itself. Candidate pairs are generated only from the
smaller set's prefix. Suffix matches are counted afterwards, for the few pairs that can still
reach the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit

from songtide.operators.joins import join_lookup
from songtide.session import shuffle_partitions
from songtide.sources.scratch import materialise

# Approximate owners per salt bucket (tile). Salting spreads a skewed item's join across tasks.
_TILE = 256


def find_similar_sets(memberships: DataFrame, threshold: float) -> DataFrame:
    """Find all ``owner`` pairs whose ``item`` sets have a Jaccard similarity >= ``threshold``.

    Returns both owners in ascending order, both set sizes, the overlap size and the similarity.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    entries = materialise(_entries(memberships, threshold))
    candidates = materialise(_generate_candidates(entries, threshold))
    suffix_items = entries.filter("is_held_back").selectExpr("owner AS small", "item")
    suffix_matches = (
        candidates.join(suffix_items, "small")
        .join(
            entries.selectExpr("owner AS large", "item"), ["large", "item"], "left_semi"
        )
        .withColumn("shared", lit(1))
        .select(*candidates.columns)
    )
    return (
        candidates.unionByName(suffix_matches)
        .groupBy("small", "large", "small_size", "large_size")
        .agg(F.sum("shared").alias("shared"))
        .selectExpr(
            "least(small, large) AS owner_a",
            "greatest(small, large) AS owner_b",
            "IF(small < large, small_size, large_size) AS size_a",
            "IF(small < large, large_size, small_size) AS size_b",
            "shared",
            "shared / (small_size + large_size - shared) AS jaccard",
        )
        .filter(col("jaccard") >= threshold)
    )


def _entries(memberships: DataFrame, threshold: float) -> DataFrame:
    """Return the memberships of shared items, with set size, suffix flag and suffix size.

    Items of equal frequency all go to either the prefix or the suffix, so the window runs over an
    owner's distinct frequencies rather than its items.
    """
    deduplicated = memberships.select("owner", "item").dropna().distinct()
    frequencies = deduplicated.groupBy("item").agg(count("*").alias("frequency"))
    with_frequency = join_lookup(deduplicated, frequencies, ["item"], "inner")
    owner_window = Window.partitionBy("owner")
    # To reach the threshold, a pair must share at least this fraction of the smaller set.
    min_overlap_ratio = 2 * threshold / (1 + threshold)
    frequency_groups = (
        with_frequency.groupBy("owner", "frequency")
        .agg(count("*").alias("items"))
        .withColumn("size", F.sum("items").over(owner_window))
        .withColumn(
            "as_common", F.sum("items").over(owner_window.orderBy(desc("frequency")))
        )
        .withColumn(
            "is_held_back", col("as_common") / col("size") < min_overlap_ratio - 1e-9
        )
        .withColumn(
            "held_back", F.sum(expr("IF(is_held_back, items, 0)")).over(owner_window)
        )
        .drop("items", "as_common")
    )
    return with_frequency.join(frequency_groups, ["owner", "frequency"]).filter(
        "frequency > 1"
    )


def _generate_candidates(entries: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs that would reach the threshold if the smaller set's whole suffix matched."""
    num_tiles_expr = f"(frequency div {_TILE} + 1)"
    probes = entries.filter("NOT is_held_back").selectExpr(
        "item",
        f"pmod(xxhash64(owner), {num_tiles_expr}) AS tile",
        "owner AS small",
        "size AS small_size",
        "held_back",
    )
    inverted_index = entries.selectExpr(
        "item",
        f"explode(sequence(0, {num_tiles_expr} - 1)) AS tile",
        "owner AS large",
        "size AS large_size",
    )
    max_overlap = col("shared") + col("held_back")
    return (
        probes.repartition(shuffle_partitions(entries.sparkSession), "item", "tile")
        .join(inverted_index, ["item", "tile"])
        .filter(
            "small_size < large_size OR (small_size = large_size AND small < large)"
        )
        .filter(col("small_size") / col("large_size") >= threshold)
        .groupBy("small", "large", "small_size", "large_size", "held_back")
        .agg(count("*").alias("shared"))
        .filter(
            max_overlap / (col("small_size") + col("large_size") - max_overlap)
            >= threshold
        )
        .drop("held_back")
    )
