"""Candidates for an edit-distance join, by pigeonhole filtering (Li, Deng, Wang and Feng, 2011).

If a string is split into ``max_edits + 1`` segments, at least one is left unedited and near its
original position. Strings are therefore blocked into buckets by matching segment. A common segment,
such as a prolific artist's name, produces an oversized bucket. In that case the shared segment is
removed from both sides, which keeps the remainders within the same distance, and the remainders are
split again over the range where they differ. No matching pair is lost.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from songtide.operators.joins import join_lookup, split_by_bloom_filter
from songtide.session import shuffle_partitions
from songtide.sources.scratch import Scratch

MAX_BUCKET_SIZE = 64

_STATE_COLUMNS = ("bucket", "rest", "size", "lead", "span")


def find_candidate_pairs(
    probes: DataFrame,
    entries: DataFrame,
    max_edits: int,
    scratch: Scratch,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Pair each probe with a superset of the entries whose ``text`` is within ``max_edits`` of it.

    Returns the other columns of both sides. Pairs may be duplicated, and the caller must verify
    their distance. A bucket with more than ``max_bucket_size`` entries is joined only if they are
    all within ``max_edits`` of each other.
    """
    candidate_lengths = (
        f"sequence(greatest(length(text) - {max_edits}, 0), length(text) + {max_edits})"
    )
    entries = _init_blocking_state(entries, "length(text)")
    probes = _init_blocking_state(probes, f"explode({candidate_lengths})")
    pairs = []
    while True:
        entries = _split_buckets(entries, max_edits, shifted=False)
        probes = _split_buckets(probes, max_edits, shifted=True)
        # Most buckets occur on only one side, so filter them out before the shuffle.
        probes = scratch.save(
            split_by_bloom_filter(probes, entries, ["bucket"]).candidates
        )
        entries = scratch.save(
            split_by_bloom_filter(entries, probes, ["bucket"]).candidates
        )
        oversized = scratch.save(
            _find_oversized_buckets(entries, max_bucket_size).filter(
                col("span") > max_edits
            )
        )
        joinable_entries = entries.join(oversized, "bucket", "left_anti").drop(
            "rest", "size"
        )
        pairs.append(probes.join(joinable_entries, "bucket").drop(*_STATE_COLUMNS))
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, pairs)
        probes = scratch.save(probes.join(oversized, "bucket").distinct())
        entries = scratch.save(
            entries.join(oversized.join(probes, "bucket", "left_semi"), "bucket")
        )


def _init_blocking_state(df: DataFrame, size_expr: str) -> DataFrame:
    with_size = df.selectExpr("*", f"{size_expr} AS size").withColumnRenamed(
        "text", "rest"
    )
    return with_size.selectExpr("*", "0L AS bucket", "0 AS lead", "size AS span")


def _find_oversized_buckets(entries: DataFrame, max_bucket_size: int) -> DataFrame:
    """Return oversized buckets with their common prefix length (``lead``) and differing ``span``."""

    def common_prefix_length(text: str) -> str:
        # A prefix shared by the minimum and maximum strings is shared by all of them.
        char_matches = (
            f"zip_with(split(min({text}), ''), split(max({text}), ''), (a, b) -> a = b)"
        )
        return f"int(array_position(array_append({char_matches}, false), false) - 1)"

    oversized = entries.groupBy("bucket").count().filter(col("count") > max_bucket_size)
    return (
        join_lookup(entries, oversized, ["bucket"], "left_semi")
        .groupBy("bucket", "size")
        .agg(
            expr(f"{common_prefix_length('rest')} AS lead"),
            expr(f"{common_prefix_length('reverse(rest)')} AS tail"),
        )
        .selectExpr("bucket", "lead", "size - lead - tail AS span")
    )


def _split_buckets(df: DataFrame, max_edits: int, shifted: bool) -> DataFrame:
    """Emit a row per segment, removing the segment from ``rest`` and hashing it into ``bucket``.

    Segments are defined for an entry of ``size`` characters and divide its ``span`` evenly. With
    ``shifted`` (for probes), each is tried at every offset the edits before and after it allow.
    """
    num_segments = max_edits + 1
    segment_shifts = ", ".join(
        f"struct({segment} AS piece, {shift} AS shift)"
        for segment in range(num_segments)
        for shift in (range(-segment, segment + 1) if shifted else [0])
    )
    start = f"IF(piece = 0, 0, lead + int(piece * span div {num_segments}))"
    end = f"IF(piece = {max_edits}, size, lead + int((piece + 1) * span div {num_segments}))"
    return (
        # Rows are small but expensive to process, so repartition each side across all tasks.
        df.repartition(shuffle_partitions(df.sparkSession), "bucket", "rest")
        .selectExpr("*", f"inline(array({segment_shifts}))")
        .filter(f"abs(length(rest) - size - shift) <= {max_edits} - piece")
        .selectExpr("*", f"{start} + shift AS skipped", f"{end} - {start} AS width")
        .filter("skipped >= 0 AND skipped + width <= length(rest)")
        .selectExpr(
            *[name for name in df.columns if name not in _STATE_COLUMNS],
            "xxhash64(bucket, size, piece, substr(rest, skipped + 1, width)) AS bucket",
            "left(rest, skipped) || substr(rest, skipped + width + 1) AS rest",
            "size - width AS size",
        )
    )
