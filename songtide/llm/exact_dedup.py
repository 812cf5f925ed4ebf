"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted to give identical blocks the same integer id
(``name``). Pairs of adjacent ids are then assigned new ids until one remains per text. Hashes are
used only for partitioning; ids come from comparing contents, so different texts never collide.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    dense_rank,
    desc,
    expr,
    lit,
    shiftleft,
    shiftright,
    struct,
)

from songtide.llm.corpus import select_valid_documents
from songtide.operators.joins import join_lookup
from songtide.sources.scratch import Scratch, materialise

BLOCK_BYTES = 4096

# The digest is only used to distinguish rows with the same doc_id.
_DOCUMENT_KEY = ["doc_id", "text_sha256"]
_HOT_BUCKET_THRESHOLD = 100
_MAX_HOT_BUCKETS = 50_000


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document.

    Texts of any length are compared byte for byte, with null treated as empty. The largest id in
    each duplicate group is kept. Rows with the same id and text count as one document; rows with
    the same id but different texts count as separate documents.
    """
    with Scratch(docs.sparkSession) as scratch:
        text_ids = scratch.save(assign_text_ids(docs, scratch, block_bytes))
        groups = text_ids.groupBy("level", "name").agg(
            F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
        )
        return materialise(
            join_lookup(text_ids, groups, ["level", "name"], "inner").selectExpr(
                "doc_id",
                "keep_id",
                "group_size",
                "doc_id = keep_id AS kept",
                "text_sha256",
            )
        )


def assign_text_ids(
    docs: DataFrame, scratch: Scratch, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Assign each document a (``level``, ``name``) key, equal if and only if the texts are equal."""
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    levels = [
        scratch.save(
            _assign_block_ids(
                _split_into_blocks(select_valid_documents(docs), block_bytes), scratch
            )
        )
    ]
    while not (unfinished := levels[-1].filter("last > 0")).isEmpty():
        levels.append(
            scratch.save(_assign_ids_by_dictionary(_pair_adjacent_ids(unfinished)))
        )
    finished = [
        block_ids.filter("last = 0").select(
            *_DOCUMENT_KEY, lit(level).alias("level"), "name"
        )
        for level, block_ids in enumerate(levels)
    ]
    return reduce(DataFrame.union, finished).distinct()


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Split texts into ``content`` blocks at ``position`` 0 to ``last``. An empty text yields one empty block."""
    texts = docs.selectExpr(
        "doc_id",
        "sha2(text, 256) AS text_sha256",
        "binary(text) AS bytes",
        f"int(greatest(octet_length(text) - 1, 0) DIV {block_bytes}) AS last",
    )
    blocks_expr = f"transform(sequence(0, last), block -> substring(bytes, block * {block_bytes} + 1, {block_bytes}))"
    return texts.selectExpr(
        *_DOCUMENT_KEY,
        "last",
        f"posexplode_outer({blocks_expr}) AS (position, content)",
    )


def _pair_adjacent_ids(block_ids: DataFrame) -> DataFrame:
    """Pair adjacent ids as the next level's ``content``, padding an unpaired last id with null."""
    child_ids = [expr(f"max(if(position % 2 = {side}, name, NULL))") for side in (0, 1)]
    parent_keys = [
        shiftright(column, 1).alias(column) for column in ("last", "position")
    ]
    return block_ids.groupBy(*_DOCUMENT_KEY, *parent_keys).agg(
        struct(*child_ids).alias("content")
    )


def _assign_ids_by_sorting(df: DataFrame) -> DataFrame:
    """Add a ``name`` id: the content's hash bucket in the high 32 bits, plus its dense rank in that bucket."""
    rank = dense_rank().over(Window.partitionBy("bucket").orderBy("content"))
    bucketed = df.withColumn("bucket", F.hash("content").cast("long"))
    return bucketed.withColumn("name", shiftleft("bucket", 32) + rank).drop("bucket")


def _assign_ids_by_dictionary(df: DataFrame) -> DataFrame:
    """Assign ids to distinct contents and join them back, so frequent values do not skew the sort."""
    dictionary = _assign_ids_by_sorting(df.select("content").distinct())
    return join_lookup(df, dictionary, ["content"], "inner").drop("content")


def _assign_block_ids(blocks: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign block ids with a single shuffle of the text, except for hot buckets.

    Hot buckets use a dictionary join, which produces the same ids. Any other bucket holds at most
    ``_HOT_BUCKET_THRESHOLD`` blocks or ``1 / _MAX_HOT_BUCKETS`` of all blocks, so it fits in one task.
    """
    bucket_sizes = (
        blocks.groupBy(F.hash("content").alias("crowd"))
        .count()
        .filter(f"count > {_HOT_BUCKET_THRESHOLD}")
    )
    hot_buckets = scratch.save(
        bucket_sizes.orderBy(desc("count")).limit(_MAX_HOT_BUCKETS).select("crowd")
    )
    in_hot_bucket = F.hash("content") == col("crowd")
    regular_blocks = blocks.join(broadcast(hot_buckets), in_hot_bucket, "left_anti")
    hot_blocks = blocks.join(broadcast(hot_buckets), in_hot_bucket, "left_semi")
    return (
        _assign_ids_by_sorting(regular_blocks)
        .drop("content")
        .unionByName(_assign_ids_by_dictionary(hot_blocks))
    )
