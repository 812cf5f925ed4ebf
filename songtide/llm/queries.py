"""Entry points that run the corpus operators on a corpus directory with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from songtide.llm import sharding
from songtide.llm.corpus import select_valid_documents, read_table
from songtide.llm.cross_entropy import compute_cross_entropy_difference
from songtide.llm.exact_dedup import find_exact_duplicates
from songtide.llm.importance import resample_by_quality
from songtide.llm.line_dedup import dedup_lines
from songtide.llm.minhash import MinHashConfig, find_near_duplicates
from songtide.llm.mixing import mix_sources, assign_cyclic_weights
from songtide.llm.packing import pack_pieces
from songtide.llm.tokens import tokenize_documents
from songtide.sources.scratch import Scratch, create_temp_folder

SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
NUM_SHARDS = 40


def remove_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with exact and near duplicates of earlier lines removed."""
    return dedup_lines(read_table(spark, data_dir, "documents"))


def compute_cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference: high-quality, non-toxic set vs. full corpus."""
    target_labels = read_table(spark, data_dir, "labels").filter(
        "quality = 1 AND toxic IS DISTINCT FROM 1"
    )
    target_ids = (
        target_labels.select("doc_id")
        .distinct()
        .selectExpr("*", "true AS is_good")
        .hint("shuffle_hash")
    )
    docs = select_valid_documents(read_table(spark, data_dir, "documents")).join(
        target_ids, "doc_id", "left"
    )
    return compute_cross_entropy_difference(docs, col("is_good"))


def find_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose word bigrams have a Jaccard similarity of at least 0.8."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHashConfig(shingle_words=2)
    )


def select_quality_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute importance weights against documents labelled high quality and flag those sampled."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return resample_by_quality(docs, labels)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return build_packing_layout(read_table(spark, data_dir, "documents"))


def build_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents, replacing each piece's token IDs with a checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    return pack_pieces(
        _build_checksummed_pieces(docs, tokenizer_dir).drop("token_ids"),
        SEQUENCE_TOKENS,
    )


def pack_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents like ``build_packing_layout``, keeping ``token_ids`` for sequence assembly."""
    return pack_pieces(_build_checksummed_pieces(docs, tokenizer_dir), SEQUENCE_TOKENS)


def _build_checksummed_pieces(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_documents(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pieces.withColumn("ids_crc32", crc32("token_ids"))


def build_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return build_training_mix(read_table(spark, data_dir, "documents"))


def build_training_mix(docs: DataFrame) -> DataFrame:
    """Mix the sources to 1.5 times the corpus size, using each document at most twice."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_VOLUME, MAX_EPOCHS
    )


def shard_documents(
    spark: SparkSession, data_dir: str, map_dir: str | None = None
) -> DataFrame:
    """Assign each document a shard and a ``slot`` within it, balancing shards by byte size.

    The shard map is persisted in ``map_dir``, if given, and rebalanced on each run. ``law`` marks
    the sharding strategy as size-based, so ``grown_shard`` cannot be known in advance and is null.
    """
    records = sharding.build_document_records(read_table(spark, data_dir, "documents"))
    with Scratch(spark) as scratch:
        records = scratch.save(
            records.withColumn("text_crc32", crc32("text")).drop("text")
        )
        shard_map = sharding.rebalance(
            records, map_dir or create_temp_folder(spark, "shard-map"), NUM_SHARDS
        )
        assigned = sharding.with_positions(sharding.assign_shards(records, shard_map))
    return assigned.selectExpr(
        *(
            "doc_id",
            "size",
            "text_crc32",
            "'bytes' AS law",
            "shard",
            "position AS slot",
        ),
        *(
            "int(NULL) AS grown_shard",
            "virtual_slot",
            f"{shard_map.version} AS map_version",
        ),
    )


def find_exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the one to keep in each group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))
