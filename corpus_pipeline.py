"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. Its
output is checkpointed to Parquet and read back as the next stage's input, so losing an executor
only recomputes tasks of the current stage.

All stages except the last return input rows and preserve the input schema, whatever its column
names. Every stage drops rows with a null id, treats null text as empty, never truncates long text,
and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from songtide.llm.corpus import read_table
from songtide.llm.exact_dedup import find_exact_duplicates
from songtide.llm.importance import resample_by_quality
from songtide.llm.minhash import find_near_duplicates
from songtide.llm.queries import pack_tokens, build_training_mix
from songtide.llm.selection import (
    filter_kept_documents,
    filter_kept_texts,
    repeat_documents,
)
from songtide.sources.scratch import Scratch, materialise


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample towards documents labelled as good. Rows of one id are kept or dropped together."""
    return filter_kept_documents(
        docs, resample_by_quality(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id even if that row is duplicated."""
    return filter_kept_texts(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows with the smallest id in each near-duplicate cluster.

    Documents are linked at a similarity threshold of 0.8 on five-word shingles.
    """
    return filter_kept_documents(docs, find_near_duplicates(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit each row 0, 1 or 2 times according to the training mix, dropping rows with no words."""
    return repeat_documents(docs, build_training_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every chunk of every row, including repeated rows, into 1,024-token sequences.

    Each chunk has its ``token_ids``, its ``sequence_id`` and its ``offset`` in that sequence.
    """
    return pack_tokens(docs)


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = PIPELINE_STAGES
    with Scratch(spark) as scratch:
        for name, stage in upstream_stages:
            docs = scratch.save(stage(spark, docs, sf_dir), name)
        return materialise(final_stage(spark, docs, sf_dir))
