"""Data selection by importance resampling on hashed n-grams (Xie et al., 2023).

The target texts and the raw corpus are each modelled as a bag of hashed unigrams and bigrams. A
document's weight is its target-to-raw likelihood ratio. Adding Gumbel noise to the log weights and
taking the top k samples k documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_if,
    desc,
    lit,
    log,
    xxhash64,
)

from songtide.llm.corpus import select_valid_documents, text_or_empty, uniform
from songtide.llm.terms import (
    WORDS_AND_PUNCTUATION,
    chunk_batches,
    offsets_to_segment_ids,
    mix64,
    split_terms,
)
from songtide.operators.ranking import with_row_number
from songtide.sources.scratch import Scratch, materialise

NUM_BUCKETS = 10_000
MAX_EXAMPLES = 200_000
# A document's weight times the positive label rate is the probability that it is high quality.
NEGLIGIBLE_WEIGHT = 0.001


def resample_by_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES, seed: int = 0
) -> DataFrame:
    """Run ``resample`` with the positive documents (labelled ``quality`` 1) as the target.

    The target model is fitted on at most ``max_examples`` positives, sampled by id hash, and the
    raw model on all documents. The sample size is the corpus size times the positive label rate,
    but at least the number of documents above ``NEGLIGIBLE_WEIGHT``, to avoid downsampling a clean
    corpus. Null labels are ignored. If there are no positives, all documents are kept.
    """
    valid_labels = (
        labels.select("doc_id", (col("quality") == 1).alias("good")).dropna().distinct()
    )
    docs = select_valid_documents(docs)
    with Scratch(docs.sparkSession) as scratch:
        valid_labels = scratch.save(valid_labels.join(docs, "doc_id", "left_semi"))
        positive_ids = valid_labels.filter("good").select("doc_id")
        example_ids = positive_ids.orderBy(
            xxhash64("doc_id", lit(seed)), "doc_id"
        ).limit(max_examples)
        target_docs = docs.join(broadcast(example_ids), "doc_id", "left_semi")
        weights = scratch.save(
            _deduplicate_weights(
                compute_importance_weights(docs, fit_log_ratios(target_docs, docs))
            )
        )
        positive_rate = (
            valid_labels.agg(avg(col("good").cast("double"))).first()[0] or 0
        )
        is_above_threshold = col("log_weight") > math.log(NEGLIGIBLE_WEIGHT)
        num_docs, num_above_threshold = weights.agg(
            F.count("*"), count_if(is_above_threshold)
        ).first()
        return resample(
            weights, max(round(positive_rate * num_docs), num_above_threshold), seed
        )


def fit_log_ratios(
    target_docs: DataFrame, raw_docs: DataFrame, buckets: int = NUM_BUCKETS
) -> np.ndarray:
    """Return each bucket's target-to-raw log probability ratio, fitted on the ``text`` columns.

    The target model is smoothed towards the raw model, so all ratios are 1 if the target has no terms.
    """
    raw_counts = _compute_bucket_counts(raw_docs, buckets)
    target_counts = _compute_bucket_counts(target_docs, buckets)
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + buckets)
    target_probs = (target_counts + buckets * raw_probs) / (
        target_counts.sum() + buckets
    )
    return np.log(target_probs / raw_probs)


def compute_importance_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Return each row's ``doc_id`` and the ``log_weight`` of its full text (0 if it has no terms)."""
    compute_weights = partial(_compute_log_weights, log_ratios)
    return select_valid_documents(docs).mapInArrow(
        compute_weights, "doc_id long, log_weight double"
    )


def resample(weights: DataFrame, sample_size: int, seed: int = 0) -> DataFrame:
    """Return ``doc_id``, ``log_weight``, ``gumbel_key``, ``rank`` and ``kept``, one row per document.

    Exactly ``sample_size`` documents are kept, or all if there are fewer; ties go to the smaller id.
    Rows are deduplicated by ``doc_id``, keeping the lowest weight.
    """
    gumbel_key = col("log_weight") - log(-log(uniform(seed, "doc_id")))
    keyed = _deduplicate_weights(weights).withColumn("gumbel_key", gumbel_key)
    with Scratch(weights.sparkSession) as scratch:
        ranked = with_row_number(
            keyed, [], [desc("gumbel_key"), "doc_id"], "rank", scratch
        )
        return materialise(ranked.withColumn("kept", col("rank") <= sample_size))


def _deduplicate_weights(weights: DataFrame) -> DataFrame:
    return weights.groupBy("doc_id").agg(F.min("log_weight").alias("log_weight"))


def _compute_bucket_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        partial(_count_features, buckets), "bucket long, uses long"
    )
    counts = np.zeros(buckets)
    for bucket, count in partial_counts.groupBy("bucket").sum("uses").collect():
        counts[bucket] = count
    return counts


def _count_features(
    buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(buckets, np.int64)
    for chunk in chunk_batches(batches, "text"):
        counts += np.bincount(
            _extract_hashed_features(chunk["text"], buckets)[1], minlength=buckets
        )
    yield pa.record_batch(
        {"bucket": np.flatnonzero(counts), "uses": counts[counts > 0]}
    )


def _compute_log_weights(
    log_ratios: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches, "text"):
        doc_indices, bucket_ids = _extract_hashed_features(
            chunk["text"], len(log_ratios)
        )
        log_weights = np.bincount(
            doc_indices, log_ratios[bucket_ids], len(chunk)
        ).astype(float)
        yield pa.record_batch({"doc_id": chunk["doc_id"], "log_weight": log_weights})


def _extract_hashed_features(
    texts: pa.Array, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and hash bucket of each unigram and bigram, preserving case and punctuation."""
    terms = split_terms(texts, WORDS_AND_PUNCTUATION)
    doc_indices = offsets_to_segment_ids(terms.borders)
    unigram_hashes = terms.hashes[terms.codes]
    is_same_doc = doc_indices[1:] == doc_indices[:-1]
    hashes = np.concatenate(
        [unigram_hashes, (mix64(unigram_hashes[:-1]) + unigram_hashes[1:])[is_same_doc]]
    )
    return np.concatenate([doc_indices, doc_indices[1:][is_same_doc]]), (
        hashes % np.uint64(buckets)
    ).view(np.int64)
