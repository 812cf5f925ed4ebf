"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

The target and background n-gram models share the same vocabulary, order and smoothing. Their counts
are exact, cover all documents and are never collected on one node. Each chunk of a few megabytes
sends its distinct terms to their shards to look up term ids, then does the same to look up global
n-gram counts. A term or n-gram is therefore shuffled once per chunk regardless of its frequency,
and the number of shards scales with the corpus size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from songtide.llm.corpus import select_valid_documents
from songtide.llm.terms import (
    WORDS_AND_PUNCTUATION,
    chunk_batches,
    offsets_to_segment_ids,
    mix64,
    split_terms,
)
from songtide.sources.scratch import Scratch, materialise

# Ids start at 1 so that n-grams of different orders get different keys.
_BOUNDARY, _UNKNOWN, _FIRST_WORD = 1, 2, 3
_KEY_BITS = 63
_TOKENS_PER_SHARD = 1_000_000

_CHUNK_SCHEMA = (
    "doc_ids array<long>, in_target array<boolean>, lengths array<long>, tokens binary"
)
_TERM_ID_SCHEMA = "shard long, chunk long, ids binary, known long"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, target_entropy double, background_entropy double"
)


@dataclass(frozen=True)
class NgramModel:
    """Hyperparameters shared by the target and background models.

    The vocabulary has no size limit and contains every term that occurs at least ``min_count``
    times in the corpus; other terms map to the unknown token. Each order is smoothed with ``prior``
    pseudo-counts distributed according to the next lower order, down to the uniform distribution.
    Background counts are scaled down to the target's size so that both models are equally smoothed.
    """

    order: int = 2
    min_count: int = 2
    prior: float = 500.0

    def __post_init__(self) -> None:
        if not 1 <= self.order <= 3 or self.prior <= 0:
            raise ValueError("need an order of 1 to 3 and a prior above 0")


def compute_cross_entropy_difference(
    docs: DataFrame, in_target: Column, model: NgramModel = NgramModel()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, both entropies and their difference, ``score``.

    The target model is trained on rows where ``in_target`` is true, and the background model on all
    rows. ``target_entropy`` and ``background_entropy`` are in bits per token, and a lower score
    means closer to the target. Scoring is leave-one-out, so a row does not benefit from its own
    counts. Duplicate rows are each counted and get the same score.

    The full text is tokenized into ASCII-lowercased words and punctuation runs, plus an end-of-text
    token, which is the only token of an empty text. An empty target yields a uniform model.
    """
    docs = select_valid_documents(
        docs, coalesce(in_target, lit(False)).alias("in_target")
    )
    with Scratch(docs.sparkSession) as scratch:
        encoded, vocab_size, id_bits = _encode_corpus(docs, model.min_count, scratch)
        num_token_types = vocab_size + _FIRST_WORD - 1
        doc_counts, token_counts = _compute_corpus_sizes(encoded)
        num_shards = (
            int(token_counts[1]) * max(1, model.order - 1) // _TOKENS_PER_SHARD + 1
        )
        requests = encoded.mapInArrow(
            lambda batches: _build_ngram_requests(model, id_bits, num_shards, batches),
            "shard long, chunk long, ngrams binary, counts binary",
        )
        responses = requests.groupBy("shard").applyInArrow(
            _aggregate_ngram_counts, "shard long, chunk long, counts binary"
        )

        def score(chunk: pa.Table, global_counts: pa.Table) -> pa.Table:
            return _score_chunk(
                model,
                id_bits,
                num_token_types,
                doc_counts,
                token_counts,
                num_shards,
                chunk,
                global_counts,
            )

        cogrouped = encoded.groupBy("chunk").cogroup(responses.groupBy("chunk"))
        difference = col("target_entropy") - col("background_entropy")
        return materialise(
            cogrouped.applyInArrow(score, _SCORE_SCHEMA).withColumn("score", difference)
        )


def _encode_corpus(
    docs: DataFrame, min_count: int, scratch: Scratch
) -> tuple[DataFrame, int, int]:
    """Return the chunks encoded as token ids, the vocabulary size and the bit width of an id."""

    def assign_ids(requests: pa.Table) -> pa.Table:
        return _assign_term_ids(min_count, num_shards, requests)

    def encode(chunk: pa.Table, ids: pa.Table) -> pa.Table:
        return _encode_chunk(num_shards, chunk, ids)

    with Scratch(docs.sparkSession) as temp_scratch:
        tokenized = docs.mapInArrow(
            _tokenize_chunks,
            f"{_CHUNK_SCHEMA}, n_terms long, terms binary, uses binary",
        )
        tokenized = temp_scratch.save(
            tokenized.withColumn("chunk", monotonically_increasing_id())
        )
        num_shards = (
            tokenized.agg(F.sum("n_terms")).first()[0] or 0
        ) // _TOKENS_PER_SHARD + 1
        requests = tokenized.select("chunk", "terms", "uses").mapInArrow(
            lambda batches: _build_term_requests(num_shards, batches),
            "shard long, chunk long, terms binary, uses binary",
        )
        responses = temp_scratch.save(
            requests.groupBy("shard").applyInArrow(assign_ids, _TERM_ID_SCHEMA)
        )
        shard_sizes = responses.groupBy("shard").agg(F.max("known").alias("known"))
        vocab_size, max_shard_size = (
            size or 0
            for size in shard_sizes.agg(F.sum("known"), F.max("known")).first()
        )
        chunks = tokenized.drop("n_terms", "uses")
        cogrouped = chunks.groupBy("chunk").cogroup(responses.groupBy("chunk"))
        encoded = scratch.save(
            cogrouped.applyInArrow(encode, f"{_CHUNK_SCHEMA}, chunk long")
        )
    return encoded, vocab_size, (_FIRST_WORD + max_shard_size * num_shards).bit_length()


def _tokenize_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokenize each chunk into 1-based indices into its ``terms``; 0 marks the end of a document."""
    for chunk in chunk_batches(batches, "text"):
        terms = split_terms(pc.ascii_lower(chunk["text"]), WORDS_AND_PUNCTUATION)
        yield pa.record_batch(
            {
                "doc_ids": [chunk["doc_id"].to_numpy()],
                "in_target": [chunk["in_target"].to_pylist()],
                "lengths": [np.diff(terms.borders) + 1],
                "tokens": [_pack(np.insert(terms.codes + 1, terms.borders[1:], 0))],
                "n_terms": [len(terms.hashes)],
                "terms": [_pack(terms.hashes.view(np.int64))],
                "uses": [_pack(np.bincount(terms.codes, minlength=len(terms.hashes)))],
            }
        )


def _build_term_requests(
    num_shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in (row for batch in batches for row in batch.to_pylist()):
        terms, term_counts = _unpack(chunk["terms"]), _unpack(chunk["uses"])
        requests = [
            {
                "shard": shard,
                "chunk": chunk["chunk"],
                "terms": _pack(terms[indices]),
                "uses": _pack(term_counts[indices]),
            }
            for shard, indices in _partition_by_shard(terms, num_shards)
        ]
        if requests:
            yield pa.RecordBatch.from_pylist(requests)


def _assign_term_ids(min_count: int, num_shards: int, requests: pa.Table) -> pa.Table:
    """Return the term ``ids`` for each request to a shard, and its vocabulary size as ``known``.

    Ids are interleaved across shards, most frequent terms first, because small ids compress well.
    """
    terms = [_unpack(packed) for packed in requests["terms"].to_pylist()]
    codes = pd.factorize(np.concatenate(terms), sort=True)[0]
    global_counts = np.bincount(
        codes, np.concatenate(list(map(_unpack, requests["uses"].to_pylist())))
    )
    vocab_codes = np.argsort(-global_counts, kind="stable")[
        : np.count_nonzero(global_counts >= min_count)
    ]
    ids = np.full(len(global_counts), _UNKNOWN)
    ids[vocab_codes] = (
        _FIRST_WORD
        + requests["shard"][0].as_py()
        + num_shards * np.arange(len(vocab_codes))
    )
    ids_per_request = np.split(
        ids[codes], np.cumsum([len(requested) for requested in terms[:-1]], dtype=int)
    )
    responses = requests.select(["shard", "chunk"]).append_column(
        "ids", [list(map(_pack, ids_per_request))]
    )
    return responses.append_column("known", [[len(vocab_codes)] * len(ids_per_request)])


def _encode_chunk(num_shards: int, chunk: pa.Table, responses: pa.Table) -> pa.Table:
    terms, local_ids = (_unpack(chunk[name][0].as_py()) for name in ("terms", "tokens"))
    ids_by_shard = dict(
        zip(responses["shard"].to_pylist(), responses["ids"].to_pylist())
    )
    global_ids = np.full(len(terms) + 1, _BOUNDARY)
    for shard, indices in _partition_by_shard(terms, num_shards):
        global_ids[indices + 1] = _unpack(ids_by_shard[shard])
    output = chunk.drop_columns("terms")
    return output.set_column(
        output.column_names.index("tokens"), "tokens", [[_pack(global_ids[local_ids])]]
    )


def _compute_corpus_sizes(encoded: DataFrame) -> np.ndarray:
    """Return the document counts and token counts, each as a (target, background) pair."""
    sizes = encoded.selectExpr("inline(arrays_zip(in_target, lengths))").selectExpr(
        "count_if(in_target)",
        "count(*)",
        "sum(if(in_target, lengths, 0))",
        "sum(lengths)",
    )
    return np.array([size or 0 for size in sizes.first()]).reshape(2, 2)


def _extract_ngrams(
    chunk: dict, order: int, id_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each token (one row per order) and the document offsets."""
    tokens = _unpack(chunk["tokens"])
    offsets = np.cumsum([0, *chunk["lengths"]])
    boundary = np.array([_BOUNDARY])
    ngrams, padding = [tokens], boundary
    for size in range(2, order + 1):
        contexts = np.roll(ngrams[-1], 1)
        contexts[offsets[:-1]] = padding
        ngrams.append(_extend_ngrams(contexts, tokens, size, id_bits))
        padding = _extend_ngrams(padding, boundary, size, id_bits)
    return np.array(ngrams), offsets


def _extend_ngrams(
    contexts: np.ndarray, tokens: np.ndarray, size: int, id_bits: int
) -> np.ndarray:
    """Build keys for n-grams of ``size`` ids: bit-packed if they fit, otherwise a 64-bit hash."""
    if size * id_bits <= _KEY_BITS:
        return contexts << id_bits | tokens
    return mix64(contexts.view(np.uint64)).view(np.int64) ^ tokens


def _partition_by_shard(
    ngrams: np.ndarray, num_shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Hash-partition the n-grams, yielding each non-empty shard with its indices in ascending order."""
    shard_ids = (mix64(ngrams.view(np.uint64)) % num_shards).astype(
        np.min_scalar_type(num_shards)
    )
    indices = np.argsort(shard_ids, kind="stable")
    starts = np.flatnonzero(np.diff(shard_ids[indices], prepend=-1))
    for start, end in pairwise([*starts, len(indices)]):
        yield int(shard_ids[indices[start]]), indices[start:end]


def _build_ngram_requests(
    model: NgramModel, id_bits: int, num_shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in (row for batch in batches for row in batch.to_pylist()):
        ngrams, _ = _extract_ngrams(chunk, model.order, id_bits)
        unique_ngrams, background_counts = np.unique(ngrams, return_counts=True)
        in_target = np.repeat(chunk["in_target"], chunk["lengths"])
        target_ngrams, target_counts = np.unique(
            ngrams[:, in_target], return_counts=True
        )
        counts = np.array([np.zeros_like(background_counts), background_counts])
        counts[0, np.searchsorted(unique_ngrams, target_ngrams)] = target_counts
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "shard": shard,
                    "chunk": chunk["chunk"],
                    "ngrams": _pack(unique_ngrams[indices]),
                    "counts": _pack(counts[:, indices]),
                }
                for shard, indices in _partition_by_shard(unique_ngrams, num_shards)
            ]
        )


def _aggregate_ngram_counts(requests: pa.Table) -> pa.Table:
    """Replace each request's local n-gram counts with the totals across all of the shard's requests."""
    ngrams = [_unpack(packed) for packed in requests["ngrams"].to_pylist()]
    local_counts = np.hstack(
        [_unpack(packed).reshape(2, -1) for packed in requests["counts"].to_pylist()]
    )
    codes = pd.factorize(np.concatenate(ngrams))[0]
    global_counts = np.array(
        [np.bincount(codes, counts).astype(np.int64)[codes] for counts in local_counts]
    )
    counts_per_request = np.hsplit(
        global_counts,
        np.cumsum([len(requested) for requested in ngrams[:-1]], dtype=int),
    )
    return requests.select(["shard", "chunk"]).append_column(
        "counts", [list(map(_pack, counts_per_request))]
    )


def _score_chunk(
    model: NgramModel,
    id_bits: int,
    num_token_types: int,
    doc_counts: np.ndarray,
    tokens: np.ndarray,
    num_shards: int,
    encoded: pa.Table,
    responses: pa.Table,
) -> pa.Table:
    """Score one chunk. In two-row arrays, row 0 is the target and row 1 is the background."""
    (chunk,) = encoded.to_pylist()
    ngrams, offsets = _extract_ngrams(chunk, model.order, id_bits)
    codes, unique_ngrams = pd.factorize(ngrams.ravel(), sort=True)
    counts_by_shard = dict(
        zip(responses["shard"].to_pylist(), responses["counts"].to_pylist())
    )
    global_counts = np.empty((2, len(unique_ngrams)), np.int64)
    for shard, indices in _partition_by_shard(unique_ngrams, num_shards):
        global_counts[:, indices] = _unpack(counts_by_shard[shard]).reshape(2, -1)

    doc_indices = offsets_to_segment_ids(offsets)
    lengths = np.diff(offsets)
    in_training_set = np.array([chunk["in_target"], [True] * len(lengths)])
    context_counts = (tokens[:, None] - in_training_set * lengths).take(
        doc_indices, axis=1
    )
    priors = model.prior * tokens.clip(1)[:, None] / max(tokens[0], 1)
    probability = 1 / num_token_types
    for order_codes in codes.reshape(ngrams.shape):
        doc_ngram_codes = pd.factorize(doc_indices << 32 | order_codes)[0]
        held_out_counts = (
            in_training_set.take(doc_indices, axis=1)
            * np.bincount(doc_ngram_codes)[doc_ngram_codes]
        )
        counts = global_counts.take(order_codes, axis=1) - held_out_counts
        probability = (counts + priors * probability) / (context_counts + priors)
        context_counts = np.roll(counts, 1, axis=1)
        context_counts[:, offsets[:-1]] = doc_counts[:, None] - in_training_set
    target_entropy, background_entropy = (
        np.add.reduceat(-np.log2(probability), offsets[:-1], axis=1) / lengths
    )
    names = ["doc_id", "n_tokens", "target_entropy", "background_entropy"]
    return pa.table(
        [chunk["doc_ids"], lengths, target_entropy, background_entropy], names=names
    )


def _pack(numbers: np.ndarray) -> bytes:
    """Byte-shuffle and compress integers, since most byte planes are nearly all zeros."""
    planes = np.ascontiguousarray(numbers, "<i8").view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(planes.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()
