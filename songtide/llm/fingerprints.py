"""Document-level SimHash fingerprints (Charikar, 2002) and near-duplicate search."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, lit

from songtide.llm.buckets import drop_singleton_buckets, cluster_bucket_members
from songtide.llm.components import with_component
from songtide.llm.corpus import select_valid_documents
from songtide.llm.hamming import BITS, BlockTables, distance
from songtide.llm.terms import chunk_batches, offsets_to_segment_ids, split_terms
from songtide.operators.joins import join_lookup
from songtide.sources.scratch import Scratch, materialise

_FULL_WEIGHT_BYTES = 12
# Lookup table from each byte value to its eight bits, encoded as -1 or 1.
_BIT_VOTES = (
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
    * 2.0
    - 1
)


def simhash(text: Column) -> Column:
    """Compute the 64-bit SimHash of the full text, or 0 if it is null or has no words.

    Each distinct ASCII-lowercased word adds its weight where its hash has a 1 bit and subtracts it
    elsewhere; a tie gives a 0 bit. The weight is the bit length of the word's count times its
    length, capped at twelve bytes. Length is a proxy for rarity, which keeps fingerprints
    independent of the corpus and comparable across runs.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        chunks = chunk_batches([pa.record_batch({"text": texts})], "text")
        return pa.chunked_array(
            [_compute_simhashes(chunk["text"]) for chunk in chunks], "int64"
        ).combine_chunks()

    return arrow_udf(compute_fingerprints, "long")(coalesce(text, lit("")))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical fingerprints, about 0.5 for unrelated ones."""
    return 1 - distance(left, right) / BITS


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for each row, including duplicates."""
    return select_valid_documents(docs).select(
        "doc_id", simhash(col("text")).alias("fingerprint")
    )


def find_within_radius(
    probes: DataFrame, stored: DataFrame, tables: BlockTables = BlockTables()
) -> DataFrame:
    """Return ``probe``, ``match`` and ``distance`` for all stored fingerprints within a probe's Hamming radius.

    Both inputs need a ``fingerprint`` column. Nulls never match, and duplicates count once.
    """
    probe_entries = _entries(probes, tables).withColumnRenamed("node", "probe")
    candidates = probe_entries.join(
        _entries(stored, tables).withColumnRenamed("node", "match"), "bucket"
    )
    hamming_distance = distance(col("probe"), col("match"))
    matches = candidates.filter(hamming_distance <= tables.radius)
    return matches.select(
        "probe", "match", hamming_distance.alias("distance")
    ).distinct()


def cluster_fingerprints(
    fingerprints: DataFrame, tables: BlockTables = BlockTables()
) -> DataFrame:
    """Return each distinct ``fingerprint`` with the ``group_id`` and ``group_size`` of its cluster.

    Clusters are connected components of fingerprints within the Hamming radius. A cluster's id is its smallest
    ``doc_id`` and its size is its row count. ``fingerprints`` is read twice, so it should be materialised.
    """
    fingerprints = fingerprints.select("doc_id", "fingerprint").dropna()
    is_within_radius = distance(col("a"), col("b")) <= tables.radius
    with Scratch(fingerprints.sparkSession) as scratch:
        members = scratch.save(drop_singleton_buckets(_entries(fingerprints, tables)))
        components = cluster_bucket_members(
            members, lambda pairs: pairs.filter(is_within_radius).distinct(), scratch
        )
        nodes = fingerprints.groupBy(col("fingerprint").alias("node")).agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies")
        )
        labelled = with_component(nodes, components)
        groups = labelled.groupBy("component").agg(
            F.min("doc_id").alias("group_id"), F.sum("copies").alias("group_size")
        )
        grouped = join_lookup(labelled, groups, ["component"], "inner")
        return materialise(
            grouped.selectExpr("node AS fingerprint", "group_id", "group_size")
        )


def _entries(fingerprints: DataFrame, tables: BlockTables) -> DataFrame:
    nodes = fingerprints.selectExpr("fingerprint AS node").dropna().distinct()
    return nodes.select(tables.buckets(col("node")), "node")


def _compute_simhashes(texts: pa.Array) -> np.ndarray:
    terms = split_terms(pc.ascii_lower(texts))
    doc_term_keys, counts = np.unique(
        offsets_to_segment_ids(terms.borders) << 32 | terms.codes, return_counts=True
    )
    doc_indices = doc_term_keys >> 32
    term_codes = doc_term_keys & 0xFFFFFFFF
    weights = (
        np.frexp(counts)[1]
        * np.minimum(terms.lengths, float(_FULL_WEIGHT_BYTES))[term_codes]
    )
    # Pre-aggregate weights by byte value, which takes an eighth of the work of summing per bit.
    votes = [
        np.bincount(doc_indices << 8 | byte, weights, len(texts) << 8).reshape(-1, 256)
        @ _BIT_VOTES
        for byte in terms.hashes[term_codes]
        .astype("<u8")
        .view(np.uint8)
        .reshape(-1, 8)
        .T
    ]
    return (
        np.packbits(np.hstack(votes) > 0, axis=1, bitorder="little").view("<i8").ravel()
    )
