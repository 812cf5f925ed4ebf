"""Tests for the corpus pipeline, using a corpus that exercises every stage."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from songtide.llm.packing import assemble_sequences
from songtide.llm.queries import END_OF_DOCUMENT_ID
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    assert_contiguous_packing,
    make_documents,
    replace_random_words,
    generate_words,
    table,
)

LOW_QUALITY_DOC_IDS = range(100, 110)


@pytest.fixture
def corpus(spark, tmp_path):
    rng = random.Random(1)
    vocabulary = generate_words(rng, 200)
    texts = [rng.choices(vocabulary, k=200) for _ in range(30)]
    texts += [
        texts[0],
        replace_random_words(rng, texts[1], 1),
        rng.choices(vocabulary, k=20_000),
    ]
    rows = [
        (n, text, [None, "a", "b"][n % 3])
        for n, text in enumerate(map(" ".join, texts))
    ]
    # Synthetic spam documents.
    rows += [
        (n, "$$$ ".join(generate_words(rng, 300)).upper(), "a")
        for n in LOW_QUALITY_DOC_IDS
    ]
    rows += [(n, text, "b") for n, text in enumerate(EDGE_CASE_TEXTS, 200)]
    labels = [(row[0], int(row[0] not in LOW_QUALITY_DOC_IDS)) for row in rows]
    table(spark, {"doc_id": "int64", "quality": "int32"}, labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return make_documents(spark, [*rows, rows[2], (None, "no id", "a")])


def test_each_stage_processes_previous_stage_output(spark, corpus, scratch, tmp_path):
    id_counts_by_stage, docs = [], corpus
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs = scratch.save(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == corpus.dtypes
        id_counts_by_stage.append(Counter(row.doc_id for row in docs.collect()))
    assert set(docs.collect()) <= set(corpus.collect())
    quality_filtered, exact_deduped, near_deduped, mixed = id_counts_by_stage
    assert quality_filtered == Counter([*range(33), *range(200, 210), 2])
    assert quality_filtered - exact_deduped == Counter([0, 2, 200])
    assert exact_deduped - near_deduped == Counter([31, 204])
    assert mixed.keys() <= near_deduped.keys() - {201, 202, 209} and set(
        mixed.values()
    ) == {1, 2}
    pieces = corpus_pipeline.PIPELINE_STAGES[-1][1](
        spark, docs, str(tmp_path)
    ).collect()
    assert Counter(piece.doc_id for piece in pieces if piece.piece == 0) == mixed
    assert_contiguous_packing(pieces, 1024)


def test_sequences_contain_all_document_tokens(spark, tokenizer_path, tmp_path):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    rows = list(
        enumerate(
            " ".join(generate_words(rng, size)) for size in (0, 5, 40, 200, 1_500)
        )
    )
    packed = corpus_pipeline.PIPELINE_STAGES[-1][1](
        spark, make_documents(spark, rows), str(tmp_path)
    )
    sequences = dict(
        assemble_sequences(packed).select("sequence_id", "token_ids").collect()
    )
    tokens_by_doc = {doc_id: [] for doc_id, _ in rows}
    for piece in packed.orderBy("piece").collect():
        token_ids = np.frombuffer(sequences[piece.sequence_id], "<u4")
        tokens_by_doc[piece.doc_id] += token_ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert tokens_by_doc == {
        doc_id: [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            END_OF_DOCUMENT_ID,
        ]
        for doc_id, text in rows
    }


def test_empty_input(spark, corpus, tmp_path):
    corpus.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
