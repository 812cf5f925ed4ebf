"""Tokenize documents and split the token IDs into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from songtide.llm.corpus import select_valid_documents
from songtide.llm.terms import (
    WORD_BYTE_CLASSES,
    chunk_batches,
    to_binary_array,
    offsets_to_segment_ids,
    get_text_buffers,
)

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_MAX_CACHE_BYTES = 24 << 20
_WORDS_PER_RUN = 200


def tokenize_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize documents into rows of ``doc_id``, ``piece``, ``start``, ``length``, ``token_ids``.

    Each text is encoded in full with a ``tokenizers`` file, without adding special tokens, and
    ``eos_id`` is appended; an empty text yields only ``eos_id``. Only documents longer than
    ``capacity`` are split: the first piece holds the remainder and the rest are full. Token IDs are
    little-endian uint32. Duplicate rows produce duplicate pieces. The tokenizer is broadcast, so
    executors do not need access to the file.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder_cls = (
        _CachedWordEncoder
        if _supports_word_caching(json.loads(tokenizer_json))
        else _Encoder
    )
    broadcast_json = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in chunk_batches(batches, "text"):
            encoder = encoder or encoder_cls(broadcast_json.value)
            ids, offsets = encoder.encode(chunk["text"])
            ids_with_eos = np.insert(ids, offsets[1:], eos_id)
            yield _split_into_pieces(
                chunk["doc_id"], ids_with_eos, np.diff(offsets) + 1, capacity
            )

    valid_docs = select_valid_documents(docs).withColumn(
        "text", make_valid_utf8("text")
    )
    return valid_docs.mapInArrow(tokenize_partition, _PIECE_SCHEMA)


class _Encoder:
    """Tokenizer wrapper that takes Arrow arrays and returns NumPy arrays."""

    def __init__(self, tokenizer_json: str):
        # Each task has one core, so the tokenizer's own threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the offsets that delimit each text."""
        ids, offsets = array("I"), [0]
        for text in texts.cast(pa.large_string()).to_pylist():
            ids.extend(
                self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids
            )
            offsets.append(len(ids))
        return np.array(ids, "<u4"), np.array(offsets)


class _CachedWordEncoder:
    """Byte-level variant of ``_Encoder`` that runs several times faster by caching IDs per word."""

    def __init__(self, tokenizer_json: str):
        self._encoder = _Encoder(tokenizer_json)
        tokenizer = self._encoder.tokenizer
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
        self._words = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the offsets that delimit each text."""
        data, offsets = get_text_buffers(texts)
        is_start = _find_word_boundaries(data)
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        words = to_binary_array(data, starts).dictionary_encode()
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be seen first.
            keep_count = len(self._words) // 2
            self._words, self._ids = self._words[:keep_count], self._ids[:keep_count]
        cache_indices = (
            pc.index_in(words.dictionary, self._words).fill_null(-1).to_numpy()
        )
        is_miss = cache_indices < 0
        cache_indices = np.where(
            is_miss, len(self._words) + np.cumsum(is_miss) - 1, cache_indices
        )
        self._learn(words.dictionary.filter(is_miss))
        ids, id_offsets = get_text_buffers(
            self._ids.take(cache_indices[words.indices.to_numpy()])
        )
        return ids.view("<u4"), id_offsets[np.searchsorted(starts, offsets)] // 4

    def _learn(self, words: pa.Array) -> None:
        """Encode words in concatenated runs and cache each word's IDs, split by token byte length."""
        data, offsets = get_text_buffers(words)
        is_run_start = ~_find_word_boundaries(data)[offsets]
        is_run_start[::_WORDS_PER_RUN] = True
        ids, _ = self._encoder.encode(to_binary_array(data, offsets[is_run_start]))
        ids_per_word = to_binary_array(
            ids, np.searchsorted(np.cumsum(self._token_bytes[ids]), offsets, "right")
        )
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays([self._ids, ids_per_word])


def _supports_word_caching(config: dict) -> bool:
    """Return whether tokens are byte-level and never span a word and its trailing whitespace."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            token["rstrip"] or token["content"].split() != [token["content"]]
            for token in config.get("added_tokens", [])
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace that follows a character known not to be whitespace.

    In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3.
    """
    candidates = np.flatnonzero(data <= 0x20)
    prev1, prev2, prev3 = (
        data.take(candidates - lag, mode="clip") for lag in (1, 2, 3)
    )
    may_follow_space = (
        (prev1 <= 0x20) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        candidates[~may_follow_space & (WORD_BYTE_CLASSES[data[candidates]] == 0)]
    ] = True
    return is_boundary


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_offsets = np.concatenate([[0], np.cumsum(-(-doc_lengths // capacity))])
    doc_index = offsets_to_segment_ids(piece_offsets)
    piece_index = np.arange(len(doc_index)) - piece_offsets[doc_index]
    end = ((doc_lengths - 1) % capacity + 1)[doc_index] + piece_index * capacity
    length = np.minimum(end, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": end - length,
            "length": length,
            "token_ids": to_binary_array(
                ids, np.concatenate([[0], np.cumsum(length)])
            ).cast(pa.binary()),
        }
    )
