"""Split a partition's texts into hashed terms, one Arrow buffer at a time."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 << 20
_ROW_BYTES = 512

# A term is a run of bytes of the same class; class 0 is whitespace.
WORD_BYTE_CLASSES = np.ones(256, np.uint8)
WORD_BYTE_CLASSES[list(string.whitespace.encode())] = 0
WORDS_AND_PUNCTUATION = WORD_BYTE_CLASSES.copy()
WORDS_AND_PUNCTUATION[list(string.punctuation.encode())] = 2


class Terms(NamedTuple):
    """Dictionary-encoded terms in text order; ``codes`` index into ``hashes`` and ``lengths``.

    The terms of text ``i`` are ``codes[borders[i]:borders[i + 1]]``.
    """

    codes: np.ndarray
    borders: np.ndarray
    hashes: np.ndarray
    lengths: np.ndarray


def chunk_batches(
    batches: Iterable[pa.RecordBatch], *columns: str
) -> Iterator[pa.RecordBatch]:
    """Yield slices of a few megabytes of text to bound task memory. Rows are never split."""
    for batch in batches:
        sizes = sum(
            pc.binary_length(batch[name]).to_numpy().astype(np.int64)
            for name in columns
        )
        chunk_ids = np.cumsum(sizes + _ROW_BYTES) // CHUNK_BYTES
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def split_terms(texts: pa.Array, byte_classes: np.ndarray = WORD_BYTE_CLASSES) -> Terms:
    """Split texts into terms, hashing each distinct term once. Texts must not be null."""
    data, offsets = get_text_buffers(texts)
    classes = byte_classes[data]
    is_start = np.ones(len(data) + 1, bool)
    np.not_equal(classes[1:], classes[:-1], out=is_start[1:-1])
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    term_runs = np.flatnonzero(classes[starts[:-1]])
    encoded = to_binary_array(data, starts).take(term_runs).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    return Terms(
        encoded.indices.to_numpy(),
        np.searchsorted(starts[term_runs], offsets),
        np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        ),
        pc.binary_length(encoded.dictionary).to_numpy(),
    )


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated text bytes and the ``len(texts) + 1`` offsets that delimit them."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array over ``data``, split at the given element offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return each element's segment index, where consecutive offsets delimit the segments."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
