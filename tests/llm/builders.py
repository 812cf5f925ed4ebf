"""Test data builders and reference implementations. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

# Column names the operators use internally, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = [
    *"a b bucket chunk component content copies count document fingerprint in_target item".split(),
    *"kept last length line name node offset origin piece place position rank record shard".split(),
    *"size target text_sha256 variant weight _key _block _first _serial".split(),
    "two words",
    "dotted.name",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "X",
    "é ",
    "😀 \x00",
    "a\xa0b",
    "é",
    "\n\n",
]


def table(
    spark: SparkSession, columns: dict[str, str], rows: Iterable[tuple]
) -> DataFrame:
    """Build a DataFrame of up to three partitions, adding columns that clash with internal ones."""
    schema = pa.schema(
        columns
        | {name: "string" for name in CONFLICTING_COLUMN_NAMES if name not in columns}
    )
    records = [
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, "extra") | dict(zip(columns, row))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(3)


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text[, source]) tuples using `table`."""
    return table(spark, {"doc_id": "int64", "text": "string", "source": "string"}, rows)


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate random words with a low probability of duplicates."""
    return [
        "".join(rng.choices("abcdefghijklmnoé", k=rng.randint(3, 8)))
        for _ in range(num_words)
    ]


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with new words at `num_edits` random positions."""
    replacements = dict(
        zip(rng.sample(range(len(words)), num_edits), generate_words(rng, num_edits))
    )
    return [replacements.get(i, word) for i, word in enumerate(words)]


def split_words(text: str | None) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return (text or "").encode().lower().split()


def split_terms(text: bytes) -> list[bytes]:
    """Split text into words and runs of ASCII punctuation."""
    return re.findall(rb"[!-/:-@\[-`{-~]+|[^\s!-/:-@\[-`{-~]+", text)


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def to_signed_int64(bits: int) -> int:
    """Reinterpret an unsigned 64-bit integer as signed, matching Spark's LongType."""
    return bits - (bits >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    """Return the Hamming distance between two 64-bit integers."""
    return ((left ^ right) % 2**64).bit_count()


def compute_majority_bits(weighted_hashes: list[tuple[int, int]]) -> int:
    """Return the bitwise weighted majority of (hash, weight) pairs. Ties leave the bit unset."""
    bit_totals = [
        sum(weight if bits >> i & 1 else -weight for bits, weight in weighted_hashes)
        for i in range(64)
    ]
    return to_signed_int64(
        sum(1 << i for i, total in enumerate(bit_totals) if total > 0)
    )


def assert_contiguous_packing(pieces: list[Row], capacity: int) -> int:
    """Assert that packed pieces are contiguous and within capacity. Return the sequence count."""
    sequence_lengths: dict[int, int] = {}
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths.get(piece.sequence_id, 0)
        sequence_lengths[piece.sequence_id] = piece.offset + piece.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)
