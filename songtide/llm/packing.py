"""Bin-pack document pieces into as few training sequences as possible, without splitting them."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from songtide.llm.configurations import Configuration, plan_sequences
from songtide.operators.ranking import with_row_number
from songtide.session import default_setting
from songtide.sources.scratch import Scratch, materialise

_RUN_COLUMNS = [
    "length",
    "first_place",
    "end_place",
    "times",
    "first_sequence",
    "first_offset",
]
# Number of adjacent pieces that share a join key; duplicates compress well when kept together.
_BUNDLE_SIZE = 32


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Pieces must have a ``doc_id``, a ``piece`` index and a ``length`` from 1 to ``capacity``; a null
    or out-of-range length raises ``ValueError``. Other columns are passed through. Only the length
    histogram is collected to the driver. The resulting plan assigns a position to the n-th piece
    of each length, ordered by ``doc_id`` and ``piece``. Duplicate rows are all packed.

    Only the keys are sorted. The payload is materialised once and joined to the assignments.
    """
    payload = struct(pieces.drop("sequence_id", "offset")["*"]).alias("item")
    length = col("length").cast("long")
    row_id = monotonically_increasing_id()
    with default_setting(
        pieces.sparkSession, "spark.sql.parquet.compression.codec", "zstd"
    ):
        items = materialise(
            pieces.select(length.alias("length"), payload, row_id.alias("row"))
        )
    items = items.withColumn("bundle", expr(f"row DIV {_BUNDLE_SIZE}"))
    with Scratch(pieces.sparkSession) as scratch:
        length_bin = when(col("length").between(1, capacity), col("length")).otherwise(
            0
        )
        histogram = np.zeros(capacity + 1, np.int64)
        for length, count in items.groupBy(length_bin).count().collect():
            histogram[length] = count
        if histogram[0]:
            raise ValueError(
                f"{histogram[0]} pieces have no length between 1 and {capacity}"
            )
        runs = pieces.sparkSession.createDataFrame(
            _build_runs(plan_sequences(histogram))
        )
        keys = items.select("length", "item.doc_id", "item.piece", "row", "bundle")
        ranked = with_row_number(
            keys, ["length"], ["doc_id", "piece", "row"], "place", scratch
        )
        # Safe to broadcast: the plan has at most a few dozen configurations per length.
        joined = ranked.join(broadcast(runs), "length")
        assignment = struct(
            "row",
            expr("first_sequence + (place - first_place) DIV times AS sequence_id"),
            expr("first_offset + (place - first_place) % times * length AS offset"),
        )
        assignments = materialise(
            joined.filter("place >= first_place AND place < end_place")
            .groupBy("bundle")
            .agg(sort_array(collect_list(assignment)).alias("spots"))
        )
    lookup_sql = f"spots[int(row % {_BUNDLE_SIZE})]"
    return items.join(assignments.hint("shuffle_hash"), "bundle").selectExpr(
        "item.*",
        f"{lookup_sql}.sequence_id AS sequence_id",
        f"{lookup_sql}.offset AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``token_ids``, ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(pieces.token_ids, binary(''), (ids, more) -> concat(ids, more)) AS token_ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def _build_runs(plan: Counter[Configuration]) -> pa.Table:
    """Return the 1-based range of piece ranks assigned to each configuration and length."""
    runs = []
    assigned_counts = Counter()
    first_sequence = 0
    for configuration, count in sorted(plan.items()):
        offset = 0
        for length, repeats in Counter(configuration).items():
            start = assigned_counts[length] + 1
            runs.append(
                (
                    length,
                    start,
                    start + count * repeats,
                    repeats,
                    first_sequence,
                    offset,
                )
            )
            assigned_counts[length] += count * repeats
            offset += length * repeats
        first_sequence += count
    columns = np.array(runs, np.int64).reshape(-1, len(_RUN_COLUMNS)).T
    return pa.table(list(columns), names=_RUN_COLUMNS)
