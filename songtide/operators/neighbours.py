"""Approximate nearest neighbours along shifted Z-order curves (Zhang, Li and Jestes, 2012).

A space-filling curve keeps most nearby points close together in sort order. Spark sorts the points
along several differently rotated curves, and each point is compared with a block of adjacent points
on each curve. Block size is fixed regardless of how the points are distributed, so the work is
linear. The result is deterministic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    collect_list,
    flatten,
    posexplode,
    sort_array,
)

from songtide.operators.ranking import with_row_number
from songtide.sources.scratch import Scratch

Batches = Iterator[pa.RecordBatch]

# These settings give about 90% recall@5 on a million points in nine dimensions.
NUM_CURVES = 7
BLOCK_ROWS = 1024


def nearest_neighbours(
    points: DataFrame, k: int, scratch: Scratch, num_curves: int = NUM_CURVES
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours for each ``id`` and ``point``, or all if fewer exist.

    Returns ``id``, ``place`` (rank), ``neighbour`` and the exact Euclidean ``distance``.
    """
    num_points = max(points.count(), 1)
    encoded = points.select("id", "point").mapInArrow(
        _make_curve_encoder(num_curves),
        "id string, point array<double>, position binary",
    )
    # Leftover rows that would not fill a block are added to the curve's last block.
    last_block = max(num_points // BLOCK_ROWS - 1, 0)
    nearest = F.slice(sort_array(array_distinct(flatten(collect_list("near")))), 1, k)
    return (
        with_row_number(encoded, [], ["position", "id"], "row", scratch)
        .selectExpr(
            "id",
            "point",
            f"(row - 1) div {num_points} AS curve",
            f"least((row - 1) % {num_points} div {BLOCK_ROWS}, {last_block}) AS block",
        )
        .groupBy("curve", "block")
        .applyInArrow(
            _make_block_searcher(k),
            "id string, near array<struct<distance double, neighbour string>>",
        )
        .groupBy("id")
        .agg(nearest.alias("nearest"))
        .select("id", posexplode("nearest").alias("index", "near"))
        .selectExpr("id", "index + 1 AS place", "near.neighbour", "near.distance")
    )


def _make_curve_encoder(num_curves: int) -> Callable[[Batches], Batches]:
    """Build a function that emits each point's Z-order key per curve, prefixed by the curve index."""

    def compute_z_order_keys(points: np.ndarray, curve: int) -> pa.Array:
        num_rows, num_dims = points.shape
        rng = np.random.default_rng(curve)
        rotation = np.linalg.qr(rng.normal(size=(num_dims, num_dims)))[0]
        transformed = points @ rotation + rng.uniform(-0.5, 0.5, num_dims)
        grid = ((np.arctan(transformed) / np.pi + 0.5) * (2**32 - 1)).astype(
            ">u4", order="C"
        )
        bits = np.unpackbits(grid.view(np.uint8).reshape(num_rows, num_dims, 4), axis=2)
        interleaved = np.packbits(bits.transpose(0, 2, 1).reshape(num_rows, -1), axis=1)
        keys = np.insert(interleaved, 0, curve, axis=1)
        buffers = [None, pa.py_buffer(keys.tobytes())]
        return pa.Array.from_buffers(pa.binary(keys.shape[1]), num_rows, buffers).cast(
            pa.binary()
        )

    def encode_batches(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            points = batch["point"].flatten().to_numpy().reshape(len(batch), -1)
            for curve in range(num_curves):
                yield batch.append_column(
                    "position", compute_z_order_keys(points, curve)
                )

    return encode_batches


def _make_block_searcher(k: int) -> Callable[[pa.Table], pa.Table]:
    """Build a function that finds each point's ``k`` nearest neighbours within a block."""

    def search_block(block: pa.Table) -> pa.Table:
        ids = block["id"].combine_chunks()
        num_rows = len(ids)
        num_neighbours = min(k, len(ids) - 1)
        points = (
            block["point"].combine_chunks().flatten().to_numpy().reshape(num_rows, -1)
        )
        # Ties go to the first point, so sort by id to make the result independent of input order.
        id_order = np.argsort(ids.to_numpy(zero_copy_only=False))
        ids, points = ids.take(id_order), points[id_order]
        centred = points - np.median(points, axis=0)
        distance_scores = centred @ (-2 * centred.T)
        distance_scores += (centred**2).sum(axis=1)
        np.fill_diagonal(distance_scores, np.inf)
        nearest = np.empty((num_rows, num_neighbours), dtype=np.int64)
        for rank in range(num_neighbours):
            nearest[:, rank] = distance_scores.argmin(axis=1)
            distance_scores[np.arange(num_rows), nearest[:, rank]] = np.inf
        distances = np.sqrt(((points[:, None] - points[nearest]) ** 2).sum(axis=2))
        neighbours = pa.StructArray.from_arrays(
            [distances.ravel(), ids.take(nearest.ravel())], ["distance", "neighbour"]
        )
        neighbour_lists = pa.ListArray.from_arrays(
            np.arange(num_rows + 1) * num_neighbours, neighbours
        )
        return pa.table({"id": ids, "near": neighbour_lists})

    return search_block
