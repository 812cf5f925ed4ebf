"""Weighted PageRank with a guaranteed relative error bound at every node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from songtide.operators.joins import join_lookup
from songtide.sources.scratch import Scratch

# The iterations between two checkpoints reuse one shuffle of the edges.
_CHECKPOINT_INTERVAL = 8


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    scratch: Scratch,
    damping: float = 0.85,
    tolerance: float = 0.005,
) -> DataFrame:
    """Compute each node's ``rank``, given ``edges`` from ``node`` to ``other`` with a ``weight``.

    Every node starts with unit mass and propagates the mass it receives, scaled by ``damping``.
    Redistributing the mass of dangling nodes would scale all ranks equally, so it is left to the
    final normalisation. Iteration stops once no node's residual (``in_transit``) exceeds
    ``tolerance``, which bounds the relative error of every node's mass by the same amount.
    """
    out_weights = edges.groupBy("node").agg(F.sum("weight").alias("total"))
    damped_weight = (damping * col("weight") / col("total")).alias("share")
    transitions = scratch.save(
        join_lookup(edges, out_weights, ["node"]).select("node", "other", damped_weight)
    )
    base_mass = nodes.selectExpr("node", "1D AS mass", "0D AS in_transit")
    state = base_mass.withColumn("in_transit", col("mass"))
    while True:
        for _ in range(_CHECKPOINT_INTERVAL):
            contributions = join_lookup(transitions, state, ["node"], "inner")
            state = (
                base_mass.union(
                    contributions.selectExpr(
                        "other", "mass * share", "in_transit * share"
                    )
                )
                .groupBy("node")
                .agg(
                    F.sum("mass").alias("mass"), F.sum("in_transit").alias("in_transit")
                )
            )
        state = scratch.save(state)
        total_mass, max_residual = state.agg(F.sum("mass"), F.max("in_transit")).first()
        if (max_residual or 0) <= tolerance:
            return state.select("node", (col("mass") / total_mass).alias("rank"))
