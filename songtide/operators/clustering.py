"""Clustering of undirected graphs by contraction.

Both operators take ``edges`` that list each edge in both directions, as ``node``, ``other`` and
``weight``. They merge nodes level by level, so the graph shrinks geometrically and a path of any
length takes a logarithmic number of levels. A high-degree node's edges are only aggregated or
joined to a lookup, never collected in one task. Lookups have one row per node and change at every
step, so they are not broadcast: that would repeatedly send the graph through the driver.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, when

from songtide.operators.joins import join_lookup
from songtide.sources.scratch import Scratch

# Local-move sweeps before clusters are merged. Both phases repeat while modularity improves.
_SWEEPS_PER_ROUND = 3


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each ``node`` in ``edges`` with the id of its connected component, as ``cluster``.

    At each level, every node points to the minimum of itself and its neighbours under a new
    pseudo-random order, then takes the id reached by following two pointers (randomised
    contraction; Bögeholz, Brand and Todor, 2020).
    """
    levels = []
    for level in itertools.count():
        neighbourhoods = edges.selectExpr(
            "node", "explode(array(node, other)) AS other"
        )
        min_neighbour = expr(
            f"min(struct(xxhash64({level}, other), other)).other AS cluster"
        )
        pointers = neighbourhoods.groupBy("node").agg(min_neighbour)
        assignments = _compose_levels([pointers, pointers])
        levels.append(assignments)
        edges = scratch.save(
            _contract_graph(edges, assignments).filter("node != other")
        )
        if edges.isEmpty():
            return _compose_levels(levels)


def louvain_clusters(edges: DataFrame, scratch: Scratch) -> tuple[DataFrame, float]:
    """Return a Louvain ``cluster`` for each ``node``, and the modularity (Blondel et al., 2008).

    Nodes move to their best neighbouring cluster, then clusters do the same as nodes of a coarser
    graph, and the cycle repeats until no single move or merge improves modularity. Every node
    needs a self-loop, even if its weight is 0. Weights are integers and all arithmetic is exact,
    so the result is deterministic.
    """
    edges = scratch.save(_with_degrees(edges))
    total_weight = edges.agg(F.sum("weight")).first()[0] or 1
    state = _ClusteringState(edges, _singleton_clusters(edges), total_weight, scratch)
    while True:
        levels = [state.improved()]
        while (coarser := levels[-1].contracted()).keenest is not None:
            levels.append(coarser.improved())
        state = levels[0]
        clusters = _compose_levels([level.clusters() for level in levels])
        if len(levels) > 1:
            assignments = _shuffle_hash_join(
                state.nodes.select("node", "degree"), clusters, "node"
            )
            state = state.rearranged(scratch.save(assignments))
        elif state.keenest is None:
            return clusters, float(state.quality) / total_weight**2


class _ClusteringState:
    """Cluster assignments, with each node's ``best`` other cluster and the ``gain`` from moving.

    ``quality`` is the modularity times the squared total weight. ``keenest`` is the node with the
    largest positive gain, or None if no move improves modularity.
    """

    def __init__(
        self,
        edges: DataFrame,
        assignments: DataFrame,
        total_weight: int,
        scratch: Scratch,
        iteration=0,
    ):
        self._edges = edges
        self._total = total_weight
        self._scratch = scratch
        self._turn = iteration
        volumes = assignments.groupBy("cluster").agg(F.sum("degree").alias("pull"))
        targets = _shuffle_hash_join(assignments, volumes, "cluster").selectExpr(
            "node AS other", "cluster AS target", "pull"
        )
        # A node's self-loop identifies its current cluster, so only one endpoint needs a join.
        labelled_edges = _shuffle_hash_join(edges, targets, "other")
        cluster_weights = labelled_edges.groupBy(
            "node", "degree", "target", "pull"
        ).agg(
            F.sum("weight").alias("weight"),
            expr("sum(IF(node = other, 0, weight)) AS outward"),
            expr("bool_or(node = other) AS is_home"),
        )
        score = f"outward * {total_weight}BD - degree * 1BD * (pull - IF(is_home, degree, 0))"
        candidate = f"struct({score} AS merit, {self._lot('target')} AS lot, target, pull, weight)"
        best_moves = cluster_weights.groupBy("node", "degree").agg(
            expr(f"max({candidate}) FILTER (WHERE is_home) AS home"),
            expr(f"max({candidate}) FILTER (WHERE NOT is_home) AS best"),
        )
        self.nodes = scratch.save(
            best_moves.selectExpr(
                "*", "home.target AS cluster", "best.merit - home.merit AS gain"
            )
        )
        self.quality, self.keenest = self.nodes.selectExpr(
            f"coalesce(sum(home.weight * {total_weight}BD - degree * 1BD * home.pull), 0)",
            "max(IF(gain > 0, struct(gain, node), NULL)).node",
        ).first()

    def clusters(self) -> DataFrame:
        return self.nodes.select("node", "cluster")

    def rearranged(self, assignments: DataFrame) -> _ClusteringState:
        return _ClusteringState(
            self._edges, assignments, self._total, self._scratch, self._turn + 1
        )

    def contracted(self) -> _ClusteringState:
        edges = self._scratch.save(
            _with_degrees(_contract_graph(self._edges, self.clusters()))
        )
        return _ClusteringState(
            edges,
            _singleton_clusters(edges),
            self._total,
            self._scratch,
            self._turn + 1,
        )

    def improved(self) -> _ClusteringState:
        state = self
        for _ in range(_SWEEPS_PER_ROUND):
            if state.keenest is not None:
                state = state._swept()
        return state

    def _swept(self) -> _ClusteringState:
        """Move nodes in parallel, retrying with fewer until modularity improves.

        Moving only the highest-gain node always improves it. Moves to a lower-volume cluster are
        sampled at half the rate, so that pairs of nodes rarely just swap clusters.
        """
        is_target_larger = "struct(best.pull, best.lot) > struct(home.pull, home.lot)"
        for attempt in itertools.count():
            sample_bucket = f"pmod({self._lot('node', 'cluster')}, IF({is_target_larger}, 1L, 2L) * {2**attempt})"
            should_move = expr(f"gain > 0 AND {sample_bucket} = 0") | (
                col("node") == self.keenest
            )
            cluster = when(should_move, col("best.target")).otherwise(col("cluster"))
            trial = self.rearranged(
                self.nodes.select("node", "degree", cluster.alias("cluster"))
            )
            if trial.quality > self.quality:
                return trial

    def _lot(self, *columns: str) -> str:
        return f"xxhash64({', '.join(columns)}, '{self._turn}')"


def _shuffle_hash_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    return join_lookup(df, lookup.hint("shuffle_hash"), [key])


def _with_degrees(edges: DataFrame) -> DataFrame:
    return _shuffle_hash_join(
        edges, edges.groupBy("node").agg(F.sum("weight").alias("degree")), "node"
    )


def _singleton_clusters(edges: DataFrame) -> DataFrame:
    return edges.filter("node = other").selectExpr("node", "degree", "node AS cluster")


def _contract_graph(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    """Contract each cluster into a single node. Unassigned nodes keep their ids."""
    for endpoint in ("node", "other"):
        joined = _shuffle_hash_join(
            edges, assignments.toDF(endpoint, "cluster"), endpoint
        )
        edges = joined.withColumn(endpoint, coalesce("cluster", endpoint)).drop(
            "cluster"
        )
    return edges.groupBy("node", "other").agg(F.sum("weight").alias("weight"))


def _compose_levels(levels: Sequence[DataFrame]) -> DataFrame:
    """Resolve each node's final cluster by composing all levels, starting from the coarsest."""
    resolved = levels[-1]
    for assignments in reversed(levels[:-1]):
        joined = _shuffle_hash_join(
            assignments, resolved.toDF("cluster", "end"), "cluster"
        )
        resolved = joined.selectExpr("node", "coalesce(end, cluster) AS cluster")
    return resolved
