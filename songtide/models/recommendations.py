"""Recommend tracks to communities using collaborative filtering.

To avoid pairwise comparisons, MinHash assigns each community to several buckets (the ``circle``
column). For each hash, two communities collide with a probability equal to the Jaccard similarity
of their tracks (Das, Datar, Garg and Rajaram, 2007). A bucket's candidates are the tracks that its
members list. A community's affinity for a track is the share of its peers who list it, averaged
over its buckets and shrunk towards the share among all communities.
"""

from __future__ import annotations

import itertools
import logging
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, desc, explode, expr, length, lit

from songtide.operators.joins import join_lookup, semi_join, anti_join
from songtide.operators.ranking import with_row_number, top_per_group
from songtide.sources.scratch import Scratch
from songtide.sources.tables import TableSpec, Warehouse

log = logging.getLogger(__name__)

CIRCLES = 16
# Weight of the global popularity prior, as a pseudo-count of peers.
PRIOR_PEERS = 3

# Shares are fixed-point integers, so their sums do not depend on aggregation order.
_FIXED_POINT_SCALE = 10**15
# Factor by which the scan depth into each bucket's ranked tracks grows per iteration.
_DEEPENING = 8

RECOMMENDATIONS = TableSpec(
    "community_recommendations",
    {
        "dt": "date",
        "subreddit": "string",
        "place": "int",
        "track_id": "string",
        "affinity": "double",
    },
    partition="dt",
)

_LISTING_KEY = ["subreddit", "track_id"]
# Intermediate results key tracks by rank, which is much more compact than the track id.
_CHART_COLUMNS = ["rank", "fans"]


@dataclass(frozen=True)
class Recommender:
    """The materialised tables used to generate recommendations.

    ``chart`` ranks tracks by ``fans``, the number of communities that list them.
    ``listings`` holds each community's tracks with their rank.
    """

    listings: DataFrame
    chart: DataFrame
    scratch: Scratch

    @classmethod
    def fit(cls, master: DataFrame, scratch: Scratch) -> Recommender:
        """Fit on the distinct community-track pairs in the given master table rows."""
        listings = scratch.save(master.select(*_LISTING_KEY).dropna().distinct())
        tracks = listings.groupBy("track_id").agg(F.count("*").alias("fans"))
        chart = scratch.save(
            with_row_number(tracks, [], [desc("fans"), "track_id"], "rank", scratch)
        )
        return cls(scratch.save(listings.join(chart, "track_id")), chart, scratch)

    def most_popular(self, count: int) -> DataFrame:
        """Return the ``count`` most popular tracks that each community has not listed.

        For a community with n tracks, these are within the top n + ``count`` ranks, and each is at
        most ``count`` ranks after the start of the chart or after a track that it lists.
        """
        sizes = self.listings.groupBy("subreddit").agg(F.count("*").alias("size"))
        listed_ranks = join_lookup(
            self.listings.select("subreddit", "rank"), sizes, ["subreddit"]
        )
        start_ranks = listed_ranks.unionByName(sizes.withColumn("rank", lit(0)))
        unlisted_ranks = (
            start_ranks.filter(col("rank") <= col("size") + count)
            .selectExpr("*", f"explode(sequence(0, {count})) AS step")
            .filter(col("rank") + col("step") <= col("size") + count)
            .groupBy("subreddit", expr("rank + step AS rank"))
            .agg(F.min("step").alias("step"))
            .filter("step > 0")
        )
        top_k = top_per_group(unlisted_ranks, ["subreddit"], ["rank"], count)
        return self.scratch.save(
            top_k.join(self.chart, "rank").select(*_LISTING_KEY, *_CHART_COLUMNS)
        )

    def recommend(self, popular: DataFrame, count: int) -> DataFrame:
        """Return each community's top ``count`` unlisted tracks by ``affinity``.

        A large bucket has too many tracks to join to every member. The threshold algorithm (Fagin,
        Lotem and Naor, 2001) scans the bucket rankings and the chart from the top, going deeper
        only while an unseen track could still qualify. The result matches exhaustive scoring.
        """
        buckets = self.scratch.save(self._seats())
        num_communities = max(buckets.count() // CIRCLES, 1)
        bucket_tracks = self._tastes(buckets)
        results = []
        affinity = expr(
            f"(share + trust * (fans / {num_communities})) / {_FIXED_POINT_SCALE}"
        )
        prior_weights = buckets.groupBy("subreddit").agg(
            F.sum(PRIOR_PEERS * col("weight")).alias("trust")
        )
        for iteration in itertools.count(1):
            buckets = buckets.withColumn(
                "depth", (col("size") + count) * _DEEPENING**iteration
            )
            frontier = buckets.withColumn("spot", col("depth") + 1).join(
                bucket_tracks, ["circle", "spot"]
            )
            frontier = self.scratch.save(frontier.drop(*_CHART_COLUMNS, "spot"))
            candidates = _prune_candidates(
                self._met(buckets, bucket_tracks, popular),
                frontier,
                prior_weights,
                affinity,
                count,
            )
            scored = _compute_exact_shares(
                self.scratch.save(candidates), frontier, bucket_tracks
            ).join(self.chart, "rank")
            scored = join_lookup(scored, prior_weights, ["subreddit"]).withColumn(
                "affinity", affinity
            )
            top_k = top_per_group(
                scored, ["subreddit"], [desc("affinity"), "track_id"], count
            )
            top_k = self.scratch.save(
                top_k.select("subreddit", "place", "track_id", "affinity")
            )
            pending = self.scratch.save(
                frontier.groupBy("subreddit")
                .agg(expr("sum(peers * weight) AS share"))
                .join(
                    popular.groupBy("subreddit").agg(F.min("fans").alias("fans")),
                    "subreddit",
                )
                .join(
                    top_k.groupBy("subreddit").agg(F.min("affinity").alias("bar")),
                    "subreddit",
                )
                .join(prior_weights, "subreddit")
                .filter(affinity >= col("bar"))
            )
            results.append(anti_join(top_k, pending, ["subreddit"]))
            if pending.isEmpty():
                return reduce(DataFrame.union, results)
            buckets, popular = (
                semi_join(df, pending, ["subreddit"]) for df in (buckets, popular)
            )

    def _met(
        self, buckets: DataFrame, bucket_tracks: DataFrame, popular: DataFrame
    ) -> DataFrame:
        """Return each community's unlisted candidates with their ``share`` up to the scan depth."""
        # Adding the bit length of `spot` to the join key limits fan-out for shallow scans.
        ranges = buckets.selectExpr(
            "*", "explode(sequence(1, length(bin(depth)))) AS bits"
        )
        scanned = ranges.join(
            bucket_tracks.withColumn("bits", length(F.bin("spot"))), ["circle", "bits"]
        )
        columns = ["subreddit", *_CHART_COLUMNS]
        return self.scratch.save(
            scanned.filter("spot <= depth")
            .selectExpr(*columns, "peers * weight AS share", "false AS is_listed")
            .union(popular.selectExpr(*columns, "0L", "false"))
            .union(
                semi_join(self.listings, buckets, ["subreddit"]).selectExpr(
                    *columns, "0L", "true"
                )
            )
            .groupBy(*columns)
            .agg(F.sum("share").alias("share"), bool_or("is_listed").alias("is_listed"))
            .filter("NOT is_listed")
            .drop("is_listed")
        )

    def _seats(self) -> DataFrame:
        """Return each community's MinHash buckets, with the per-peer ``weight`` of each bucket."""
        # A track listed by only one community yields no peers, so offset its hashes to sort last.
        singleton_offset = f"IF(fans > 1, 0, {2**62})"
        min_hashes = [
            expr(
                f"min(shiftrightunsigned(xxhash64({seed}, track_id), 2) + {singleton_offset})"
            )
            for seed in range(CIRCLES)
        ]
        buckets = self.listings.groupBy("subreddit").agg(
            F.count("*").alias("size"), array(*min_hashes).alias("circles")
        )
        buckets = buckets.select(
            "subreddit", "size", explode("circles").alias("circle")
        )
        weight = expr(
            f"{_FIXED_POINT_SCALE // CIRCLES} div (count(*) - 1 + {PRIOR_PEERS}) AS weight"
        )
        return join_lookup(buckets, buckets.groupBy("circle").agg(weight), ["circle"])

    def _tastes(self, buckets: DataFrame) -> DataFrame:
        """Rank each bucket's tracks (``spot``) by the number of ``peers`` who list them."""
        peer_counts = (
            self.listings.filter("fans > 1")
            .join(buckets, "subreddit")
            .groupBy("circle", *_CHART_COLUMNS)
            .agg(F.count("*").alias("peers"))
        )
        order = [desc("peers"), "rank"]
        return self.scratch.save(
            with_row_number(peer_counts, ["circle"], order, "spot", self.scratch)
        )


def _prune_candidates(
    candidates: DataFrame,
    frontier: DataFrame,
    prior_weights: DataFrame,
    affinity: Column,
    count: int,
) -> DataFrame:
    """Keep candidates whose upper-bound affinity could place them in the top ``count``.

    Scanning deeper only adds to a share, so the current cutoff is a lower bound on the final one.
    """
    scored = join_lookup(candidates, prior_weights, ["subreddit"]).select(
        "subreddit", affinity.alias("affinity")
    )
    cutoffs = (
        top_per_group(scored, ["subreddit"], [desc("affinity")], count)
        .groupBy("subreddit")
        .agg(F.min("affinity").alias("bar"))
        .join(prior_weights, "subreddit")
    )
    max_gain = frontier.groupBy("subreddit").agg(expr("sum(peers * weight) AS slack"))
    return (
        join_lookup(
            candidates, cutoffs.join(max_gain, "subreddit", "left"), ["subreddit"]
        )
        .withColumns(
            {"so_far": col("share"), "share": expr("share + coalesce(slack, 0)")}
        )
        .filter(affinity >= col("bar"))
        .selectExpr("subreddit", "rank", "so_far AS share")
    )


def _compute_exact_shares(
    candidates: DataFrame, frontier: DataFrame, bucket_tracks: DataFrame
) -> DataFrame:
    """Compute each candidate's exact ``share`` by adding contributions beyond the scan depth."""
    remaining_shares = (
        candidates.join(frontier.drop("peers"), "subreddit")
        .join(bucket_tracks, ["circle", "rank"])
        .filter("spot > depth")
        .selectExpr("subreddit", "rank", "peers * weight")
    )
    return (
        candidates.union(remaining_shares)
        .groupBy("subreddit", "rank")
        .agg(F.sum("share").alias("share"))
    )


def publish_recommendations(
    master: DataFrame, warehouse: Warehouse, day: date, count: int = 10
) -> dict[str, float | None]:
    """Write recommendations based on the data before ``day``.

    Returns ``hits``, the fraction of recommendations posted on or after that day, and
    ``baseline``, the same hit rate for simply recommending the most popular tracks.
    """
    table = warehouse.table(RECOMMENDATIONS)
    with Scratch(warehouse.spark) as scratch:
        recommender = Recommender.fit(master.filter(col("_meta_dt") < day), scratch)
        popular = recommender.most_popular(count)
        table.overwrite(
            recommender.recommend(popular, count).withColumn("dt", lit(day))
        )
        combined = table.read([day]).unionByName(popular, allowMissingColumns=True)
        labelled = with_posted_later(combined, master, day)
        hit_rates = labelled.selectExpr(
            "avg(int(posted_later)) FILTER (WHERE dt IS NOT NULL) AS hits",
            "avg(int(posted_later)) FILTER (WHERE dt IS NULL) AS baseline",
        ).first()
    log.info(
        "recommendations: hit share %s, against %s for the most listed tracks",
        *hit_rates,
    )
    return hit_rates.asDict()


def with_posted_later(
    recommended: DataFrame, master: DataFrame, day: date
) -> DataFrame:
    """Flag whether each community listed its recommended track on or after ``day``."""
    later = master.filter(col("_meta_dt") >= day).selectExpr(
        *_LISTING_KEY, "true AS posted_later"
    )
    return join_lookup(recommended, later.distinct(), _LISTING_KEY).fillna(
        {"posted_later": False}
    )
