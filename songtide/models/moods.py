"""Moods: k-means clusters of danceability, energy, valence and tempo.

MLlib's k-means initialisation depends on partitioning, so moods would change with the file layout.
Here the random draws depend only on track ids. Each seeding step and each iteration is a scan that
aggregates all tracks into a few rows, without shuffling the tracks themselves.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    avg,
    coalesce,
    expr,
    get,
    greatest,
    least,
    lit,
    sqrt,
    struct,
)

from songtide.models.scaling import FeatureScaler
from songtide.models.storage import load_parameters, save_parameters
from songtide.operators.projection import with_columns_no_pushdown
from songtide.schemas import MOOD_FEATURES

Centroids = list[list[float]]

_MAX_ITERATIONS = 100


@dataclass(frozen=True)
class MoodModel:
    """Mood centroids in standardised feature space.

    Tracks are assigned to the nearest of the ``anchors``, the centroids before the final update.
    ``centres`` holds the mean of each mood's training tracks, which is close to its anchor.
    """

    scaling: FeatureScaler
    anchors: Centroids
    centres: Centroids

    @classmethod
    def fit(
        cls, audio_df: DataFrame, num_clusters: int = 8, tolerance: float = 0.02
    ) -> MoodModel:
        """Run k-means until the fraction of reassigned tracks is at most ``tolerance``."""
        scaler = FeatureScaler.fit(audio_df, MOOD_FEATURES)
        points, centroids = scaler.apply(audio_df), []
        for _ in range(_MAX_ITERATIONS):
            previous = _seed_centroids(points, centroids, num_clusters)
            centroids = _compute_centroids(points, previous)
            if (
                len(centroids) == len(previous)
                and _reassigned_fraction(points, previous, centroids) <= tolerance
            ):
                return cls(scaler, previous, centroids)
        raise RuntimeError(
            f"the moods have not settled after {_MAX_ITERATIONS} refinements"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> MoodModel:
        """Load the model from a directory."""
        params = load_parameters(spark, path)
        return cls(
            FeatureScaler(**params["scaling"]), params["anchors"], params["centres"]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the scaler and centroids needed to assign new tracks."""
        save_parameters(spark, path, asdict(self))

    def assign(self, audio_df: DataFrame) -> DataFrame:
        """Return the ``mood`` and centroid ``distance`` of each track with complete features."""
        assigned = self.scaling.apply(audio_df).withColumn(
            "mood", _nearest_centroid(self.anchors)
        )
        distance = sqrt(get(_squared_distances(self.centres), "mood"))
        return assigned.select("track_id", "mood", distance.alias("distance"))


def _squared_distances(centroids: Centroids) -> Column:
    distance_exprs = [
        " + ".join(
            f"pow({name} - {value!r}D, 2)"
            for name, value in zip(MOOD_FEATURES, centroid)
        )
        for centroid in centroids
    ]
    return expr(f"array({', '.join(distance_exprs)})").cast("array<double>")


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = _squared_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _compute_centroids(points: DataFrame, centroids: Centroids) -> Centroids:
    """Return the mean of the points nearest to each centroid, dropping empty clusters."""
    # Clamp to [min, max] so the mean of identical points is exact, however many there are.
    means = [
        least(greatest(avg(name), F.min(name)), F.max(name)) for name in MOOD_FEATURES
    ]
    cluster_means = points.groupBy(_nearest_centroid(centroids).alias("mood")).agg(
        *means
    )
    return [list(row[1:]) for row in sorted(cluster_means.collect())]


def _reassigned_fraction(
    points: DataFrame, before: Centroids, after: Centroids
) -> float:
    return (
        points.agg(
            avg((_nearest_centroid(before) != _nearest_centroid(after)).cast("int"))
        ).first()[0]
        or 0
    )


def _seed_centroids(
    points: DataFrame, centroids: Centroids, num_clusters: int
) -> Centroids:
    """Add missing centroids by k-means++ (Arthur and Vassilvitskii, 2007) while new points remain.

    Points are sampled in proportion to their squared distance, using exponential random keys.
    """
    while len(centroids) < num_clusters:
        sq_dist = coalesce(array_min(_squared_distances(centroids)), lit(1.0))
        uniform = f"(shiftrightunsigned(xxhash64(track_id, {len(centroids)}), 12) + 0.5D) / {2**52}"
        candidate = struct(expr(f"gap / -ln({uniform})"), *MOOD_FEATURES)
        sampled = (
            with_columns_no_pushdown(points, gap=sq_dist)
            .filter("gap > 0")
            .agg(F.max(candidate))
            .first()[0]
        )
        if sampled is None:
            break
        centroids = [*centroids, list(sampled[1:])]
    return centroids
