"""PCA projection and nearest-neighbour search over the nine audio features of each track."""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from songtide.models.scaling import FeatureScaler
from songtide.models.storage import load_parameters, save_parameters
from songtide.operators.neighbours import nearest_neighbours
from songtide.schemas import FEATURES
from songtide.sources.scratch import Scratch


@dataclass(frozen=True)
class SoundMap:
    """Projects tracks onto the first two principal components of their audio features."""

    scaling: FeatureScaler
    loadings: dict[str, list[float]]

    @classmethod
    def fit(cls, audio_df: DataFrame) -> SoundMap:
        """Fit the components on the driver, collecting only the 9x9 correlation matrix."""
        scaler = FeatureScaler.fit(audio_df, FEATURES)
        lower = np.tril_indices(len(FEATURES))
        moments = [
            f"coalesce(avg({FEATURES[i]} * {FEATURES[j]}), 0D)" for i, j in zip(*lower)
        ]
        correlations = np.zeros((len(FEATURES), len(FEATURES)))
        correlations[lower] = scaler.apply(audio_df).selectExpr(*moments).first()
        components = np.linalg.eigh(correlations, UPLO="L").eigenvectors.T[::-1]
        return cls(
            scaler,
            {axis: _normalise_sign(vector) for axis, vector in zip("xy", components)},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SoundMap:
        """Load the model from a directory."""
        params = load_parameters(spark, path)
        return cls(FeatureScaler(**params["scaling"]), params["loadings"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the scaler and loadings so that new tracks get the same projection."""
        save_parameters(spark, path, asdict(self))

    def place(self, audio_df: DataFrame) -> DataFrame:
        """Project each track with complete features to ``x`` and ``y`` coordinates."""
        projections = [
            " + ".join(
                f"{name} * {weight!r}D" for name, weight in zip(FEATURES, loading)
            )
            + f" AS {axis}"
            for axis, loading in self.loadings.items()
        ]
        return self.scaling.apply(audio_df).selectExpr("track_id", *projections)


def find_similar_tracks(audio_df: DataFrame, count: int = 5) -> DataFrame:
    """Return the nearest neighbours of each track with complete features, ranked by distance."""
    scaled = FeatureScaler.fit(audio_df, FEATURES).apply(audio_df)
    points = scaled.select(col("track_id").alias("id"), array(*FEATURES).alias("point"))
    neighbours = nearest_neighbours(points, count, Scratch(audio_df.sparkSession))
    return neighbours.toDF("track_id", "place", "similar_id", "distance")


def _normalise_sign(component: np.ndarray) -> list[float]:
    """Orient the component so its largest-magnitude loading (the first, if tied) is positive."""
    dominant_loading = component[np.abs(component).round(12).argmax()]
    return (component * np.sign(dominant_loading)).tolist()
