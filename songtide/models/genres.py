"""Genre classification from audio features, trained on the tags that follow song names in titles.

The model is linear discriminant analysis: each genre is a Gaussian with its own mean and a shared
covariance. Spark aggregates the sufficient statistics, so fitting scales to any number of tracks.
"""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    pandas_udf,
    struct,
    when,
)

from songtide.functions.numbers import all_finite
from songtide.functions.titles import extract_genre_tag
from songtide.models.scaling import FeatureScaler
from songtide.models.storage import load_parameters, save_parameters
from songtide.operators.projection import with_columns_no_pushdown
from songtide.operators.ranking import first_per_group
from songtide.schemas import FEATURES

log = logging.getLogger(__name__)

# Keeps the covariance invertible when a feature is constant within every genre.
_RIDGE_PENALTY = 1e-3
# Digits beyond this precision depend on the order in which Spark merges partial sums.
_DECIMALS = 6
# Number of scores computed per block, sized to fit in the CPU cache.
_SCORES_PER_BLOCK = 2**16
# A score margin below this fraction of the terms' magnitude may be floating-point error.
_TIE_TOLERANCE = 1e-12


def build_labelled_tracks(
    master: DataFrame, audio_df: DataFrame, test_from: date
) -> DataFrame:
    """Return tracks with complete features, a ``split`` and their most posted tag as ``label``.

    Tracks tagged before ``test_from`` go in ``train`` and are labelled from that period only.
    The rest go in ``test`` if they have a tag, and in ``untagged`` otherwise.
    """
    tagged = with_columns_no_pushdown(
        master.where("track_id IS NOT NULL"), label=extract_genre_tag(col("title"))
    )
    split = when(col("_meta_dt") < test_from, "train").otherwise("test").alias("split")
    tag_counts = (
        tagged.where("label IS NOT NULL")
        .groupBy("track_id", split, "label")
        .agg(count_distinct("post_id").alias("posts"))
    )
    order = [col("split") != "train", desc("posts"), "label"]
    labels = first_per_group(tag_counts, ["track_id"], order).drop("posts")
    valid_tracks = audio_df.where(all_finite(*FEATURES)).selectExpr(
        "id AS track_id", *FEATURES
    )
    return valid_tracks.join(labels, "track_id", "left").fillna({"split": "untagged"})


@dataclass(frozen=True)
class GenreModel:
    """Each genre's ``weights`` are its standardised feature coefficients, then an intercept."""

    scaling: FeatureScaler
    genres: list[str]
    weights: list[list[float]]

    @classmethod
    def fit(cls, tracks: DataFrame) -> GenreModel:
        """Fit on labelled tracks, with one genre per tag, ordered by descending frequency."""
        scaler = FeatureScaler.fit(tracks, FEATURES)
        upper = np.triu_indices(len(FEATURES))
        moments = [avg(col(FEATURES[i]) * col(FEATURES[j])) for i, j in zip(*upper)]
        standardised = tracks.selectExpr("label", *scaler.expressions())
        class_stats = (
            standardised.groupBy("label")
            .agg(count("*").alias("tracks"), array(*map(avg, FEATURES)))
            .orderBy(desc("tracks"), "label")
            .collect()
        )
        if not class_stats:
            return cls(scaler, [], [])
        genres, *columns = zip(*class_stats)
        counts, means = map(np.array, columns)
        priors = counts / counts.sum()
        covariance = np.zeros((len(FEATURES), len(FEATURES)))
        covariance[upper] = covariance.T[upper] = standardised.agg(
            array(*moments)
        ).first()[0]
        covariance += (
            _RIDGE_PENALTY * np.eye(len(FEATURES)) - (means.T * priors) @ means
        )
        coefficients = np.linalg.solve(covariance, means.T).T
        intercepts = np.log(priors) - (coefficients * means).sum(axis=1) / 2
        weights = np.column_stack([coefficients, intercepts]).round(_DECIMALS)
        return cls(scaler, list(genres), weights.tolist())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> GenreModel:
        """Load the model from a directory."""
        params = load_parameters(spark, path)
        return cls(
            FeatureScaler(**params["scaling"]), params["genres"], params["weights"]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        save_parameters(spark, path, asdict(self))

    def predict(self, tracks: DataFrame) -> DataFrame:
        """Add the predicted ``genre``, or null if a feature is null or the model has no genres."""
        if not self.genres:
            return tracks.withColumn("genre", lit(None).cast("string"))
        features = [expr(feature) for feature in self.scaling.expressions()]
        has_all_features = expr(
            " AND ".join(f"{name} IS NOT NULL" for name in FEATURES)
        )
        genre = self._likeliest(tracks.sparkSession, struct(*features))
        return tracks.withColumn("genre", when(has_all_features, genre))

    def _likeliest(self, spark: SparkSession, features: Column) -> Column:
        """Return the top-scoring genre using matrix multiplication. Ties go to the first genre."""
        weights = np.array(self.weights).T.copy()
        genres = np.array(self.genres, object)
        broadcast_model = spark.sparkContext.broadcast((weights, genres))

        @pandas_udf("string")
        def predict_genre(batch: pd.DataFrame) -> pd.Series:
            weights, genres = broadcast_model.value
            points = np.column_stack([batch.to_numpy(float), np.ones(len(batch))])
            tolerances = _TIE_TOLERANCE * (np.abs(points) @ np.abs(weights).max(axis=1))
            labels = np.zeros(len(points), int)
            step = max(_SCORES_PER_BLOCK // len(genres), 8)
            for start in range(0, len(points), step):
                block = slice(start, start + step)
                scores = points[block] @ weights
                row_indices = np.arange(len(scores))
                block_labels = scores.argmax(axis=1)
                top_scores = scores[row_indices, block_labels]
                scores[row_indices, block_labels] = -np.inf
                # Matrix product rounding varies by block, so re-sum near ties in a fixed order.
                if (
                    is_near_tie := ~(
                        top_scores - scores.max(axis=1) > tolerances[block]
                    )
                ).any():
                    terms = map(np.outer, points[block][is_near_tie].T, weights)
                    block_labels[is_near_tie] = sum(terms).argmax(axis=1)
                labels[block] = block_labels
            return pd.Series(genres[labels])

        return predict_genre(features)


def genre_accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of test tracks whose predicted genre matches their label."""
    test_df = predictions.where("split = 'test'")
    accuracy = test_df.selectExpr("avg(int(genre <=> label))").first()[0]
    log.info("genre model: test accuracy %s", accuracy)
    return accuracy
