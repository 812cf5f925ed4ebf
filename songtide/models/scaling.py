"""Standardise audio features so that tempo and loudness do not outweigh the others."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from songtide.functions.numbers import all_finite


@dataclass(frozen=True)
class FeatureScaler:
    """Standardises features using their mean and population standard deviation."""

    features: list[str]
    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, audio_df: DataFrame, features: Sequence[str]) -> FeatureScaler:
        """Compute scaling statistics from the rows in which all features are finite."""
        means = [f"coalesce(avg({name}), 0D)" for name in features]
        stddevs = [
            f"IF(min({name}) < max({name}), stddev_pop({name}), 0D)"
            for name in features
        ]
        stats = (
            audio_df.filter(all_finite(*features)).selectExpr(*means, *stddevs).first()
        )
        return cls(
            list(features), list(stats[: len(features)]), list(stats[len(features) :])
        )

    def expressions(self) -> list[str]:
        """Return SQL expressions that standardise the features. Constant features become 0."""
        return [
            (
                f"({name} - {mean!r}D) / {stddev!r}D AS {name}"
                if stddev
                else f"0D AS {name}"
            )
            for name, mean, stddev in zip(self.features, self.means, self.deviations)
        ]

    def apply(self, audio_df: DataFrame) -> DataFrame:
        """Return standardised features for the tracks whose features are all finite."""
        valid_tracks = audio_df.filter(all_finite(*self.features))
        return valid_tracks.selectExpr("id AS track_id", *self.expressions())
