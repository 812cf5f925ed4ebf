"""Logistic regression on hashed text features, so model size is independent of vocabulary size."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from songtide.models.holdout import DECIMALS
from songtide.models.storage import load_parameters, save_parameters
from songtide.sources.scratch import Scratch

_MAX_ITERATIONS = 30


@dataclass(frozen=True)
class CueClassifier:
    """Predicts a zero-based class label from the text features in a row's ``cues`` array.

    If the training data has fewer than two classes, no regression is fitted and every row is
    assigned ``only_class``.
    """

    regression: LogisticRegressionModel | None
    only_class: int | None

    @classmethod
    def fit(
        cls, examples: DataFrame, l2_penalty: float, num_features: int
    ) -> CueClassifier:
        """Fit on the ``cues``, ``label`` and ``weight`` (example count) columns.

        ``l2_penalty`` is divided by the total weight, so regularisation weakens as the data grows.
        Features are hashed into ``num_features`` coefficients per class.
        """
        with Scratch(examples.sparkSession) as scratch:
            examples = scratch.save(examples)
            total_weight, labels = examples.agg(
                F.sum("weight"), collect_set("label")
            ).first()
            if len(labels) < 2:
                return cls(None, max(labels, default=0))
            estimator = LogisticRegression(
                weightCol="weight",
                regParam=l2_penalty / total_weight,
                standardization=False,
                maxIter=_MAX_ITERATIONS,
            )
            return cls(estimator.fit(_hash_features(examples, num_features)), None)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CueClassifier:
        """Load the classifier from a directory."""
        only_class = load_parameters(spark, f"{path}/classes")["only_class"]
        if only_class is not None:
            return cls(None, only_class)
        return cls(LogisticRegressionModel.load(f"{path}/regression"), None)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to a new directory."""
        save_parameters(spark, f"{path}/classes", {"only_class": self.only_class})
        if self.regression:
            self.regression.save(f"{path}/regression")

    def with_probabilities(self, df: DataFrame, classes: dict[str, int]) -> DataFrame:
        """Add class probability columns. ``classes`` maps each column name to a class label."""
        if not self.regression:
            return df.withColumns(
                {
                    name: lit(float(label == self.only_class))
                    for name, label in classes.items()
                }
            )
        scored = self.regression.transform(
            _hash_features(df, self.regression.numFeatures)
        )
        return scored.withColumn(
            "chances", vector_to_array(col("probability"))
        ).selectExpr(
            *df.columns,
            *[
                f"round(coalesce(get(chances, {label}), 0D), {DECIMALS}) AS {name}"
                for name, label in classes.items()
            ],
        )


def _hash_features(df: DataFrame, num_features: int) -> DataFrame:
    hasher = HashingTF(
        inputCol="cues", outputCol="features", numFeatures=num_features, binary=True
    )
    return hasher.transform(df)
