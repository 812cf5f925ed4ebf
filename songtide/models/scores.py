"""Predict the peak score of a new post, on a log scale.

The model adds a per-community effect to a linear function of title and track features. The
effects are stored in a DataFrame because the number of communities is unbounded.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from songtide.functions.numbers import finite_sql, log_score
from songtide.functions.titles import DISCUSSION_TAG
from songtide.models.holdout import DECIMALS
from songtide.models.storage import load_parameters, save_parameters
from songtide.operators.joins import join_lookup
from songtide.schemas import FEATURES

log = logging.getLogger(__name__)

_NUMERIC_FEATURES = ("track_popularity", *FEATURES)
# Features known when a post appears. Missing numeric values are imputed as 0 and set an indicator.
FEATURE_EXPRS = {
    "is_parsed": "is_parsed",
    "is_found": "is_found",
    "has_tag": "startswith(title, '[')",
    "is_fresh": "title ILIKE '[fresh%'",
    "is_discussion": f"title ILIKE '{DISCUSSION_TAG}%'",
    "is_question": "contains(title, '?')",
    "title_length": "log1p(length(title))",
    "has_guests": "size(supporting_artists) > 0",
    "on_weekend": "weekday(_meta_dt) >= 5",
    **{name: f"IF({finite_sql(name)}, {name}, 0)" for name in _NUMERIC_FEATURES},
    **{
        f"lacks_{name}": f"({finite_sql(name)}) IS NOT TRUE"
        for name in _NUMERIC_FEATURES
    },
}

# Shrink each community's effect as if it had this many extra posts with zero residual.
_PRIOR_POSTS = 5
_RIDGE_PENALTY = 1e-3


def build_score_dataset(master: DataFrame) -> DataFrame:
    """Return each post's first-day community and ``signals``, and its ``actual`` peak log score."""
    features = expr(
        f"array({', '.join(f'double({sql})' for sql in FEATURE_EXPRS.values())})"
    )
    snapshot = struct(
        col("_meta_dt").alias("first_dt"), "subreddit", features.alias("signals")
    )
    return (
        master.groupBy("post_id")
        .agg(F.min(snapshot).alias("debut"), log_score(F.max("score")).alias("actual"))
        .select("post_id", "debut.*", "actual")
    )


@dataclass(frozen=True)
class ScoreModel:
    """Linear model with a weight per feature and an ``effect`` per community.

    ``mean`` is the mean training target, used as the baseline prediction.
    """

    mean: float
    intercept: float
    weights: dict[str, float]
    effects: DataFrame

    @classmethod
    def fit(cls, posts: DataFrame) -> ScoreModel:
        """Fit weights net of community effects, then refit the effects on the residuals."""
        count, mean = posts.selectExpr("count(*)", "coalesce(avg(actual), 0D)").first()
        intercept = mean
        weights = dict.fromkeys(FEATURE_EXPRS, 0.0)
        if count:
            train_df = join_lookup(
                posts, _fit_community_effects(posts, lit(mean)), ["subreddit"]
            ).select(
                array_to_vector(col("signals")).alias("features"),
                expr("actual - effect AS label"),
            )
            regression = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(
                train_df
            )
            intercept = regression.intercept
            weights = dict(
                zip(FEATURE_EXPRS, regression.coefficients.toArray().tolist())
            )
        return cls(
            mean,
            intercept,
            weights,
            _fit_community_effects(posts, _linear_predictor(intercept, weights)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ScoreModel:
        """Load the model from a directory."""
        effects = spark.read.schema("subreddit string, effect double").parquet(
            f"{path}/effects"
        )
        return cls(**load_parameters(spark, f"{path}/parameters"), effects=effects)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        params = {
            "mean": self.mean,
            "intercept": self.intercept,
            "weights": self.weights,
        }
        save_parameters(spark, f"{path}/parameters", params)
        self.effects.write.parquet(f"{path}/effects")

    def predict(self, posts: DataFrame) -> DataFrame:
        """Add the ``predicted`` log score. Unseen communities get an effect of 0."""
        prediction = _linear_predictor(self.intercept, self.weights) + coalesce(
            "effect", lit(0.0)
        )
        joined = join_lookup(posts, self.effects, ["subreddit"])
        return joined.select(
            *posts.columns, F.round(prediction, DECIMALS).alias("predicted")
        )

    def evaluate(self, predictions: DataFrame) -> dict[str, float | None]:
        """Return the RMSE of the model (``error``) and of predicting the mean (``baseline``)."""
        errors = predictions.selectExpr(
            "sqrt(avg(pow(actual - predicted, 2))) AS error",
            f"sqrt(avg(pow(actual - {self.mean!r}D, 2))) AS baseline",
        ).first()
        log.info("score model: error %s, against %s for the mean", *errors)
        return errors.asDict()


def _linear_predictor(intercept: float, weights: dict[str, float]) -> Column:
    terms = [
        f"signals[{index}] * {weights[name]!r}D"
        for index, name in enumerate(FEATURE_EXPRS)
    ]
    return expr(" + ".join(terms)) + intercept


def _fit_community_effects(posts: DataFrame, prediction: Column) -> DataFrame:
    effect = F.sum(col("actual") - prediction) / (F.count("*") + _PRIOR_POSTS)
    return posts.groupBy("subreddit").agg(effect.alias("effect"))
