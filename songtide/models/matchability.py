"""Predict from a title alone whether its song is in the catalog, to skip unpromising lookups."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
)

from songtide.functions.text import WORD_PATTERN, normalise, extract_distinct_words
from songtide.functions.titles import extract_artist, extract_track
from songtide.models.classifier import CueClassifier
from songtide.operators.ranking import with_running_total
from songtide.sources.scratch import Scratch

log = logging.getLogger(__name__)

NUM_FEATURES = 2**16

_REGULARISATION = 2.0


def build_title_dataset(master: DataFrame) -> DataFrame:
    """Return each post's first date, its title on that date, and whether it ever ``was_found``."""
    first_seen = F.min(struct(col("_meta_dt").alias("first_dt"), "title"))
    return (
        master.groupBy("post_id")
        .agg(first_seen.alias("debut"), bool_or("is_found").alias("was_found"))
        .select("post_id", "debut.*", "was_found")
    )


def fit_matchability(
    posts: DataFrame, num_features: int = NUM_FEATURES
) -> CueClassifier:
    """Fit a classifier that predicts ``was_found`` from post titles.

    Words, artists and songs are hashed into ``num_features`` buckets; more means fewer collisions.
    """
    label = col("was_found").cast("int").alias("label")
    titles = posts.groupBy("title", label).agg(count("*").alias("weight"))
    examples = titles.select(_extract_title_features(col("title")), "label", "weight")
    return CueClassifier.fit(examples, _REGULARISATION, num_features)


def with_match_probability(posts: DataFrame, model: CueClassifier) -> DataFrame:
    """Add the ``probability`` that each row's ``title`` has a catalog match."""
    features_df = posts.select("*", _extract_title_features(col("title")))
    return model.with_probabilities(features_df, {"probability": 1}).drop("cues")


def area_under_curve(predictions: DataFrame) -> float | None:
    """Return the exact area under the ROC curve, or ``None`` if either class is absent."""
    class_counts = predictions.groupBy("probability").agg(
        expr("double(count_if(was_found)) AS found"),
        expr("double(count_if(NOT was_found)) AS missed"),
    )
    auc_expr = (
        "try_divide(sum(found * (outranked - missed / 2)), sum(found) * sum(missed))"
    )
    with Scratch(predictions.sparkSession) as scratch:
        ranked = with_running_total(
            class_counts, ["probability"], "missed", "outranked", scratch
        )
        auc = ranked.selectExpr(auc_expr).first()[0]
    log.info("title match model: area under the curve %s", auc)
    return auc


def _extract_title_features(title: Column) -> Column:
    """Extract the title's words, punctuation pattern, and parsed artist and track names."""
    pattern = regexp_replace(title, f"{WORD_PATTERN}(?: {WORD_PATTERN})*+", "w")
    artist = normalise(extract_artist(title))
    track = normalise(extract_track(title))
    prefixed_features = array(
        concat(lit("pattern="), pattern),
        concat_ws("=", lit("artist="), artist),
        concat_ws("=", lit("song="), artist, track),
    )
    punctuation = regexp_extract_all(pattern, lit("[^w]+"), 0)
    return concat(extract_distinct_words(title), punctuation, prefixed_features).alias(
        "cues"
    )
