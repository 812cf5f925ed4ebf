"""Plans that train, save and evaluate the models. Evaluation metrics are logged."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from songtide.models import matchability, recommendations, sound
from songtide.models.genres import GenreModel, genre_accuracy, build_labelled_tracks
from songtide.models.holdout import split_by_first_date
from songtide.models.moods import MoodModel
from songtide.models.scores import ScoreModel, build_score_dataset
from songtide.models.title_parser import (
    TitleParser,
    parse_accuracy,
    build_title_examples,
)
from songtide.plans.sandbox import resolve_warehouse
from songtide.sources.dataset import DataSet
from songtide.sources.scratch import materialise

# Default train/test cutoff: posts first seen on or after this date are held out for testing.
TEST_FROM = date(2024, 3, 11)


def similar_tracks(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Find each track's nearest neighbours by audio features."""
    return sound.find_similar_tracks(
        DataSet(spark, data_dir).read("audio_features"), count
    )


def track_mood_clusters(
    spark: SparkSession, data_dir: str, moods: int = 8, warehouse: str | None = None
) -> DataFrame:
    """Cluster tracks into moods by danceability, energy, valence and tempo, and save the model."""
    audio_features = DataSet(spark, data_dir).read("audio_features")
    model = MoodModel.fit(audio_features, moods)
    model.save(spark, resolve_warehouse(spark, warehouse).path("moods"))
    return model.assign(audio_features)


def audio_feature_map(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Fit and save a two-component PCA of the audio features, and project every track."""
    audio_features = DataSet(spark, data_dir).read("audio_features")
    model = sound.SoundMap.fit(audio_features)
    model.save(spark, resolve_warehouse(spark, warehouse).path("sound_map"))
    return model.place(audio_features)


def track_genre_model(
    spark: SparkSession,
    data_dir: str,
    test_from: date = TEST_FROM,
    warehouse: str | None = None,
) -> DataFrame:
    """Train and save a genre model on audio features and post tags, and classify every track."""
    data = DataSet(spark, data_dir)
    master = data.read("post_master")
    audio_features = data.read("audio_features")
    tracks = materialise(build_labelled_tracks(master, audio_features, test_from))
    model = GenreModel.fit(tracks.filter("split = 'train'"))
    model.save(spark, resolve_warehouse(spark, warehouse).path("genre_model"))
    predictions = model.predict(tracks).select("track_id", "split", "label", "genre")
    genre_accuracy(predictions)
    return predictions


def post_score_model(
    spark: SparkSession,
    data_dir: str,
    test_from: date = TEST_FROM,
    warehouse: str | None = None,
) -> DataFrame:
    """Train and save a post score model, and return its predictions for the test set."""
    posts = materialise(
        build_score_dataset(DataSet(spark, data_dir).read("post_master"))
    )
    training, test = split_by_first_date(posts, test_from)
    path = resolve_warehouse(spark, warehouse).path("score_model")
    ScoreModel.fit(training).save(spark, path)
    model = ScoreModel.load(spark, path)
    predictions = model.predict(test).select("post_id", "actual", "predicted")
    model.evaluate(predictions)
    return predictions


def title_match_model(
    spark: SparkSession,
    data_dir: str,
    test_from: date = TEST_FROM,
    warehouse: str | None = None,
    width: int = matchability.NUM_FEATURES,
) -> DataFrame:
    """Train and save a title classifier, and return the test set's catalog match probabilities."""
    posts = materialise(
        matchability.build_title_dataset(DataSet(spark, data_dir).read("post_master"))
    )
    training, test = split_by_first_date(posts, test_from)
    model = matchability.fit_matchability(training, width)
    model.save(spark, resolve_warehouse(spark, warehouse).path("match_model"))
    scored = matchability.with_match_probability(test, model)
    predictions = materialise(scored.select("post_id", "was_found", "probability"))
    matchability.area_under_curve(predictions)
    return predictions


def learned_title_parser(
    spark: SparkSession,
    data_dir: str,
    test_from: date = TEST_FROM,
    warehouse: str | None = None,
) -> DataFrame:
    """Train and save a title parser, and return the names it extracts from the test set."""
    examples = materialise(
        build_title_examples(DataSet(spark, data_dir).read("post_master"))
    )
    training, test = split_by_first_date(examples, test_from)
    parser = TitleParser.fit(training)
    parser.save(spark, resolve_warehouse(spark, warehouse).path("title_parser"))
    parsed = materialise(parser.parse(test.drop("first_dt")))
    parse_accuracy(parsed)
    return parsed


def community_recommendations(
    spark: SparkSession,
    data_dir: str,
    test_from: date = TEST_FROM,
    warehouse: str | None = None,
) -> DataFrame:
    """Publish and return ten new recommended tracks per community, flagging those posted later."""
    master = DataSet(spark, data_dir).read("post_master")
    target_warehouse = resolve_warehouse(spark, warehouse)
    recommendations.publish_recommendations(master, target_warehouse, test_from)
    published = (
        target_warehouse.table(recommendations.RECOMMENDATIONS)
        .read([test_from])
        .drop("dt")
    )
    return recommendations.with_posted_later(published, master, test_from)
