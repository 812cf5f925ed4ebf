"""Tests for model quality on held-out data, data leakage and model persistence."""

from __future__ import annotations

import logging
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from songtide.models import matchability, recommendations
from songtide.models.classifier import CueClassifier
from songtide.models.genres import GenreModel, build_labelled_tracks
from songtide.models.holdout import split_by_first_date
from songtide.models.moods import MoodModel
from songtide.models.scores import ScoreModel, build_score_dataset
from songtide.models.sound import SoundMap
from songtide.models.title_parser import TitleParser, build_title_examples
from songtide.plans import models
from songtide.schemas import AUDIO_FEATURES, FEATURES, MASTER_ROW, MOOD_FEATURES
from songtide.sources.dataset import DataSet
from tests.builders import (
    day,
    make_dataframe,
    read_input_rows,
    collect_sorted_rows,
    snapshot,
)


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def standardise_features(input_dir, features):
    values = pd.DataFrame(read_input_rows(input_dir, "audio_features")).set_index("id")[
        list(features)
    ]
    values = values[np.isfinite(values).all(axis=1)].sort_index()
    return (values - values.mean()) / values.std(ddof=0)


def load_train_test_posts(input_dir):
    master_pdf = pd.DataFrame(read_input_rows(input_dir, "post_master"))
    posts = master_pdf.groupby("post_id").agg(
        {"_meta_dt": "min", "score": "max", "is_found": "any"}
    )
    posts["actual"] = np.log1p(posts.score.clip(0))
    is_test = posts["_meta_dt"] >= models.TEST_FROM
    return posts[~is_test], posts[is_test]


def test_similar_tracks_have_high_recall_against_brute_force(spark, any_dir):
    points = standardise_features(any_dir, FEATURES)
    distances = np.linalg.norm(points.to_numpy()[:, None] - points.to_numpy(), axis=2)
    result = models.similar_tracks(spark, any_dir).toPandas()
    track_idx, similar_idx = map(
        points.index.get_indexer, (result.track_id, result.similar_id)
    )
    assert (
        len(result) == len(set(zip(track_idx, similar_idx))) == 5 * len(points)
        and (track_idx != similar_idx).all()
    )
    assert np.allclose(result.distance, distances[track_idx, similar_idx])
    assert (result.distance <= np.sort(distances)[track_idx, 5] + 1e-9).mean() >= 0.95


def test_audio_feature_map_projects_onto_first_two_principal_components(spark, any_dir):
    points = standardise_features(any_dir, FEATURES)
    components = np.linalg.svd(points, full_matrices=False).Vh[:2]
    components *= np.sign(components[[0, 1], np.abs(components).argmax(axis=1)])[
        :, None
    ]
    result = (
        models.audio_feature_map(spark, any_dir)
        .toPandas()
        .set_index("track_id")
        .sort_index()
    )
    assert list(result.index) == list(points.index)
    assert np.allclose(result, points @ components.T)


def test_mood_clusters_are_compact(spark, any_dir):
    points = standardise_features(any_dir, MOOD_FEATURES)
    result = (
        models.track_mood_clusters(spark, any_dir)
        .toPandas()
        .set_index("track_id")
        .sort_index()
    )
    centroids = points.groupby(result.mood).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(result.index) == list(points.index) and list(centroids.index) == list(
        range(8)
    )
    assert np.allclose(result.distance, distances[np.arange(len(points)), result.mood])
    assert (distances.argmin(axis=1) == result.mood).mean() >= 0.98
    assert (result.distance**2).sum() <= 0.5 * (points**2).to_numpy().sum()


@pytest.mark.parametrize(("rare", "moods"), [(0, 1), (2, 3), (12, 8)])
def test_rare_feature_vectors_among_duplicates_get_separate_clusters(
    spark, rare, moods
):
    feature_rows = [
        {"id": f"t{n}", **dict.fromkeys(MOOD_FEATURES, 0.1)} for n in range(20_000)
    ]
    for index in range(rare):
        feature_rows[index]["tempo"] = index + 1.0
    features_df = make_dataframe(spark, AUDIO_FEATURES, feature_rows)
    result = MoodModel.fit(features_df).assign(features_df).select("mood").distinct()
    assert collect_sorted_rows(result) == list(zip(range(moods)))


def test_audio_models_round_trip_and_moods_are_independent_of_partitioning(
    spark, data_dir, warehouse
):
    features_df = DataSet(spark, data_dir).read("audio_features")
    for model_cls in (SoundMap, MoodModel):
        model = model_cls.fit(features_df)
        path = warehouse.path(model_cls.__name__)
        model.save(spark, path)
        assert model_cls.load(spark, path) == model
    refitted = MoodModel.fit(features_df.repartition(7))
    columns = ["track_id", "mood"]
    assert collect_sorted_rows(
        refitted.assign(features_df), *columns
    ) == collect_sorted_rows(model.assign(features_df), *columns)


def test_score_model_beats_mean_baseline(spark, data_dir, caplog):
    train, test = load_train_test_posts(data_dir)
    with caplog.at_level(logging.INFO, "songtide"):
        result = (
            models.post_score_model(spark, data_dir).toPandas().set_index("post_id")
        )
    assert np.allclose(result.actual.sort_index(), test.actual)
    rmse = math.sqrt(((result.actual - result.predicted) ** 2).mean())
    baseline_rmse = math.sqrt(((test.actual - train.actual.mean()) ** 2).mean())
    assert rmse <= 0.85 * baseline_rmse
    assert caplog.records[-1].args == pytest.approx((rmse, baseline_rmse))


def test_score_model_has_no_leakage_from_votes_or_later_snapshots(spark, odd_dir):
    def fit_and_predict(df):
        train, test = split_by_first_date(build_score_dataset(df), day(20))
        return collect_sorted_rows(
            ScoreModel.fit(train).predict(test), "post_id", "predicted"
        )

    master_df = DataSet(spark, odd_dir).read("post_master")
    base_rows = [snapshot("new", 20, subreddit="unseen", energy=math.nan)]
    leakage_rows = [
        {**base_rows[0], "score": 999, "upvote_ratio": 1.0},
        snapshot("new", 21, track_id="t1"),
    ]
    [(_, predicted)] = fit_and_predict(
        master_df.union(make_dataframe(spark, MASTER_ROW, base_rows))
    )
    assert math.isfinite(predicted)
    assert fit_and_predict(
        master_df.union(make_dataframe(spark, MASTER_ROW, leakage_rows))
    ) == [("new", predicted)]


def test_match_model_ranks_matched_titles_higher(spark, data_dir):
    predictions = models.title_match_model(spark, data_dir)
    result = predictions.toPandas().set_index("post_id").sort_index()
    assert (
        result.was_found.to_dict()
        == load_train_test_posts(data_dir)[1].is_found.to_dict()
    )
    assert result.probability.between(0, 1).all()
    positives, negatives = (
        result.probability[result.was_found == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert auc >= 0.8
    assert matchability.area_under_curve(predictions) == pytest.approx(auc)


@pytest.mark.parametrize("talk_found", [True, False])
def test_reloaded_match_model_gives_same_predictions(spark, warehouse, talk_found):
    examples = [("Ana - One", True), ("Who else?", talk_found), ("", talk_found)] * 20
    posts = make_dataframe(spark, {"title": "string", "was_found": "boolean"}, examples)
    model = matchability.fit_matchability(posts)
    path = warehouse.path("model")
    model.save(spark, path)
    predictions = collect_sorted_rows(
        matchability.with_match_probability(posts, CueClassifier.load(spark, path))
    )
    assert predictions == collect_sorted_rows(
        matchability.with_match_probability(posts, model)
    )
    assert all(
        (probability > 0.5) == was_found for _, was_found, probability in predictions
    )


def test_learned_parser_is_accurate_on_held_out_posts(spark, data_dir):
    rows = models.learned_title_parser(spark, data_dir).collect()
    assert {row.post_id for row in rows} <= set(
        load_train_test_posts(data_dir)[1].index
    )
    assert all(
        (name or "") in row.title for row in rows for name in (row.artist, row.track)
    )
    is_correct = [
        (row.artist, row.track) == (row.true_artist, row.true_track) for row in rows
    ]
    assert sum(is_correct) / len(is_correct) >= 0.95


def test_parser_learns_title_format_not_covered_by_rules(spark, warehouse):
    rng = random.Random(1)

    def generate_name():
        return " ".join(
            "".join(rng.choices("adeimnos", k=6)) for _ in range(rng.randint(1, 3))
        )

    def make_example(index):
        fields = {
            "artist_name": generate_name(),
            "track_name": generate_name(),
            "track_id": "t",
        }
        template = rng.choice(
            ["«{track_name}» BY {artist_name}!", "{artist_name} - {track_name}"]
        )
        return snapshot(f"p{index}", 1, title=template.format(**fields), **fields)

    invalid_rows = [
        snapshot("x", 1, track_id="t", artist_name=" ", track_name="One"),
        snapshot("y", 1),
    ]
    examples = build_title_examples(
        make_dataframe(
            spark, MASTER_ROW, [*map(make_example, range(300)), *invalid_rows]
        )
    )
    assert examples.count() == 300
    TitleParser.fit(examples).save(spark, warehouse.path("parser"))
    titles = make_dataframe(
        spark, {"title": "string"}, zip(["«night 9» by émile ki!", "bo - two", ""])
    )
    assert collect_sorted_rows(
        TitleParser.load(spark, warehouse.path("parser")).parse(titles)
    ) == [
        ("", None, None),
        ("bo - two", "bo", "two"),
        ("«night 9» by émile ki!", "émile ki", "night 9"),
    ]


def test_recommendations_are_unseen_ranked_and_complete(spark, any_dir, caplog):
    train_tracks, test_pairs = defaultdict(set), set()
    for row in read_input_rows(any_dir, "post_master"):
        if row["_meta_dt"] >= models.TEST_FROM:
            test_pairs.add((row["subreddit"], row["track_id"]))
        elif row["track_id"] is not None:
            train_tracks[row["subreddit"]].add(row["track_id"])
    community_counts = Counter(
        track_id for tracks in train_tracks.values() for track_id in tracks
    )
    popularity_ranking = sorted(
        community_counts, key=lambda track_id: (-community_counts[track_id], track_id)
    )
    with caplog.at_level(logging.INFO, "songtide"):
        result = sorted(models.community_recommendations(spark, any_dir).collect())

    baseline_hits = []
    for community, tracks in train_tracks.items():
        unseen_tracks = [
            track_id for track_id in popularity_ranking if track_id not in tracks
        ]
        baseline_hits += [
            (community, track_id) in test_pairs for track_id in unseen_tracks[:10]
        ]
        community_rows = [row for row in result if row.subreddit == community]
        assert [row.place for row in community_rows] == list(
            range(1, len(unseen_tracks[:10]) + 1)
        )
        assert len(
            {row.track_id for row in community_rows} & set(unseen_tracks)
        ) == len(community_rows)
        assert community_rows == sorted(
            community_rows, key=lambda row: (-row.affinity, row.track_id)
        )
    assert all(
        row.posted_later == ((row.subreddit, row.track_id) in test_pairs)
        for row in result
    )
    precision = np.mean([row.posted_later for row in result])
    assert caplog.records[-1].args == pytest.approx((precision, np.mean(baseline_hits)))
    assert precision >= 0.7 * np.mean(baseline_hits)


@pytest.mark.parametrize("tracks", [20, 60, 500])
def test_niche_communities_get_own_genre_before_popular_tracks(
    spark, warehouse, tracks
):
    communities_per_genre = {"pop": 30, "ska": 8}
    rows = [
        snapshot(
            "p", 1, subreddit=f"{genre}{community}", track_id=f"{genre}{track_idx}"
        )
        for genre, num_communities in communities_per_genre.items()
        for community in range(num_communities)
        for track_idx in range(tracks)
        if track_idx != community % tracks
    ]
    master_df = make_dataframe(spark, MASTER_ROW, rows)
    recommendations.publish_recommendations(master_df, warehouse, day(2), count=1)
    published_df = warehouse.table(recommendations.RECOMMENDATIONS).read()
    ska_df = published_df.where(col("subreddit").startswith("ska"))
    assert collect_sorted_rows(ska_df, "subreddit", "track_id") == [
        (f"ska{n}", f"ska{n}") for n in range(8)
    ]


def test_recommendations_are_independent_of_search_depth_per_pass(
    spark, scratch, monkeypatch
):
    rng = random.Random(1)
    rows = [
        snapshot("p", 1, subreddit=f"s{community}", track_id=f"t{track_idx}")
        for community in range(30)
        for track_idx in rng.sample(range(24), rng.choice([2, 12]))
    ]
    recommender = recommendations.Recommender.fit(
        make_dataframe(spark, MASTER_ROW, rows), scratch
    )
    popular_tracks = recommender.most_popular(3)
    full_scan_result = collect_sorted_rows(recommender.recommend(popular_tracks, 3))
    monkeypatch.setattr(recommendations, "_DEEPENING", 2)
    assert (
        collect_sorted_rows(recommender.recommend(popular_tracks, 3))
        == full_scan_result
    )


def test_genre_model_is_accurate_on_held_out_tracks(spark, data_dir, warehouse, caplog):
    with caplog.at_level(logging.INFO, "songtide"):
        result = models.track_genre_model(
            spark, data_dir, warehouse=warehouse.root
        ).toPandas()
    assert sorted(result.track_id) == list(
        standardise_features(data_dir, FEATURES).index
    )
    assert set(result.genre) <= set(result.label[result.split == "train"])
    accuracy = (result.genre == result.label)[result.split == "test"].mean()
    assert accuracy >= 0.9 and caplog.records[-1].args == pytest.approx((accuracy,))
    features_df = DataSet(spark, data_dir).read("audio_features")
    reloaded_predictions = GenreModel.load(
        spark, warehouse.path("genre_model")
    ).predict(features_df)
    assert set(zip(result.track_id, result.genre)) <= set(
        collect_sorted_rows(reloaded_predictions, "id", "genre")
    )


def test_track_label_is_most_common_post_tag_before_test_cutoff(spark):
    posts = [
        *[("p1", 1, "tie", "A - B [Ska]")] * 3,
        ("p2", 1, "tie", "[new] A - B [ Dub\tStep ] [x]"),
        *[(post_id, 2, "tie", "A - B [Rock]") for post_id in "xyz"],
        ("p3", 2, "late", "A-B[Ska]"),
        *[
            ("p4", 1, "none", title)
            for title in ("[Ska] A - B", "A - B [ ] [Ska]", "A - B [Ska")
        ],
    ]
    master_df = make_dataframe(
        spark,
        MASTER_ROW,
        [
            snapshot(post_id, n, track_id=track_id, title=title)
            for post_id, n, track_id, title in posts
        ],
    )
    feature_rows = [
        {"id": track_id, **dict.fromkeys(FEATURES, 0.5)}
        for track_id in ("tie", "late", "none")
    ]
    tracks = build_labelled_tracks(
        master_df,
        make_dataframe(spark, AUDIO_FEATURES, [*feature_rows, {"id": "silent"}]),
        day(2),
    )
    predictions = GenreModel.fit(tracks.where("split = 'train'")).predict(tracks)
    assert collect_sorted_rows(predictions, "track_id", "split", "label", "genre") == [
        ("late", "test", "ska", "dub step"),
        ("none", "untagged", None, "dub step"),
        ("tie", "train", "dub step", "dub step"),
    ]
    assert (
        collect_sorted_rows(GenreModel.fit(tracks.limit(0)).predict(tracks), "genre")
        == [(None,)] * 3
    )


def test_genre_model_learns_every_label_at_high_cardinality(spark):
    centroids = np.random.default_rng(1).random((300, len(FEATURES))).tolist()
    rows = [
        (f'tag "{n}" é', *centroid)
        for n, centroid in enumerate(centroids)
        for _ in range(1 + n % 3)
    ]
    tracks = make_dataframe(
        spark, {"label": "string", **dict.fromkeys(FEATURES, "double")}, rows
    )
    model = GenreModel.fit(tracks)
    assert len(model.genres) == len(centroids)
    assert model.predict(tracks).where("genre IS DISTINCT FROM label").isEmpty()
