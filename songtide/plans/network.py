"""Plans that analyse the artist collaboration graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from songtide.network import collaborations, scenes
from songtide.sources.dataset import DataSet


def artist_collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of artists linked by shared tracks."""
    return collaborations.collaboration_groups(
        DataSet(spark, data_dir).read("catalog_tracks")
    )


def artist_collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each artist's shortest collaboration path to the most posted artist."""
    data = DataSet(spark, data_dir)
    tracks = data.read("catalog_tracks")
    master = data.read("post_master")
    return collaborations.collaboration_distances(tracks, master)


def artist_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each artist's centrality, based on being featured by other influential artists."""
    return collaborations.artist_influence(
        DataSet(spark, data_dir).read("catalog_tracks")
    )


def artist_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group collaborating artists into scenes by community detection, and log the modularity."""
    return scenes.find_scenes(DataSet(spark, data_dir).read("catalog_tracks")).artists
