"""Flatten the nested catalog into a dimension table with one row per track."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from songtide.schemas import FEATURES
from songtide.sources.dataset import Catalog


def build_track_dimension(catalog: Catalog) -> DataFrame:
    """Return every catalog track with its album, artists and any available audio features."""
    tracks = catalog.tracks.select("id", struct("*").alias("track"))
    features = catalog.features.select("id", struct("*").alias("sound"))
    return tracks.join(features, "id", "left").selectExpr(
        *build_flat_track_exprs("track", "sound")
    )


def build_flat_track_exprs(track_col: str, features_col: str) -> list[str]:
    """Build SQL expressions that flatten a track struct and an audio features struct.

    An album or artist is set to null unless it has both an id and a name. The audio features'
    duration takes precedence over the catalog's.
    """

    def build_entity_exprs(entity: str, prefix: str) -> list[str]:
        is_complete = f"{entity}.id IS NOT NULL AND {entity}.name IS NOT NULL"
        return [
            f"IF({is_complete}, {entity}.{key}, NULL) AS {prefix}_{key}"
            for key in ("name", "id")
        ]

    supporting_artists = f"filter({track_col}.artists.name, (guest, index) -> index > 0 AND guest IS NOT NULL)"
    return [
        f"{track_col}.id AS track_id",
        f"{track_col}.name AS track_name",
        f"{track_col}.popularity AS track_popularity",
        *build_entity_exprs(f"{track_col}.album", "album"),
        *build_entity_exprs(f"get({track_col}.artists, 0)", "artist"),
        f"coalesce({supporting_artists}, array()) AS supporting_artists",
        *[f"nanvl({features_col}.{name}, NULL) AS {name}" for name in FEATURES],
        f"coalesce({features_col}.duration_ms, {track_col}.duration_ms) AS duration_ms",
    ]
