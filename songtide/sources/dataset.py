"""Read a dataset: a directory of input tables, each a Parquet file or directory."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from songtide import schemas
from songtide.sources import folders
from songtide.sources.landing import BYTES_PER_BATCH, ArchivedLanding, Landings

INPUT_TABLES = {
    "run_configs": schemas.RUN_CONFIGS,
    "task_messages": schemas.TASK_MESSAGES,
    "hot_listings": schemas.LISTINGS,
    "catalog_tracks": schemas.CATALOG_TRACKS,
    "audio_features": schemas.AUDIO_FEATURES,
    "search_responses": schemas.SEARCH_RESPONSES,
    "detail_responses": schemas.DETAIL_RESPONSES,
    "playlist_tracks": schemas.PLAYLIST_TRACKS,
    "post_files": schemas.ARCHIVED_FILES,
    "track_files": schemas.ARCHIVED_FILES,
    "post_master": schemas.MASTER_ROW,
}


class Catalog(NamedTuple):
    """The catalog's track and audio feature tables, both keyed by ``id``."""

    tracks: DataFrame
    features: DataFrame


@dataclass(frozen=True)
class DataSet:
    """The input tables under a root directory, read with their declared schemas."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        """Return the warehouse-style path ROOT/NAME if it exists, otherwise ROOT/NAME.parquet."""
        base_path = f"{self.root.rstrip('/')}/{name}"
        return (
            base_path
            if folders.exists(self.spark, base_path)
            else f"{base_path}.parquet"
        )

    def read(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        columns = INPUT_TABLES[name]
        reader = self.spark.read.schema(schemas.to_ddl(columns))
        return reader.parquet(self.path(name)).selectExpr(*columns)

    def stream(self, name: str) -> DataFrame:
        """Read an append-only table as a file stream."""
        reader = self.spark.readStream.option("maxBytesPerTrigger", BYTES_PER_BATCH)
        return reader.schema(schemas.to_ddl(INPUT_TABLES[name])).parquet(
            self.path(name)
        )

    def catalog(self) -> Catalog:
        """Read the track catalog and its audio features."""
        return Catalog(self.read("catalog_tracks"), self.read("audio_features"))

    def landings(self, quoted: bool = False) -> Landings:
        """Return the archived post and track landing zones; ``quoted`` enables quote parsing."""
        return Landings(
            ArchivedLanding(self.spark, self.path("post_files"), quoted=quoted),
            ArchivedLanding(self.spark, self.path("track_files"), quoted=quoted),
        )
