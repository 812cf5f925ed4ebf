"""Daily pipeline: ingest posts, look up tracks and load the master table for one run date.

Each stage reads only the previous stage's persisted output and overwrites its own. An interrupted
run can therefore be restarted from the beginning or resumed at the incomplete stage.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from songtide.functions.dates import is_in_date_range
from songtide.ingest.config import get_effective_tasks
from songtide.ingest.posts import land_posts
from songtide.ingest.tracks import land_tracks
from songtide.master.load import QUARANTINE, load_slice
from songtide.operators.joins import anti_join
from songtide.schemas import FOLDER_KEY
from songtide.sources.dataset import Catalog
from songtide.sources.landing import FolderLanding, Landings
from songtide.sources.records import POSTS, TRACKS, read_rows
from songtide.sources.scratch import Scratch
from songtide.sources.tables import Table, Warehouse

log = logging.getLogger(__name__)

STAGES = ("posts", "tracks", "load")


class IncompleteLandingError(RuntimeError):
    """Raised when the load starts before both landing zones are complete for the run date."""


@dataclass(frozen=True)
class DailyRun:
    """The daily pipeline, configured with its sources and sinks."""

    configs: DataFrame
    listings: DataFrame
    catalog: Catalog
    posts: FolderLanding
    tracks: FolderLanding
    master: Table
    warehouse: Warehouse

    def run(self, day: date, stages: Collection[str] = STAGES) -> None:
        """Run the given stages for a date in pipeline order, without reading the system clock."""
        steps = dict(zip(STAGES, (self._land_posts, self._land_tracks, self._load)))
        if unknown := set(stages) - set(steps):
            raise ValueError(
                f"unknown stages {sorted(unknown)}, expected some of {STAGES}"
            )
        for stage, step in steps.items():
            if stage in stages:
                step(day)
                log.info("%s: stage %s is done", day, stage)

    def _land_posts(self, day: date) -> None:
        with Scratch(self.warehouse.spark) as scratch:
            tasks = scratch.save(get_effective_tasks(self.configs, day, "sub"))
            daily_listings = self.listings.filter(
                is_in_date_range("fetched_at", day, day)
            )
            land_posts(tasks, daily_listings, self.posts, self.warehouse)

    def _land_tracks(self, day: date) -> None:
        land_tracks(self.posts.files([day]), self.catalog, self.tracks)

    def _load(self, day: date) -> None:
        self._check_landed(day)
        landings = Landings(self.posts, self.tracks)
        load_slice(landings, self.master, self.warehouse.table(QUARANTINE), [day])

    def _check_landed(self, day: date) -> None:
        """Validate that every task has a post folder and every post has a track record."""
        post_files = self.posts.files([day])
        tasks = get_effective_tasks(self.configs, day, "sub")
        pending_tasks = anti_join(tasks, post_files, FOLDER_KEY)
        track_rows = read_rows(self.tracks.files([day]), TRACKS)
        pending_lookups = anti_join(
            read_rows(post_files, POSTS), track_rows, [*FOLDER_KEY, "post_id"]
        )
        pending_stages = pending_tasks.selectExpr(
            "sub", "'posts' AS stage"
        ).unionByName(pending_lookups.selectExpr("sub", "'tracks' AS stage"))
        if example := pending_stages.first():
            raise IncompleteLandingError(
                f"{day}: stage {example.stage} is not done for {example.sub!r}"
            )
