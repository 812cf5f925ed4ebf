"""A temporary warehouse for running jobs against copies of a dataset's tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from songtide.master.snapshots import MASTER
from songtide.sources.dataset import DataSet
from songtide.sources.landing import FolderLanding, Landing
from songtide.sources.scratch import create_temp_folder
from songtide.sources.tables import Table, Warehouse


class Sandbox(Warehouse):
    """A warehouse in the cluster's shared directory, scoped to the application's lifetime."""

    @classmethod
    def create(cls, spark: SparkSession) -> Sandbox:
        """Create an empty sandbox."""
        return cls(spark, create_temp_folder(spark, "sandbox"))

    def landing(self, name: str) -> FolderLanding:
        """Return a landing zone for TSV files in the sandbox."""
        return FolderLanding.from_template(
            self.spark, self.path(name) + "/{folder}/*.tsv"
        )

    def restore(self, archive: Landing, name: str) -> FolderLanding:
        """Restore an archive's files to a sandbox landing zone, and return it."""
        landing = self.landing(name)
        landing.restore(archive)
        return landing

    def copy_master(self, data: DataSet) -> Table:
        """Copy the dataset's master table into the sandbox, and return the copy."""
        master = self.table(MASTER)
        master.append_scan(data.read("post_master"))
        return master


def resolve_warehouse(spark: SparkSession, path: str | None) -> Warehouse:
    """Return the warehouse at ``path``, or a new sandbox if no path is given."""
    return Warehouse(spark, path) if path else Sandbox.create(spark)
