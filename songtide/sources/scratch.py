"""Intermediate tables in the cluster's shared checkpoint directory.

A materialised table survives executor loss, truncates the lineage of iterative jobs and gives the
optimizer accurate size statistics for choosing a join strategy.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from songtide.session import default_setting
from songtide.sources.folders import resolve_hadoop_path

_NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="songtide-"))
    return sc.getCheckpointDir()


def create_temp_folder(spark: SparkSession, label: str) -> str:
    """Create a unique subdirectory of the checkpoint directory, deleted on application exit."""
    path = f"{get_shared_folder(spark)}/songtide-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, for results that outlive the caller."""
    return Scratch(df.sparkSession).save(df)


class Scratch:
    """A temporary directory for intermediate tables.

    It is deleted when its ``with`` block exits or, if used without one, on application exit.
    Tables use the session's compression codec unless ``compression`` overrides it.
    """

    def __init__(self, spark: SparkSession, compression: str | None = None):
        self._spark = spark
        self._compression = compression
        self._folder = create_temp_folder(spark, "scratch")

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        fs, hadoop_path = resolve_hadoop_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    def save(self, df: DataFrame, name: str | None = None) -> DataFrame:
        """Write ``df`` as Parquet and read it back. Pass ``name`` to ``read`` it again later."""
        name = name or uuid.uuid4().hex
        # Shuffle files are unused after the write, but would remain until garbage collection.
        with default_setting(df.sparkSession, _DROP_SHUFFLE_FILES, "true"):
            writer = df.write.options(**_NO_SUCCESS_MARKER)
            writer.parquet(f"{self._folder}/{name}", compression=self._compression)
        return self.read([name], df.schema)

    def read(self, names: Iterable[str], schema: StructType) -> DataFrame:
        """Read any number of saved tables with the same schema in a single scan."""
        return self._spark.read.schema(schema).parquet(
            *[f"{self._folder}/{name}" for name in names]
        )
