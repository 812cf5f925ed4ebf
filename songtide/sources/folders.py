"""Directory listing and marker file helpers for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from songtide.session import default_setting, shuffle_partitions

_PARTITION_DISCOVERY_CONF = "spark.sql.sources.parallelPartitionDiscovery"
_PARALLEL_LISTING_THRESHOLD = 100


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the local file system path, or ``None`` if the scheme is not ``file``."""
    scheme, _, local_path = qualify_path(spark, path).partition(":")
    return local_path if scheme == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, including hidden ones."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


@contextmanager
def batched_listing(spark: SparkSession) -> Iterator[None]:
    """Run small listings on the driver and cap larger ones at one task per shuffle partition.

    By default Spark launches one task per directory, so startup overhead dominates the listing.
    Explicit session settings take precedence.
    """
    with (
        default_setting(
            spark, f"{_PARTITION_DISCOVERY_CONF}.threshold", _PARALLEL_LISTING_THRESHOLD
        ),
        default_setting(
            spark, f"{_PARTITION_DISCOVERY_CONF}.parallelism", shuffle_partitions(spark)
        ),
    ):
        yield
