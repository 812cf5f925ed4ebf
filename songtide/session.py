"""Spark session setup and configuration helpers for the CLI."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A single community or hit song can account for a third of the rows. Splitting the skewed join
    # partition is worth an extra shuffle afterwards.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming and iterative jobs repeat the same plans; a larger cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column slows down micro-batch planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "songtide",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with library defaults; leave resource sizing to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for stages whose cost is not proportional to size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the session already sets it explicitly."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


@contextmanager
def small_scans(spark: SparkSession, size: int) -> Iterator[None]:
    """Temporarily cap file scan partitions at ``size`` bytes."""
    key = "spark.sql.files.maxPartitionBytes"
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    if parse_bytes(spark.conf.get(key)) <= size:
        yield
        return
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, size)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)
