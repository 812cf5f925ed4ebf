"""Collect Spark execution metrics for a block of code using a temporary event log."""

from __future__ import annotations

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    """Shuffle bytes, output bytes, executor JVM CPU time and the count of plans with a broadcast."""

    shuffled: int = 0
    written: int = 0
    cpu_seconds: float = 0
    broadcasts: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Yield execution metrics for the ``with`` block, populated when the block exits."""
    context = spark._jsc.sc()
    jvm = spark._jvm
    metrics = ExecutionMetrics()
    conf = context.getConf()
    for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(key, "false")
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            log_uri,
            conf,
            context.hadoopConfiguration(),
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield metrics
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, Path(log_dir, "events").read_bytes().splitlines()):
            metrics.broadcasts += "BroadcastExchange" in event.get(
                "physicalPlanDescription", ""
            )
            if task_metrics := event.get("Task Metrics"):
                metrics.shuffled += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                metrics.written += task_metrics["Output Metrics"]["Bytes Written"]
                metrics.cpu_seconds += task_metrics["Executor CPU Time"] / 1e9
