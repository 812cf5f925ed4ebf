"""Read many small files from a mounted directory tree without listing them all in one process.

Spark's file sources collect the status of every file before planning a scan, list a high-volume
day's directory in a single task, and repeat each file's metadata lookup several times. This module
distributes the listing and reading by treating paths as ordinary DataFrame rows.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from songtide.sources.scratch import materialise

# File and directory names that Spark's file sources ignore.
_HIDDEN_NAME_PATTERN = re.compile(rb"\A\.|\A_[^=]*\Z|\._COPYING_\Z")
_PATHS_PER_BATCH = 10_000
_BYTES_PER_BATCH = 8 * 2**20


def read_tree(spark: SparkSession, root: str, tasks: int) -> DataFrame:
    """Return ``path``, ``modificationTime`` and ``content`` for files currently under ``root``.

    The output matches Spark's ``binaryFile`` source, so hidden and empty files are excluded.
    """
    with os.scandir(root.encode()) as entries:
        top_paths = [
            entry.path
            for entry in entries
            if not _HIDDEN_NAME_PATTERN.search(entry.name)
        ]
    paths_df = spark.createDataFrame(
        pa.table({"path": pa.array(top_paths, pa.binary())})
    )
    child_paths_df = _expand_folders(paths_df, is_deep=False).repartition(tasks, "path")
    files_df = materialise(_expand_folders(child_paths_df, is_deep=True))
    return _read_contents(files_df.repartition(tasks, "path")).selectExpr(
        "'file:' || string(path) AS path",
        "timestamp_millis(millis) AS modificationTime",
        "content",
    )


def _expand_folders(paths_df: DataFrame, is_deep: bool) -> DataFrame:
    """Expand each directory into its direct children, or recursively into files if ``is_deep``."""

    def list_paths(path: bytes) -> Iterator[bytes]:
        try:
            entries = os.scandir(path)
        except NotADirectoryError:
            yield path
        except FileNotFoundError:
            return
        else:
            with entries:
                for entry in entries:
                    if _HIDDEN_NAME_PATTERN.search(entry.name):
                        continue
                    if is_deep and not entry.is_file():
                        yield from list_paths(entry.path)
                    else:
                        yield entry.path

    def expand_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            path_iter = (
                entry
                for path in batch["path"].to_pylist()
                for entry in list_paths(path)
            )
            while path_batch := list(islice(path_iter, _PATHS_PER_BATCH)):
                yield pa.record_batch({"path": path_batch})

    return paths_df.mapInArrow(expand_partition, "path binary")


def _read_contents(files: DataFrame) -> DataFrame:
    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for path in batch["path"].to_pylist():
                with open(path, "rb", buffering=0) as file:
                    mtime_ms, content = (
                        os.fstat(file.fileno()).st_mtime_ns // 10**6,
                        file.read(),
                    )
                if rows and buffered_bytes + len(content) > _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, buffered_bytes = [], 0
                if content:
                    rows.append({"path": path, "millis": mtime_ms, "content": content})
                    buffered_bytes += len(path) + len(content)
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    return files.mapInArrow(read_partition, "path binary, millis long, content binary")
