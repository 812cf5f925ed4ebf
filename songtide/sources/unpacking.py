"""Write a DataFrame of file contents as a directory tree of many small files."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from songtide.schemas import FOLDER_KEY
from songtide.session import shuffle_partitions
from songtide.sources import folders

# Characters that Spark percent-encodes (%XX) in partition folder names.
ESCAPED_CHARS_PATTERN = r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]"""


def unpack_files(files_df: DataFrame, root: str) -> None:
    """Write each ``file_text`` plus a newline to a file in its partition under a new ``root``.

    On a mounted filesystem, tasks write the files directly. Otherwise Hadoop would spawn a process
    to set permissions on every file and folder, and the driver would then move each into place.
    """
    spark = files_df.sparkSession
    if folders.exists(spark, root):
        raise FileExistsError(f"{root} already exists")
    # Entries in a folder are created serially, so range-partition to avoid contention on a date.
    partitioned_df = files_df.repartitionByRange(
        shuffle_partitions(spark), *FOLDER_KEY, "file_path"
    )
    if path := folders.get_local_path(spark, root):
        folders.make_folder(spark, root)
        _write_local_files(
            partitioned_df.sortWithinPartitions("file_path", "file_text"), path
        )
    else:
        writer = partitioned_df.select(*FOLDER_KEY, "file_text").write.partitionBy(
            *FOLDER_KEY
        )
        writer.option("maxRecordsPerFile", 1).text(root)


def _write_local_files(files_df: DataFrame, root: str) -> None:
    """Write files with deterministic names and no truncation, so task retries are idempotent."""

    def open_without_truncating(path: bytes, flags: int) -> int:
        return os.open(path, flags & ~os.O_TRUNC, 0o666)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        num_files = 0
        for batch in batches:
            for day, sub, text in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                escaped = re.sub(
                    ESCAPED_CHARS_PATTERN, lambda match: f"%{ord(match[0]):02X}", sub
                )
                folder = f"{root}/dt={day}/sub={escaped}".encode()
                os.makedirs(folder, exist_ok=True)
                path = folder + b"/part-%05d-%d.txt" % (partition_id, num_files)
                with open(path, "wb", opener=open_without_truncating) as file:
                    file.write((text or b"") + b"\n")
                num_files += 1
        yield pa.record_batch({"files": [num_files]})

    text_df = files_df.selectExpr(
        "string(dt)", "make_valid_utf8(sub) AS sub", "binary(file_text)"
    )
    text_df.mapInArrow(write_partition, "files long").collect()
