"""Partitioned Parquet tables that jobs update at partition granularity.

Each table assumes a single writer at a time.
"""

from __future__ import annotations

import logging
import math
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import collect_set, expr, sort_array, spark_partition_id

from songtide.operators.joins import semi_join, anti_join
from songtide.schemas import Columns, to_ddl, empty_dataframe
from songtide.session import shuffle_partitions, small_scans
from songtide.sources import folders
from songtide.sources.scratch import Scratch

log = logging.getLogger(__name__)

# Column holding the name of the data file that each row was read from.
FILE_COLUMN = "_file"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Spark's readers skip names that start with an underscore.
_PENDING = "_pending"
_READY = "_READY"
_PUBLISHED = "_PUBLISHED"
_COMPRESSION = "zstd"
# Write tasks sort rows in memory, where they take several times their on-disk size.
_BYTES_PER_SORT = 16 * 2**20
_ROWS_PER_SORT = 250_000
# Beyond these limits, a shuffle is cheaper than rescanning a task's input or writing small files.
_MAX_PASSES = 16
_MIN_ROWS_PER_FILE = 10_000


def partition_values(df: DataFrame, column: str) -> list:
    """Collect the sorted distinct values of a low-cardinality column, such as a date or bucket."""
    return df.agg(sort_array(collect_set(column))).first()[0]


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema, partition column (date or integer) and sort order.

    ``annotations`` are optional columns that only some jobs populate. They are stored alongside
    the other columns and default to null when a write omits them.
    """

    name: str
    columns: Columns
    partition: str
    cluster: tuple[str, ...] = ()
    annotations: Columns = field(default_factory=dict)

    @property
    def stored_columns(self) -> Columns:
        """The full stored schema, including annotation columns."""
        return {**self.columns, **self.annotations}


class IncomingStats(NamedTuple):
    """Row count and partition values of incoming data, including rows already in the table."""

    rows: int
    partitions: list


@dataclass(frozen=True)
class Table:
    """A path-based table. It is created on first write and reads as empty until then."""

    spark: SparkSession
    path: str
    layout: TableSpec

    def exists(self) -> bool:
        """Return whether the table's path exists."""
        return folders.exists(self.spark, self.path)

    def read(self, partitions: Collection[date | int] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others' files."""
        return self._scan(partitions).selectExpr(*self.layout.columns)

    def read_annotated(self) -> DataFrame:
        """Read the whole table, including annotation columns."""
        return self._scan().drop(FILE_COLUMN)

    def read_for_update(self, with_file: bool = False) -> DataFrame:
        """Recover interrupted rewrites, then read with annotations and optional ``FILE_COLUMN``."""
        self.recover()
        return self._scan() if with_file else self.read_annotated()

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing data."""
        self._writer(df).mode("append").parquet(self.path)

    def append_scan(self, df: DataFrame) -> None:
        """Append rows that come directly from a Parquet scan, such as a full history load.

        Historical data is usually already ordered by partition, which is checked by scanning only
        the partition column. If so, it is sorted without a shuffle, and row groups too large for
        one sort are split across tasks. Otherwise it is range-partitioned to bound each sort.
        """
        partition = self.layout.partition
        chunk = expr(f"_metadata.row_index DIV {_ROWS_PER_SORT}")
        locations_df = df.select(
            spark_partition_id().alias("_task"), chunk.alias("_run"), partition
        )
        counts_df = locations_df.groupBy(*locations_df.columns).count()
        counts_df = counts_df.selectExpr(
            "*", "sum(count) OVER (PARTITION BY _task) AS _task_rows"
        )
        with small_scans(self.spark, _BYTES_PER_SORT):
            num_rows, num_passes, num_files, num_files_if_sorted = counts_df.selectExpr(
                "coalesce(sum(count), 0)",
                f"coalesce(ceil(max(_task_rows) / {_ROWS_PER_SORT}), 1)",
                "count(*)",
                f"count(DISTINCT _task, _run) + count(DISTINCT {partition})",
            ).first()
            is_clustered = num_files <= max(
                2 * num_files_if_sorted, num_rows // _MIN_ROWS_PER_FILE
            )
            if is_clustered and num_passes <= _MAX_PASSES:
                splits = [
                    df.filter(chunk % num_passes == index)
                    for index in range(num_passes)
                ]
                partitioned_df = reduce(DataFrame.union, splits)
            else:
                num_tasks = max(
                    shuffle_partitions(self.spark), math.ceil(num_rows / _ROWS_PER_SORT)
                )
                partitioned_df = self._spread(df, num_tasks)
            self._writer(partitioned_df, is_spread=True).mode("append").parquet(
                self.path
            )

    def overwrite(self, df: DataFrame, is_spread: bool = False) -> None:
        """Dynamically overwrite the partitions in ``df``, which must not read from this table.

        Set ``is_spread`` to skip repartitioning when ``df`` is already distributed for writing.
        """
        writer = self._writer(df, is_spread).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)

    def replace(self, df: DataFrame, partitions: Collection[date | int] | None) -> int:
        """Replace the given partitions (all if ``None``) with ``df`` and return its row count."""
        with Scratch(self.spark) as scratch:
            df, stats = self._offered(df, scratch)
            if stats.rows:
                self.overwrite(df)
        empty_df = empty_dataframe(self.spark, self.layout.columns).drop(
            self.layout.partition
        )
        overwritten_folders = set(self._stored_folders(stats.partitions))
        for folder in set(self._stored_folders(partitions)) - overwritten_folders:
            empty_df.write.mode("overwrite").parquet(folder)
        return stats.rows

    def rewrite(self, df: DataFrame, kept: DataFrame | None = None) -> None:
        """Overwrite partitions with data derived from them, with support for crash recovery.

        Spark swaps partitions one at a time, so a crash can leave some old, some new and one
        missing, making the data impossible to recompute. It is therefore first written to a
        staging folder, from which ``recover`` can complete the swap.

        The partitions' unchanged rows can be passed as ``kept``, directly from a scan. They are
        written back without a shuffle, while ``df`` goes into separate sorted files.
        """
        if not self.exists():
            self.overwrite(df)
            return
        staging_path = f"{self.path}/{_PENDING}/{uuid.uuid4().hex}"
        df = self._as_stored(df)
        if kept is not None:
            df = self._as_stored(kept).union(self._spread(df))
        with small_scans(self.spark, _BYTES_PER_SORT):
            writer = df.write.option("maxRecordsPerFile", _ROWS_PER_SORT)
            writer.parquet(staging_path, compression=_COMPRESSION)
            folders.write_marker(self.spark, f"{staging_path}/{_READY}")
            self._publish(staging_path, is_spread=kept is not None)
        # Delete the marker first so partially deleted data is never mistaken for a pending write.
        filesystem, marker_path = folders.resolve_hadoop_path(
            self.spark, f"{staging_path}/{_READY}"
        )
        filesystem.delete(marker_path, False)
        filesystem.delete(marker_path.getParent(), True)

    def recover(self) -> None:
        """Complete any interrupted rewrite. Its staged data is retained and marked as published."""
        for name in folders.list_children(self.spark, f"{self.path}/{_PENDING}"):
            staging_path = f"{self.path}/{_PENDING}/{name}"
            is_ready = folders.exists(self.spark, f"{staging_path}/{_READY}")
            if is_ready and not folders.exists(
                self.spark, f"{staging_path}/{_PUBLISHED}"
            ):
                log.warning("finishing an interrupted write of %s", self.path)
                self._publish(staging_path)
                folders.write_marker(self.spark, f"{staging_path}/{_PUBLISHED}")

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Insert or update rows by key. A key must always map to the same partition.

        If given, ``merge_fn`` maps the union of incoming and matched rows to the rows to write.
        """
        if not self.exists():
            self.overwrite(df)
            return
        self.recover()
        with Scratch(self.spark) as scratch:
            df, stats = self._offered(df, scratch)
            if self._stored_folders(stats.partitions):
                existing_df = self.read(stats.partitions)
                unchanged_df = anti_join(existing_df, df, keys)
                if merge_fn:
                    df = merge_fn(semi_join(existing_df, df, keys).unionByName(df))
                self.rewrite(
                    unchanged_df.unionByName(df.selectExpr(*self.layout.columns))
                )
            elif stats.rows:
                self.overwrite(df)

    def insert_new(self, df: DataFrame, keys: Sequence[str]) -> IncomingStats:
        """Append rows whose keys are not yet in their partition, making retries idempotent."""
        with Scratch(self.spark) as scratch:
            df, stats = self._offered(df, scratch)
            if stats.rows:
                self.append(anti_join(df, self.read(stats.partitions), keys))
        return stats

    def register(self, name: str) -> None:
        """Register the table and its current partitions in the session catalog for SQL queries."""
        folders.make_folder(self.spark, self.path)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({to_ddl(self.layout.stored_columns)}) "
            f"USING parquet PARTITIONED BY ({self.layout.partition}) LOCATION :path",
            {"name": name, "path": folders.qualify_path(self.spark, self.path)},
        )
        self.spark.catalog.recoverPartitions(name)

    def _scan(self, partitions: Collection[date | int] | None = None) -> DataFrame:
        columns = self.layout.stored_columns
        if partitions is not None:
            paths = self._stored_folders(partitions)
        else:
            paths = [self.path] if self.exists() else []
        if not paths:
            return empty_dataframe(self.spark, {**columns, FILE_COLUMN: "string"})
        reader = self.spark.read.schema(to_ddl(columns)).option("basePath", self.path)
        with folders.batched_listing(self.spark):
            return reader.parquet(*paths).selectExpr(
                *columns, f"_metadata.file_name AS {FILE_COLUMN}"
            )

    def _offered(
        self, df: DataFrame, scratch: Scratch
    ) -> tuple[DataFrame, IncomingStats]:
        df = scratch.save(df.selectExpr(*self.layout.columns))
        counts = dict(df.groupBy(self.layout.partition).count().collect())
        return df, IncomingStats(sum(counts.values()), list(counts))

    def _stored_folders(
        self, partitions: Collection[date | int | None] | None
    ) -> list[str]:
        prefix = f"{self.layout.partition}="
        children = folders.list_children(self.spark, self.path)
        names = [name for name in children if name.startswith(prefix)]
        if partitions is not None:
            requested = {
                _NULL_PARTITION if value is None else str(value) for value in partitions
            }
            names = [name for name in names if name.removeprefix(prefix) in requested]
        return [f"{self.path}/{name}" for name in names]

    def _publish(self, staging_path: str, is_spread: bool = False) -> None:
        staged_df = self.spark.read.schema(to_ddl(self.layout.stored_columns)).parquet(
            staging_path
        )
        self.overwrite(staged_df, is_spread)

    def _as_stored(self, df: DataFrame) -> DataFrame:
        annotation_exprs = [
            name if name in df.columns else f"CAST(NULL AS {dtype}) AS {name}"
            for name, dtype in self.layout.annotations.items()
        ]
        return df.selectExpr(*self.layout.columns, *annotation_exprs)

    def _spread(self, df: DataFrame, num_tasks: int | None = None) -> DataFrame:
        """Repartition so that large table partitions span many tasks and small ones only a few."""
        layout = self.layout
        if not layout.cluster:
            return df.hint("rebalance", layout.partition)
        # Salt with the input partition ID so that heavily duplicated rows stay distributed.
        salted_df = df.withColumn("_origin", spark_partition_id())
        range_columns = [layout.partition, *layout.cluster, "_origin"]
        num_tasks_args = [num_tasks] if num_tasks else []
        return salted_df.repartitionByRange(*num_tasks_args, *range_columns).drop(
            "_origin"
        )

    def _writer(self, df: DataFrame, is_spread: bool = False) -> DataFrameWriter:
        layout, df = self.layout, self._as_stored(df)
        partitioned_df = df if is_spread else self._spread(df)
        writer = partitioned_df.sortWithinPartitions(
            layout.partition, *layout.cluster
        ).write
        return writer.partitionBy(layout.partition).option("compression", _COMPRESSION)


@dataclass(frozen=True)
class Warehouse:
    """A root folder with one subfolder per table, named after the table."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        """Return the path of a table, model or streaming checkpoint."""
        return f"{self.root.rstrip('/')}/{name}"

    def table(self, layout: TableSpec, name: str | None = None) -> Table:
        """Return the table for ``layout``, optionally overriding its default name."""
        return Table(self.spark, self.path(name or layout.name), layout)
