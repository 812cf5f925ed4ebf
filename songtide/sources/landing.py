"""Landing zones: tab-separated files partitioned as ``dt=YYYY-MM-DD/sub=COMMUNITY``.

A landing zone is either a live directory tree or a Parquet archive with one row per file. Both
have the same schema: ``file_path``, ``written_at``, ``file_text`` and the partition columns ``dt``
and ``sub``, which are null for files outside the partition layout. A ``quoted`` landing zone, whose
writer quoted fields containing a quote, tab or line break, also has a ``quoted`` flag column.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    octet_length,
    regexp_count,
    regexp_extract,
    sha2,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from songtide.functions.dates import Days, is_on_days
from songtide.functions.numbers import finite_or_null
from songtide.functions.text import single_line
from songtide.operators.joins import join_lookup
from songtide.schemas import (
    ARCHIVED_FILES,
    FOLDER_KEY,
    Columns,
    to_ddl,
    empty_dataframe,
)
from songtide.session import shuffle_partitions
from songtide.sources import folders
from songtide.sources.unpacking import ESCAPED_CHARS_PATTERN, unpack_files
from songtide.sources.walking import read_tree

FOLDER_PLACEHOLDER = "{folder}"
# Supported file extensions. The content is tab-separated regardless of the extension.
FILE_ENDINGS = (".csv", ".json", ".tsv", ".txt")
# Reads are parallelized per file, so large partitions are split into several files.
LINES_PER_FILE = 50_000
# Maximum backlog, in bytes, that a file stream processes per micro-batch.
BYTES_PER_BATCH = 64 * 2**30

_MAX_NAME_LENGTH = 255
# Invalid directory names get a hashed alias, resolved by a lookup table under the landing root.
_ALIAS_PATTERN = r"\A~[0-9a-f]{64}\z"
_ALIASES_FOLDER = "_aliases"
_PARTITION_PATH_PATTERN = (
    r"/dt=((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})/sub=([^/]+)/[^/]+\z"
)
_BINARY_FILE_SCHEMA = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
}
# Preformatted lines go through the CSV writer to get a header and file extension. Every character
# that could trigger quoting is set to CR, which never occurs in a line.
_VERBATIM_CSV_OPTIONS = {
    **dict.fromkeys(("sep", "quote", "escape", "comment"), "\r"),
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class Landing(ABC):
    """A source of landing zone files."""

    @abstractmethod
    def files(self, days: Days = None) -> DataFrame:
        """Read the files for ``days``, or all files, including any outside the partition layout."""

    @abstractmethod
    def arrivals(self) -> DataFrame:
        """Stream files as they arrive, with the same schema as ``files``."""

    def with_full_names(self, batch_df: DataFrame) -> DataFrame:
        """Resolve ``sub`` aliases to full community names in a micro-batch from ``arrivals``."""
        return batch_df

    def hidden_files(self, days: Days = None) -> list[str]:
        """List the files that Spark skips because their names start with an underscore or a dot."""
        return []


class Landings(NamedTuple):
    """The post and track landing zones that feed the master table."""

    posts: Landing
    tracks: Landing


def with_partition_columns(files: DataFrame) -> DataFrame:
    """Add ``dt`` and ``sub`` parsed from each path. Numeric community names remain strings."""
    day = regexp_extract("file_path", _PARTITION_PATH_PATTERN, 1).try_cast("date")
    community = when(
        day.isNotNull(), regexp_extract("file_path", _PARTITION_PATH_PATTERN, 2)
    )
    return files.withColumns({"dt": day, "sub": community})


@dataclass(frozen=True)
class ArchivedLanding(Landing):
    """A landing zone compacted into Parquet to avoid storing millions of small files.

    If ``name`` is set, the archive is a file store, which holds several landing zones and retains
    the metadata of expired files without their content.
    """

    spark: SparkSession
    path: str
    name: str | None = None
    quoted: bool = False

    def files(self, days: Days = None) -> DataFrame:
        """Read the archived files, optionally filtered to ``days``.

        A path-only scan first finds the path range for each run of consecutive days. These ranges
        enable data skipping, provided the archive is sorted by path or written one day at a time.
        """
        files = self._present(self.spark.read).filter(is_on_days("dt", days))
        return files.filter(_in_path_ranges(files, days)) if days else files

    def arrivals(self) -> DataFrame:
        """Stream files as they are appended to the archive."""
        return self._present(
            self.spark.readStream.option("maxBytesPerTrigger", BYTES_PER_BATCH)
        )

    def _present(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        entries = reader.schema(
            to_ddl({**ARCHIVED_FILES, "landing": "string"})
        ).parquet(self.path)
        if self.name:
            entries = entries.filter(col("landing") == self.name).filter(
                "file_text IS NOT NULL"
            )
        return _with_quoted_flag(
            with_partition_columns(entries.select(*ARCHIVED_FILES)), self.quoted
        )


@dataclass(frozen=True)
class CombinedLanding(Landing):
    """The union of two landing zones, such as a legacy one and its successor."""

    first: Landing
    second: Landing

    def files(self, days: Days = None) -> DataFrame:
        """Read the files from both landing zones, optionally filtered to ``days``."""
        return self.first.files(days).unionByName(
            self.second.files(days), allowMissingColumns=True
        )

    def arrivals(self) -> DataFrame:
        """Stream files as they arrive in either landing zone."""
        return self.first.arrivals().unionByName(
            self.second.arrivals(), allowMissingColumns=True
        )

    def with_full_names(self, batch_df: DataFrame) -> DataFrame:
        """Resolve the community aliases of both landing zones."""
        return self.second.with_full_names(self.first.with_full_names(batch_df))

    def hidden_files(self, days: Days = None) -> list[str]:
        """List the hidden files in both landing zones."""
        return self.first.hidden_files(days) + self.second.hidden_files(days)


@dataclass(frozen=True)
class FolderLanding(Landing):
    """A directory tree of text files. Zero-byte files have no lines and are not listed.

    Spark percent-encodes characters such as ':' and '/' in directory names. Set ``escaped=False``
    to read a tree whose writer does not encode them; such a tree is read-only.
    """

    spark: SparkSession
    root: str
    ending: str = ".tsv"
    quoted: bool = False
    escaped: bool = True

    def __post_init__(self) -> None:
        if self.ending not in FILE_ENDINGS:
            raise ValueError(
                f"landed files must end in one of {FILE_ENDINGS}: {self.ending!r}"
            )

    @classmethod
    def from_template(
        cls, spark: SparkSession, template: str, **dialect: bool
    ) -> FolderLanding:
        """The landing for a template such as ``/data/posts/{folder}/*.tsv``.

        Only the ending of the file name counts. Every write gives its files new names, which is
        how a stream notices that a folder was landed again.
        """
        root, placeholder, file_name = template.partition(f"/{FOLDER_PLACEHOLDER}/")
        if not placeholder or "/" in file_name:
            raise ValueError(
                f"expected ROOT/{FOLDER_PLACEHOLDER}/FILE, got {template!r}"
            )
        _, dot, extension = file_name.rpartition(".")
        return cls(spark, root, dot + extension, **dialect)

    def files(self, days: Days = None) -> DataFrame:
        """Read the files, pruning any date partitions not in ``days`` before listing them."""
        child_names = folders.list_children(self.spark, self.root)
        if days is None:
            paths = [self.root] if child_names else []
        else:
            requested_partitions = {f"dt={day}" for day in days}
            paths = [
                f"{self.root}/{name}"
                for name in child_names
                if name in requested_partitions
            ]
        # Spark assumes a 4 MB open cost per file, so it would launch a task per few small files.
        num_tasks = max(
            shuffle_partitions(self.spark), self.spark.sparkContext.defaultParallelism
        )
        if (
            days is None
            and paths
            and (local_root := folders.get_local_path(self.spark, self.root))
        ):
            raw_files = read_tree(self.spark, local_root, num_tasks)
        else:
            reader = self.spark.read.format("binaryFile").option(
                "recursiveFileLookup", True
            )
            with folders.batched_listing(self.spark):
                raw_files = (
                    reader.load(paths)
                    if paths
                    else empty_dataframe(self.spark, _BINARY_FILE_SCHEMA)
                )
            raw_files = raw_files.coalesce(num_tasks)
        return self.with_full_names(
            self._described(raw_files).filter(is_on_days("dt", days))
        )

    def arrivals(self) -> DataFrame:
        """Stream files as they arrive in the directory tree."""
        folders.make_folder(self.spark, self.root)
        reader = self.spark.readStream.format("binaryFile").schema(
            to_ddl(_BINARY_FILE_SCHEMA)
        )
        reader = reader.options(
            recursiveFileLookup=True, maxBytesPerTrigger=BYTES_PER_BATCH
        )
        return self._described(reader.load(self.root))

    def with_full_names(self, batch_df: DataFrame) -> DataFrame:
        """Resolve ``sub`` aliases to full community names using the alias lookup table."""
        aliases_path = f"{self.root}/{_ALIASES_FOLDER}/names"
        if not folders.exists(self.spark, aliases_path):
            return batch_df
        aliases = (
            self.spark.read.schema("sub string, full_name string")
            .parquet(aliases_path)
            .distinct()
        )
        resolved_df = join_lookup(batch_df, aliases, ["sub"]).withColumn(
            "sub", coalesce("full_name", "sub")
        )
        return resolved_df.drop("full_name")

    def hidden_files(self, days: Days = None) -> list[str]:
        """List the files for ``days`` that have a supported extension but a name Spark ignores."""
        name_pattern = f"[_.]*{{{','.join(FILE_ENDINGS)}}}"
        return [
            path
            for day in (["*"] if days is None else days)
            for path in folders.glob_paths(
                self.spark, f"{self.root}/dt={day}/sub=*/{name_pattern}"
            )
        ]

    def land(self, df: DataFrame, columns: Columns, order: str, due: DataFrame) -> None:
        """Write ``df`` as unquoted tab-separated files using dynamic partition overwrite.

        Both DataFrames have ``dt``, ``sub`` and a numeric ``part`` that splits large partitions
        across tasks. ``due`` lists every target partition. Its parts get a file even with no rows,
        so a partition can be overwritten with a header-only file. ``order`` is the sort column.
        """
        if self.quoted or not self.escaped:
            raise ValueError(f"{self.root} is in another writer's dialect")
        self._record_aliases(due)
        line = concat_ws(
            "\t",
            *[_format_field(name, data_type) for name, data_type in columns.items()],
        )
        # A null line makes the writer create the file, but the line itself is not written.
        lines = df.select(*FOLDER_KEY, "part", order, line.alias("line")).unionByName(
            due.select(*FOLDER_KEY, "part"), allowMissingColumns=True
        )
        (
            lines.withColumn("sub", _folder_name())
            .repartition(shuffle_partitions(self.spark), *FOLDER_KEY, "part")
            .sortWithinPartitions(*FOLDER_KEY, order)
            .select(*FOLDER_KEY, col("line").alias("\t".join(columns)))
            .write.mode("overwrite")
            .partitionBy(*FOLDER_KEY)
            .options(partitionOverwriteMode="dynamic", maxRecordsPerFile=LINES_PER_FILE)
            .options(
                header=True, extension=self.ending.lstrip("."), **_VERBATIM_CSV_OPTIONS
            )
            .csv(self.root)
        )

    def restore(self, archive: Landing, days: Days = None) -> None:
        """Extract an archive's partitions into the root directory, which must not exist yet."""
        files = archive.files(days).filter("dt IS NOT NULL")
        unpack_files(files.withColumn("sub", _folder_name()), self.root)
        self._record_aliases(files)

    def _record_aliases(self, df: DataFrame) -> None:
        name_mapping = df.select(
            _folder_name().alias("sub"), col("sub").alias("full_name")
        )
        if not (aliases := name_mapping.filter("sub != full_name")).isEmpty():
            aliases.distinct().write.mode("append").parquet(
                f"{self.root}/{_ALIASES_FOLDER}/names"
            )

    def _described(self, found: DataFrame) -> DataFrame:
        files = found.selectExpr(
            "path AS file_path",
            "modificationTime AS written_at",
            "string(content) AS file_text",
        )
        unescaped = expr("coalesce(try_url_decode(replace(sub, '+', '%2B')), sub)")
        community = unescaped if self.escaped else col("sub")
        return _with_quoted_flag(
            with_partition_columns(files).withColumn("sub", community), self.quoted
        )


def _with_quoted_flag(files: DataFrame, quoted: bool) -> DataFrame:
    return files.withColumn("quoted", lit(True)) if quoted else files


def _in_path_ranges(files: DataFrame, days: Collection[date]) -> Column:
    """Build a predicate matching the min/max ``file_path`` range of any run of consecutive days."""
    run_start_by_day: dict[date, date] = {}
    for day in sorted(days):
        run_start_by_day[day] = run_start_by_day.get(day - timedelta(days=1), day)
    bounds_by_run: dict[date, list[str]] = {}
    for day, *paths in (
        files.groupBy("dt").agg(F.min("file_path"), F.max("file_path")).collect()
    ):
        bounds_by_run.setdefault(run_start_by_day[day], []).extend(paths)
    predicates = [
        col("file_path").between(min(paths), max(paths))
        for paths in bounds_by_run.values()
    ]
    return reduce(or_, predicates, lit(False))


def _folder_name() -> Column:
    """Return ``sub``, or a hashed alias if it is too long, contains NUL or looks like an alias."""
    length = (
        len("sub=")
        + octet_length("sub")
        + 2 * regexp_count("sub", lit(ESCAPED_CHARS_PATTERN))
    )
    needs_alias = (length > _MAX_NAME_LENGTH) | col("sub").rlike(
        rf"\x00|{_ALIAS_PATTERN}"
    )
    return when(needs_alias, concat(lit("~"), sha2("sub", 256))).otherwise(col("sub"))


def _format_field(name: str, kind: str) -> Column:
    """Format a column as a TSV field. Null, NaN and infinite values become empty strings."""
    value = {"string": single_line, "double": finite_or_null}.get(kind, col)(name)
    return coalesce(value.cast("string"), lit(""))
