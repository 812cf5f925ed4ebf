"""Read Zstandard-compressed WARC archives.

An archive may begin with a skippable frame containing an optionally compressed dictionary. Each
subsequent frame contains one record. Spark lists the archives and assigns them to tasks by size.
Tasks stream each archive one record at a time, so memory use does not depend on the file size.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.pandas.types import from_arrow_schema

from songtide.operators.joins import join_lookup

SUFFIX = ".warc.zst"
MAX_RECORD_BYTES = 256 << 20
# Magic number of the dictionary frame. Other skippable frames differ only in the low four bits.
DICTIONARY_MAGIC = 0x184D2A5D
BLANK_LINE = b"\r\n\r\n"

# Supported WARC versions and the header fields required in every record.
_SUPPORTED_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_HEADERS = ("warc-record-id", "content-length", "warc-date", "warc-type")
_READ_BYTES = 8 << 10
_BATCH_BYTES = 8 << 20
_FRAME_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def read_archives(
    spark: SparkSession, folder: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Recursively read the ``.warc.zst`` files in a folder, returning one row per record.

    The columns are ``archive``, the frame ``offset``, ``headers`` keyed by lowercase name,
    ``http_head`` if present, the raw ``payload``, ``error``, and four WARC header fields:
    ``record_id``, ``record_type``, ``target_uri`` and ``refers_to``.

    Invalid data is never dropped silently. A frame that is corrupt, truncated or larger than
    ``max_record_bytes``, or a record with an invalid header, length or block digest, produces a
    row with only its location and ``error``, and reading resumes at the next frame. Records are
    not deduplicated, and an empty file produces no rows. Executors open files with ``pyarrow.fs``.
    """
    options = {"pathGlobFilter": f"*{SUFFIX}", "recursiveFileLookup": True}
    archives = (
        spark.read.format("binaryFile").options(**options).load(folder).select("path")
    )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            yield from _batch_records(_read_records(path, max_record_bytes))

    column_names = ("record_id", "record_type", "target_uri", "refers_to")
    header_names = ("warc-record-id", "warc-type", "warc-target-uri", "warc-refers-to")
    return archives.mapInArrow(
        read_partition, from_arrow_schema(_FRAME_SCHEMA)
    ).withColumns(
        {
            name: col("headers")[header]
            for name, header in zip(column_names, header_names)
        }
    )


def resolve_revisits(
    records: DataFrame, columns: Iterable[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from the referenced response, or with nulls if it is missing.

    If several responses share a record ID, the one with the greatest ``columns`` values is used.
    """
    columns = list(columns)
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = (
        records.where("record_type = 'response'")
        .groupBy(col("record_id").alias("refers_to"))
        .agg(F.max(struct(*columns)).alias("original"))
    )
    revisits = records.where(is_revisit).select(
        "refers_to", struct("*").alias("record")
    )
    record_col = col("record")
    for name in columns:
        record_col = record_col.withField(name, col("original")[name])
    resolved = join_lookup(revisits, originals, ["refers_to"]).select(
        record_col.alias("record")
    )
    return records.where(~is_revisit).union(resolved.select("record.*"))


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path to an Arrow filesystem and the path within that filesystem."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


class _FrameReader:
    """Zstandard frame reader that tracks its offset and maintains a read-ahead buffer."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        self._ahead = memoryview(b"")
        self.offset = 0

    def peek(self, size: int) -> bytes:
        if (
            len(self._ahead) < size
            and self.offset + len(self._ahead) < self._stream.size()
        ):
            self._ahead = memoryview(
                self._stream.read_at(max(size, _BATCH_BYTES), self.offset)
            )
        return bytes(self._ahead[:size])

    def move_to(self, offset: int) -> None:
        consumed = offset - self.offset if offset >= self.offset else len(self._ahead)
        self._ahead, self.offset = self._ahead[consumed:], offset

    def skippable(self, max_bytes: int) -> bytes:
        """Consume a skippable frame and return its content."""
        size = 8 + int.from_bytes(self.peek(8)[4:], "little")
        if size > max_bytes or len(frame := self.peek(size)) < size:
            raise ValueError("skippable frame is too large or cut off")
        self.move_to(self.offset + size)
        return frame[8:]

    def compressed(
        self, decompressor: zstandard.ZstdDecompressor, max_bytes: int
    ) -> bytes:
        """Consume exactly one compressed frame and return its decompressed content."""
        decoder = decompressor.decompressobj()
        content = bytearray()
        while not decoder.eof:
            if not (chunk := self.peek(_READ_BYTES)):
                raise ValueError("frame is cut off")
            content += decoder.decompress(chunk)
            self.move_to(self.offset + len(chunk) - len(decoder.unused_data))
            if len(content) > max_bytes:
                raise ValueError("record is too large")
        return bytes(content)

    def find_next(self, start: int) -> None:
        """Seek to the first frame magic number at or after ``start``, or to EOF if none exists."""
        self.move_to(start)
        while chunk := self.peek(_READ_BYTES + len(zstandard.FRAME_HEADER)):
            index = chunk.find(zstandard.FRAME_HEADER)
            self.move_to(
                self.offset + (index if index >= 0 else min(len(chunk), _READ_BYTES))
            )
            if index >= 0:
                return


def _read_records(path: str, max_bytes: int) -> Iterator[dict]:
    fs, fs_path = resolve_filesystem(path)
    with fs.open_input_file(fs_path) as stream:
        reader, decompressor = _FrameReader(stream), zstandard.ZstdDecompressor()
        while magic_bytes := reader.peek(4):
            location = {"archive": path, "offset": reader.offset}
            magic = int.from_bytes(magic_bytes, "little")
            try:
                if magic == DICTIONARY_MAGIC and reader.offset == 0:
                    decompressor = _build_decompressor(
                        reader.skippable(MAX_RECORD_BYTES)
                    )
                elif magic >> 4 == DICTIONARY_MAGIC >> 4:
                    reader.skippable(MAX_RECORD_BYTES)
                else:
                    yield location | _parse_record(
                        reader.compressed(decompressor, max_bytes)
                    )
            except (ValueError, zstandard.ZstdError) as error:
                yield location | {"error": str(error)}
                reader.find_next(location["offset"] + 1)


def _build_decompressor(dict_bytes: bytes) -> zstandard.ZstdDecompressor:
    if dict_bytes.startswith(zstandard.FRAME_HEADER):
        reader = _FrameReader(pa.BufferReader(dict_bytes))
        dict_bytes = reader.compressed(zstandard.ZstdDecompressor(), MAX_RECORD_BYTES)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dict_bytes))


def _parse_record(record: bytes) -> dict:
    """Parse a WARC record, returning its parts or a validation error."""
    warc_head, blank_line, body = record.partition(BLANK_LINE)
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", warc_head.decode(errors="replace")
    ).split("\r\n")
    if version not in _SUPPORTED_VERSIONS or not blank_line:
        return {"error": "not a WARC record"}
    headers: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon:
            return {"error": "header line without a name"}
        name, value = name.lower(), value.strip()
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if missing := [name for name in _REQUIRED_HEADERS if not headers.get(name)]:
        return {"error": f"header lacks {', '.join(missing)}"}
    block = body.removesuffix(BLANK_LINE)
    if len(block) == len(body):
        return {"error": "record does not end in a blank line"}
    if headers["content-length"].lstrip("0") != str(len(block)).lstrip("0"):
        return {"error": "content-length differs from the block's length"}
    if not _digest_matches(headers.get("warc-block-digest", ""), block):
        return {"error": "block digest differs"}
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return {"headers": headers, "payload": block}
    http_head, *payload = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
    return {"headers": headers, "http_head": http_head, "payload": b"".join(payload)}


def _digest_matches(digest_header: str, block: bytes) -> bool:
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    base32_digest = base64.b32encode(digest).decode().lower()
    return expected.rstrip("=") in (digest.hex(), base32_digest.rstrip("="))


def _batch_records(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    batch, size = [], 0
    for record in records:
        batch.append(record)
        size += (
            len(record.get("payload", b""))
            + len(record.get("http_head", b""))
            + _READ_BYTES
        )
        if size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, _FRAME_SCHEMA)
            batch, size = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, _FRAME_SCHEMA)
