"""Write web pages to Zstandard-compressed WARC files, deduplicating payloads with revisits."""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sha1,
    sha2,
    when,
)

from songtide.llm.corpus import text_or_empty
from songtide.llm.warc import BLANK_LINE, DICTIONARY_MAGIC, SUFFIX, resolve_filesystem
from songtide.operators.joins import join_lookup
from songtide.sources import folders
from songtide.sources.scratch import Scratch, materialise

MIN_REVISIT_BYTES = 1000

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DICTIONARY_BYTES = 32 << 10
_SAMPLE_BYTES = 1 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to an empty folder.

    The payload is the UTF-8 encoded HTML, or empty if null. Among identical payloads of at least
    ``min_revisit_bytes``, the page with the highest ID is written as the response and the others
    as revisits. Rows with a null ID are dropped, duplicate rows are all written, and a missing URL
    defaults to ``about:blank``.

    Each task writes one archive with its own dictionary. The file is moved to a deterministic name
    only once complete, so a retried task overwrites its own output. Returns each ``archive`` and
    its count of ``records``.
    """
    spark = pages.sparkSession
    if folders.list_children(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    folders.make_folder(spark, folder)
    target = folders.qualify_path(spark, folder)
    payload = text_or_empty("html").cast("binary")
    pages = pages.filter("page_id IS NOT NULL").select(
        "page_id",
        text_or_empty("url").alias("url"),
        payload.alias("payload"),
        when(length(payload) >= min_revisit_bytes, sha2(payload, 256)).alias("content"),
    )
    with Scratch(spark) as scratch:
        by_hash = pages.filter("content IS NOT NULL").groupBy("content")
        responses = scratch.save(
            by_hash.agg(
                F.max("page_id").alias("response_id"), count("*").alias("copies")
            )
            .filter("copies > 1")
            .drop("copies")
        )
        records = join_lookup(pages, responses, ["content"]).select(
            _build_record(fetched_at).alias("record")
        )
        manifest = records.mapInArrow(
            partial(_write_partition, target), "archive string, records long"
        )
        return materialise(manifest)


def extract_page_id(record_id: Column) -> Column:
    """Extract the page ID from a record ID generated by this writer."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def _build_record(fetched_at: datetime) -> Column:
    is_revisit = coalesce(col("response_id") != col("page_id"), lit(False))
    http_head = format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        length("payload"),
    ).cast("binary")
    block = when(is_revisit, http_head).otherwise(concat(http_head, "payload"))
    target_uri = nullif(regexp_replace("url", r"[\x00-\x20\x7F]", "%20"), lit(""))
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": format_string("<urn:page:%d>", "page_id"),
        "WARC-Date": lit(f"{fetched_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": coalesce(target_uri, lit("about:blank")),
        "WARC-Refers-To": when(
            is_revisit, format_string("<urn:page:%d>", "response_id")
        ),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1("payload")),
        "WARC-Block-Digest": concat(lit("sha1:"), sha1(block)),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(block).cast("string"),
    }
    header_lines = [concat(lit(f"{name}: "), value) for name, value in headers.items()]
    warc_head = concat_ws("\r\n", lit("WARC/1.1"), *header_lines).cast("binary")
    return concat(warc_head, lit(BLANK_LINE), block, lit(BLANK_LINE))


def _write_partition(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (record.as_py() for batch in batches for record in batch["record"])
    sample, sample_bytes = [], 0
    while sample_bytes < _SAMPLE_BYTES and (record := next(records, None)):
        sample.append(record)
        sample_bytes += len(record)
    if not sample:
        return
    dictionary = _train_dictionary(sample)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    task = TaskContext.get()
    archive = f"{folder}/part-{task.partitionId():05d}{SUFFIX}"
    fs, final_path = resolve_filesystem(archive)
    temp_path = f"{final_path}.attempt-{task.taskAttemptId()}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_SAMPLE_BYTES
    ) as stream:
        if dictionary:
            compressed_dict = zstandard.compress(dictionary.as_bytes())
            stream.write(
                struct.pack("<II", DICTIONARY_MAGIC, len(compressed_dict))
                + compressed_dict
            )
        for record_count, record in enumerate(chain(sample, records), 1):
            stream.write(compressor.compress(record))
    fs.move(temp_path, final_path)
    yield pa.record_batch({"archive": [archive], "records": [record_count]})


def _train_dictionary(sample: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train a compression dictionary, or return ``None`` if the sample is too small."""
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, sample, k=512, d=8)
    except zstandard.ZstdError:
        return None
