"""Tests for WARC round trips and reading hand-built archives. All corrupt data is synthetic."""

from __future__ import annotations

import base64
import hashlib
import random
import struct
from datetime import datetime, timezone

import pytest
import zstandard
from pyspark.sql.functions import col

from songtide.llm.warc import read_archives, resolve_revisits
from songtide.llm.warc_writer import extract_page_id, write_archives
from tests.builders import collect_sorted_rows
from tests.llm.builders import EDGE_CASE_TEXTS, generate_words, table

PAGE_SCHEMA = {"page_id": "int64", "url": "string", "html": "string"}
NOON = datetime(2024, 4, 1, 12, tzinfo=timezone.utc)


def record(block=b"text", version="WARC/1.1", end=b"\r\n\r\n", **changes):
    headers = {
        "WARC_Type": "resource",
        "WARC_Record_ID": "<urn:test:1>",
        "WARC_Date": "2024-04-01",
    }
    headers |= {"Content_Length": len(block), **changes}
    lines = [
        f"{name.replace('_', '-')}: {value}"
        for name, value in headers.items()
        if value is not None
    ]
    return "\r\n".join([version, *lines, "", ""]).encode() + block + end


def skippable(content, magic=0x184D2A5D):
    return struct.pack("<II", magic, len(content)) + content


def test_round_trip_preserves_pages(spark, tmp_path):
    rng = random.Random(1)
    archive_dir = tmp_path / "a b%20c"
    htmls = [f"<p>{' '.join(generate_words(rng, 50))}</p>" for _ in range(200)]
    htmls += [
        *EDGE_CASE_TEXTS,
        record().decode(),
        rng.randbytes(5_000_000).hex(),
        *["s" * 999] * 2,
    ]
    rows = [
        (page_id, f"http://example.com/{page_id}", html)
        for page_id, html in enumerate(htmls)
    ]
    rows += [
        (-1, None, "é" * 500),
        (900, "x\r\nWARC-Type: revisit", "é" * 500),
        (500, "", "é" * 500),
    ]
    rows += rows[-2:]
    written_df = write_archives(
        table(spark, PAGE_SCHEMA, [*rows, (None, "", "")]), str(archive_dir), NOON
    )
    assert sum(row.records for row in written_df.collect()) == len(rows)
    assert any(
        path.read_bytes().startswith(skippable(b"")[:4])
        for path in archive_dir.iterdir()
    )

    records_df = read_archives(spark, str(archive_dir))
    revisits_df = records_df.filter("record_type = 'revisit'").select(
        "target_uri", "refers_to", "payload"
    )
    assert (
        collect_sorted_rows(revisits_df) == [("about:blank", "<urn:page:900>", b"")] * 3
    )
    resolved_df = resolve_revisits(records_df).select(
        extract_page_id(col("record_id")), "payload", "error"
    )
    assert collect_sorted_rows(resolved_df) == sorted(
        (row[0], (row[2] or "").encode(), None) for row in rows
    )
    with pytest.raises(FileExistsError):
        write_archives(table(spark, PAGE_SCHEMA, rows), str(archive_dir), NOON)


def test_reads_archives_with_uncompressed_compressed_or_no_dictionary(spark, tmp_path):
    blocks = [
        " ".join(generate_words(random.Random(seed), 30)).encode()
        for seed in range(100)
    ]
    dictionary = zstandard.train_dictionary(2048, list(map(record, blocks)))
    frames = b"".join(
        map(
            zstandard.ZstdCompressor(dict_data=dictionary).compress, map(record, blocks)
        )
    )
    archives = {
        "plain": skippable(dictionary.as_bytes())
        + frames
        + skippable(b"extension", 0x184D2A50),
        "compressed": skippable(zstandard.compress(dictionary.as_bytes())) + frames,
        "absent": b"".join(zstandard.compress(record(block)) for block in blocks),
        "lost": frames,
        "empty": b"",
    }
    for name, content in archives.items():
        (tmp_path / f"{name}.warc.zst").write_bytes(content)
    rows = read_archives(spark, str(tmp_path)).collect()
    assert sorted(row.payload for row in rows if not row.error) == sorted(blocks * 3)
    assert [row.archive[-13:] for row in rows if row.error] == ["lost.warc.zst"] * 100


def test_reports_each_corrupt_record_and_continues_reading(spark, tmp_path):
    compress = zstandard.ZstdCompressor(write_checksum=True).compress
    digest = base64.b32encode(hashlib.sha1(b"text").digest()).decode()
    valid_frame = compress(
        record(WARC_Block_Digest=f"sha1:{digest}", Note="one\r\n\ttwo\r\nnote: three")
    )
    error_cases = [
        ("not a WARC record", compress(record(version="WARC/9"))),
        ("without a name", compress(record(Note="x\r\nno colon"))),
        ("lacks warc-date", compress(record(WARC_Date=None))),
        ("content-length differs", compress(record(Content_Length=3))),
        ("content-length differs", compress(record(Content_Length="+4"))),
        ("content-length differs", compress(record() + record())),
        ("blank line", compress(record(end=b"\r\n"))),
        (
            "digest differs",
            compress(record(b"next", WARC_Block_Digest=f"sha1:{digest}")),
        ),
        ("too large", compress(record(b"0" * 100_000))),
        ("checksum", valid_frame[:-1] + bytes([valid_frame[-1] ^ 1])),
        ("frame descriptor", b"no frame at all" * 1000),
    ]
    frames = [part for _, frame in error_cases for part in (frame, valid_frame)] + [
        valid_frame[:30]
    ]
    (tmp_path / "damaged.warc.zst").write_bytes(b"".join(frames))
    rows = read_archives(spark, str(tmp_path), max_record_bytes=50_000).collect()
    assert [row.offset for row in rows] == [
        sum(map(len, frames[:n])) for n in range(len(frames))
    ]
    for row, (expected_error, _) in zip(rows[::2], [*error_cases, ("cut off", None)]):
        assert expected_error in row.error and row.payload is None
    assert {(row.payload, row.headers["note"]) for row in rows[1::2]} == {
        (b"text", "one two, three")
    }


def test_unresolved_revisit_has_null_payload(spark, tmp_path):
    orphan_revisit = record(b"", WARC_Type="revisit", WARC_Refers_To="<urn:test:0>")
    (tmp_path / "lone.warc.zst").write_bytes(zstandard.compress(orphan_revisit))
    resolved_df = resolve_revisits(read_archives(spark, str(tmp_path)))
    assert collect_sorted_rows(resolved_df, "record_type", "payload") == [
        ("revisit", None)
    ]


def test_handles_empty_input(spark, tmp_path):
    assert write_archives(table(spark, PAGE_SCHEMA, []), str(tmp_path), NOON).isEmpty()
    assert resolve_revisits(read_archives(spark, str(tmp_path))).isEmpty()
