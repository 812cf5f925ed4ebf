"""Builders for small test inputs. All names, titles and IDs are fictional."""

from __future__ import annotations

import base64
import json
from collections.abc import Iterable, Mapping
from datetime import date, datetime, time, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from songtide import schemas
from songtide.sources.dataset import INPUT_TABLES

_ID_NAME_STRUCT = pa.struct({"id": pa.string(), "name": pa.string()})
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
    schemas.CATALOG_TRACKS["album"]: _ID_NAME_STRUCT,
    schemas.CATALOG_TRACKS["artists"]: pa.list_(_ID_NAME_STRUCT),
}

Rows = Iterable[Mapping | tuple]


def make_arrow_table(columns: schemas.Columns, rows: Rows) -> pa.Table:
    """Build an Arrow table from tuples or mappings, filling missing columns with null."""
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_dataframe(
    spark: SparkSession, columns: schemas.Columns, rows: Rows
) -> DataFrame:
    """Build a DataFrame from tuples or mappings, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(columns, rows))


def append_input_rows(folder: Path, **tables: Rows) -> str:
    """Append rows to a dataset's input tables, writing one new Parquet file per table."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(INPUT_TABLES[name], rows), part_file)
    return str(folder)


def read_input_rows(data_dir: str, name: str) -> list[dict]:
    """Read an input table's rows without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def list_data_files(folder: str) -> set[str]:
    """List published data files. Spark uses new file names per write, so rewrites are detectable."""
    paths = (path.relative_to(folder) for path in Path(folder).rglob("part-*"))
    return {str(path) for path in paths if path.parts[0] != "_pending"}


def day(number: int) -> date:
    """Return the date ``number`` days after 2024-03-31, so day 1 is April 1."""
    return date(2024, 3, 31) + timedelta(days=number)


def make_timestamp(number: int, hour: int = 1, minute: int = 0) -> datetime:
    """Return a UTC timestamp on ``day(number)``."""
    return datetime.combine(day(number), time(hour, minute), timezone.utc)


def snapshot(post_id: str, number: int, flags: str = "", **overrides: object) -> dict:
    """Build a master table row. In ``flags``, "c" marks it as current and "o" as original."""
    return {
        "post_id": post_id,
        "subreddit": "rock",
        "title": "Ana - One",
        "score": 1,
        "upvote_ratio": 0.5,
        "is_parsed": False,
        "is_found": overrides.get("track_id") is not None,
        "supporting_artists": [],
        "_meta_dt": day(number),
        "_meta_is_current": "c" in flags,
        "_meta_is_original": "o" in flags,
        **overrides,
    }


def listed(
    post_id: str, rank: int, title: str | None = "Ana - One", **overrides: object
) -> dict:
    """Build a row of a fetched listing."""
    defaults = {
        "sub": "rock",
        "fetched_at": make_timestamp(1),
        "score": 1,
        "upvote_ratio": 0.5,
    }
    return {
        **defaults,
        "post_id": post_id,
        "list_rank": rank,
        "title": title,
        **overrides,
    }


def track(
    track_id: str, name: str | None, *artists: str | None, **overrides: object
) -> dict:
    """Build a catalog track, using each artist's name as the artist ID."""
    artist_records = [{"id": artist, "name": artist} for artist in artists]
    defaults = {
        "popularity": 50,
        "duration_ms": 200_000,
        "album": {"id": "l1", "name": "First"},
    }
    return {
        **defaults,
        "id": track_id,
        "name": name,
        "artists": artist_records,
        **overrides,
    }


def encode_payload(payload: object) -> str:
    """Serialize a message payload as base64-encoded JSON."""
    return base64.b64encode(json.dumps(payload).encode()).decode()


def make_post_task(
    message_id: int, published_at: datetime, post_count: int, sub: str = "rock"
) -> tuple:
    """Build a task message requesting posts."""
    return (
        message_id,
        "post_tasks",
        published_at,
        encode_payload({"sub": sub, "post_count": post_count}),
    )


def make_track_task(message_id: int, file_path: str) -> tuple:
    """Build a task message requesting a track lookup for a post file."""
    task = {"reddit_blob": file_path, "subreddit": "rock"}
    return message_id, "track_tasks", make_timestamp(1), encode_payload(task)


def make_run_config(config_id: int, number: int, post_count: int, **uris: str) -> tuple:
    """Build a run config with one playlist per ``community=uri`` keyword argument."""
    entries = [
        {"sub": sub, "playlist": f"best of {sub}", "uri": uri}
        for sub, uri in uris.items()
    ]
    return (
        config_id,
        day(number),
        json.dumps({"post_count": post_count, "playlists": entries}),
    )


def post_line(
    post_id: str, score: object = 1, artist: str = "Ana ", name: str = " One"
) -> str:
    """Build one TSV line of a post file."""
    return f"{post_id}\t{artist}-{name}\trock\t{score}\t0.5\t{artist}\t{name}"


def make_landed_file(
    number: int, *lines: str, sub: str = "rock", name: str = "data", **overrides
) -> dict:
    """Build an archived file record containing a header followed by ``lines``."""
    path = f"landing/dt={day(number)}/sub={sub}/{name}.tsv"
    text = "".join(f"{line}\n" for line in ("header", *lines))
    return {
        "file_path": path,
        "written_at": make_timestamp(number),
        "file_text": text,
        **overrides,
    }
