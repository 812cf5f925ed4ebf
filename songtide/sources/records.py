"""Parse landing zone files into typed rows.

Lines are split with column expressions because Spark's CSV reader provides neither line numbers
nor reject reasons, and it accepts strings such as ``1d`` or ``Infinity`` as numbers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    posexplode,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from songtide.functions.numbers import finite_sql
from songtide.functions.text import unquote
from songtide.operators.projection import with_columns_no_pushdown
from songtide.schemas import POST_LINE, TRACK_LINE, Columns
from songtide.sources.landing import with_partition_columns

REJECT_COLUMNS = {
    "landing": "string",
    "file_path": "string",
    "line_no": "bigint",
    "reason": "string",
    "line_text": "string",
    "dt": "date",
}

# A string that Spark casts to a finite number is a plain decimal unless it matches this pattern.
_NOT_DECIMAL = "[^0-9.eE+-]"

# All quantifiers are possessive, so matching takes linear time and constant stack on long files.
_QUOTED_TEXT = r'"(?:[^"]++|"")*+'
_BARE_TEXT = r"[^\t\r\n]*+"
_ANY_FIELD = rf"(?:{_QUOTED_TEXT})?+{_BARE_TEXT}"
_VALID_FIELD = rf'(?>{_QUOTED_TEXT}"|(?!"){_BARE_TEXT})'
_ANY_RECORD = rf"({_ANY_FIELD}(?:\t{_ANY_FIELD})*+)(?:\r\n|[\r\n]|\z)"
_VALID_RECORD = rf"\A{_VALID_FIELD}(?:\t{_VALID_FIELD})*+\z"


@dataclass(frozen=True)
class LineFormat:
    """A landing zone's record schema, required fields and null markers."""

    landing: str
    columns: Columns
    required: tuple[str, ...]
    null_markers: Mapping[str, str] = field(default_factory=dict)


POSTS = LineFormat(
    "posts", POST_LINE, ("post_id", "title", "subreddit", "score", "upvote_ratio")
)
TRACKS = LineFormat(
    "tracks",
    TRACK_LINE,
    ("post_id",),
    # Legacy files use these markers for unmatched tracks and missing numbers.
    {
        "track_id": "None",
        **{
            name: "NaN"
            for name, data_type in TRACK_LINE.items()
            if data_type == "double"
        },
    },
)


def parse_lines(files: DataFrame, line_format: LineFormat) -> DataFrame:
    """Parse each non-empty line after the header into typed fields with source metadata.

    ``reason`` is null for valid lines. Quotes are treated as literal characters, short lines are
    padded with nulls and extra fields are ignored.

    In files flagged as ``quoted``, a record can span multiple lines but counts as one in
    ``line_no``. Text after a closing quote makes the record malformed, and an unterminated quote
    consumes the rest of the file.
    """
    # Splitting on a single literal character is several times faster than on a regex.
    text = replace(replace("file_text", lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))
    lines = split(text, "\n")
    fields = split("line_text", "\t")
    is_malformed = lit(False)
    if "quoted" in files.columns:
        quoted = col("quoted")
        records = regexp_extract_all("file_text", lit(_ANY_RECORD), 1)
        lines = when(quoted, records).otherwise(lines)
        is_malformed = quoted & ~col("line_text").rlike(_VALID_RECORD)
        fields = when(quoted & ~col("is_broken"), _unquoted_fields()).otherwise(fields)
    flagged_lines = _explode_data_lines(files, lines).withColumn(
        "is_broken", is_malformed
    )
    return _cast_fields(flagged_lines, fields, line_format)


def read_rows(files: DataFrame, line_format: LineFormat) -> DataFrame:
    """Return the valid rows, with ``dt`` and ``sub`` as the first columns; duplicates are kept."""
    valid_lines = parse_lines(files, line_format).filter("reason IS NULL")
    return valid_lines.selectExpr("dt", "sub", *line_format.columns)


def read_quoted_rows(files: DataFrame, line_format: LineFormat) -> DataFrame:
    """Like ``read_rows``, for files that quote fields containing a quote, tab or line break."""
    return read_rows(files.withColumn("quoted", lit(True)), line_format)


def find_rejects(
    files: DataFrame, line_format: LineFormat, hidden_paths: Sequence[str] = ()
) -> DataFrame:
    """Return the invalid lines and skipped files that ``read_rows`` excludes, with reasons."""
    invalid_lines = parse_lines(files, line_format).filter("reason IS NOT NULL")
    return invalid_lines.select(*REJECT_COLUMNS).unionByName(
        find_skipped_files(files, line_format, hidden_paths)
    )


def find_skipped_files(
    files: DataFrame, line_format: LineFormat, hidden_paths: Sequence[str]
) -> DataFrame:
    """Return one reject row for each file that is hidden or outside the partition layout."""
    skipped_files = files.filter("dt IS NULL").selectExpr(
        "file_path", "'bad_path' AS reason", "dt"
    )
    if hidden_paths:
        hidden_files = with_partition_columns(
            files.sparkSession.createDataFrame(pa.table({"file_path": hidden_paths}))
        )
        skipped_files = skipped_files.union(
            hidden_files.selectExpr("file_path", "'hidden_name'", "dt")
        )
    return skipped_files.selectExpr(
        f"'{line_format.landing}' AS landing",
        "file_path",
        "0L AS line_no",
        "reason",
        "string(NULL) AS line_text",
        "dt",
    )


def _explode_data_lines(files: DataFrame, lines: Column) -> DataFrame:
    return (
        files.filter("dt IS NOT NULL")
        .select("*", posexplode(lines).alias("line_index", "line_text"))
        .drop("file_text")
        .filter("line_index > 0 AND line_text != ''")
    )


def _unquoted_fields() -> Column:
    terminated_line = concat("line_text", lit("\t"))
    raw_fields = regexp_extract_all(terminated_line, lit(rf"({_VALID_FIELD})\t"), 1)
    return transform(
        raw_fields,
        lambda text: when(text.startswith('"'), unquote(text)).otherwise(text),
    )


def _cast_fields(
    lines: DataFrame, fields: Column, line_format: LineFormat
) -> DataFrame:
    field_exprs = {}
    for index, name in enumerate(line_format.columns):
        expr = f"get(fields, {index})"
        null_marker = line_format.null_markers.get(name, "")
        field_exprs[name] = f"IF({expr} IN ('', '{null_marker}'), NULL, {expr})"
    numeric_cols = {
        name: F.expr(f"try_cast({field_exprs[name]} AS {data_type})")
        for name, data_type in line_format.columns.items()
        if data_type != "string"
    }
    missing_conditions = [
        f"{field_exprs[name]} IS NULL" for name in line_format.required
    ]
    bad_number_conditions = [
        f"concat_ws('', {', '.join(field_exprs[name] for name in numeric_cols)}) RLIKE '{_NOT_DECIMAL}'",
        *[
            f"{field_exprs[name]} IS NOT NULL AND ({finite_sql(name)}) IS NOT TRUE"
            for name in numeric_cols
        ],
    ]
    return with_columns_no_pushdown(
        with_columns_no_pushdown(lines, fields=fields), **numeric_cols
    ).selectExpr(
        f"'{line_format.landing}' AS landing",
        "dt",
        "sub",
        "file_path",
        "line_index + 1L AS line_no",
        "line_text",
        "CASE WHEN is_broken THEN 'bad_quoting' "
        f"WHEN {' OR '.join(missing_conditions)} THEN 'missing_required' "
        f"WHEN {' OR '.join(bad_number_conditions)} THEN 'bad_number' END AS reason",
        *[
            name if name in numeric_cols else f"{expr} AS {name}"
            for name, expr in field_exprs.items()
        ],
    )
