"""Helpers for base64 payloads and JSON documents that may not match the expected schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    base64,
    col,
    concat,
    from_json,
    get,
    is_variant_null,
    length,
    lit,
    replace,
    schema_of_variant,
    struct,
    to_json,
    to_variant_object,
    transform,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    unbase64,
    when,
    xxhash64,
)

from songtide.operators.projection import with_columns_no_pushdown
from songtide.schemas import to_ddl

# The fields to parse: a dict describes an object, a one-element list an array, None a leaf value.
JsonShape = dict[str, "Shape"] | list["Shape"] | None

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def encode_payload(*fields: Column | str) -> Column:
    """Serialise the fields as a JSON object and encode it as single-line base64."""
    encoded = base64(to_json(struct(*fields)).cast("binary"))
    return replace(encoded, lit("\r\n"))


def payload_text(payload: Column) -> Column:
    """Decode a payload to a string; return null unless it is standard base64 of valid UTF-8."""
    is_base64 = payload.rlike(r"\A[A-Za-z0-9+/]*+={0,2}\z") & (length(payload) % 4 == 0)
    return try_validate_utf8(unbase64(when(is_base64, payload)).cast("string"))


def with_json_object(
    df: DataFrame, column_name: str, text: Column, shape: JsonShape
) -> DataFrame:
    """Add ``text`` parsed as a variant column, which is null unless it is exactly one JSON object.

    Spark's parsers ignore trailing content after the first value. To detect it, the text is wrapped
    in an array and followed by a sentinel that it cannot itself contain. Variants reject duplicate
    keys, so such documents fall back to parsing only the fields in ``shape``; the last value wins.
    """
    sentinel = F.hex(xxhash64(text))
    wrapped = concat(lit("["), text, lit(',"'), sentinel, lit('"]'))
    df = with_columns_no_pushdown(
        df, _framed=when(text.rlike(r"\A\s*+\{"), wrapped), _mark=sentinel
    )
    df = with_columns_no_pushdown(df, _parsed=try_parse_json("_framed"))
    fallback_elements = when(
        col("_parsed").isNull(), _parse_raw_elements(col("_framed"))
    )
    df = with_columns_no_pushdown(df, _refused=fallback_elements)
    is_single_object = try_variant_get("_parsed", "$[1]", "string") == col("_mark")
    document = when(
        is_single_object, try_variant_get("_parsed", "$[0]", "variant")
    ).when(
        get("_refused", 1) == col("_mark"), _parse_by_shape(get("_refused", 0), shape)
    )
    return with_columns_no_pushdown(df, **{column_name: document}).drop(
        "_framed", "_mark", "_parsed", "_refused"
    )


def json_value(document: Column | str, path: str) -> Column:
    """Extract the variant at a path; return SQL null for both a missing key and a JSON null."""
    value = try_variant_get(document, path, "variant")
    return when(~is_variant_null(value), value)


def json_text(document: Column | str, path: str = "$") -> Column:
    """Extract the scalar at a path, cast to string; return null for an object or array."""
    value = try_variant_get(document, path, "variant")
    return when(
        ~schema_of_variant(value).rlike("^(OBJECT|ARRAY)"), value.try_cast("string")
    )


def json_integer(document: Column | str, path: str = "$") -> Column:
    """Extract the integer at a path; return null for decimals, numeric strings and other types."""
    value = try_variant_get(document, path, "variant")
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def cast_json_value(value: Column, data_type: str) -> Column:
    """Cast a JSON value to its declared type, ``string`` or ``bigint``."""
    return {"string": json_text, "bigint": json_integer}[data_type](value)


def json_elements(document: Column | str, path: str) -> Column:
    """Extract the array of variants at a path; return null if there is no array."""
    return try_variant_get(document, path, "array<variant>")


def _parse_raw_elements(text: Column) -> Column:
    return from_json(text, "array<string>", _STRICT_JSON_OPTIONS)


def _parse_by_shape(text: Column, shape: JsonShape) -> Column:
    """Parse an object or array into a variant level by level, so a mismatch nulls only that value."""
    if isinstance(shape, list):
        elements = transform(
            _parse_raw_elements(text), lambda element: _parse_by_shape(element, *shape)
        )
        return to_variant_object(elements)
    schema = to_ddl(
        {
            key: "string" if nested_shape else "variant"
            for key, nested_shape in shape.items()
        }
    )
    fields = from_json(when(text.startswith("{"), text), schema, _STRICT_JSON_OPTIONS)
    values = [
        (
            _parse_by_shape(fields[key], nested_shape) if nested_shape else fields[key]
        ).alias(key)
        for key, nested_shape in shape.items()
    ]
    return when(text.startswith("{"), to_variant_object(struct(*values)))
