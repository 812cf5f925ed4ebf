"""Tests for column expressions on titles, names, numbers, dates and payloads."""

from __future__ import annotations

import base64
import itertools
import json
import math
from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import col, isnotnull, struct, unix_seconds, when

from songtide.functions import dates, numbers, payloads, text, titles
from songtide.plans import sql
from songtide.plans.ingest import title_parse
from tests.builders import append_input_rows, encode_payload, make_dataframe, listed
from tests.compare import assert_matches


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates a column expression and maps each input to its result."""

    def evaluate_expression(expression, data_type, values):
        df = make_dataframe(spark, {"value": data_type}, [(value,) for value in values])
        rows = df.select(expression(col("value"))).collect()
        return {value: row[0] for value, row in zip(values, rows)}

    return evaluate_expression


def test_extracts_artist_and_track_from_title(evaluate):
    expected = {
        "Artist - Song": ("Artist ", " Song"),
        "[FRESH] Artist - Song": ("Artist ", " Song"),
        "[FRESH VIDEO] A ft. B - Song (feat. C) [x]": ("A ", " Song "),
        "[DISCUSSION]A-B": (None, None),
        "no dash": (None, None),
        "A – B": (None, None),
        "": (None, None),
        None: (None, None),
        "[FRESH - VIDEO] A - B": (None, " VIDEO] A - B"),
        "[FRESH]A - B": (" ", " B"),
        "[x]😀A - B😀[y]": ("A ", " B"),
        "A - [x] B": ("A ", None),
        "A -[x]": ("A ", "[x"),
        "A - B [Rock] (2019)": ("A ", " B"),
        "A - B (Live) (2019)": ("A ", " B (Live) "),
        "A (UK) - B": ("A (UK) ", " B"),
        "Hip-Hop Kid - Song": ("Hip", "Hop Kid - Song"),
        "-Song": (None, "Song"),
        "[A - B": ("A ", " B"),
        "Kraft. X - Y": ("Kra", " Y"),
        "A FT. B - C ft. D": ("A FT. B ", " C ft. D"),
        "A\n- B\n[x]\n": ("A\n", " B"),
    }

    def extract_artist_and_track(title):
        return struct(titles.extract_artist(title), titles.extract_track(title))

    assert evaluate(extract_artist_and_track, "string", expected) == expected


def test_title_parse_matches_sql_for_all_short_token_sequences(spark, tmp_path):
    tokens = ["[", "]", "(", "-", "ft.", "é", "\n"]
    sequences = (
        seq for length in range(6) for seq in itertools.product(tokens, repeat=length)
    )
    data_dir = append_input_rows(
        tmp_path, hot_listings=[listed("p", 1, "".join(seq)) for seq in sequences]
    )
    assert_matches(
        title_parse(spark, data_dir), sql.build_statement("title_parse"), data_dir
    )


def test_title_tag_extracts_normalized_leading_tag(evaluate):
    expected = {
        "[ FRESH\tVideo ] a [b]": "fresh video",
        " [a]": "",
        "[open": "",
        "[]": "",
    }
    assert evaluate(titles.title_tag, "string", expected) == expected


def test_match_key_normalizes_only_case_and_ascii_whitespace(evaluate):
    expected = {
        " A\t\n\x0b\x0c\rB ": "a b",
        "ÉЖ": "éж",
        "a\xa0": "a\xa0",
        " \t": None,
        None: None,
    }
    assert evaluate(text.match_key, "string", expected) == expected


def test_csv_quote_detection_requires_escaped_inner_quotes(evaluate):
    def unquote_or_null(value):
        return when(text.is_csv_quoted(value), text.unquote(value))

    expected = {'"12"" Mix"': '12" Mix', '""""': '"', '"a\n"""""': 'a\n""'}
    expected |= dict.fromkeys(
        ['"plain"', '""', '"""', '"a"b"', '"a""" b"', 'a""b', None]
    )
    assert evaluate(unquote_or_null, "string", expected) == expected


def test_nearest_integer_rounds_half_away_from_zero(evaluate):
    expected = {2.5: 3, 3.5: 4, -2.5: -3, 0.49999999999999994: 0, -(2.0**63): -(2**63)}
    expected |= dict.fromkeys([2.0**63, 1e300, math.inf, math.nan, None])
    assert evaluate(numbers.nearest_integer, "double", expected) == expected


def test_utc_date_and_hour_ignore_session_time_zone(evaluate):
    end_of_day = datetime(2024, 4, 1, 23, 59, 59, 999_999, timezone.utc)
    pre_epoch = datetime(1969, 12, 31, 23, 30, tzinfo=timezone.utc)
    expected = {end_of_day: date(2024, 4, 1), pre_epoch: date(1969, 12, 31)}
    assert evaluate(dates.utc_date, "timestamp", expected) == expected
    hours = evaluate(
        lambda value: unix_seconds(dates.utc_hour(value)), "timestamp", [pre_epoch]
    )
    assert hours == {pre_epoch: -3600}


def test_long_payload_round_trips_as_single_line_base64(spark):
    fields = {"sub": 'ü"\n' * 100, "post_count": 7}
    df = make_dataframe(spark, {"sub": "string", "post_count": "bigint"}, [fields])
    payload = df.select(payloads.encode_payload(*fields)).first()[0]
    assert json.loads(base64.b64decode(payload, validate=True)) == fields


def test_decodes_only_standard_base64_encoded_utf8(evaluate):
    # Intentionally invalid payloads: truncated, unencoded, URL-safe and non-UTF-8.
    expected = {
        encode_payload({}): "{}",
        **dict.fromkeys(["e30", "{}", "-_-_", "/w==", "e=30", None]),
    }
    assert evaluate(payloads.payload_text, "string", expected) == expected


def test_json_document_must_be_exactly_one_object(spark):
    expected = {
        ' {"n": 1}\n': (True, 1),
        '{"n": "1"}': (True, None),
        '{"n": 1.0}': (True, None),
    }
    expected |= dict.fromkeys(
        ['{"n": 1', '{"n": 1} x', "{}{}", "{}]", "[{}]", ""], (False, None)
    )
    df = make_dataframe(
        spark, {"text": "string"}, [(document,) for document in expected]
    )
    parsed_df = payloads.with_json_object(df, "document", col("text"), {"n": None})
    result_df = parsed_df.select(
        "text", isnotnull("document"), payloads.json_integer("document", "$.n")
    )
    assert {row[0]: row[1:] for row in result_df.collect()} == expected
