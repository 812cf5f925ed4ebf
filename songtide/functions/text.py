"""Helpers for cleaning and comparing names and titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    trim,
)

LETTER_PATTERN = r"[\p{L}\p{M}\p{N}]"
WORD_PATTERN = f"{LETTER_PATTERN}+"


def normalise(text: Column | str) -> Column:
    """Lowercase, trim and collapse ASCII whitespace, preserving accents and other whitespace."""
    return lower(trim(regexp_replace(text, r"[ \t-\r]+", " ")))


def match_key(name: Column | str) -> Column:
    """Normalise a name into a join key; blank names become null so that they never match."""
    return null_if_empty(normalise(name))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null, matching how they are read back from landed files."""
    return nullif(text, lit(""))


def single_line(text: Column | str) -> Column:
    """Replace tabs and line breaks with spaces so that the text is safe in an unquoted TSV field."""
    return regexp_replace(text, r"[\t\r\n]", " ")


def extract_distinct_words(text: Column | str) -> Column:
    """Tokenise text in any Unicode script into distinct lowercase words."""
    return array_distinct(regexp_extract_all(lower(text), lit(WORD_PATTERN), 0))


def is_csv_quoted(text: Column) -> Column:
    """Test whether the text is a quoted CSV field with at least one escaped double quote."""
    return coalesce(text.rlike(r'\A"[^"]*+(?:""[^"]*+)++"\z'), lit(False))


def unquote(text: Column) -> Column:
    """Strip the enclosing quotes and unescape doubled quotes."""
    inner = substring(text, lit(2), length(text) - 2)
    return replace(inner, lit('""'), lit('"'))
