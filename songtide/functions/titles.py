"""Parse the communities' title format: ``[TAG] Artist ft. Guest - Track [Genre] (Year)``.

Names are not trimmed, so they keep the spaces around the dash. Historical data stores them in
that form, and the catalog lookup normalises them anyway.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    instr,
    length,
    lower,
    regexp_extract,
    regexp_replace,
    substr,
    substring,
    substring_index,
    when,
)

from songtide.functions.text import match_key, normalise, null_if_empty

# Title markers: the artist/track separator, the discussion tag and the featured-artist credit.
SEPARATOR = "-"
DISCUSSION_TAG = "[discussion]"
GUEST_CREDIT = "ft."

# Matches a leading tag and the next character, or only the bracket if the tag is unclosed.
_LEADING_TAG_PATTERN = r"(?s)\A\[(?:[^\]]*+\].?)?"
# Matches a year or release note: from the last opening parenthesis to the end.
_REMARK_PATTERN = r"\([^(]*+\z"
# Matches a genre: from the character before the first opening bracket to the end.
_GENRE_PATTERN = r"(?s).\[.*"
_LAST_CHARACTER_PATTERN = r"(?s).\z"


def is_song_title(title: Column) -> Column:
    """Test whether the title contains the separator and is not tagged as a discussion."""
    prefix = lower(substring(title, 1, len(DISCUSSION_TAG)))
    return title.contains(SEPARATOR) & (prefix != DISCUSSION_TAG)


def extract_artist(title: Column) -> Column:
    """Extract the lead artist between the tag and the first dash, excluding featured artists."""
    tag_length = length(regexp_extract(title, _LEADING_TAG_PATTERN, 0))
    credits = substr(substring_index(title, SEPARATOR, 1), tag_length + 1)
    return null_if_empty(
        when(is_song_title(title), substring_index(credits, GUEST_CREDIT, 1))
    )


def extract_track(title: Column) -> Column:
    """Extract the track name after the first dash, stripping the release note and genre.

    If the name starts with a bracket, its last character is stripped instead of a genre.
    """
    suffix = substr(title, instr(title, SEPARATOR) + 1)
    name = regexp_replace(suffix, _REMARK_PATTERN, "")
    cleaned = when(
        suffix.startswith("["), regexp_replace(name, _LAST_CHARACTER_PATTERN, "")
    ).otherwise(regexp_replace(name, _GENRE_PATTERN, ""))
    return null_if_empty(when(is_song_title(title), cleaned))


def extract_artist_and_track(title: Column) -> dict[str, Column]:
    """Return the ``artist`` and ``track`` columns of a title, for use with ``withColumns``."""
    return {"artist": extract_artist(title), "track": extract_track(title)}


def title_tag(title: Column) -> Column:
    """Extract the normalised text in the title's leading brackets, or an empty string if absent."""
    return normalise(regexp_extract(title, r"\A\[([^\]]*+)\]", 1))


def extract_genre_tag(title: Column) -> Column:
    """Extract the normalised text in the first brackets after the first dash, or null if absent."""
    return match_key(regexp_extract(title, r"\A[^-]*+-[^\[]*+\[([^\]]*+)\]", 1))
