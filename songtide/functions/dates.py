"""Date helpers. All dates are in UTC, regardless of the session time zone."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    floor,
    lit,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400

# The dates to select; None means all dates.
Days = Collection[date] | None


def day_range(start_date: date, end_date: date) -> list[date]:
    """Return the dates from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def is_on_days(column_name: str, days: Days) -> Column:
    """Test whether a date column is in ``days``, using literals to allow partition pruning."""
    if not days:
        return lit(days is None)
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(days))
    return expr(f"{column_name} IN ({literals})")


def is_in_date_range(column_name: str, start_date: date, end_date: date) -> Column:
    """Test whether a timestamp column is in the inclusive date range, allowing predicate pushdown."""
    start = datetime.combine(start_date, time(), timezone.utc)
    end = datetime.combine(end_date + timedelta(days=1), time(), timezone.utc)
    return (col(column_name) >= start) & (col(column_name) < end)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return timestamp_seconds(floor(unix_seconds(instant) / 3600) * 3600)


def utc_instant(day: Column | str, time_of_day: time) -> Column:
    """Combine a date and a UTC time of day into a timestamp."""
    seconds = time_of_day.hour * 3600 + time_of_day.minute * 60 + time_of_day.second
    return timestamp_seconds(unix_date(day).cast("bigint") * SECONDS_PER_DAY + seconds)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")
