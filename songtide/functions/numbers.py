"""Numeric conversions that follow the warehouse's conventions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, expr, greatest, lit, log1p, struct, when

_BIGINT_BOUND = 2.0**63


def finite_sql(value: str) -> str:
    """Build a SQL predicate that is true for finite numbers; Spark orders NaN above infinity."""
    return f"abs(double({value})) < double('Infinity')"


def all_finite(*names: str) -> Column:
    """Test that none of the named columns is null, NaN or infinite."""
    return expr(f"coalesce({' AND '.join(map(finite_sql, names))}, false)")


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values in a column with null so that aggregates skip them."""
    return expr(f"IF({finite_sql(name)}, {name}, NULL)")


def nearest_integer(value: Column) -> Column:
    """Round to the nearest bigint, with ties away from zero; return null on 64-bit overflow."""
    in_range = (value >= -_BIGINT_BOUND) & (value < _BIGINT_BOUND)
    return when(in_range, F.round(value).cast("bigint"))


def round_to_seconds(milliseconds: Column) -> Column:
    """Convert a duration in milliseconds to the nearest whole second."""
    return nearest_integer(milliseconds / 1000)


def log_score(score: Column) -> Column:
    """Log-transform vote scores to make them roughly normal, clipping negative scores to 0."""
    return log1p(greatest(score, lit(0)))


def descending_sort_key(value: Column) -> Column:
    """Build a key that sorts integers descending with nulls last, for use in ``min(struct)``."""
    return struct(value.isNull().alias("missing"), bitwise_not(value).alias("inverted"))
