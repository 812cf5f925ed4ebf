"""Splitting history in time, so that a model is tested on posts that came after its training."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# Predictions are given to this many decimals. Further ones depend on the order in which a cluster
# happened to add up partial sums.
DECIMALS = 4


def split_by_first_date(
    posts: DataFrame, test_from: date
) -> tuple[DataFrame, DataFrame]:
    """The posts whose ``first_dt`` is before a day, for training, and the others, for testing."""
    is_test = col("first_dt") >= test_from
    return posts.filter(~is_test), posts.filter(is_test)
