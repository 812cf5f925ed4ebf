"""Ranking and window operations that avoid sorting a large group in one task.

A window function sends each group to a single task. The operators here that take a ``scratch``
directory instead sort globally by group and order, which range-partitions a large group into
consecutive, evenly sized blocks. Only one summary row per block is then combined across the group.
Spark resamples the range boundaries for each query, so rows are saved with their block ids. Group
keys must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from songtide.sources.scratch import Scratch

Order = Sequence[Column | str]


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    n: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Spark also applies limits of up to 1,000 before the shuffle (a partial ``WindowGroupLimit``),
    so even a skewed group shuffles only ``n`` rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= n)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, group_cols, order_by, 1, "_first").drop("_first")


def top_overall(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the first ``n`` rows with a leading ``place`` rank; only these go to a single task."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_number.alias("place"), "*")


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    output_col: str,
    scratch: Scratch,
) -> DataFrame:
    """Add a 1-based row number within each group, for groups of any size."""
    block_keys = [*group_cols, "_block"]
    blocked = _sort_into_blocks(df, [*group_cols, *order_by], scratch)
    running_count = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy("_block")
    )
    offsets = (
        blocked.groupBy(*block_keys)
        .agg(count("*").alias("_rows"), F.max("_serial").alias("_last"))
        .select(*block_keys, (running_count - col("_last")).alias("_shift"))
    )
    return blocked.join(offsets, block_keys).selectExpr(
        *df.columns, f"_serial + _shift AS {output_col}"
    )


def with_running_total(
    df: DataFrame, order_by: Order, value_col: str, output_col: str, scratch: Scratch
) -> DataFrame:
    """Add the cumulative sum of ``value_col``, including the current row."""
    blocked = _sort_into_blocks(df, order_by, scratch)
    preceding_total = F.sum("_total").over(Window.orderBy("_block")) - col("_total")
    block_totals = blocked.groupBy("_block").agg(F.sum(value_col).alias("_total"))
    block_running_total = F.sum(value_col).over(
        Window.partitionBy("_block").orderBy("_serial")
    )
    with_offsets = blocked.join(
        block_totals.select("_block", preceding_total.alias("_before")), "_block"
    )
    return with_offsets.select(
        *df.columns, (col("_before") + block_running_total).alias(output_col)
    )


def with_previous_row(
    df: DataFrame,
    group_cols: Sequence[str],
    fields: Sequence[str],
    output_col: str,
    scratch: Scratch,
) -> DataFrame:
    """Add the previous row's ``fields`` as a struct; the fields also define the sort order."""
    block_keys = [*group_cols, "_block"]
    row_struct = struct(*fields)
    blocked = _sort_into_blocks(df, [*group_cols, *fields], scratch)
    previous_block_last = lag("_last").over(
        Window.partitionBy(*group_cols).orderBy("_block")
    )
    # Only a group that spans a block boundary carries a row over, so there is at most one per block.
    boundary_rows = (
        blocked.groupBy(*block_keys)
        .agg(F.max(row_struct).alias("_last"))
        .select(*block_keys, previous_block_last.alias("_handover"))
        .filter("_handover IS NOT NULL")
    )
    previous_row = lag(row_struct).over(
        Window.partitionBy(*block_keys).orderBy("_serial")
    )
    return blocked.join(broadcast(boundary_rows), block_keys, "left").select(
        *df.columns, coalesce(previous_row, "_handover").alias(output_col)
    )


def _sort_into_blocks(df: DataFrame, order_by: Order, scratch: Scratch) -> DataFrame:
    """Sort and save rows with a ``_block`` id and a ``_serial`` that is consecutive within it."""
    block_cols = {
        "_block": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    return scratch.save(df.orderBy(*order_by).withColumns(block_cols))
