"""Control over how often an expensive expression is evaluated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns whose values later filters reuse.

    A filter on an ordinary derived column is pushed below it with the whole expression copied
    into every mention, which would parse a line or a document once per field. The output of a
    one-row generator cannot be inlined like that, and it stays inside whole-stage code generation.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return rows.select("*", inline(array(struct(*fields))))
