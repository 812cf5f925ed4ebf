"""Corpus table readers and column expressions shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_count,
    shiftrightunsigned,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``pages`` table from a corpus directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")


def text_or_empty(column_name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(col(column_name).cast("string"), lit(""))


def select_valid_documents(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and ``extra_columns`` from rows with a non-null id."""
    return docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_columns,
    )


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def uniform(seed: int, *keys: Column | str) -> Column:
    """Return a pseudorandom number in the open interval (0, 1), deterministic across retries."""
    return (shiftrightunsigned(xxhash64(lit(seed), *keys), 12) + 0.5) / float(2**52)
