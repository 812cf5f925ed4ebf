"""Apply an operator's filtering or sampling decisions to documents, preserving their schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, to_json

from songtide.llm.corpus import text_or_empty
from songtide.operators.joins import join_lookup
from songtide.operators.ranking import first_per_group


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is marked ``kept`` in ``decisions``."""
    return _filter_by_decisions(_wrap_in_struct(docs), decisions, ["doc_id"]).select(
        "document.*"
    )


def filter_kept_texts(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows marked ``kept``, matched and deduplicated on ``doc_id`` and ``text_sha256``."""
    join_keys = ["doc_id", "text_sha256"]
    digest = sha2(text_or_empty("document.text"), 256)
    kept_docs = _filter_by_decisions(
        _wrap_in_struct(docs).withColumn("text_sha256", digest), decisions, join_keys
    )
    tiebreaker = to_json(col("document").dropFields("text"))
    return first_per_group(kept_docs, join_keys, [tiebreaker]).select("document.*")


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Emit each row ``copies`` times, as given by ``mix``. Copies keep the original ``doc_id``."""
    copy_counts = (
        mix.filter("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    )
    selected_docs = join_lookup(
        _wrap_in_struct(docs), copy_counts.hint("shuffle_hash"), ["doc_id"], "inner"
    )
    return selected_docs.selectExpr("document", "explode(sequence(1, copies))").select(
        "document.*"
    )


def _filter_by_decisions(
    wrapped_docs: DataFrame, decisions: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Semi-join to the ``kept`` decisions, using a hash join to avoid sorting the texts."""
    return wrapped_docs.join(
        decisions.filter("kept").hint("shuffle_hash"), join_keys, "left_semi"
    )


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("bigint(doc_id) AS doc_id", "struct(*) AS document")
