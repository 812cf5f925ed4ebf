"""Token-based catalog search for titles that do not follow the naming convention.

Words are weighted by inverse document frequency (IDF) across the catalog's names. A song matches if
the title contains a minimum share of the weight of both its artist and track names, in any order.

A matching title must contain at least one of the rarest words (the keywords) of each name. Songs
are indexed by every (artist keyword, track keyword) pair, and these pairs serve as blocking keys
for the join with titles. A common word such as "the" or a prolific artist's name therefore
generates no candidates on its own, and there is no loss of recall.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    desc_nulls_last,
    explode,
    expr,
    lit,
    log1p,
    monotonically_increasing_id,
)

from songtide.catalog.lookup import SONG_KEY, select_preferred_releases
from songtide.functions.text import extract_distinct_words
from songtide.operators.joins import join_lookup
from songtide.operators.ranking import first_per_group, top_per_group
from songtide.sources.scratch import Scratch, materialise

MIN_SHARE = 0.4

# Weights are scaled to integers so that sums are deterministic regardless of aggregation order.
_WEIGHT_SCALE = 1_000_000

# Tests whether the matched share of a name's weight meets the threshold.
MatchPredicate = Callable[[Column], Column]


def get_unmatched_titles(master: DataFrame) -> DataFrame:
    """Return the distinct titles for which no post was ever matched to the catalog."""
    titles = master.groupBy("title").agg(bool_or("is_found").alias("was_found"))
    return titles.filter("NOT was_found").select("title")


def search(
    titles: DataFrame, tracks: DataFrame, count: int = 3, min_share: float = MIN_SHARE
) -> DataFrame:
    """Return the top hits for each of the distinct ``title`` values, omitting titles with no hit.

    ``relevance`` is the matched weight times its share of the song's total weight, so it favours
    songs that match much of the title and have few unmatched words. ``coverage`` is the fraction
    of the distinct words in the artist and track names that appear in the title.
    """
    if not 0 < min_share <= 1:
        raise ValueError("the share must be above 0 and at most 1")
    order = [desc("relevance"), desc_nulls_last("popularity"), "track_id"]
    with Scratch(tracks.sparkSession) as scratch:
        queries = scratch.save(_build_queries(titles))
        hits = _find_hits(
            queries, tracks, lambda share: share >= min_share, True, scratch
        )
        top_hits = top_per_group(hits, ["query"], order, count).join(queries, "query")
        return materialise(
            top_hits.select("title", "place", "track_id", "relevance", "coverage")
        )


def match_by_coverage(titles: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return each title's highest-``coverage`` song, requiring over half of each name to match.

    This is stricter than ``search`` because the matches are stored without manual review.
    """
    order = [
        desc("coverage"),
        desc("relevance"),
        desc_nulls_last("popularity"),
        "track_id",
    ]
    with Scratch(tracks.sparkSession) as scratch:
        queries = scratch.save(_build_queries(titles))
        hits = _find_hits(queries, tracks, lambda share: share > 0.5, False, scratch)
        best_hits = first_per_group(hits, ["query"], order).join(queries, "query")
        return materialise(best_hits.select("title", "track_id", "coverage"))


def _build_queries(titles: DataFrame) -> DataFrame:
    return titles.select(monotonically_increasing_id().alias("query"), "title")


def _build_term_index(
    songs: DataFrame, meets_threshold: MatchPredicate, use_idf: bool
) -> DataFrame:
    """Index each ``word`` of the artist and track names with its ``weight`` and the name's ``total``.

    ``portion`` is the word's contribution to ``distinct_words``: 1, or 0.5 if it is in both names.
    """
    names = songs.unpivot(["track_id", "popularity"], SONG_KEY, "field", "name")
    terms = names.withColumn("word", explode(extract_distinct_words("name"))).drop(
        "name"
    )
    raw_weight = log1p(songs.count() / F.count("*")) if use_idf else lit(1)
    weight = F.round(_WEIGHT_SCALE * raw_weight).cast("bigint").alias("weight")
    vocabulary = terms.groupBy("word").agg(F.count("*").alias("uses"), weight)
    name_window = Window.partitionBy("track_id", "field")
    cumulative_weight = F.sum("weight").over(name_window.orderBy(desc("uses"), "word"))
    return (
        join_lookup(terms, vocabulary, ["word"], "inner")
        .repartition("track_id")
        .withColumn("total", F.sum("weight").over(name_window))
        .withColumn("is_key", meets_threshold(cumulative_weight / col("total")))
        .withColumn(
            "portion", 1 / F.count("*").over(Window.partitionBy("track_id", "word"))
        )
        .withColumn(
            "distinct_words", F.sum("portion").over(Window.partitionBy("track_id"))
        )
        .drop("uses")
    )


def _find_candidates(query_terms: DataFrame, terms: DataFrame) -> DataFrame:
    """Return one row for each keyword pair shared by a ``query`` and a ``track_id``."""

    def build_pairs(keywords: DataFrame, id_column: str) -> DataFrame:
        word_lists = [
            expr(f"collect_list(IF(field = '{name}', word, NULL))") for name in SONG_KEY
        ]
        pairs = keywords.groupBy(id_column).agg(*word_lists).toDF(id_column, *SONG_KEY)
        for name in SONG_KEY:
            pairs = pairs.withColumn(name, explode(name))
        return pairs

    song_keywords = terms.filter("is_key")
    query_keywords = join_lookup(
        query_terms, song_keywords.select("word", "field").distinct(), ["word"], "inner"
    )
    return (
        build_pairs(query_keywords, "query")
        .join(build_pairs(song_keywords, "track_id"), SONG_KEY)
        .drop(*SONG_KEY)
    )


def _find_hits(
    queries: DataFrame,
    tracks: DataFrame,
    meets_threshold: MatchPredicate,
    use_idf: bool,
    scratch: Scratch,
) -> DataFrame:
    """Score the candidates for each ``query`` and keep those where both names meet the threshold."""
    terms = scratch.save(
        _build_term_index(
            scratch.save(select_preferred_releases(tracks)), meets_threshold, use_idf
        )
    )
    query_terms = queries.select(
        "query", explode(extract_distinct_words("title")).alias("word")
    )
    matched = [
        expr(f"sum(weight) FILTER (WHERE field = '{field}')") for field in SONG_KEY
    ]
    totals = [
        expr(f"max(total) FILTER (WHERE field = '{field}')") for field in SONG_KEY
    ]
    return (
        _find_candidates(query_terms, terms)
        .distinct()
        .join(terms, "track_id")
        .join(query_terms, ["query", "word"], "left_semi")
        .groupBy("query", "track_id", "popularity")
        .agg(
            (
                meets_threshold(matched[0] / totals[0])
                & meets_threshold(matched[1] / totals[1])
            ).alias("is_hit"),
            (F.sum("portion") / F.max("distinct_words")).alias("coverage"),
            (sum(matched) / _WEIGHT_SCALE * (sum(matched) / sum(totals))).alias(
                "relevance"
            ),
        )
        .filter("is_hit")
    )
