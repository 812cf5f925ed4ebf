"""A title parser trained on past catalog matches, replacing the hand-written rules.

A title is tokenised into words and single non-word characters. Its shape is the title with every
word except a few keywords replaced by a placeholder, e.g. ``[fresh] W ft. W - W W (9)``. A
classifier scores each gap between the tokens of a shape as the start or end of the artist or track,
and the top-scoring gaps delimit the two names. Many titles share a shape, which is scored only once.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    count_distinct,
    desc,
    explode,
    expr,
    left,
    lit,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    struct,
    when,
)

from songtide.functions.text import (
    LETTER_PATTERN,
    WORD_PATTERN,
    normalise,
    extract_distinct_words,
)
from songtide.models.classifier import CueClassifier
from songtide.models.storage import load_parameters, save_parameters
from songtide.operators.joins import join_lookup
from songtide.operators.projection import with_columns_no_pushdown

log = logging.getLogger(__name__)

BOUNDARY_LABELS = {"artist_start": 1, "artist_end": 2, "track_start": 3, "track_end": 4}

# Token windows used as features for a gap, as (tokens before, tokens after).
_CONTEXT_WINDOWS = [
    (1, 0),
    (0, 1),
    (2, 0),
    (0, 2),
    (3, 0),
    (0, 3),
    (1, 1),
    (2, 2),
    (0, 5),
    (4, 1),
]
_REGULARISATION = 1.0


def build_title_examples(master: DataFrame) -> DataFrame:
    """Build one labelled example per post whose title contains its matched artist and track."""
    normalised_fields = struct(
        normalise("title").alias("title"),
        normalise("artist_name").alias("true_artist"),
        normalise("track_name").alias("true_track"),
    )
    title_contains_names = " AND ".join(
        f"example.{name} != '' AND contains(example.title, example.{name})"
        for name in ("true_artist", "true_track")
    )
    return (
        with_columns_no_pushdown(
            master, example=when(col("is_found"), normalised_fields)
        )
        .groupBy("post_id")
        .agg(
            F.min("_meta_dt").alias("first_dt"),
            expr(f"min(IF({title_contains_names}, example, NULL)) AS example"),
        )
        .filter("example IS NOT NULL")
        .select("post_id", "first_dt", "example.*")
    )


@dataclass(frozen=True)
class TitleParser:
    """A trained parser: the keywords kept in shapes, the token lookback and the gap classifier."""

    keywords: list[str]
    lookback: int
    classifier: CueClassifier

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        keyword_count: int = 32,
        lookback: int = 12,
        num_features: int = 2**14,
    ) -> TitleParser:
        """Train a parser on the output of ``build_title_examples``.

        Shapes keep ``keyword_count`` keywords. The ``lookback`` tokens before each gap (at least
        four) are searched for the last punctuation mark or keyword. Gap features are hashed into
        ``num_features`` coefficients.
        """
        if lookback < max(before for before, _ in _CONTEXT_WINDOWS):
            raise ValueError("the lookback is shorter than a gap's context")
        keywords = _select_keywords(examples, keyword_count)
        char_offsets = examples.selectExpr(
            "title",
            "instr(title, true_artist) - 1 AS artist_start",
            "artist_start + length(true_artist) AS artist_end",
            # For a self-titled track, use the second occurrence of the name.
            "locate(true_track, title, artist_end + 1) AS later_mention",
            "IF(later_mention > 0, later_mention, instr(title, true_track)) - 1 AS track_start",
            "track_start + length(true_track) AS track_end",
        )
        boundaries = [
            size(_tokenize(left("title", name))).alias(name) for name in BOUNDARY_LABELS
        ]
        shapes = char_offsets.groupBy(_title_shape(keywords), *boundaries).count()
        when_clauses = " ".join(
            f"WHEN {name} THEN {label}" for name, label in BOUNDARY_LABELS.items()
        )
        labelled_gaps = (
            _extract_gap_features(shapes, lookback)
            .groupBy("cues", expr(f"CASE gap {when_clauses} ELSE 0 END AS label"))
            .agg(F.sum("count").alias("weight"))
        )
        return cls(
            keywords,
            lookback,
            CueClassifier.fit(labelled_gaps, _REGULARISATION, num_features),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TitleParser:
        """Load a saved parser from a directory."""
        params = load_parameters(spark, f"{path}/shapes")
        return cls(
            params["keywords"], params["lookback"], CueClassifier.load(spark, path)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the parser to a new directory."""
        params = {"keywords": self.keywords, "lookback": self.lookback}
        save_parameters(spark, f"{path}/shapes", params)
        self.classifier.save(spark, path)

    def parse(self, posts: DataFrame) -> DataFrame:
        """Add the ``artist`` and ``track`` parsed from the normalised ``title``, null if not found."""
        with_shapes = posts.select("*", _title_shape(self.keywords)).withColumn(
            "digest", sha2("shape", 256)
        )
        gaps = _extract_gap_features(
            with_shapes.select("digest", "shape").distinct(), self.lookback
        )
        boundaries = (
            self.classifier.with_probabilities(gaps, BOUNDARY_LABELS)
            .groupBy("digest")
            .agg(
                *[
                    expr(f"max_by(gap, struct({name}, -gap)) AS {name}")
                    for name in BOUNDARY_LABELS
                ]
            )
        )
        name_exprs = [
            f"IF({name}_end > {name}_start, array_join(slice(tokens, {name}_start + 1, "
            f"{name}_end - {name}_start), ''), NULL) AS {name}"
            for name in ("artist", "track")
        ]
        with_tokens = join_lookup(with_shapes, boundaries, ["digest"]).withColumn(
            "tokens", _tokenize("title")
        )
        return with_tokens.selectExpr(*posts.columns, *name_exprs)


def parse_accuracy(parsed: DataFrame) -> float | None:
    """Return the fraction of parsed examples in which both artist and track are correct."""
    is_correct = "artist <=> true_artist AND track <=> true_track"
    accuracy = parsed.selectExpr(f"avg(int({is_correct}))").first()[0]
    log.info("learned title parser: accuracy %s", accuracy)
    return accuracy


def _select_keywords(examples: DataFrame, count: int) -> list[str]:
    """Return the words that occur with the most artists, and so are unlikely to be part of a name."""
    ranked = (
        examples.select(
            "true_artist", explode(extract_distinct_words("title")).alias("word")
        )
        .filter("word NOT RLIKE '^[0-9]'")
        .groupBy("word")
        .agg(count_distinct("true_artist").alias("artists"))
        .orderBy(desc("artists"), "word")
    )
    return [row.word for row in ranked.take(count)]


def _tokenize(text: Column | str) -> Column:
    return regexp_extract_all(text, lit(f"(?s){WORD_PATTERN}|."), 0)


def _title_shape(keywords: list[str]) -> Column:
    word_start = f"(?<!{LETTER_PATTERN})"
    keyword_pattern = f"(?:{'|'.join(['9', *keywords])})(?!{LETTER_PATTERN})"
    numbers_masked = regexp_replace("title", f"{word_start}[0-9]{LETTER_PATTERN}*", "9")
    return regexp_replace(
        numbers_masked, f"{word_start}(?!{keyword_pattern}){WORD_PATTERN}", "W"
    ).alias("shape")


def _extract_gap_features(shapes: DataFrame, lookback: int) -> DataFrame:
    """Return one row per ``gap`` (token offset) in each shape, with its features in ``cues``."""

    def context_window(before: int, after: int) -> str:
        return f"slice(padded, gap + {lookback + 1 - before}, {before + after})"

    last_marker = f"regexp_extract(array_join({context_window(lookback, 0)}, ''), '([^W9 ]++)[W9 ]*+$')"
    features = [
        f"concat_ws('|', 'mark', {last_marker}, {context_window(1, after)})"
        for after in (0, 1)
    ]
    for before, after in _CONTEXT_WINDOWS:
        features.append(
            f"concat_ws('|', '{before}', string(gap > dash), {context_window(before, after)})"
        )
    up_to_dash = regexp_replace("shape", r"(?s)\p{Z}\p{Pd}.*", "")
    padded_shapes = with_columns_no_pushdown(
        shapes,
        padded=concat(array_repeat(lit(""), lookback), _tokenize("shape")),
        dash=size(_tokenize(up_to_dash)),
    )
    gaps = padded_shapes.selectExpr(
        "*", f"explode(sequence(0, size(padded) - {lookback})) AS gap"
    )
    return gaps.selectExpr(
        *shapes.columns, "gap", f"array({', '.join(features)}) AS cues"
    )
