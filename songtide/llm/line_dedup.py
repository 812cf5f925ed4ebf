"""Exact and fuzzy line-level deduplication across a corpus, using built-in Spark functions."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_position,
    call_function,
    ceil,
    char,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    levenshtein,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_replace,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from songtide.llm.buckets import cluster_bucket_members, with_pair_attribute
from songtide.llm.components import connected_components, with_component
from songtide.llm.corpus import select_valid_documents
from songtide.llm.hamming import BITS, BlockTables, distance
from songtide.llm.probing import find_close_fingerprints
from songtide.operators.joins import (
    join_lookup,
    semi_join,
    anti_join,
    split_by_bloom_filter,
)
from songtide.operators.projection import with_columns_no_pushdown
from songtide.session import default_setting
from songtide.sources.scratch import Scratch, materialise

# ASCII and Latin-1 control characters and punctuation, plus Unicode's General Punctuation block.
# Characters are listed singly because Java regex looks those up in a table but tests ranges in turn.
_LATIN_PUNCTUATION = "".join(
    rf"\x{code:02X}"
    for code in range(0xC0)
    if code != 0x20 and not bytes([code]).isalnum()
)
_PUNCTUATION = rf"{_LATIN_PUNCTUATION}\u2000-\u206F"

# ``variant`` is a hash of the text, which distinguishes documents that share an id.
_DOCUMENT_KEY = ["doc_id", "variant"]
_OCCURRENCE_KEY = [*_DOCUMENT_KEY, "line"]
# A normalised line is identified by two hashes and its length.
_LINE_KEY = ["digest", "fingerprint", "length"]
# Normalising at most triples a line's bytes, so below this size SimHash vote sums fit in 15 bits.
_SHORT_BYTES = 2**13
# Words per row in the SimHash aggregation. Updating a sum costs far more than computing a vote.
_VOTERS = 4
_PIECE_CHARACTERS = 400
_LONG_CHARACTERS = 4 * _PIECE_CHARACTERS
# Each word in a chunk is encoded as one character, and codes up to this value take a single byte.
_PIECE_WORDS = 127
_SKIPPED_WORDS = 16
# Unrelated texts usually need more than this many edits per character.
_UNRELATED_THRESHOLD = 0.6
# Up to this many fingerprints, pairing a group with itself is cheaper than tiling it separately.
_SMALL_GROUP_SIZE = 32
# Minimum number of core lines for a bucket to count as dense.
_CORE_LINES = 4


@dataclass(frozen=True)
class FuzzyLineConfig:
    """Thresholds for matching two distinct normalised lines as near-duplicates.

    Lines match if their SimHashes differ in at most ``max_distance`` bits and their similarity,
    ``1 - edit distance / longer length``, is at least ``min_similarity``. Matching lines always end
    up in the same component. The ``tables`` only cluster large groups of near-duplicates early and
    do not affect the result. Changing one word flips more SimHash bits in a short line than in a
    long one, so short near-duplicates exceed ``max_distance`` more often.
    """

    tables: BlockTables = BlockTables(radius=3, blocks=5)
    max_distance: int = 10
    min_similarity: float = 0.8

    def __post_init__(self) -> None:
        if self.max_distance < self.tables.radius or not 0 <= self.min_similarity <= 1:
            raise ValueError(
                "need max_distance >= the tables' radius, and a similarity in 0 to 1"
            )


def dedup_lines(
    docs: DataFrame, config: FuzzyLineConfig = FuzzyLineConfig()
) -> DataFrame:
    """Remove duplicate and near-duplicate lines across a corpus.

    Returns ``doc_id``, the cleaned ``text``, ``n_lines`` and ``removed_lines`` for each row.

    Lines are split on line feeds, numbered from 0, and normalised to lowercase words without
    punctuation. In each connected component of equal or matching lines, the first occurrence by id
    and line number is kept. Lines without words are always kept, and long lines are never
    truncated. Rows with the same id and text count as one document and get the same result.
    """
    docs = select_valid_documents(docs).withColumn("variant", xxhash64("text"))
    with Scratch(docs.sparkSession) as scratch:
        # The vote sums cannot overflow, and ANSI overflow checks would cost more than the additions.
        with default_setting(docs.sparkSession, "spark.sql.ansi.enabled", "false"):
            occurrences = scratch.save(_fingerprint_lines(docs))
        lines = scratch.save(_aggregate_distinct_lines(occurrences))
        components = _merge_components(
            _cluster_dense_buckets(lines, docs, config, scratch),
            lines,
            docs,
            config,
            scratch,
        )
        duplicates = materialise(
            _find_duplicate_occurrences(occurrences, lines, components, scratch)
        )
    return _remove_lines(docs, duplicates)


def is_edit_similar(left: Column, right: Column, min_similarity: float) -> Column:
    """Return whether ``1 - edit distance / longer length`` is at least ``min_similarity``.

    Spark's Levenshtein distance is quadratic, so upper bounds are tried first, starting with the
    cheapest: positional word substitution, then greedy alignment. Next, the common prefix and
    suffix words are stripped, and long remainders are compared in chunks of words and characters.
    The last shortcut is a lower bound: dropping the same number of trailing characters from both
    texts never increases their distance, and unrelated prefixes alone exceed the edit limit. The
    result is exact in every case.
    """
    lengths = F.length(left), F.length(right)
    max_edits = _max_edit_distance(lengths, min_similarity)

    def prefixes_exceed_limit(left_text: Column, right_text: Column) -> Column:
        prefix_length = ceil((max_edits + 4) / _UNRELATED_THRESHOLD)
        suffix_length = (
            greatest(F.length(left_text), F.length(right_text)) - prefix_length
        )
        prefixes = [
            F.left(text, (F.length(text) - suffix_length).cast("int"))
            for text in (left_text, right_text)
        ]
        return when(
            2 * suffix_length > prefix_length, levenshtein(*prefixes) > max_edits
        )

    def chars_within_limit(both: Column) -> Column:
        left_text, right_text = both[0], both[1]
        chunked_cost = _piecewise_cost(
            left_text, right_text, levenshtein, _PIECE_CHARACTERS, F.length, substring
        )
        # With a threshold, Spark computes only a diagonal band and returns -1 for too many edits.
        edits = call_function(
            "levenshtein", left_text, right_text, max_edits.cast("int")
        )
        is_long = F.length(left_text) > _LONG_CHARACTERS
        return (
            when(is_long & (chunked_cost <= max_edits), True)
            .when(prefixes_exceed_limit(left_text, right_text), False)
            .otherwise(edits >= 0)
        )

    def words_within_limit(both: Column) -> Column:
        word_cost = _piecewise_cost(
            both[0], both[1], _word_edit_cost, _PIECE_WORDS, size, F.slice
        )
        texts = transform(both, lambda words: concat_ws(" ", words, lit("")))
        return (
            when(_positional_edit_cost(both[0], both[1]) <= max_edits, True)
            .when((size(both[0]) > _PIECE_WORDS) & (word_cost <= max_edits), True)
            .otherwise(_bind_once(texts, chars_within_limit))
        )

    def lines_within_limit(both: Column) -> Column:
        stripped_within_limit = _bind_once(
            _bind_once(_strip_prefix_and_reverse(both), _strip_prefix_and_reverse),
            words_within_limit,
        )
        return (
            when(_positional_edit_cost(both[0], both[1]) <= max_edits, True)
            .when(_greedy_alignment_cost(both[0], both[1]) <= max_edits, True)
            .otherwise(stripped_within_limit)
        )

    words = array(split(left, " "), split(right, " "))
    lengths_compatible = F.abs(lengths[0] - lengths[1]) <= max_edits
    return when(lengths_compatible, _bind_once(words, lines_within_limit)).otherwise(
        False
    )


def _aggregate_distinct_lines(occurrences: DataFrame) -> DataFrame:
    """Return each distinct line with its count (``uses``), ``first`` occurrence and ``node`` id.

    The ids are non-deterministic, so the caller must save the result.
    """
    first_occurrence = F.min(struct(*_OCCURRENCE_KEY)).alias("first")
    lines = occurrences.groupBy(*_LINE_KEY).agg(
        count("*").alias("uses"), first_occurrence
    )
    return lines.withColumn("node", monotonically_increasing_id())


def _cluster_dense_buckets(
    lines: DataFrame, docs: DataFrame, config: FuzzyLineConfig, scratch: Scratch
) -> DataFrame:
    """Return the connected components of matching lines within the tables' dense buckets."""
    members = scratch.save(_find_dense_bucket_members(lines, config, scratch))
    member_lines = scratch.save(semi_join(lines, members, ["node"]))
    texts = scratch.save(
        _fetch_normalised_lines(
            member_lines,
            split_by_bloom_filter(
                docs, member_lines.select("first.*"), ["doc_id"]
            ).candidates,
        )
    )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        candidates = pairs.filter(_is_candidate_pair(config)).distinct()
        node_pairs = candidates.selectExpr(
            "a AS one", "b AS other", "a.node AS a", "b.node AS b"
        )
        return _filter_similar_pairs(
            scratch.save(node_pairs), texts, config
        ).selectExpr("one AS a", "other AS b")

    members = members.selectExpr("bucket", "struct(node, fingerprint, length) AS node")
    components = cluster_bucket_members(members, verify_pairs, scratch)
    return scratch.save(
        components.selectExpr("node.node", "component.node AS component")
    )


def _find_dense_bucket_members(
    lines: DataFrame, config: FuzzyLineConfig, scratch: Scratch
) -> DataFrame:
    """Return one row for each line and each dense ``bucket`` it belongs to.

    A large cluster has a core of lines that produces an oversized bucket in any table. Only the
    first and last tables are therefore counted, and the core lines found there identify the dense
    buckets in all tables.
    """

    def find_bucket_members(
        counted_lines: DataFrame, buckets: Column, min_count: int
    ) -> DataFrame:
        bucket_sizes = counted_lines.select(buckets).groupBy("bucket").count()
        dense_buckets = scratch.save(
            bucket_sizes.filter(col("count") >= min_count).select("bucket")
        )
        entries = lines.select(buckets, "node", "fingerprint", "length")
        return entries.join(dense_buckets, "bucket", "left_semi")

    keys = config.tables.keys(col("fingerprint"))
    first_and_last_buckets = explode(array(keys[0], *keys[1:][-1:])).alias("bucket")
    core_lines = (
        find_bucket_members(lines, first_and_last_buckets, _SMALL_GROUP_SIZE + 1)
        .drop("bucket")
        .distinct()
    )
    return find_bucket_members(
        core_lines, config.tables.buckets(col("fingerprint")), _CORE_LINES
    )


def _merge_components(
    components: DataFrame,
    lines: DataFrame,
    docs: DataFrame,
    config: FuzzyLineConfig,
    scratch: Scratch,
) -> DataFrame:
    """Merge components using all matches within ``max_distance``, even those sharing no bucket.

    Each component first verifies only its closest pair with its lowest-id neighbour. This connects
    a small group through one member and attaches outliers to their cluster, so their many other
    pairs can skip the edit distance check.
    """
    pairs = scratch.save(
        _find_cross_component_pairs(components, lines, config, scratch)
    )
    if pairs.isEmpty():
        return components
    endpoints = (
        pairs.selectExpr("explode(array(a, b)) AS node").distinct().hint("shuffle_hash")
    )
    texts = scratch.save(
        _fetch_normalised_lines(lines.join(endpoints, "node", "left_semi"), docs)
    )

    def verify_and_merge(current: DataFrame, candidates: DataFrame) -> DataFrame:
        edges = scratch.save(_filter_similar_pairs(candidates, texts, config))
        return (
            current
            if edges.isEmpty()
            else connected_components(edges.union(current), scratch)
        )

    bidirectional_expr = (
        "stack(2, a_component, b_component, b_component, a_component) AS (side, other)"
    )
    directed_pairs = pairs.selectExpr("a", "b", "apart", bidirectional_expr)
    closest_pairs = directed_pairs.groupBy("side").agg(
        F.min(struct("other", "apart", "a", "b")).alias("pair")
    )
    closest_pairs = scratch.save(closest_pairs.select("pair.a", "pair.b").distinct())
    components = verify_and_merge(components, closest_pairs)
    labels = with_component(texts.select("node"), components.hint("shuffle_hash"))
    remaining_pairs = with_pair_attribute(
        pairs.select("a", "b"), labels.hint("shuffle_hash"), "component"
    )
    remaining_pairs = remaining_pairs.filter("a_component != b_component").select(
        "a", "b"
    )
    return verify_and_merge(
        components, scratch.save(anti_join(remaining_pairs, closest_pairs, ["a", "b"]))
    )


def _find_cross_component_pairs(
    components: DataFrame, lines: DataFrame, config: FuzzyLineConfig, scratch: Scratch
) -> DataFrame:
    """Return all candidate pairs ``a``, ``b`` whose ``a_component`` and ``b_component`` differ."""
    large_components = (
        components.groupBy("component")
        .count()
        .filter(col("count") >= _SMALL_GROUP_SIZE)
    )
    cluster_ids = large_components.selectExpr("component", "component AS crowd")
    roots = cluster_ids.selectExpr("component AS node", "component", "crowd")
    labels = scratch.save(
        join_lookup(components, cluster_ids, ["component"]).unionByName(roots)
    )
    nodes = with_component(lines.select("node", "fingerprint", "length"), labels)
    common_cluster_expr = "if(count(crowd) = count(*) AND min(crowd) = max(crowd), min(crowd), NULL) AS crowd"
    fingerprint_stats = nodes.groupBy("fingerprint").agg(
        expr(common_cluster_expr),
        count("*").alias("lines"),
        _length_band(F.min("length"), config.min_similarity).alias("lowest"),
        _length_band(F.max("length"), config.min_similarity).alias("highest"),
    )
    fingerprint_stats = scratch.save(fingerprint_stats)
    points = fingerprint_stats.selectExpr(
        "fingerprint", "crowd", "explode(sequence(lowest, highest)) AS band"
    )
    # Larger groups sharing a fingerprint form dense buckets, so their matches are already known.
    shared_fingerprints = fingerprint_stats.filter(
        col("lines").between(2, _SMALL_GROUP_SIZE)
    )
    pairs = find_close_fingerprints(points, config.max_distance, scratch)
    pairs = pairs.union(
        shared_fingerprints.selectExpr("fingerprint AS a", "fingerprint AS b")
    )
    for side in "ab":
        pairs = pairs.withColumnRenamed(side, "fingerprint").hint("shuffle_hash")
        line = struct("node", "fingerprint", "length", "component")
        pairs = pairs.join(nodes, "fingerprint").withColumn(side, line).select("a", "b")
    is_cross_component = "a.component != b.component AND (a.fingerprint != b.fingerprint OR a.node < b.node)"
    return pairs.filter(expr(is_cross_component) & _is_candidate_pair(config)).select(
        *[col(f"{side}.node").alias(side) for side in "ab"],
        *[col(f"{side}.component").alias(f"{side}_component") for side in "ab"],
        distance(col("a.fingerprint"), col("b.fingerprint")).alias("apart"),
    )


def _length_band(length: Column, min_similarity: float) -> Column:
    """Bin lengths so that any two that could reach ``min_similarity`` are at most one band apart."""
    if not min_similarity:
        return lit(0)
    # A small tolerance stops rounding errors from separating borderline lengths.
    return floor(log(length) / math.log(max(1.0001 / min_similarity, 1.1))).cast("int")


def _is_candidate_pair(config: FuzzyLineConfig) -> Column:
    """Return whether lines ``a`` and ``b`` pass the Hamming distance and length filters."""
    hamming_distance = distance(col("a.fingerprint"), col("b.fingerprint"))
    lengths = col("a.length"), col("b.length")
    lengths_compatible = F.abs(lengths[0] - lengths[1]) <= _max_edit_distance(
        lengths, config.min_similarity
    )
    return (hamming_distance <= config.max_distance) & lengths_compatible


def _filter_similar_pairs(
    pairs: DataFrame, texts: DataFrame, config: FuzzyLineConfig
) -> DataFrame:
    """Keep the pairs whose nodes ``a`` and ``b`` have texts that reach ``min_similarity``."""
    is_similar = is_edit_similar(col("a_text"), col("b_text"), config.min_similarity)
    pairs_with_text = with_pair_attribute(pairs, texts.hint("shuffle_hash"), "text")
    return pairs_with_text.filter(is_similar).select(*pairs.columns)


def _max_edit_distance(lengths: tuple[Column, Column], min_similarity: float) -> Column:
    return floor(greatest(*lengths) * (1 - min_similarity) + 1e-9)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating it once however often ``func`` references it."""
    return transform(array(value), func)[0]


def _strip_prefix_and_reverse(both: Column) -> Column:
    """Strip the common prefix from two word arrays and reverse the remainders."""
    matches = zip_with(both[0], both[1], lambda a, b: a.eqNullSafe(b))

    def reverse_suffixes(start: Column) -> Column:
        return transform(
            both, lambda words: reverse(F.slice(words, start, size(words)))
        )

    return _bind_once(
        array_position(array_append(matches, False), False).cast("int"),
        reverse_suffixes,
    )


def _positional_edit_cost(left: Column, right: Column) -> Column:
    """Return the cost of substituting words position by position, including their spaces."""

    def substitution_cost(a: Column, b: Column) -> Column:
        return when(a == b, 0).otherwise(greatest(F.length(a), F.length(b)) + 1)

    return _total(zip_with(left, right, substitution_cost))


def _greedy_alignment_cost(left: Column, right: Column) -> Column:
    """Return the edit cost of aligning ``left`` to ``right`` in one pass with a short lookahead.

    Between two matched words, the ``missed`` span on the left is replaced by the span skipped on
    the right. A skip requires two consecutive matches, so a common word cannot misalign the texts.
    """

    def make_state(consumed: Column, unmatched_chars: Column, cost: Column) -> Column:
        return struct(
            consumed.alias("read"), unmatched_chars.alias("missed"), cost.alias("cost")
        )

    def cost_after_skip(acc: Column, skip: Column) -> Column:
        skipped_text = concat_ws(" ", F.slice(right, acc["read"] + 1, skip), lit(""))
        return acc["cost"] + greatest(acc["missed"], F.length(skipped_text))

    def align_word(acc: Column, index: Column) -> Column:
        consumed = acc["read"]
        unmatched_chars = acc["missed"]
        cost = acc["cost"]
        word = get(left, index)

        def matches_after_skip(skip: Column) -> Column:
            next_matches = get(left, index + 1).eqNullSafe(
                get(right, consumed + skip + 1)
            )
            return (word == get(right, consumed + skip)) & next_matches

        def apply_skip(skip: Column) -> Column:
            matched_state = make_state(
                consumed + skip + 1, zero, cost_after_skip(acc, skip)
            )
            unmatched_state = make_state(
                consumed, unmatched_chars + F.length(word) + 1, cost
            )
            return when(skip.isNull(), unmatched_state).otherwise(matched_state)

        skips = F.filter(sequence(lit(1), lit(_SKIPPED_WORDS)), matches_after_skip)
        direct_match = when(
            word == get(right, consumed),
            make_state(consumed + 1, zero, cost + unmatched_chars),
        )
        return direct_match.otherwise(_bind_once(get(skips, 0), apply_skip))

    zero = lit(0)
    indices = transform(left, lambda _, index: index)
    initial_state = make_state(zero, zero, zero)
    return aggregate(
        indices,
        initial_state,
        align_word,
        lambda acc: cost_after_skip(acc, size(right)),
    )


def _word_edit_cost(left: Column, right: Column) -> Column:
    """Return the character cost of the fewest word edits, assuming they affect the longest words."""

    def encode_words(words: Column) -> Column:
        symbols = transform(words, lambda word: char(array_position(left, word)))
        return concat_ws("", symbols)

    word_lengths = sort_array(
        transform(concat(left, right), lambda word: F.length(word)), asc=False
    )
    top_lengths = F.slice(
        word_lengths, 1, levenshtein(encode_words(left), encode_words(right))
    )
    return _total(transform(top_lengths, lambda length: length + 1))


def _piecewise_cost(
    left: Column,
    right: Column,
    cost_fn: Callable,
    max_chunk_size: int,
    size_fn: Callable,
    slice_fn: Callable,
) -> Column:
    """Split both sides into equally many chunks of at most ``max_chunk_size`` and sum the costs."""
    n_chunks = greatest(
        ceil(greatest(size_fn(left), size_fn(right)) / max_chunk_size), lit(1)
    )

    def split_into_chunks(value: Column) -> Column:
        chunk_size = ceil(size_fn(value) / n_chunks).cast("int")
        indices = sequence(lit(0), n_chunks.cast("int") - 1)
        return transform(
            indices, lambda index: slice_fn(value, index * chunk_size + 1, chunk_size)
        )

    return _total(
        zip_with(
            split_into_chunks(left),
            split_into_chunks(right),
            lambda a, b: cost_fn(a, b),
        )
    )


def _total(costs: Column) -> Column:
    return aggregate(costs, lit(0), lambda acc, cost: acc + cost)


def _split_lines(text_col: str) -> Column:
    return split(text_col, "\n")


def _with_normalised_text(df: DataFrame, line: Column) -> DataFrame:
    """Add a ``text`` column with the line's lowercase words, separated by single spaces.

    Regexes cost far more than plain searches, so each line uses only the simplest pattern it needs.
    """
    lower, spaced = col("lower"), col("spaced")

    def replace_punctuation(char_class: str) -> Column:
        return regexp_replace(lower, f"[{char_class}][{char_class} ]*", " ")

    is_ascii = F.length(lower) == octet_length(lower)
    without_punctuation = when(
        is_ascii, replace_punctuation(_LATIN_PUNCTUATION)
    ).otherwise(replace_punctuation(_PUNCTUATION))
    df = with_columns_no_pushdown(
        with_columns_no_pushdown(df, lower=F.lower(line)), spaced=without_punctuation
    )
    single_spaced = when(
        spaced.contains("  "), regexp_replace(spaced, "  +", " ")
    ).otherwise(spaced)
    return df.withColumn("text", trim(single_spaced)).drop("lower", "spaced")


def _fingerprint_lines(docs: DataFrame) -> DataFrame:
    """Return the occurrence key, hashes and normalised length of each line that contains words."""

    def explode_lines(df: DataFrame) -> DataFrame:
        df = with_columns_no_pushdown(df.drop("variant"), variant=xxhash64("text"))
        return df.select(
            *_DOCUMENT_KEY, posexplode(_split_lines("text")).alias("line", "raw")
        )

    is_short = octet_length("raw") < _SHORT_BYTES
    short_lines = explode_lines(docs).filter(is_short)
    long_lines = explode_lines(
        docs.filter(octet_length("text") >= _SHORT_BYTES)
    ).filter(~is_short)
    return _compute_simhash_votes(short_lines, lane_bits=16).union(
        _compute_simhash_votes(long_lines, lane_bits=32)
    )


def _compute_simhash_votes(lines: DataFrame, lane_bits: int) -> DataFrame:
    """Compute each line's SimHash from its distinct words, weighted by their length in bytes.

    Each sum packs several per-bit vote counters into lanes of ``lane_bits`` bits. Repeated words
    count once; otherwise the most frequent words would make all long lines in a language look alike.
    """
    normalised = _with_normalised_text(lines, col("raw")).drop("raw")
    with_digest = with_columns_no_pushdown(
        normalised, digest=xxhash64("text"), length=F.length("text")
    )
    key_cols = [*_OCCURRENCE_KEY, "digest", "length"]
    distinct_words = with_digest.select(
        *key_cols, array_distinct(split("text", " ")).alias("words")
    )
    batch_start_expr = f"explode(sequence(0, size(words) - 1, {_VOTERS})) AS start"
    word_slots = range(_VOTERS)
    bit_offsets = range(lane_bits)
    top_bit = lane_bits - 1
    word_exprs = [f"ifnull(get(words, start + {n}), '') AS word{n}" for n in word_slots]
    word_batches = distinct_words.selectExpr("*", batch_start_expr).selectExpr(
        *key_cols, *word_exprs
    )
    hashed = word_batches.selectExpr(
        *key_cols,
        *[f"xxhash64(word{n}) AS hash{n}" for n in word_slots],
        *[f"bigint(octet_length(word{n})) AS weight{n}" for n in word_slots],
    )
    lane_mask = sum(1 << start for start in range(0, BITS, lane_bits))

    def sum_votes(bit_offset: int) -> Column:
        votes_expr = " + ".join(
            f"((hash{n} >> {bit_offset}) & {lane_mask}L) * weight{n}"
            for n in word_slots
        )
        return F.sum(expr(votes_expr)).alias(f"tally{bit_offset}")

    total_weight = F.sum(expr(" + ".join(f"weight{n}" for n in word_slots))).alias(
        "total"
    )
    vote_sums = (
        hashed.groupBy(*key_cols)
        .agg(total_weight, *map(sum_votes, bit_offsets))
        .filter("total > 0")
    )
    # Bias each lane so that only a strict majority sets its top bit. That would overflow the
    # highest lane, so it starts negative and its bits come out inverted.
    bias_expr = (
        f"({2**top_bit - 1} - (total >> 1)) * {lane_mask}L | (1L << {BITS - 1}) AS lift"
    )
    majority_expr = " | ".join(
        f"((((tally{n} + lift) >> {top_bit}) & {lane_mask}L) << {n})"
        for n in bit_offsets
    )
    fingerprint_expr = f"({majority_expr}) ^ (-1L << {BITS - lane_bits}) AS fingerprint"
    return vote_sums.selectExpr("*", bias_expr).selectExpr(*key_cols, fingerprint_expr)


def _fetch_normalised_lines(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Fetch each line's normalised ``text`` from the document in which it first occurs."""
    lines_by_doc = lines.groupBy("first.doc_id", "first.variant").agg(
        collect_list(struct("first.line", "node")).alias("wanted")
    )
    matched_docs = docs.join(lines_by_doc.hint("shuffle_hash"), _DOCUMENT_KEY)
    split_docs = with_columns_no_pushdown(
        matched_docs.select("text", "wanted"), lines=_split_lines("text")
    )
    requested_lines = split_docs.select("lines", inline("wanted"))
    return (
        _with_normalised_text(requested_lines, get("lines", "line"))
        .select("node", "text")
        .distinct()
    )


def _find_duplicate_occurrences(
    occurrences: DataFrame, lines: DataFrame, components: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return ``removed_lines`` per document: all but the first occurrence in each duplicate group."""
    repeated_lines = (
        lines.filter("uses > 1").select(*_LINE_KEY, "first").hint("shuffle_hash")
    )
    exact_duplicates = occurrences.join(repeated_lines, _LINE_KEY).filter(
        struct(*_OCCURRENCE_KEY) != col("first")
    )
    roots = components.selectExpr("component AS node", "component").distinct()
    clustered_lines = lines.join(components.union(roots).hint("shuffle_hash"), "node")
    clustered_lines = scratch.save(clustered_lines.select("component", "first"))
    canonical_lines = clustered_lines.groupBy("component").agg(
        F.min("first").alias("keeper")
    )
    near_duplicates = join_lookup(
        clustered_lines, canonical_lines.hint("shuffle_hash"), ["component"], "inner"
    )
    return (
        exact_duplicates.select(*_OCCURRENCE_KEY)
        .union(near_duplicates.filter("first != keeper").select("first.*"))
        .groupBy(*_DOCUMENT_KEY)
        .agg(sort_array(collect_set("line")).alias("removed_lines"))
    )


def _remove_lines(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    annotated_docs = join_lookup(docs, duplicates.hint("shuffle_hash"), _DOCUMENT_KEY)
    retained_indices_expr = "array_except(sequence(0, size(lines) - 1), removed_lines)"
    cleaned_text_expr = (
        f"array_join(transform({retained_indices_expr}, line -> lines[line]), '\\n')"
    )
    return annotated_docs.withColumn("lines", _split_lines("text")).selectExpr(
        "doc_id",
        f"if(removed_lines IS NULL, text, {cleaned_text_expr}) AS text",
        "size(lines) AS n_lines",
        "coalesce(removed_lines, array()) AS removed_lines",
    )
