"""Tests for fuzzy line deduplication against brute-force pairwise comparison."""

from __future__ import annotations

import itertools
import random
import re

import duckdb
from pyspark.sql.functions import col, xxhash64

from songtide.llm.line_dedup import (
    FuzzyLineConfig,
    _fingerprint_lines,
    dedup_lines,
    is_edit_similar,
)
from tests.builders import make_dataframe, collect_sorted_rows
from tests.costs import measured
from tests.llm.builders import (
    hamming_distance,
    make_documents,
    replace_random_words,
    compute_majority_bits,
    generate_words,
    find_connected_components,
)


def is_similar(left, right):
    # DuckDB's levenshtein counts bytes, so map the only non-ASCII letter to an unused ASCII symbol.
    texts = [text.replace("é", "#") for text in (left, right)]
    [(edit_distance,)] = duckdb.execute("SELECT levenshtein(?, ?)", texts).fetchall()
    return 5 * edit_distance <= max(map(len, texts))


def expected_documents(spark, rows, config=FuzzyLineConfig()):
    docs = [
        (doc_id, (text or "").split("\n"))
        for doc_id, text in rows
        if doc_id is not None
    ]
    words_by_line = {
        (doc_id, line_number): words
        for doc_id, lines in docs
        for line_number, line in enumerate(lines)
        if (words := re.findall(r"[^\W_]+", line.lower()))
    }
    vocabulary = make_dataframe(
        spark, {"word": "string"}, zip(set().union(*words_by_line.values()))
    )
    hashes = dict(vocabulary.select("word", xxhash64("word")).collect())
    fingerprints = {
        line_key: compute_majority_bits(
            [(hashes[w], len(w.encode())) for w in set(words)]
        )
        for line_key, words in words_by_line.items()
    }

    def are_duplicates(left, right):
        return words_by_line[left] == words_by_line[right] or (
            hamming_distance(fingerprints[left], fingerprints[right])
            <= config.max_distance
            and is_similar(
                " ".join(words_by_line[left]), " ".join(words_by_line[right])
            )
        )

    first_occurrences = find_connected_components(
        words_by_line,
        [p for p in itertools.combinations(words_by_line, 2) if are_duplicates(*p)],
    )
    expected = []
    for doc_id, lines in docs:
        removed_lines = [
            n
            for n in range(len(lines))
            if first_occurrences.get((doc_id, n), (doc_id, n)) != (doc_id, n)
        ]
        text = "\n".join(
            line
            for line_number, line in enumerate(lines)
            if line_number not in removed_lines
        )
        expected.append((doc_id, text, len(lines), removed_lines))
    return sorted(expected)


def test_keeps_first_occurrences_and_handles_edge_cases(spark, only_native_plans):
    long_line = " ".join(generate_words(random.Random(1), 20_000))
    rows = [
        (2, "All rights reserved.\n\n***\nÉté, «là»\r\nall  RIGHTS — reserved\n"),
        (1, "***\n\nété là"),
        (3, "all rights reserved"),
        *[(4, "said once\nsaid once")] * 2,
        (4, "another text under the same id"),
        (5, None),
        (6, ""),
        (7, long_line),
        (8, f"a new start {long_line}\nreserved rights all"),
        (None, "été là"),
    ]
    assert collect_sorted_rows(dedup_lines(make_documents(spark, rows))) == [
        (1, "***\n\nété là", 3, []),
        (2, "All rights reserved.\n\n***\n", 6, [3, 4]),
        (3, "", 1, [0]),
        (4, "another text under the same id", 1, []),
        *[(4, "said once", 2, [1])] * 2,
        (5, "", 1, []),
        (6, "", 1, []),
        (7, long_line, 1, []),
        (8, "reserved rights all", 2, [0]),
    ]


def test_splits_words_only_on_separator_runs(spark):
    separators = "\x00\t /:@[_`{\x7f\xa0\xbf\u2000\u206f"
    runs = [
        run for char in separators for run in (char, f" {char}", f"{char} ", char * 3)
    ]
    duplicate_text = "\n".join(f"{run}a{run}b{run}" for run in runs)
    distinct_text = "\n".join(f"a{char}b" for char in "09AZ\xc0\u1ffe\u2070")
    assert collect_sorted_rows(
        dedup_lines(
            make_documents(spark, [(1, "a b"), (2, duplicate_text), (3, distinct_text)])
        )
    ) == [
        (1, "a b", 1, []),
        (2, "", len(runs), list(range(len(runs)))),
        (3, distinct_text, 7, []),
    ]


def test_large_near_duplicate_clusters_match_brute_force(spark):
    rng = random.Random(1)
    base_lines = [generate_words(rng, size) for size in (6, 20, 60, 60, 120)]
    lines = [
        replace_random_words(rng, rng.choice(base_lines), rng.randint(0, 2))
        for _ in range(150)
    ]
    lines += [generate_words(rng, 12) for _ in range(40)] + [
        rng.sample(base_lines[2], 60) for _ in range(10)
    ]
    rng.shuffle(lines)
    rows = list(
        enumerate("\n".join(map(" ".join, lines[i : i + 5])) for i in range(0, 200, 5))
    )
    actual = collect_sorted_rows(dedup_lines(make_documents(spark, rows)))
    assert actual == expected_documents(spark, rows)
    assert (
        sum(len(row[3]) for row in actual)
        > len(lines) - len(set(map(tuple, lines))) + 30
    )


def test_recall_on_lightly_edited_lines_against_edit_similarity_baseline(
    spark, only_native_plans
):
    rng = random.Random(1)
    base_lines = [
        generate_words(rng, size) for size in (30, 60, 120) for _ in range(40)
    ]
    pairs = [
        (" ".join(words), " ".join(replace_random_words(rng, words, len(words) // 30)))
        for words in base_lines
    ]
    assert all(is_similar(*pair) for pair in pairs)
    rows = list(enumerate(map("\n".join, pairs)))
    actual = collect_sorted_rows(dedup_lines(make_documents(spark, rows)))
    for start in range(0, len(actual), 40):
        assert sum(row[3] == [1] for row in actual[start : start + 40]) >= 0.9 * 40
    assert actual == expected_documents(spark, rows)


def test_matches_lines_with_equal_fingerprints_or_borderline_lengths(spark):
    rng = random.Random(1)
    lines = []
    for size in range(20, 60):
        line = " ".join(generate_words(rng, size))
        lines += [line, line + " x" * (len(line) // 8)]
    for num_variants in (2, 32, 33):
        words = generate_words(rng, 40)
        lines += [
            " ".join([*words[1:i], words[0], *words[i:]])
            for i in range(1, num_variants + 1)
        ]
    rows = list(enumerate(lines))
    actual = collect_sorted_rows(dedup_lines(make_documents(spark, rows)))
    assert actual == expected_documents(spark, rows)
    assert sum(not row[3] for row in actual) == 40 + 3


def test_edit_similarity_is_exact_with_word_insertions_and_deletions(spark):
    rng = random.Random(1)
    vocabulary, pairs = generate_words(rng, 12), []
    for _ in range(400):
        words = rng.choices(vocabulary, k=rng.randint(1, 60))
        edited_words = list(words)
        for _ in range(rng.randint(1, 6)):
            start = rng.randint(0, len(edited_words))
            edited_words[start : start + rng.randint(0, 3)] = rng.choices(
                vocabulary, k=rng.randint(0, 3)
            )
        pairs.append((" ".join(words), " ".join(edited_words)))
    pairs_df = make_dataframe(spark, {"one": "string", "other": "string"}, pairs)
    actual = pairs_df.select(is_edit_similar(col("one"), col("other"), 0.8)).collect()
    assert [row[0] for row in actual] == [is_similar(*pair) for pair in pairs]


def test_edit_similarity_fast_paths_are_exact(spark):
    rng = random.Random(1)
    pairs = [
        ("abcde", "abcdx"),
        ("abcd", "abcx"),
        ("ab cd efgh", "abc defgh"),
        ("a", "a b"),
    ]
    for size, shift_ratio, edit_ratio in itertools.product(
        (12, 400), (0, 0.08, 0.15), (0, 0.1, 0.25)
    ):
        words = generate_words(rng, size)
        shift = int(size * shift_ratio)
        edited_words = replace_random_words(
            rng, words[shift:] + generate_words(rng, shift), int(size * edit_ratio)
        )
        pairs.append((" ".join(words), " ".join(edited_words)))
    pairs_df = make_dataframe(spark, {"one": "string", "other": "string"}, pairs)
    actual = pairs_df.select(is_edit_similar(col("one"), col("other"), 0.8)).collect()
    assert [row[0] for row in actual] == [is_similar(*pair) for pair in pairs]


def test_trimming_common_prefix_and_suffix_preserves_edit_distance(spark):
    rng = random.Random(1)

    def sample_words(max_words):
        return rng.choices(["a", "b", "ab", "aé"], k=rng.randint(0, max_words))

    affixes = [(sample_words(4), sample_words(4)) for _ in range(400)]
    pairs = [
        tuple(" ".join(prefix + sample_words(3) + suffix) for _ in "ab")
        for prefix, suffix in affixes
    ]
    pairs_df = make_dataframe(spark, {"one": "string", "other": "string"}, pairs)
    actual = pairs_df.select(is_edit_similar(col("one"), col("other"), 0.8)).collect()
    assert [row[0] for row in actual] == [is_similar(*pair) for pair in pairs]


def test_prefix_filter_agrees_with_full_edit_distance(spark):
    rng = random.Random(1)
    pairs = []
    for left_prefix_len, right_prefix_len, suffix_len in itertools.product(
        range(40, 66), (0, 30, 52), (1, 9)
    ):
        middle = "".join(rng.choices("abcé", k=200))
        pairs.append(
            (
                "x" * left_prefix_len + middle + "z",
                "y" * right_prefix_len + middle + "w" * suffix_len,
            )
        )
    pairs_df = make_dataframe(spark, {"one": "string", "other": "string"}, pairs)
    actual = pairs_df.select(is_edit_similar(col("one"), col("other"), 0.8)).collect()
    assert [row[0] for row in actual] == [is_similar(*pair) for pair in pairs]
    assert {row[0] for row in actual} == {True, False}


def test_simhash_counters_do_not_overflow_on_long_lines_or_words(spark):
    rng = random.Random(1)
    lines = [["a" * size] for size in (1, 8191, 8192, 2**15, 2**16)]
    lines += [generate_words(rng, size) for size in (2, 1150, 1250, 15_000)]
    vocabulary = make_dataframe(spark, {"word": "string"}, zip(set().union(*lines)))
    hashes = dict(vocabulary.select("word", xxhash64("word")).collect())
    expected = [
        compute_majority_bits([(hashes[w], len(w.encode())) for w in set(words)])
        for words in lines
    ]
    docs = make_documents(spark, [(1, "\n".join(map(" ".join, lines)))]).select(
        "doc_id", "text"
    )
    actual = _fingerprint_lines(docs).select("line", "fingerprint")
    assert collect_sorted_rows(actual) == list(enumerate(expected))


def test_shuffle_size_is_bounded_for_unique_lines(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "md5(string(id)) AS text")
    with measured(spark) as metrics:
        assert dedup_lines(docs).filter("size(removed_lines) > 0").isEmpty()
    assert metrics.shuffled < 700 * 20_000


def test_empty_input(spark):
    assert dedup_lines(make_documents(spark, [])).isEmpty()
