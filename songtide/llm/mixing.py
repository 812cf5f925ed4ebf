"""Mix sources to target weights using pivotal sampling (Deville and Tillé, 1998).

A source sampled at 1.3 times its size contributes each document once, plus an extra copy with
probability 0.3. Independent draws would let the total drift from the target. Instead, two undecided
documents at a time randomly redistribute their expected word counts until one is selected or
rejected, which preserves every inclusion probability and the total. The remaining undecided
document of each small group is passed to the next level of a tree aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    concat,
    count,
    expr,
    get,
    least,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from songtide.llm.corpus import select_valid_documents, uniform, word_count
from songtide.operators.joins import join_lookup
from songtide.operators.ranking import with_row_number
from songtide.sources.scratch import Scratch, materialise

FAN_IN = 64

# Non-null join key for a source. A null source sorts last.
_SOURCE_KEY_EXPR = "named_struct('missing', source IS NULL, 'name', coalesce(string(source), '')) AS origin"


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, in code point order with null last."""
    with Scratch(docs.sparkSession) as scratch:
        sources = (
            select_valid_documents(docs, "source")
            .select("source")
            .distinct()
            .selectExpr("*", _SOURCE_KEY_EXPR)
        )
        ranked_sources = with_row_number(sources, [], ["origin"], "place", scratch)
        weight = get(
            lit(list(map(float, cycle))), expr(f"int((place - 1) % {len(cycle)})")
        )
        return materialise(ranked_sources.select("source", weight.alias("weight")))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute how many copies of each document to sample to match the source weights.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies`` and ``source``.

    Sizes are in words. A budget of ``volume`` times the corpus size is split across sources by
    ``weight``. Each target is capped at ``max_epochs`` times the source size, and the excess is
    redistributed. A source's sampled word count differs from its target by less than one of its
    documents, and the result is deterministic for a given seed.

    Null is treated as a regular source. Sources without a positive weight and documents without
    words get no copies. If a source has several weights, the largest is used. Rows with the same
    id, source and size count as one document.
    """
    if volume < 0 or max_epochs < 0 or fan_in < 2:
        raise ValueError("need volume >= 0, max_epochs >= 0 and fan_in >= 2")
    docs_with_size = select_valid_documents(docs, "source").withColumn(
        "size", word_count(col("text"))
    )
    with Scratch(docs.sparkSession) as scratch:
        doc_sizes = scratch.save(
            docs_with_size.selectExpr(_SOURCE_KEY_EXPR, "doc_id", "size").distinct()
        )
        sources = _with_targets(doc_sizes, weights, volume, max_epochs, scratch)
        sampling_rate = when(
            col("size") > 0, col("target") / col("source_size")
        ).otherwise(0.0)
        doc_rates = join_lookup(doc_sizes, sources, ["origin"], "inner").withColumn(
            "rate", sampling_rate
        )
        undecided = doc_rates.filter("rate > floor(rate)").select(
            "origin",
            pmod(xxhash64("doc_id", lit(seed)), ceil(col("docs") / fan_in)).alias(
                "node"
            ),
            expr("struct(doc_id, size, (rate - floor(rate)) * size AS mass) AS item"),
        )
        max_source_docs = sources.agg(F.max("docs")).first()[0] or 0
        selected = _pivotal_sample(undecided, max_source_docs, seed, fan_in, scratch)
        with_extra_copy = join_lookup(
            doc_rates,
            selected.withColumn("extra", lit(1)),
            ["origin", "doc_id", "size"],
        )
        copies_expr = "(floor(rate) + coalesce(extra, 0))"
        return materialise(
            with_extra_copy.selectExpr(
                *("doc_id", "size", "source_size", "target"),
                f"{copies_expr} * size AS taken",
                f"{copies_expr} AS copies",
                "if(origin.missing, NULL, origin.name) AS source",
            )
        )


def _with_targets(
    doc_sizes: DataFrame,
    weights: DataFrame,
    volume: float,
    max_epochs: float,
    scratch: Scratch,
) -> DataFrame:
    """Compute each source's ``target`` word count by water-filling.

    The words per unit of weight are increased until no further source reaches its cap.
    """
    positive_weights = weights.selectExpr(
        _SOURCE_KEY_EXPR, "nanvl(double(weight), 0) AS weight"
    ).filter("weight > 0")
    source_sizes = doc_sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"), count("*").alias("docs")
    )
    max_weights = positive_weights.groupBy("origin").agg(
        F.max("weight").alias("weight")
    )
    sources = scratch.save(
        source_sizes.join(max_weights, "origin", "left").fillna({"weight": 0.0})
    )
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    scale = 0.0
    while True:
        is_capped = weight * scale > cap
        remaining_words = F.sum("source_size") * float(volume) - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", least(cap, weight * scale))
        scale = next_scale


def _pivotal_sample(
    undecided: DataFrame, max_source_docs: int, seed: int, fan_in: int, scratch: Scratch
) -> DataFrame:
    """Select the documents that get an extra copy, with about ``fan_in`` documents per tree node."""
    selected_dfs, level = [], 0
    while level == 0 or fan_in**level < max_source_docs:
        level += 1
        nodes = undecided.groupBy("origin", "node").agg(
            _run_pivotal_round(sort_array(collect_list("item")), seed, level).alias(
                "outcome"
            )
        )
        round_results = scratch.save(nodes)
        selected_dfs.append(
            round_results.selectExpr("origin", "explode(outcome.winners) AS item")
        )
        undecided = round_results.selectExpr(
            "origin", f"node DIV {fan_in} AS node", "outcome.item"
        )
    draw = uniform(seed, lit(0), "item.doc_id")
    selected_dfs.append(
        undecided.filter(draw * col("item.size") < col("item.mass")).drop("node")
    )
    return reduce(DataFrame.union, selected_dfs).select(
        "origin", "item.doc_id", "item.size"
    )


def _run_pivotal_round(items: Column, seed: int, level: int) -> Column:
    """Run sequential pivotal sampling over ``items``.

    Returns a struct of the selected items (``winners``) and the remaining undecided ``item``.
    """

    def make_state(selected: Column, item: Column, mass: Column) -> Column:
        return struct(
            selected.alias("winners"), item.withField("mass", mass).alias("item")
        )

    def resolve_pair(acc: Column, candidate: Column) -> Column:
        selected, pivot = acc["winners"], acc["item"]
        total_mass = pivot["mass"] + candidate["mass"]

        def transfer_mass(recipient: Column, donor: Column) -> Column:
            selected_state = make_state(
                concat(selected, array(recipient)),
                donor,
                total_mass - recipient["size"],
            )
            return when(total_mass >= recipient["size"], selected_state).otherwise(
                make_state(selected, recipient, total_mass)
            )

        # The pivot gets its maximum or minimum mass, with probabilities that preserve its expectation.
        max_mass = least(total_mass, pivot["size"])
        min_mass = total_mass - least(total_mass, candidate["size"])
        draw = uniform(seed, lit(level), candidate["doc_id"], candidate["size"])
        pivot_gains_mass = draw * (max_mass - min_mass) < pivot["mass"] - min_mass
        return when(pivot_gains_mass, transfer_mass(pivot, candidate)).otherwise(
            transfer_mass(candidate, pivot)
        )

    initial_state = make_state(F.slice(items, 1, 0), items[0], items[0]["mass"])
    return aggregate(F.slice(items, 2, size(items)), initial_state, resolve_pair)
