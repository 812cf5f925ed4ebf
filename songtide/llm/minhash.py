"""Near-duplicate detection with MinHash, LSH banding and connected components (Broder, 1997)."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, first, inline, struct

from songtide.llm.buckets import (
    drop_singleton_buckets,
    cluster_bucket_members,
    with_pair_attribute,
)
from songtide.llm.components import connected_components, with_component
from songtide.llm.corpus import select_valid_documents
from songtide.llm.terms import (
    chunk_batches,
    offsets_to_segment_ids,
    mix64,
    split_terms,
    get_text_buffers,
)
from songtide.operators.joins import join_lookup, semi_join
from songtide.sources.scratch import Scratch, materialise

_SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, signature binary"
_PAIR_SCHEMA = "a long, b long"
_CELL_SCHEMA = "tile string, node long, component long, asks boolean"
_SHINGLE_BATCH_SIZE = 256
# Approximate size of one side of a tile: in signatures, and in shingles once texts are joined in.
_TILE_SIDE = 1024
_TILE_SHINGLES = 1_000_000
_SAFETY_DEVIATIONS = 5


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``threshold``. With the default ``bands`` and ``rows``, the false negative rate is
    about five in a million at a similarity of 0.8, and three in a billion at 0.85. A lower
    threshold needs fewer rows per band.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 42
    rows: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.rows) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError("need positive sizes and a threshold above 0 and up to 1")

    @property
    def minima(self) -> int:
        """The number of MinHash values in a signature."""
        return self.bands * self.rows

    @property
    def least_agreement(self) -> float:
        """The minimum number of equal MinHash values for a pair to get an exact comparison."""
        std_dev = math.sqrt(self.minima * self.threshold * (1 - self.threshold))
        return self.minima * self.threshold - _SAFETY_DEVIATIONS * std_dev

    def links(
        self, intersection_sizes: np.ndarray, size_sums: np.ndarray
    ) -> np.ndarray:
        """Return which set pairs reach the Jaccard threshold, given intersection and summed sizes."""
        numerator, denominator = (
            Fraction(str(self.threshold)).limit_denominator().as_integer_ratio()
        )
        return (intersection_sizes > 0) & (
            intersection_sizes * denominator
            >= (size_sums - intersection_sizes) * numerator
        )


def find_near_duplicates(
    docs: DataFrame, setup: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster near-duplicate documents and flag the one to keep in each component.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Text is split into words on ASCII whitespace, and only A to Z are lowercased. A text shorter
    than a shingle forms a single shingle, and a text without words matches nothing. Every match is
    verified on the full shingle sets of the untruncated texts. The smallest id in a component is
    its ``component_id`` and is kept. Rows that share an id count as one document, with the matches
    of all its texts and the size of its largest shingle set.
    """
    docs = select_valid_documents(docs)
    with Scratch(docs.sparkSession) as scratch:
        sketches = scratch.save(
            docs.mapInArrow(partial(_compute_signatures, setup), _SKETCH_SCHEMA)
        )
        # Deduplicate identical shingle sets so each is searched once, under its smallest id.
        distinct_sets = scratch.save(
            sketches.filter("n_shingles > 0")
            .groupBy("digest", "n_shingles")
            .agg(F.min("doc_id").alias("node"), first("signature").alias("signature"))
        )
        members = scratch.save(
            drop_singleton_buckets(_build_band_entries(setup, distinct_sets))
        )
        signatures = scratch.save(
            semi_join(distinct_sets.drop("digest"), members, ["node"])
        )
        candidate_nodes = signatures.select("node").hint("shuffle_hash")
        texts = scratch.save(
            docs.toDF("node", "text").join(candidate_nodes, "node", "left_semi")
        )

        def verify_pairs(pairs: DataFrame) -> DataFrame:
            with_signatures = with_pair_attribute(
                pairs.distinct(), signatures, "signature"
            )
            candidates = with_signatures.mapInArrow(
                partial(_filter_by_signature, setup), _PAIR_SCHEMA
            )
            return with_pair_attribute(candidates, texts, "text").mapInArrow(
                partial(_filter_by_jaccard, setup), _PAIR_SCHEMA
            )

        search_fn = partial(_search_buckets, setup, signatures, texts)
        components = cluster_bucket_members(members, verify_pairs, scratch, search_fn)

        exact_matches = join_lookup(
            sketches, distinct_sets.select("digest", "node"), ["digest"], "inner"
        )
        edges = exact_matches.selectExpr("doc_id AS a", "node AS b").union(components)
        shingle_counts = sketches.groupBy(col("doc_id").alias("node")).agg(
            F.max("n_shingles")
        )
        labelled = with_component(shingle_counts, connected_components(edges, scratch))
        result = labelled.toDF("doc_id", "n_shingles", "component_id")
        return materialise(result.withColumn("kept", expr("doc_id = component_id")))


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit shingle hashes of each text."""
    terms = split_terms(pc.ascii_lower(texts))
    shingles = word_hashes = terms.hashes[terms.codes]
    words_remaining = terms.borders[1:][
        offsets_to_segment_ids(terms.borders)
    ] - np.arange(len(word_hashes))
    for shift in range(1, shingle_words):
        shingles = np.where(
            words_remaining > shift,
            mix64(shingles) + np.roll(word_hashes, -shift),
            shingles,
        )
    for start, end in pairwise(terms.borders.tolist()):
        hashes = np.sort(
            shingles[start : min(end, max(start + 1, end - shingle_words + 1))]
        )
        yield np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _compute_signatures(
    setup: MinHashConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute MinHash signatures with multiply-add-shift hashing, keeping one byte per minimum."""
    coefficients = mix64(
        np.arange(1, 2 * setup.minima + 1, dtype=np.uint64) + (setup.seed << 32)
    )
    multipliers = coefficients[: setup.minima] | np.uint64(1)
    addends = coefficients[setup.minima :]
    for chunk in chunk_batches(batches, "text"):
        shingle_sets = list(compute_shingle_sets(chunk["text"], setup.shingle_words))
        minima = np.full(
            (len(shingle_sets), setup.minima), np.iinfo(np.uint64).max, np.uint64
        )
        for doc_minima, shingles in zip(minima, shingle_sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                hashes = (
                    shingles[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers
                )
                hashes += addends
                np.minimum(doc_minima, hashes.min(axis=0), out=doc_minima)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "signature": [
                    row.tobytes() for row in (minima >> np.uint64(32)).astype(np.uint8)
                ],
            }
        )


def _build_band_entries(setup: MinHashConfig, sketches: DataFrame) -> DataFrame:
    """Return an LSH ``bucket`` per signature band. The bucket modulo ``bands`` is the band index."""
    band_slice_expr = f"substring(signature, band * {setup.rows} + 1, {setup.rows})"
    bucket_expr = f"xxhash64({band_slice_expr}) DIV {2 * setup.bands} * {setup.bands} + band AS bucket"
    bands = sketches.selectExpr("*", f"explode(sequence(0, {setup.bands - 1})) AS band")
    return bands.selectExpr(bucket_expr, "node")


def _filter_by_signature(
    setup: MinHashConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hash_matches = _to_signature_matrix(
            setup, batch["a_signature"]
        ) == _to_signature_matrix(setup, batch["b_signature"])
        yield batch.select(["a", "b"]).filter(
            hash_matches.sum(axis=1) >= setup.least_agreement
        )


def _filter_by_jaccard(
    setup: MinHashConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches, "a_text", "b_text"):
        shingle_sets = [
            compute_shingle_sets(chunk[name], setup.shingle_words)
            for name in ("a_text", "b_text")
        ]
        sizes = [
            (len(np.intersect1d(a, b, True)), len(a) + len(b))
            for a, b in zip(*shingle_sets)
        ]
        yield chunk.select(["a", "b"]).filter(setup.links(*np.array(sizes).T))


def _search_buckets(
    setup: MinHashConfig, signatures: DataFrame, texts: DataFrame, members: DataFrame
) -> DataFrame:
    """Compare each bucket's query rows (``is_outsider``) with its members, in bounded-size tiles.

    Signatures determine which documents in a tile need their text. A pair produces a row only if it
    connects two components, so a large cluster just below the threshold costs CPU but no shuffle.
    """

    def build_strip_exprs(count_col: str) -> tuple[str, str]:
        n_strips = f"ceil({count_col} / {_TILE_SIDE})"
        return f"pmod(xxhash64(node), {n_strips})", f"sequence(0, {n_strips} - 1)"

    (node_row, all_rows), (node_column, all_columns) = build_strip_exprs(
        "outsiders"
    ), build_strip_exprs("members")
    tile_positions_expr = f"""concat(
        transform({all_rows}, i -> named_struct('i', i, 'j', {node_column}, 'asks', false)),
        transform(if(is_outsider, {all_columns}, array()),
            j -> named_struct('i', {node_row}, 'j', j, 'asks', true)))"""
    tiled_members = join_lookup(members, signatures, ["node"], "inner").select(
        "*", inline(expr(tile_positions_expr))
    )
    cell = struct("node", "component", "asks", "is_outsider", "n_shingles", "signature")
    tiles = tiled_members.groupBy("bucket", "i", "j").agg(
        collect_list(cell).alias("cells")
    )
    candidate_cells = tiles.mapInArrow(
        partial(_find_candidate_cells, setup), _CELL_SCHEMA
    )
    with_texts = join_lookup(candidate_cells, texts, ["node"], "inner")
    return with_texts.groupBy("tile").applyInArrow(
        lambda tile: _find_spanning_edges(setup, tile), _PAIR_SCHEMA
    )


def _find_candidate_cells(
    setup: MinHashConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the documents in each tile's candidate pairs, using smaller tiles for long documents."""
    for batch in batches:
        *columns, signatures = batch["cells"].values.flatten()
        node, component, is_query, is_outsider, n_shingles = (
            c.to_numpy(False) for c in columns
        )
        signatures = _to_signature_matrix(setup, signatures)
        cells = []
        tile_keys = zip(*(batch[name].to_pylist() for name in ("bucket", "i", "j")))
        for tile_key, (start, end) in zip(
            tile_keys, pairwise(batch["cells"].offsets.to_pylist())
        ):
            indices = np.arange(start, end)
            queries = indices[is_query[indices]]
            targets = indices[~is_query[indices]]
            is_candidate = ~is_outsider[targets] | (
                component[targets] > component[queries, None]
            )
            for row_mask, query in zip(is_candidate, queries):
                hash_matches = signatures[targets[row_mask]] == signatures[query]
                row_mask[row_mask.copy()] = _is_new_candidate(
                    setup, hash_matches, tile_key[0] % setup.bands
                )
            sides = queries[is_candidate.any(axis=1)], targets[is_candidate.any(axis=0)]
            for subtile_id, strips in enumerate(
                product(*(_split_into_strips(side, n_shingles) for side in sides))
            ):
                cells += [
                    (str((*tile_key, subtile_id)), cell)
                    for cell in np.concatenate(strips)
                ]
        if cells:
            tile_ids, selected = map(list, zip(*cells))
            columns = [
                tile_ids,
                node[selected],
                component[selected],
                is_query[selected],
            ]
            yield pa.record_batch(columns, names=["tile", "node", "component", "asks"])


def _is_new_candidate(
    setup: MinHashConfig, hash_matches: np.ndarray, band: int
) -> np.ndarray:
    """Return which pairs share enough MinHash values and did not collide in an earlier band."""
    is_candidate = hash_matches.sum(axis=1, dtype=np.int32) >= setup.least_agreement
    shared_bands = (
        hash_matches[is_candidate].reshape(-1, setup.bands, setup.rows).all(axis=2)
    )
    is_candidate[is_candidate.copy()] = shared_bands.argmax(axis=1) == band
    return is_candidate


def _split_into_strips(cells: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    strip_ids = np.cumsum(sizes[cells]) // _TILE_SHINGLES
    return [cells[strip_ids == strip_id] for strip_id in set(strip_ids)]


def _find_spanning_edges(setup: MinHashConfig, tile: pa.Table) -> pa.Table:
    """Return a spanning forest of a tile's matches, verified on the full shingle sets."""
    node, component, is_query = (
        tile[name].to_numpy() for name in ("node", "component", "asks")
    )
    shingle_sets = list(
        compute_shingle_sets(tile["text"].combine_chunks(), setup.shingle_words)
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    offsets = np.cumsum([0, *sizes])
    codes = np.unique(np.concatenate(shingle_sets), return_inverse=True)[1]
    edges = []
    for query in np.flatnonzero(is_query):
        if not (in_other_component := component != component[query]).any():
            break
        is_shared = np.isin(
            codes, codes[offsets[query] : offsets[query + 1]], kind="table"
        )
        intersection_sizes = np.diff(
            np.searchsorted(np.flatnonzero(is_shared), offsets)
        )
        matches = np.flatnonzero(
            in_other_component & setup.links(intersection_sizes, sizes + sizes[query])
        )
        matched_components, first_indices = np.unique(
            component[matches], return_index=True
        )
        edges += [
            (node[query], neighbour) for neighbour in node[matches[first_indices]]
        ]
        component = np.where(
            np.isin(component, matched_components), component[query], component
        )
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"])


def _to_signature_matrix(setup: MinHashConfig, signatures: pa.Array) -> np.ndarray:
    return get_text_buffers(signatures)[0].reshape(-1, setup.minima)
