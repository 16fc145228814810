"""Exact top-k batch search over a length-stratified index, using integer BM25 scores.

A term that occurs in ``df`` of N documents has the weight ``floor(1000 * ln((2 N + 2) / (2 df + 1)))``. With term
frequency ``tf`` in a document with normaliser m, its impact is ``10 ** 9 * tf // (1000 * tf + saturation * m)``. A
document's score is the sum of weight times impact over the distinct query terms.

Each task scans its segments sequentially. For each segment it computes an upper bound on a query's score per stratum,
visits the strata in descending bound order, and stops once the bound falls below the current top-k threshold. Only each
task's top-k hits are shuffled. Queries are written to the shared folder in blocks, with one index scan per block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    floor,
    lit,
    log,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from tallyseal.llm.arrays import offsets_of, concat_ranges, find_runs
from tallyseal.llm.lexical_index import LexicalIndex, Segment, extract_terms
from tallyseal.llm.shared_files import mmap_arrays, create_shared_folder, write_arrays
from tallyseal.llm.tasks import map_batches, map_groups, map_slices
from tallyseal.llm.words import Words, from_utf8_bytes, to_utf8_bytes
from tallyseal.operators.combine import union_by_name
from tallyseal.sources.scratch import stored
from tallyseal.sources.tables import create_empty_df

_HITS_SCHEMA = "item_id bigint, doc_id bigint, score bigint"

# Term budget per query group. Each query also adds a fixed overhead, which caps the number of queries in a group.
_TERMS_AT_ONCE, _QUERY_OVERHEAD = 4096, 32

# Per-task top-k hits are merged in two stages; the first uses this many salt buckets per query.
_LANES = 256


@dataclass(frozen=True)
class RankingConfig:
    """``top`` limits the hits per query. ``block_terms`` is the approximate block size and does not affect results."""

    top: int = 10
    saturation: int = 8
    block_terms: int = 1_000_000


def search(
    index: LexicalIndex, queries: DataFrame, ranking: RankingConfig = RankingConfig()
) -> DataFrame:
    """Return the top documents for each query ``item_id``, with a 1-based ``rank``, ``doc_id`` and ``score``.

    Only positive scores are returned, so a null or empty ``text`` or an empty index yields no hits. Ties are broken by
    ascending ``doc_id``, nulls last. Rows with the same ``item_id``, including null, are merged into a single query,
    with no limit on the number of terms. Other columns are not read.
    """
    segments = index.segments().select("terms", "packet")
    block_paths = _write_blocks(_weighted_terms(index, queries), ranking.block_terms)
    block_hits = (
        map_batches(
            segments, partial(_top_hits_per_partition, path, ranking), _HITS_SCHEMA
        )
        for path in block_paths
    )
    hits = union_by_name(
        [create_empty_df(index.spark, _HITS_SCHEMA), *block_hits]
    ).withColumn("lane", spark_partition_id() % _LANES)
    for partition_keys in (["item_id", "lane"], ["item_id"]):
        rank_window = Window.partitionBy(*partition_keys).orderBy(
            desc("score"), asc_nulls_last("doc_id")
        )
        hits = hits.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= ranking.top
        )
    return hits.select("item_id", "rank", "doc_id", "score")


def _weighted_terms(index: LexicalIndex, queries: DataFrame) -> DataFrame:
    """Return each (``item_id``, ``term``) pair that can contribute to a score, with its index-wide IDF ``weight``."""

    def tokenize(batch: pa.RecordBatch) -> Iterator[dict]:
        words = extract_terms(batch["text"])
        term, query, _ = words.per_text()
        yield {
            "item_id": batch["item_id"].take(query),
            "term": words.vocabulary.take(term),
        }

    texts = queries.selectExpr("CAST(item_id AS bigint) AS item_id", "text")
    query_terms = stored(
        map_slices(texts, tokenize, "item_id bigint, term string").distinct()
    )
    segment_terms = index.segments().selectExpr(
        "inline(arrays_zip(terms, holders)) AS (term, holders)"
    )
    idf = floor(
        1000 * log((2.0 * index.size() + 2) / (2 * F.sum("holders") + 1))
    ).alias("weight")
    weights = (
        segment_terms.join(query_terms, "term", "left_semi").groupBy("term").agg(idf)
    )
    return stored(query_terms.join(weights.filter("weight > 0"), "term"))


def _write_blocks(terms: DataFrame, block_terms: int) -> list[str]:
    """Hash-partition the queries into blocks by id, write each block from a task, and return the file paths."""
    folder = create_shared_folder(terms.sparkSession, "queries")

    def write_block(block_id: int, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = pa.concat_batches(list(batches)).sort_by("item_id")
        encoded_ids = rows["item_id"].dictionary_encode("encode")
        encoded_terms = rows["term"].dictionary_encode()
        term_bytes, term_offsets = to_utf8_bytes(encoded_terms.dictionary)
        arrays = {
            "item_ids": encoded_ids.dictionary.fill_null(0).to_numpy(),
            "id_is_null": encoded_ids.dictionary.is_null().cast(pa.uint8()).to_numpy(),
            "offsets": offsets_of(np.bincount(encoded_ids.indices)),
            "terms": encoded_terms.indices.to_numpy(),
            "weights": rows["weight"].to_numpy(),
            "spellings": np.frombuffer(term_bytes, np.uint8),
            "bounds": term_offsets,
        }
        write_arrays(path := f"{folder}/{block_id}.arrow", arrays)
        yield {"path": [path]}

    block_col = pmod(
        xxhash64("item_id"), lit(max(math.ceil(terms.count() / block_terms), 1))
    )
    return [
        row.path
        for row in map_groups(
            terms.withColumn("block", block_col), ["block"], write_block, "path string"
        ).collect()
    ]


def _top_hits_per_partition(
    path: str, ranking: RankingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    block = mmap_arrays(path)
    queries = Words(
        from_utf8_bytes(block["spellings"], block["bounds"]),
        block["terms"],
        block["offsets"],
    )
    starts, sizes = find_runs(
        np.cumsum(queries.counts + _QUERY_OVERHEAD) // _TERMS_AT_ONCE
    )
    spans = [
        slice(start, start + size) for start, size in zip(starts, sizes, strict=True)
    ]
    query_groups = [
        QueryGroup.of(queries, block["weights"], span, ranking.top) for span in spans
    ]

    for segment in (
        segment for batch in batches for segment in Segment.from_rows(batch)
    ):
        term_indices = queries.places_in(segment.terms.cast(pa.large_string()))
        impacts = compute_impacts(segment, ranking)
        for group in query_groups:
            group.visit(segment, term_indices, impacts)

    item_ids = pa.array(block["item_ids"], mask=block["id_is_null"] > 0)
    for span, group in zip(spans, query_groups, strict=True):
        doc_ids, is_null, neg_scores, query = group.best
        yield {
            "item_id": item_ids[span].take(query),
            "doc_id": pa.array(doc_ids, mask=is_null > 0),
            "score": -neg_scores,
        }


def compute_impacts(segment: Segment, ranking: RankingConfig) -> np.ndarray:
    """Return the BM25 impact of each run of postings."""
    normalisers = np.repeat(
        segment.normalisers[segment.list_strata], np.diff(segment.list_runs)
    )
    return (
        10**9
        * segment.run_frequencies
        // (1000 * segment.run_frequencies + ranking.saturation * normalisers)
    )


@dataclass
class QueryGroup:
    """A group of queries evaluated together on each segment. The first three arrays have one entry per query term.

    ``best`` holds a (doc_id, id_is_null, -score, query) column for each current top-k hit, and ``floors`` holds each
    query's minimum competitive score. ``scored`` counts the postings read.
    """

    owners: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    top: int
    floors: np.ndarray
    best: np.ndarray
    scored: int = 0

    @classmethod
    def of(
        cls, queries: Words, weights: np.ndarray, span: slice, top_k: int
    ) -> "QueryGroup":
        entries = slice(queries.offsets[span.start], queries.offsets[span.stop])
        query_indices = queries.owners[entries] - span.start
        thresholds = np.ones(span.stop - span.start, np.int64)
        return cls(
            query_indices,
            queries.ids[entries],
            weights[entries],
            top_k,
            thresholds,
            np.empty((4, 0), np.int64),
        )

    def visit(
        self, segment: Segment, term_indices: np.ndarray, impacts: np.ndarray
    ) -> None:
        """Search a segment in geometrically growing batches of strata. ``term_indices`` is -1 for absent terms."""
        matched_entries = np.flatnonzero(term_indices[self.terms] >= 0)
        posting_lists, entries = _children(
            segment.term_lists,
            term_indices[self.terms[matched_entries]],
            matched_entries,
        )
        queries = self.owners[entries]
        weights = self.weights[entries]

        upper_bounds = np.zeros((len(self.floors), len(segment.normalisers)), np.int64)
        flat_indices = (
            queries * upper_bounds.shape[1] + segment.list_strata[posting_lists]
        )
        np.add.at(
            upper_bounds.ravel(),
            flat_indices,
            weights * impacts[segment.list_runs[posting_lists]],
        )
        stratum_ranks = np.argsort(np.argsort(-upper_bounds, axis=1), axis=1)
        rank_limit = 1
        # A stratum whose upper bound equals the threshold may still contain a tied document with a smaller id.
        while (is_competitive := upper_bounds >= self.floors[:, None]).any():
            batch_mask = is_competitive & (stratum_ranks < rank_limit)
            selected = np.flatnonzero(batch_mask.ravel()[flat_indices])
            runs, list_indices = _children(
                segment.list_runs, posting_lists[selected], selected
            )
            self._score(
                segment,
                runs,
                queries[list_indices],
                weights[list_indices] * impacts[runs],
            )
            upper_bounds[batch_mask], rank_limit = 0, 4 * rank_limit

    def _score(
        self,
        segment: Segment,
        runs: np.ndarray,
        queries: np.ndarray,
        run_scores: np.ndarray,
    ) -> None:
        """Sum run scores per document and update the top k. A stratum's runs are passed together, so sums are final."""
        postings, run_indices = _children(
            segment.run_postings, runs, np.arange(len(runs))
        )
        scores = np.zeros((len(self.floors), len(segment.doc_ids)), np.int64)
        np.add.at(
            scores.ravel(),
            queries[run_indices] * scores.shape[1] + segment.postings[postings],
            run_scores[run_indices],
        )
        self.scored += len(postings)

        query, document = np.nonzero(scores >= self.floors[:, None])
        new_hits = [
            segment.doc_ids[document],
            segment.id_is_null[document],
            -scores[query, document],
            query,
        ]
        candidates = np.hstack([self.best, new_hits])
        candidates = candidates[:, np.lexsort(candidates)]
        ranks = concat_ranges(1, find_runs(candidates[3])[1])
        self.best, (_, _, neg_scores, full_queries) = (
            candidates[:, ranks <= self.top],
            candidates[:, ranks == self.top],
        )
        self.floors[full_queries] = -neg_scores


def _children(
    offsets: np.ndarray, parents: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the parents' child indices in the next level, and the parent's label for each child."""
    counts = offsets[parents + 1] - offsets[parents]
    return concat_ranges(offsets[parents], counts), np.repeat(labels, counts)
