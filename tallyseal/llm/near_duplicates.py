"""Exact and near-duplicate clustering using ProbMinHash LSH banding and exact verification.

Texts whose signatures match in any band are candidates. Candidates whose probability Jaccard similarity reaches the
threshold are connected by an edge, and each connected component is a cluster. A candidate is skipped only if it is
already in the same cluster or provably below the threshold, yet candidate pairs are never emitted as rows:

1. Exact duplicates are linked to their first row, and only that row continues to the later steps.
2. Buckets with the same first text (the pivot) form a group. Each group is split into tiles of bounded size, with the
   pivot replicated to every tile. One task verifies a tile and returns only a spanning forest. This fully resolves
   all small groups, as well as groups of true duplicates of any size.
3. In a multi-tile group, texts still outside the largest cluster are compared against every other tile. Texts with
   too many unique shingles are pruned, which excludes those that only share boilerplate.

A Bloom filter selects the texts that must be compared or dropped, so the rest are never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from tallyseal.llm.arrays import (
    factorize,
    list_array,
    offsets_of,
    indices_by_key,
    concat_ranges,
    mix64,
    sum_by_key,
)
from tallyseal.llm.bloom import build_bloom_filter
from tallyseal.llm.columns import sanitize_text
from tallyseal.llm.components import connected_components
from tallyseal.llm.packets import PACKET_TYPE, pack, unpack
from tallyseal.llm.probminhash import (
    WeightedSet,
    probability_jaccard,
    compute_signature,
    compute_weighted_shingles,
)
from tallyseal.llm.tasks import map_groups, map_slices, per_text
from tallyseal.operators.skew import salted_lookup, with_group_totals
from tallyseal.sources.scratch import stored

# Added to each text's size so that a tile is bounded in row count as well as in bytes.
_TEXT_OVERHEAD_BYTES = 8192
_SHINGLE_SHARD_BYTES = 8 << 20
_EPSILON = 1e-9
_SHARED = -1


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Texts are near duplicates if their probability Jaccard similarity over shingles of ``shingle_words`` words is at
    least ``threshold``. A signature of at most ``registers`` values is split into the longest bands that keep the
    false negative rate at the threshold within ``miss_rate``. The defaults give 32 bands of 6, with a false negative
    rate of 6e-5 at similarity 0.8 and 3e-11 at 0.9. ``tile_bytes`` is the approximate amount of text compared per
    task and does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    registers: int = 192
    miss_rate: float = 1e-4
    tile_bytes: int = 2 << 20

    def __post_init__(self) -> None:
        if not self.band_size:
            raise ValueError(
                f"{self.registers} registers are too few to find pairs at {self.threshold} so surely"
            )

    @property
    def band_size(self) -> int:
        rates = {
            size: (1 - self.threshold**size) ** (self.registers // size)
            for size in range(1, self.registers + 1)
        }
        return max(
            (size for size, rate in rates.items() if rate <= self.miss_rate), default=0
        )

    @property
    def bands(self) -> int:
        return self.registers // self.band_size


def find_near_duplicate_clusters(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, its cluster's ``class_id`` and ``class_size``, and a ``kept`` flag.

    One row is kept per cluster: the one with the smallest ``doc_id``, which is also the cluster id. Null ids sort
    last, and a text digest breaks ties. Case, whitespace and punctuation are ignored. A text shorter than one shingle
    matches only the same words, and a text with no words matches only identical text; null is treated as empty.
    Repeated rows count as ordinary duplicates. Very long texts are compared in full, in roughly linear time. Only
    ``doc_id`` and ``text`` are read.
    """
    return _assign_clusters(documents, config).select(
        "doc_id", "class_id", "class_size", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicate_clusters` marks as kept, with all their columns."""
    duplicates = stored(
        _assign_clusters(documents, config)
        .filter("class_size > 1")
        .select("doc_id", "row_key", "kept")
    )
    to_drop = (
        duplicates.groupBy("row_key")
        .agg(bool_or("kept").alias("kept"))
        .filter("NOT kept")
    )
    maybe_dup = _may_match_ids(duplicates)
    deduped = _distinct_rows(
        documents.filter(maybe_dup), struct("*").alias("row")
    ).join(to_drop, "row_key", "anti")
    return documents.filter(~maybe_dup).union(deduped.select("row.*"))


def _assign_clusters(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    rows = _compute_sketches(documents, config)
    members = _group_members(rows.filter("node = original"), config)
    candidates = stored(
        rows.join(members.select("node").distinct(), "node").select(
            "doc_id", "row_key", "node", "bands"
        )
    )
    texts = _distinct_rows(
        documents.filter(_may_match_ids(candidates)), sanitize_text().alias("text")
    )
    node_texts = stored(
        texts.join(candidates, "row_key").select("text", "node", "bands")
    )

    exact_edges = rows.selectExpr("node", "original AS root")
    clusters = connected_components(
        exact_edges.union(
            _verify_candidates(_assign_tiles(members), node_texts, config)
        )
    )
    remaining_tiles = _assign_remaining_tiles(
        members.filter("tiles > 1"), clusters, node_texts, config
    )
    if remaining_tiles is not None:
        clusters = connected_components(
            clusters.union(_verify_candidates(remaining_tiles, node_texts, config))
        )

    clustered = _with_roots(rows.select("node", "doc_id", "row_key"), clusters)
    canonical = expr("min(struct(doc_id IS NULL, doc_id, row_key, node))")
    return with_group_totals(
        clustered, "root", "node", {"first": canonical, "class_size": count("*")}
    ).selectExpr(
        "doc_id",
        "row_key",
        "first.doc_id AS class_id",
        "class_size",
        "node = first.node AS kept",
    )


def _digest() -> Column:
    return unhex(substring(sha2(sanitize_text(), 256), 1, 32))


def _row_key(digest: Column) -> Column:
    """Build a key that two rows share if and only if they have the same text and id."""
    return concat(
        digest, coalesce(col("doc_id").cast("string"), lit("")).cast("binary")
    ).alias("row_key")


def _may_match_ids(rows: DataFrame) -> Column:
    """Build a Bloom filter predicate that matches every ``doc_id`` in ``rows``, with few false positives."""
    return build_bloom_filter(rows, xxhash64("doc_id")).might_contain(
        xxhash64("doc_id")
    )


def _distinct_rows(documents: DataFrame, content: Column) -> DataFrame:
    """Select ``content``, deduplicated by ``row_key``. Rows are partially deduplicated before the shuffle."""
    return documents.select(_row_key(_digest()), content).dropDuplicates(["row_key"])


def _with_roots(rows: DataFrame, clusters: DataFrame) -> DataFrame:
    return rows.join(clusters, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _compute_sketches(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign each row a ``node`` id, its LSH ``bands``, and the first node with identical text as ``original``."""
    num_bands = config.bands
    band_size = config.band_size

    def compute_band_keys(texts: pa.Array) -> pa.ListArray:
        sets = compute_weighted_shingles(texts, config.shingle_words)
        size = num_bands * band_size
        signatures = np.array(
            [
                compute_signature(shingles, size)
                for shingles in sets
                if len(shingles.elements)
            ],
            np.uint64,
        )
        registers = mix64(
            signatures.reshape(-1, size) + np.arange(size, dtype=np.uint64)
        )
        keys = registers.reshape(-1, band_size).sum(axis=1).view(np.int64)
        return list_array(
            offsets_of([num_bands * bool(len(shingles.elements)) for shingles in sets]),
            keys,
        )

    sketches = stored(
        documents.select(
            "doc_id",
            _digest().alias("digest"),
            (octet_length(sanitize_text()).cast("long") + _TEXT_OVERHEAD_BYTES).alias(
                "load"
            ),
            per_text(compute_band_keys, "array<bigint>").alias("bands"),
        ).withColumn("node", monotonically_increasing_id())
    )
    rows = with_group_totals(sketches, "digest", "node", {"original": F.min("node")})
    return stored(
        rows.select(
            "node", "original", "doc_id", _row_key(col("digest")), "load", "bands"
        )
    )


def _group_members(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return one row per (``pivot``, ``node``) in a shared bucket, with the group's tile count as ``tiles``."""
    buckets = texts.select("node", "load", explode("bands").alias("bucket"))
    shared = with_group_totals(
        buckets,
        "bucket",
        "node",
        {"pivot": F.min("node"), "size": count("*")},
        "size > 1",
    )
    members = stored(shared.select("pivot", "node", "load").distinct())
    return stored(
        with_group_totals(
            members, "pivot", "node", {"tiles": ceil(F.sum("load") / config.tile_bytes)}
        )
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each group's members into tiles and replicate the pivot to every tile."""
    tiled = members.filter("node != pivot").selectExpr(
        "pivot", "node", "pmod(xxhash64(pivot, node), tiles) AS tile"
    )
    with_pivots = tiled.union(tiled.withColumn("node", col("pivot")).distinct())
    return with_pivots.withColumns({"root": col("node"), "other_tile": col("tile")})


def _assign_remaining_tiles(
    multi_tile_members: DataFrame,
    clusters: DataFrame,
    node_texts: DataFrame,
    config: SimilarityConfig,
) -> DataFrame | None:
    """Assign tile pairs that compare texts outside each group's largest cluster with each other and that cluster.

    Return None if no comparisons remain.
    """
    if multi_tile_members.isEmpty():
        return None
    isolated_nodes = _find_isolated_nodes(
        node_texts.join(multi_tile_members, "node", "left_semi"), config
    )
    members = stored(
        _with_roots(
            multi_tile_members.join(isolated_nodes, "node", "left_anti"), clusters
        )
    )
    layouts = stored(
        members.groupBy("pivot", "root")
        .agg(F.sum("load").alias("load"))
        .groupBy("pivot")
        .agg(expr("max(struct(load, root)) AS core"), F.sum("load").alias("load"))
        .filter("load > core.load")
        .selectExpr(
            "pivot",
            "core.root AS core",
            f"ceil((load - core.load) / {config.tile_bytes}) AS outer_tiles",
            f"ceil(core.load / {config.tile_bytes}) AS core_tiles",
        )
    )
    if layouts.isEmpty():
        return None
    return salted_lookup(members, layouts, ["pivot"], ["node"], "inner").selectExpr(
        "pivot",
        "node",
        "root",
        "if(root = core, outer_tiles + pmod(xxhash64(node), core_tiles), pmod(xxhash64(node), outer_tiles)) AS tile",
        "explode(sequence(0, outer_tiles + if(root = core, 0, core_tiles) - 1)) AS other_tile",
    )


def _find_isolated_nodes(node_texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the nodes with too much weight in unique shingles to be similar to any other input text."""
    (total_bytes,) = node_texts.selectExpr("sum(octet_length(text))").first()
    num_shards = math.ceil(total_bytes / _SHINGLE_SHARD_BYTES)

    def partition_shingles(batch: pa.RecordBatch) -> Iterator[dict]:
        elements, weights, offsets = _flatten_sets(
            compute_weighted_shingles(batch["text"], config.shingle_words)
        )
        nodes = np.repeat(batch["node"].to_numpy(), np.diff(offsets))
        elements, first_idx, counts = np.unique(
            elements, return_index=True, return_counts=True
        )
        nodes = np.where(counts > 1, _SHARED, nodes[first_idx])
        weights = weights[first_idx]
        for shard, indices in indices_by_key(elements % num_shards):
            yield {
                "shard": [shard],
                "packet": [pack(elements[indices], nodes[indices], weights[indices])],
            }

    def sum_unique_weights(
        _shard: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[dict]:
        packets = [packet for batch in batches for packet in unpack(batch["packet"])]
        elements, nodes, weights = map(np.concatenate, zip(*packets, strict=True))
        _, first_idx, counts = np.unique(
            elements, return_index=True, return_counts=True
        )
        unique_idx = first_idx[(counts == 1) & (nodes[first_idx] != _SHARED)]
        yield dict(
            zip(
                ("node", "weight"),
                sum_by_key(nodes[unique_idx], weights.view(float)[unique_idx]),
                strict=True,
            )
        )

    sharded = map_slices(
        node_texts.select("node", "text"),
        partition_shingles,
        f"shard int, packet {PACKET_TYPE}",
    )
    totals = (
        map_groups(sharded, ["shard"], sum_unique_weights, "node bigint, weight double")
        .groupBy("node")
        .sum("weight")
    )
    return totals.filter(col("sum(weight)") > 1 - config.threshold + _EPSILON).select(
        "node"
    )


def _verify_candidates(
    assignments: DataFrame, node_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return (node, root) edges forming a spanning forest of the similar candidates in each tile pair."""

    def verify_tile_pair(
        _pivot: int, low: int, high: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[dict]:
        batch = pa.concat_batches(list(batches))
        roots = batch["root"].to_numpy()
        tiles = batch["tile"].to_numpy()
        bands = batch["bands"].flatten().to_numpy().reshape(len(roots), -1)
        candidates = (bands[:, None] == bands).any(axis=2) & (
            (tiles[:, None] != tiles) | (low == high)
        )
        sets = compute_weighted_shingles(batch["text"], config.shingle_words)
        merged = _merge_components(sets, roots, candidates, config.threshold - _EPSILON)
        yield {"node": roots[merged != roots], "root": merged[merged != roots]}

    tiled = assignments.join(node_texts, "node").drop("node")
    paired = tiled.withColumns(
        {"low": least("tile", "other_tile"), "high": greatest("tile", "other_tile")}
    )
    return map_groups(
        paired, ["pivot", "low", "high"], verify_tile_pair, "node bigint, root bigint"
    )


def _merge_components(
    sets: list[WeightedSet], roots: np.ndarray, candidates: np.ndarray, threshold: float
) -> np.ndarray:
    """Merge the components of all similar candidates and return each text's root.

    If the shared shingles account for fractions p and q of two texts' weights, their similarity is at most
    ``pq / (p + q - pq)``. This bound is vectorized over all of a text's candidates, and the exact similarity is
    computed only for those that pass it.
    """
    elements, weights, offsets = _flatten_sets(sets)
    codes = factorize(elements)
    sizes = np.diff(offsets)
    roots = roots.copy()
    weight_by_code = np.zeros(len(codes))
    for i in range(1, len(sets)):
        others = np.flatnonzero(candidates[i, :i] & (roots[:i] != roots[i]))
        own_slice = slice(offsets[i], offsets[i + 1])
        other_idx = concat_ranges(offsets[others], sizes[others])
        weight_by_code[codes[own_slice]] = weights[own_slice]
        shared = weight_by_code[codes[other_idx]]
        starts = offsets_of(sizes[others])[:-1]
        weight_by_code[codes[own_slice]] = 0
        p = np.add.reduceat(shared, starts)
        q = np.add.reduceat(weights[other_idx] * (shared > 0), starts)
        for j in others[p * q >= threshold * (p + q - p * q)]:
            if (
                roots[j] != roots[i]
                and probability_jaccard(sets[i], sets[j]) >= threshold
            ):
                low, high = sorted((roots[i], roots[j]))
                roots[roots == high] = low
    return roots


def _flatten_sets(sets: list[WeightedSet]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    elements, weights = map(np.concatenate, zip(*sets, strict=True))
    return elements, weights, offsets_of([len(shingles.elements) for shingles in sets])
