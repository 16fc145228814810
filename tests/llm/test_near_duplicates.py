import math
import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from tallyseal.llm import near_duplicates
from tallyseal.llm.arrays import mix64
from tallyseal.llm.components import connected_components
from tallyseal.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from tallyseal.llm.probminhash import (
    WeightedSet,
    probability_jaccard,
    compute_signature,
)
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    replace_random_words,
    prose,
)
from tests.support import collect_sorted_rows, table


def make_weighted_set(weights):
    nonzero_indices = np.flatnonzero(weights)
    elements = mix64(nonzero_indices.astype(np.uint64) + 1)
    return WeightedSet(
        np.sort(elements),
        (weights[nonzero_indices] / weights.sum())[np.argsort(elements)],
    )


def shingle_weights(text):
    words = text.split()
    counts = Counter(tuple(words[start : start + 5]) for start in range(len(words) - 4))
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def similarity(left, right):
    """Compute exact probability Jaccard similarity. Shingles with the same weight pair contribute the same term."""
    weight_pairs = Counter(
        (left[shingle], right[shingle]) for shingle in left.keys() | right.keys()
    )
    shared = ((a, b, count) for (a, b), count in weight_pairs.items() if a and b)
    return sum(
        count / sum(n * max(x / a, y / b) for (x, y), n in weight_pairs.items())
        for a, b, count in shared
    )


def find_component_roots(n_nodes, edges):
    roots = list(range(n_nodes))
    for src, dst in edges:
        min_root, max_root = sorted((roots[src], roots[dst]))
        roots = [min_root if root == max_root else root for root in roots]
    return roots


@pytest.mark.parametrize("elements", [3, 40, 2000])
def test_signatures_estimate_probability_jaccard_similarity(elements):
    rng = np.random.default_rng(elements)
    a, b = (
        rng.exponential(size=elements) * (rng.random(elements) < 0.9) for _ in range(2)
    )
    expected = sum(
        1 / np.maximum(a / a[i], b / b[i]).sum() for i in np.flatnonzero(a * b)
    )

    assert probability_jaccard(
        make_weighted_set(a), make_weighted_set(b)
    ) == pytest.approx(expected)
    estimate = np.mean(
        compute_signature(make_weighted_set(a), 4096)
        == compute_signature(make_weighted_set(b), 4096)
    )
    assert estimate == pytest.approx(expected, abs=0.03)


@pytest.mark.parametrize(
    ("threshold", "tile_bytes"), [(0.8, 2 << 20), (0.8, 60_000), (0.5, 2 << 20)]
)
def test_clusters_match_all_pairs_comparison(spark, threshold, tile_bytes):
    edit_chain = [prose(2)]
    for seed in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], seed, 3))
    texts = [
        *(replace_random_words(prose(1), seed, seed % 7 + 1) for seed in range(60)),
        *edit_chain,
        *(f"{prose(3, 100)} {prose(100 + seed // 2, 40)} {seed}" for seed in range(30)),
        *(f"{prose(3, 100)} {prose(200 + seed, 30)}" for seed in range(30)),
        *[prose(4)] * 20,
        *map(prose, range(10, 30)),
    ]
    random.Random(0).shuffle(texts)
    weights = list(map(shingle_weights, texts))
    edges = [
        (i, j)
        for i, j in combinations(range(len(weights)), 2)
        if similarity(weights[i], weights[j]) >= threshold - 1e-9
    ]
    expected = find_component_roots(len(texts), edges)

    rows = collect_sorted_by_id(
        find_near_duplicate_clusters(
            documents(spark, texts),
            SimilarityConfig(5, threshold, tile_bytes=tile_bytes),
        )
    )

    assert list(map(tuple, rows)) == [
        (doc_id, root, expected.count(root), doc_id == root)
        for doc_id, root in enumerate(expected)
    ]


def test_lsh_bands_are_derived_from_threshold():
    assert [
        (config.bands, config.band_size)
        for config in (SimilarityConfig(), SimilarityConfig(threshold=0.5))
    ] == [(32, 6), (96, 2)]
    with pytest.raises(ValueError, match="too few"):
        SimilarityConfig(threshold=0.01)


def test_unique_texts_are_not_shuffled(spark, monkeypatch):
    shuffled_counts = []
    original_distinct_rows = near_duplicates._distinct_rows

    def spy_distinct_rows(df, content):
        shuffled_counts.append(df.count())
        return original_distinct_rows(df, content)

    monkeypatch.setattr(near_duplicates, "_distinct_rows", spy_distinct_rows)
    texts = [
        *map(prose, range(1000)),
        *(replace_random_words(prose(seed), seed, 1) for seed in range(20)),
    ]
    assert collect_sorted_rows(
        drop_near_duplicates(documents(spark, texts)), "doc_id", "text"
    ) == list(enumerate(texts[:1000]))
    assert len(shuffled_counts) == 2 and all(
        40 <= row_count < 60 for row_count in shuffled_counts
    )


def test_clustering_handles_short_empty_and_duplicate_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "?"),
        (4, "!"),
        (None, "a b"),
        *[(6, "A, b.")] * 2,
        (7, "a b c"),
        (None, "z"),
    ]
    assert collect_sorted_rows(
        find_near_duplicate_clusters(table(spark, "doc_id bigint, text string", *rows))
    ) == [
        (None, None, 1, True),
        (None, 6, 3, False),
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (6, 6, 3, False),
        (6, 6, 3, True),
        (7, 7, 1, True),
    ]


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    edges = [
        *pairwise(random.Random(0).sample(range(24), 24)),
        *((node, 59) for node in range(30, 60)),
    ]
    components_df = connected_components(
        table(spark, "node bigint, root bigint", *edges)
    )
    assert collect_sorted_rows(components_df) == [
        (node, root)
        for node, root in enumerate(find_component_roots(60, edges))
        if node != root
    ]
