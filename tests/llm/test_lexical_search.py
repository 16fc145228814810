import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyseal.llm.lexical_index import Segment, build_index, extract_terms
from tallyseal.llm.lexical_search import (
    QueryGroup,
    RankingConfig,
    compute_impacts,
    search,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import get_executed_plan, collect_sorted_rows, table

ITEMS_SCHEMA = "item_id bigint, text string"

# A third of the documents have identical text, to produce many tied scores.
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(
        prose(seed, 3 + seed % 40) if seed % 3 else "the Tied text"
        for seed in range(600)
    ),
]


def terms(text):
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def rank_brute_force(texts, queries, top_k):
    """Score every document for every query and yield the top hits as (query_id, rank, doc_id, score)."""
    term_freqs = list(map(terms, texts))
    doc_freqs = Counter(term for counts in term_freqs for term in counts)
    n_docs = sum(map(bool, term_freqs))
    n_tokens = sum(counts.total() for counts in term_freqs)

    def score(query, document):
        length_norm = 10 + 90 * document.total() * n_docs // n_tokens
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * document[term] // (1000 * document[term] + 8 * length_norm))
            for term in query.keys() & document.keys()
        )

    for query_id, query in enumerate(map(terms, queries)):
        ranked = sorted(
            (-score(query, document), doc_id)
            for doc_id, document in enumerate(term_freqs)
        )
        yield from (
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranked[:top_k], 1)
            if neg_score
        )


@pytest.mark.parametrize(
    ("segment_bytes", "ranking"),
    [(8 << 20, RankingConfig()), (9000, RankingConfig(3, block_terms=600))],
)
def test_top_k_results_match_brute_force(spark, tmp_path, segment_bytes, ranking):
    queries = [*EDGE_CASE_TEXTS, "TIED!", "the", "unheard", prose(5, 9000)]
    queries += [prose(seed, 1 + seed % 9) for seed in range(150)]
    index = build_index(
        documents(spark, TEXTS).repartition(3),
        str(tmp_path),
        segment_bytes=segment_bytes,
    )
    result_df = search(index, table(spark, ITEMS_SCHEMA, *enumerate(queries)), ranking)
    assert collect_sorted_rows(result_df) == list(
        rank_brute_force(TEXTS, queries, ranking.top)
    )
    assert "Partial" in get_executed_plan(result_df)


def test_rows_with_same_item_id_form_one_query_and_null_doc_ids_sort_last(
    spark, tmp_path
):
    corpus_df = table(
        spark,
        "doc_id int, text string",
        (None, "x"),
        (5, "x"),
        (5, "x"),
        (-1, "x"),
        (2, "y y"),
        (3, "z"),
    )
    result_df = search(
        build_index(corpus_df, str(tmp_path)),
        table(spark, ITEMS_SCHEMA, (None, "x"), (None, "y x")),
        RankingConfig(top=4),
    )
    assert collect_sorted_rows(result_df, "item_id", "rank", "doc_id") == [
        (None, 1, 2),
        (None, 2, -1),
        (None, 3, 5),
        (None, 4, 5),
    ]


def test_postings_are_grouped_by_stratum_and_descending_frequency():
    segment = Segment.of(
        extract_terms(pa.array(["a b", "a a", "a", "A b"])),
        pa.array(range(4)),
        np.array([20, 20, 10, 20]),
    )
    assert segment.terms.to_pylist() == ["a", "b"] and list(segment.term_lists) == [
        0,
        2,
        3,
    ]
    assert list(segment.normalisers[segment.list_strata]) == [10, 20, 20]
    assert list(segment.run_frequencies) == [1, 2, 1, 1]
    assert [
        list(run) for run in np.split(segment.postings, segment.run_postings[1:-1])
    ] == [[2], [1], [0, 3], [0, 3]]


@pytest.mark.parametrize(("top", "share_read"), [(1, 0.1), (10, 0.7)])
def test_prunes_strata_that_cannot_reach_top_k(top, share_read):
    # Each query is a prefix of one document. The rest are random and score similarly, the worst case for score bounds.
    rng = random.Random(0)
    doc_terms = extract_terms(
        pa.array([prose(seed, rng.randrange(20, 400)) for seed in range(2000)])
    )
    segment = Segment.of(doc_terms, pa.array(range(2000)), 10 + doc_terms.counts // 2)
    query_terms = extract_terms(pa.array([prose(seed, 12) for seed in range(20)]))
    term_indices = query_terms.places_in(segment.terms)
    doc_freqs = segment.as_row()["holders"].values.to_numpy()
    posting_counts = doc_freqs[term_indices[query_terms.ids]]

    group = QueryGroup.of(
        query_terms,
        (1000 * np.log(2001 / posting_counts)).astype(int),
        slice(0, 20),
        top,
    )
    group.visit(segment, term_indices, compute_impacts(segment, RankingConfig()))
    assert (
        group.best.shape[1] == 20 * top
        and group.scored < share_read * posting_counts.sum()
    )
