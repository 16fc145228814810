"""Tests for all corpus queries and the corpus pipeline on sample, edge-case and empty tables."""

import hashlib
import re
import struct
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from tallyseal.llm import licenses, prefix_sweep, queries
from tallyseal.llm.columns import held_out
from tallyseal.llm.split_pattern import SPLIT_PATTERN
from tallyseal.sources.scratch import stored
from tallyseal.sql_specs import load_sql
from tests.llm.corpus import CLEAN_IDS, odd_documents
from tests.support import assert_same_rows, get_executed_plan, run_sql

PER_DOCUMENT_QUERIES = [
    "token_file_digests",
    "quality_verdicts",
    "benchmark_leaks",
    "duplicate_classes",
    "license_findings",
    "toxicity_scores",
    "quality_scores",
    "bpe_round_trip",
    "language_model_scores",
    "exact_copies",
]
ALL_QUERIES = [*PER_DOCUMENT_QUERIES, "url_verdicts", "benchmark_matches"]

# Queries with a SQL spec that covers some or all of their columns.
SQL_SPEC_BY_QUERY = {
    "url_verdicts": "url_verdicts",
    "quality_verdicts": "text_counts",
    "license_findings": "license_phrases",
    "language_model_scores": "unigram_scores",
    "benchmark_matches": "benchmark_matches",
    "exact_copies": "exact_copies",
}


@pytest.fixture(scope="module")
def result(spark, odd_corpus_dir, empty_corpus_dir):
    """Yield a function returning a query's rows for a data directory. Small datasets are precomputed concurrently."""

    def run_query(name, data_dir):
        return getattr(queries, name)(spark, data_dir).collect()

    cases = [
        (name, data_dir)
        for data_dir in (odd_corpus_dir, empty_corpus_dir)
        for name in ALL_QUERIES
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {case: pool.submit(run_query, *case) for case in cases}
        yield lambda *case: (
            futures[case].result() if case in futures else run_query(*case)
        )
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PER_DOCUMENT_QUERIES)
def test_returns_one_row_per_edge_case_document(result, odd_corpus_dir, name):
    assert Counter(row.doc_id for row in result(name, odd_corpus_dir)) == Counter(
        row[0] for row in odd_documents()
    )


@pytest.mark.parametrize("name", ALL_QUERIES)
def test_empty_tables_return_no_rows(result, empty_corpus_dir, name):
    assert result(name, empty_corpus_dir) == []


@pytest.mark.parametrize("name", SQL_SPEC_BY_QUERY)
@pytest.mark.parametrize("tables", ["sample_dir", "odd_corpus_dir"])
def test_query_matches_sql_spec(request, result, tables, name):
    data_dir = request.getfixturevalue(tables)
    columns, expected = run_sql(data_dir, load_sql(SQL_SPEC_BY_QUERY[name]))
    assert_same_rows(
        [tuple(row[column] for column in columns) for row in result(name, data_dir)],
        expected,
    )


@pytest.mark.parametrize("name", ["url_verdicts", "license_findings"])
def test_native_queries_have_no_python_operators_in_any_plan(
    spark, odd_corpus_dir, monkeypatch, name
):
    plans = []

    def capture_plan_and_store(df):
        plans.append(get_executed_plan(df))
        return stored(df)

    for module in (licenses, prefix_sweep):
        monkeypatch.setattr(module, "stored", capture_plan_and_store)
    capture_plan_and_store(getattr(queries, name)(spark, odd_corpus_dir))
    assert len(plans) == 3 and not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", "".join(plans)
    )


def test_edge_case_texts_round_trip_through_bpe(result, odd_corpus_dir):
    expected = [
        (doc_id, hashlib.sha256((text or "").encode()).hexdigest())
        for doc_id, text in odd_documents()
    ]
    decoded = [
        (row.doc_id, row.decoded_sha256)
        for row in result("bpe_round_trip", odd_corpus_dir)
    ]
    assert Counter(decoded) == Counter(expected)


def test_token_id_digests_match_reference_tokenizers(
    result, odd_corpus_dir, tokenizer_dir
):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    ranks = queries.byte_bpe_vocabulary().ranks
    tokenizer.encode_special_tokens = True
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    checksums, digests = Counter(), Counter()
    for doc_id, text in odd_documents():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        checksums[doc_id, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))] += 1
        ids = encoding.encode_ordinary(text or "")
        digests[
            doc_id,
            len(ids),
            hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
        ] += 1

    def actual(name, digest_col):
        return Counter(
            (row.doc_id, row.n_tokens, row[digest_col])
            for row in result(name, odd_corpus_dir)
        )

    assert (
        actual("token_file_digests", "ids_crc32") == checksums
        and actual("bpe_round_trip", "ids_sha256") == digests
    )


def test_token_offsets_are_contiguous_with_duplicate_or_null_doc_ids(
    result, odd_corpus_dir
):
    rows = sorted(
        result("token_file_digests", odd_corpus_dir), key=lambda row: row.start
    )
    assert [row.start for row in rows] == [
        0,
        *(row.start + row.n_tokens for row in rows[:-1]),
    ]
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(row.doc_id for row in rows[2:]),
    ]


@pytest.mark.parametrize("name", ["toxicity_scores", "quality_scores"])
def test_edge_case_scores_are_valid_probabilities(result, odd_corpus_dir, name):
    assert all(0 <= row.score <= 1 for row in result(name, odd_corpus_dir))


@pytest.mark.parametrize(
    ("name", "label"), [("toxicity_scores", "toxic"), ("quality_scores", "quality")]
)
def test_classifiers_beat_majority_baseline_on_held_out_labels(
    spark, result, sample_dir, name, label
):
    y_true = dict(
        queries.read_table(spark, sample_dir, "labels")
        .where(held_out(5))
        .select("doc_id", label)
        .collect()
    )
    errors = sum(
        (row.score >= 0.5) != y_true[row.doc_id]
        for row in result(name, sample_dir)
        if row.doc_id in y_true
    )
    assert errors <= 0.6 * min(Counter(y_true.values()).values())


def test_pipeline_keeps_exactly_the_clean_documents(spark, odd_corpus_dir):
    docs_df, dropped_ids_by_stage = (
        queries.read_table(spark, odd_corpus_dir, "documents"),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = stored(stage(spark, docs_df, odd_corpus_dir))
        before, after = Counter(docs_df.collect()), Counter(filtered_df.collect())
        assert filtered_df.columns == docs_df.columns and after <= before
        docs_df, dropped_ids_by_stage[name] = filtered_df, {
            row.doc_id for row in before - after
        }

    assert dropped_ids_by_stage == {
        "toxicity": set(range(40, 56)),
        "quality_rules": {103, *range(200, 212), None},
        "near_duplicates": {100, 101, 501},
        "decontamination": {102},
    }
    token_rows = corpus_pipeline.tokenize(spark, docs_df, odd_corpus_dir).collect()
    assert Counter(row.doc_id for row in token_rows) == Counter(CLEAN_IDS)
    assert sum(row.n_bytes for row in token_rows) == sum(
        len(row.text) for row in docs_df.collect()
    )


def test_pipeline_handles_empty_corpus(spark, empty_corpus_dir):
    tokens_df = corpus_pipeline.run(spark, empty_corpus_dir)
    assert (
        tokens_df.columns == ["doc_id", "n_tokens", "ids", "n_bytes"]
        and tokens_df.isEmpty()
    )
