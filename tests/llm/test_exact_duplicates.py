import hashlib
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import count_if, expr, xxhash64

from tallyseal.llm.bloom import (
    SHARD_WORDS,
    build_bloom_filter,
    build_duplicate_bloom_filter,
)
from tallyseal.llm.exact_duplicates import drop_exact_duplicates, exact_duplicate_groups
from tallyseal.llm.queries import read_table
from tallyseal.llm.shared_files import mmap_arrays
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import (
    NO_SKEW_MITIGATION_CONF,
    collect_sorted_rows,
    session_settings,
    collect_shuffle_stats,
    count_rows_per_partition,
)


@pytest.mark.parametrize("shard_words", [SHARD_WORDS, 2])
def test_duplicate_groups_match_reference_implementation(spark, shard_words):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "É",
        "é",
        "K",
        "K",
        *(f"{rng.choice('aA')}{rng.randrange(500)}" for _ in range(600)),
    ]
    rows = [(rng.choice([None, *range(-20, 20)]), text) for text in texts] + [
        (7, "twice")
    ] * 2
    corpus_df = spark.createDataFrame(
        pa.table(list(zip(*rows, strict=True)), ["doc_id", "text"])
    ).repartition(5)

    ids_by_digest = defaultdict(list)
    for doc_id, text in rows:
        ids_by_digest[hashlib.sha256((text or "").encode().lower()).hexdigest()].append(
            doc_id
        )
    expected = Counter()
    for digest, ids in ids_by_digest.items():
        ids.sort(key=lambda doc_id: (doc_id is None, -(doc_id or 0)))
        expected.update(
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )

    assert (
        Counter(map(tuple, exact_duplicate_groups(corpus_df, shard_words).collect()))
        == expected
    )


def test_shuffles_only_candidate_duplicates_and_spreads_hot_key_across_partitions(
    spark,
):
    corpus_df = spark.range(60_000, numPartitions=6).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 0, 0, id)) AS text"
    )
    with session_settings(spark, NO_SKEW_MITIGATION_CONF):
        groups_df = exact_duplicate_groups(corpus_df)
        (shuffled_count,) = (
            row_count
            for columns, row_count in collect_shuffle_stats(groups_df)
            if "doc_id" in columns
        )
        assert max(count_rows_per_partition(groups_df.filter("group_size > 1"))) < 6000
    assert 20_000 <= shuffled_count < 20_000 + 0.02 * 40_000


def test_bloom_filters_have_no_false_negatives_and_few_false_positives(spark):
    hash_col = xxhash64("id")
    inserted_df = spark.range(30_000, numPartitions=4)
    duplicates_df = spark.range(1000)
    membership_filter = build_bloom_filter(inserted_df, hash_col, 8192)
    duplicate_filter = build_duplicate_bloom_filter(
        inserted_df.union(duplicates_df), hash_col
    )

    hit_counts = [
        count_if(bloom.might_contain(hash_col))
        for bloom in (membership_filter, duplicate_filter)
    ]
    duplicated, unique, absent = collect_sorted_rows(
        spark.range(60_000)
        .groupBy(expr("int(id >= 1000) + id DIV 30000"))
        .agg(*hit_counts)
    )
    assert duplicated[1:] == (1000, 1000) and unique[1] == 29_000
    assert max(unique[2], *absent[1:]) < 0.02 * 30_000
    assert (
        membership_filter.shards == 4
        and mmap_arrays(f"{duplicate_filter.folder}/0.arrow")["words"].nbytes
        < 30_000 / 4
    )


def test_deduplication_preserves_all_columns_of_retained_rows(
    spark, odd_corpus_dir, empty_corpus_dir
):
    corpus_df = read_table(spark, odd_corpus_dir, "documents")
    deduplicated_df = drop_exact_duplicates(corpus_df)
    dropped_rows = Counter(corpus_df.collect()) - Counter(deduplicated_df.collect())
    assert deduplicated_df.schema.names == corpus_df.schema.names
    assert Counter(row.doc_id for row in dropped_rows.elements()) == Counter(
        [0, 200, None, 203, 501]
    )
    assert drop_exact_duplicates(
        read_table(spark, empty_corpus_dir, "documents")
    ).isEmpty()
