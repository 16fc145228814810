import random
from functools import partial
from itertools import product

import pyarrow as pa
import pytest

from tallyseal.llm.decontamination import (
    ContainmentConfig,
    _build_index_arrays,
    _ItemIndex,
    find_contamination,
)
from tallyseal.llm.words import split_normalized_words, shingles
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    replace_random_words,
    prose,
)
from tests.support import table

ITEMS_SCHEMA = "item_id bigint, text string"


def shingle_set(text):
    words = text.split()
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


@pytest.mark.parametrize(
    "search", [ContainmentConfig(), ContainmentConfig(block_bytes=20_000)]
)
def test_contamination_matches_brute_force_across_item_lengths(spark, search):
    rng = random.Random(0)
    items = [
        prose(1000 + i, n_words)
        for i, n_words in enumerate([5, 6, 9, 12, 21, 36, 37, 68, 150, 600] * 3)
    ]
    texts = [
        f"{prose(seed, rng.choice([0, 3, 100, 5000]))} {replace_random_words(item, seed, seed % 4)} {prose(-seed, seed % 50)}"
        for seed, item in enumerate(items * 5)
    ]

    rows = collect_sorted_by_id(
        find_contamination(
            documents(spark, texts),
            table(spark, ITEMS_SCHEMA, *enumerate(items)),
            search,
        )
    )

    item_shingles = list(map(shingle_set, items))
    for row, doc_shingles in zip(rows, map(shingle_set, texts), strict=True):
        containments = (len(item & doc_shingles) / len(item) for item in item_shingles)
        assert list(map(tuple, row.leaks)) == [
            leak for leak in enumerate(containments) if leak[1] >= 0.8
        ]
    assert 50 < sum(row.contaminated for row in rows) < len(texts)


def test_matching_ignores_formatting_and_does_not_span_documents(spark):
    items_df = table(
        spark,
        ITEMS_SCHEMA,
        (1, "What is the capital of France?"),
        (2, "too short"),
        (3, None),
    )
    texts = [
        "Q: WHAT is the\ncapital, of “France”",
        "what is the",
        "capital of france",
        "too short",
        None,
    ]
    rows = collect_sorted_by_id(find_contamination(documents(spark, texts), items_df))
    assert [row.contaminated for row in rows] == [True, False, False, True, False]


def test_items_shorter_than_a_shingle_match_as_exact_phrases(spark):
    texts = [prose(seed, seed % 30) for seed in range(120)]
    items = [
        " ".join(prose(seed, 9).split()[seed % 3 :][: 1 + seed % 5])
        for seed in range(60)
    ]
    items_df = table(spark, ITEMS_SCHEMA, *enumerate(items))
    result_df = find_contamination(
        documents(spark, texts), items_df, ContainmentConfig(block_bytes=9000)
    )
    expected = [
        [
            (item_id, 1)
            for item_id, item in enumerate(items)
            if f" {item} " in f" {text} "
        ]
        for text in texts
    ]
    assert [
        list(map(tuple, row.leaks)) for row in collect_sorted_by_id(result_df)
    ] == expected
    assert {
        len(items[item_id].split()) for leaks in expected for item_id, _ in leaks
    } == {1, 2, 3, 4, 5}


@pytest.mark.parametrize("count", [100, 4000])
def test_shared_instruction_prefix_does_not_generate_candidates(count):
    instruction = prose(-1, 30)
    config = ContainmentConfig()
    items = [f"{instruction} {prose(1000 + i, 8 + i % 20)}" for i in range(count)]
    texts = [
        f"{prose(seed, 50)} {instruction} filler {prose(-seed, 50)}"
        for seed in range(2, 200)
    ]
    texts += [
        f"{prose(seed, 50)} {replace_random_words(items[seed], seed, seed % 3)}"
        for seed in range(30)
    ]
    index = _ItemIndex(
        _build_index_arrays(pa.table({"item_id": range(count), "text": items}), config),
        config,
    )
    get_shingles = partial(shingles, split_normalized_words(pa.array(texts)))

    pairs = product(
        enumerate(map(shingle_set, texts)), enumerate(map(shingle_set, items))
    )
    containments = (
        (doc_id, item_id, len(item & doc) / len(item))
        for (doc_id, doc), (item_id, item) in pairs
    )
    assert sorted(index.leaks(get_shingles)) == [
        leak for leak in containments if leak[2] >= 0.8
    ]
    assert index.candidates(*get_shingles(5)).shape[1] < 60


def test_items_are_indexed_on_executors_without_collect_or_broadcast(
    spark, monkeypatch
):
    items_df = table(
        spark,
        ITEMS_SCHEMA,
        (2**60 + 1, prose(1, 20)),
        (None, prose(2, 20)),
        (0, prose(3, 20)),
    )
    corpus_df = documents(spark, [prose(seed) for seed in range(4)])
    for method_name in ("toLocalIterator", "toArrow", "toPandas"):
        monkeypatch.setattr(
            type(items_df),
            method_name,
            lambda *_: pytest.fail("the items were gathered"),
        )
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda _: pytest.fail("the index was broadcast"),
    )

    rows = collect_sorted_by_id(find_contamination(corpus_df, items_df))
    assert [[leak.item_id for leak in row.leaks] for row in rows] == [
        [],
        [2**60 + 1],
        [None],
        [0],
    ]
