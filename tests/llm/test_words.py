import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyseal.llm.hashed_words import split_hashed
from tallyseal.llm.tasks import per_text, iter_text_slices
from tallyseal.llm.words import shingles, split_words
from tests.support import collect_sorted_rows

TEXTS = st.lists(st.text("ab é\n\t ", max_size=30), min_size=1, max_size=6)


def split_by_offsets(values, offsets):
    return [
        list(values[start:end])
        for start, end in zip(offsets, offsets[1:], strict=False)
    ]


@settings(database=None, deadline=None, derandomize=True)
@given(TEXTS)
def test_split_words_matches_regex_on_sliced_array(texts):
    words = split_words(pa.array(["before", *texts, "after"])[1:-1])
    actual = split_by_offsets(
        words.vocabulary.take(words.ids).to_pylist(), words.offsets
    )
    assert actual == [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]


@settings(database=None, deadline=None, derandomize=True)
@given(TEXTS)
def test_shingles_are_independent_of_other_texts_in_batch(texts):
    batch_shingles = split_by_offsets(*shingles(split_words(pa.array(texts)), 3))
    assert batch_shingles == [
        list(shingles(split_words(pa.array([text])), 3)[0]) for text in texts
    ]


@settings(database=None, deadline=None, derandomize=True)
@given(TEXTS | st.lists(st.text("abcdefg\0é ", max_size=80), min_size=1, max_size=6))
def test_word_hash_in_sliced_array_matches_standalone_hash(texts):
    words = split_hashed(pa.array(["before", *texts, "after"])[1:-1])
    tokenized_texts = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    expected = [
        [split_hashed(pa.array([word])).hashes.item() for word in tokens]
        for tokens in tokenized_texts
    ]
    assert split_by_offsets(words.hashes[words.ids].tolist(), words.offsets) == expected


def test_word_hash_depends_on_every_byte_and_its_position():
    edited = {
        "a" * before + char + "a" * after
        for before in range(40)
        for after in range(40)
        for char in "ab\0"
    }
    reordered = {
        f"{first:08}{second:08}" for first in range(200) for second in range(200)
    }
    unique_words = sorted(
        edited | reordered | {"a" * 500_000 + suffix for suffix in "ab"}
    )
    words = split_hashed(pa.array([" ".join(unique_words)] * 2))
    assert words.ids.tolist() == [*range(len(unique_words))] * 2


def test_slices_cover_all_texts_and_long_text_starts_new_slice():
    texts = pa.array(["a", "b", "c" * 5000, "d", "e" * 900])
    assert list(iter_text_slices(texts, 1000)) == [
        slice(0, 2),
        slice(2, 4),
        slice(4, 5),
    ]


def test_per_text_handles_null_large_and_invalid_utf8_texts(spark):
    # The invalid UTF-8 byte is synthetic test data.
    texts_df = spark.sql(
        "SELECT explode(array(NULL, string(X'61FF'), repeat('word ', 2000000))) AS text"
    )
    counts_df = texts_df.select(
        per_text(lambda batch: pa.array(split_words(batch).counts), "bigint")
    )
    assert collect_sorted_rows(counts_df) == [(0,), (1,), (2_000_000,)]
