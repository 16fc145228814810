"""Exact deduplication using two-pass Bloom filtering.

The first pass hashes every text and builds a Bloom filter of potential duplicates. The second pass shuffles only the
rows that match the filter and compares them by SHA-256. All other rows are known to be unique and skip the shuffle.
A false positive just forms a single-row group, so the result is exact.

Texts are duplicates if they are identical after ASCII lowercasing (A-Z only).
"""

import hashlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc_nulls_last,
    lower,
    monotonically_increasing_id,
    row_number,
    struct,
    xxhash64,
)

from tallyseal.llm.bloom import SHARD_WORDS, build_duplicate_bloom_filter
from tallyseal.llm.tasks import per_text
from tallyseal.llm.words import to_utf8_bytes
from tallyseal.operators.skew import with_group_totals
from tallyseal.sources.scratch import stored


def exact_duplicate_groups(
    documents: DataFrame, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, its duplicate group's ``keep_id`` and ``group_size``, ``kept`` and ``text_sha256``.

    Exactly one row per group is kept: the one with the largest ``doc_id``, with nulls lowest and ties broken
    arbitrarily. Null text is treated as empty. Texts of any length are read once, in linear time, and never shuffled.
    Other columns are not read. ``shard_words`` sets the Bloom filter's shard file size and does not affect the result.
    """
    digests = stored(
        documents.select("doc_id", _digest()).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    is_candidate = _may_repeat(digests, shard_words)

    unique_rows = digests.filter(~is_candidate).selectExpr(
        "doc_id", "digest", "doc_id", "1L", "true"
    )
    group_aggs = {"last": F.max(struct("doc_id", "row")), "group_size": count("*")}
    candidate_rows = with_group_totals(
        digests.filter(is_candidate), "digest", "row", group_aggs
    ).selectExpr(
        "doc_id",
        "digest",
        "last.doc_id AS keep_id",
        "group_size",
        "row = last.row AS kept",
    )
    return (
        candidate_rows.union(unique_rows)
        .withColumn("text_sha256", lower(F.hex("digest")))
        .drop("digest")
    )


def drop_exact_duplicates(
    documents: DataFrame, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Return the rows kept by :func:`exact_duplicate_groups`, with all columns. ``documents`` is scanned three times.

    Ties between duplicates with the same ID are broken arbitrarily.
    """
    rows = documents.select(struct("*").alias("row"), "doc_id", _digest())
    is_candidate = _may_repeat(rows.select("digest"), shard_words)
    # Spark also applies the rank limit before the shuffle, so each task emits one row per group regardless of its size.
    rank = row_number().over(
        Window.partitionBy("digest").orderBy(desc_nulls_last("doc_id"))
    )
    deduplicated = rows.filter(is_candidate).withColumn("rank", rank).filter("rank = 1")
    return (
        rows.filter(~is_candidate).select("row.*").union(deduplicated.select("row.*"))
    )


def _digest() -> Column:
    def sha256(texts: pa.Array) -> pa.Array:
        data, offsets = to_utf8_bytes(texts)
        lowercased = memoryview(data.lower())
        return pa.array(
            [
                hashlib.sha256(lowercased[start:end]).digest()
                for start, end in pairwise(offsets.tolist())
            ]
        )

    return per_text(sha256, "binary").alias("digest")


def _may_repeat(digests: DataFrame, shard_words: int) -> Column:
    hashes = xxhash64("digest")
    return build_duplicate_bloom_filter(digests, hashes, shard_words).might_contain(
        hashes
    )
