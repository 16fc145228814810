import random
import re
import string
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.errors import AnalysisException
from pyspark.sql.functions import array_join, col, lit, regexp_extract_all
from tokenizers import Tokenizer

from tallyseal.llm.byte_bpe import ByteBpe, _WordCache, encode_documents
from tallyseal.llm.split_pattern import JAVA_SPLIT_PATTERN, SPLIT_PATTERN
from tallyseal.llm.token_files import (
    TokenFileLayout,
    read_token_files,
    write_token_files,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, documents, prose
from tests.support import get_executed_plan, session_settings

# Synthetic test strings, built from characters that exercise the split pattern's boundaries.
_EDGE_CASE_CHARACTERS = [
    *"aeslt'' \n\t.,-09É漢🙂",
    "  ",
    "\u00a0",
    "\u0085",
    "\u2003",
    "\u3000",
    "\u1680",
    "\u205f",
    "\x1f",
    "’",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    prose(1),
    *(
        "".join(random.Random(seed).choices(_EDGE_CASE_CHARACTERS, k=40))
        for seed in range(300)
    ),
]

_RECENT_UNICODE_TEXTS = [
    f"{letter}'s" for letter in "\u0870\ua7c0\U0001e290\U00031350\U00010d4a\U00016ac0"
]
_LONG_WORDS = [
    "".join(random.Random(length).choices(alphabet, k=length))
    for alphabet in (string.ascii_letters, "ethns", "01", "=-*", "漢字かな")
    for length in (128, 129, 1500)
]


@pytest.mark.parametrize(
    ("name", "shard_bytes"),
    [
        ("byte_bpe_50k", 16 << 20),
        ("byte_bpe_50k", 3000),
        ("byte_bpe_multi_50k", 50_000),
    ],
)
def test_encode_documents_matches_tiktoken_and_round_trips(
    spark, tokenizer_dir, name, shard_bytes
):
    bpe = ByteBpe.from_rank_file(f"{tokenizer_dir}/{name}.tiktoken")
    reference = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={}
    )

    texts = [*TEXTS, *_RECENT_UNICODE_TEXTS, *_LONG_WORDS]
    encoded_df = encode_documents(documents(spark, texts), bpe, shard_bytes)
    rows = collect_sorted_by_id(
        encoded_df.withColumn("decoded", bpe.decode(col("ids")))
    )

    assert [row.ids for row in rows] == [
        reference.encode_ordinary(text or "") for text in texts
    ]
    assert [bytes(row.decoded) for row in rows] == [
        (text or "").encode() for text in texts
    ]


def test_encode_expression_handles_full_texts_and_very_long_word(spark, tokenizer_dir):
    bpe = ByteBpe.from_rank_file(f"{tokenizer_dir}/byte_bpe_50k.tiktoken")
    reference = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={}
    )
    texts = [
        *TEXTS[1:],
        "".join(random.Random(0).choices(string.ascii_lowercase, k=40_000)),
    ]
    rows = collect_sorted_by_id(
        documents(spark, texts).select("doc_id", bpe.encode(col("text")))
    )
    assert [ids for _, ids in rows] == list(map(reference.encode_ordinary, texts))


def test_character_classes_match_tiktoken_for_all_code_points(spark):
    all_chars = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    java_patterns = [r"\s", *re.findall(r"\[\\p.*?\]", JAVA_SPLIT_PATTERN)[:2]]
    columns = (
        array_join(regexp_extract_all("text", lit(f"(?U){pattern}"), 0), "")
        for pattern in java_patterns
    )
    byte_ranks = {bytes([value]): value for value in range(256)}
    for category, actual in zip(
        [r"\s", r"\p{L}", r"\p{N}"],
        documents(spark, [all_chars]).select(*columns).first(),
    ):
        reference = tiktoken.Encoding(
            "bytes", pat_str=category, mergeable_ranks=byte_ranks, special_tokens={}
        )
        assert set(actual) == set(bytes(reference.encode_ordinary(all_chars)).decode())


def test_word_cache_handles_hash_collisions(tmp_path):
    cache = _WordCache(str(tmp_path), 1)
    cache.write(
        0,
        [
            pa.record_batch(
                {"word": ["a", "b", "c"], "ids": [[1], [2, 2], [3]], "hash": [5, 5, 9]}
            )
        ],
    )
    assert cache._look_up(0, np.array([5, 5]), pa.array(["b", "a"])).to_pylist() == [
        [2, 2],
        [1],
    ]
    with pytest.raises(LookupError):
        cache._look_up(0, np.array([5]), pa.array(["c"]))


def test_decode_preserves_partial_utf8_and_replaces_unknown_ids(spark):
    bpe = ByteBpe({bytes([value]): value for value in range(256)})
    (decoded,) = spark.range(1).select(bpe.decode(lit([0xC3, 65, 999, -1]))).first()
    assert bytes(decoded) == b"\xc3A" + 2 * "\ufffd".encode()


def test_rank_map_does_not_bloat_plan_string(spark, tokenizer_dir):
    bpe = ByteBpe.from_rank_file(f"{tokenizer_dir}/byte_bpe_50k.tiktoken")
    plan = get_executed_plan(
        spark.range(1).select(bpe.encode(col("id").cast("string")).alias("ids"))
    )
    assert len(plan.encode()) < 250_000


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe({b"a": 0})


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_files_store_tokenizer_ids_in_order(spark, tokenizer_dir, tmp_path, name):
    reference = Tokenizer.from_file(f"{tokenizer_dir}/{name}")
    reference.encode_special_tokens = True
    expected = [
        [*reference.encode(text or "", add_special_tokens=False).ids, 7]
        for text in TEXTS
    ]

    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        write_token_files(
            documents(spark, TEXTS),
            str(tmp_path),
            f"{tokenizer_dir}/{name}",
            7,
            TokenFileLayout(shards=3),
        )
    rows = collect_sorted_by_id(read_token_files(spark, str(tmp_path)))

    assert [row.ids for row in rows] == expected
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(map(len, expected))
    )
    files = sorted((tmp_path / "tokens").glob("part-*"))
    assert [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ] == list(range(len(TEXTS)))


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_layout_supports_predicate_pushdown_and_column_pruning(
    spark, tokenizer_dir, tmp_path, encoding, stored_as
):
    df = documents(spark, [prose(seed) for seed in range(600)])
    tokenizer_path = f"{tokenizer_dir}/byte_bpe_50k.json"
    write_token_files(
        df,
        str(tmp_path),
        tokenizer_path,
        0,
        TokenFileLayout(encoding, 100_000, page_rows=20, shards=1),
    )

    (file,) = (tmp_path / "tokens").glob("part-*")
    metadata = pq.read_metadata(file)
    doc_id_chunk = metadata.row_group(0).column(0)
    ids_chunk = metadata.row_group(0).column(4)
    assert metadata.num_row_groups > 1 and stored_as in ids_chunk.encodings
    assert doc_id_chunk.has_column_index and ids_chunk.has_offset_index

    plan = get_executed_plan(
        read_token_files(spark, str(tmp_path)).filter("doc_id = 5").select("start")
    )
    assert "EqualTo(doc_id,5)" in plan and "ids#" not in plan
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(df, str(tmp_path), tokenizer_path, 0)
