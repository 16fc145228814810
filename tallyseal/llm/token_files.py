"""Store token ids as Parquet list columns, laid out for selective reads.

A token folder contains two tables. ``tokens`` has one row per document, sorted by ``doc_id``, with one file per shard.
``shards`` records the global token offset of each shard. Row groups and pages are small and pages are indexed, so a
filter on ``doc_id`` decodes only the matching pages, and a query that omits ``ids`` reads no token data.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, spark_partition_id, xxhash64
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyseal.llm.arrays import list_array, offsets_of
from tallyseal.llm.columns import sanitize_text
from tallyseal.llm.tasks import map_batches, slice_batches
from tallyseal.llm.words import split_for_bpe

_TOKEN_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, ids array<int>"
)
_SHARD_SCHEMA = "shard int, first_doc_id bigint, last_doc_id bigint, n_documents bigint, shard_start bigint"

_SLICE_BYTES = 4 << 20
_WORD_CACHE_BYTES = 16 << 20
_WORDS_PER_CALL = 2048


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet settings for token ids: ``dictionary`` or ``delta`` encoding, row group size and page size.

    If ``shards`` is not set, Spark chooses the partition count as it does for any shuffle.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256
    shards: int | None = None

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"the encoding is dictionary or delta, not {self.encoding!r}"
            )

    def writer_options(self) -> dict[str, object]:
        return {
            "compression": "zstd",
            "maxRecordsPerFile": 0,
            # The Parquet v2 writer delta-encodes integers when dictionary encoding is disabled.
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
        }


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Encode each ``text`` with a ``tokenizers`` JSON file, append ``end_id``, and write a new token folder.

    The tokenizer adds no special tokens and encodes special-token strings as plain text. A null or empty text yields
    only ``end_id``. Null doc ids sort first; rows with duplicate ids are all written, ordered by text hash. Only
    ``doc_id`` and ``text`` are read. Long texts are never truncated or split across rows. The tokenizer file only
    needs to exist on the driver.
    """
    spark = documents.sparkSession
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encoder = _get_encoder(definition.value)
        tokens_written = 0
        for batch in slice_batches(batches, _SLICE_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield {
                "doc_id": batch["doc_id"],
                "shard": batch["shard"],
                "offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": list_array(offsets, ids),
            }
            tokens_written += len(ids)

    tokens = map_batches(
        _partition_into_shards(documents, layout.shards), encode_shard, _TOKEN_SCHEMA
    )
    tokens.write.options(**layout.writer_options()).parquet(f"{folder}/tokens")
    _build_shard_index(
        spark.read.schema(_TOKEN_SCHEMA).parquet(f"{folder}/tokens")
    ).write.parquet(f"{folder}/shards")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``."""
    tokens = spark.read.schema(_TOKEN_SCHEMA).parquet(f"{folder}/tokens")
    # Safe to broadcast: 12 bytes per file is less than Spark already holds for the file listing.
    starts = broadcast(
        spark.read.schema(_SHARD_SCHEMA)
        .parquet(f"{folder}/shards")
        .select("shard", "shard_start")
    )
    return tokens.join(starts, "shard").selectExpr(
        "doc_id", "shard_start + offset AS start", "n_tokens", "ids"
    )


def _partition_into_shards(documents: DataFrame, n_shards: int | None) -> DataFrame:
    """Range-partition and sort by ``doc_id``. Shuffles before tokenizing because texts are smaller than their ids."""
    texts = documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    # The last two sort keys allow a partition boundary between rows with the same id, or even identical rows.
    keyed = texts.withColumns(
        {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
    )
    sort_keys = ["doc_id", "text_hash", "origin"]
    sharded = (
        keyed.repartitionByRange(n_shards, *sort_keys)
        if n_shards
        else keyed.repartitionByRange(*sort_keys)
    )
    return sharded.sortWithinPartitions(*sort_keys).select(
        "doc_id", "text", spark_partition_id().alias("shard")
    )


def _build_shard_index(tokens: DataFrame) -> DataFrame:
    shards = tokens.groupBy("shard").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        count("*").alias("n_documents"),
        F.sum("n_tokens").alias("size"),
    )
    return shards.withColumn(
        "shard_start", F.sum("size").over(Window.orderBy("shard")) - col("size")
    ).drop("size")


class _CachingEncoder:
    """Tokenizer wrapper that caches token ids per distinct word when the tokenizer type makes that safe.

    The cache fills up to a fixed byte limit and never evicts, since frequent words tend to appear early.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level(json.loads(definition))
        self._token_bytes = np.zeros(
            max(self._tokenizer.get_vocab().values()) + 1, np.int64
        )
        for token, token_id in self._tokenizer.get_vocab().items():
            self._token_bytes[token_id] = len(token)
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offset of each text."""
        if not self._by_word:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            ids = np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings), np.int32
            )
            return ids, offsets_of([len(encoding) for encoding in encodings])

        words = split_for_bpe(texts)
        cache_indices = words.places_in(self._words)
        new_words = words.vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        known_ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        if (
            self._words.nbytes + new_words.nbytes + known_ids.nbytes
            <= _WORD_CACHE_BYTES
        ):
            self._words, self._ids = (
                pa.concat_arrays([self._words, new_words]),
                known_ids,
            )
        tokens = known_ids.take(cache_indices).take(words.ids)
        return (
            tokens.values.to_numpy(),
            tokens.offsets.to_numpy().astype(np.int64)[words.offsets],
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in batches, recovering word boundaries from token lengths (one character per input byte)."""
        strings = words.to_numpy(zero_copy_only=False).tolist()
        batches = (
            [strings[start : start + _WORDS_PER_CALL]]
            for start in range(0, len(strings), _WORDS_PER_CALL)
        )
        encode = self._tokenizer.encode_batch_fast
        ids_per_batch = (
            encode(batch, is_pretokenized=True, add_special_tokens=False)[0].ids
            for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(ids_per_batch), np.int32)
        word_offsets = offsets_of(pc.binary_length(words).to_numpy())
        return list_array(
            np.searchsorted(offsets_of(self._token_bytes[ids]), word_offsets), ids
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    return _CachingEncoder(definition)


def _is_plain_byte_level(definition: dict) -> bool:
    """Check for byte-level BPE with the standard split regex, a full byte alphabet and no modifying options."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    modifiers = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    modifiers += [definition.get("normalizer"), pre_tokenizer.get("add_prefix_space")]
    has_every_byte = all(byte in model["vocab"] for byte in ByteLevel.alphabet())
    uses_standard_split = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    return uses_standard_split and has_every_byte and not any(modifiers)
