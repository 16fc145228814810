"""Bloom filters over a column of 64-bit hashes, built and probed on the executors.

Each hash sets four bits in one 64-bit word. Each task builds two bitmaps: bits set at least once and bits set at least
twice. These pairs can be merged in any order, because a bit is set twice if either side set it twice or both set it
once. Tasks shuffle only the words they modified.

The merged filter is split into shards of bounded size and written to the shared folder, where probing tasks memory-map
it. It is never broadcast or collected. Each shard is repeatedly halved by ORing its halves while it stays sparse, so
its size adapts to its contents. The false positive rate is about 1%, and there are no false negatives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tallyseal.llm.arrays import indices_by_key, find_runs, mix64
from tallyseal.llm.routing import MESSAGE_SCHEMA, RecordCodec, ShardRouter, write_shards
from tallyseal.llm.shared_files import mmap_arrays, create_shared_folder, write_arrays
from tallyseal.llm.tasks import map_batches

SHARD_WORDS = 1 << 22

_BITS_PER_HASH = 4
_MAX_DENSITY = 1 / 4
_HASH_BATCH_SIZE = 1 << 20
_ONCE, _TWICE = range(2)


@dataclass(frozen=True)
class BloomFilter:
    """A sharded on-disk Bloom filter of ``shards * shard_words`` words. Word ``i`` belongs to shard ``i % shards``."""

    folder: str
    shards: int
    shard_words: int
    _mapped: dict[int, np.ndarray] = field(
        default_factory=dict, repr=False, compare=False
    )

    def might_contain(self, hashes: Column) -> Column:
        """Test non-null hashes for membership. False means the hash is definitely not in the filter."""

        def probe(values: pa.Array) -> pa.Array:
            word_indices, masks = self._bits_of(values.to_numpy())
            matches = np.empty(len(word_indices), bool)
            for shard, rows in indices_by_key(word_indices % self.shards):
                words = self._shard(shard)
                matches[rows] = (
                    words[word_indices[rows] // self.shards % len(words)] & masks[rows]
                    == masks[rows]
                )
            return pa.array(matches)

        return arrow_udf(probe, "boolean")(hashes)

    def _bits_of(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and bit mask for each hash."""
        mixed_hashes = mix64(hashes.view(np.uint64)).view(np.int64)
        masks = np.zeros(len(hashes), np.int64)
        for bit in range(_BITS_PER_HASH):
            masks |= 1 << (mixed_hashes >> 6 * bit & 63)
        return hashes % (self.shards * self.shard_words), masks

    def _shard(self, shard: int) -> np.ndarray:
        if shard not in self._mapped:
            self._mapped[shard] = mmap_arrays(f"{self.folder}/{shard}.arrow")["words"]
        return self._mapped[shard]


def build_bloom_filter(
    df: DataFrame, hashes: Column, shard_words: int = SHARD_WORDS
) -> BloomFilter:
    """Build a Bloom filter from the non-null ``hashes`` of ``df``. The input is scanned twice."""
    return _build_filter(df, hashes, shard_words, _ONCE)


def build_duplicate_bloom_filter(
    df: DataFrame, hashes: Column, shard_words: int = SHARD_WORDS
) -> BloomFilter:
    """Like :func:`build_bloom_filter`, but only for hashes that occur in more than one row."""
    return _build_filter(df, hashes, shard_words, _TWICE)


def _build_filter(
    df: DataFrame, hashes: Column, shard_words: int, bitmap_index: int
) -> BloomFilter:
    """Build a filter from the ``_ONCE`` or ``_TWICE`` bitmap. Allocating one word per row keeps bit collisions rare."""
    num_words = max(df.count(), 1)
    shard_words = 1 << (min(num_words, shard_words) - 1).bit_length()
    bloom = BloomFilter(
        create_shared_folder(df.sparkSession, "bloom"),
        math.ceil(num_words / shard_words),
        shard_words,
    )
    router = ShardRouter(_BLOOM_WORDS_CODEC, bloom.shards)

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for values in _batch_hashes(batch[0].to_numpy() for batch in batches):
            yield router.send(
                np.array([*bloom._bits_of(values), np.zeros_like(values)])
            )

    def merge_shard(shard: int, batches: Iterator[pa.RecordBatch]) -> None:
        once, twice = bitmaps = np.zeros((2, shard_words), np.int64)
        for word_indices, batch_once, batch_twice in map(
            _merge_words, router.received(batches)
        ):
            word_indices //= bloom.shards
            twice[word_indices] |= batch_twice | once[word_indices] & batch_once
            once[word_indices] |= batch_once
        write_arrays(
            f"{bloom.folder}/{shard}.arrow",
            {"words": _reduce_words(bitmaps[bitmap_index])},
        )

    write_shards(
        router.delivered(
            map_batches(df.select(hashes.alias("hash")), set_bits, MESSAGE_SCHEMA)
        ),
        bloom.shards,
        merge_shard,
    )
    return bloom


def _batch_hashes(chunks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        if (size := size + len(chunk)) >= _HASH_BATCH_SIZE:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if buffer:
        yield np.concatenate(buffer)


def _merge_words(words: np.ndarray) -> np.ndarray:
    """Merge into one (word index, once, twice) record per index, in ascending order. The stride doubles each pass."""
    word_indices, once, twice = sorted_words = words.take(np.argsort(words[0]), axis=1)
    stride = 1
    while len(idx := np.flatnonzero(word_indices[:-stride] == word_indices[stride:])):
        twice[idx] |= twice[idx + stride] | once[idx] & once[idx + stride]
        once[idx] |= once[idx + stride]
        stride *= 2
    return sorted_words.take(find_runs(word_indices)[0], axis=1)


def _reduce_words(words: np.ndarray) -> np.ndarray:
    while len(words) > 1:
        halved = np.bitwise_or(*np.split(words, 2))
        if np.bitwise_count(halved.view(np.uint64)).mean() > 64 * _MAX_DENSITY:
            break
        words = halved
    return words


def _delta_encode(words: np.ndarray) -> list[np.ndarray]:
    word_indices, once, twice = _merge_words(words)
    return [np.diff(word_indices, prepend=0), once, twice]


_BLOOM_WORDS_CODEC = RecordCodec(
    homes=lambda words: words[0],
    encoded=_delta_encode,
    decoded=lambda arrays: np.array([np.cumsum(arrays[0]), *arrays[1:]]),
)
