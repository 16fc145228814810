"""Byte-level BPE implemented with Spark expressions.

Each word starts as an array of its bytes. The ``aggregate`` higher-order function then repeatedly merges the adjacent
pair with the lowest rank, looking up ranks in a literal in the query plan. Decoding concatenates each token's bytes.

Words repeat across a corpus, so :func:`encode_documents` encodes each distinct word exactly once. The results are
cached in the shared folder in shards of bounded size, which tasks memory-map. The texts themselves are never shuffled.
"""

import base64
import json
import math
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    array_repeat,
    call_function,
    col,
    concat,
    crc32,
    flatten,
    from_json,
    get,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tallyseal.llm.arrays import list_array, indices_by_key
from tallyseal.llm.routing import write_shards
from tallyseal.llm.shared_files import mmap_arrays, create_shared_folder, write_arrays
from tallyseal.llm.split_pattern import JAVA_SPLIT_PATTERN
from tallyseal.llm.tasks import map_slices, per_text
from tallyseal.llm.words import from_utf8_bytes, split_for_bpe, to_utf8_bytes
from tallyseal.sources.scratch import stored

# Each token is represented by the code point at this offset plus its rank, which always takes four bytes in UTF-8.
_FIRST_SYMBOL = 0x10000
_SYMBOL_BYTES, _PAIR_BYTES = 4, 8
_NO_TOKEN = chr(0x10FFFF).encode()

# For words up to this many bytes, rescanning all pairs at each step is cheaper than maintaining a merge queue.
_SHORT_WORD_THRESHOLD = 128

_MERGES_PER_BUCKET = 3
_SLICE_BYTES = 4 << 20

# The approximate per-word overhead in a cache shard, and the seed used by Spark's xxhash64.
_ENTRY_BYTES, _HASH_SEED = 32, 42

# Maps a symbol pair to its merge: the merged token (or ``_NO_TOKEN``) followed by the pair. Merges sort by rank.
_Ranker = Callable[[Column], Column]


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer. ``ranks`` maps each byte sequence to its rank, which is also its token id."""

    ranks: Mapping[bytes, int]

    def __post_init__(self) -> None:
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def from_rank_file(cls, path: str) -> "ByteBpe":
        """Load a ``.tiktoken`` file, in which each line holds a Base64-encoded byte sequence and its rank."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(piece): int(rank) for piece, rank in lines})

    def encode(self, text: Column) -> Column:
        """Encode text as token ids, without special tokens. Each match of the split pattern is encoded separately."""
        words = regexp_extract_all(text, lit(JAVA_SPLIT_PATTERN), 0)

        def encode_words(rank_map: Column) -> Column:
            def look_up_merge(pair: Column) -> Column:
                bucket = get(rank_map, (crc32(pair) % len(self._buckets)).cast("int"))
                before_pair = call_function(
                    "substring_index", bucket, pair, lit(1)
                ).cast("binary")
                return concat(
                    substring(before_pair, -_SYMBOL_BYTES - 1, _SYMBOL_BYTES), pair
                )

            return flatten(
                transform(
                    words, lambda word: self._fold(word.cast("binary"), look_up_merge)
                )
            )

        return _let(_binary_array_literal(self._buckets), encode_words)

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes. Null and out-of-vocabulary ids become U+FFFD."""
        pieces = {rank: piece for piece, rank in self.ranks.items()}
        table = _binary_array_literal(map(pieces.get, range(max(pieces) + 1)))
        return _concat_binary(transform(ids, lambda token: get(table, token)))

    def _fold(self, word: Column, merge_of: _Ranker) -> Column:
        """Encode one word as token ids. The accumulator holds a byte array with one fixed-width symbol per token."""
        byte_symbols = _binary_array_literal(
            _symbol(self.ranks[bytes([value])]) for value in range(256)
        )
        symbols = transform(
            split(F.decode(word, "ISO-8859-1"), ""),
            lambda byte: get(byte_symbols, F.ascii(byte)),
        )
        by_rescan, by_queue = (
            merge(_concat_binary(symbols), length(word), merge_of)
            for merge in (_merge_by_rescan, _merge_with_queue)
        )
        tokens = when(length(word) <= _SHORT_WORD_THRESHOLD, by_rescan).otherwise(
            by_queue
        )
        return transform(tokens, lambda symbol: F.ascii(symbol) - _FIRST_SYMBOL)

    @cached_property
    def _buckets(self) -> list[bytes]:
        """The rank map as a hash table. Each bucket holds ``token=pair;`` entries, followed by a sentinel for misses.

        Spark's own map type uses linear-time lookups, and is printed in full in every plan description.
        """
        buckets = [b""] * (len(self.ranks) // _MERGES_PER_BUCKET)
        for token, rank in self.ranks.items():
            if len(pieces := self._last_merge(token)) == 2:
                pair = b"".join(_symbol(self.ranks[piece]) for piece in pieces)
                buckets[zlib.crc32(pair) % len(buckets)] += (
                    _symbol(rank) + b"=" + pair + b";"
                )
        return [entries + _NO_TOKEN + b"=" for entries in buckets]

    def _last_merge(self, token: bytes) -> list[bytes]:
        """Return the two pieces that merge into ``token``. They are the same within any word as in isolation."""
        pieces = [bytes([value]) for value in token]
        while len(pieces) > 2:
            ranks = [
                self.ranks.get(left + right, math.inf)
                for left, right in pairwise(pieces)
            ]
            if min(ranks) == math.inf:
                break
            idx = ranks.index(min(ranks))
            pieces[idx : idx + 2] = [pieces[idx] + pieces[idx + 1]]
        return pieces


def encode_documents(
    documents: DataFrame, tokenizer: ByteBpe, shard_bytes: int = 16 << 20
) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` of its full ``text``, matching :meth:`ByteBpe.encode`.

    Null or empty text produces no ids, duplicate rows are preserved, and other columns are not read. When a pair
    occurs more than once, the leftmost is merged first. Runtime is linear in text length, but each word is scanned
    once per distinct merge in it: seconds for 40,000 unbroken random letters, and minutes for a million. The input is
    read twice and must be identical both times. ``shard_bytes`` does not affect the result.
    """

    def extract_distinct_words(batch: pa.RecordBatch) -> Iterator[dict]:
        yield {"word": split_for_bpe(batch["text"]).vocabulary}

    words = stored(
        map_slices(
            documents.select("text"),
            extract_distinct_words,
            "word string",
            _SLICE_BYTES,
        ).distinct()
    )
    (total_bytes,) = words.select(
        zeroifnull(F.sum(octet_length("word").cast("long") + _ENTRY_BYTES))
    ).first()
    cache = _WordCache(
        create_shared_folder(documents.sparkSession, "bpe-memo"),
        1 + total_bytes // shard_bytes,
    )
    encoded = words.withColumns(
        {"ids": tokenizer.encode(col("word")), "hash": xxhash64("word")}
    )
    write_shards(
        encoded.withColumn("shard", pmod("hash", lit(cache.shards)).cast("int")),
        cache.shards,
        cache.write,
    )
    return documents.select(
        "doc_id", per_text(cache.recall, "array<int>", _SLICE_BYTES).alias("ids")
    )


@dataclass(frozen=True)
class _WordCache:
    """An on-disk cache of token ids per word. Lookups search by hash, then compare the words to rule out collisions."""

    folder: str
    shards: int

    def write(self, shard: int, batches: Iterator[pa.RecordBatch]) -> None:
        rows = pa.concat_batches(list(batches)).sort_by("hash")
        (word_bytes, word_offsets), ids = (
            to_utf8_bytes(rows["word"]),
            rows["ids"].values.to_numpy(),
        )
        arrays = {
            "hashes": rows["hash"].to_numpy(),
            "spellings": np.frombuffer(word_bytes, np.uint8),
            "bounds": word_offsets,
            "ids": ids.astype(np.min_scalar_type(ids.max(initial=0))),
            "offsets": rows["ids"].offsets.to_numpy(),
        }
        write_arrays(f"{self.folder}/{shard}.arrow", arrays)

    def recall(self, texts: pa.Array) -> pa.ListArray:
        words = split_for_bpe(texts)
        word_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, word_bytes, repeat(_HASH_SEED)), np.uint64
        ).view(np.int64)
        results = [pa.array([], pa.list_(pa.int32()))]
        rows = np.empty(len(hashes), np.int64)
        offset = 0
        for shard, indices in indices_by_key(hashes % self.shards):
            # Sort by hash for CPU cache locality: consecutive binary searches then follow nearly the same path.
            indices = indices[np.argsort(hashes[indices])]
            rows[indices], offset = offset + np.arange(len(indices)), offset + len(
                indices
            )
            results.append(
                self._look_up(shard, hashes[indices], words.vocabulary.take(indices))
            )
        token_ids = pa.concat_arrays(results).take(rows[words.ids])
        return list_array(token_ids.offsets.to_numpy()[words.offsets], token_ids.values)

    def _look_up(self, shard: int, hashes: np.ndarray, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of words in one shard, resolving hash collisions by linear probing."""
        arrays = mmap_arrays(f"{self.folder}/{shard}.arrow")
        cached = from_utf8_bytes(arrays["spellings"], arrays["bounds"])
        rows = np.searchsorted(arrays["hashes"], hashes)
        pending = np.arange(len(words))
        while len(pending):
            if (
                rows[pending].max() >= len(cached)
                or (arrays["hashes"][rows[pending]] != hashes[pending]).any()
            ):
                raise LookupError(
                    "a word was never folded, so the documents have changed while they were encoded"
                )
            pending = pending[
                pc.not_equal(cached.take(rows[pending]), words.take(pending)).to_numpy(
                    zero_copy_only=False
                )
            ]
            rows[pending] += 1
        return (
            list_array(arrays["offsets"], arrays["ids"])
            .take(rows)
            .cast(pa.list_(pa.int32()))
        )


def _merge_by_rescan(symbols: Column, count: Column, merge_of: _Ranker) -> Column:
    """Apply BPE merges to a word of ``count`` symbols, rescanning all pairs at each step."""

    def make_state(tokens: Column, done: Column) -> Column:
        return struct(tokens.alias("tokens"), done.alias("settled"))

    def merge_best_pair(tokens: Column) -> Column:
        def apply_merge(best: Column) -> Column:
            token = substring(best, 1, _SYMBOL_BYTES)
            pair = substring(best, _SYMBOL_BYTES + 1, _PAIR_BYTES)
            # Occurrences of the pair are replaced from left to right, as BPE requires.
            next_state = make_state(
                replace(tokens, pair, token).cast("binary"),
                length(tokens) == _PAIR_BYTES,
            )
            return when(
                token == lit(_NO_TOKEN), make_state(tokens, lit(True))
            ).otherwise(next_state)

        return _let(
            array_min(transform(_sliding_windows(tokens, _PAIR_BYTES), merge_of)),
            apply_merge,
        )

    return aggregate(
        array_repeat(lit(0), count - 1),
        make_state(symbols, lit(False)),
        lambda acc, _: when(acc["settled"], acc).otherwise(
            merge_best_pair(acc["tokens"])
        ),
        lambda acc: _sliding_windows(acc["tokens"], _SYMBOL_BYTES),
    )


def _merge_with_queue(symbols: Column, count: Column, merge_of: _Ranker) -> Column:
    """Like :func:`_merge_by_rescan`, but queue candidate merges and rank only the pairs around each new token.

    A stale queue entry, whose pair no longer occurs, is a no-op. Each merged pair enqueues at most four more.
    """

    def make_state(tokens: Column, queue: Column) -> Column:
        return struct(tokens.alias("tokens"), queue.alias("queue"))

    def find_merges(pairs: Column) -> Column:
        merges = transform(
            array_distinct(pairs.cast("array<string>")),
            lambda pair: merge_of(pair.cast("binary")),
        )
        return F.filter(merges, lambda merge: merge < lit(_NO_TOKEN))

    def apply_merge(acc: Column, best: Column) -> Column:
        token = substring(best, 1, _SYMBOL_BYTES)
        pair = substring(best, _SYMBOL_BYTES + 1, _PAIR_BYTES)
        pending = array_remove(acc["queue"], best)

        def get_new_pairs(segment: Column) -> Column:
            after = substring(segment, 1, _SYMBOL_BYTES)
            before = substring(segment, -_SYMBOL_BYTES, _SYMBOL_BYTES)
            adjacent_pairs = array(concat(token, after), concat(before, token))
            return when(length(segment) > 0, adjacent_pairs).otherwise(
                array(concat(token, token))
            )

        def join_segments(segments: Column) -> Column:
            new_merges = find_merges(
                flatten(transform(segments.cast("array<binary>"), get_new_pairs))
            )
            merged = call_function("array_join", segments, token.cast("string")).cast(
                "binary"
            )
            return make_state(
                merged,
                when(size(segments) > 1, concat(pending, new_merges)).otherwise(
                    pending
                ),
            )

        return _let(
            split(acc["tokens"].cast("string"), pair.cast("string")), join_segments
        )

    def step(acc: Column, _: Column) -> Column:
        merged = _let(array_min(acc["queue"]), lambda best: apply_merge(acc, best))
        return when(size(acc["queue"]) > 0, merged).otherwise(acc)

    initial_state = _let(
        symbols,
        lambda tokens: make_state(
            tokens, find_merges(_sliding_windows(tokens, _PAIR_BYTES))
        ),
    )
    steps = array_repeat(lit(0), 5 * count)
    return aggregate(
        steps,
        initial_state,
        step,
        lambda acc: _sliding_windows(acc["tokens"], _SYMBOL_BYTES),
    )


def _symbol(rank: int) -> bytes:
    return chr(_FIRST_SYMBOL + rank).encode()


def _sliding_windows(symbols: Column, width: int) -> Column:
    """Return the ``width``-byte window starting at each symbol. The input must be at least ``width`` bytes long."""
    starts = sequence(lit(1), length(symbols) - (width - 1), lit(_SYMBOL_BYTES))
    return transform(starts, lambda start: substring(symbols, start, width))


def _concat_binary(pieces: Column) -> Column:
    """Concatenate binary values. ``array_join`` needs strings; the casts preserve bytes, even partial characters."""
    return array_join(
        pieces.cast("array<string>"), "", "\N{REPLACEMENT CHARACTER}"
    ).cast("binary")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark does not eliminate common subexpressions in lambdas."""
    return transform(array(value), body)[0]


def _binary_array_literal(values: Iterable[bytes | None]) -> Column:
    """Build a large binary array from a single JSON string, which the optimizer constant-folds into a literal."""
    encoded = [
        None if value is None else base64.b64encode(value).decode() for value in values
    ]
    return from_json(lit(json.dumps(encoded, separators=(",", ":"))), "array<binary>")
