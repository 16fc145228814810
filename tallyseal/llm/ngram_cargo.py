"""Record layouts and codecs for the data shuffled between language model tasks."""

import numpy as np

from tallyseal.llm.arrays import mix64
from tallyseal.llm.routing import RecordCodec
from tallyseal.llm.trigram_trie import argsort_ngrams, sum_by_ngram

# A text id stores the position within its partition in this many low bits, and the partition id in the high bits.
POSITION_BITS = 32

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def delta_encode(records: np.ndarray, num_keys: int) -> list[np.ndarray]:
    """Delta-encode the ids of records sorted in trie order, restarting whenever an id's prefix changes."""
    deltas = np.diff(records[:num_keys], prepend=0)
    same_prefix = np.ones(records.shape[1], bool)
    for level in range(1, num_keys):
        same_prefix &= deltas[level - 1] == 0
        deltas[level] = np.where(same_prefix, deltas[level], records[level])
    return [*deltas, *records[num_keys:]]


def delta_decode(arrays: list[np.ndarray], num_keys: int) -> np.ndarray:
    records = np.array(arrays)
    prefix_changed = np.zeros(len(arrays[0]), bool)
    np.cumsum(records[:num_keys], axis=1, out=records[:num_keys])
    for level in range(1, num_keys):
        prefix_changed |= arrays[level - 1] != 0
        records[level] -= np.maximum.accumulate(
            (records[level] - arrays[level]) * prefix_changed
        )
    return records


def _bigram_shard_key(records: np.ndarray) -> np.ndarray:
    first, second = records[:2].view(np.uint64)
    return (mix64(first * _ODD_MULTIPLIER + second) >> 32).astype(np.uint32)


def _sum_and_encode(records: np.ndarray, num_keys: int) -> list[np.ndarray]:
    return delta_encode(
        np.vstack(sum_by_ngram(records[:num_keys], records[num_keys:])), num_keys
    )


# (previous, word, older, count): a trigram count, sharded by its last two words.
COUNTS_CODEC = RecordCodec(
    _bigram_shard_key,
    lambda records: _sum_and_encode(records, 3),
    lambda arrays: delta_decode(arrays, 3),
)

# (word, continuations, counted continuations, bigrams): partial totals, sharded by word.
TOTALS_CODEC = RecordCodec(
    lambda records: records[0],
    lambda records: _sum_and_encode(records, 1),
    lambda arrays: delta_decode(arrays, 1),
)

# (older, previous, word, count, bigram surprisal): a trigram, sharded by its first two words.
TRIGRAMS_CODEC = RecordCodec(
    _bigram_shard_key,
    lambda records: delta_encode(records.take(argsort_ngrams(records[:2]), axis=1), 2),
    lambda arrays: delta_decode(arrays, 2),
)

# (previous, word, next, text): a lookup request, sharded by its first two words. Requests stay ordered by text.
LOOKUPS_CODEC = RecordCodec(
    _bigram_shard_key,
    lambda records: [*records[:3], np.diff(records[3], prepend=0)],
    lambda arrays: np.array([*arrays[:3], np.cumsum(arrays[3])]),
)

# (text, steps): a text's partial gain, routed back to the requesting partition.
GAINS_CODEC = RecordCodec(
    lambda records: records[0] >> POSITION_BITS,
    lambda records: _sum_and_encode(records, 1),
    lambda arrays: delta_decode(arrays, 1),
)
