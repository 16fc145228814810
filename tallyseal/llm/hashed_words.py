"""Tokenize texts into word hashes, for operations that compare words but never need their text.

No per-word strings are allocated: hashes are computed directly from the text buffer, eight bytes at a time.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa

from tallyseal.llm.arrays import offsets_of, mix64
from tallyseal.llm.words import WHITESPACE, Words, is_in_byte_set, to_utf8_bytes

_CHUNK_BYTES = 8
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(_CHUNK_BYTES + 1)], np.uint64
)

# Small enough for the intermediate hashing arrays to fit in the CPU cache.
_HASH_BATCH_SIZE = 1 << 14


class HashedWords(Words):
    """Words whose ``vocabulary`` holds their 64-bit hashes."""

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.vocabulary.to_numpy()


def split_hashed(texts: pa.Array) -> HashedWords:
    """Split texts on ASCII whitespace and hash each word. Hashes are deterministic across batches and processes."""
    data, offsets = to_utf8_bytes(texts)
    in_word = ~is_in_byte_set(data, WHITESPACE)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    inclusive_ends = np.flatnonzero(in_word > continues_word[1:])

    chunks = np.ndarray(len(data), "<u8", data + bytes(_CHUNK_BYTES), strides=1)
    hashes = np.empty(len(starts), np.uint64)
    for batch in (
        slice(start, start + _HASH_BATCH_SIZE)
        for start in range(0, len(starts), _HASH_BATCH_SIZE)
    ):
        hashes[batch] = _span_hashes(
            chunks, starts[batch], inclusive_ends[batch] + 1 - starts[batch]
        )
    encoded = pa.array(hashes).dictionary_encode()
    return HashedWords(
        encoded.dictionary,
        encoded.indices.to_numpy().astype(np.int64),
        np.searchsorted(starts, offsets),
    )


def _span_hashes(
    chunks: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash all bytes of each span. ``chunks[i]`` holds the eight bytes starting at offset ``i``.

    The hash is the sum of the span's chunks, each mixed with the remaining byte count to encode its position.
    """

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        content_hashes = mix64(
            chunks[positions]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, _CHUNK_BYTES)]
        )
        return mix64(content_hashes + remaining_bytes.view(np.uint64) * _ODD_MULTIPLIER)

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > _CHUNK_BYTES)
    n_extra_chunks = (lengths[long_spans] - 1) // _CHUNK_BYTES
    offsets = offsets_of(n_extra_chunks)
    spans = long_spans.repeat(n_extra_chunks)
    byte_offsets = _CHUNK_BYTES * (
        1 + np.arange(len(spans)) - offsets[:-1].repeat(n_extra_chunks)
    )
    hashes[long_spans] += np.add.reduceat(
        hash_chunks(starts[spans] + byte_offsets, lengths[spans] - byte_offsets),
        offsets[:-1],
    )
    return hashes
