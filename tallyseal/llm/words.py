"""Split a batch of texts into words within a task.

Words are dictionary-encoded against the batch's vocabulary, so expensive operations run once per distinct word.
"""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyseal.llm.arrays import offsets_of, concat_ranges, mix64

WHITESPACE = string.whitespace.encode()
PUNCTUATION = string.punctuation.encode()
_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = b"\x80\x81\x9a\xc2"

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. The words of text ``i`` are ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_words(self.vocabulary)

    def of_texts(self, indices: np.ndarray) -> "Words":
        """Select the texts at the given indices, leaving the vocabulary unchanged."""
        counts = self.counts[indices]
        return Words(
            self.vocabulary,
            self.ids[concat_ranges(self.offsets[indices], counts)],
            offsets_of(counts),
        )

    def respelled(self, spellings: pa.Array) -> "Words":
        """Replace each vocabulary entry with its new spelling, merging duplicates and dropping empty strings."""
        encoded = pc.if_else(
            pc.equal(spellings, ""), None, spellings
        ).dictionary_encode()
        ids = encoded.indices.fill_null(-1).to_numpy().astype(np.int64)[self.ids]
        dropped = np.flatnonzero(ids < 0)
        return Words(
            encoded.dictionary,
            np.delete(ids, dropped),
            self.offsets - np.searchsorted(dropped, self.offsets),
        )

    def normalized(self) -> "Words":
        """Lowercase the words and keep only letters, marks and digits."""
        lower = pc.utf8_lower(self.vocabulary)
        mask = pc.invert(pc.utf8_is_alnum(lower))
        cleaned = (
            pc.replace_substring_regex(lower.filter(mask), r"[^\pL\pM\pN]+", "")
            if mask.true_count
            else None
        )
        return self.respelled(
            lower if cleaned is None else pc.replace_with_mask(lower, mask, cleaned)
        )

    def places_in(self, known_words: pa.Array) -> np.ndarray:
        """Return each vocabulary entry's index in ``known_words`` (a large, distinct array), or -1 if absent."""
        # Probing the small vocabulary with the large array is cheaper than the reverse.
        vocab_ids = pc.index_in(known_words, self.vocabulary).fill_null(-1).to_numpy()
        indices = np.full(len(self.vocabulary), -1)
        indices[vocab_ids[vocab_ids >= 0]] = np.flatnonzero(vocab_ids >= 0)
        return indices

    def per_text(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word id, text index and count of each distinct (word, text) pair, sorted by word id and text."""
        pairs, occurrences = np.unique(
            self.ids * len(self.counts) + self.owners, return_counts=True
        )
        return *np.divmod(pairs, len(self.counts)), occurrences


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> Words:
    """Split texts into words on the given ASCII separators."""
    data, bounds = to_utf8_bytes(texts)
    in_word, is_word_start = _compute_word_masks(data, bounds, separators)
    offsets = np.searchsorted(np.flatnonzero(is_word_start), bounds)
    return _dictionary_encode(
        data.translate(None, separators),
        np.flatnonzero(is_word_start[in_word]),
        offsets,
    )


def count_words(texts: pa.Array, separators: bytes = WHITESPACE) -> np.ndarray:
    """Count the words that :func:`split_words` would find in each text, at a fraction of its cost."""
    data, bounds = to_utf8_bytes(texts)
    return np.diff(
        np.searchsorted(
            np.flatnonzero(_compute_word_masks(data, bounds, separators)[1]), bounds
        )
    )


def split_for_bpe(texts: pa.Array) -> Words:
    """Split texts losslessly, only at positions where the standard byte-level BPE pattern always splits.

    Splits occur before whitespace that follows a non-whitespace character, and between an ASCII letter or digit and
    ASCII punctuation. Concatenating the tokens of the pieces therefore gives the tokens of the whole text.
    """
    data, bounds = to_utf8_bytes(texts)
    is_space = is_in_byte_set(data, WHITESPACE)
    may_end_space = is_space.copy()
    may_end_space[1:] |= is_in_byte_set(data, _MULTIBYTE_SPACE_BYTES)[:-1]
    is_start = _mark_text_starts(data, bounds)
    is_start[1:] |= is_space[1:] & ~may_end_space[:-1]
    is_start[1:] |= (
        is_in_byte_set(data, PUNCTUATION)[1:] & is_in_byte_set(data, _ALPHANUMERIC)[:-1]
    )
    starts = np.flatnonzero(is_start)
    return _dictionary_encode(data, starts, np.searchsorted(starts, bounds))


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into words, ignoring case, spacing and punctuation."""
    return split_words(texts, WHITESPACE + PUNCTUATION).normalized()


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every shingle of ``width`` consecutive words, and each text's offset into the hashes.

    A text with fewer than ``width`` words yields one shingle of all its words. A text without words yields none.
    """
    padding = width - 1
    padded = np.zeros(len(words.ids) + padding * (len(words.counts) + 1), np.uint64)
    padded[np.arange(len(words.ids)) + padding * words.owners] = words.hashes[words.ids]
    rolling_hashes = np.zeros(len(padded) - padding, np.uint64)
    for step in range(width):
        rolling_hashes *= _ODD_MULTIPLIER
        rolling_hashes += padded[step : step + len(rolling_hashes)]
    counts = np.maximum(words.counts - padding, words.counts > 0)
    starts = words.offsets[:-1] + padding * np.arange(len(counts))
    return mix64(rolling_hashes[concat_ranges(starts, counts)]), offsets_of(counts)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across batches and processes."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )


def to_utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and the offset of each text. Texts must be non-null."""
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def from_utf8_bytes(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert :func:`to_utf8_bytes`. This is zero-copy, so the arguments may be memory-mapped."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def is_in_byte_set(data: bytes, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that belong to ``byte_set``."""
    return np.frombuffer(
        data.translate(bytes(value in byte_set for value in range(256))), bool
    )


def _mark_text_starts(data: bytes, bounds: np.ndarray) -> np.ndarray:
    is_start = np.zeros(len(data) + 1, bool)
    is_start[bounds] = True
    return is_start[:-1]


def _compute_word_masks(
    data: bytes, bounds: np.ndarray, separators: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return two boolean masks: the bytes that are inside a word and the bytes that start one."""
    in_word = ~is_in_byte_set(data, separators)
    is_start = _mark_text_starts(data, bounds)
    is_start[1:] |= ~in_word[:-1]
    return in_word, is_start & in_word


def _dictionary_encode(data: bytes, starts: np.ndarray, offsets: np.ndarray) -> Words:
    encoded = from_utf8_bytes(data, np.append(starts, len(data))).dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), offsets
    )
