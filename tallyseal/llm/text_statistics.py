"""Counts and histograms for a batch of texts, used by the quality rules and the quality classifier."""

import sys
import unicodedata
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyseal.llm.arrays import factorize, offsets_of, run_sums
from tallyseal.llm.words import Words, is_in_byte_set, split_words, to_utf8_bytes

CHARACTER_CLASSES = (
    "lower",
    "upper",
    "caseless",
    "digit",
    "space",
    "punctuation",
    "symbol",
    "other",
)

_SYMBOLS = "#*$%&|<>"

# Maps a Unicode general category, or its first letter, to a character class.
_CLASS_OF_CATEGORY = {
    "Ll": "lower",
    "Lu": "upper",
    "L": "caseless",
    "M": "caseless",
    "N": "digit",
    "Z": "space",
    "P": "punctuation",
    "S": "symbol",
    "C": "other",
}


def compute_basic_counts(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Compute ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` for each text."""
    data, offsets = to_utf8_bytes(texts)
    return {
        "n_words": words.counts,
        "word_chars": run_sums(
            pc.utf8_length(words.vocabulary).to_numpy()[words.ids], words.offsets
        ),
        "n_symbols": np.diff(
            np.searchsorted(
                np.flatnonzero(is_in_byte_set(data, _SYMBOLS.encode())), offsets
            )
        ),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_words_in_repeated_trigrams(words),
    }


def character_histograms(texts: pa.Array) -> np.ndarray:
    """Count the code points of each text (rows) in each of the ``CHARACTER_CLASSES`` (columns)."""
    code_points = np.frombuffer(
        to_utf8_bytes(texts)[0].decode().encode("utf-32-le"), np.uint32
    )
    classes = _build_class_lookup()[code_points]
    spans = pairwise(offsets_of(pc.utf8_length(texts).to_numpy()))
    return np.array(
        [
            np.bincount(classes[start:end], minlength=len(CHARACTER_CLASSES))
            for start, end in spans
        ]
    )


def shares(histograms: np.ndarray) -> np.ndarray:
    """Normalize each histogram to proportions. Empty histograms return zeros."""
    return histograms / np.maximum(histograms.sum(axis=-1, keepdims=True), 1)


def jensen_shannon_distance(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return the distance between distributions along the last axis: 0 if identical, 1 if disjoint."""

    def entropy(distribution: np.ndarray) -> np.ndarray:
        return -(
            distribution * np.log2(np.where(distribution > 0, distribution, 1))
        ).sum(axis=-1)

    divergence = (
        entropy((observed + expected) / 2) - (entropy(observed) + entropy(expected)) / 2
    )
    return np.sqrt(divergence.clip(0, 1))


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = split_words(texts, b"\n")
    has_word = ~pc.ascii_is_space(lines.vocabulary).to_numpy(zero_copy_only=False)
    line_ids, text_ids, occurrences = lines.per_text()
    return np.bincount(
        text_ids, (occurrences - 1) * has_word[line_ids], len(texts)
    ).astype(np.int64)


def _count_words_in_repeated_trigrams(words: Words) -> np.ndarray:
    """Count each text's words in repeated trigrams, using exact (text, trigram) ids to avoid hash collisions."""
    word_ids = words.ids
    text_ids = words.owners
    vocab_size = len(words.vocabulary)
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    bigram_ids = factorize(
        (text_ids[starts] * vocab_size + word_ids[starts]) * vocab_size
        + word_ids[starts + 1]
    )
    trigram_ids = factorize(bigram_ids * vocab_size + word_ids[starts + 2])
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    covered = np.zeros(len(word_ids), bool)
    covered[repeated_starts[:, None] + np.arange(3)] = True
    return run_sums(covered, words.offsets)


@cache
def _build_class_lookup() -> np.ndarray:
    """Build a lookup table from code point to character class index."""

    @cache
    def get_class_index(category: str) -> int:
        return CHARACTER_CLASSES.index(
            _CLASS_OF_CATEGORY.get(category) or _CLASS_OF_CATEGORY[category[0]]
        )

    table = np.fromiter(
        map(
            get_class_index,
            map(unicodedata.category, map(chr, range(sys.maxunicode + 1))),
        ),
        np.uint8,
    )
    table[list(b"\t\n\v\f\r")] = CHARACTER_CLASSES.index("space")
    table[list(_SYMBOLS.encode())] = CHARACTER_CLASSES.index("symbol")
    return table
