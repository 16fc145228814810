"""One shard of a trigram model: quantized log10 gains over the lower-order model, stored in an Elias-Fano trie.

The trie has one level per word. A bigram node stores the terms that apply wherever the bigram occurs: its own lift, and
its backoff weight as the context of the next word. A trigram node stores its additional lift. Each token therefore
needs a single lookup, and a model can be sharded by the leading bigram.

N-grams are arrays with one column per n-gram and one row per word position, so ids can be as wide as the vocabulary
requires.
"""

from collections.abc import Mapping, Sequence

import numpy as np

from tallyseal.llm.elias_fano import ABSENT, TrieLevel, trie_arrays, trie_levels

# Gains are stored as integer multiples of this step.
QUANTIZATION_STEP = 1 / 28

# Keeps scores finite when a discount of 0 leaves no probability mass for the lower-order model.
_MIN_BACKOFF = 1e-15

# Small enough for a search's intermediate arrays to stay in the CPU cache.
_SEARCH_BATCH_SIZE = 1 << 15


def argsort_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return the indices that sort n-grams in trie order (lexicographically by word id).

    Sorting values is several times faster than argsort. This therefore uses an LSD radix sort, packing the ids into
    64-bit digits whose low bits are reserved for the element index.
    """
    indices = np.arange(ngrams.shape[1], dtype=np.uint64)
    index_bits = ngrams.shape[1].bit_length()
    digits = [np.zeros_like(indices)]
    used_bits = index_bits
    for ids in ngrams[::-1].astype(np.uint64):
        id_bits = int(ids.max(initial=0)).bit_length()
        while used_bits + id_bits > 64:
            digits[-1] |= ids << used_bits
            digits.append(np.zeros_like(indices))
            ids = ids >> (64 - used_bits)
            id_bits = id_bits - (64 - used_bits)
            used_bits = index_bits
        digits[-1] |= ids << used_bits
        used_bits += id_bits

    def argsort_digit(digit: np.ndarray) -> np.ndarray:
        return (np.sort(digit | indices) & ((1 << index_bits) - 1)).view(np.int64)

    order = argsort_digit(digits[0])
    for digit in digits[1:]:
        order = order[argsort_digit(digit[order])]
    return order


def find_ngram_runs(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal n-grams."""
    is_first = np.ones(ngrams.shape[1], bool)
    is_first[1:] = (ngrams[:, 1:] != ngrams[:, :-1]).any(axis=0)
    starts = np.flatnonzero(is_first)
    return starts, np.diff(starts, append=ngrams.shape[1])


def sum_by_ngram(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams in trie order and their summed counts. ``counts`` may have one row or several."""
    order = argsort_ngrams(ngrams)
    starts, _ = find_ngram_runs(ngrams := ngrams.take(order, axis=1))
    return ngrams.take(starts, axis=1), np.add.reduceat(
        counts.take(order, axis=-1), starts, axis=-1
    )


def backoff_weights(
    discounted_counts: np.ndarray, total_counts: np.ndarray
) -> np.ndarray:
    """Return the fraction of each context's total count freed by discounting, or 1 for an unseen context."""
    return np.maximum(1 - discounted_counts / np.maximum(total_counts, 1), _MIN_BACKOFF)


def build_trie(
    bigrams: np.ndarray,
    counts: np.ndarray,
    lifts: np.ndarray,
    trigrams: np.ndarray,
    discounted: np.ndarray,
    lower_probs: np.ndarray,
) -> dict[str, np.ndarray]:
    """Build a shard's arrays from distinct bigrams and the trigrams that extend them, both sorted in trie order.

    ``counts`` and ``lifts`` hold each bigram's corpus-wide count and log10 lift. ``discounted`` and ``lower_probs``
    hold each trigram's discounted count and the lower-order probability of its last word. The rest of a bigram's count
    is assigned to the lower-order model, so every context's probabilities sum to 1.
    """
    heads, parents = np.unique(bigrams[0], return_inverse=True)
    levels = [
        TrieLevel.of(np.zeros_like(heads), heads, 1),
        TrieLevel.of(parents, bigrams[1], max(len(heads), 1)),
    ]
    *_, context = _find_node_paths(levels, trigrams)
    levels.append(TrieLevel.of(context, trigrams[2], max(len(counts), 1)))

    backoffs = backoff_weights(np.bincount(context, discounted, len(counts)), counts)
    bigram_steps = (lifts + np.log10(backoffs)) / QUANTIZATION_STEP
    trigram_steps = (
        np.log10(1 + discounted / ((counts * backoffs)[context] * lower_probs))
        / QUANTIZATION_STEP
    )
    # Compensate for the bigram's rounding error in its trigrams, so each token incurs at most one rounding error.
    trigram_steps += (bigram_steps - np.rint(bigram_steps))[context]
    return (
        trie_arrays(levels)
        | _quantize("pairs", bigram_steps)
        | _quantize("trigrams", trigram_steps)
    )


def lookup_log_gains(
    trie: Mapping[str, np.ndarray], trigrams: np.ndarray
) -> np.ndarray:
    """Return each trigram's log10 gain plus that of its leading bigram. Sorted input shares prefix lookups."""
    levels = trie_levels(trie, 3)
    steps = np.zeros(trigrams.shape[1])
    for batch in (
        slice(start, start + _SEARCH_BATCH_SIZE)
        for start in range(0, len(steps), _SEARCH_BATCH_SIZE)
    ):
        _, *paths = _find_node_paths(levels, trigrams[:, batch])
        for name, nodes in zip(("pairs", "trigrams"), paths, strict=True):
            steps[batch][nodes != ABSENT] += (
                trie[name][nodes[nodes != ABSENT]] + trie[f"{name}.least"]
            )
    return QUANTIZATION_STEP * steps


def _find_node_paths(
    levels: Sequence[TrieLevel], ngrams: np.ndarray
) -> list[np.ndarray]:
    """Return the node of each n-gram at each trie level."""
    nodes = [np.zeros(ngrams.shape[1], np.int64)]
    for depth, level in enumerate(levels):
        starts, run_lengths = find_ngram_runs(ngrams[: depth + 1])
        nodes.append(
            np.repeat(
                level.children(nodes[-1][starts], ngrams[depth, starts]), run_lengths
            )
        )
    return nodes[1:]


def _quantize(name: str, steps: np.ndarray) -> dict[str, np.ndarray]:
    """Round steps and store them as offsets from the minimum: one byte each, or two if the range requires it."""
    rounded = np.rint(steps).astype(np.int64)
    base = rounded.min(initial=0, keepdims=True)
    return {
        name: (rounded - base).astype(
            np.min_scalar_type((rounded - base).max(initial=0))
        ),
        f"{name}.least": base,
    }
