"""Fuzzy lexicon lookup by intersecting each word's Levenshtein automaton with a trie of the terms.

After consuming d characters, the state of a word's automaton holds the edit distances between those characters and the
word's prefixes of length d - 2 to d + 2. The automaton traverses the trie, pruning a branch once every distance exceeds
the limit. Traversal is vectorized over many words, one trie level at a time.

If a word is within k edits of a term, their prefixes can be made equal by deleting k characters from each, and so can
their suffixes. The sorted terms are range-partitioned into 64 sections, and two prefilters record which sections have
each prefix or suffix deletion variant. An automaton only follows branches leading to a section that passes both, which
skips most of the traversal without false negatives.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyseal.llm.arrays import offsets_of, concat_ranges, mix64
from tallyseal.llm.words import to_utf8_bytes

MAX_EDITS = 2
NO_TERM = -1

_BAND = np.arange(-MAX_EDITS, MAX_EDITS + 1)
_OVER_MAX_EDITS = MAX_EDITS + 1
_WORD_BATCH_SIZE = 1 << 12
_STATE_BATCH_SIZE = 1 << 18
_AFFIX_LENGTH = 8
_SECTIONS = 64
_LENGTHS_APART = 32


def allowed_edits(term: str) -> int:
    """Return a term's maximum edit distance. Short terms must match exactly, as one edit makes them ordinary words."""
    return (len(term) >= 5) + (len(term) >= 9)


def _code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated code points of all words, plus each word's start offset and length."""
    chars = np.frombuffer(
        (to_utf8_bytes(words)[0].decode() + "\0").encode("utf-32-le"), np.uint32
    )
    lengths = pc.utf8_length(words).to_numpy()
    return chars, offsets_of(lengths)[:-1], lengths


def _affix_deletion_hashes(
    words: pa.Array, side: str, deletion_counts: Iterable[int]
) -> Iterator[np.ndarray]:
    """Yield 32-bit hashes of every deletion variant of the words' prefix (``head``) or suffix (``tail``), for each count."""
    chars, starts, lengths = _code_points(words)
    first, step = (starts, 1) if side == "head" else (starts + lengths - 1, -1)
    affix_chars = [
        chars.take(first + step * offset, mode="clip") * (offset < lengths)
        for offset in range(_AFFIX_LENGTH)
    ]
    multipliers = (
        mix64(np.arange(1, _AFFIX_LENGTH + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    for n_deletions in deletion_counts:
        for variant in combinations(affix_chars, _AFFIX_LENGTH - n_deletions):
            yield sum(
                map(np.multiply, variant, multipliers), np.uint32(n_deletions << 30)
            )


def _build_trie(terms: Sequence[str]) -> tuple[list[tuple[int, str]], list[list[int]]]:
    """Return each non-root node's (parent, character) in level order, and each term's path from the root (node 0)."""
    nodes, paths = {}, [[0] for _ in terms]
    pending = sorted(zip(terms, paths, strict=True))
    while pending := [(term, path) for term, path in pending if len(path) <= len(term)]:
        for term, path in pending:
            path.append(
                nodes.setdefault((path[-1], term[len(path) - 1]), len(nodes) + 1)
            )
    return list(nodes), paths


class FuzzyLexicon:
    """A trie of distinct terms. A word matches a term if it is within :func:`allowed_edits` edits, at any positions."""

    def __init__(self, terms: Sequence[str]) -> None:
        edges, paths = _build_trie(terms)
        self._letters = np.array([0, *(ord(char) for _, char in edges)], np.uint32)
        n_nodes = len(self._letters)
        self._first_child = 1 + offsets_of(
            np.bincount(
                np.array([parent for parent, _ in edges], int), minlength=n_nodes
            )
        )
        self._term = np.full(n_nodes, NO_TERM)
        self._term_edits = np.full(n_nodes, -1, np.int8)
        # Edit budget per (node, word length): the most edits allowed by any term in the subtree, or -1 if none can match.
        # The last length bucket also covers all longer words.
        length_cap = min(
            max(map(len, terms), default=0) + _OVER_MAX_EDITS, _LENGTHS_APART
        )
        self._slack = np.full((n_nodes, length_cap + 1), -1, np.int8)
        # Sets of sections are stored as bitmasks. Each node's mask covers the terms in its subtree.
        term_ranks = np.argsort(sorted(range(len(terms)), key=terms.__getitem__))
        section_masks = np.uint64(1) << (
            term_ranks * _SECTIONS // max(len(terms), 1)
        ).astype(np.uint64)
        self._sections = np.zeros(n_nodes, np.uint64)
        for term_idx, (term, path) in enumerate(zip(terms, paths, strict=True)):
            edits = allowed_edits(term)
            self._term[path[-1]], self._term_edits[path[-1]] = term_idx, edits
            lengths = slice(min(len(term) - edits, length_cap), len(term) + edits + 1)
            self._slack[path, lengths] = np.maximum(self._slack[path, lengths], edits)
            self._sections[path] |= section_masks[term_idx]

        hash_bits = min(21, 9 + len(terms).bit_length())
        self._sieves = {
            side: np.zeros(1 << hash_bits, np.uint64) for side in ("head", "tail")
        }
        self._shift = 32 - hash_bits
        for edits, (side, prefilter) in product(
            range(MAX_EDITS + 1), self._sieves.items()
        ):
            if term_indices := [
                term_idx
                for term_idx, term in enumerate(terms)
                if allowed_edits(term) == edits
            ]:
                for hashes in _affix_deletion_hashes(
                    pa.array(terms).take(term_indices), side, [edits]
                ):
                    np.bitwise_or.at(
                        prefilter, hashes >> self._shift, section_masks[term_indices]
                    )

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's closest term index (the lowest on a tie, ``NO_TERM`` if unmatched) and edit distance."""
        terms = np.full(len(words), NO_TERM)
        edits = np.full(len(words), _OVER_MAX_EDITS)
        section_masks = self._sieved(words)
        candidates = np.flatnonzero(section_masks)
        for start in range(0, len(candidates), _WORD_BATCH_SIZE):
            batch_indices = candidates[start : start + _WORD_BATCH_SIZE]
            word, distance, term = self._accepted(
                words.take(batch_indices), section_masks[batch_indices]
            )
            order = np.lexsort((term, distance, word))
            best = order[np.unique(word[order], return_index=True)[1]]
            terms[batch_indices[word[best]]], edits[batch_indices[word[best]]] = (
                term[best],
                distance[best],
            )
        return terms, edits

    def _sieved(self, words: pa.Array) -> np.ndarray:
        """Return, for each word, a bitmask of the sections that may contain a matching term."""
        section_masks = np.full(len(words), self._sections[0])
        for side, prefilter in self._sieves.items():
            if len(active := np.flatnonzero(section_masks)):
                variants = _affix_deletion_hashes(
                    words.take(active), side, range(MAX_EDITS + 1)
                )
                section_masks[active] &= reduce(
                    np.bitwise_or,
                    (prefilter.take(hashes >> self._shift) for hashes in variants),
                )
        return section_masks

    def _accepted(self, words: pa.Array, section_masks: np.ndarray) -> np.ndarray:
        """Return a 3 x N array of (word index, edit distance, term index) for every term a word's automaton accepts."""
        chars, starts, lengths = _code_points(words)
        word = np.flatnonzero(lengths)
        state = np.repeat(
            np.where(_BAND < 0, _OVER_MAX_EDITS, _BAND).astype(np.int8)[:, None],
            len(word),
            axis=1,
        )
        stack = [(word, np.zeros_like(word), state, 0)]
        accepted = [np.empty((3, 0), int)]
        while stack:
            word, node, state, depth = stack.pop()
            n_children = self._first_child[node + 1] - self._first_child[node]
            # Nothing is pruned near the root, so split the batch to bound the number of states for a large lexicon.
            if n_children.sum() > _STATE_BATCH_SIZE and (mid := len(word) // 2):
                stack += [
                    (word[half], node[half], state[:, half], depth)
                    for half in (slice(mid), slice(mid, None))
                ]
                continue

            terminals = np.flatnonzero(
                (self._term[node] != NO_TERM)
                & (abs(lengths[word] - depth) <= MAX_EDITS)
            )
            distance = state[lengths[word[terminals]] - depth + MAX_EDITS, terminals]
            candidates = np.array(
                [word[terminals], distance, self._term[node[terminals]]]
            )
            accepted.append(
                candidates[:, distance <= self._term_edits[node[terminals]]]
            )

            parent, node = np.repeat(np.arange(len(word)), n_children), concat_ranges(
                self._first_child[node], n_children
            )
            edit_budget = self._slack[
                node, np.minimum(lengths[word], self._slack.shape[1] - 1)[parent]
            ]
            passes_prefilter = (self._sections[node] & section_masks[word][parent]) != 0
            viable = np.flatnonzero(
                passes_prefilter & (edit_budget >= state.min(axis=0)[parent])
            )
            word, state = word[parent[viable]], state.take(parent[viable], axis=1)
            node, edit_budget = node[viable], edit_budget[viable]
            # Distances for prefixes past the end of a word are invalid, but never affect the in-bounds distances.
            band_chars = chars.take(starts[word] + depth + _BAND[:, None], mode="clip")
            state = _step(state, band_chars != self._letters[node])
            active = np.flatnonzero(state.min(axis=0) <= edit_budget)
            if len(active):
                stack.append(
                    (word[active], node[active], state.take(active, axis=1), depth + 1)
                )
        return np.concatenate(accepted, axis=1)


def _step(state: np.ndarray, is_mismatch: np.ndarray) -> np.ndarray:
    """Advance the automata by one character, taking the cheapest of match, substitution, deletion and insertion."""
    next_state = state + is_mismatch
    next_state[:-1] = np.minimum(next_state[:-1], state[1:] + 1)
    for cell in range(1, len(next_state)):
        next_state[cell] = np.minimum(next_state[cell], next_state[cell - 1] + 1)
    return np.minimum(next_state, _OVER_MAX_EDITS)
