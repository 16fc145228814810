"""Elias-Fano encoded sequences and a trie built on them (Pibiri and Venturini, 2017).

All data is stored in flat arrays that are queried without decompression, so they can be memory-mapped. All queries are
vectorized.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields

import numpy as np

from tallyseal.llm.arrays import find_runs

ABSENT = -1

# Below this average spacing between queried values, a range scan is faster than individual lookups.
_DENSE_SPACING = 8

_BYTE_LSB_MASK = 0x0101010101010101
_BYTE_MSB_MASK = 0x8080808080808080

# Lookup table: for each byte value, the positions of its set bits in ascending order, followed by its unset bits.
_SELECT_IN_BYTE = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, kind="stable"
).ravel()


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence of n integers below u, encoded in about ``5 + log2(u / n)`` bits each.

    ``low`` holds the bit-packed low bits of the values. The high bits are unary-coded: value i sets bit
    ``i + (value >> width)`` of ``high``. ``ranks`` and ``zeros`` count the ones and zeros before each word of ``high``,
    and ``shape`` holds n and the low-bit width.
    """

    shape: np.ndarray
    low: np.ndarray
    high: np.ndarray
    ranks: np.ndarray
    zeros: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        count = len(values)
        max_value = int(values.max(initial=0))
        width = max((max_value // max(count, 1)).bit_length() - 1, 0)
        high_bits = np.zeros(count + (max_value >> width) + 1, np.uint8)
        high_bits[np.arange(count) + (values >> width)] = 1
        high = _bits_to_words(high_bits)
        ranks = np.append(0, np.cumsum(np.bitwise_count(high), dtype=np.int64))
        rank_tables = (
            counts.astype(np.uint32)
            for counts in (ranks, 64 * np.arange(len(ranks)) - ranks)
        )
        return cls(
            np.array([count, width]), _pack_low_bits(values, width), high, *rank_tables
        )

    def __len__(self) -> int:
        return int(self.shape[0])

    def at(self, indices: np.ndarray) -> np.ndarray:
        return self._others_before(indices, of_ones=True) << self.shape[
            1
        ] | self._low_at(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match.

        Values that share a target's high bits form a bucket between two consecutive zeros, and only that is searched.
        For a dense batch of targets, the range from the first successor to the last is decoded once and reused.
        """
        if len(targets) > 2:
            (first, last), _ = self.successor(np.array([targets.min(), targets.max()]))
            if last - first < _DENSE_SPACING * len(targets) and first < len(self):
                decoded = self.at(np.arange(first, min(last + 1, len(self))))
                indices = np.searchsorted(decoded, targets)
                return first + indices, decoded.take(indices, mode="clip") == targets

        width = self.shape[1]
        buckets = np.minimum(targets >> width, int(self.zeros[-1]) - 1)
        target_lows = targets & ((1 << width) - 1)
        run_starts, run_lengths = find_runs(buckets)
        run_buckets = buckets[run_starts]
        first = np.repeat(
            self._others_before(np.maximum(run_buckets - 1, 0), of_ones=False)
            * (run_buckets > 0),
            run_lengths,
        )
        end = np.repeat(self._others_before(run_buckets, of_ones=False), run_lengths)
        for step in (
            1 << np.arange(int((end - first).max(initial=0)).bit_length())[::-1]
        ):
            active = np.flatnonzero(first + step <= end)
            first[active] += step * (
                self._low_at(first[active] + (step - 1)) < target_lows[active]
            )
        return first, (first < end) & (self._low_at(first) == target_lows)

    def _others_before(self, ranks: np.ndarray, of_ones: bool) -> np.ndarray:
        """Count the zeros in ``high`` before the 1-bit of each rank if ``of_ones``, else the ones before the 0-bit."""
        rank_table, xor_mask = (
            (self.ranks, np.uint64(0)) if of_ones else (self.zeros, ~np.uint64(0))
        )

        def find_word_indices(target_ranks: np.ndarray) -> np.ndarray:
            return (
                np.searchsorted(rank_table, target_ranks.astype(np.uint32), "right") - 1
            )

        if len(ranks) and np.ptp(ranks) < _DENSE_SPACING * len(ranks):
            first, last = find_word_indices(np.array([ranks.min(), ranks.max()]))
            bits = np.unpackbits(
                (self.high[first : last + 1] ^ xor_mask).view(np.uint8),
                bitorder="little",
            ).view(bool)
            return (
                64 * first
                + np.flatnonzero(bits)[ranks - int(rank_table[first])]
                - ranks
            )
        word_indices = find_word_indices(ranks)
        return (
            64 * word_indices
            + _select_in_word(
                self.high[word_indices] ^ xor_mask, ranks - rank_table[word_indices]
            )
            - ranks
        )

    def _low_at(self, indices: np.ndarray) -> np.ndarray:
        width = int(self.shape[1])
        word_indices = (indices * width) >> 6
        shift = ((indices * width) & 63).astype(np.uint64)
        bits = self.low[word_indices] >> shift | (self.low[word_indices + 1] << 1) << (
            63 - shift
        )
        return (bits & ((1 << width) - 1)).view(np.int64)


@dataclass(frozen=True)
class TrieLevel:
    """One trie level, where nodes ``pointers[p]`` up to ``pointers[p + 1]`` are the children of the previous level's node p.

    Sibling labels are sorted. Each is offset by one plus the last stored value of the previous sibling group, making the
    whole level one increasing sequence. A label is looked up by a successor search relative to its parent's base offset.
    """

    pointers: EliasFano
    labels: EliasFano

    @classmethod
    def of(cls, parents: np.ndarray, labels: np.ndarray, n_parents: int) -> "TrieLevel":
        """Build a level from nodes sorted by (parent, label)."""
        run_starts, run_lengths = find_runs(parents)
        spans = labels[run_starts + run_lengths - 1] + 1
        offset_labels = np.append(
            0, np.repeat(np.cumsum(spans) - spans, run_lengths) + labels + 1
        )
        return cls(
            EliasFano.of(np.searchsorted(parents, np.arange(n_parents + 1))),
            EliasFano.of(offset_labels),
        )

    def children(self, parents: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return each parent's child with the given label, or ``ABSENT`` if there is none or the parent is absent."""
        nodes = np.full(len(parents), ABSENT)
        valid_indices = np.flatnonzero(parents != ABSENT)
        run_starts, run_lengths = find_runs(parents[valid_indices])
        run_parents = parents[valid_indices[run_starts]]
        bases = self.labels.at(self.pointers.at(run_parents))
        ends = self.pointers.at(run_parents + 1)
        positions, is_match = self.labels.successor(
            np.repeat(bases, run_lengths) + labels[valid_indices] + 1
        )
        nodes[valid_indices] = np.where(
            is_match & (positions <= np.repeat(ends, run_lengths)),
            positions - 1,
            ABSENT,
        )
        return nodes


def trie_arrays(levels: Sequence[TrieLevel]) -> dict[str, np.ndarray]:
    """Serialize a trie to named arrays that :func:`trie_levels` can load."""
    return {
        f"{depth}.{component}.{name}": values
        for depth, level in enumerate(levels)
        for component, sequence in vars(level).items()
        for name, values in vars(sequence).items()
    }


def trie_levels(arrays: Mapping[str, np.ndarray], n_levels: int) -> list[TrieLevel]:
    def load_sequence(depth: int, component: str) -> EliasFano:
        return EliasFano(
            *(
                arrays[f"{depth}.{component}.{field.name}"]
                for field in fields(EliasFano)
            )
        )

    return [
        TrieLevel(load_sequence(depth, "pointers"), load_sequence(depth, "labels"))
        for depth in range(n_levels)
    ]


def _pack_low_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack the low ``width`` bits of each value, padding the result with at least one zero word."""
    low_bits = (values & ((1 << width) - 1)).astype(np.uint64)
    bit_offsets = np.arange(len(values)) * width
    words = np.zeros(len(values) * width // 64 + 2, "<u8")
    shifts = (bit_offsets & 63).astype(np.uint64)
    np.add.at(words, bit_offsets >> 6, low_bits << shifts)
    np.add.at(words, (bit_offsets >> 6) + 1, (low_bits >> 1) >> (63 - shifts))
    return words


def _bits_to_words(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words, padding the result with at least one zero word."""
    packed = np.packbits(bits, bitorder="little")
    return np.append(packed, np.zeros(16 - len(packed) % 8, np.uint8)).view("<u8")


def _select_in_word(words: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the position of each word's set bit with the given zero-based rank, testing all eight bytes in parallel."""
    ranks = ranks.astype(np.uint64)
    prefix_counts = (
        np.bitwise_count(words.view(np.uint8)).view(np.uint64) * _BYTE_LSB_MASK
    )
    skipped_byte_mask = (
        (ranks * _BYTE_LSB_MASK | _BYTE_MSB_MASK) - prefix_counts
    ) & _BYTE_MSB_MASK
    shift = np.bitwise_count(skipped_byte_mask).astype(np.uint64) << 3
    lookup_indices = (words >> shift & 0xFF) << 3 | ranks - (
        (prefix_counts << 8) >> shift & 0xFF
    )
    return shift.view(np.int64) + _SELECT_IN_BYTE[lookup_indices.view(np.int64)]
