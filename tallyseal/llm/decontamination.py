"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is near zero between a short item and a long document even when the document
contains the whole item. Items are therefore partitioned by size, and for each partition, documents are split into
overlapping windows of twice its upper bound. A copied item fits in one window, and the bounds on both sizes convert the
containment threshold into a minimum Jaccard similarity, which determines the partition's number of hash functions.
Every candidate is then verified by exact shingle containment against the whole document.

An instruction shared by many items would make all of them candidates for every document that contains it. Prefix
filtering avoids this: a document that meets the threshold can miss at most k of an item's shingles, so it must contain
one of any k + 1. The item's k + 1 rarest shingles are its anchors, and only pairs that share an anchor are generated.
This filter introduces no false negatives.

The benchmark is the query set. It is indexed in size-bounded blocks written to the shared folder, and search tasks
memory-map one block at a time. Documents are scanned once and never shuffled.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, fields
from functools import cache, lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, size, sort_array, xxhash64

from tallyseal.llm.arrays import (
    offsets_of,
    indices_by_key,
    concat_ranges,
    run_sums,
    mix64,
)
from tallyseal.llm.columns import sanitize_text
from tallyseal.llm.shared_files import mmap_arrays, create_shared_folder, write_arrays
from tallyseal.llm.tasks import map_groups, per_text, iter_text_slices
from tallyseal.llm.words import split_normalized_words, shingles

_LEAKS_TYPE = "array<struct<item_id: bigint, containment: double>>"
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "containment": pa.float64()})
)

# Approximate size of one item's signature in the index.
_SIGNATURE_BYTES = 1024
_EPSILON = 1e-9

# Maps a shingle width in words to the shingle hashes and per-text offsets for a slice of texts.
_Shingler = Callable[[int], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class ContainmentConfig:
    """Settings for the containment search.

    An item has leaked if a document contains at least a ``threshold`` fraction of its distinct shingles, each
    ``shingle_words`` words long. ``miss_rate`` bounds the false negative rate for a passage exactly at the threshold.
    ``block_bytes`` is the target size of an index block.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    block_bytes: int = 128 << 20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    search: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag, and ``leaks``, a sorted array of (item_id, containment).

    ``benchmark`` must have an integer ``item_id`` and ``text``. Matching ignores case, whitespace and punctuation. An
    item shorter than one shingle matches wherever its words appear consecutively, so exclude common items like "yes".
    Null or empty texts on either side never match. Very long texts are searched in full, in roughly linear time.
    Benchmark items are deduplicated, duplicate documents each produce a row, and other columns are not read.
    """
    doc_leaks = documents.select(
        "doc_id", _leaks_column(benchmark, search).alias("leaks")
    )
    return doc_leaks.select(
        "doc_id", (size("leaks") > 0).alias("contaminated"), "leaks"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    search: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all columns."""
    return documents.filter(size(_leaks_column(benchmark, search)) == 0)


def _leaks_column(benchmark: DataFrame, search: ContainmentConfig) -> Column:
    return sort_array(
        per_text(
            partial(_search_blocks, _write_blocks(benchmark, search), search),
            _LEAKS_TYPE,
        )
    )


def _search_blocks(
    paths: Sequence[str], search: ContainmentConfig, texts: pa.Array
) -> pa.ListArray:
    shingler = cache(partial(shingles, split_normalized_words(texts)))
    leaks = [[] for _ in range(len(texts))]
    for path in paths:
        for text_idx, item_id, containment in _ItemIndex(
            _mmap_block(path), search
        ).leaks(shingler):
            leaks[text_idx].append((item_id, containment))
    return pa.array(leaks, _LEAKS_ARROW_TYPE)


@lru_cache(maxsize=1)
def _mmap_block(path: str) -> dict[str, np.ndarray]:
    return mmap_arrays(path)


def _write_blocks(benchmark: DataFrame, search: ContainmentConfig) -> list[str]:
    """Hash-partition the distinct items into blocks, index each block in a task, and return the index file paths."""
    folder = create_shared_folder(benchmark.sparkSession, "benchmark-index")

    def write_block(block_id: int, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        write_arrays(
            path := f"{folder}/{block_id}.arrow",
            _build_index_arrays(pa.Table.from_batches(batches), search),
        )
        yield {"path": [path]}

    items = benchmark.select(
        col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    (estimated_bytes,) = items.select(
        F.sum(2 * length("text").cast("long") + _SIGNATURE_BYTES)
    ).first()
    if not estimated_bytes:
        return []
    block_id = pmod(
        xxhash64("item_id", "text"),
        lit(math.ceil(estimated_bytes / search.block_bytes)),
    )
    block_paths = map_groups(
        items.withColumn("block", block_id), ["block"], write_block, "path string"
    )
    return sorted(row.path for row in block_paths.collect())


def _build_index_arrays(
    items: pa.Table, search: ContainmentConfig
) -> dict[str, np.ndarray]:
    """Build the index for a block of items: distinct shingles, anchors, and MinHash signatures per size partition."""
    texts = items["text"].cast(pa.large_string()).combine_chunks()
    widths, sets = zip(
        *(
            entry
            for part in iter_text_slices(texts)
            for entry in _shingle_sets(texts[part], search)
        ),
        strict=True,
    )
    widths = np.array(widths)
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    starts = offsets_of(sizes)[:-1]
    hashes = np.concatenate(sets)
    minhash_items = np.flatnonzero(widths == search.shingle_words)
    upper_bounds = 1 << np.ceil(np.log2(sizes[minhash_items])).astype(int)

    arrays = {
        "sizes": sizes,
        "starts": starts,
        "shingles": hashes,
        "uppers": np.unique(upper_bounds),
    }
    arrays["short_widths"] = np.setdiff1d(widths, [0, search.shingle_words])
    arrays["anchors"], arrays["anchored"] = _select_anchors(
        hashes, sizes, search.threshold
    )
    arrays["item_ids"] = items["item_id"].fill_null(0).to_numpy()
    arrays["id_is_null"] = items["item_id"].is_null().cast(pa.uint8()).to_numpy()
    for upper, indices in indices_by_key(upper_bounds):
        partition_items = minhash_items[indices]
        partition_hashes = hashes[
            concat_ranges(starts[partition_items], sizes[partition_items])
        ]
        arrays |= _SizePartition.of(
            upper, partition_items, partition_hashes, sizes[partition_items], search
        ).arrays()
    return arrays


def _shingle_sets(
    texts: pa.Array, search: ContainmentConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each item's shingle width and distinct shingle hashes. A short item is a single shingle of all its words."""
    words = split_normalized_words(texts)
    shingler = cache(partial(shingles, words))
    for item_idx, width in enumerate(
        np.minimum(words.counts, search.shingle_words).tolist()
    ):
        hashes, offsets = shingler(max(width, 1))
        yield width, np.unique(hashes[offsets[item_idx] : offsets[item_idx + 1]])


def _select_anchors(
    hashes: np.ndarray, sizes: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Select each item's rarest shingles, one more than a match may miss. Return sorted hashes and their item indices."""
    _, codes, frequencies = np.unique(hashes, return_inverse=True, return_counts=True)
    items = np.repeat(np.arange(len(sizes)), sizes)
    anchor_counts = np.minimum(
        ((1 - threshold) * sizes + _EPSILON).astype(int) + 1, sizes
    )
    anchor_indices = np.lexsort((frequencies[codes], items))[
        concat_ranges(offsets_of(sizes)[:-1], anchor_counts)
    ]
    anchor_indices = anchor_indices[np.argsort(hashes[anchor_indices])]
    return hashes[anchor_indices], items[anchor_indices]


@dataclass(frozen=True)
class _ItemIndex:
    """Search index over one stored block of benchmark items."""

    arrays: Mapping[str, np.ndarray]
    settings: ContainmentConfig

    def leaks(self, shingler: _Shingler) -> Iterator[tuple[int, int | None, float]]:
        """Yield (text index, item ID, containment) for each item found in a text."""
        # A short item's only shingle is both its MinHash value and its anchor, so a match needs no verification.
        for hashes, offsets in map(shingler, self.arrays["short_widths"].tolist()):
            pairs = self._anchored(hashes, offsets, np.arange(len(offsets) - 1))
            yield from (
                (text_idx, self._id_of(item_idx), 1.0) for text_idx, item_idx in pairs.T
            )

        hashes, offsets = shingler(self.settings.shingle_words)
        candidate_texts, items = self.candidates(hashes, offsets)
        for text_idx, indices in indices_by_key(candidate_texts):
            sizes = self.arrays["sizes"][items[indices]]
            item_shingles = self.arrays["shingles"][
                concat_ranges(self.arrays["starts"][items[indices]], sizes)
            ]
            is_shared = np.isin(
                item_shingles, hashes[offsets[text_idx] : offsets[text_idx + 1]]
            )
            for item_idx, containment in zip(
                items[indices],
                run_sums(is_shared, offsets_of(sizes)) / sizes,
                strict=True,
            ):
                if containment >= self.settings.threshold:
                    yield text_idx, self._id_of(item_idx), containment

    def candidates(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a 2 x N array of (text, item) pairs that share an anchor and have a MinHash collision in some window."""
        partitions = [
            _SizePartition.from_arrays(upper, self.arrays)
            for upper in self.arrays["uppers"].tolist()
        ]
        collisions = [partition.collisions(hashes, offsets) for partition in partitions]
        colliding_texts = (
            np.concatenate(
                [
                    np.empty(0, np.int64),
                    *(band for bands in collisions for band in bands),
                ]
            )
            >> 32
        )
        pairs = self._anchored(hashes, offsets, np.unique(colliding_texts))
        matching_pairs = (
            partition.agreeing(pairs, bands)
            for partition, bands in zip(partitions, collisions, strict=True)
        )
        return np.hstack([pairs[:, :0], *matching_pairs])

    def _anchored(
        self, hashes: np.ndarray, offsets: np.ndarray, texts: np.ndarray
    ) -> np.ndarray:
        """Return a 2 x N array of distinct (text, item) pairs where one of ``texts`` contains an anchor of the item."""
        anchors = self.arrays["anchors"]
        counts = np.diff(offsets)[texts]
        text_shingles = hashes[concat_ranges(offsets[texts], counts)]
        anchor_starts = np.searchsorted(anchors, text_shingles)
        is_anchor = anchors.take(anchor_starts, mode="clip") == text_shingles
        texts, anchor_starts = np.divmod(
            np.unique((np.repeat(texts, counts) << 32 | anchor_starts)[is_anchor]),
            1 << 32,
        )
        item_counts = (
            np.searchsorted(anchors, anchors[anchor_starts], "right") - anchor_starts
        )
        pairs = (
            np.repeat(texts, item_counts) << 32
            | self.arrays["anchored"][concat_ranges(anchor_starts, item_counts)]
        )
        return np.array(np.divmod(np.unique(pairs), 1 << 32))

    def _id_of(self, item_idx: int) -> int | None:
        return (
            None
            if self.arrays["id_is_null"][item_idx]
            else int(self.arrays["item_ids"][item_idx])
        )


@dataclass(frozen=True)
class _SizePartition:
    """MinHash signatures of the items whose shingle count is in ``(upper / 2, upper]``.

    At such low similarities, single-row LSH bands need the fewest hash functions, so any equal MinHash is a collision.
    """

    upper: int
    multipliers: np.ndarray
    items: np.ndarray
    signatures: np.ndarray
    minima: np.ndarray
    sieve: np.ndarray

    @classmethod
    def of(
        cls,
        upper: int,
        items: np.ndarray,
        hashes: np.ndarray,
        sizes: np.ndarray,
        search: ContainmentConfig,
    ) -> "_SizePartition":
        min_size, window_size = upper // 2 + 1, 2 * upper
        min_overlap = search.threshold * min_size
        min_jaccard = min_overlap / (window_size + min_size - min_overlap)
        n_bands = math.ceil(math.log(search.miss_rate) / math.log1p(-min_jaccard))

        multipliers = (
            mix64(np.arange(1, n_bands + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        hashes, starts = hashes.astype(np.uint32), offsets_of(sizes)[:-1]
        signatures = np.array(
            [
                np.minimum.reduceat(hashes * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        # A prefilter on the low bits of each MinHash value rejects nearly all windows without a binary search.
        prefilter = np.zeros(1 << min(24, (64 * signatures.size).bit_length()), bool)
        prefilter[signatures & (len(prefilter) - 1)] = True
        return cls(
            upper,
            multipliers,
            items,
            signatures,
            np.sort(signatures, axis=1),
            prefilter,
        )

    @classmethod
    def from_arrays(
        cls, upper: int, arrays: Mapping[str, np.ndarray]
    ) -> "_SizePartition":
        multipliers, items, *band_arrays, prefilter = (
            arrays[f"{upper}.{field.name}"] for field in fields(cls)[1:]
        )
        return cls(
            upper,
            multipliers,
            items,
            *(array.reshape(-1, len(items)) for array in band_arrays),
            prefilter.view(bool),
        )

    def arrays(self) -> dict[str, np.ndarray]:
        field_values = vars(self) | {"sieve": self.sieve.view(np.uint8)}
        return {
            f"{self.upper}.{field.name}": field_values[field.name].ravel()
            for field in fields(self)[1:]
        }

    def collisions(self, hashes: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Return, per band, the distinct ``text << 32 | minhash`` keys of the windows that collide with any item."""
        # A window spans two adjacent strides. Each text's last stride is padded with its last shingle.
        stride_counts = -(-np.diff(offsets) // self.upper)
        text_indices = np.repeat(np.arange(len(stride_counts)), stride_counts)
        starts = offsets[text_indices] + self.upper * concat_ranges(0, stride_counts)
        ends = offsets[text_indices + 1]
        strides = hashes.astype(np.uint32)[
            np.minimum(starts + np.arange(self.upper)[:, None], ends - 1)
        ]
        next_strides = np.arange(len(text_indices)) + (starts + self.upper < ends)

        bands = []
        for multiplier, item_mins in zip(self.multipliers, self.minima, strict=True):
            minhashes = (strides * multiplier).min(axis=0)
            minhashes = np.minimum(minhashes, minhashes[next_strides])
            windows = np.flatnonzero(self.sieve[minhashes & (len(self.sieve) - 1)])
            windows = windows[
                item_mins.take(
                    np.searchsorted(item_mins, minhashes[windows]), mode="clip"
                )
                == minhashes[windows]
            ]
            bands.append(np.unique(text_indices[windows] << 32 | minhashes[windows]))
        return bands

    def agreeing(self, pairs: np.ndarray, collisions: list[np.ndarray]) -> np.ndarray:
        """Return the (text, item) pairs whose item is in this partition and collides with the text in any band."""
        texts, items = pairs = pairs[:, np.isin(pairs[1], self.items)]
        item_positions = np.searchsorted(self.items, items)
        has_collision = np.zeros(len(items), bool)
        for signature, band_collisions in (
            zip(self.signatures, collisions, strict=True) if len(items) else ()
        ):
            has_collision |= np.isin(
                texts << 32 | signature[item_positions], band_collisions
            )
        return pairs[:, has_collision]
