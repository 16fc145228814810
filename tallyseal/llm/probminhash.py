"""Probability Jaccard similarity of weighted sets: exact computation and ProbMinHash signatures (Ertl, 2020).

Each element drives a Poisson process whose rate is its weight, and each arrival is assigned to a random register. A
register stores the element that arrives first. All randomness is seeded by the element's hash, so two sets match in a
register with a probability equal to their probability Jaccard similarity.
"""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyseal.llm.arrays import mix64
from tallyseal.llm.words import split_normalized_words, shingles

_STREAM_STEP = 0x9E3779B97F4A7C15


class WeightedSet(NamedTuple):
    """Distinct 64-bit hashes in ascending order, with weights that sum to 1."""

    elements: np.ndarray
    weights: np.ndarray


def compute_weighted_shingles(texts: pa.Array, shingle_size: int) -> list[WeightedSet]:
    """Return each text's word shingles, weighted by 1 + ln(count) so that repeated phrases do not dominate."""
    hashes, offsets = shingles(split_normalized_words(texts), shingle_size)
    sets = []
    for start, end in pairwise(offsets):
        elements, counts = np.unique(hashes[start:end], return_counts=True)
        weights = 1 + np.log(counts)
        sets.append(WeightedSet(elements, weights / weights.sum()))
    return sets


def compute_signature(weighted_set: WeightedSet, size: int) -> np.ndarray:
    """Return the earliest-arriving element of each register, or zeros for an empty set.

    All processes advance together. Each stops once its time exceeds every register's earliest arrival, so the cost
    is roughly the number of elements plus ``size * ln(size)`` rather than their product.
    """
    elements, weights = weighted_set
    last_times = np.zeros(len(elements))
    min_times = np.full(size, np.inf)
    signature = np.zeros(size, np.uint64)
    arrivals_to_fill = size * (math.log(size) + 1)
    n_draws = 0
    while len(elements):
        steps = math.ceil(arrivals_to_fill * weights.max()) + n_draws // 2
        hashes = mix64(
            elements
            + np.arange(n_draws + 1, n_draws + steps + 1, dtype=np.uint64)[:, None]
            * _STREAM_STEP
        )
        times = (
            last_times
            - np.cumsum(np.log(((hashes >> 32) + 0.5) / 2**32), axis=0) / weights
        )
        registers = ((hashes & 0xFFFFFFFF) * size >> 32).view(np.int64).ravel()
        np.minimum.at(min_times, registers, times.ravel())
        min_idx = np.flatnonzero(times.ravel() == min_times[registers])
        signature[registers[min_idx]] = elements[min_idx % len(elements)]
        active = times[-1] < min_times.max()
        elements = elements[active]
        weights = weights[active]
        last_times = times[-1, active]
        n_draws = n_draws + steps
    return signature


def probability_jaccard(left: WeightedSet, right: WeightedSet) -> float:
    """Compute the sum of ``1 / sum_j max(a_j / a_i, b_j / b_i)`` over shared elements i.

    This reduces to plain Jaccard similarity for uniform weights. With elements sorted by descending ``a / b``, the
    maximum is the first term up to i and the second term after it.
    """
    _, left_idx, right_idx = np.intersect1d(
        left.elements, right.elements, assume_unique=True, return_indices=True
    )
    a = left.weights[left_idx]
    b = right.weights[right_idx]
    order = np.argsort(b / a)
    a, b = a[order], b[order]
    return float(np.sum(1 / ((1 - a.sum() + a.cumsum()) / a + (1 - b.cumsum()) / b)))
