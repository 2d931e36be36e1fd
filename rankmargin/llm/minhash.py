"""Word n-grams, MinHash LSH banding, and exact Jaccard similarity for small batches of sets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rankmargin.kernels.arrays import find_runs
from rankmargin.llm.words import (
    GOLDEN_GAMMA,
    run_offsets,
    mix64,
    split_whitespace_words,
    expand_spans,
)

# Number of n-grams (columns) per chunk of the dense membership matrix.
OVERLAP_COLUMNS = 2048


@dataclass(frozen=True)
class LshBanding:
    """Two sets are a candidate pair if all ``rows`` MinHashes match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> LshBanding:
        """Return the banding with the fewest false positives that meets the recall at threshold."""
        bandings = (
            cls(bands, rows)
            for rows in range(1, max_hashes + 1)
            for bands in range(1, max_hashes // rows + 1)
        )
        feasible = [
            banding for banding in bandings if banding.chance(threshold) >= recall
        ]
        if not feasible:
            raise ValueError(
                f"{max_hashes} hashes cannot reach recall {recall} at {threshold}"
            )
        below_threshold = np.linspace(0, threshold, 100)
        return min(feasible, key=lambda banding: banding.chance(below_threshold).sum())

    def chance(self, similarity: float | np.ndarray) -> float | np.ndarray:
        """Return the probability that two sets with this Jaccard similarity become candidates."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def buckets(self, ngrams: np.ndarray, counts: np.ndarray, seed: int) -> np.ndarray:
        """Return one hash per band for each set, where ``counts`` splits ``ngrams`` into sets."""
        rng = np.random.default_rng(seed)
        multipliers = (
            rng.integers(2**32, size=(self.bands, self.rows), dtype=np.uint32) | 1
        )
        values = ngrams.astype(np.uint32) | 1
        starts = run_offsets(counts)
        permuted = np.empty_like(values)
        signatures = np.empty((self.rows, len(counts), self.bands), np.uint64)
        for (band, row), multiplier in np.ndenumerate(multipliers):
            np.multiply(values, multiplier, out=permuted)
            signatures[row, :, band] = np.minimum.reduceat(permuted, starts)
        buckets = np.arange(self.bands, dtype=np.uint64)
        for min_hashes in signatures:
            buckets = mix64(buckets * GOLDEN_GAMMA + min_hashes)
        return buckets.view(np.int64)


def word_ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes of all texts in order, and the n-gram count of each text.

    A text with fewer than ``n`` words, including an empty one, yields a single padded n-gram.
    """
    words = split_whitespace_words(texts).by_characters()
    padded_sizes = np.maximum(words.counts, n)
    padded = np.zeros(padded_sizes.sum(), np.uint64)
    padded[expand_spans(run_offsets(padded_sizes), words.counts)] = words.hashes()
    rolling_hash = np.zeros(len(padded) - n + 1, np.uint64)
    for offset in range(n):
        rolling_hash = (
            rolling_hash * GOLDEN_GAMMA + padded[offset : offset + len(rolling_hash)]
        )
    return (
        mix64(
            rolling_hash[expand_spans(run_offsets(padded_sizes), padded_sizes - n + 1)]
        ),
        padded_sizes - n + 1,
    )


def ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return the sorted, distinct n-gram hashes of each text."""
    ngrams, counts = word_ngrams(texts, n)
    return list(map(_distinct_sorted, np.split(ngrams, np.cumsum(counts)[:-1])))


def pairwise_jaccard(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the exact Jaccard similarity of ``sets[left[i]]`` and ``sets[right[i]]`` for each i.

    When there are many pairs among few sets, as with near-duplicates, multiplying membership
    matrices is cheaper than intersecting each pair.
    """
    sizes = np.array([len(members) for members in sets])
    if len(left) <= 2 * len(sets):
        pairs = zip(left, right)
        intersections = np.array(
            [len(np.intersect1d(sets[a], sets[b], True)) for a, b in pairs]
        )
    else:
        overlaps = _overlap_matrix(sets, sizes, left.max() + 1, right.min())
        intersections = overlaps[left, right - right.min()]
    return intersections / (sizes[left] + sizes[right] - intersections)


def _overlap_matrix(
    sets: Sequence[np.ndarray], sizes: np.ndarray, left_stop: int, right_start: int
) -> np.ndarray:
    """Return the intersection sizes between ``sets[:left_stop]`` and ``sets[right_start:]``.

    Entries that compare a set with itself are not valid.
    """
    members = np.concatenate(sets)
    order = np.argsort(members)
    starts, doc_freq = find_runs(members[order])
    starts = starts[doc_freq > 1]
    doc_freq = doc_freq[doc_freq > 1]
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order]
    overlaps = np.zeros((left_stop, len(sets) - right_start))
    for offset in range(0, len(starts), OVERLAP_COLUMNS):
        chunk = slice(offset, offset + OVERLAP_COLUMNS)
        columns = np.arange(len(starts[chunk]))
        membership = np.zeros((len(sets), len(columns)), np.float32)
        membership[
            set_ids[expand_spans(starts[chunk], doc_freq[chunk])],
            columns.repeat(doc_freq[chunk]),
        ] = 1
        overlaps += membership[:left_stop] @ membership[right_start:].T
    return overlaps


def _distinct_sorted(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[np.append(True, sorted_values[1:] != sorted_values[:-1])]
