"""A pair of sharded Bloom filters (seen once, seen twice) for detecting duplicate hashes.

The filters are blocked: all bits for a hash fall in one 64-bit word, one per 16-bit lane. A corpus
partition sets few bits of a large filter, so its partial filters are shuffled in sparse form as
*marks*, each packing a word index and four bit positions. Each shard merges the partial filters and
returns to each partition only the relevant entries of the seen-twice filter. No task holds a full
filter, and the result grows only with the number of duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rankmargin.kernels.arrays import find_runs
from rankmargin.llm.corpus import Batches, map_batches
from rankmargin.llm.ragged import RaggedArray
from rankmargin.llm.words import mix64

PARTIAL_FILTER_SCHEMA = "shard int, part bigint, marks binary"

# These settings give a false positive rate of about 0.5% for hashes that occur only once.
BITS_PER_HASH = 16
NUM_PROBES = 4
BIT_POSITION_BITS = 4 * NUM_PROBES

SHARD_WORDS = 2**20
MARKS_PER_CHUNK = 2**16


@dataclass(frozen=True)
class BloomFilterLayout:
    shards: int
    shard_words: int

    @classmethod
    def for_hashes(cls, num_hashes: int, min_shards: int) -> BloomFilterLayout:
        num_words = max(1, ceil(num_hashes * BITS_PER_HASH / 64))
        num_shards = max(min_shards, ceil(num_words / SHARD_WORDS))
        return cls(num_shards, ceil(num_words / num_shards))

    def marks(self, hashes: np.ndarray) -> np.ndarray:
        word_idx = hashes % (self.shards * self.shard_words)
        return (
            (word_idx << BIT_POSITION_BITS)
            | (mix64(hashes) >> (64 - BIT_POSITION_BITS))
        ).view(np.int64)

    def filters_of(self, partition_id: int, hashes: np.ndarray) -> dict:
        """Build a partition's partial filters, with one ``PARTIAL_FILTER_SCHEMA`` row per shard.

        Marks that belong to the seen-twice filter are listed twice.
        """
        marks, counts = np.unique(self.marks(hashes), return_counts=True)
        marks = marks.repeat(np.minimum(counts, 2))
        shard_ids = (marks >> BIT_POSITION_BITS) // self.shard_words
        starts, sizes = find_runs(shard_ids)
        by_shard = RaggedArray.from_sizes(marks, sizes).to_binary()
        return {
            "shard": shard_ids[starts],
            "part": np.full(len(starts), partition_id),
            "marks": by_shard,
        }


def find_repeated_marks(
    partial_filters: DataFrame, layout: BloomFilterLayout
) -> DataFrame:
    """Return rows of a ``part`` and its marks (``numbers``) in the merged seen-twice filter."""

    def unpack_marks(marks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunk in np.array_split(marks, 1 + len(marks) // MARKS_PER_CHUNK):
            positions = (
                16 * probe + ((chunk >> (4 * probe)) & 15)
                for probe in range(NUM_PROBES)
            )
            yield (chunk >> BIT_POSITION_BITS) % layout.shard_words, sum(
                1 << pos for pos in positions
            )

    def merge_shard(batches: Batches) -> Iterator[dict]:
        partials = [
            (batch["part"], RaggedArray.from_binary(batch["marks"], np.int64))
            for batch in batches
        ]
        seen_once, seen_twice = np.zeros((2, layout.shard_words), np.int64)
        for _, marks in partials:
            for word_idx, mask in unpack_marks(marks.values):
                word_idx, new_once, new_twice = _merged(
                    word_idx, mask, np.zeros_like(mask)
                )
                seen_twice[word_idx] |= new_twice | (seen_once[word_idx] & new_once)
                seen_once[word_idx] |= new_once
        for partition_ids, marks in partials:
            is_repeated = np.hstack(
                [seen_twice[i] & mask == mask for i, mask in unpack_marks(marks.values)]
            )
            offsets = np.append(0, is_repeated.cumsum())[marks.bounds].astype(np.int32)
            repeated_marks = pa.ListArray.from_arrays(
                offsets, marks.values[is_repeated]
            )
            yield {"part": partition_ids, "numbers": repeated_marks}

    by_shard = partial_filters.repartitionById(layout.shards, "shard")
    repeated_df = map_batches(
        by_shard, merge_shard, "part bigint, numbers array<bigint>"
    )
    return repeated_df.filter("size(numbers) > 0")


def _merged(
    word_idx: np.ndarray, once: np.ndarray, twice: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Reduce the seen-once and seen-twice bitmasks to one entry per word index.

    Adjacent entries are merged pairwise, so even a heavily repeated index takes only a few rounds.
    """
    order = np.argsort(word_idx)
    word_idx, once, twice = word_idx[order], once[order], twice[order]
    parity = 0
    while len(left := np.flatnonzero(word_idx[:-1] == word_idx[1:])):
        left, parity = left[left % 2 == parity], 1 - parity
        twice[left] |= twice[left + 1] | (once[left] & once[left + 1])
        once[left] |= once[left + 1]
        word_idx, once, twice = (
            np.delete(column, left + 1) for column in (word_idx, once, twice)
        )
    return word_idx, once, twice
