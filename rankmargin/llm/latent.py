"""Latent semantic analysis of TF-IDF passages, using a randomized SVD aggregated over partitions.

Texts are represented as 32-bit word hashes packed in the binary column ``words``. Terms are hash
buckets (feature hashing), so the sizes of the frequencies and basis are independent of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rankmargin.kernels.arrays import batch_padded_groups, find_runs, to_vector
from rankmargin.llm.corpus import slice_by_bytes
from rankmargin.llm.words import (
    UNSPACED_SCRIPT_RANGES,
    Windows,
    mix64,
    split_alphanumeric_words,
    sliding_windows,
    starts_char_in_ranges,
)
from rankmargin.plans.reduce import sum_over_batches

NUM_TERMS = 2**19
NO_TERM = NUM_TERMS
# High bit, set on the hashes of single characters from scripts without spaces.
CHARACTER_FLAG = np.uint32(2**31)

PASSAGES_PER_CHUNK = 2**14
HASHED_SLICE_BYTES = 2**21
OVERSAMPLING = 8


class HashedTexts(NamedTuple):
    """The concatenated word hashes of a batch of texts, and the word count of each text."""

    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> HashedTexts:
        words = split_alphanumeric_words(texts).by_characters()
        hashes = words.hashes().astype(np.uint32) & (CHARACTER_FLAG - 1)
        hashes[
            starts_char_in_ranges(words.data, words.starts, UNSPACED_SCRIPT_RANGES)
        ] |= CHARACTER_FLAG
        return cls(hashes, words.counts)

    @classmethod
    def unpack(cls, column: pa.Array) -> HashedTexts:
        words = np.frombuffer(b"".join(to_vector(column)), np.uint32)
        return cls(words, to_vector(pc.binary_length(column)).astype(np.int64) // 4)

    def pack(self) -> list[bytes]:
        return [text.tobytes() for text in self.by_text()]

    def by_text(self) -> list[np.ndarray]:
        return np.split(self.words, np.cumsum(self.counts))[:-1]

    def shingled(self, whole_only: bool = False) -> HashedTexts:
        """Replace each single-character token that is followed by another with their bigram hash.

        Single characters carry little meaning alone. ``whole_only`` drops a text's final character
        if it ends a bigram, since in a longer text it would be paired with the character after it.
        """
        bigram_starts = np.flatnonzero(self.words[:-1] >= CHARACTER_FLAG)
        text_ends = np.cumsum(self.counts)
        bigram_starts = bigram_starts[
            (self.words[bigram_starts + 1] >= CHARACTER_FLAG)
            & ~np.isin(bigram_starts + 1, text_ends)
        ]
        words = self.words.copy()
        high_bits = self.words[bigram_starts].astype(np.uint64) << 32
        words[bigram_starts] = (
            mix64(high_bits | self.words[bigram_starts + 1]) % CHARACTER_FLAG
        )
        if not whole_only:
            return HashedTexts(words, self.counts)
        ends_with_bigram = np.isin(text_ends - 2, bigram_starts) & (self.counts > 0)
        return HashedTexts(
            np.delete(words, text_ends[ends_with_bigram] - 1),
            self.counts - ends_with_bigram,
        )

    def passages(self, width: int, stride: int) -> Iterator[Windows]:
        """Yield chunks of sliding windows over all words, with terms deduplicated within each window."""
        terms = (self.words % NUM_TERMS).astype(np.int32)
        windows = sliding_windows(terms, self.counts, width, stride, NO_TERM)
        windows.words.sort(axis=1)
        windows.words[:, 1:][windows.words[:, 1:] == windows.words[:, :-1]] = NO_TERM
        for offset in range(0, len(windows.text), PASSAGES_PER_CHUNK):
            yield Windows(
                *(array[offset : offset + PASSAGES_PER_CHUNK] for array in windows)
            )


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    def times(self, dense: np.ndarray) -> np.ndarray:
        product = np.zeros((self.shape[0], dense.shape[1]), dense.dtype)
        starts, counts = find_runs(self.row)
        for groups, entries, mask in batch_padded_groups(counts):
            values = (self.value[entries] * mask)[:, None]
            product[self.row[starts[groups]]] = (
                values @ dense.take(self.column[entries], 0)
            )[:, 0]
        return product

    def gram_times(self, dense: np.ndarray) -> np.ndarray:
        order = np.argsort(
            self.column.astype(np.min_scalar_type(self.shape[1])), kind="stable"
        )
        entries = (array[order] for array in (self.column, self.row, self.value))
        transposed = SparseMatrix(*entries, self.shape[::-1])
        return transposed.times(self.times(dense))


@dataclass(frozen=True)
class TermWeights:
    """Each term's passage-level IDF and its column in the TF-IDF matrix (-1 if it has none)."""

    idf: np.ndarray
    column: np.ndarray
    columns: int

    @classmethod
    def choose(
        cls, frequencies: np.ndarray, required_terms: np.ndarray, num_frequent: int
    ) -> TermWeights:
        """Build a vocabulary from ``required_terms`` and the ``num_frequent`` most frequent terms."""
        idf = np.log((frequencies[NO_TERM] + 2) / (frequencies + 1)).astype(np.float32)
        idf[NO_TERM] = 0
        frequent_terms = np.argsort(-frequencies[:NUM_TERMS], kind="stable")[
            :num_frequent
        ]
        vocabulary = np.union1d(
            required_terms[required_terms != NO_TERM],
            frequent_terms[frequencies[frequent_terms] > 0],
        )
        column_by_term = np.full(NUM_TERMS + 1, -1, np.int32)
        column_by_term[vocabulary] = np.arange(len(vocabulary))
        return cls(idf, column_by_term, len(vocabulary))

    def norms(self, passages: np.ndarray) -> np.ndarray:
        weights = self.idf[passages]
        return np.sqrt(np.einsum("ij,ij->i", weights, weights))

    def matrix(self, passages: np.ndarray) -> SparseMatrix:
        """Return L2-normalized TF-IDF rows. Out-of-vocabulary terms still count toward the norm."""
        columns = self.column[passages].ravel()
        entries = np.flatnonzero(columns >= 0)
        row = entries // passages.shape[1]
        values = self.idf[passages.ravel()[entries]] / self.norms(passages)[row]
        return SparseMatrix(
            row, columns[entries], values, (len(passages), self.columns)
        )


def passage_frequencies(corpus: DataFrame, width: int) -> np.ndarray:
    """Return the number of passages containing each term. The last entry is the total passage count.

    Single characters rarely remain terms after shingling, so they are counted by occurrence.
    """

    def accumulate_counts(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for passages in _disjoint_passages(batch, width):
            total[:NUM_TERMS] += np.bincount(passages.ravel(), minlength=NUM_TERMS)[
                :NUM_TERMS
            ]
            total[NO_TERM] += len(passages)
        words = HashedTexts.unpack(batch["words"]).words
        np.add.at(total, words[words >= CHARACTER_FLAG] % NUM_TERMS, 1.0)

    counts = sum_over_batches(
        corpus.select("words"), (NUM_TERMS + 1,), accumulate_counts
    )
    return np.minimum(counts, counts[NO_TERM])


def fit_latent_basis(
    corpus: DataFrame,
    queries: np.ndarray,
    weights: TermWeights,
    rank: int,
    passes: int,
    seed: int,
) -> np.ndarray:
    """Return the top right singular vectors of the combined corpus and query passages.

    The whole corpus is weighted like ``rank`` queries, since it would otherwise dominate the rare
    terms that identify a query. Each pass is a power iteration on the Gram matrix, starting from a
    random subspace. The final product is factorized with the
    Nyström method (Halko et al., 2011, section 5.4).
    """
    query_matrix = weights.matrix(queries)
    width = queries.shape[1]
    shape = weights.columns, min(rank + OVERSAMPLING, weights.columns)
    sketch = query_matrix.gram_times(np.random.default_rng(seed).standard_normal(shape))
    for _ in range(passes):
        basis = np.linalg.qr(sketch).Q
        sketch = (
            _mean_gram_product(corpus, weights, width, basis)
            + query_matrix.gram_times(basis) / rank
        )
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    is_significant = eigenvalues > 1e-5 * eigenvalues.max()
    factor = sketch @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    return np.ascontiguousarray(
        np.linalg.svd(factor, full_matrices=False).U[:, :rank], np.float32
    )


def _mean_gram_product(
    corpus: DataFrame, weights: TermWeights, width: int, basis: np.ndarray
) -> np.ndarray:
    basis_f32 = np.ascontiguousarray(basis, np.float32)

    def accumulate_product(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for passages in _disjoint_passages(batch, width):
            total[:-1] += weights.matrix(passages).gram_times(basis_f32)
            total[-1] += len(passages)

    total = sum_over_batches(
        corpus.select("words"), (len(basis) + 1, basis.shape[1]), accumulate_product
    )
    return total[:-1] / np.maximum(total[-1], 1)


def _disjoint_passages(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    for batch_slice in slice_by_bytes([batch], "words", HASHED_SLICE_BYTES):
        for windows in (
            HashedTexts.unpack(batch_slice["words"]).shingled().passages(width, width)
        ):
            yield windows.words
