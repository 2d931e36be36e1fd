"""Word and character n-gram features for the toxicity network, and vocabulary selection.

A word's features are the word itself and its character n-grams, so an inflected or misspelled form
that was not seen in training still shares features with forms that were. Every feature maps to a
shared hashed embedding. Features in the vocabulary also have a dedicated embedding.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rankmargin.kernels.arrays import search_sorted_ids, find_runs, to_vector
from rankmargin.llm.words import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    sliding_uint64_view,
    run_offsets,
    split_alphanumeric_words,
    expand_spans,
)

# Character n-gram lengths in UTF-8 bytes. Each word is padded with a space on both sides.
NGRAM_BYTES = range(4, 9)

# Sizes, in hash bits, of the tables used to prefilter and to count features.
PREFILTER_HASH_BITS = 18
COUNT_HASH_BITS = 21

# G statistic thresholds for selecting a feature as a toxicity indicator. The first is exceeded by
# chance about three times in a million. A feature that covers otherwise uncovered toxic texts only
# needs to reach the second on word counts and the third on text counts.
STRONG_INDICATOR_THRESHOLD = 22.0
COVER_INDICATOR_THRESHOLD = 14.0
MIN_G_STATISTIC = 3.0


class Tokens(NamedTuple):
    """Dictionary-encoded texts, with the hash and space-padded bytes of each distinct word."""

    words: np.ndarray
    counts: np.ndarray
    hashes: np.ndarray
    spellings: np.ndarray
    sizes: np.ndarray

    def occurrences(self) -> tuple[np.ndarray, ...]:
        """Return the distinct (word index, text index) pairs as two arrays."""
        text_idx = np.repeat(np.arange(len(self.counts)), self.counts)
        return _count_feature_text_pairs(self.words, text_idx, len(self.counts))[:2]

    def feature_keys(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (word indices, feature keys) for whole words, then for each n-gram length."""
        word_idx = np.arange(len(self.hashes))
        uint64_view = sliding_uint64_view(self.spellings)
        yield word_idx, self.hashes
        for length in NGRAM_BYTES:
            ngram_counts = np.maximum(self.sizes - length + 1, 0)
            starts = expand_spans(run_offsets(self.sizes), ngram_counts)
            yield word_idx.repeat(ngram_counts), uint64_view[starts] & LOW_BYTE_MASKS[
                length
            ]

    def hashed_features(self, bits: int) -> HashedFeatures:
        word_idx, keys = map(np.concatenate, zip(*self.feature_keys()))
        return HashedFeatures(word_idx, _hash_bucket(keys, bits), np.bincount(word_idx))


class HashedFeatures(NamedTuple):
    """The embedding table columns of each distinct word's features, and the count per word."""

    owners: np.ndarray
    slots: np.ndarray
    counts: np.ndarray

    def means(self, embeddings: np.ndarray) -> np.ndarray:
        """Return the mean feature embedding of each word."""
        sums = [np.bincount(self.owners, row.take(self.slots)) for row in embeddings]
        return np.transpose(sums / self.counts)

    def gradient(self, grad_means: np.ndarray, n_columns: int) -> np.ndarray:
        scaled_grad = grad_means.T / self.counts
        return np.array(
            [
                np.bincount(self.slots, row.take(self.owners), n_columns)
                for row in scaled_grad
            ]
        )


def tokenize(texts: pa.Array) -> Tokens:
    spans = split_alphanumeric_words(texts)
    encoded = pa.array(spans.hashes()).dictionary_encode()
    word_idx = to_vector(encoded.indices)
    example_idx = np.zeros(len(encoded.dictionary), int)
    example_idx[word_idx] = np.arange(len(word_idx))
    lengths = spans.lengths[example_idx]
    padded_bytes = np.full((lengths + 2).sum(), ord(" "), np.uint8)
    word_bytes = spans.data[expand_spans(spans.starts[example_idx], lengths)]
    padded_bytes[expand_spans(run_offsets(lengths + 2) + 1, lengths)] = word_bytes
    return Tokens(
        word_idx, spans.counts, to_vector(encoded.dictionary), padded_bytes, lengths + 2
    )


class Features(NamedTuple):
    """The vocabulary rows of each distinct word, stored as consecutive runs."""

    rows: np.ndarray
    counts: np.ndarray

    def of(self, word_idx: np.ndarray) -> Features:
        counts = self.counts[word_idx]
        return Features(
            self.rows[expand_spans(run_offsets(self.counts)[word_idx], counts)], counts
        )

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)


@dataclass(frozen=True)
class Vocabulary:
    """The sorted keys of the features that have a dedicated embedding."""

    keys: np.ndarray

    def features(self, tokens: Tokens) -> Features:
        prefilter = np.zeros(2**PREFILTER_HASH_BITS, bool)
        prefilter[_hash_bucket(self.keys, PREFILTER_HASH_BITS)] = True
        words, rows = [], []
        for word_idx, keys in tokens.feature_keys():
            candidates = np.flatnonzero(
                prefilter[_hash_bucket(keys, PREFILTER_HASH_BITS)]
            )
            row_idx, is_known = search_sorted_ids(self.keys, keys[candidates])
            words.append(word_idx[candidates[is_known]])
            rows.append(row_idx[is_known])
        words = np.concatenate(words)
        rows = np.concatenate(rows)
        counts = np.bincount(words, minlength=len(tokens.hashes))
        return Features(rows[np.argsort(words, kind="stable")], counts)


def build_vocabulary(
    batches: Sequence[Tokens],
    labels: np.ndarray,
    max_common_words: int,
    max_indicators: int,
) -> tuple[Vocabulary, np.ndarray]:
    """Return a vocabulary of common words and toxicity indicators, with indicator log-count ratios.

    The texts are passed in batches. To keep the network from memorizing its training examples,
    other features only use shared embeddings, and there are fewer common words than examples of
    either label.
    """
    text_totals = np.bincount(labels)
    offsets = run_offsets(np.array([len(batch.counts) for batch in batches]))
    candidates = _select_candidate_features(
        batches, np.split(labels, offsets[1:]), 2 * max_indicators
    )
    n_candidates = len(candidates.keys)
    clean_counts = np.zeros((2, n_candidates))
    word_totals = np.zeros(2, int)
    toxic_postings = []
    for batch, offset in zip(batches, offsets):
        word_idx, text_idx = batch.occurrences()
        word_totals += np.bincount(labels[offset + text_idx], minlength=2)
        features = candidates.features(batch).of(word_idx)
        postings = np.int32(
            _count_feature_text_pairs(
                features.rows, offset + text_idx.repeat(features.counts), len(labels)
            )
        )
        is_toxic = labels[postings[1]] == 1
        clean_counts += _count_feature_occurrences(postings[:, ~is_toxic], n_candidates)
        toxic_postings.append(postings[:, is_toxic])
    toxic_postings = np.hstack(toxic_postings)
    clean = clean_counts[0]
    toxic = _count_feature_occurrences(toxic_postings, n_candidates)[0]
    strong_indicators = _top_k_indices(
        _toxic_g_statistic(clean, toxic, text_totals),
        STRONG_INDICATOR_THRESHOLD,
        max_indicators,
    )
    indicators = [
        *strong_indicators,
        *_select_covering_indicators(
            toxic_postings, clean_counts, np.stack([text_totals, word_totals])
        ),
    ]

    common_words = _find_most_common_words(
        batches, min(max_common_words, text_totals.min() // 2)
    )
    vocabulary = Vocabulary(np.union1d(common_words, candidates.keys[indicators]))
    clean_rate, toxic_rate = np.stack([clean, toxic])[:, indicators] / text_totals[
        :, None
    ] + 1 / len(labels)
    log_ratios = np.zeros(len(vocabulary.keys))
    rows = np.searchsorted(vocabulary.keys, candidates.keys[indicators])
    log_ratios[rows] = np.log(toxic_rate / clean_rate)
    return vocabulary, log_ratios


def _select_covering_indicators(
    postings: np.ndarray, clean: np.ndarray, totals: np.ndarray
) -> Iterator[int]:
    """Yield a greedy set cover of the toxic texts, scoring features on both text and word counts.

    An n-gram shared by several words of a toxic text is more likely a stem than a coincidence, so
    a single example can be enough for a rare language.
    """
    while postings.size:
        text_scores, word_scores = map(
            _toxic_g_statistic,
            clean,
            _count_feature_occurrences(postings, clean.shape[1]),
            totals,
        )
        is_eligible = (text_scores >= MIN_G_STATISTIC) & (
            word_scores >= COVER_INDICATOR_THRESHOLD
        )
        if not is_eligible.any():
            return
        best = np.where(is_eligible, text_scores + word_scores, 0).argmax()
        yield best
        feature_idx, text_idx, _ = postings
        postings = postings[:, ~np.isin(text_idx, text_idx[feature_idx == best])]


def _count_feature_occurrences(postings: np.ndarray, n_features: int) -> np.ndarray:
    """Return text and word counts per feature from (feature, text, word count) postings."""
    feature_idx, _, word_counts = postings
    return np.stack(
        [
            np.bincount(feature_idx, weights, n_features)
            for weights in (None, word_counts)
        ]
    )


def _select_candidate_features(
    batches: Sequence[Tokens], labels: Sequence[np.ndarray], max_buckets: int
) -> Vocabulary:
    """Shortlist indicators using approximate counts, with n-grams counted per word of each text."""
    bucket_counts = np.zeros((2, 2**COUNT_HASH_BITS), np.int32)
    totals = np.zeros(2, int)
    for batch, batch_labels in zip(batches, labels):
        word_idx, text_idx = batch.occurrences()
        doc_freq = np.zeros((2, len(batch.hashes)), np.int32)
        np.add.at(doc_freq, (batch_labels[text_idx], word_idx), 1)
        totals += doc_freq.sum(axis=1)
        for key_word_idx, keys in batch.feature_keys():
            for label in (0, 1):
                np.add.at(
                    bucket_counts[label],
                    _hash_bucket(keys, COUNT_HASH_BITS),
                    doc_freq[label, key_word_idx],
                )
    repeated = np.flatnonzero(bucket_counts[1] > 1)
    is_candidate = np.zeros(2**COUNT_HASH_BITS, bool)
    is_candidate[
        repeated[
            _top_k_indices(
                _toxic_g_statistic(*bucket_counts[:, repeated], totals),
                COVER_INDICATOR_THRESHOLD,
                max_buckets,
            )
        ]
    ] = 1
    key_arrays = (keys for batch in batches for _, keys in batch.feature_keys())
    candidate_keys = [
        keys[is_candidate[_hash_bucket(keys, COUNT_HASH_BITS)]] for keys in key_arrays
    ]
    return Vocabulary(np.unique(np.concatenate(candidate_keys)))


def _find_most_common_words(batches: Sequence[Tokens], k: int) -> np.ndarray:
    """Return the top ``k`` word hashes by document frequency, merged from each batch's top ``k``."""
    doc_freq: Counter[int] = Counter()
    for batch in batches:
        batch_doc_freq = np.bincount(batch.occurrences()[0])
        top = _top_k_indices(batch_doc_freq, 1, k)
        doc_freq.update(dict(zip(batch.hashes[top].tolist(), batch_doc_freq[top])))
    return np.array([word_hash for word_hash, _ in doc_freq.most_common(k)], np.uint64)


def _hash_bucket(keys: np.ndarray, bits: int) -> np.ndarray:
    return ((keys * GOLDEN_GAMMA) >> np.uint64(64 - bits)).view(np.int64)


def _count_feature_text_pairs(
    feature_idx: np.ndarray, text_idx: np.ndarray, n_texts: int
) -> tuple[np.ndarray, ...]:
    pairs = np.sort(feature_idx.astype(np.int64) * n_texts + text_idx)
    starts, counts = find_runs(pairs)
    return *np.divmod(pairs[starts], n_texts), counts


def _toxic_g_statistic(
    clean: np.ndarray, toxic: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Return the G statistic of features overrepresented in toxic texts, and 0 for the rest."""
    toxic_idx = np.flatnonzero(toxic * totals[0] > clean * totals[1])
    statistic = np.zeros(len(clean))
    for observed, total in zip((clean[toxic_idx], toxic[toxic_idx]), totals):
        expected = (clean[toxic_idx] + toxic[toxic_idx]) * total / totals.sum()
        statistic[toxic_idx] += (
            2 * observed * np.log(np.maximum(observed, 1) / expected)
        )
    return statistic


def _top_k_indices(values: np.ndarray, min_value: float, k: int) -> np.ndarray:
    eligible = np.flatnonzero(values >= min_value)
    return eligible[np.argsort(-values[eligible], kind="stable")[:k]]
