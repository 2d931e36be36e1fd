"""A quality classifier: kernel ridge regression on text statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate the Gaussian kernel, so training needs
only fixed-size aggregates and can use every labelled document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rankmargin.kernels.arrays import to_list_array, to_matrix, to_vector
from rankmargin.llm.corpus import (
    Batches,
    binary_labels,
    slice_by_bytes,
    map_batches,
    select_texts,
)
from rankmargin.llm.text_statistics import STATISTIC_NAMES, text_statistics
from rankmargin.plans.reduce import sum_over_batches
from rankmargin.plans.sizing import broadcast_if_small, fits_broadcast
from rankmargin.plans.workspace import checkpoint, checkpoint_with_count

# Calibration uses equal-width bins of ridge scores; out-of-range scores go to the first or last bin.
SCORE_RANGE = (-0.5, 1.5)
SCORE_BINS = 2000

# Minimum standard deviation, so that a near-constant statistic cannot dominate the distance.
MIN_SPREAD = 0.01


@dataclass(frozen=True)
class FourierFeatures:
    """Feature map whose inner products approximate a Gaussian kernel, plus a final bias feature."""

    center: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, center: np.ndarray, length_scales: np.ndarray, count: int, seed: int
    ) -> FourierFeatures:
        """Sample ``count`` frequencies for the kernel ``exp(-|(x - y) / length_scales|**2 / 2)``."""
        samples = np.random.default_rng(seed).standard_normal((len(center), count))
        return cls(center, samples / length_scales[:, None])

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.center) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and a monotonic calibration curve mapping ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        ridge_scores = self.features(text_statistics(texts)) @ self.weights
        return np.interp(ridge_scores, self.knots, self.probabilities)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    frequencies: int = 192,
    bandwidth: float = 2.0,
    ridge: float = 0.03,
    seed: int = 0,
) -> QualityModel:
    """Train on all documents with a ``label`` (see ``binary_labels``), where 1 means good quality.

    ``bandwidth`` is the kernel width in units of the typical norm of the standardized statistics.
    Duplicate rows count once. If only one class is present, every score equals that class; with no
    labels, every score is 0.5.
    """
    examples = checkpoint(_labelled_statistics(docs, labels))
    num_features = 2 * frequencies + 1

    def compute_moments(statistics: np.ndarray, _: np.ndarray) -> np.ndarray:
        return np.stack([(statistics**power).sum(axis=0) for power in range(3)])

    count, sums, sums_of_squares = _sum_over_batches(
        examples, (3, len(STATISTIC_NAMES)), compute_moments
    )
    mean = sums / np.maximum(count, 1)
    std = np.sqrt(
        np.maximum(sums_of_squares / np.maximum(count, 1) - mean**2, MIN_SPREAD**2)
    )
    length_scales = bandwidth * len(STATISTIC_NAMES) ** 0.5 * std
    features = FourierFeatures.draw(mean, length_scales, frequencies, seed)

    def build_normal_equations(statistics: np.ndarray, label: np.ndarray) -> np.ndarray:
        design = features(statistics)
        return design.T @ np.column_stack([design, label])

    equations = _sum_over_batches(
        examples, (num_features, num_features + 1), build_normal_equations
    )
    inverse = np.linalg.inv(equations[:, :-1] + ridge * np.eye(num_features))
    weights = inverse @ equations[:, -1]

    def bin_scores(statistics: np.ndarray, label: np.ndarray) -> np.ndarray:
        # Use leave-one-out scores so that the calibration generalizes to unseen texts.
        design = features(statistics)
        leverage = ((design @ inverse) * design).sum(axis=1)
        loo_scores = ((design @ weights - leverage * label) / (1 - leverage)).clip(
            *SCORE_RANGE
        )
        histogram = partial(np.histogram, loo_scores, SCORE_BINS, SCORE_RANGE)
        return np.stack(
            [histogram(weights=values)[0] for values in (None, loo_scores, label)]
        )

    bins = _sum_over_batches(examples, (3, SCORE_BINS), bin_scores)
    return QualityModel(features, weights, *_fit_calibration(bins))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of good quality, for each row's full text.

    Null texts are scored as empty strings and null ids are passed through. Other columns are
    ignored, and empty input returns no rows. Each text must fit in a worker's memory. No shuffle is
    required.
    """

    def score_batches(batches: Batches) -> Iterator[dict]:
        for batch in slice_by_bytes(batches):
            yield {"doc_id": batch["doc_id"], "score": model.score(batch["text"])}

    return map_batches(select_texts(docs), score_batches, "doc_id bigint, score double")


def isotonic_fit(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the weighted least-squares non-decreasing fit, using pool adjacent violators (PAVA)."""
    pools: list[tuple[float, float, int]] = []
    for value, weight in zip(values, weights):
        total, length = value * weight, 1
        while pools and pools[-1][0] * weight >= total * pools[-1][1]:
            previous = pools.pop()
            total, weight, length = (
                total + previous[0],
                weight + previous[1],
                length + previous[2],
            )
        pools.append((total, weight, length))
    return np.concatenate(
        [np.full(length, total / weight) for total, weight, length in pools]
    )


def _fit_calibration(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    counts, score_sums, positives = bins[:, bins[0] > 0]
    if not len(counts):
        return np.zeros(1), np.full(1, 0.5)
    return score_sums / counts, isotonic_fit(positives / counts, counts).clip(0, 1)


def _labelled_statistics(docs: DataFrame, labels: DataFrame) -> DataFrame:
    def compute_statistics(batches: Batches) -> Iterator[dict]:
        for batch in slice_by_bytes(batches):
            statistics = text_statistics(batch["text"])
            yield {"doc_id": batch["doc_id"], "statistics": to_list_array(statistics)}

    texts, (labels, num_labels) = select_texts(docs), checkpoint_with_count(
        binary_labels(labels)
    )
    labels = broadcast_if_small(labels, num_labels, 2)
    # Pre-filter only with a broadcast join: featurizing all texts is cheaper than shuffling them.
    if fits_broadcast(num_labels, 2):
        texts = texts.join(labels, "doc_id", "left_semi")
    doc_statistics = map_batches(
        texts, compute_statistics, "doc_id bigint, statistics array<double>"
    )
    return doc_statistics.join(labels, "doc_id").distinct()


def _sum_over_batches(
    examples: DataFrame, shape: tuple[int, int], batch_fn: Callable[..., np.ndarray]
) -> np.ndarray:
    """Sum ``batch_fn(statistics, label)`` over all batches of examples."""

    def accumulate(total: np.ndarray, batch: pa.RecordBatch) -> None:
        total += batch_fn(
            to_matrix(batch["statistics"], len(STATISTIC_NAMES)),
            to_vector(batch["label"]),
        )

    return sum_over_batches(examples, shape, accumulate)
