"""Tests for the threshold curve: large inputs, edge-case scores and shuffle volume."""

from math import inf, nan

import numpy as np
import pytest

from rankmargin.operators.svm import metrics
from rankmargin.plans.frames import create_local_df
from tests.support.compare import assert_same_rows
from tests.support.shuffles import shuffle_meter

POINTS_SCHEMA = "features array<double>, label double"
MODELS_SCHEMA = "model_id bigint, weights array<double>, bias double"


def make_overlapping_classes(spark, tie_fraction):
    """Return random scores, their positive-class mask and the corresponding points DataFrame.

    Approximately `tie_fraction` of the scores have the same value.
    """
    rng = np.random.default_rng(0)
    is_positive = rng.random(40_000) < 0.4
    scores = np.where(rng.random(40_000) < tie_fraction, 0.25, rng.normal(is_positive))
    rows = [([x], 1.0 if p else -1.0) for x, p in zip(scores.tolist(), is_positive)]
    return scores, is_positive, create_local_df(spark, rows, POINTS_SCHEMA)


@pytest.mark.parametrize("tied", [0, 0.5])
def test_auc_shuffles_scores_once_and_excludes_hot_scores_from_shuffle(spark, tied):
    scores, is_positive, points = make_overlapping_classes(spark, tied)
    with shuffle_meter(spark) as shuffle_stats:
        (row,) = metrics.roc_auc(
            points, create_local_df(spark, [(1, [1], 0)], MODELS_SCHEMA), 1
        ).collect()
    negative_scores = np.sort(scores[~is_positive])
    twice_u_statistic = sum(
        negative_scores.searchsorted(scores[is_positive], side).sum()
        for side in ("left", "right")
    )
    assert row.auc == twice_u_statistic / 2 / (is_positive.sum() * len(negative_scores))
    assert shuffle_stats["rows"] < 1.5 * (1 - tied) * len(scores)


def test_curve_handles_null_model_id_and_orders_edge_case_scores(spark):
    edge_cases = [
        (nan, -1),
        (inf, 1),
        (1, 1),
        (1, 1),
        (0.0, 1),
        (-0.0, -1),
        (-inf, -1),
        (None, 1),
    ]
    points = create_local_df(
        spark, [([x], label) for x, label in edge_cases], POINTS_SCHEMA
    )
    models = create_local_df(spark, [(None, [1], -0.0)], MODELS_SCHEMA)
    curve = metrics.threshold_curve(points, models, 1).selectExpr(
        "string(score)", "tp", "fp"
    )
    expected = [("NaN", 0, 1), ("Infinity", 1, 1), ("1.0", 3, 1), ("0.0", 4, 2)]
    assert set(curve.collect()) == {*expected, ("-Infinity", 4, 3), (None, 5, 3)}


def test_duplicate_model_id_pools_scores_and_empty_input_returns_empty_curve(spark):
    points = create_local_df(spark, [([2], 1), ([1], -1)], POINTS_SCHEMA)
    models = create_local_df(spark, [(1, [1], 0)] * 2, MODELS_SCHEMA)
    assert_same_rows(metrics.roc_auc(points, models, 1), [(1, 2, 2, 1.0)] * 2)
    assert metrics.threshold_curve(points.limit(0), models, 1).isEmpty()
