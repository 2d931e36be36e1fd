"""Tests that directly trained SVMs converge to the optimum and report correct metrics."""

from collections import Counter
from math import sqrt

import numpy as np
import pytest

from rankmargin.operators.svm import calibration, groups, linear_models, training
from rankmargin.plans import sizing
from rankmargin.queries import svm_evaluation, svm_fitting
from rankmargin.queries.inputs import (
    SCORABLE_POINTS_SQL,
    is_vector_sql,
    load_labelled_points,
)
from tests.support.brute_force import Points, fit_svm, svm_objective
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.frames import make_points_df


def assert_near_optimal(row, signed_features, lam=1.0, tolerance=1e-3):
    theta = np.array([*row.weights, row.bias])
    assert row.objective == pytest.approx(
        svm_objective(signed_features, theta, 1 / lam)
    )
    assert row.objective * (1 - tolerance) <= svm_objective(
        signed_features, fit_svm(signed_features, 1 / lam), 1 / lam
    )
    return theta


def test_lambda_path(spark, tables):
    points = Points(tables)
    rows = svm_fitting.svm_lambda_path(spark, tables.folder).collect()
    assert sorted(row.lam for row in rows) == [0.001, 0.01, 0.1, 1, 10]
    for row in rows:
        is_correct = points.is_correct(assert_near_optimal(row, points.signed, row.lam))
        assert (row.n_rows, row.accuracy) == (
            len(is_correct),
            pytest.approx(is_correct.mean()),
        )


def test_cross_validation(spark, tables):
    points = Points(tables)
    rows = svm_fitting.svm_cross_validation(spark, tables.folder).collect()
    correct_by_lam = Counter()
    for row in rows:
        held_out = points.shards % 5 == row.fold
        theta = assert_near_optimal(row, points.signed[~held_out], row.lam)
        assert (row.n_train, row.n_test) == ((~held_out).sum(), held_out.sum())
        assert row.n_correct == points.is_correct(theta)[held_out].sum()
        correct_by_lam[row.lam] += row.n_correct
    best_lam = max(sorted(correct_by_lam), key=correct_by_lam.get)
    assert len(rows) == 15 and all(row.is_best == (row.lam == best_lam) for row in rows)


@pytest.mark.parametrize("rows_per_group", [100, 10**6])
def test_per_shard(spark, tables, monkeypatch, rows_per_group):
    monkeypatch.setattr(groups, "NUMBERS_PER_GROUP", 17 * rows_per_group)
    points = Points(tables)
    rows = svm_fitting.svm_per_shard(spark, tables.folder).collect()
    assert sorted(row.shard_id for row in rows) == np.unique(points.shards).tolist()
    for row in rows:
        in_shard = points.shards == row.shard_id
        theta = assert_near_optimal(row, points.signed[in_shard])
        assert (row.n_rows, row.n_positive) == (
            in_shard.sum(),
            (points.labels[in_shard] == 1).sum(),
        )
        assert row.accuracy == pytest.approx(points.is_correct(theta)[in_shard].mean())


def test_one_vs_rest(spark, tables, monkeypatch):
    monkeypatch.setattr(training, "CLASSES_AT_ONCE", 6)
    data = tables.frame(
        f"FROM embeddings WHERE label IS NOT NULL AND {is_vector_sql('embedding', 64)}"
    )
    design_matrix = np.c_[np.stack(data.embedding), np.ones(len(data))]
    rows = svm_fitting.svm_one_vs_rest(spark, tables.folder).collect()
    assert sorted(row.label for row in rows) == sorted(set(data.label))
    for row in rows:
        assert (row.n_rows, row.n_positive) == (
            len(data),
            (data.label == row.label).sum(),
        )
        assert_near_optimal(
            row,
            np.where(data.label == row.label, 1, -1)[:, None] * design_matrix,
            1,
            2e-4,
        )


def test_unlabelled_points_are_scored_by_near_optimal_model(spark, tables):
    signed_features = Points(tables).signed
    optimal_theta = fit_svm(signed_features)
    unlabelled = dict(
        tables.rows(
            f"SELECT point_id, features FROM ({SCORABLE_POINTS_SQL}) WHERE label IS NULL"
        )
    )
    rows = svm_fitting.svm_classify_unlabelled(spark, tables.folder).collect()
    assert sorted(row.point_id for row in rows) == sorted(unlabelled)
    for row in rows:
        assert row.score == pytest.approx(
            optimal_theta @ [*unlabelled[row.point_id], 1], abs=0.2
        )
        assert (row.prediction, row.n_train) == (
            1 if row.score >= 0 else -1,
            len(signed_features),
        )
        assert row.objective == pytest.approx(
            svm_objective(signed_features, optimal_theta), rel=1e-3
        )


@pytest.mark.parametrize(
    "scale, noise", [(1e-4, 1), (300, 1), (1, 0)], ids=["tiny", "huge", "separable"]
)
def test_converges_on_badly_scaled_or_separable_features(spark, scale, noise):
    rng = np.random.default_rng(5)
    features = rng.standard_normal((300, 3))
    labels = np.sign(features[:, 0] + noise * rng.standard_normal(300))
    features *= [scale, 1, 1]
    solution, _ = training.fit_svm(
        make_points_df(spark, zip([0] * 300, features, labels)), 3
    )
    signed_features = labels[:, None] * np.c_[features, np.ones(300)]
    assert (
        0
        <= solution.objective - svm_objective(signed_features, fit_svm(signed_features))
        <= solution.gap
    )
    assert solution.gap <= 1e-3 * solution.objective


def test_subgradient_trace_and_saved_model(spark, tables, tmp_path):
    signed_features = Points(tables).signed
    theta = np.zeros(17)
    expected = []
    for t in range(31):
        if t:
            gradient = theta - signed_features[signed_features @ theta < 1].sum(axis=0)
            theta = theta - gradient / (len(signed_features) * sqrt(t))
        n_violations = int((signed_features @ theta < 1).sum())
        expected.append(
            (
                t,
                svm_objective(signed_features, theta),
                n_violations,
                sqrt(theta @ theta),
            )
        )
    assert_same_rows(
        svm_fitting.svm_gradient_descent(spark, tables.folder, f"{tmp_path}/m"),
        expected,
    )
    model = spark.read.parquet(f"{tmp_path}/m").first()
    assert [*model.weights, model.bias] == pytest.approx(theta)


def assert_calibrated(row, scores, labels):
    """Assert that the calibration is near-optimal and reports the correct loss and row count.

    The loss is 1-strongly convex, so the gradient norm bounds the distance to the optimum.
    """
    params = np.array([row.slope, row.intercept])
    signed_features = np.c_[labels * scores, labels]
    gradient = (
        params - np.exp(-np.logaddexp(0, signed_features @ params)) @ signed_features
    )
    assert np.linalg.norm(gradient) < 1e-3 and row.n_rows == len(labels)
    assert row.loss == pytest.approx(
        np.logaddexp(0, -signed_features @ params).sum() + params @ params / 2
    )


def test_calibration(spark, tables, monkeypatch):
    monkeypatch.setattr(calibration, "MODELS_AT_ONCE", 4)
    sql = "SELECT model_id, list_append(weights, bias) FROM svm_models WHERE len(weights) = 16"
    points = Points(tables)
    models = dict(tables.rows(sql))
    rows = svm_evaluation.svm_score_calibration(spark, tables.folder).collect()
    assert sorted(row.model_id for row in rows) == sorted(models)
    for row in rows:
        assert_calibrated(row, points.extended @ models[row.model_id], points.labels)


@pytest.mark.parametrize("labels", [[1, 1, 1, 1], [1, -1, 1, -1], [-1, -1, 1, 1]])
def test_calibration_with_extreme_scores(spark, labels):
    scores = np.array([1e9, -1e9, 0.5, -0.25])
    points = make_points_df(
        spark, [(0, [score], label) for score, label in zip(scores, labels)]
    )
    row = calibration.calibrate(
        points, linear_models.create_model_table(spark, [1, 0]), 1
    ).first()
    assert_calibrated(row, scores, np.array(labels))


@pytest.mark.parametrize(
    "query, sql",
    [
        (svm_evaluation.svm_roc_auc, svm_evaluation.ROC_AUC_SQL),
        (svm_evaluation.svm_best_threshold, svm_evaluation.BEST_THRESHOLD_SQL),
        (svm_evaluation.svm_service_accuracy, svm_evaluation.SERVICE_ACCURACY_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_evaluation_matches_sql_with_many_range_partitions_and_no_broadcast(
    spark, built, fine_grained, monkeypatch, query, sql
):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(linear_models, "MODELS_IN_SCHEDULE", 0)
    assert_matches_sql(query(spark, built.folder), built, sql)


def test_high_dimensional_solver_converges_on_overlapping_classes(
    spark, built, monkeypatch
):
    monkeypatch.setattr(training, "MOST_NEWTON_FEATURES", 0)
    signed_features = Points(built).signed
    solution, _ = training.fit_svm(
        load_labelled_points(spark, built.folder), 16, 0.1, tolerance=0.005
    )
    optimal_objective = svm_objective(signed_features, fit_svm(signed_features, 10), 10)
    assert solution.objective == pytest.approx(
        svm_objective(signed_features, solution.x, 10)
    )
    assert (
        0.995 * solution.objective
        <= solution.objective - solution.gap
        <= optimal_objective
    )


def test_svm_on_rating_factors(spark, tables):
    points = tables.frame(svm_fitting.PREFERENCE_POINTS_SQL)
    design_matrix = np.c_[np.stack(points.features), np.ones(len(points))]
    labels = points.label.to_numpy()
    is_train = points.trains.to_numpy()
    (row,) = svm_fitting.svm_on_rating_factors(spark, tables.folder).collect()
    theta = assert_near_optimal(row, (labels[:, None] * design_matrix)[is_train])
    assert (row.n_train, row.n_test) == (is_train.sum(), (~is_train).sum())
    assert (
        row.n_correct
        == ((design_matrix @ theta >= 0) == (labels == 1))[~is_train].sum()
    )
    assert row.n_correct_dot == (points.by_dot_product == labels)[~is_train].sum()


def test_svm_on_rating_factors_returns_zeros_for_empty_input(spark, empty):
    result = svm_fitting.svm_on_rating_factors(spark, empty.folder)
    assert_same_rows(result, [(0, 0, [0.0] * 60, 0.0, 0.0, 0, 0)])
