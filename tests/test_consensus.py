"""Tests for per-block SVM fits, the consensus update and end-to-end ADMM training."""

from collections import Counter
from math import nan, sqrt

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.errors import PySparkException
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from rankmargin.functions.vectors import vector_literal
from rankmargin.operators.svm import (
    consensus,
    groups,
    large_groups,
    margin_band,
    working_set,
)
from rankmargin.operators.svm.admm import (
    fit_block_svms,
    fit_svm_admm,
    iterate_admm,
    sweep_rho,
    training_blocks,
)
from rankmargin.operators.svm.consensus import AdmmSettings
from rankmargin.operators.svm.linear_models import (
    classify,
    decision_boundary,
    create_model_table,
)
from rankmargin.operators.svm.points import assign_blocks
from rankmargin.plans.frames import create_local_df
from rankmargin.queries import point_sets, svm_consensus
from rankmargin.queries.inputs import load_labelled_points, load_2d_points
from rankmargin.sources.tables import SCHEMAS
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.frames import make_points_df

TWO_POINTS = [(0, [2], 1), (0, [0], -1)]
STRICT_SETTINGS = AdmmSettings(abs_tol=1e-6, rel_tol=1e-3)


def load_block_states(tables):
    return {
        (s, y): np.array(state) for s, y, *state in tables.rows("FROM block_states")
    }


def assert_blocks_optimal(spark, tables):
    blocks = brute_force.Points(tables).blocks()
    states = load_block_states(tables)
    rows = svm_consensus.fit_block_svms(spark, tables.folder).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(v)) for key, v in blocks.items()
    )
    for shard, label, _, x, objective in rows:
        _, u, z = states.get((shard, label), np.zeros((3, 17)))
        signed = blocks[shard, label]
        optimum = brute_force.svm_objective(
            signed, brute_force.fit_svm(signed, 1, z - u), 1, z - u
        )
        assert objective == pytest.approx(
            brute_force.svm_objective(signed, np.array(x), 1, z - u)
        )
        assert objective <= optimum * (1 + 1e-5) + 1e-9


def test_block_fits_are_optimal(spark, tables):
    assert_blocks_optimal(spark, tables)


def test_block_fits_are_optimal_with_oversized_blocks(
    spark, built, fine_grained, monkeypatch
):
    monkeypatch.setattr(groups, "NUMBERS_PER_GROUP", 17 * 50)
    monkeypatch.setattr(groups, "NUMBERS_PER_BIN", 17 * 60)
    monkeypatch.setattr(large_groups, "NUMBERS_PER_PIECE", 17 * 20)
    assert_blocks_optimal(spark, built)


def test_pass_count_is_independent_of_large_block_count(spark, monkeypatch):
    monkeypatch.setattr(groups, "NUMBERS_PER_GROUP", 3)
    features = np.random.default_rng(0).normal(2, 1, (30, 2)).tolist()
    empty_states_df = create_local_df(spark, [], SCHEMAS["block_states"])
    pass_counts = []
    original_checkpoint = large_groups.checkpoint_with

    def counting_checkpoint(df, **metrics):
        pass_counts[-1] += 1
        return original_checkpoint(df, **metrics)

    monkeypatch.setattr(large_groups, "checkpoint_with", counting_checkpoint)
    for n_blocks in (1, 60):
        pass_counts.append(0)
        points_df = make_points_df(
            spark, [(shard, x, 1) for shard in range(n_blocks) for x in features]
        )
        assert fit_block_svms(points_df, empty_states_df, 2).count() == n_blocks
    assert pass_counts == [2, 2]


@pytest.mark.parametrize("rho", [1.0, 3000.0], ids=["few rows with a loss", "many"])
def test_warm_start_halves_passes_for_large_block(spark, monkeypatch, rho):
    monkeypatch.setattr(groups, "NUMBERS_PER_GROUP", 3)
    monkeypatch.setattr(large_groups, "NUMBERS_PER_PIECE", 3000)
    monkeypatch.setattr(working_set, "ROWS_PER_STEP", 80)
    monkeypatch.setattr(margin_band, "BAND_ROWS", 80)
    features = np.random.default_rng(0).normal(4, 1, (3000, 2))
    points_df = make_points_df(spark, [(0, row, 1) for row in features.tolist()])
    pass_counts = []
    original_checkpoint = large_groups.checkpoint_with

    def counting_checkpoint(df, **metrics):
        pass_counts[-1] += 1
        return original_checkpoint(df, **metrics)

    monkeypatch.setattr(large_groups, "checkpoint_with", counting_checkpoint)
    with training_blocks(points_df, 2) as blocks:
        fitted_df = blocks.groups
        for center in ([-1.0, 0.2, -1.0], [-1.01, 0.2, -0.99], [-1.02, 0.21, -0.99]):
            pass_counts.append(0)
            centers_df = fitted_df[blocks.groups.columns].withColumn(
                "center", vector_literal(center)
            )
            fitted_df = blocks.fit(centers_df, rho).checkpoint()
            expected = brute_force.fit_svm(
                np.c_[features, np.ones(3000)], rho, np.array(center)
            )
            assert fitted_df.first().x == pytest.approx(expected, abs=1e-5)
    assert 2 * max(pass_counts[1:]) <= pass_counts[0]


def test_consensus_update_for_many_blocks_matches_reference(spark, built, monkeypatch):
    monkeypatch.setattr(consensus, "REPORTED_NUMBERS", 0)
    result_df = sweep_rho(load_labelled_points(spark, built.folder), 16, [1.0], 2)
    assert_same_rows(result_df, reference_rho_sweep(built, [1.0], 2), 1e-6)


def test_residuals_with_spectral_and_frobenius_norms(spark, tables):
    x, u, z = np.array(list(load_block_states(tables).values())).transpose(1, 0, 2)
    relaxed = 1.4 * x - 0.4 * z + u
    z_new = np.broadcast_to(relaxed.sum(axis=0) / (len(x) + 1), x.shape)
    expected = []
    for name, order in (("spectral", 2), ("frobenius", "fro")):
        matrices = x - z_new, z_new - z, x, z_new, relaxed - z_new
        r, s, x_norm, z_norm, u_norm = (
            float(np.linalg.norm(matrix, order)) for matrix in matrices
        )
        eps_pri, eps_dual = (
            1e-4 * sqrt(17) + 0.01 * scale for scale in (max(x_norm, z_norm), u_norm)
        )
        expected.append(
            (name, len(x), r, s, eps_pri, eps_dual, r < eps_pri and s < eps_dual)
        )
    assert_same_rows(svm_consensus.admm_residuals(spark, tables.folder), expected)


def reference_rho_sweep(tables, rhos, iterations):
    blocks = brute_force.Points(tables).blocks()
    return [
        (rho, iteration, metrics["objective"], metrics["r_norm"], metrics["s_norm"])
        for rho in rhos
        for iteration, metrics in enumerate(
            brute_force.run_admm(blocks, {}, np.zeros(17), iterations, rho), 1
        )
    ]


def test_rho_sweep(spark, tables):
    expected = reference_rho_sweep(tables, [1.0, 10.0, 100.0], 5)
    assert_same_rows(svm_consensus.admm_rho_sweep(spark, tables.folder), expected, 1e-6)


@pytest.mark.parametrize("steps", [12, 0], ids=["working set", "newton"])
def test_consensus_with_oversized_block_matches_reference(
    spark, built, monkeypatch, steps
):
    monkeypatch.setattr(working_set, "ROWS_PER_STEP", 80)
    monkeypatch.setattr(working_set, "MAX_STEPS", steps)
    monkeypatch.setattr(groups, "NUMBERS_PER_GROUP", 17 * 100)
    result_df = sweep_rho(
        load_labelled_points(spark, built.folder), 16, [1.0, 100.0], 3
    )
    assert_same_rows(result_df, reference_rho_sweep(built, [1.0, 100.0], 3), 1e-5)


def test_residual_balancing_converges_quickly_to_optimum(spark, tables):
    signed = brute_force.Points(tables).signed
    fit = fit_svm_admm(load_labelled_points(spark, tables.folder), 16, balance_rho=True)
    *earlier, last = sorted(fit.history.collect())
    assert last.converged and not any(row.converged for row in earlier)
    assert last.rho > 1 and last.iteration < 60
    optimum = brute_force.svm_objective(signed, brute_force.fit_svm(signed))
    assert fit.objective == pytest.approx(brute_force.svm_objective(signed, fit.theta))
    assert fit.objective <= 1.01 * optimum


def test_training_trace_reports_local_objective(spark, built):
    (expected,) = brute_force.run_admm(
        brute_force.Points(built).blocks(), {}, np.zeros(17), 1
    )
    first, *_, last = sorted(
        svm_consensus.admm_training_trace(spark, built.folder).collect()
    )
    expected_metrics = [
        expected[name] for name in ("local_objective", "r_norm", "s_norm")
    ]
    assert [first.objective, first.r_norm, first.s_norm] == pytest.approx(
        expected_metrics, abs=1e-5
    )
    assert last.converged


def test_first_iteration_matches_hand_computed_values(spark):
    fit = fit_svm_admm(make_points_df(spark, TWO_POINTS), 1, max_iterations=1)
    z = [0.186667, -0.373333]
    expected_states = [
        (0, 1.0, [0.4, 0.2], [0.373333, 0.653333], z),
        (0, -1.0, [0.0, -1.0], [-0.186667, -1.026667], z),
    ]
    assert_same_rows(fit.states, expected_states, 1e-5)
    residuals_df = fit.history.select(
        "r_norm", "s_norm", "eps_pri", "eps_dual", "converged"
    )
    assert_same_rows(
        residuals_df, [(0.894925, 0.590292, 0.010375, 0.012841, False)], 1e-5
    )
    assert fit.theta == pytest.approx([0.2, -0.4], abs=1e-5)


def test_bias_is_regularized(spark):
    fit = fit_svm_admm(make_points_df(spark, TWO_POINTS), 1, STRICT_SETTINGS)
    assert fit.converged and fit.history.count() == fit.iterations
    assert [*fit.theta, fit.objective] == pytest.approx([0.8, -0.6, 0.9], abs=2e-3)


def test_decision_boundary_for_symmetric_points(spark):
    points_df = make_points_df(spark, [(0, [v, v], np.sign(v)) for v in (2, 3, -2, -3)])
    fit = fit_svm_admm(points_df, 2, STRICT_SETTINGS)
    assert fit.theta == pytest.approx([0.25, 0.25, 0], abs=1e-3)
    assert classify(points_df, fit.theta).where("prediction = label").count() == 4
    boundary_df = decision_boundary(
        points_df, create_model_table(spark, fit.theta), 7
    ).select("step", "x1", "x2")
    assert_same_rows(
        boundary_df, [(step, step - 3.0, 3.0 - step) for step in range(7)], 1e-3
    )


def test_solution_matches_spark_ml(spark, built):
    points_df = load_2d_points(spark, built.folder).select("features", "label")
    fit = fit_svm_admm(assign_blocks(points_df, 3), 2, AdmmSettings(lam=0.2))
    # Spark ML ignores constant features. Negating some points and their labels makes the bias
    # feature vary without changing the loss.
    augmented_df = points_df.withColumn(
        "s", F.expr("if(features[1] > 0, 1, -1)")
    ).select(
        array_to_vector(F.expr("array(s * features[0], s * features[1], s)")).alias(
            "features"
        ),
        F.expr("(s * label + 1) / 2 AS label"),
    )
    linear_svc = LinearSVC(
        regParam=5 / points_df.count(),
        fitIntercept=False,
        standardization=False,
        maxIter=30,
    )
    assert fit.converged and fit.n_blocks == 6
    assert fit.theta == pytest.approx(
        linear_svc.fit(augmented_df).coefficients.toArray(), abs=0.03
    )


def test_duplicates_are_distributed_across_all_shards(spark):
    sizes_df = (
        assign_blocks(make_points_df(spark, TWO_POINTS[:1] * 400), 4)
        .groupBy("shard_id")
        .count()
    )
    assert sorted(row.shard_id for row in sizes_df.where("count > 60").collect()) == [
        0,
        1,
        2,
        3,
    ]


def test_shards_and_model_are_independent_of_partitioning(spark, built, monkeypatch):
    points_df = load_2d_points(spark, built.folder).select("features", "label")
    coalesced_df = assign_blocks(points_df.coalesce(1), 3)
    theta = fit_svm_admm(coalesced_df, 2, max_iterations=2).theta
    monkeypatch.setattr(SparkContext, "defaultParallelism", 3)
    monkeypatch.setattr(groups, "NUMBERS_PER_GROUP", 3 * 25)
    repartitioned_df = assign_blocks(points_df.repartition(7), 3)
    assert_same_rows(repartitioned_df, coalesced_df.collect())
    assert fit_svm_admm(repartitioned_df, 2, max_iterations=2).theta == pytest.approx(
        theta, abs=1e-6
    )


def test_rebalanced_shards_are_even_and_preserve_all_points(spark, tables):
    labels = brute_force.Points(tables).labels
    stats_pdf = point_sets.rebalanced_block_stats(spark, tables.folder).toPandas()
    assert (stats_pdf.n_rows.sum(), stats_pdf.n_positive.sum()) == (
        len(labels),
        (labels == 1).sum(),
    )
    assert list(stats_pdf.n_rows) == pytest.approx(
        [len(labels) / 5] * 5, abs=2 * sqrt(len(labels))
    )


def test_shard_assignment_uses_full_row_hash(spark, built):
    points_df = load_labelled_points(spark, built.folder)
    occurrences = Counter()
    expected = []
    for row in (
        points_df.drop("shard_id")
        .selectExpr("*", "xxhash64(0L, struct(*)) AS draw")
        .collect()
    ):
        expected.append(
            ((row.draw + occurrences[row.point_id]) % 5, row.point_id, row.label)
        )
        occurrences[row.point_id] += 1
    assert_same_rows(
        assign_blocks(points_df, 5).select("shard_id", "point_id", "label"), expected
    )
    positive_counts = Counter(shard for shard, _, label in expected if label == 1)
    stats_df = point_sets.rebalanced_block_stats(spark, built.folder)
    assert_same_rows(stats_df.select("shard_id", "n_positive"), positive_counts.items())


def test_cache_eviction_does_not_change_results(spark, built):
    expected = brute_force.run_admm(
        brute_force.Points(built).blocks(), {}, np.zeros(17), 2
    )
    with training_blocks(load_labelled_points(spark, built.folder), 16) as blocks:
        for metrics, step in zip(expected, iterate_admm(blocks, AdmmSettings())):
            spark.catalog.clearCache()
            assert step.consensus_objective(blocks) == pytest.approx(
                metrics["objective"]
            )


@pytest.mark.parametrize(
    "point, reason",
    [
        ((0, [1, 2], 1), "wrong_width"),
        ((0, [nan], 1), "not_finite"),
        ((0, [1], 0), "bad_label"),
    ],
)
def test_invalid_point_fails_training_with_reason(spark, point, reason):
    with pytest.raises(PySparkException, match=rf"Unusable point \({reason}\)"):
        fit_svm_admm(make_points_df(spark, [*TWO_POINTS, point]), 1)


def test_training_rejects_empty_input_and_invalid_settings(spark):
    with pytest.raises(ValueError, match="no points"):
        fit_svm_admm(make_points_df(spark, []), 1)
    for invalid_kwargs in (
        {"lam": 0},
        {"rho": -1},
        {"relaxation": 2},
        {"norm": "nuclear"},
    ):
        with pytest.raises(ValueError):
            AdmmSettings(**invalid_kwargs)
