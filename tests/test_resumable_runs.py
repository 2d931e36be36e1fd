"""Test that resumed runs produce the same trace as uninterrupted runs."""

import numpy as np
import pytest

from rankmargin.jobs import resumable
from rankmargin.queries import svm_consensus
from rankmargin.queries.inputs import (
    load_labelled_points,
    load_rating_log,
    load_stored_model,
)
from rankmargin.sources.tables import read_table
from tests.support import brute_force
from tests.support.compare import assert_same_rows, assert_same_vectors, collect_vectors
from tests.support.faults import SimulatedCrash, crash_at_commit
from tests.support.frames import make_ratings_df


def run_uninterrupted_dsgd(tables, num_blocks, iterations):
    vectors, n_done = tables.vectors(), 10_000
    ratings = brute_force.filter_ratings_with_vectors(
        brute_force.load_ratings(tables), vectors
    )
    trace = [(0, 0, brute_force.squared_error(ratings, vectors))]
    for iteration in range(iterations):
        n_updates = brute_force.run_stratum_sgd(
            ratings, vectors, num_blocks, iteration % num_blocks, n_done
        )
        n_done += n_updates
        trace.append(
            (iteration + 1, n_updates, brute_force.squared_error(ratings, vectors))
        )
    return trace, vectors


def run_uninterrupted_admm(tables, iterations):
    blocks = brute_force.Points(tables).blocks()
    states = tables.rows("FROM block_states")
    duals = {(shard, label): np.array(u) for shard, label, _, u, _ in states}
    steps = brute_force.run_admm(blocks, duals, np.array(states[0][-1]), iterations)
    metric_names = ("objective", "local_objective", "r_norm", "s_norm")
    trace = [
        (t, len(blocks), *map(step.get, metric_names))
        for t, step in enumerate(steps, 1)
    ]
    return trace, steps[-1]["model"]


def test_resumed_admm_matches_uninterrupted_run(spark, tables, tmp_path):
    trace, theta = run_uninterrupted_admm(tables, 10)
    result_df = svm_consensus.admm_resume_training(spark, tables.folder, str(tmp_path))
    assert_same_rows(result_df, trace, 1e-6)
    model = resumable.read_checkpoint_table(spark, str(tmp_path), "model").first()
    assert [*model.weights, model.bias] == pytest.approx(theta, abs=1e-6)


def test_dsgd_ignores_uncommitted_checkpoint(spark, built, tmp_path):
    run_dir = str(tmp_path)
    ratings_df = load_rating_log(spark, built.folder)
    model = load_stored_model(spark, built.folder)
    resumable.init_dsgd_run(
        model, run_dir, iterations=3, num_blocks=2, decay=0.6, n_done=10_000
    )
    with crash_at_commit(3), pytest.raises(SimulatedCrash):
        resumable.resume_dsgd_run(ratings_df, run_dir)
    for _ in ("finishes", "finds nothing left to do"):
        assert_same_rows(
            resumable.resume_dsgd_run(ratings_df, run_dir),
            run_uninterrupted_dsgd(built, 2, 3)[0],
        )


def test_admm_ignores_uncommitted_checkpoint(spark, built, tmp_path):
    run_dir = str(tmp_path)
    points_df = load_labelled_points(spark, built.folder)
    states_df = read_table(spark, built.folder, "block_states")
    resumable.init_admm_run(states_df, run_dir, n_features=16, iterations=3)
    with crash_at_commit(2), pytest.raises(SimulatedCrash):
        resumable.resume_admm_run(points_df, run_dir)
    assert_same_rows(
        resumable.resume_admm_run(points_df, run_dir),
        run_uninterrupted_admm(built, 3)[0],
        1e-6,
    )
    with pytest.raises(FileExistsError):
        resumable.init_admm_run(states_df, run_dir, n_features=16, iterations=3)


def test_diverged_iteration_is_not_checkpointed(spark, built, tmp_path):
    model = load_stored_model(spark, built.folder)
    resumable.init_dsgd_run(model, str(tmp_path), iterations=1, num_blocks=2, decay=0.6)
    with pytest.raises(FloatingPointError, match="diverged"):
        resumable.resume_dsgd_run(
            make_ratings_df(spark, [(7, 7, 1e100)] * 9), str(tmp_path)
        )
    checkpoint_df = resumable.read_checkpoint_table(spark, str(tmp_path), "vectors")
    assert_same_vectors(collect_vectors(checkpoint_df), built.vectors())


def test_resume_raises_without_existing_run(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No run"):
        resumable.resume_dsgd_run(make_ratings_df(spark, []), str(tmp_path))
