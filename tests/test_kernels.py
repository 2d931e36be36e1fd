"""Test the NumPy kernels against brute-force reference implementations on generated inputs."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rankmargin.kernels.arrays import batch_padded_groups, to_list_array, to_matrix
from rankmargin.kernels.hinge import fit_groups
from rankmargin.kernels.scores import CANDIDATE, EXCLUDED, QUERY, ScoreTile
from tests.support import brute_force

hypothesis_settings = settings(
    max_examples=40, deadline=None, derandomize=True, database=None
)
seeds = st.integers(0, 2**32 - 1)


@hypothesis_settings
@given(
    seeds,
    st.lists(st.integers(1, 60), min_size=1, max_size=4),
    st.sampled_from([0.1, 1, 100]),
)
def test_fit_groups_finds_minimum_for_each_group(seed, counts, rho):
    rng = np.random.default_rng(seed)
    # Integer features produce duplicates and ties. A positive rate of 0 or 1 produces
    # single-label groups.
    features = rng.integers(-2, 3, (sum(counts), 3))
    labels = np.where(rng.random(len(features)) < rng.choice([0, 0.4, 1]), 1.0, -1.0)
    signed_design = labels[:, None] * np.c_[features, np.ones(len(features))]
    centers = rng.standard_normal((len(counts), 4)) * rng.choice([0, 1])
    models, losses = fit_groups(-signed_design, np.array(counts), centers, rho)
    for rows, center, model, loss in zip(
        np.split(signed_design, np.cumsum(counts)), centers, models, losses
    ):
        np.testing.assert_allclose(
            model, brute_force.fit_svm(rows, rho, center), atol=1e-5
        )
        assert loss == pytest.approx(brute_force.hinge(rows, model))


@pytest.mark.parametrize("pull, rho", [(0, 1), (1, 1), (1, 3000)])
def test_fit_groups_is_exact_for_large_single_label_group(pull, rho):
    rng = np.random.default_rng(0)
    signed_design = np.c_[rng.standard_normal((6000, 3)) + 1, np.ones(6000)]
    center = pull * rng.standard_normal(4)
    (model,), _ = fit_groups(-signed_design, np.array([6000]), center[None], rho)
    np.testing.assert_allclose(
        model, brute_force.fit_svm(signed_design, rho, center), atol=1e-6
    )


def test_fit_groups_converges_with_outliers():
    rng = np.random.default_rng(0)
    features = rng.standard_normal((10_000, 16))
    labels = np.sign(features[:, 0] + rng.standard_normal(len(features)))
    features[::500] *= 1e7
    signed_design = labels[:, None] * np.c_[features, np.ones(len(features))]
    (model,), _ = fit_groups(
        -signed_design, np.array([len(signed_design)]), np.zeros((1, 17)), 1.0
    )
    perturbed_models = (
        model + 1e-3 * step for step in [*np.eye(17), *-np.eye(17), model, -model]
    )
    min_objective = min(
        brute_force.svm_objective(signed_design, other) for other in perturbed_models
    )
    assert brute_force.svm_objective(signed_design, model) <= min_objective


@hypothesis_settings
@given(seeds, st.integers(1, 300), st.integers(1, 12), st.sampled_from([1, 2, 50]))
def test_best_matches_agrees_with_full_sort(seed, n_candidates, k, upper_bound):
    rng = np.random.default_rng(seed)
    queries, candidates = (
        rng.integers(-1, upper_bound, (n, 2)) * 1.0 for n in (9, n_candidates)
    )
    excluded = {
        (int(rng.integers(9)), int(rng.integers(n_candidates + 3))) for _ in range(40)
    }
    rows = [(QUERY, i, None, list(vector)) for i, vector in enumerate(queries)]
    rows += [(CANDIDATE, i, None, list(vector)) for i, vector in enumerate(candidates)]
    rows += [(EXCLUDED, *pair, None) for pair in excluded]
    table = pa.table(
        list(map(list, zip(*rows[::-1]))), ["role", "id", "match_id", "factors"]
    )

    actual = ScoreTile(table, 2).best_matches(np.arange(9), k, None)

    expected = []
    for i, scores in enumerate(queries @ candidates.T):
        eligible = sorted(
            (-score, j) for j, score in enumerate(scores) if (i, j) not in excluded
        )
        expected += [
            (i, rank, j, -neg_score)
            for rank, (neg_score, j) in enumerate(eligible[:k], 1)
        ]
    assert list(zip(*actual.to_pydict().values())) == expected


@hypothesis_settings
@given(st.lists(st.integers(1, 20_000), max_size=12))
def test_padded_groups_cover_each_row_once(counts):
    batches = batch_padded_groups(np.array(counts, dtype=int))
    rows = [row for _, index, mask in batches for row in index[mask].tolist()]
    assert sorted(rows) == list(range(sum(counts)))


def test_to_matrix_respects_slice_offset():
    matrix = np.arange(12.0).reshape(4, 3)
    np.testing.assert_array_equal(
        to_matrix(to_list_array(matrix).slice(1, 2), 3), matrix[1:3]
    )
