"""Tests for the truncated SVD against a dense reference decomposition."""

import numpy as np
import pytest
from rankmargin.operators.factorization.errors import reconstruction_error
from rankmargin.operators.factorization.ratings import aggregate_to_cells
from rankmargin.queries import decomposition
from tests.support.brute_force import DenseMatrix, load_ratings
from tests.support.compare import assert_same_rows, vectors_from_entries


def assert_top_triplets(dense, sigma, vectors):
    assert len(vectors) == len(dense.items) + len(dense.users)
    left = np.array([vectors["item", item_id] for item_id in dense.items])
    right = np.array([vectors["user", user_id] for user_id in dense.users])
    np.testing.assert_allclose(sigma, dense.sigma[: len(sigma)], rtol=1e-7)
    for basis, product in (
        (left, dense.values @ right),
        (right, dense.values.T @ left),
    ):
        np.testing.assert_allclose(basis.T @ basis, np.eye(len(sigma)), atol=1e-6)
        assert np.linalg.norm(product / sigma - basis, axis=0).max() < 1e-5
    return right


def collect_singular_values(svd_df):
    return [
        sigma
        for _, sigma in sorted(svd_df.select("component", "sigma").distinct().collect())
    ]


def test_svd_triplets_sign_convention_and_output_tables(spark, tables, tmp_path):
    dense = DenseMatrix(load_ratings(tables))
    result = decomposition.truncated_svd(spark, tables.folder, str(tmp_path))
    sigma = collect_singular_values(result)
    right = assert_top_triplets(
        dense, sigma, vectors_from_entries(result, "side", "id", position="component")
    )
    assert (
        len(sigma) == 20 and (right[np.abs(right).argmax(axis=0), range(20)] > 0).all()
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/singular_values"), enumerate(sigma, 1)
    )
    assert spark.read.parquet(f"{tmp_path}/user_factors").count() == len(dense.users)


def test_approximate_svd_is_within_three_percent(spark, tables):
    dense = DenseMatrix(load_ratings(tables))
    result = decomposition.approx_truncated_svd(spark, tables.folder)
    vectors = vectors_from_entries(result, "item_id", position="component")
    left = np.array([vectors[item_id] for item_id in dense.items])
    np.testing.assert_allclose(left.T @ left, np.eye(20), atol=1e-6)
    for estimate in (
        collect_singular_values(result),
        np.linalg.norm(dense.values.T @ left, axis=0),
    ):
        np.testing.assert_allclose(estimate, dense.sigma[:20], rtol=0.03)


def test_reconstructed_entries_match_low_rank_approximation(spark, tables):
    dense = DenseMatrix(load_ratings(tables))
    low_rank, expected = dense.approximation(20), []
    for request_id, item_id, user_id, _ in tables.rows(
        "SELECT DISTINCT * FROM prediction_requests"
    ):
        is_known = item_id in dense.items and user_id in dense.users
        entry = (
            float(low_rank[dense.items[item_id], dense.users[user_id]])
            if is_known
            else None
        )
        expected.append((request_id, item_id, user_id, is_known, entry))
    assert_same_rows(
        decomposition.svd_reconstruct(spark, tables.folder), expected, 1e-4
    )


def test_rank_sweep(spark, tables):
    dense = DenseMatrix(load_ratings(tables))
    cumulative_energy = (dense.sigma**2).cumsum() / (dense.values**2).sum()
    expected = zip(
        range(1, 21),
        dense.sigma.tolist(),
        cumulative_energy.tolist(),
        map(dense.squared_error, range(1, 21)),
    )
    assert_same_rows(decomposition.svd_rank_sweep(spark, tables.folder), expected, 1e-8)
