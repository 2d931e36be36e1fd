"""Test the rating matrix, factor initialization, stratification and approximate error metrics."""

from collections import defaultdict
from math import sqrt

import numpy as np
import pytest

from rankmargin.operators.factorization import errors, factors, ratings
from rankmargin.operators.factorization.factors import FactorModel
from rankmargin.queries import matrix, model_error
from rankmargin.queries.inputs import (
    RATING_LOG_SQL,
    load_rating_log,
    load_rating_matrix,
    load_stored_model,
)
from tests.support import brute_force
from tests.support.compare import assert_same_rows, assert_same_vectors, collect_vectors
from tests.support.frames import make_factors_df, make_ratings_df

# Includes a duplicate (item, user) pair, a zero, a negative rating and a gap in the item ids.
SMALL_RATINGS = [
    (1, 1, 5),
    (1, 2, 3),
    (2, 1, 4),
    (2, 1, 1),
    (2, 3, 0),
    (4, 2, -2),
    (4, 3, 2),
]


def test_small_matrix_matches_hand_computed_values(spark):
    ratings_df = make_ratings_df(spark, SMALL_RATINGS)
    cells_df = ratings.aggregate_to_cells(ratings_df)
    ones = {key: [1, 1] for key in range(1, 5)}
    model = FactorModel(
        make_factors_df(spark, "item", ones), make_factors_df(spark, "user", ones), 2
    )

    assert ratings.matrix_shape(ratings_df).first() == (
        4,
        3,
        3,
        3,
        7,
        6,
        pytest.approx(6 / 9),
    )
    assert [
        ratings.filter_observed_cells(cells_df, rule).count()
        for rule in ("nonzero", "positive")
    ] == [5, 4]
    assert errors.reconstruction_error(cells_df, model).first().sse == 35
    assert errors.regularized_loss(cells_df, model).first() == pytest.approx(
        (4, 19, 0.16, 19.16)
    )


@pytest.mark.parametrize("rank", [1, 40, 41, 2000])
def test_predict_ratings_supports_any_rank(spark, rank):
    factor_dfs = (
        make_factors_df(spark, side, {1: [*range(rank)]}) for side in ("item", "user")
    )
    pairs_df = make_ratings_df(spark, [(1, 1, 0), (1, 2, 0)])
    predictions_df = factors.predict_ratings(pairs_df, FactorModel(*factor_dfs, rank))
    expected = [(1, float(sum(i * i for i in range(rank)))), (2, None)]
    assert_same_rows(predictions_df.select("user_id", "prediction"), expected)


def test_invalid_arguments_raise_descriptive_errors(spark):
    with pytest.raises(ValueError, match="Unknown rule"):
        ratings.is_observed("any")
    with pytest.raises(ValueError, match="rank must be at least 1"):
        factors.init_factors(make_ratings_df(spark, SMALL_RATINGS), 0)


def test_initial_vectors_are_distinct_and_uniform(spark, tables):
    vectors = collect_vectors(matrix.init_factors(spark, tables.folder))
    assert (
        vectors.keys()
        == brute_force.count_ratings_by_id(brute_force.load_ratings(tables)).keys()
    )
    assert len(np.unique(list(vectors.values()), axis=0)) == len(vectors)
    for side in ("item", "user"):
        values = np.array([vector for key, vector in vectors.items() if key[0] == side])
        assert values.shape[1] == 20 and values.min() >= 0 and values.max() < 1
        for samples in (values.ravel(), *values.T):
            n = len(samples)
            assert abs(samples.mean() - 0.5) <= 2 / sqrt(n)
            assert np.abs(
                np.histogram(samples, 10, (0, 1))[0] - n / 10
            ).max() <= 2 * sqrt(n)


def test_initial_vector_depends_only_on_id(spark):
    all_vectors = collect_vectors(
        factors.init_factors(make_ratings_df(spark, SMALL_RATINGS).repartition(3), 4)
    )
    subset_vectors = collect_vectors(
        factors.init_factors(make_ratings_df(spark, SMALL_RATINGS[:2] * 2), 4)
    )
    assert_same_vectors(
        subset_vectors, {key: all_vectors[key] for key in subset_vectors}, tolerance=0
    )


def test_dense_ids_include_missing_ids(spark):
    vectors_df = factors.init_factors(
        make_ratings_df(spark, SMALL_RATINGS), 2, dense_ids=True
    )
    assert_same_rows(
        vectors_df.filter("side = 'item'").select("id", "n"),
        [(1, 2), (2, 3), (3, 0), (4, 2)],
    )


def test_strata_are_balanced_with_disjoint_blocks(spark, tables):
    rows = matrix.stratify_ratings(spark, tables.folder).collect()
    events_sql = f"SELECT rating_id, item_id, user_id, count(*) FROM ({RATING_LOG_SQL}) GROUP BY ALL"
    assert_same_rows([row[:4] for row in rows], tables.rows(events_sql))
    assert all(row.stratum == (row.user_bucket - row.item_bucket) % 16 for row in rows)
    item_buckets = {(row.item_id, row.item_bucket) for row in rows}
    user_buckets = {(row.user_id, row.user_bucket) for row in rows}
    assert len(dict(item_buckets | user_buckets)) == len(item_buckets | user_buckets)
    for assignments in (item_buckets, user_buckets):
        bucket_sizes = np.bincount([bucket for _, bucket in assignments], minlength=16)
        assert (
            np.abs(bucket_sizes - len(assignments) / 16).max()
            <= 1.5 * sqrt(len(assignments)) + 2
        )

    block_sizes = np.zeros((16, 16), int)
    for row in rows:
        block_sizes[row.stratum, row.item_bucket] += row.n_rows
    expected = [
        (s, sum(n), max(n), 16 * max(n) / sum(n))
        for s, n in enumerate(block_sizes.tolist())
    ]
    assert_same_rows(matrix.stratum_balance(spark, tables.folder), expected)


def test_strata_cover_each_rating_exactly_once(spark, built):
    ratings_df = load_rating_log(spark, built.folder).select(
        "item_id", "user_id", "rating"
    )
    strata = [
        ratings.select_stratum(ratings_df, 3, 9, shift).collect() for shift in range(3)
    ]
    assert_same_rows(
        [row[:3] for rows in strata for row in rows], brute_force.load_ratings(built)
    )
    for rows in strata:
        assert len({(row.user_id, row.block_id) for row in rows}) == len(
            {row.user_id for row in rows}
        )


def test_approx_matrix_growth_is_within_tolerance(spark, tables):
    exact_rows = tables.rows(f"""
        WITH log AS (
            SELECT *, date_trunc('month', loaded_at)::DATE AS month FROM ({RATING_LOG_SQL})
        )
        SELECT m.month, count(*), count(DISTINCT item_id), count(DISTINCT user_id),
            count(DISTINCT (item_id, user_id))
        FROM (SELECT DISTINCT month FROM log) m JOIN log ON log.month <= m.month
        GROUP BY 1 ORDER BY 1""")
    approx_rows = sorted(matrix.approx_matrix_growth(spark, tables.folder).collect())
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    for actual, expected in zip(approx_rows, exact_rows):
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_approx_error_quantiles_are_observed_values_within_rank_tolerance(
    spark, tables
):
    errors_by_item = defaultdict(list)
    sql = f"SELECT item_id, abs(error) FROM ({model_error.CELL_ERRORS_SQL}) WHERE error IS NOT NULL"
    for item, error in tables.rows(sql):
        errors_by_item[item].append(error)
    rows = model_error.approx_error_quantiles(spark, tables.folder).collect()
    assert {row.item_id: row.n_cells for row in rows} == {
        k: len(v) for k, v in errors_by_item.items()
    }
    for item, n, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = 1 + np.flatnonzero(
                np.isclose(np.sort(errors_by_item[item]), estimate, 0, 1e-12)
            )
            assert np.abs(ranks - quantile * n).min() <= 0.002 * n + 1


def test_sampled_error_is_within_tolerance_and_reproducible(spark, tables):
    exact_errors = tables.frame(model_error.CELL_ERRORS_SQL).error.dropna().to_numpy()
    row = model_error.sampled_reconstruction_error(spark, tables.folder).first()
    assert abs(row.n_sampled - len(exact_errors) / 10) <= 2 * sqrt(len(exact_errors))
    assert abs(row.sse_estimate - (exact_errors**2).sum()) <= 18 * sqrt(
        (exact_errors**4).sum()
    )

    cells_df = load_rating_matrix(spark, tables.folder)
    model = load_stored_model(spark, tables.folder)
    assert errors.estimate_error_from_sample(
        cells_df.repartition(5), model
    ).first() == pytest.approx(row)
    full_sample_row = errors.estimate_error_from_sample(
        cells_df, model, fraction=1.0
    ).first()
    assert full_sample_row == pytest.approx(
        (len(exact_errors), (exact_errors**2).sum(), 0)
    )
