"""Tests for nearest neighbour search against brute-force scoring of all pairs."""

from collections import defaultdict
from math import inf, nan

import numpy as np
import pytest
from pyspark.errors import PySparkException

from rankmargin.llm import neighbours, projected_search, queries
from rankmargin.plans.frames import create_local_df
from tests.llm.support import (
    get_dataset_dir,
    read_dataset_rows,
    add_conflicting_columns,
)
from tests.support.compare import assert_same_rows


def make_vectors_df(spark, rows):
    return add_conflicting_columns(
        create_local_df(spark, rows, "vec_id long, embedding array<double>")
    )


def validate_and_compute_recall(result, vectors, metric="inner_product", k=20):
    """Check that each query has k sorted neighbours with exact scores, and return mean recall@k."""
    matches_by_query = defaultdict(list)
    recalls = []
    sign = 1 if metric == "euclidean" else -1
    for query_id, *matches in sorted(result.collect()):
        matches_by_query[query_id].append(matches)
    assert list(matches_by_query) == list(range(0, len(vectors), 20))
    if metric == "cosine":
        vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for query_id, matches in matches_by_query.items():
        ranks, ids, scores = map(list, zip(*matches))
        exact_scores = (vectors * vectors[query_id]).sum(axis=1)
        if metric == "euclidean":
            exact_scores = np.linalg.norm(vectors - vectors[query_id], axis=1)
        sort_keys = [(sign * score, vec_id) for score, vec_id in zip(scores, ids)]
        assert (
            ranks == list(range(1, k + 1))
            and sort_keys == sorted(set(sort_keys))
            and query_id not in ids
        )
        np.testing.assert_allclose(scores, exact_scores[ids], atol=1e-12)
        top_k = [
            vec_id
            for vec_id in np.argsort(sign * exact_scores, kind="stable")
            if vec_id != query_id
        ][:k]
        recalls.append(len(set(ids) & set(top_k)) / k)
    return np.mean(recalls)


def make_clustered_vectors(count):
    """Generate clustered vectors with widely varying norms, a third of them identical."""
    rng = np.random.default_rng(0)
    centers = rng.standard_normal((12, 24)) * rng.uniform(0.2, 3, (12, 1))
    vectors = centers[rng.integers(12, size=count)] + 0.2 * rng.standard_normal(
        (count, 24)
    )
    vectors[::3] = vectors[0]
    return vectors


def test_recall_on_embeddings_dataset(spark):
    rows = sorted(read_dataset_rows("sf0.1", "embeddings", "vec_id", "embedding"))
    result = queries.nearest_embeddings(spark, get_dataset_dir("sf0.1"))
    assert result.dtypes[1] == ("rank", "int")
    assert (
        validate_and_compute_recall(result, np.array([vector for _, vector in rows]))
        >= 0.93
    )


@pytest.mark.parametrize("metric", neighbours.METRICS)
def test_recall_with_many_cells_and_duplicate_vectors(spark, monkeypatch, metric):
    monkeypatch.setattr(neighbours, "TILE_QUERIES", 30)
    monkeypatch.setattr(projected_search, "LEAF_ROWS", 32)
    vectors = make_clustered_vectors(1500)
    df = make_vectors_df(spark, enumerate(vectors))
    index = neighbours.build_index(df, metric, cell_rows=200, sample_rows=400)
    assert index.rows.groupBy("cell").count().filter("count > 300").isEmpty()
    result = neighbours.nearest_neighbours(index, df.filter("vec_id % 20 = 0"))
    assert validate_and_compute_recall(result, vectors, metric) >= 0.93


def test_recall_is_robust_to_large_norm_outlier(spark):
    vectors = np.random.default_rng(0).standard_normal((2000, 64))
    vectors[7] *= 1e6
    df = make_vectors_df(spark, enumerate(vectors))
    index = neighbours.build_index(df, seed=1)
    result = neighbours.nearest_neighbours(index, df.filter("vec_id % 20 = 0"))
    assert validate_and_compute_recall(result, vectors) >= 0.93


def test_early_termination_skips_most_rows_of_clustered_data(monkeypatch):
    vectors = np.unique(make_clustered_vectors(12_000), axis=0)
    pair_counts = []
    space = projected_search.ProjectedSpace.draw(
        "euclidean", 24, 20.0, projections=12, seed=0
    )
    all_scores = space.all_scores

    def spy_all_scores(_, query_vectors, rows):
        pair_counts.append(len(query_vectors) * len(rows))
        return all_scores(query_vectors, rows)

    monkeypatch.setattr(projected_search.ProjectedSpace, "all_scores", spy_all_scores)
    ids = np.arange(len(vectors))
    quantile = projected_search.chi_square_quantile(0.95, 12)
    query_batch = ids[::80], vectors[::80]
    projected_search.search_cell(
        space, (ids, vectors), query_batch, np.full(101, -inf), 10, quantile
    )
    assert quantile == pytest.approx(21.026, abs=1e-3)
    assert sum(pair_counts) < 0.3 * 101 * len(vectors)


def test_ignores_invalid_and_duplicate_rows(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, nan], [-inf, 1], [1, 2, 3]]
    rows = [
        (0, [1, 0]),
        (1, [2, 1]),
        (1, [2, 1]),
        (2, [2, 5]),
        (2, [1, 9]),
        (-3, [-1, 0]),
    ]
    df = make_vectors_df(
        spark, [*rows, (None, [9, 9]), *enumerate(invalid_vectors, 10)]
    )
    result = neighbours.find_neighbours(df, df)
    assert_same_rows(result.select("query_id").distinct(), [(-3,), (0,), (1,), (2,)])
    expected = [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, -3, -1.0)]
    assert_same_rows(result.filter("query_id = 0"), expected)


def test_searches_each_dimensionality_separately(spark):
    df = make_vectors_df(
        spark, enumerate([[1, 0], [2, 1], [3, 1], [1, 2, 3], [1, 1, 1]])
    )
    expected = [
        (0, 1, 2, 3.0),
        (1, 1, 2, 7.0),
        (2, 1, 1, 7.0),
        (3, 1, 4, 6.0),
        (4, 1, 3, 6.0),
    ]
    assert_same_rows(neighbours.find_neighbours(df, df, k=1), expected)
    with pytest.raises(ValueError, match="2 to 3 values"):
        neighbours.build_index(df)
    with pytest.raises(PySparkException, match="query has 3 values"):
        neighbours.nearest_neighbours(
            neighbours.build_index(df.filter("vec_id < 3")), df
        )


def test_kd_tree_yields_rows_in_distance_order_within_radius(monkeypatch):
    monkeypatch.setattr(projected_search, "LEAF_ROWS", 16)
    points = np.random.default_rng(1).standard_normal((3000, 4))
    distances, radius, visited = np.square(points - 0.3).sum(axis=1), 9.0, []
    for rows in projected_search.KdTree(points).nearest_first(
        np.full(4, 0.3), lambda: radius
    ):
        assert distances[rows].max() <= radius
        visited, radius = [*visited, *rows], max(2.0, radius / 2)
    assert visited == list(distances.argsort()[: np.count_nonzero(distances <= 2)])


def test_isotropic_vectors_get_more_projections_than_low_rank_vectors(spark):
    rng = np.random.default_rng(2)
    isotropic = rng.standard_normal((1500, 64))
    low_rank = isotropic[:, :2] @ rng.standard_normal((2, 64))
    dfs = (
        make_vectors_df(spark, enumerate(vectors)) for vectors in (low_rank, isotropic)
    )
    indexes = [neighbours.build_index(df, "euclidean") for df in dfs]
    assert [index.space.projections for index in indexes] == [6, 32]
