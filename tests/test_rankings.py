"""Test dot-product search: exact results across many tiles and recall of approximate search."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from rankmargin.kernels import inverted_lists
from rankmargin.kernels.arrays import to_list_array
from rankmargin.kernels.inverted_lists import InvertedLists, assign_lists
from rankmargin.kernels.scores import CANDIDATE, QUERY, ScoreTile
from rankmargin.operators.factorization.factors import FactorModel
from rankmargin.operators.ranking import approximate_matches, matches, recommend
from rankmargin.plans.sizing import CountedTable
from rankmargin.queries import rankings
from tests.support.brute_force import load_ratings
from tests.support.compare import assert_matches_sql
from tests.support.frames import make_factors_df, make_ratings_df
from tests.support.shuffles import shuffle_meter


@pytest.mark.parametrize(
    "query, sql",
    [
        (rankings.recommend_top_items, rankings.TOP_ITEMS_SQL),
        (rankings.top_users_per_item, rankings.TOP_USERS_SQL),
        (rankings.score_full_matrix, rankings.STAR_DISTRIBUTION_SQL),
        (rankings.similar_items, rankings.SIMILAR_ITEMS_SQL),
        (rankings.ranking_quality, rankings.RANKING_QUALITY_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_sql_with_many_tiles(
    spark, built, fine_grained, monkeypatch, query, sql
):
    monkeypatch.setattr(matches, "QUERIES_PER_BLOCK", 25)
    monkeypatch.setattr(matches, "CANDIDATES_PER_BLOCK", 15)
    assert_matches_sql(query(spark, built.folder), built, sql)


def validate_and_compute_recall(result_df, queries, candidates, excluded):
    """Assert that each top-10 list is complete, correctly scored and sorted, then return recall."""
    matches_by_query = defaultdict(list)
    for query, *match in sorted(zip(*result_df.toArrow().to_pydict().values())):
        matches_by_query[query].append(match)
    index_by_id = {key: i for i, key in enumerate(candidates)}
    matrix = np.array(list(candidates.values()))
    hits = []
    for query, vector in queries.items():
        scores = matrix @ vector
        scores[[index_by_id[key] for key in excluded[query] if key in index_by_id]] = (
            -np.inf
        )
        k = min(10, np.isfinite(scores).sum())
        ranks, ids, actual_scores = (
            zip(*matches_by_query.pop(query)) if k else ((), (), ())
        )
        assert list(ranks) == list(range(1, k + 1)) and len(set(ids)) == k
        assert np.allclose(
            actual_scores, scores[[index_by_id[key] for key in ids]], rtol=0, atol=1e-12
        )
        sort_keys = [(-score, key) for score, key in zip(actual_scores, ids)]
        assert sort_keys == sorted(sort_keys)
        hits.extend(np.array(actual_scores) >= np.partition(scores, -k)[-k] - 1e-12)
    assert not matches_by_query
    return np.mean(hits)


def group_rated_items_by_user(ratings):
    items_by_user = defaultdict(set)
    for item, user, rating in ratings:
        if rating:
            items_by_user[user].add(item)
    return items_by_user


def compute_neighbour_recall(result_df, users):
    unit_vectors = {key: q / np.linalg.norm(q) for key, q in users.items() if np.any(q)}
    return validate_and_compute_recall(
        result_df, unit_vectors, unit_vectors, {key: [key] for key in users}
    )


def test_approximate_recommendations(spark, tables):
    items, users = (
        dict(tables.rows(f"FROM {side}_factors")) for side in ("item", "user")
    )
    result_df = rankings.approx_recommend_top_items(spark, tables.folder)
    assert (
        validate_and_compute_recall(
            result_df, users, items, group_rated_items_by_user(load_ratings(tables))
        )
        >= 0.9
    )


def test_approximate_neighbours(spark, tables):
    result_df = rankings.approx_similar_users(spark, tables.folder)
    assert (
        compute_neighbour_recall(result_df, dict(tables.rows("FROM user_factors")))
        >= 0.9
    )


@pytest.fixture
def crowd(monkeypatch):
    """Return user vectors for several regions and cohorts. A third are identical; some are zero."""
    monkeypatch.setattr(approximate_matches, "QUERIES_PER_COHORT", 250)
    monkeypatch.setattr(approximate_matches, "CANDIDATES_PER_REGION", 60)
    vectors = np.rint(np.random.default_rng(1).standard_normal((3000, 6)) * 256) / 256
    vectors[::3], vectors[1:60:3] = vectors[0], 0
    return dict(enumerate(vectors))


def test_recommends_all_remaining_items_when_few_are_unrated(spark, crowd):
    items = dict(
        enumerate(
            np.rint(np.random.default_rng(2).standard_normal((600, 6)) * 256) / 256
        )
    )
    ratings = [
        (item, user, 3.0) for user in (2, 5, 8) for item in range(3 * (user - 2), 600)
    ]
    model = FactorModel(
        make_factors_df(spark, "item", items), make_factors_df(spark, "user", crowd), 6
    )
    result_df = recommend.recommend_items(
        make_ratings_df(spark, ratings), model, recall=0.95
    )
    assert (
        0.9
        <= validate_and_compute_recall(
            result_df, crowd, items, group_rated_items_by_user(ratings)
        )
        < 1
    )


def test_splits_region_of_duplicate_item_vectors(spark, crowd):
    users = {key: crowd[key] for key in range(30)}
    items = {key: crowd[key] for key in range(450)}
    model = FactorModel(
        make_factors_df(spark, "item", items), make_factors_df(spark, "user", users), 6
    )
    result_df = recommend.recommend_items(
        make_ratings_df(spark, [(0, 3, 1.0)]), model, recall=0.95
    )
    assert (
        validate_and_compute_recall(
            result_df, users, items, group_rated_items_by_user([(0, 3, 1.0)])
        )
        >= 0.9
    )


def test_index_cell_size_is_bounded_at_centroid_limit(spark, crowd, monkeypatch):
    monkeypatch.setattr(approximate_matches, "MOST_CENTROID_NUMBERS", 12)
    items_df = make_factors_df(spark, "item", {key: crowd[key] for key in range(900)})
    index = approximate_matches.build_index(
        CountedTable(items_df.toDF("id", "factors"), 900), 6
    )
    cell_sizes = [
        row["count"]
        for row in index.entries.groupBy("region", "cell").count().collect()
    ]
    assert (
        index.centroids.size <= 12 and sum(cell_sizes) == 900 and max(cell_sizes) < 160
    )


def test_scored_candidates_grow_sublinearly_with_index_size():
    vectors = np.random.default_rng(0).standard_normal((32_500, 8))
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scored_counts = []
    for n_candidates in (2000, 32_000):
        ids = np.arange(500 + n_candidates)
        columns = {
            "id": ids,
            "match_id": ids,
            "role": np.where(ids < 500, QUERY, CANDIDATE),
        }
        tile = ScoreTile(
            pa.table(columns | {"factors": to_list_array(vectors[ids])}), 8
        )
        index = InvertedLists(tile, assign_lists(tile.candidates))
        query_indices, _, scores = index.search(
            ids[:500], np.full(500, -np.inf), k=10, may_miss=1
        )
        tenth_best = np.partition(tile.queries @ tile.candidates.T, -10, axis=1)[:, -10]
        assert (scores >= tenth_best[query_indices] - 1e-12).mean() >= 0.9
        scored_counts.append(index.scored)
    assert scored_counts[1] < 2 * scored_counts[0]


def test_neighbour_recall_with_duplicate_user_vectors(spark, crowd):
    result_df = recommend.nearest_by_cosine(
        make_factors_df(spark, "user", crowd), 6, recall=0.88
    )
    assert 0.8 <= compute_neighbour_recall(result_df, crowd) < 1


def test_multi_region_search_bounds_shuffled_rows_per_user(
    spark, monkeypatch, fine_grained
):
    monkeypatch.setattr(approximate_matches, "CANDIDATES_PER_REGION", 500)
    monkeypatch.setattr(approximate_matches, "MOST_QUERIES_PER_COHORT", 200)
    users = dict(enumerate(np.random.default_rng(4).standard_normal((4000, 12))))
    with shuffle_meter(spark) as shuffle_metrics:
        result_df = recommend.nearest_by_cosine(
            make_factors_df(spark, "user", users), 12, recall=0.93
        )
        assert compute_neighbour_recall(result_df, users) >= 0.9
    assert shuffle_metrics["rows"] < 40 * len(users)


@pytest.mark.parametrize("scale, spread", [(1, 1), (1, 1e-9), (1e100, 1), (1e-100, 1)])
def test_long_inverted_lists_are_exact_despite_float32_rounding(
    monkeypatch, scale, spread
):
    monkeypatch.setattr(inverted_lists, "MOST_LISTS", 8)
    monkeypatch.setattr(inverted_lists, "RANKED_FIRST", 2)
    monkeypatch.setattr(inverted_lists, "CLUSTERING_SAMPLE", 300)
    ids = np.arange(2050)
    vectors = scale * (
        1 + spread * np.random.default_rng(0).standard_normal((len(ids), 8))
    )
    columns = {"id": ids, "match_id": ids, "role": np.where(ids < 50, QUERY, CANDIDATE)}
    tile = ScoreTile(pa.table(columns | {"factors": to_list_array(vectors)}), 8)
    index = InvertedLists(tile, assign_lists(tile.candidates))
    _, candidate_indices, _ = index.search(
        ids[:50], np.full(50, -np.inf), k=5, may_miss=-1
    )
    expected = np.argsort(-tile.queries @ tile.candidates.T)[:, :5]
    assert (
        len(index.centroids) <= 8
        and candidate_indices.tolist() == expected.ravel().tolist()
    )
