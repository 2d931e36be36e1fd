"""Test evaluation metrics against small hand-computed cases, each of which includes ties."""

from datetime import date, datetime
from math import log2

import pytest

from rankmargin.operators.factorization.factors import FactorModel
from rankmargin.operators.ranking.recommend import ranking_metrics
from rankmargin.operators.svm import metrics
from rankmargin.plans.frames import create_local_df
from rankmargin.sources.tables import SCHEMAS
from tests.support.compare import assert_same_rows
from tests.support.frames import make_factors_df

MARCH, APRIL, NOVEMBER = (datetime(2025, month, 1) for month in (3, 4, 11))


def make_points_table_df(spark, *points):
    rows = [
        (n, 0, [x], label, *(timestamp or [APRIL]))
        for n, (x, label, *timestamp) in enumerate(points)
    ]
    return create_local_df(spark, rows, SCHEMAS["points"])


@pytest.fixture
def models(spark):
    """Return three models that score x, 0 and -x. The last two share a deployment timestamp."""
    rows = [(1, [1], 0, 1, MARCH), (2, [0], 0, 1, APRIL), (3, [-1], 0, 1, APRIL)]
    return create_local_df(spark, rows, SCHEMAS["svm_models"])


def test_roc_auc_counts_tied_pairs_as_half(spark, models):
    # Against the negative scores 2, 1 and 0, the positive score 3 counts for 3 correctly ordered
    # pairs and each positive score 1 counts for 1.5.
    points_df = make_points_table_df(
        spark, (3, 1), (1, 1), (1, 1), (2, -1), (1, -1), (0, -1)
    )
    expected = [(1, 3, 3, 6 / 9), (2, 3, 3, 0.5), (3, 3, 3, 3 / 9)]
    assert_same_rows(metrics.roc_auc(points_df, models, 1), expected)


def test_best_threshold_breaks_ties_by_highest_threshold(spark, models):
    # Under the first model, the thresholds 4 and 1 both give an F1 of 2/3.
    points_df = make_points_table_df(spark, (4, 1), (2, -1), (1, -1), (1, 1), (0, -1))
    expected = [
        (1, 4.0, 1, 0, 1, 2 / 3),
        (2, 0.0, 2, 3, 0, 4 / 7),
        (3, -4.0, 2, 3, 0, 4 / 7),
    ]
    assert_same_rows(metrics.best_threshold(points_df, models, 1), expected)


def test_serving_accuracy_uses_model_deployed_at_event_time(spark, models):
    before_deployment = datetime(2025, 2, 28)
    end_of_march = datetime(2025, 3, 31, 23, 59, 59, 999_999)
    points_df = make_points_table_df(
        spark,
        (9, 1, before_deployment),
        (9, 1, None),
        (0, 1, MARCH),
        (2, -1, end_of_march),
        (2, -1),
        (0.5, 1),
    )
    expected = [
        (date(2025, 3, 1), 1, 2, 0.5, (1 + 3) / 2),
        (date(2025, 4, 1), 3, 2, 0.5, 1.5 / 2),
    ]
    assert_same_rows(metrics.monthly_serving_accuracy(points_df, models, 1), expected)


def test_ranking_metrics_break_ties_by_id_and_exclude_seen_items(spark):
    items_df = make_factors_df(spark, "item", {1: [5], 2: [3], 3: [3], 4: [3], 5: [1]})
    model = FactorModel(
        items_df, make_factors_df(spark, "user", {1: [1], 2: [0], 3: [1]}), 1
    )
    history = [(1, 1, 5, MARCH)]
    holdout = [
        (1, 1, 5),
        (3, 1, 4),
        (3, 1, 1),
        (5, 1, 5),
        (2, 1, 3),
        (4, 2, 5),
        (2, 3, 3),
        (9, 3, 5),
    ]
    schema = "item_id bigint, user_id bigint, rating double, rated_at timestamp_ntz"
    ratings_df = create_local_df(
        spark, history + [(*row, NOVEMBER) for row in holdout], schema
    )
    # User 1's ranking is 2, 3, 4, 5, with relevant items 3 and 5.
    # User 2's ranking is 1 to 5, with relevant item 4.
    gain = 1 / log2(3)
    expected = [(1, 2, 2, 1, 0.5, gain / (1 + gain)), (2, 1, 4, 0, 0.0, 0.0)]
    assert_same_rows(ranking_metrics(ratings_df, model, "2025-11-01", k=2), expected)
