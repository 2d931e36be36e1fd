"""Test that each query with a SQL equivalent matches the result of running that SQL in DuckDB."""

import pytest

from rankmargin.queries import (
    matrix,
    model_error,
    point_sets,
    rankings,
    serving,
    svm_consensus,
    svm_evaluation,
)
from tests.support.compare import assert_matches_sql

SQL_BY_QUERY = {
    matrix.rating_cells: matrix.RATING_CELLS_SQL,
    matrix.observed_cells: matrix.OBSERVED_CELLS_SQL,
    matrix.matrix_shape: matrix.MATRIX_SHAPE_SQL,
    matrix.rating_counts: matrix.RATING_COUNTS_SQL,
    matrix.validate_rating_files: matrix.RATING_FILE_REPORT_SQL,
    matrix.merge_rating_loads: matrix.MERGED_CELLS_SQL,
    matrix.compact_rating_matrix: matrix.COMPACTED_CELLS_SQL,
    serving.predict_ratings: serving.PREDICTED_RATINGS_SQL,
    serving.request_coverage: serving.REQUEST_COVERAGE_SQL,
    serving.export_factor_matrices: serving.MATRIX_ENTRIES_SQL,
    serving.upsert_user_factors: serving.UPSERTED_USER_FACTORS_SQL,
    serving.factor_update_impact: serving.UPDATE_IMPACT_SQL,
    model_error.reconstruction_error: model_error.RECONSTRUCTION_ERROR_SQL,
    model_error.regularized_loss: model_error.REGULARIZED_LOSS_SQL,
    model_error.error_by_item: model_error.ERROR_BY_ITEM_SQL,
    model_error.error_by_user_activity: model_error.ERROR_BY_ACTIVITY_SQL,
    model_error.worst_predicted_cells: model_error.WORST_CELLS_SQL,
    rankings.recommend_top_items: rankings.TOP_ITEMS_SQL,
    rankings.top_users_per_item: rankings.TOP_USERS_SQL,
    rankings.score_full_matrix: rankings.STAR_DISTRIBUTION_SQL,
    rankings.similar_items: rankings.SIMILAR_ITEMS_SQL,
    rankings.ranking_quality: rankings.RANKING_QUALITY_SQL,
    point_sets.validate_points: point_sets.POINT_STATUS_SQL,
    point_sets.signed_design_blocks: point_sets.SIGNED_DESIGN_SQL,
    point_sets.block_stats: point_sets.BLOCK_STATS_SQL,
    point_sets.class_density_grid: point_sets.DENSITY_GRID_SQL,
    svm_evaluation.score_points: svm_evaluation.POINT_SCORES_SQL,
    svm_evaluation.svm_objective: svm_evaluation.SVM_OBJECTIVE_SQL,
    svm_evaluation.svm_confusion_matrix: svm_evaluation.CONFUSION_MATRIX_SQL,
    svm_evaluation.svm_roc_auc: svm_evaluation.ROC_AUC_SQL,
    svm_evaluation.svm_best_threshold: svm_evaluation.BEST_THRESHOLD_SQL,
    svm_evaluation.svm_margin_violators: svm_evaluation.MARGIN_VIOLATORS_SQL,
    svm_evaluation.svm_service_accuracy: svm_evaluation.SERVICE_ACCURACY_SQL,
    svm_evaluation.decision_boundary: svm_evaluation.DECISION_BOUNDARY_SQL,
    svm_consensus.block_hinge_loss: svm_consensus.BLOCK_HINGE_LOSS_SQL,
    svm_consensus.consensus_update: svm_consensus.CONSENSUS_UPDATE_SQL,
    svm_consensus.average_model: svm_consensus.AVERAGE_MODEL_SQL,
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_query_matches_sql(spark, tables, query):
    assert_matches_sql(query(spark, tables.folder), tables, SQL_BY_QUERY[query])


@parametrize_queries
def test_query_matches_sql_on_empty_tables(spark, empty, query):
    assert_matches_sql(query(spark, empty.folder), empty, SQL_BY_QUERY[query])
