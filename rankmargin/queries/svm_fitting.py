"""Queries that train linear SVMs directly on labelled points, embeddings and rating model factors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmargin.functions.vectors import is_valid_vector, vector_literal
from rankmargin.operators.factorization.ratings import (
    filter_observed_cells,
    split_by_load_date,
)
from rankmargin.operators.svm import preferences, training
from rankmargin.operators.svm.linear_models import classify, create_model_table
from rankmargin.plans.sizing import over_all_cores
from rankmargin.plans.workspace import new_folder
from rankmargin.queries.factorization import HOLDOUT_FROM
from rankmargin.queries.inputs import (
    RATING_LOG_SQL,
    load_labelled_points,
    load_rating_log,
    load_stored_model,
)
from rankmargin.sources.tables import (
    N_EMBEDDING_FEATURES,
    N_POINT_FEATURES,
    read_table,
    write_table,
)


def svm_lambda_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regularization path over five lambdas, to show the trade-off between loss and weight norm."""
    lambdas = [0.001, 0.01, 0.1, 1.0, 10.0]
    return training.lambda_path(
        load_labelled_points(spark, data_dir), N_POINT_FEATURES, lambdas
    )


def svm_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select among three lambdas using 5-fold cross-validation grouped by shard."""
    lambdas = [0.001, 0.03, 1.0]
    return training.cross_validate(
        load_labelled_points(spark, data_dir), N_POINT_FEATURES, lambdas, 5
    )


def svm_per_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an independent model for each shard."""
    return training.fit_per_shard(
        load_labelled_points(spark, data_dir), N_POINT_FEATURES
    )


def svm_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a one-vs-rest multi-class classifier on the embeddings, with one model per class."""
    points = (
        read_table(spark, data_dir, "embeddings")
        .filter(
            F.isnotnull("label") & is_valid_vector("embedding", N_EMBEDDING_FEATURES)
        )
        .selectExpr("CAST(embedding AS array<double>) AS features", "label")
    )
    return training.fit_one_vs_rest(points, N_EMBEDDING_FEATURES)


def svm_classify_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all labelled points and classify each distinct unlabelled point."""
    solution, n_train = training.fit_svm(
        load_labelled_points(spark, data_dir), N_POINT_FEATURES
    )
    unlabelled = read_table(spark, data_dir, "points").filter(
        F.isnull("label") & is_valid_vector("features", N_POINT_FEATURES)
    )
    training_stats = {
        "n_train": F.lit(n_train).cast("bigint"),
        "objective": F.lit(solution.objective),
    }
    predictions = classify(unlabelled, solution.x).select(
        "point_id", "score", "prediction"
    )
    return predictions.distinct().withColumns(training_stats)


def svm_gradient_descent(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run 30 full-batch subgradient steps, save the model and return the trace to compare with ADMM."""
    points = load_labelled_points(spark, data_dir)
    theta, trace = training.subgradient_descent(points, N_POINT_FEATURES, 30)
    write_table(
        create_model_table(spark, theta), output or new_folder(spark, "svm-model")
    )
    return trace


def svm_on_rating_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an SVM on the stored factors to predict likes, and compare it to a dot-product baseline."""
    model = load_stored_model(spark, data_dir)
    ratings = filter_observed_cells(load_rating_log(spark, data_dir))
    train, test = split_by_load_date(ratings, HOLDOUT_FROM)
    points = preferences.build_preference_points(over_all_cores(train), model)
    solution, n_train = training.fit_svm(points, 3 * model.rank)
    return preferences.compare_with_dot_product(test, model, solution.x).select(
        F.lit(n_train).cast("bigint").alias("n_train"),
        "n_test",
        vector_literal(solution.x[:-1]).alias("weights"),
        F.lit(float(solution.x[-1])).alias("bias"),
        F.lit(float(solution.objective)).alias("objective"),
        "n_correct",
        "n_correct_dot",
    )


PREFERENCE_POINTS_SQL = f"""
SELECT p.factors || q.factors || [p.factors[i] * q.factors[i] FOR i IN range(1, 21)] AS features,
    if(rating >= 4, 1, -1) AS label,
    loaded_at < '{HOLDOUT_FROM}' AS trains,
    if(list_dot_product(p.factors, q.factors) >= 3.5, 1, -1) AS by_dot_product
FROM ({RATING_LOG_SQL}) JOIN item_factors p USING (item_id) JOIN user_factors q USING (user_id)
WHERE rating != 0
"""
