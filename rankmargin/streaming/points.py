"""Streaming jobs that score points and train an SVM on labelled points."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmargin.operators.svm.linear_models import create_model_table, score_points
from rankmargin.operators.svm.newton import SvmProblem, smoothed_hessian, solve
from rankmargin.operators.svm.packed_rows import pack_points
from rankmargin.operators.svm.points import invalid_point_reason, filter_valid_points
from rankmargin.sources.incremental import max_by_version, sum_by
from rankmargin.streaming.plumbing import MicroBatchJob, BatchChanges, DeduplicationKey

_SUM_BY_DAY = sum_by("day")


class PointScorer(MicroBatchJob):
    """Score each ``point_id`` once and maintain daily metrics by ``seen_at`` date.

    Uses the latest model available when the job starts.
    """

    identity = DeduplicationKey("point_id", "seen_at")

    def __init__(
        self, spark: SparkSession, output: str, models: DataFrame, n_features: int
    ):
        super().__init__(spark, output, days=_SUM_BY_DAY)
        self.models, self.n_features = models, n_features

    def prepare(self, stream: DataFrame) -> DataFrame:
        reason = F.when(F.isnull("model_id"), "no_model").otherwise(
            invalid_point_reason(self.n_features)
        )
        is_rejected = F.isnull("score")
        # Score before deduplicating, so that only rejected points carry features through the shuffle.
        return (
            score_points(stream, self.models, self.n_features)
            .withColumn("reason", F.when(is_rejected, reason))
            .withColumn("features", F.when(is_rejected, F.col("features")))
        )

    def process(self, batch: DataFrame, number: int) -> BatchChanges:
        row_metrics = batch.filter(
            "seen_at IS NOT NULL AND model_id IS NOT NULL"
        ).selectExpr(
            "date(seen_at) AS day",
            "if(reason IS NULL, 1L, 0L) AS n_scored",
            "if(reason IS NULL, 0L, 1L) AS n_rejected",
            "if(prediction = 1, 1L, 0L) AS n_predicted_positive",
            "if(reason IS NULL AND label IN (1, -1), 1L, 0L) AS n_labelled",
            "if(prediction = label, 1L, 0L) AS n_correct",
        )
        tables = {
            "scored": batch.filter("reason IS NULL").drop("features", "reason"),
            "quarantine": batch.filter("reason IS NOT NULL").drop(
                "score", "prediction"
            ),
            "days": _SUM_BY_DAY(row_metrics),
        }
        return BatchChanges(tables)

    def scored(self) -> DataFrame:
        return self.tables.read("scored")

    def quarantine(self) -> DataFrame:
        return self.tables.read("quarantine")

    def days(self) -> DataFrame:
        accuracy = F.expr("try_divide(n_correct, n_labelled)")
        return (
            self.tables.read("days").withColumn("accuracy", accuracy).drop("n_correct")
        )


class StreamingSvmTrainer(MicroBatchJob):
    """Train a linear SVM incrementally, without rereading earlier batches.

    Earlier batches are summarized by a quadratic approximation of their loss: the fitted parameters
    and the Hessian at that point. Each new batch uses it as the regularization term, so the model
    moves freely only in directions that earlier data did not constrain, and stays close to a model
    trained on the full dataset.
    """

    def __init__(
        self, spark: SparkSession, output: str, n_features: int, lam: float = 1.0
    ):
        super().__init__(spark, output, model=max_by_version("batch", "model_id"))
        self.n_features, self.lam = n_features, lam

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_points(stream, self.n_features).select("features", "label")

    def process(self, batch: DataFrame, number: int) -> BatchChanges:
        previous_state = self.tables.facts()
        problem = SvmProblem.standard(self.n_features + 1, self.lam)
        if previous_state:
            problem = SvmProblem(
                np.array(previous_state["theta"]), np.array(previous_state["penalty"])
            )
        with pack_points(batch, self.n_features) as packed_rows:
            theta = solve(packed_rows, [problem], tolerance=0.02)[0].x
            penalty = problem.penalty + smoothed_hessian(packed_rows, theta)
        n_rows = previous_state.get("n_rows", 0) + packed_rows.count
        model = create_model_table(self.spark, theta).selectExpr(
            "*", f"{n_rows}L AS n_rows", f"{number}L AS batch"
        )
        new_state = {
            "theta": theta.tolist(),
            "penalty": penalty.tolist(),
            "n_rows": n_rows,
        }
        return BatchChanges({"model": model}, new_state)

    def model(self) -> DataFrame:
        """Return the latest model as a one-row model table, with its training count ``n_rows``."""
        return self.tables.read("model")
