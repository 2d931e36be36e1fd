"""Retrain the production rating model and promote the candidate only if it performs better."""

from __future__ import annotations

from dataclasses import replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmargin.kernels.ridge import Penalty
from rankmargin.operators.factorization.als import fit_als
from rankmargin.operators.factorization.errors import root_mean_squared_error
from rankmargin.operators.factorization.factors import (
    FactorModel,
    cold_start_factors,
    filter_known_ids,
)
from rankmargin.operators.factorization.ratings import rating_counts
from rankmargin.plans.concurrency import run_in_parallel
from rankmargin.plans.sizing import broadcast_if_small
from rankmargin.plans.workspace import checkpoint, checkpoint_with
from rankmargin.sources.versions import VersionedStore


class ModelRegistry:
    """Stores numbered model versions and a log of which version is in production.

    Each version contains both factor tables, and readers resolve the version number once, so item
    and user vectors from different versions are never mixed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._models = VersionedStore(spark, f"{root}/models")
        self._service = VersionedStore(spark, f"{root}/service")

    def register(self, model: FactorModel, **metrics: Any) -> int:
        """Store a new model version without publishing it, and return its version number."""
        tables = self._models.write(item_factors=model.items, user_factors=model.users)
        return self._models.commit(
            self._models.latest(), tables, rank=model.rank, **metrics
        ).number

    def publish(self, version_number: int) -> None:
        self._service.commit(
            self._service.latest(),
            {},
            model=self._models.version(version_number).number,
        )

    def figures(self, version_number: int) -> dict[str, Any]:
        return self._models.version(version_number).facts

    def load(self, version_number: int) -> FactorModel:
        version = self._models.version(version_number)
        factor_dfs = (
            self._models.read(version.tables[f"{side}_factors"])
            for side in ("item", "user")
        )
        return FactorModel(*factor_dfs, version.facts["rank"])

    def has_current(self) -> bool:
        return self._service.latest() is not None

    def current(self) -> FactorModel:
        pointer = self._service.latest()
        if pointer is None:
            raise FileNotFoundError(
                f"No model has been published in {self._service.root}"
            )
        return self.load(pointer.facts["model"])


def refresh_and_publish(
    registry: ModelRegistry,
    train_df: DataFrame,
    validation_df: DataFrame,
    iterations: int = 2,
    ridge: float = 10.0,
) -> DataFrame:
    """Register a retrained model and publish it if its validation RMSE is lower.

    Training uses ALS with each vector regularized toward its stored value by ``ridge``, so ids with
    few ratings change little and ids with none stay compatible. Both models are evaluated on the
    validation rows that the current model can predict. Returns the candidate's vectors with both
    RMSEs and the ``published`` flag.
    """
    old_model = registry.current()
    initial_df, counts = checkpoint_with(
        old_model.vectors()
        .join(rating_counts(train_df), ["side", "id"], "full")
        .select(
            "side",
            "id",
            F.isnull("factors").alias("is_new"),
            F.zeroifnull("n").alias("n_train"),
            F.coalesce("factors", cold_start_factors(old_model)).alias("factors"),
        ),
        items=F.expr("count_if(side = 'item')"),
    )
    prior = FactorModel.from_vectors(initial_df.filter("n_train > 0"), old_model.rank)
    trained, _ = fit_als(
        train_df,
        prior.items,
        old_model.rank,
        iterations,
        Penalty(per_vector=ridge),
        prior,
    )
    # Null out the stored vectors that training replaced, so the join does not have to carry them.
    base_df = initial_df.withColumn("factors", F.expr("if(n_train = 0, factors, NULL)"))
    vectors = checkpoint(
        base_df.join(
            trained.vectors().toDF("side", "id", "trained"), ["side", "id"], "left"
        )
        .withColumn("factors", F.coalesce("trained", "factors"))
        .drop("trained")
    )
    candidate = FactorModel.from_vectors(vectors, old_model.rank)

    def broadcast_items(model: FactorModel) -> FactorModel:
        """Broadcast the item factors if small, to avoid shuffling a user vector with every row."""
        return replace(
            model, items=broadcast_if_small(model.items, counts["items"], model.rank)
        )

    validation_df = validation_df.select("item_id", "user_id", "rating")
    validation_df = checkpoint(
        filter_known_ids(validation_df, broadcast_items(old_model))
    )
    old_rmse, new_rmse = run_in_parallel(
        train_df.sparkSession,
        lambda: root_mean_squared_error(validation_df, broadcast_items(old_model)),
        lambda: root_mean_squared_error(validation_df, broadcast_items(candidate)),
    )
    is_better = old_rmse is not None and new_rmse < old_rmse
    version_number = registry.register(candidate, old_rmse=old_rmse, new_rmse=new_rmse)
    if is_better:
        registry.publish(version_number)
    return vectors.withColumns(
        {
            "old_rmse": _double_literal(old_rmse),
            "new_rmse": _double_literal(new_rmse),
            "published": F.lit(is_better),
        }
    )


def _double_literal(value: float | None) -> Column:
    return F.lit(value).cast("double")
