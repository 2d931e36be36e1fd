"""Learning rate range test for constant-rate SGD, raising the rate each epoch (Smith, 2017).

The search is expected to end in divergence, so divergence is reported as a result, not an error.
Each epoch commits its log entry, its factors and a pointer to the best factors before the next one
starts. The log and best model can be read during the search, and an interrupted search resumes
from its last checkpoint.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from math import isfinite
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rankmargin.kernels.sgd import ConstantRule
from rankmargin.operators.factorization.errors import regularized_loss
from rankmargin.operators.factorization.factors import FactorModel
from rankmargin.operators.factorization.ordered_sgd import ordered_visits
from rankmargin.operators.factorization.ratings import (
    filter_observed_cells,
    aggregate_to_cells,
)
from rankmargin.operators.factorization.sgd_tiles import cached_by_user
from rankmargin.plans.frames import create_local_df
from rankmargin.sources.versions import TableFiles, Version, VersionedStore

LOG_SCHEMA = "epoch int, rate double, n_cells bigint, loss double, diverged boolean, is_best boolean"

logger = logging.getLogger("rankmargin")


class EpochLogEntry(NamedTuple):
    """Metrics for one epoch. Epoch 0 is the baseline with no rate; diverged epochs have no loss."""

    epoch: int
    rate: float | None
    n_cells: int
    loss: float | None
    diverged: bool


def search_rates(
    ratings: DataFrame,
    model: FactorModel,
    checkpoint_dir: str,
    rates: Sequence[float],
    penalty: float = 0.02,
) -> DataFrame:
    """Run one epoch per learning rate, each continuing from the last, and return the stored log.

    An epoch processes the positive cells whose ids have vectors, ordered by item and then by user.
    It diverges if its loss is non-finite or exceeds the initial loss, which ends the search. If
    there are no such cells, only epoch 0 is logged. An existing search in ``checkpoint_dir`` with
    the same settings is resumed, unless the cell count has changed, which would make the losses
    incomparable.
    """
    if not all(isfinite(rate) and rate > 0 for rate in rates):
        raise ValueError(f"Every rate must be above 0, unlike some of {list(rates)}")
    spark = ratings.sparkSession
    config = {"rates": [*rates], "penalty": penalty, "rank": model.rank}
    store = VersionedStore(spark, checkpoint_dir)
    log, tables = [], {}
    if version := store.latest():
        if version.facts["plan"] != config:
            raise ValueError(
                f"{checkpoint_dir} holds a search with other settings: {version.facts['plan']}"
            )
        log, tables, model = (
            _parse_log(version),
            version.tables,
            _load_model(store, version, "last"),
        )
        if _is_search_finished(log, rates):
            return read_log(spark, checkpoint_dir)

    positive_cells = filter_observed_cells(aggregate_to_cells(ratings), "positive")
    with (
        ordered_visits(positive_cells, model, num_blocks=1, numbered=False) as trainer,
        cached_by_user(trainer.rows, trainer.size) as cells,
    ):
        vectors = trainer.vectors
        while not _is_search_finished(log, rates):
            rate = rates[len(log) - 1] if log else None
            if rate:
                vectors = trainer.run(
                    vectors, [0], [ConstantRule(model.rank, rate, penalty)]
                )
            if trainer.strips:
                metrics = trainer.strips.regularized_loss(penalty)
            else:
                current_model = trainer.size.model(vectors, model.rank)
                metrics = regularized_loss(cells, current_model, penalty).first()
            n_cells, loss = metrics.n_cells, metrics.loss
            if log and n_cells != log[0].n_cells:
                raise ValueError(
                    f"{checkpoint_dir} has a search on {log[0].n_cells} cells, not {n_cells}"
                )
            diverged = bool(log) and (not isfinite(loss) or loss > log[0].loss)
            log.append(
                EpochLogEntry(
                    len(log), rate, n_cells, None if diverged else loss, diverged
                )
            )
            if not diverged:
                aliases = ["last", "best"] if _best_epoch(log) is log[-1] else ["last"]
                trained_model = FactorModel.from_vectors(vectors, model.rank)
                tables = tables | _write(store, trained_model, aliases)
            version = store.commit(
                version, tables, plan=config, log=[entry._asdict() for entry in log]
            )
            logger.info(log[-1])
    return read_log(spark, checkpoint_dir)


def read_log(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """Return the epochs logged so far. ``is_best`` marks the lowest loss, the earliest on a tie."""
    version = VersionedStore(spark, checkpoint_dir).latest()
    log = _parse_log(version) if version else []
    return create_local_df(
        spark, [(*entry, entry is _best_epoch(log)) for entry in log], LOG_SCHEMA
    )


def load_best_model(spark: SparkSession, checkpoint_dir: str) -> FactorModel:
    """Load the model from the best epoch so far."""
    store = VersionedStore(spark, checkpoint_dir)
    version = store.latest()
    if version is None:
        raise FileNotFoundError(f"No epoch has been stored in {checkpoint_dir}")
    return _load_model(store, version, "best")


def _parse_log(version: Version) -> list[EpochLogEntry]:
    return [EpochLogEntry(**entry) for entry in version.facts["log"]]


def _best_epoch(log: Sequence[EpochLogEntry]) -> EpochLogEntry:
    return min(
        (entry for entry in log if not entry.diverged), key=lambda entry: entry.loss
    )


def _is_search_finished(log: Sequence[EpochLogEntry], rates: Sequence[float]) -> bool:
    return bool(log) and (
        log[-1].diverged or not log[-1].n_cells or log[-1].epoch == len(rates)
    )


def _write(
    store: VersionedStore, model: FactorModel, aliases: list[str]
) -> dict[str, TableFiles]:
    """Write both factor tables once and return their files under each alias."""
    tables = store.write(item_factors=model.items, user_factors=model.users)
    return {
        f"{alias}_{name}": files for alias in aliases for name, files in tables.items()
    }


def _load_model(store: VersionedStore, version: Version, alias: str) -> FactorModel:
    factor_dfs = (
        store.read(version.tables[f"{alias}_{side}_factors"])
        for side in ("item", "user")
    )
    return FactorModel(*factor_dfs, version.facts["plan"]["rank"])
