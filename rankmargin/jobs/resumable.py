"""Training runs that checkpoint every iteration, so an interruption loses only in-progress work.

``init_*_run`` writes the initial state and settings to a checkpoint directory. ``resume_*_run``
needs only that directory and the training data; it resumes from the last committed checkpoint and
returns the training history so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from rankmargin.kernels.sgd import DecayingRule
from rankmargin.operators.factorization import dsgd
from rankmargin.operators.factorization.factors import FactorModel
from rankmargin.operators.factorization.ordered_sgd import ordered_visits
from rankmargin.operators.factorization.ratings import aggregate_to_cells
from rankmargin.operators.factorization.sgd_tiles import cached_by_user
from rankmargin.operators.svm.admm import AdmmIteration, iterate_admm, training_blocks
from rankmargin.operators.svm.consensus import (
    DEFAULT_SETTINGS,
    AdmmSettings,
    get_saved_consensus,
)
from rankmargin.operators.svm.linear_models import create_model_table
from rankmargin.plans.concurrency import evaluate_pipelined
from rankmargin.plans.frames import create_local_df
from rankmargin.sources.incremental import max_by_version
from rankmargin.sources.versions import TableFiles, Version, VersionedStore

ADMM_TRACE_SCHEMA = (
    "iteration int, n_blocks bigint, objective double, local_objective double, "
    "r_norm double, s_norm double"
)


def init_dsgd_run(
    model: FactorModel,
    checkpoint_dir: str,
    *,
    iterations: int,
    num_blocks: int,
    decay: float,
    penalty: float = 0.1,
    n_done: int = 0,
) -> None:
    """Initialize a run that cycles through the strata, with the update counter at ``n_done``."""
    store = VersionedStore(model.items.sparkSession, checkpoint_dir)
    config = {
        "rule": [model.rank, decay, penalty],
        "iterations": iterations,
        "blocks": num_blocks,
    }
    store.commit(
        None, store.write(vectors=model.vectors()), plan=config, n_done=n_done, trace=[]
    )


def resume_dsgd_run(
    ratings: DataFrame, checkpoint_dir: str, stop_after: int | None = None
) -> DataFrame:
    """Train to completion or through iteration ``stop_after``.

    Each iteration checkpoints only the vectors it updated; the last iteration of an epoch or of
    this call writes a full snapshot. The run's final checkpoint includes both factor tables.
    """
    spark = ratings.sparkSession
    store, version = _open_run(spark, checkpoint_dir)
    config, n_done, history = (
        version.facts[name] for name in ("plan", "n_done", "trace")
    )
    rule = DecayingRule(*config["rule"])
    num_blocks = config["blocks"]
    pending_iterations = range(len(history), _last_iteration(config, stop_after) + 1)
    if not pending_iterations:
        return create_local_df(spark, history, dsgd.HISTORY_SCHEMA)

    model = FactorModel.from_vectors(_load_latest_vectors(store, version), rule.rank)
    with (
        ordered_visits(ratings, model, num_blocks) as trainer,
        cached_by_user(aggregate_to_cells(trainer.rows), trainer.size) as cells,
    ):

        def run_iterations(
            tables: dict[str, TableFiles], n_done: int
        ) -> Iterator[tuple]:
            vectors = trainer.vectors
            for iteration in pending_iterations:
                n_updates = 0
                stratum = (iteration - 1) % num_blocks
                if iteration:
                    vectors = trainer.run(vectors, [stratum], [rule], n_done)
                    n_updates = trainer.stratum_size(stratum)
                    if iteration == pending_iterations[-1] or stratum == num_blocks - 1:
                        tables = store.write(vectors=vectors.drop("route"))
                    elif n_updates:
                        updated_df = trainer.touched(vectors, stratum)
                        tables = _append_updated_vectors(
                            store, tables, updated_df, iteration
                        )
                n_done += n_updates
                yield dsgd.Progress(
                    iteration, n_updates, vectors, trainer.strips
                ), tables, n_done

        def compute_sse(step: tuple) -> float:
            return dsgd.squared_error(cells, trainer.size, rule.rank, step[0])

        for (state, tables, n_done), sse in evaluate_pipelined(
            spark, run_iterations(version.tables, n_done), compute_sse
        ):
            history.append((state.iteration, state.n_updates, sse))
            if state.iteration == config["iterations"]:
                final_model = FactorModel.from_vectors(state.vectors, rule.rank)
                tables = tables | store.write(
                    item_factors=final_model.items, user_factors=final_model.users
                )
            version = store.commit(
                version, tables, plan=config, n_done=n_done, trace=history
            )
    return create_local_df(spark, history, dsgd.HISTORY_SCHEMA)


def init_admm_run(
    states: DataFrame,
    checkpoint_dir: str,
    *,
    n_features: int,
    iterations: int,
    settings: AdmmSettings = DEFAULT_SETTINGS,
) -> None:
    """Initialize a fixed-length run from the consensus and dual variables in ``states``."""
    store = VersionedStore(states.sparkSession, checkpoint_dir)
    config = {
        "n_features": n_features,
        "iterations": iterations,
        "settings": asdict(settings),
    }
    store.commit(None, store.write(states=states), plan=config, trace=[])


def resume_admm_run(
    points: DataFrame, checkpoint_dir: str, stop_after: int | None = None
) -> DataFrame:
    """Train to completion or through iteration ``stop_after``.

    The run's final checkpoint includes the averaged model as the ``model`` table.
    """
    spark = points.sparkSession
    store, version = _open_run(spark, checkpoint_dir)
    config = version.facts["plan"]
    history = version.facts["trace"]
    n_pending = _last_iteration(config, stop_after) - len(history)
    if n_pending <= 0:
        return create_local_df(spark, history, ADMM_TRACE_SCHEMA)

    states = store.read(version.tables["states"])
    with training_blocks(points, config["n_features"]) as blocks:

        def write_and_evaluate(
            step: AdmmIteration,
        ) -> tuple[dict[str, TableFiles], float]:
            return store.write(states=step.states), step.consensus_objective(blocks)

        settings = AdmmSettings(**config["settings"])
        z = get_saved_consensus(states, blocks.width)
        steps = islice(iterate_admm(blocks, settings, states, z), n_pending)
        for step, (tables, objective) in evaluate_pipelined(
            spark, steps, write_and_evaluate
        ):
            norms = step.consensus.residuals()[:2]
            history.append(
                (
                    len(history) + 1,
                    blocks.n_groups,
                    objective,
                    step.local_objective,
                    *norms,
                )
            )
            if len(history) == config["iterations"]:
                tables |= store.write(
                    model=create_model_table(spark, step.consensus.mean_model)
                )
            version = store.commit(version, tables, plan=config, trace=history)
    return create_local_df(spark, history, ADMM_TRACE_SCHEMA)


def read_checkpoint_table(
    spark: SparkSession, checkpoint_dir: str, table: str
) -> DataFrame:
    """Read a table from a run's last committed checkpoint."""
    store, version = _open_run(spark, checkpoint_dir)
    return (
        _load_latest_vectors(store, version)
        if table == "vectors"
        else store.read(version.tables[table])
    )


def _append_updated_vectors(
    store: VersionedStore,
    tables: dict[str, TableFiles],
    updated_df: DataFrame,
    iteration: int,
) -> dict[str, TableFiles]:
    """Return ``tables`` with ``updated_df`` appended to the deltas since the last full snapshot."""
    files = store.write(moved=updated_df.selectExpr("*", f"{iteration} AS iteration"))[
        "moved"
    ]
    existing_dirs = tables["moved"].folders if "moved" in tables else []
    return tables | {"moved": files._replace(folders=existing_dirs + files.folders)}


def _load_latest_vectors(store: VersionedStore, version: Version) -> DataFrame:
    snapshot_df = store.read(version.tables["vectors"])
    if "moved" not in version.tables:
        return snapshot_df
    updated_df = store.read(version.tables["moved"])
    combined_df = updated_df.unionByName(
        snapshot_df.selectExpr("*", "0 AS iteration"), allowMissingColumns=True
    )
    return max_by_version("iteration", "side", "id")(combined_df).select(
        snapshot_df.columns
    )


def _open_run(
    spark: SparkSession, checkpoint_dir: str
) -> tuple[VersionedStore, Version]:
    store = VersionedStore(spark, checkpoint_dir)
    version = store.latest()
    if version is None:
        raise FileNotFoundError(f"No run has been begun in {checkpoint_dir}")
    return store, version


def _last_iteration(config: dict, stop_after: int | None) -> int:
    return (
        config["iterations"]
        if stop_after is None
        else min(config["iterations"], stop_after)
    )
