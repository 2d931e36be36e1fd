"""Consensus ADMM training of the SVM: individual steps on saved block states, and full runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankmargin.jobs.resumable import init_admm_run, resume_admm_run
from rankmargin.operators.svm import admm, consensus
from rankmargin.operators.svm.consensus import DEFAULT_SETTINGS, Consensus
from rankmargin.operators.svm.points import BLOCK_KEYS
from rankmargin.plans.frames import create_local_df
from rankmargin.plans.workspace import new_folder
from rankmargin.queries.inputs import LABELLED_POINTS_SQL, load_labelled_points
from rankmargin.sources.tables import N_POINT_FEATURES, read_table

_MODEL_DIM = N_POINT_FEATURES + 1


def _read_block_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "block_states")


def block_hinge_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each block's hinge loss under its saved local model and the saved consensus model."""
    points = load_labelled_points(spark, data_dir)
    states = _read_block_states(spark, data_dir)
    return consensus.hinge_loss(points, states, N_POINT_FEATURES)


BLOCK_HINGE_LOSS_SQL = f"""
SELECT shard_id, label, count(*) AS n_rows,
    sum(greatest(0, 1 - label * list_dot_product(x, list_append(features, 1))))
        FILTER (x IS NOT NULL) AS hinge_local,
    sum(greatest(0, 1 - label * list_dot_product(z, list_append(features, 1))))
        FILTER (z IS NOT NULL) AS hinge_consensus
FROM ({LABELLED_POINTS_SQL}) LEFT JOIN block_states USING (shard_id, label) GROUP BY ALL
"""


def fit_block_svms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an SVM per block, regularized towards the saved consensus minus the block's dual variable."""
    points = load_labelled_points(spark, data_dir)
    states = _read_block_states(spark, data_dir)
    block_models = admm.fit_block_svms(points, states, N_POINT_FEATURES)
    return block_models.select(*BLOCK_KEYS, "n_rows", "x", "objective")


def consensus_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply one consensus update to the saved states and return a row per block and vector entry."""
    states = consensus.consensus_update(
        _read_block_states(spark, data_dir), _MODEL_DIM, DEFAULT_SETTINGS
    )
    exploded = states.selectExpr(*BLOCK_KEYS, "posexplode(arrays_zip(x, u, z))")
    return exploded.selectExpr(*BLOCK_KEYS, "pos + 1 AS pos", "col.*")


CONSENSUS_UPDATE_SQL = """
SELECT shard_id, label, pos, x, relaxed - merged AS u, merged AS z
FROM (
    SELECT *, 1.4 * x - 0.4 * z + u AS relaxed,
        sum(relaxed) OVER (PARTITION BY pos) / (1 + count(*) OVER (PARTITION BY pos)) AS merged
    FROM (
        SELECT shard_id, label, generate_subscripts(x, 1)::INT AS pos,
            unnest(x) AS x, unnest(u) AS u, unnest(z) AS z
        FROM block_states
    )
)
"""


def admm_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute residuals and check convergence after one consensus update, for each matrix norm."""
    states = _read_block_states(spark, data_dir)
    update = Consensus.of(
        states, consensus.get_saved_consensus(states, _MODEL_DIM), DEFAULT_SETTINGS
    )
    return create_local_df(
        spark,
        [(norm, update.n_blocks, *update.residuals(norm)) for norm in consensus.NORMS],
        "norm string, n_blocks bigint, r_norm double, s_norm double, "
        "eps_pri double, eps_dual double, converged boolean",
    )


def average_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of the saved block models, which is the output of consensus training."""
    return consensus.average_model(_read_block_states(spark, data_dir))


AVERAGE_MODEL_SQL = f"""
SELECT pos::INT AS pos, if(pos = {_MODEL_DIM}, 'bias', 'weight') AS kind, avg(x[pos]) AS value,
    count(*) AS n_blocks
FROM block_states, range(1, {_MODEL_DIM + 1}) positions(pos) GROUP BY ALL
"""


def admm_training_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train from zero to convergence with adaptive rho; return objective, residual and tolerance history."""
    points = load_labelled_points(spark, data_dir)
    return admm.fit_svm_admm(points, N_POINT_FEATURES, balance_rho=True).history


def admm_resume_training(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run ten more iterations from the saved states, stopping and resuming after five; return the trace."""
    output = output or new_folder(spark, "admm-run")
    points = load_labelled_points(spark, data_dir)
    init_admm_run(
        _read_block_states(spark, data_dir),
        output,
        n_features=N_POINT_FEATURES,
        iterations=10,
    )
    resume_admm_run(points, output, stop_after=5)
    return resume_admm_run(points, output)


def admm_rho_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first five iterations for each of three rho values, to tune rho before a long run."""
    return admm.sweep_rho(
        load_labelled_points(spark, data_dir), N_POINT_FEATURES, [1.0, 10.0, 100.0], 5
    )
