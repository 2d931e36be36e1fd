"""Storage for intermediate results, including checkpoints that survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rankmargin.plans.sizing import CountedTable
from rankmargin.sources.filesystem import HadoopDirectory

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# The local property holding a thread's innermost ``scratch`` scope id, and each scope's checkpoints.
_SCRATCH = "rankmargin.scratch"
_checkpoints_by_scope: dict[str, list[str]] = {}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to a temp one."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rankmargin-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame in the shared directory and truncate its lineage."""
    shared_dir = get_shared_dir(rows.sparkSession)
    sc = rows.sparkSession.sparkContext
    if shared_dir.split("://")[-1] not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(shared_dir)
    checkpointed = rows.checkpoint()
    if (
        _checkpoints_by_scope
        and (scope_id := sc.getLocalProperty(_SCRATCH)) in _checkpoints_by_scope
    ):
        _checkpoints_by_scope[scope_id].append(_get_checkpoint_path(checkpointed))
    return checkpointed


def checkpoint_with(
    rows: DataFrame, **figures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint the DataFrame and return it with aggregate metrics observed during the write."""
    observation = Observation()
    observed = rows.observe(
        observation, *(value.alias(name) for name, value in figures.items())
    )
    return checkpoint(observed), observation.get


def checkpoint_with_count(rows: DataFrame) -> CountedTable:
    checkpointed, metrics = checkpoint_with(rows, rows_written=F.count("*"))
    return CountedTable(checkpointed, metrics["rows_written"])


def delete_checkpoint(checkpointed: DataFrame) -> None:
    """Delete the files of a checkpoint that the caller created and that is no longer in use.

    Spark removes them only after garbage collection, so a loop can accumulate many copies.
    """
    HadoopDirectory(
        checkpointed.sparkSession, _get_checkpoint_path(checkpointed)
    ).remove()


def _get_checkpoint_path(checkpointed: DataFrame) -> str:
    return checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each action's shuffle files as soon as it ends."""
    return setting(spark, SHUFFLE_CLEANUP_CONF, "true")


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Open a scope that cleans up shuffle files eagerly and deletes its checkpoints on exit.

    Results needed after the scope ends must be collected or written to a table.
    """
    sc = spark.sparkContext
    scope_id = uuid.uuid4().hex
    outer_scope_id, _checkpoints_by_scope[scope_id] = sc.getLocalProperty(_SCRATCH), []
    sc.setLocalProperty(_SCRATCH, scope_id)
    try:
        with eager_shuffle_cleanup(spark):
            yield
    finally:
        sc.setLocalProperty(_SCRATCH, outer_scope_id)
        for path in _checkpoints_by_scope.pop(scope_id):
            HadoopDirectory(spark, path).remove()


def is_cached(rows: DataFrame) -> bool:
    return rows.storageLevel.useMemory or rows.storageLevel.useDisk


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of a ``with`` block, unless it is already cached."""
    if is_cached(rows):
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
