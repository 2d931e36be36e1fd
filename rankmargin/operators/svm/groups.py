"""Fit one linear SVM per group, for any number of groups of any size.

Small groups are hash-partitioned into bins, and each task solves all groups in a bin together.
Groups too large for one task stay distributed and are solved iteratively by ``large_groups``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmargin.functions.hashing import hash_bucket
from rankmargin.functions.vectors import euclidean_distance
from rankmargin.kernels.arrays import to_list_array, to_matrix, to_vector
from rankmargin.kernels.hinge import fit_groups
from rankmargin.operators.svm.large_groups import LargeGroups, large_groups
from rankmargin.operators.svm.packed_rows import chunks_of
from rankmargin.plans.reduce import sum_over_batches
from rankmargin.plans.sizing import broadcast_if_small, task_count
from rankmargin.plans.workspace import cached, checkpoint_with

NUMBERS_PER_BIN = 2_000_000
# Groups with more values (rows * width) than this use the distributed solver.
NUMBERS_PER_GROUP = 2_000_000

# Relative tolerance on each group's objective, regardless of group size.
TOLERANCE = 1e-8


@dataclass(frozen=True)
class GroupedDesign:
    """A design matrix partitioned by group and cached for repeated fits.

    ``groups`` has one row per group: the keys, ``n_rows``, ``n_positive``, and a ``tag`` if large.
    Fitting stores each large group's solver state in ``search``. Pass it to the next fit as a warm
    start to skip most passes over the data.
    """

    keys: Sequence[str]
    width: int
    groups: DataFrame
    n_groups: int
    binned: DataFrame
    bins: int
    large: LargeGroups | None

    def fit(self, centers: DataFrame, rho: float) -> DataFrame:
        """Minimize each group's hinge loss plus ``rho * |x - center|^2 / 2``.

        ``centers`` is ``groups`` with a ``center`` column and any extra columns. The result
        replaces ``center`` with ``x``, ``hinge`` and ``objective``. Only these per-group rows are
        shuffled, never the design matrix.
        """
        if not rho > 0:
            raise ValueError(f"Rho must be above 0, not {rho}")
        passthrough_ddl = ", ".join(
            f"{name} {dtype}" for name, dtype in centers.dtypes if name != "center"
        )
        schema = f"{passthrough_ddl}, x array<double>, hinge double, objective double"
        sort_keys = [(key, "ascending") for key in self.keys]
        width = self.width

        def fit_bin(rows: pa.Table, groups: pa.Table) -> pa.Table:
            groups = groups.drop_columns("bin").sort_by(sort_keys)
            design = to_matrix(rows.sort_by(sort_keys)["a"], width)
            counts = to_vector(groups["n_rows"])
            center_matrix = to_matrix(groups["center"], width)
            return _append_model_columns(
                groups, *fit_groups(design, counts, center_matrix, rho), rho
            )

        # Re-alias the columns so that Spark can distinguish these keys from the design's keys.
        small_centers = centers.filter("tag IS NULL").toDF(*centers.columns)
        small_centers = _repartition_by_bin(
            small_centers, self.keys, self.bins
        ).groupBy("bin")
        small_fits = (
            self.binned.groupBy("bin")
            .cogroup(small_centers)
            .applyInArrow(fit_bin, schema)
        )
        if not self.large:
            return small_fits
        large_centers = centers.filter("tag IS NOT NULL")
        models = self.large.fit(large_centers, rho, TOLERANCE / 10)
        # Union and aggregate: a join would square the size estimate a checkpoint inherits on every fit.
        combined = large_centers.drop("search").unionByName(
            models, allowMissingColumns=True
        )
        large_fits = combined.groupBy("tag").agg(
            *(F.max(c).alias(c) for c in combined.columns if c != "tag")
        )
        objective = F.col("hinge") + rho * euclidean_distance("x", "center") ** 2 / 2
        return small_fits.unionByName(
            large_fits.withColumn("objective", objective).drop("center")
        )

    def hinge(self, model: np.ndarray) -> float:
        """Return the total hinge loss of one model over all rows."""
        width = self.width

        def add_batch_loss(total: np.ndarray, batch: pa.RecordBatch) -> None:
            total += np.maximum(to_matrix(batch["a"], width) @ model + 1, 0).sum()

        def add_chunk_losses(total: np.ndarray, batch: pa.RecordBatch) -> None:
            for chunk in chunks_of(batch, width):
                total += np.maximum(chunk.rows @ model + 1, 0).sum()

        total = sum_over_batches(
            self.binned.select("a"), (1,), add_batch_loss, self.bins
        )
        if self.large:
            total += sum_over_batches(
                self.large.chunks, (1,), add_chunk_losses, self.large.bins
            )
        return total.item()


@contextmanager
def grouped_design(
    design: DataFrame, keys: Sequence[str], width: int
) -> Iterator[GroupedDesign]:
    """Partition and cache rows with non-null ``keys``, a ``label`` and ``width`` values in ``a``."""
    max_group_rows = NUMBERS_PER_GROUP // width
    groups, metrics = checkpoint_with(
        design.groupBy(*keys)
        .agg(F.expr("count(*) AS n_rows"), F.expr("count_if(label = 1) AS n_positive"))
        .withColumn(
            "tag",
            F.expr(
                f"if(n_rows > {max_group_rows}, monotonically_increasing_id(), NULL)"
            ),
        )
        .withColumn("search", F.expr("binary(NULL)")),
        n_groups=F.count("*"),
        n_large=F.count("tag"),
        large_rows=F.expr("sum(nvl2(tag, n_rows, 0))"),
        binned_rows=F.expr("coalesce(sum(if(tag IS NULL, n_rows, 0)), 0)"),
    )
    n_large = metrics["n_large"]
    n_bins = task_count(
        design.sparkSession, metrics["binned_rows"], NUMBERS_PER_BIN // width
    )
    rows, large = design.select(*keys, "a"), None
    with ExitStack() as stack:
        if n_large:
            tags = groups.filter("tag IS NOT NULL").select(*keys, "tag", "n_rows")
            tags = broadcast_if_small(tags, n_large, len(keys) + 2)
            tagged = rows.join(tags, list(keys))
            large = stack.enter_context(
                large_groups(tagged, width, metrics["large_rows"])
            )
            rows = rows.join(tags, list(keys), "left_anti")
        binned = stack.enter_context(
            cached(_repartition_by_bin(rows, keys, n_bins).sortWithinPartitions("bin"))
        )
        yield GroupedDesign(
            keys, width, groups, metrics["n_groups"], binned, n_bins, large
        )


def _repartition_by_bin(rows: DataFrame, keys: Sequence[str], n_bins: int) -> DataFrame:
    return rows.withColumn("bin", hash_bucket(0, n_bins, *keys)).repartitionById(
        n_bins, "bin"
    )


def _append_model_columns(
    groups: pa.Table, models: np.ndarray, hinge: np.ndarray, rho: float
) -> pa.Table:
    delta = models - to_matrix(groups["center"], models.shape[1])
    return (
        groups.drop_columns("center")
        .append_column("x", to_list_array(models))
        .append_column("hinge", pa.array(hinge))
        .append_column(
            "objective", pa.array(hinge + rho * (delta * delta).sum(axis=1) / 2)
        )
    )
