"""Distributed SVM training for any number of groups that are each too large for one task.

Each group's rows are split into cached pieces, and its solver state (``search``) is one row of a
DataFrame. In each pass, every active solver sends an evaluation request (``trial``) to its pieces
and takes a step using their merged partial results. The slowest group to converge determines the
number of passes, and only the count of active groups is collected to the driver. The final solver
state is returned so that the group's next fit can warm-start from it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rankmargin.functions.hashing import hash_bucket
from rankmargin.operators.svm.margin_band import BandSearch
from rankmargin.operators.svm.packed_rows import NUMBERS_PER_TASK, pack_into_chunks
from rankmargin.operators.svm.working_set import WorkingSetSearch
from rankmargin.plans.sizing import task_count
from rankmargin.plans.workspace import cached, checkpoint, checkpoint_with

NUMBERS_PER_PIECE = 500_000

_SEARCH_SCHEMA = pa.schema(
    {
        "tag": pa.int64(),
        "pieces": pa.int64(),
        "search": pa.binary(),
        "trial": pa.binary(),
        "x": pa.list_(pa.float64()),
        "hinge": pa.float64(),
    }
)
_REPORT_SCHEMA = pa.schema(
    {"tag": pa.int64(), "piece": pa.int64(), "content": pa.binary()}
)


@dataclass(frozen=True)
class LargeGroups:
    """Cached row chunks, each labelled with its group's ``tag``, its ``piece`` and its ``bin``."""

    chunks: DataFrame
    width: int
    bins: int

    def fit(self, centers: DataFrame, rho: float, tolerance: float) -> DataFrame:
        """Return the minimizer ``x`` and its ``hinge`` loss for each group.

        ``centers`` has ``tag``, ``n_rows``, ``center`` and ``search``, which is the previous
        solver state or null. In the result, ``search`` holds the updated state.
        """

        def init_searches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tag, pieces, center, previous_state in _iter_rows(batches):
                if previous_state:
                    search = cloudpickle.loads(previous_state).resumed(
                        np.array(center), rho
                    )
                else:
                    search = WorkingSetSearch(np.array(center), rho, tolerance)
                yield _serialize_search(tag, pieces, search)

        def advance_searches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tag, rows in groupby(_iter_rows(batches), itemgetter(0)):
                _, pieces, state = next(rows)
                search = cloudpickle.loads(state)
                search.advance(
                    search.trial().merge(cloudpickle.loads(row[2]) for row in rows)
                )
                if isinstance(search, WorkingSetSearch) and search.is_hopeless:
                    search = BandSearch(search.center, rho, tolerance)
                yield _serialize_search(tag, pieces, search)

        inputs = centers.selectExpr(
            "tag", f"{_pieces(self.width)} AS pieces", "center", "search"
        )
        inputs = inputs.repartition(self.bins, "tag")
        searches = inputs.mapInArrow(init_searches, from_arrow_schema(_SEARCH_SCHEMA))
        n_active = True
        finished = searches.limit(0)
        while n_active:
            active = searches.where("trial IS NOT NULL")
            # The solver state row has a null piece, so it sorts before the group's partial results.
            updated = (
                active.selectExpr("tag", "pieces", "search AS content")
                .unionByName(self._reports(active), allowMissingColumns=True)
                .repartition(self.bins, "tag")
                .sortWithinPartitions("tag", "piece")
                .drop("piece")
                .mapInArrow(advance_searches, from_arrow_schema(_SEARCH_SCHEMA))
            )
            searches, metrics = checkpoint_with(
                updated.union(finished), trials=F.count("trial")
            )
            finished = searches.where("trial IS NULL").coalesce(self.bins)
            n_active = metrics["trials"]
        return searches.select("tag", "x", "hinge", "search")

    def _reports(self, searches: DataFrame) -> DataFrame:
        width = self.width

        def evaluate_trials(chunks: pa.Table, trials: pa.Table) -> pa.Table:
            trials_by_piece = {
                (tag, piece): trial
                for tag, piece, trial, _ in _iter_rows(trials.to_batches())
            }
            reports = []
            for (tag, piece), piece_chunks in groupby(
                _iter_rows(chunks.to_batches()), itemgetter(0, 1)
            ):
                if trial := trials_by_piece.get((tag, piece)):
                    # Sort the chunks so that row order is deterministic if the piece is recomputed.
                    rows = np.frombuffer(
                        b"".join(sorted(chunk[2] for chunk in piece_chunks))
                    )
                    report = cloudpickle.loads(trial).on(rows.reshape(-1, width), piece)
                    content = cloudpickle.dumps(report)
                    reports.append({"tag": tag, "piece": piece, "content": content})
            return pa.Table.from_pylist(reports, _REPORT_SCHEMA)

        trials = searches.selectExpr(
            "tag", "explode(sequence(0, pieces - 1)) AS piece", "trial"
        )
        cogrouped = self.chunks.groupBy("bin").cogroup(
            _repartition_by_bin(trials, self.bins).groupBy("bin")
        )
        return cogrouped.applyInArrow(
            evaluate_trials, from_arrow_schema(_REPORT_SCHEMA)
        )


@contextmanager
def large_groups(design: DataFrame, width: int, n_rows: int) -> Iterator[LargeGroups]:
    """Partition and cache ``n_rows`` rows of ``a``, each with its group's ``tag`` and ``n_rows``."""
    n_bins = task_count(design.sparkSession, n_rows, NUMBERS_PER_TASK // (4 * width))
    chunks = pack_into_chunks(
        design.selectExpr("tag", f"{_pieces(width)} AS pieces", "a"), width
    )
    salted = chunks.selectExpr(
        "tag", "pmod(hash(monotonically_increasing_id()), pieces) AS piece", "numbers"
    )
    # Checkpoint first: monotonically_increasing_id() can change when a task is retried.
    partitioned = _repartition_by_bin(checkpoint(salted), n_bins).sortWithinPartitions(
        "bin", "tag", "piece"
    )
    with cached(partitioned) as partitioned:
        yield LargeGroups(partitioned, width, n_bins)


def _pieces(width: int) -> str:
    return f"ceil(n_rows * {width} / {NUMBERS_PER_PIECE})"


def _repartition_by_bin(pieces: DataFrame, n_bins: int) -> DataFrame:
    bin_id = F.pmod(hash_bucket(0, n_bins, "tag") + F.col("piece"), n_bins).cast("int")
    return pieces.withColumn("bin", bin_id).repartitionById(n_bins, "bin")


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)


def _serialize_search(
    tag: int, pieces: int, search: WorkingSetSearch | BandSearch
) -> pa.RecordBatch:
    row = {"tag": tag, "pieces": pieces, "x": search.x, "hinge": search.hinge}
    if not search.is_done:
        row["trial"] = cloudpickle.dumps(search.trial())
    return pa.RecordBatch.from_pylist(
        [row | {"search": cloudpickle.dumps(search)}], _SEARCH_SCHEMA
    )
