"""Pack rows into dense, cached chunks for solvers that make many passes over the data."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmargin.kernels.arrays import from_binary, find_runs, to_matrix, to_vector
from rankmargin.operators.svm.points import signed_design
from rankmargin.plans.reduce import sum_over_batches
from rankmargin.plans.sizing import task_count
from rankmargin.plans.workspace import cached, checkpoint_with

ROWS_PER_CHUNK = 2048
NUMBERS_PER_CHUNK = 2**18
NUMBERS_PER_TASK = 16_000_000


class Chunk(NamedTuple):
    """A dense matrix of rows that share the same ``tag``."""

    tag: int
    rows: np.ndarray


def chunks_of(batch: pa.RecordBatch, width: int) -> Iterator[Chunk]:
    for tag, packed_values in zip(batch["tag"], batch["numbers"]):
        yield Chunk(tag.as_py(), from_binary(packed_values).reshape(-1, width))


@dataclass(frozen=True)
class PackedRows:
    """A ``count`` by ``width`` matrix, persisted as a DataFrame of chunks in ``tasks`` partitions.

    Rows derived from a more compact form are stored in that form, with a custom ``unpack``.
    """

    chunks: DataFrame
    count: int
    width: int
    tasks: int
    unpack: Callable[[pa.RecordBatch, int], Iterator[Chunk]] = chunks_of

    def total(
        self, shape: tuple[int, ...], accumulate: Callable[[np.ndarray, Chunk], None]
    ) -> np.ndarray:
        """Aggregate all chunks with ``accumulate(total, chunk)`` in one pass, without a shuffle."""
        width, unpack = self.width, self.unpack

        def accumulate_batch(total: np.ndarray, batch: pa.RecordBatch) -> None:
            for chunk in unpack(batch, width):
                accumulate(total, chunk)

        return sum_over_batches(self.chunks, shape, accumulate_batch, self.tasks)


@contextmanager
def packed_rows(design: DataFrame, width: int, tag: str) -> Iterator[PackedRows]:
    """Pack column ``a`` into cached chunks, partitioned evenly regardless of tag skew."""
    chunks, metrics = checkpoint_with(
        pack_into_chunks(design.selectExpr(f"bigint({tag}) AS tag", "a"), width),
        size=F.expr("coalesce(sum(length(numbers)), 0)"),
    )
    n_rows = metrics["size"] // (8 * width)
    n_tasks = task_count(design.sparkSession, n_rows, NUMBERS_PER_TASK // width)
    with cached(chunks.repartition(n_tasks)) as chunks:
        yield PackedRows(chunks, n_rows, width, n_tasks)


def pack_points(
    points: DataFrame, n_features: int, tag: str = "0"
) -> AbstractContextManager[PackedRows]:
    """Pack the points' signed design matrix. ``tag`` is a SQL expression on non-feature columns."""
    return packed_rows(signed_design(points, n_features), n_features + 1, tag)


def pack_into_chunks(tagged_df: DataFrame, width: int) -> DataFrame:
    """Pack ``a`` into the binary column ``numbers``, with up to a few thousand rows per chunk.

    Rows that share a ``tag`` must also have the same values in every column other than ``a``.
    """
    max_chunk_rows = max(1, min(ROWS_PER_CHUNK, NUMBERS_PER_CHUNK // width))

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("tag")
            tags, rows = to_vector(batch["tag"]), to_matrix(batch["a"], width)
            offsets = np.union1d(
                find_runs(tags)[0], np.arange(0, len(tags), max_chunk_rows)
            )
            packed_values = pa.array(
                [chunk.tobytes() for chunk in np.split(rows, offsets[1:])]
            )
            yield batch.drop_columns("a").take(offsets).append_column(
                "numbers", packed_values
            )

    return tagged_df.mapInArrow(
        pack_batches, f"{tagged_df.drop('a').schema.toDDL()}, numbers binary"
    )
