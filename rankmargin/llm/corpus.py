"""Steps that the text operators share: selecting documents and labels, and feeding tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rankmargin.kernels.arrays import find_runs, to_vector
from rankmargin.plans.sizing import broadcast_if_small, limit_batches
from rankmargin.plans.workspace import checkpoint_with_count

# Text handled at once. The arrays derived from it then stay in the processor's cache.
SLICE_BYTES = 2**19

# Spark's own limit is 64 MB, and the JVM and the worker each hold several batches at a time.
BATCH_BYTES = 2**22

Batches = Iterable[pa.RecordBatch]
T = TypeVar("T")


def sanitize_text(column: str) -> Column:
    """The text, with null read as empty and bytes that are not UTF-8 as replacement characters."""
    return F.expr(f"make_valid_utf8(coalesce({column}, '')) AS {column}")


def select_texts(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and the readable ``text``."""
    return docs.select(F.expr("bigint(doc_id) AS doc_id"), sanitize_text("text"))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Like ``texts_of``, but rows that share an id become one, with the greatest of their texts.

    Rows without an id become one per distinct text. Only the texts of repeated ids are shuffled.
    """
    texts = select_texts(docs)
    counts = texts.groupBy(F.col("doc_id").alias("repeated")).count()
    repeated, size = checkpoint_with_count(counts.where("count > 1").select("repeated"))
    if not size:
        return texts
    repeated = broadcast_if_small(repeated, size, 1)
    is_repeat = F.expr("doc_id <=> repeated")
    merged = (
        texts.join(repeated, is_repeat, "left_semi")
        .groupBy("doc_id", F.expr("if(doc_id IS NULL, sha2(text, 256), '')"))
        .agg(F.max("text").alias("text"))
    )
    return texts.join(repeated, is_repeat, "left_anti").union(
        merged.select("doc_id", "text")
    )


def exclude_ids(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """The rows, with all their columns, whose ``doc_id`` is null or not among the unwanted."""
    ids, count = checkpoint_with_count(
        unwanted.select(F.col("doc_id").alias("unwanted"))
    )
    return docs.join(
        broadcast_if_small(ids, count, 1), docs.doc_id == ids.unwanted, "left_anti"
    )


def binary_labels(labels: DataFrame) -> DataFrame:
    """One ``label`` of 0 or 1 per ``doc_id``, without other values and ids marked both ways."""
    return (
        labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("int(min(label)) AS lowest"), F.expr("int(max(label)) AS highest"))
        .where("lowest = highest")
        .selectExpr("doc_id", "lowest AS label")
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limits the session's Arrow batches to a few megabytes, unless the user has set a limit."""
    limit_batches(spark, BATCH_BYTES)


def cache_per_worker(
    spark: SparkSession, build: Callable[..., T], *data: Any
) -> Callable[[], T]:
    """A function for tasks that returns ``build(*data)``, which a worker keeps between tasks."""
    shared = spark.sparkContext.broadcast({"data": data})

    def built() -> T:
        if "built" not in shared.value:
            shared.value["built"] = build(*shared.value["data"])
        return shared.value["built"]

    return built


def map_batches(
    rows: DataFrame, transform: Callable[[Batches], Iterable[dict]], schema: str
) -> DataFrame:
    """``mapInArrow`` for a function that yields dictionaries of arrays or lists."""
    limit_arrow_batch_size(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def as_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in transform(batches):
            yield from pa.table(columns, arrow_schema).to_batches()

    as_batches.__name__ = transform.__name__
    return rows.mapInArrow(as_batches, schema)


def slice_by_bytes(
    batches: Batches, column: str = "text", most_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cuts batches into runs of whole rows that exceed ``most_bytes`` by one row at most."""
    for batch in batches:
        sizes = (
            to_vector(pc.binary_length(batch[column]).fill_null(0)).astype(np.int64) + 1
        )
        for start, count in zip(*find_runs((np.cumsum(sizes) - sizes) // most_bytes)):
            yield batch.slice(start, count)


def rebatch_by_group(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Recuts batches that are sorted by ``key`` so that no group is split between two of them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = to_vector(batch[key])
        continued = np.count_nonzero(keys == held[0][key][0].as_py()) if held else 0
        last_start = int(np.searchsorted(keys, keys[-1]))
        if held and continued < len(keys):
            yield pa.concat_batches([*held, batch.slice(0, continued)])
            held = []
        if continued < last_start:
            yield batch.slice(continued, last_start - continued)
        held.append(batch.slice(last_start))
    if held:
        yield pa.concat_batches(held)
