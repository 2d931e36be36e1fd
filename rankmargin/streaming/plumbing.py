"""File stream sources with explicit schemas, and an exactly-once sink with event deduplication."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass, field
from typing import Any, ClassVar, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rankmargin.plans.frames import isin_numbers
from rankmargin.plans.workspace import checkpoint, checkpoint_with, scratch, setting
from rankmargin.sources.incremental import IncrementalTables, MergeFunction
from rankmargin.sources.tables import SCHEMAS

DAYS_PER_PARTITION = 7

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


def stream_table(
    spark: SparkSession, path: str, name: str, **options: str
) -> DataFrame:
    """Stream a standard table from Parquet files under ``path``, including subdirectories."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        recursiveFileLookup=True, **options
    )
    return reader.parquet(path)


def stream_lines(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Stream ``file_name`` and ``line`` from text files under ``path``, including subdirectories."""
    reader = spark.readStream.schema("line string").options(
        recursiveFileLookup=True, **options
    )
    return reader.text(path).select("_metadata.file_name", "line")


class DeduplicationKey(NamedTuple):
    """The event ID column, and a timestamp column that is identical across duplicates."""

    key: str
    time: str


@dataclass(frozen=True)
class BatchChanges:
    """The rows a batch appends to each table, and the metadata to commit for the next batch."""

    tables: dict[str, DataFrame]
    facts: dict[str, Any] = field(default_factory=dict)


class MicroBatchJob(ABC):
    """Base class for streaming jobs that commit each micro-batch to incremental tables by batch ID.

    Spark replays an in-flight batch after a restart. It is skipped if it was already committed.

    Setting ``identity`` enables event deduplication. Duplicates can arrive arbitrarily late, which
    rules out a watermark, so processed keys are stored in an extra table in the same commit. Each
    batch is deduplicated before any other shuffle and checked only against keys from the same days.
    """

    identity: ClassVar[DeduplicationKey | None] = None

    def __init__(
        self, spark: SparkSession, output: str, **merge_functions: MergeFunction
    ):
        self.spark, self.output = spark, output
        self.tables = IncrementalTables(spark, f"{output}/tables", **merge_functions)
        self.tables.partitioning["seen"] = F.expr(f"floor(day / {DAYS_PER_PARTITION})")

    def start(self, *streams: DataFrame, available_now: bool = False) -> StreamingQuery:
        """Start the query, or resume it from the checkpoint at ``<output>/progress``.

        With ``available_now``, it processes all available data and stops, which suits scheduled runs.
        """
        writer = self.prepare(*streams).writeStream.foreachBatch(self._on_batch)
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start(checkpointLocation=f"{self.output}/progress")

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's stateless transformations, such as parsing, filtering and scoring."""

    @abstractmethod
    def process(self, batch: DataFrame, number: int) -> BatchChanges:
        """Return the table changes for a prepared batch. Checkpoints last only for that batch."""

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.tables.has(batch_id):
            return
        session = batch.sparkSession
        # Streaming queries disable AQE, but the joins in a batch need it to handle skewed keys.
        with setting(
            session, _AQE_ENABLED_KEY, self.spark.conf.get(_AQE_ENABLED_KEY)
        ), scratch(session):
            dedup_tables = {}
            if self.identity:
                batch, dedup_tables["seen"] = self._new_events(batch, *self.identity)
            changes = self.process(batch, batch_id)
            self.tables.add(batch_id, changes.tables | dedup_tables, **changes.facts)

    def _new_events(
        self, batch: DataFrame, key_col: str, time_col: str
    ) -> tuple[DataFrame, DataFrame]:
        """Deduplicate a batch. Return its checkpointed new events and their keys for ``seen``."""
        day = F.expr(f"coalesce(unix_date(date({time_col})), 0)").alias("day")
        events, metrics = checkpoint_with(
            batch.dropDuplicates([key_col]), days=F.collect_set(day)
        )
        if self.tables.exists("seen"):
            partitions = {day // DAYS_PER_PARTITION for day in metrics["days"]}
            seen_keys = self.tables.read("seen", parts=partitions).filter(
                isin_numbers("day", metrics["days"])
            )
            events = checkpoint(events.join(seen_keys, key_col, "left_anti"))
        return events, events.select(key_col, day).sortWithinPartitions("day")
