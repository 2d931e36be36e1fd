"""Incremental tables with atomic, idempotent writes keyed by batch ID."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmargin.plans.frames import isin_numbers
from rankmargin.sources.versions import PARTITION_COLUMN, VersionedStore

# Number of directories at the same compaction level that are compacted into one.
COMPACTION_FAN_IN = 16

MergeFunction = Callable[[DataFrame], DataFrame]


def sum_by(*keys: str) -> MergeFunction:
    """Return a merge function that groups by ``keys`` and sums every other column."""

    def merge(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in df.columns if name not in keys)
        return df.groupBy(*keys).agg(*sums)

    return merge


def max_by_version(version_col: str, *keys: str) -> MergeFunction:
    """Return a merge function that keeps the row with the highest ``version_col`` per key."""

    def merge(df: DataFrame) -> DataFrame:
        value_struct = F.struct(*(name for name in df.columns if name not in keys))
        latest = F.max_by(value_struct, version_col).alias("largest")
        return df.groupBy(*keys).agg(latest).select(*keys, "largest.*")

    return merge


class IncrementalTables:
    """A set of named tables that each batch appends to atomically.

    A table with a merge function is merge-on-read: the function reduces all stored rows for a key
    to one, for example by summing them or keeping the latest. An upsert then writes only the
    batch's rows, regardless of table size. Rows are merged on read and during compaction.

    A table listed in ``partitioning`` is partitioned by that expression, so reads of specific
    partitions skip the files of all others.
    """

    def __init__(
        self, spark: SparkSession, root: str, **merge_functions: MergeFunction
    ):
        self._folder = VersionedStore(spark, root)
        self._merge = merge_functions
        self.partitioning: dict[str, Column] = {}

    def facts(self) -> dict[str, Any]:
        """Return the metadata of the latest commit, or an empty dict if there is none."""
        version = self._folder.latest()
        return version.facts if version else {}

    def has(self, batch_id: int) -> bool:
        return any(
            first <= batch_id <= last for first, last in self.facts().get("batches", [])
        )

    def exists(self, name: str) -> bool:
        return name in self.facts().get("additions", {})

    def read(
        self,
        name: str,
        only: DataFrame | None = None,
        parts: Collection[int] | None = None,
    ) -> DataFrame:
        """Read a table, optionally filtered to partitions ``parts`` or to the keys in ``only``."""
        version = self._folder.latest()
        if version is None:
            raise FileNotFoundError(f"No batch has been added to {self._folder.root}")
        df = self._folder.read(version.tables[name])
        if only is not None and name in self.partitioning:
            parts = only.select(F.collect_set(self.partitioning[name])).first()[0]
        if parts is not None:
            df = df.filter(isin_numbers(PARTITION_COLUMN, parts))
        if only is not None:
            df = df.join(only, only.columns, "left_semi")
        return self._merged(name, df.drop(PARTITION_COLUMN))

    def add(self, batch_id: int, tables: dict[str, DataFrame], **facts: Any) -> bool:
        """Commit a batch's rows. Return False without writing if it is already committed."""
        if self.has(batch_id):
            return False
        previous = self._folder.latest()
        stored_tables, metadata = (
            (previous.tables, previous.facts) if previous else ({}, {})
        )
        append_counts = Counter(metadata.get("additions")) + Counter(tables.keys())
        retained_dirs, to_write = {}, dict(tables)
        for name in tables.keys() & stored_tables.keys():
            dirs = stored_tables[name].folders
            n_retained = len(dirs) - _count_dirs_to_compact(append_counts[name])
            retained_dirs[name] = dirs[:n_retained]
            if dirs[n_retained:]:
                to_compact = self._folder.read(
                    stored_tables[name]._replace(folders=dirs[n_retained:])
                )
                to_write[name] = self._merged(
                    name, to_compact.drop(PARTITION_COLUMN).unionByName(tables[name])
                )
        for name in to_write.keys() & self.partitioning.keys():
            to_write[name] = to_write[name].withColumn(
                PARTITION_COLUMN, self.partitioning[name]
            )
        written_tables = {
            name: files._replace(folders=retained_dirs.get(name, []) + files.folders)
            for name, files in self._folder.write(**to_write).items()
        }
        facts |= {
            "batches": _add_to_ranges(metadata.get("batches", []), batch_id),
            "additions": append_counts,
        }
        self._folder.commit(previous, stored_tables | written_tables, **facts)
        return True

    def _merged(self, name: str, df: DataFrame) -> DataFrame:
        return self._merge[name](df) if name in self._merge else df


def _count_dirs_to_compact(append_count: int) -> int:
    """Return how many of a table's newest directories to compact with its n-th append.

    Compaction is tiered and cascades like carries in a base-``COMPACTION_FAN_IN`` counter, so each
    row is rewritten O(log n) times.
    """
    quotient, remainder = divmod(append_count, COMPACTION_FAN_IN)
    return 0 if remainder else COMPACTION_FAN_IN - 1 + _count_dirs_to_compact(quotient)


def _add_to_ranges(ranges: list[list[int]], value: int) -> list[list[int]]:
    """Add a value to a list of inclusive ``[first, last]`` ranges, merging adjacent ranges."""
    merged: list[list[int]] = []
    for first, last in sorted([*ranges, [value, value]]):
        if merged and merged[-1][1] == first - 1:
            merged[-1][1] = last
        else:
            merged.append([first, last])
    return merged
