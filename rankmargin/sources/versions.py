"""Versioned Parquet tables with atomic multi-table commits.

Data is always written to new directories and becomes visible only when a numbered JSON manifest
references it, so a job that fails at any point leaves the previous version intact.
"""

from __future__ import annotations

import json
import uuid
from functools import partial, reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rankmargin.plans.concurrency import run_in_parallel
from rankmargin.sources.filesystem import HadoopDirectory
from rankmargin.sources.tables import PARQUET_OPTIONS

# Tables that contain this column are partitioned by it.
PARTITION_COLUMN = "part"


class TableFiles(NamedTuple):
    """A table's JSON schema and its data directories, relative to the store root."""

    schema: dict[str, Any]
    folders: list[str]


class Version(NamedTuple):
    number: int
    tables: dict[str, TableFiles]
    facts: dict[str, Any]


class VersionedStore:
    """A single-writer store of named tables and commit metadata, with versions numbered from 1."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._log = HadoopDirectory(spark, f"{root}/versions")
        self._newest_seen = 0

    def latest(self) -> Version | None:
        stride = 1
        while stride:
            if self._log.exists(_version_file_name(self._newest_seen + stride)):
                self._newest_seen += stride
                stride *= 2
            else:
                stride //= 2
        return self.version(self._newest_seen) if self._newest_seen else None

    def version(self, number: int) -> Version:
        manifest = json.loads(self._log.read_text(_version_file_name(number)))
        tables = {
            name: TableFiles(*files) for name, files in manifest["tables"].items()
        }
        return Version(number, tables, manifest["facts"])

    def read(self, files: TableFiles) -> DataFrame:
        schema = StructType.fromJson(files.schema)
        paths = [f"{self.root}/{directory}" for directory in files.folders]
        if PARTITION_COLUMN not in schema.names:
            return self.spark.read.schema(schema).parquet(*paths)
        # Spark's partition discovery only supports one base path per read.
        dfs = (self.spark.read.schema(schema).parquet(path) for path in paths)
        return reduce(DataFrame.unionByName, dfs).select(schema.names)

    def write(self, **tables: DataFrame) -> dict[str, TableFiles]:
        """Stage tables in parallel. They are not visible to readers until committed."""
        write_tasks = (partial(self._write, name, df) for name, df in tables.items())
        return dict(zip(tables, run_in_parallel(self.spark, *write_tasks)))

    def commit(
        self, previous: Version | None, tables: dict[str, TableFiles], **facts: Any
    ) -> Version:
        """Commit the version after ``previous``. Fail if that version already exists."""
        number = previous.number + 1 if previous else 1
        self._log.publish_text(
            _version_file_name(number), json.dumps({"tables": tables, "facts": facts})
        )
        return Version(number, tables, facts)

    def _write(self, name: str, df: DataFrame) -> TableFiles:
        directory = f"{name}/{uuid.uuid4().hex}"
        partition_cols = [PARTITION_COLUMN] if PARTITION_COLUMN in df.columns else []
        writer = (
            df.hint("rebalance", PARTITION_COLUMN) if partition_cols else df
        ).write.partitionBy(partition_cols)
        writer.options(**PARQUET_OPTIONS).parquet(f"{self.root}/{directory}")
        return TableFiles(df.schema.jsonValue(), [directory])


def _version_file_name(number: int) -> str:
    return f"{number:09d}.json"
