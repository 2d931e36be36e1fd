"""Small helpers for building DataFrames."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Sequence
from functools import reduce
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rankmargin.functions.hashing import hash_bucket


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a training history, that needs no Python worker to read."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def isin_numbers(column: str, numbers: Collection[int]) -> Column:
    """Build an ``isin`` predicate with a single JVM call instead of one per number."""
    return F.expr(
        f"{column} IN ({', '.join(map(str, numbers))})" if numbers else "false"
    )


def fail_on_invalid_rows(
    df: DataFrame, reason: Column, message: str, *detail_cols: str
) -> DataFrame:
    """Return the same rows with a lazy check that fails on the first non-null ``reason``.

    The ``%s`` placeholders in ``message`` are filled with the reason, then the ``detail_cols``.
    """
    error = F.raise_error(F.format_string(message, reason, *detail_cols))
    return df.where(F.when(reason.isNull(), True).otherwise(error))


def collect_in_pages(
    df: DataFrame, n_rows: int, key: str, page_size: int
) -> Iterator[pa.Table]:
    """Collect all ``n_rows`` rows in pages of about ``page_size``, by hashing their unique key."""
    n_pages = ceil(n_rows / page_size)
    for page in range(n_pages):
        yield df.where(hash_bucket(0, n_pages, key) == page).toArrow()


def union_for_arrow(*dfs: DataFrame) -> DataFrame:
    """Union by name, filling missing array and map columns with empty values and others with null.

    Spark's Arrow writer takes quadratic time on consecutive null arrays in a batch.
    """
    empty_exprs = {
        name: f"CAST({dtype.partition('<')[0]}() AS {dtype}) AS {name}"
        for df in dfs
        for name, dtype in df.dtypes
        if dtype.startswith(("array", "map"))
    }
    filled_dfs = (
        df.selectExpr(
            "*", *(expr for name, expr in empty_exprs.items() if name not in df.columns)
        )
        for df in dfs
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), filled_dfs
    )


def aggregate_after_skew_join(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a join's output by its join keys without disabling skew join optimization.

    Spark does not split skewed partitions if the next step reuses the join's partitioning. Grouping
    by a struct of the keys avoids that reuse and shuffles only partial aggregates.
    """
    grouped = df.groupBy(F.struct(*keys).alias("_keys")).agg(*aggregates)
    return grouped.select("_keys.*", *grouped.columns[1:])


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that they are evaluated only once per row.

    The optimizer inlines a projected expression into every filter and lambda that uses it, but
    does not inline the output of a generator.
    """
    generated = F.inline_outer(F.array(F.struct(*columns)))
    return df.withColumns(columns).select(*df.columns, generated)
