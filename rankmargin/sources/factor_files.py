"""Export item or user factors as Parquet or as a text matrix with one line per factor.

Each line of the text matrix has one value per id, so it may be too large for a single task. Lines
are therefore written in chunks, ``matrix/line_no=<line>/piece=<piece>/part-*``. Each chunk ends in a
comma, or in a newline if it ends its line, so concatenating the files in path order gives the matrix:

    cat W/matrix/*/*/part-* > W.txt

The ``ids`` Parquet table, stored alongside ``matrix``, maps each matrix column to its id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmargin.functions.vectors import entries
from rankmargin.plans.concurrency import run_in_parallel
from rankmargin.plans.windows import running_sum, with_running_aggregates
from rankmargin.plans.workspace import checkpoint_with_count
from rankmargin.sources.tables import PARQUET_OPTIONS

COLUMNS_PER_PIECE = 100_000


def write_factors(factors: DataFrame, path: str, layout: str = "parquet") -> None:
    """Write ``(id, factors)`` rows to a new path, as ``"parquet"`` or ``"factor_major"`` text."""
    if layout == "parquet":
        factors.write.options(**PARQUET_OPTIONS).parquet(path)
    elif layout == "factor_major":
        _write_matrix(factors.toDF("id", "factors"), path)
    else:
        raise ValueError(f"Unknown layout {layout!r}; use 'parquet' or 'factor_major'")


def read_factor_matrix(spark: SparkSession, path: str) -> DataFrame:
    """Read a text matrix as one ``(line_no, column_no, id, value)`` row per entry."""
    raw_text = spark.read.schema("text string").text(
        f"{path}/matrix", recursiveFileLookup=True
    )
    regexp_args = "_metadata.file_path, 'line_no=([0-9]+)/piece=([0-9]+)/[^/]+$'"
    chunks = raw_text.selectExpr(
        f"int(regexp_extract({regexp_args}, 1)) AS line_no",
        f"bigint(regexp_extract({regexp_args}, 2)) AS piece",
        "text",
    )
    values = chunks.select(
        "line_no", "piece", F.posexplode(F.expr("split(rtrim(',', text), ',')"))
    )
    ids_reader = spark.read.schema("column_no bigint, id bigint, piece bigint, pos int")
    return values.join(ids_reader.parquet(f"{path}/ids"), ["piece", "pos"]).selectExpr(
        "line_no", "column_no", "id", "double(col) AS value"
    )


def _write_matrix(factors: DataFrame, path: str) -> None:
    indexed_factors = with_running_aggregates(
        factors.withColumn("one", F.lit(1)), [], ["id"], column_no=running_sum("one")
    )
    columns, n_columns = checkpoint_with_count(
        indexed_factors.selectExpr(
            "column_no",
            "id",
            f"(column_no - 1) div {COLUMNS_PER_PIECE} AS piece",
            f"int((column_no - 1) % {COLUMNS_PER_PIECE}) AS pos",
            "factors",
        )
    )
    last_chunk_index = max(0, n_columns - 1) // COLUMNS_PER_PIECE

    def write_text() -> None:
        last_chunks = _pieces(columns.filter(f"piece = {last_chunk_index}"))
        last_chunks.write.partitionBy("line_no", "piece").text(f"{path}/matrix")
        if last_chunk_index:
            append_writer = _pieces(
                columns.filter(f"piece < {last_chunk_index}")
            ).write.mode("append")
            append_writer.partitionBy("line_no", "piece").text(
                f"{path}/matrix", lineSep=","
            )

    def write_ids() -> None:
        columns.drop("factors").write.parquet(f"{path}/ids")

    run_in_parallel(factors.sparkSession, write_text, write_ids)


def _pieces(columns: DataFrame) -> DataFrame:
    sorted_values_sql = "sort_array(collect_list(struct(column_no, value))).value"
    return (
        entries(columns, "factors", "piece", "column_no")
        .groupBy("pos", "piece")
        .agg(
            F.expr(
                f"array_join(CAST({sorted_values_sql} AS array<string>), ',') AS text"
            )
        )
        .selectExpr(
            "text",
            "format_string('%05d', pos) AS line_no",
            "format_string('%09d', piece) AS piece",
        )
    )
