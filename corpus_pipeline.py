"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages but the last preserve their input
columns, whatever their names; the last returns the sequence chunks with their token ids. Each
document's text must fit in a worker's memory. Empty input produces empty output in every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmargin.llm import decontamination, jaccard, line_dedup, packing, toxicity
from rankmargin.llm.encoding import vocabulary_file
from rankmargin.llm.layout import bucket_count, write_bucketed
from rankmargin.llm.queries import TOXICITY_TASK, VOCABULARY_FILE
from rankmargin.llm.tables import read_table
from rankmargin.plans.sizing import over_all_cores
from rankmargin.plans.workspace import new_folder
from rankmargin.sources.tables import write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a neural classifier trained on the ``labels`` table.

    Each row is scored by its most toxic passage, regardless of length or id, so duplicate rows get
    the same result. Null text is treated as empty. If there are no toxic training examples, all
    rows are kept.
    """
    model = toxicity.fit_toxicity(docs, TOXICITY_TASK.training_labels(spark, sf_dir))
    return toxicity.drop_toxic(over_all_cores(docs), model, TOXICITY_TASK.threshold)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in ten or more documents and recompute ``n_chars``.

    The first occurrence by id is kept; otherwise a heavily duplicated document would be erased
    along with its copies. No rows are dropped, and null and empty texts are unchanged. Duplicate
    rows are counted once and get the same result.
    """
    deduped_df = line_dedup.drop_repeated_lines(docs, min_docs=10, keep_first=True)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Null, empty and blank texts form one cluster. Rows that share an id are kept or dropped
    together, and rows with a null id are kept.
    """
    return jaccard.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table anywhere in their text.

    Null and empty texts never match. Rows that share an id are kept or dropped together, and rows
    with a null id are kept.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks and pack them into sequences of 2,048 tokens.

    A null or empty text yields only its end token, and a long text spans several sequences.
    Duplicate ids are packed once, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    return packing.pack_documents(
        docs, vocabulary_file(VOCABULARY_FILE), max_length=2048, end_id=1
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to the shared directory.

    The first output is bucketed by ``doc_id``, and later stages preserve that bucketing. Joins
    then shuffle only ids, and the full corpus is shuffled just once more, for packing.
    """
    output_dir = new_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    num_buckets = max(bucket_count(docs), spark.sparkContext.defaultParallelism)
    *filter_stages, (last_name, last_stage) = STAGES
    for index, (name, stage) in enumerate(filter_stages):
        filtered_df = stage(spark, docs, sf_dir)
        filtered_df = (
            filtered_df if index else filtered_df.repartition(num_buckets, "doc_id")
        )
        docs = write_bucketed(
            filtered_df, f"{output_dir}/{name}", "doc_id", num_buckets
        )
    return write_table(last_stage(spark, docs, sf_dir), f"{output_dir}/{last_name}")
