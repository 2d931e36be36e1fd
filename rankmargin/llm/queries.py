"""Entry points that run each corpus operator with production settings, given ``(spark, data_dir)``."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmargin.llm import (
    alignment,
    byte_bpe,
    decontamination,
    html_text,
    jaccard,
    line_dedup,
    neighbours,
    packing,
    quality,
    token_counts,
    toxicity,
    warc,
)
from rankmargin.llm.encoding import vocabulary_file
from rankmargin.llm.tables import read_table
from rankmargin.plans.sizing import over_all_cores
from rankmargin.plans.workspace import new_folder

VOCABULARY_FILE = "word_bpe_49k.json"
BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
ALIGNED_VOCABULARY_FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"


class ClassificationTask(NamedTuple):
    """A classifier's target column in ``labels``, held-out fold and decision threshold."""

    label: str
    folds: int
    held_out_fold: int
    threshold: float

    def is_held_out(self) -> Column:
        return F.expr(f"crc32(string(doc_id)) % {self.folds} <=> {self.held_out_fold}")

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        labels = read_table(spark, data_dir, "labels").filter(~self.is_held_out())
        return labels.select("doc_id", F.col(self.label).alias("label"))

    def decisions(self, scores: DataFrame) -> DataFrame:
        predicted = (F.col("score") >= self.threshold).cast("int").alias("predicted")
        return scores.select(
            "doc_id", self.is_held_out().alias("held_out"), "score", predicted
        )


QUALITY_TASK = ClassificationTask("quality", folds=5, held_out_fold=0, threshold=0.3)
TOXICITY_TASK = ClassificationTask("toxic", folds=3, held_out_fold=1, threshold=0.7)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained with a fifth of the labels held out."""
    docs = _read_repartitioned(spark, data_dir, "documents")
    model = quality.fit_quality(docs, QUALITY_TASK.training_labels(spark, data_dir))
    return QUALITY_TASK.decisions(quality.score_quality(docs, model))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and match count at Jaccard similarity 0.8 on word 5-grams."""
    return jaccard.find_similarity_clusters(
        _read_repartitioned(spark, data_dir, "documents")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, using revisit records for duplicate payloads, and return the index."""
    archive_dir = new_folder(spark, "archives")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=0
    )
    records = warc.index_records(warc.read_archives(spark, archive_dir))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document length in tokens, report what that context limit retains and truncates."""
    docs = _read_repartitioned(spark, data_dir, "documents")
    histogram = token_counts.length_histogram(docs, vocabulary_file(VOCABULARY_FILE))
    return token_counts.length_profile(histogram)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    texts = html_text.extract_main_text(_read_repartitioned(spark, data_dir, "pages"))
    return texts.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark item, if any, each document contains verbatim or paraphrased."""
    docs = _read_repartitioned(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return decontamination.contamination_report(docs, leaks)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter("vec_id % 20 = 0")
    return neighbours.find_neighbours(vectors, queries, k=20, metric="inner_product")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a network trained with a third of the labels held out."""
    docs = _read_repartitioned(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, TOXICITY_TASK.training_labels(spark, data_dir))
    return TOXICITY_TASK.decisions(toxicity.score_toxicity(docs, model))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.pack_documents(
        docs, vocabulary_file(VOCABULARY_FILE), max_length=2048, end_id=1
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by ten or more documents; return line counts and a digest of the rest."""
    docs = _read_repartitioned(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(
        docs, min_docs=10, min_chars=1, counters=True
    ).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


DEDUPLICATED_LINES_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS whole,
           string_split(whole, chr(10)) AS parts
    FROM documents
), lines AS (
    SELECT row_id, doc_id, hash(whole) AS text_hash, unnest(parts) AS line,
           unnest(range(len(parts))) AS number
    FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), repeated AS (
    SELECT line_key, true AS goes FROM keyed WHERE line_key <> ''
    GROUP BY line_key HAVING count(DISTINCT (doc_id, text_hash)) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(goes) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (goes IS NULL), ''))
           AS kept_sha256
FROM keyed LEFT JOIN repeated USING (line_key)
GROUP BY row_id, doc_id
"""


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two vocabularies and report how common the links are."""
    docs = read_table(spark, data_dir, "documents")
    aligned = alignment.align_corpus(
        docs, *map(vocabulary_file, ALIGNED_VOCABULARY_FILES)
    )
    digests = aligned.groups().selectExpr(
        "text_key", "if(groups = '', '', sha2(groups, 256)) AS groups_sha256"
    )
    return aligned.per_document(aligned.measures().join(digests, "text_key"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level token count and digests of its ids and decoded bytes."""
    vocabulary = byte_bpe.ByteVocabulary.from_file(vocabulary_file(BYTE_RANKS_FILE))
    encoded = byte_bpe.encode_documents(
        _read_repartitioned(spark, data_dir, "documents"), vocabulary
    )
    return byte_bpe.decode_documents(encoded, vocabulary).selectExpr(
        "doc_id",
        "length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def _read_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    return over_all_cores(read_table(spark, data_dir, table_name))
