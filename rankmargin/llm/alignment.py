"""Align two tokenizers over a corpus and count the documents in which each token pair overlaps.

The full texts are shuffled once to deduplicate them, with duplicates counted map-side. Each
distinct text is tokenized and aligned once, then persisted. Counts and metrics scan that table,
weighting each text by its number of copies; only their small results are joined to the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmargin.functions.hashing import hash_bucket
from rankmargin.kernels.arrays import find_runs, to_vector
from rankmargin.llm.corpus import (
    Batches,
    slice_by_bytes,
    map_batches,
    cache_per_worker,
    select_texts,
)
from rankmargin.llm.lossless_tokenizers import LosslessTokenizer, TokenizerFile
from rankmargin.llm.ragged import RaggedArray
from rankmargin.llm.token_links import Alignment, decimal_ids
from rankmargin.plans.joins import look_up
from rankmargin.plans.sizing import CountedTable, task_count
from rankmargin.plans.workspace import checkpoint_with_count, new_folder

TEXT_KEY_EXPR = "unhex(sha2(text, 256)) AS text_key"
SIZE_COLUMNS = ["n_a", "n_b", "n_groups", "n_links"]
ALIGNED_SCHEMA = (
    "text_key binary, copies bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
    "a_ids binary, b_ids binary, ends binary"
)
AGREEMENT_SCHEMA = "text_key binary, n_best bigint, count_sum bigint"

# Row groups are read whole, so keeping them small bounds memory when scanning long texts.
STORAGE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 2**23,
    "parquet.enable.dictionary": "false",
}

LINKS_AT_ONCE = 2**18
# Number of partial counts that a task buffers before merging them.
GATHERED_PAIRS = 2**20
# Maximum number of pairs to broadcast. Above it, each block of texts gets only the pairs it needs.
BROADCAST_PAIRS = 2**21
LINKS_PER_BLOCK = 2**23


def align_corpus(docs: DataFrame, tokenizer_a: str, tokenizer_b: str) -> AlignedCorpus:
    """Align two tokenizations of each space-prefixed text. Only the driver reads the two files.

    Tokens with overlapping byte ranges are *linked*, and token boundaries shared by both sides
    split them into *groups*. A text has no tokens if it is null or empty, or if either tokenizer
    does not round-trip it exactly. Every row counts as a document, including duplicates. Null ids
    are passed through, other columns are ignored, and empty input gives empty results. Invalid
    UTF-8 bytes are treated as replacement characters. A worker needs about 100 bytes of memory per
    byte of its longest text.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    files = [tuple(TokenizerFile.read(path)) for path in (tokenizer_a, tokenizer_b)]
    layout = _IdLayout.of(*(LosslessTokenizer(*file) for file in files))
    get_a, get_b = (cache_per_worker(spark, LosslessTokenizer, *file) for file in files)

    def align_batches(batches: Batches) -> Iterator[dict]:
        for batch in slice_by_bytes(batches):
            alignment = Alignment.of_texts(batch["text"], get_a(), get_b())
            serialized = {
                name: array.to_binary() for name, array in alignment._asdict().items()
            }
            passthrough = {name: batch[name] for name in ("text_key", "copies")}
            yield passthrough | alignment.sizes() | serialized

    distinct = (
        texts.groupBy("text")
        .agg(F.count("*").alias("copies"))
        .selectExpr("*", TEXT_KEY_EXPR)
    )
    path = new_folder(spark, "alignments")
    map_batches(distinct, align_batches, ALIGNED_SCHEMA).write.options(
        **STORAGE_OPTIONS
    ).parquet(path)
    aligned = spark.read.schema(ALIGNED_SCHEMA).parquet(path)
    return AlignedCorpus(aligned, texts.selectExpr("doc_id", TEXT_KEY_EXPR), layout)


@dataclass(frozen=True)
class AlignedCorpus:
    """Distinct aligned ``texts`` and their documents (``members``), joinable on ``text_key``."""

    texts: DataFrame
    members: DataFrame
    layout: _IdLayout

    def pair_counts(self) -> DataFrame:
        """Return each ``(a_id, b_id)`` pair with ``n_docs``, the number of documents linking it.

        ``is_best`` marks the most frequent pairs for each A token, including ties. These pairs map
        one vocabulary to the other.
        """
        return self._pairs.rows.select("a_id", "b_id", "n_docs", "is_best")

    def measures(self) -> DataFrame:
        """Return each text's sizes, number of best-pair links, and sum of its links' counts."""
        agreement_fn = (
            self._by_broadcast
            if self._pairs.size <= BROADCAST_PAIRS
            else self._by_blocks
        )
        return self.texts.select("text_key", *SIZE_COLUMNS).join(
            agreement_fn(), "text_key"
        )

    def groups(self) -> DataFrame:
        """Return each text's ``groups`` as ``a1,a2|b1;a3|b2,b3``, or empty if it has no tokens."""
        layout = self.layout
        get_id_strings = cache_per_worker(
            self.texts.sparkSession, decimal_ids, layout.base
        )

        def format_groups(batches: Batches) -> Iterator[dict]:
            for batch, alignment in layout.unpack(batches):
                groups = alignment.written_groups(get_id_strings())
                yield {"text_key": batch["text_key"], "groups": groups}

        return map_batches(
            self._packed, format_groups, "text_key binary, groups string"
        )

    def per_document(self, results: DataFrame) -> DataFrame:
        """Join small per-text results (numbers or digests) to every ``doc_id`` on ``text_key``."""
        lookup = checkpoint_with_count(
            results.join(self.texts["text_key", "copies"], "text_key")
        )
        row_size = 8 * len(results.columns)
        joined = look_up(self.members, lookup, "text_key", "copies", "doc_id", row_size)
        return joined.drop("text_key", "copies")

    @property
    def _packed(self) -> DataFrame:
        return self.texts.drop(*SIZE_COLUMNS)

    @cached_property
    def _pairs(self) -> CountedTable:
        layout = self.layout

        def count_pairs(batches: Batches) -> Iterator[dict]:
            for pairs, counts in _partial_counts(layout, batches):
                yield {"pair": pairs, "n_docs": counts}

        counts = (
            map_batches(self._packed, count_pairs, "pair bigint, n_docs bigint")
            .groupBy("pair")
            .agg(F.sum("n_docs").alias("n_docs"))
            .selectExpr(
                "*", f"pair DIV {layout.base} AS a_id", f"pair % {layout.base} AS b_id"
            )
        )
        # Each window partition is bounded by the size of the B vocabulary.
        is_best = F.expr("n_docs = max(n_docs) OVER (PARTITION BY a_id)")
        return checkpoint_with_count(counts.withColumn("is_best", is_best))

    def _by_broadcast(self) -> DataFrame:
        layout = self.layout
        pairs = self._pairs.rows.drop("a_id", "b_id").toArrow()
        broadcast_pairs = self.texts.sparkSession.sparkContext.broadcast(
            _sorted_columns(pairs)
        )

        def compute_metrics(batches: Batches) -> Iterator[dict]:
            return _compute_agreement(layout, batches, *broadcast_pairs.value)

        return map_batches(self._packed, compute_metrics, AGREEMENT_SCHEMA)

    def _by_blocks(self) -> DataFrame:
        """Compute agreement per block, deduplicating its pairs before the join to avoid skew."""
        layout = self.layout
        n_links = self.texts.select(F.sum("n_links")).first()[0]
        n_blocks = task_count(self.texts.sparkSession, n_links, LINKS_PER_BLOCK)
        blocks = self._packed.withColumn("block", hash_bucket(0, n_blocks, "text_key"))
        blocks = blocks.repartitionById(n_blocks, "block").groupBy("block")

        def get_distinct_pairs(texts: pa.Table) -> pa.Table:
            pair_chunks = [
                pairs for pairs, _ in _partial_counts(layout, texts.to_batches())
            ]
            pairs = np.unique(np.concatenate(pair_chunks))
            return pa.table(
                {"block": pa.repeat(texts["block"][0], len(pairs)), "pair": pairs}
            )

        def compute_metrics(texts: pa.Table, pairs: pa.Table) -> pa.Table:
            metrics = _compute_agreement(
                layout, texts.to_batches(), *_sorted_columns(pairs)
            )
            return pa.concat_tables(map(pa.table, metrics))

        block_pairs = blocks.applyInArrow(get_distinct_pairs, "block int, pair bigint")
        block_counts = block_pairs.join(self._pairs.rows.drop("a_id", "b_id"), "pair")
        block_counts = block_counts.repartitionById(n_blocks, "block").groupBy("block")
        return blocks.cogroup(block_counts).applyInArrow(
            compute_metrics, AGREEMENT_SCHEMA
        )


class _IdLayout(NamedTuple):
    """The storage dtype of each tokenizer's ids, and an exclusive upper bound on all ids."""

    a_type: np.dtype
    b_type: np.dtype
    base: int

    @classmethod
    def of(cls, a: LosslessTokenizer, b: LosslessTokenizer) -> _IdLayout:
        return cls(a.id_type, b.id_type, max(len(a.lengths), len(b.lengths)))

    def unpack(self, batches: Batches) -> Iterator[tuple[pa.RecordBatch, Alignment]]:
        dtypes = self.a_type, self.b_type, np.uint8
        for batch in slice_by_bytes(batches, "ends", LINKS_AT_ONCE):
            columns = batch.select(Alignment._fields).columns
            yield batch, Alignment(*map(RaggedArray.from_binary, columns, dtypes))


def _partial_counts(
    layout: _IdLayout, batches: Batches
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs with their partial document counts, pre-aggregated in a bounded buffer."""
    buffer = []
    for batch, alignment in layout.unpack(batches):
        links = alignment.links(layout.base)
        row_bits = len(batch).bit_length()
        keys = np.sort(
            links.values << row_bits | np.arange(len(batch)).repeat(links.sizes)
        )
        keys = keys[find_runs(keys)[0]]
        buffer.append(
            _sum_by_pair(
                keys >> row_bits, to_vector(batch["copies"])[keys & (2**row_bits - 1)]
            )
        )
        if sum(len(pairs) for pairs, _ in buffer) > GATHERED_PAIRS:
            buffer = [_merged(buffer)]
            if len(buffer[0][0]) > GATHERED_PAIRS // 2:
                yield buffer.pop()
    if buffer:
        yield _merged(buffer)


def _merged(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    pairs, counts = map(np.concatenate, zip(*parts))
    order = np.argsort(pairs, kind="stable")
    return _sum_by_pair(pairs[order], counts[order])


def _sum_by_pair(
    sorted_pairs: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts, _ = find_runs(sorted_pairs)
    return sorted_pairs[starts], np.add.reduceat(counts, starts)


def _sorted_columns(pairs: pa.Table) -> list[np.ndarray]:
    pairs = pairs.sort_by("pair")
    return [to_vector(pairs[name]) for name in ("pair", "n_docs", "is_best")]


def _compute_agreement(
    layout: _IdLayout,
    batches: Batches,
    pairs: np.ndarray,
    n_docs: np.ndarray,
    is_best: np.ndarray,
) -> Iterator[dict]:
    for batch, alignment in layout.unpack(batches):
        links = alignment.links(layout.base)
        encoded = pa.array(links.values).dictionary_encode()
        pair_idx = pairs.searchsorted(to_vector(encoded.dictionary))
        codes = to_vector(encoded.indices)
        yield {
            "text_key": batch["text_key"],
            "n_best": RaggedArray(is_best[pair_idx].take(codes), links.bounds).sums(),
            "count_sum": RaggedArray(n_docs[pair_idx].take(codes), links.bounds).sums(),
        }
