"""Remove boilerplate lines shared by many documents, such as menus, notices and licence text.

Two Bloom filters rule out lines that occur in only one document, which is most of them. The
remaining candidates are shuffled with their text and counted exactly, so a false positive never
removes a line.

The documents themselves are never shuffled, regardless of size. They are written to a bucketed
table in parts, and each part is joined first with its subset of the seen-twice filter and then
with the line numbers to drop.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from rankmargin.kernels.arrays import search_sorted_ids, find_runs, to_vector
from rankmargin.llm.bloom import (
    PARTIAL_FILTER_SCHEMA,
    BloomFilterLayout,
    find_repeated_marks,
)
from rankmargin.llm.corpus import Batches, slice_by_bytes, map_batches
from rankmargin.llm.layout import AddressedRows, part_start_address
from rankmargin.llm.words import positions_within_runs
from rankmargin.plans.frames import aggregate_after_skew_join
from rankmargin.plans.joins import look_up
from rankmargin.plans.sizing import CountedTable, task_count
from rankmargin.plans.workspace import checkpoint, checkpoint_with

# Number of hashes a task buffers before emitting its partial filters.
HASHES_PER_CHUNK = 2**21

# A document is identified by its id and text. No field of this key is null.
DOCUMENT_KEY_EXPR = (
    "named_struct('unnamed', doc_id IS NULL, 'id', coalesce(doc_id, 0), "
    "'text', xxhash64(coalesce(text, X'')))"
)
# A line position packs the row offset within the part above this many bits of line number.
LINE_NUMBER_BITS = 32


class _HashedLines:
    """The key, hash, row index and line number of every line in a batch of texts."""

    def __init__(self, texts: pa.Array, min_chars: int):
        lines_by_text = [
            text.lower().split(b"\n") for text in to_vector(texts.fill_null(b""))
        ]
        self.counts = np.array([len(lines) for lines in lines_by_text])
        self.keys = list(map(bytes.strip, chain.from_iterable(lines_by_text)))
        self.hashes = np.fromiter(map(xxh3_64_intdigest, self.keys), np.uint64)
        self.row = np.repeat(np.arange(len(lines_by_text)), self.counts)
        self.number = positions_within_runs(self.counts)
        char_counts = (
            len(key[: 4 * min_chars].decode(errors="replace")) for key in self.keys
        )
        self.long_enough = np.flatnonzero(np.fromiter(char_counts, int) >= min_chars)

    def hashes_once_per_text(self) -> np.ndarray:
        row = self.row[self.long_enough]
        hashes = self.hashes[self.long_enough]
        order = np.lexsort((hashes, row))
        row, hashes = row[order], hashes[order]
        duplicates = np.flatnonzero((row[1:] == row[:-1]) & (hashes[1:] == hashes[:-1]))
        return np.delete(hashes, duplicates)


def drop_repeated_lines(
    docs: DataFrame,
    min_docs: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
    counters: bool = False,
) -> DataFrame:
    """Remove lines whose key appears in at least ``min_docs`` documents.

    Texts are split on line feeds. A line's key is the line with surrounding ASCII whitespace
    stripped and A to Z lowercased; keys shorter than ``min_chars`` code points are never removed.
    With ``keep_first``, a key's first occurrence in the document with the smallest id is kept.

    Every row is returned with all its columns and ``text`` rewritten, so empty input gives empty
    output. ``counters`` adds or replaces ``n_lines`` and ``n_dropped``. A null text counts as one
    empty line and stays null. A few copies of the longest text must fit in worker memory. Rows
    with the same id and text count as one document and get the same result. Null ids sort last.
    """
    if min_docs < 2:
        raise ValueError("min_docs must be at least 2")
    aliases = [f"column_{i}" for i in range(len(docs.columns))]
    extended_df = docs.select(
        "*", F.expr("bigint(doc_id)"), F.expr("binary(string(text))")
    )
    text_index = [name.lower() for name in docs.columns].index("text")
    bucketed = AddressedRows(
        extended_df.toDF(*aliases, "doc_id", "text").drop(aliases[text_index])
    )

    candidates_df = checkpoint(_find_candidate_lines(bucketed, min_chars))
    cleaned_df = _remove_listed_lines(
        bucketed.with_mail(_confirm_repeated_lines(candidates_df, min_docs, keep_first))
    )
    aliases[text_index] = "string(text)"
    columns = list(zip(aliases, docs.columns))
    if counters:
        counter_cols = ["n_lines", "n_dropped"]
        columns = [pair for pair in columns if pair[1].lower() not in counter_cols] + [
            *zip(counter_cols, counter_cols)
        ]
    return cleaned_df.select(*(F.expr(expr).alias(name) for expr, name in columns))


def _find_candidate_lines(bucketed: AddressedRows, min_chars: int) -> DataFrame:
    """Return ``address``, ``doc``, ``number`` and ``key`` of each line in the seen-twice filter."""
    texts_df = bucketed.rows.select("address", "text")
    newlines_expr = "length(text) - octet_length(replace(string(text), '\\n'))"
    num_lines = texts_df.selectExpr(
        f"count(*) + coalesce(sum({newlines_expr}), 0)"
    ).first()[0]
    layout = BloomFilterLayout.for_hashes(
        num_lines, task_count(texts_df.sparkSession, num_lines, 2 * HASHES_PER_CHUNK)
    )

    def build_partial_filters(batches: Batches) -> Iterator[dict]:
        for part, slices in groupby(_split_by_part(batches), itemgetter(0)):
            hash_buffer: list[np.ndarray] = []
            for _, batch in slices:
                if sum(map(len, hash_buffer)) >= HASHES_PER_CHUNK:
                    yield layout.filters_of(part, np.concatenate(hash_buffer))
                    hash_buffer = []
                hash_buffer.append(
                    _HashedLines(batch["text"], min_chars).hashes_once_per_text()
                )
            yield layout.filters_of(part, np.concatenate(hash_buffer))

    def probe_filter(batches: Batches) -> Iterator[dict]:
        for batch, seen_twice in _with_part_lookup(batches):
            lines = _HashedLines(batch["text"], min_chars)
            hits = lines.long_enough[
                search_sorted_ids(
                    seen_twice, layout.marks(lines.hashes[lines.long_enough])
                )[1]
            ]
            doc_columns = {
                name: batch[name].take(lines.row[hits]) for name in ("address", "doc")
            }
            yield doc_columns | {
                "number": lines.number[hits],
                "key": [lines.keys[i] for i in hits],
            }

    seen_twice_df = find_repeated_marks(
        map_batches(texts_df, build_partial_filters, PARTIAL_FILTER_SCHEMA), layout
    )
    probe_df = bucketed.with_mail(seen_twice_df).selectExpr(
        "address", f"{DOCUMENT_KEY_EXPR} doc", "text", "mail"
    )
    doc_type = probe_df.schema["doc"].dataType.simpleString()
    schema = f"address bigint, doc {doc_type}, number int, key binary"
    return map_batches(probe_df, probe_filter, schema)


def _confirm_repeated_lines(
    candidates_df: DataFrame, min_docs: int, keep_first: bool
) -> DataFrame:
    """Return the ``part`` of each line to drop, with its packed position as ``numbers``."""
    key_stats_df = aggregate_after_skew_join(
        candidates_df.groupBy("key", "doc").agg(
            F.min("number").alias("number"), F.expr("count(*) n")
        ),
        ["key"],
        F.count("*").alias("n_docs"),
        F.sum("n").alias("n_lines"),
        F.min(F.struct("doc", "number")).alias("first"),
    )
    repeated_df, stats = checkpoint_with(
        key_stats_df.filter(F.col("n_docs") >= min_docs),
        keys=F.count("*"),
        numbers=F.expr("10 + coalesce(ceil(avg(length(key)) / 8), 0)"),
    )
    lookup_table = CountedTable(repeated_df, stats["keys"])
    lines_df = look_up(
        candidates_df,
        lookup_table,
        "key",
        "n_lines",
        "address, number",
        stats["numbers"],
    )
    if keep_first:
        lines_df = lines_df.filter(F.struct("doc", "number") != F.col("first"))
    position_expr = (
        f"array(shiftleft(address - part, {LINE_NUMBER_BITS}) + number) AS numbers"
    )
    return lines_df.withColumn("part", part_start_address(F.col("address"))).selectExpr(
        "part", position_expr
    )


def _remove_listed_lines(df: DataFrame) -> DataFrame:
    """Remove the lines listed in each part's ``mail``, and add ``n_lines`` and ``n_dropped``."""

    def rewrite_texts(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch, positions in _with_part_lookup(batches):
            address = to_vector(batch["address"])
            texts = batch["text"].to_pylist()
            offsets = address - part_start_address(address)
            starts, stops = positions.searchsorted(
                [offsets << LINE_NUMBER_BITS, (offsets + 1) << LINE_NUMBER_BITS]
            )
            for row in np.flatnonzero(
                (stops > starts) & to_vector(batch["text"].is_valid())
            ):
                to_drop = set(
                    (positions[starts[row] : stops[row]] % 2**LINE_NUMBER_BITS).tolist()
                )
                lines = enumerate(texts[row].split(b"\n"))
                texts[row] = b"\n".join(
                    line for number, line in lines if number not in to_drop
                )
            newline_counts = (
                pc.count_substring(batch["text"], "\n").fill_null(0).cast(pa.int64())
            )
            yield (
                batch.drop_columns(["text", "mail"])
                .append_column("text", pa.array(texts, batch["text"].type))
                .append_column("n_lines", pc.add(newline_counts, 1))
                .append_column("n_dropped", pa.array(stops - starts))
            )

    schema_df = df.selectExpr(
        "* EXCEPT (text, mail)", "text", "0L AS n_lines", "0L AS n_dropped"
    )
    return df.mapInArrow(rewrite_texts, schema_df.schema)


def _split_by_part(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in slice_by_bytes(batches):
        parts = part_start_address(to_vector(batch["address"]))
        yield from (
            (parts[start], batch.slice(start, size))
            for start, size in zip(*find_runs(parts))
        )


def _with_part_lookup(batches: Batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for part, batch in _split_by_part(batches):
        if batch["address"][0].as_py() == part:
            lookup = np.sort(to_vector(batch["mail"][0].values))
        yield batch, lookup
