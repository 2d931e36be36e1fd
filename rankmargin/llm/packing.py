"""Pack documents into training sequences in id order, choosing cut points by dynamic programming.

The corpus is divided into segments of consecutive documents by cumulative byte size, so the result
is independent of both the cluster and the input partitioning. Texts are shuffled by segment, and
each segment is tokenized, split and emitted by a single task.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmargin.kernels.arrays import find_runs, to_vector
from rankmargin.llm.corpus import (
    Batches,
    map_batches,
    deduplicate_by_id,
    rebatch_by_group,
)
from rankmargin.llm.encoding import EncodedTexts, broadcast_encoder
from rankmargin.llm.words import positions_within_runs
from rankmargin.plans.sizing import broadcast_if_small, task_count
from rankmargin.plans.windows import running_sum, with_running_aggregates
from rankmargin.plans.workspace import checkpoint_with

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)

TASK_BYTES = 2**25

# Fixed per-document overhead, so that empty documents also count toward the segment size.
DOCUMENT_BYTES = 16


@dataclass(frozen=True)
class CutCosts:
    """Penalties for splitting a document, in padding tokens. Cuts between documents are free.

    Keeping a sentence longer than ``inside_sentence`` intact can cost more in padding than that
    penalty, so such a sentence may also be split every ``step`` tokens.
    """

    between_sentences: int = 8
    inside_sentence: int = 64
    step: int = 16


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    max_length: int = 2048,
    end_id: int = 1,
    costs: CutCosts = CutCosts(),
    segment_bytes: int = 2**21,
) -> DataFrame:
    """Split documents into pieces and assign them to sequences of at most ``max_length`` tokens.

    Each document is encoded as its token ids followed by ``end_id``, so a null or empty text has
    one token. A piece holds ``length`` of the document's ``doc_tokens`` tokens, beginning at
    ``start``, as little-endian 32-bit ``ids``; ``offset`` is its position in the sequence. Sequence
    ids increase with document ids but are not contiguous. Cuts are optimal within each segment of
    about ``segment_bytes`` of text.

    Duplicate ids are packed once (see ``deduplicate_by_id``), documents with a null id are ordered
    by a hash of their text, and empty input returns no rows. Other columns are ignored. Each text
    must fit in a worker's memory.
    """
    if max_length < 1:
        raise ValueError("max_length must be at least 1")
    encode = broadcast_encoder(docs.sparkSession, vocabulary)

    def pack_segments(batches: Batches) -> Iterator[dict]:
        for batch in rebatch_by_group(batches, "segment"):
            segment_ids = to_vector(batch["segment"])
            for start, count in zip(*find_runs(segment_ids)):
                segment = batch.slice(start, count)
                encoded = _append_end_ids(encode(segment["text"]), end_id)
                cuts = find_optimal_cuts(
                    *find_cut_candidates(encoded, max_length, costs), max_length
                )
                yield _pieces(
                    segment["doc_id"], encoded, cuts, int(segment_ids[start]) << 32
                )

    segments = _partition_by_segment(deduplicate_by_id(docs), segment_bytes)
    return map_batches(segments, pack_segments, PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, max_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence, with ``length``, ``doc_ids`` and ``ids``.

    ``ids`` is padded to ``max_length`` unless its length is a power of two, in which case it can be
    batched without padding.
    """
    padded_bytes = F.expr(f"int(4 * if(bit_count(length) = 1, length, {max_length}))")
    padding = F.lit(int(pad_id).to_bytes(4, "little"))
    concatenated_ids = F.expr(
        "aggregate(parts.ids, binary(''), (so_far, ids) -> concat(so_far, ids))"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("length"),
            F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts"),
        )
        .select(
            "sequence_id",
            "length",
            F.col("parts.doc_id").alias("doc_ids"),
            F.call_function("rpad", concatenated_ids, padded_bytes, padding).alias(
                "ids"
            ),
        )
    )


def find_cut_candidates(
    encoded: EncodedTexts, max_length: int, costs: CutCosts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token positions where a sequence may end and the penalty for cutting at each."""
    penalties = np.full(len(encoded.ids) + 1, -1, np.int32)
    penalties[encoded.sentence_ends] = costs.between_sentences
    penalties[encoded.text_ends] = penalties[0] = 0
    bounds = np.flatnonzero(penalties >= 0)
    lengths = np.diff(bounds)
    step = min(costs.step, max_length)
    extra_cuts = np.where(
        lengths > min(costs.inside_sentence, max_length), (lengths - 1) // step, 0
    )
    penalties[
        np.repeat(bounds[:-1], extra_cuts)
        + (positions_within_runs(extra_cuts) + 1) * step
    ] = costs.inside_sentence
    positions = np.flatnonzero(penalties >= 0)[1:]
    return positions, penalties[positions]


def find_optimal_cuts(
    positions: np.ndarray, penalties: np.ndarray, max_length: int
) -> np.ndarray:
    """Return the cuts that minimize total padding plus penalties, ending at the last position.

    A sequence from position i to position j needs ``max_length - (j - i)`` padding tokens. With
    ``key = cost + position``, ``key[j]`` is therefore ``max_length + penalties[j]`` plus the minimum
    key over the preceding ``max_length`` tokens. A monotonic queue provides this sliding-window
    minimum in amortized constant time.
    """
    # Each entry is (key, position, backpointer to the previous cut's entry).
    queue: deque[tuple] = deque([(0, 0, None)])
    entry = queue[0]
    for position, step_cost in zip(
        positions.tolist(), (penalties + max_length).tolist()
    ):
        while queue[0][1] < position - max_length:
            queue.popleft()
        key = queue[0][0] + step_cost
        entry = (key, position, queue[0])
        while queue[-1][0] >= key:
            queue.pop()
        queue.append(entry)
    cuts = []
    while entry[2]:
        _, position, entry = entry
        cuts.append(position)
    return np.array(cuts[::-1])


def _partition_by_segment(texts: DataFrame, segment_bytes: int) -> DataFrame:
    """Return ``segment``, ``doc_id`` and ``text``, with each segment sorted in one partition."""
    keyed_texts = texts.withColumn("place", F.expr("coalesce(doc_id, xxhash64(text))"))
    size = F.sum(F.octet_length("text") + DOCUMENT_BYTES).alias("size")
    sizes, totals = checkpoint_with(
        keyed_texts.groupBy("place").agg(
            size, F.expr("bool_or(doc_id IS NULL) AS unnamed")
        ),
        docs=F.count("*"),
        size=F.expr("coalesce(sum(size), 0)"),
        unnamed=F.count_if("unnamed"),
    )
    if not totals["unnamed"]:
        # Use doc_id itself as the join key, so input already partitioned by id avoids a shuffle.
        keyed_texts = texts.withColumn("place", F.col("doc_id"))
    segments = with_running_aggregates(
        sizes, [], ["place"], so_far=running_sum("size")
    ).selectExpr("place", f"(so_far - size) DIV {segment_bytes} AS segment")
    num_tasks = task_count(texts.sparkSession, totals["size"], TASK_BYTES)
    return (
        keyed_texts.join(broadcast_if_small(segments, totals["docs"], 2), "place")
        .repartitionById(num_tasks, F.expr(f"int(segment % {num_tasks})"))
        .sortWithinPartitions("place", "doc_id")
        .select("segment", "doc_id", "text")
    )


def _append_end_ids(encoded: EncodedTexts, end_id: int) -> EncodedTexts:
    """Append ``end_id`` to each text as part of its last sentence."""
    ids, text_ends, sentence_ends = encoded
    return EncodedTexts(
        np.insert(ids, text_ends, end_id),
        text_ends + np.arange(1, len(text_ends) + 1),
        sentence_ends + np.searchsorted(text_ends, sentence_ends, side="right"),
    )


def _pieces(
    doc_ids: pa.Array, encoded: EncodedTexts, cuts: np.ndarray, first_sequence_id: int
) -> dict:
    doc_bounds = np.append(0, encoded.text_ends)
    sequence_bounds = np.append(0, cuts)
    bounds = np.union1d(doc_bounds, sequence_bounds)
    starts = bounds[:-1]
    doc_idx = np.searchsorted(encoded.text_ends, starts, side="right")
    sequence_idx = np.searchsorted(cuts, starts, side="right")
    buffers = (4 * bounds).astype(np.int32), encoded.ids.astype("<u4", copy=False)
    return {
        "doc_id": doc_ids.take(doc_idx),
        "start": starts - doc_bounds[doc_idx],
        "length": np.diff(bounds),
        "ids": pa.Array.from_buffers(
            pa.binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
        ),
        "doc_tokens": np.diff(doc_bounds)[doc_idx],
        "sequence_id": first_sequence_id + sequence_idx,
        "offset": starts - sequence_bounds[sequence_idx],
    }
