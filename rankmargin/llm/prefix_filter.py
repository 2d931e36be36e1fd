"""Split large candidate buckets into small groups by prefix filtering (Xiao et al., 2008).

Pages that share a template collide in their LSH bands even though few pairs meet the similarity
threshold. With n-grams sorted rarest first, two matching sets must share an n-gram early enough
that their suffixes can still provide the required overlap, so no matching pair is lost. Template
n-grams sort last, so they only group texts that have almost no other content.

Any global ordering produces the same matches. This one uses a fixed-size table of hashed n-gram
counts, in which a template stands out more clearly the more pages share it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmargin.llm.corpus import Batches, slice_by_bytes, map_batches
from rankmargin.llm.minhash import ngram_sets
from rankmargin.llm.ragged import RaggedArray
from rankmargin.llm.words import positions_within_runs
from rankmargin.plans.joins import look_up
from rankmargin.plans.reduce import sum_over_batches
from rankmargin.plans.sizing import task_count
from rankmargin.plans.workspace import checkpoint_with_count, checkpoint_with

COUNTER_SLOTS = 2**20
NGRAMS_PER_TASK = 2**24


def prefix_groups(texts: DataFrame, n: int, threshold: float) -> DataFrame:
    """Assign distinct texts to candidate groups, as rows of ``node``, ``leader`` and ``settled``.

    ``node`` is the text's ``doc_id`` and ``leader`` identifies the group. Any two texts that meet
    the threshold share a group in which at least one of them is not ``settled``.
    """

    def extract_ngrams(batches: Batches) -> Iterator[dict]:
        for batch in slice_by_bytes(batches):
            sets = ngram_sets(batch["text"], n)
            yield {
                "node": batch["doc_id"],
                "grams": [ngrams.tobytes() for ngrams in sets],
            }

    def count_ngrams(total: np.ndarray, batch: pa.RecordBatch) -> None:
        np.add.at(
            total,
            RaggedArray.from_binary(batch["grams"], np.int64).values % len(total),
            1.0,
        )

    sets, totals = checkpoint_with(
        map_batches(texts, extract_ngrams, "node bigint, grams binary"),
        ngrams=F.expr("coalesce(sum(length(grams) DIV 8), 0)"),
    )
    num_tasks = task_count(texts.sparkSession, totals["ngrams"], NGRAMS_PER_TASK)
    sets = sets.coalesce(num_tasks)
    ngram_counts = sum_over_batches(
        sets, (COUNTER_SLOTS,), count_ngrams, num_tasks
    ).astype(np.float32)

    def extract_prefixes(batches: Batches) -> Iterator[dict]:
        for batch in slice_by_bytes(batches, "grams"):
            ngrams = RaggedArray.from_binary(batch["grams"], np.int64)
            set_idx, columns = _prefixes(ngrams, ngram_counts, threshold)
            yield {"node": batch["node"].take(set_idx), **columns}

    prefixes = map_batches(
        sets, extract_prefixes, "node bigint, gram bigint, size int, room bigint"
    )
    # The smaller set of a matching pair always satisfies room >= size (see _prefixes).
    shared_ngrams = prefixes.groupBy("gram").agg(
        F.expr("min(if(room >= size, node, NULL)) AS leader"),
        F.expr("min(if(room >= size, size, NULL)) AS smallest"),
        F.expr("count(*) AS holders"),
    )
    shared_ngrams = checkpoint_with_count(
        shared_ngrams.filter("holders > 1 AND leader IS NOT NULL")
    )
    members = look_up(prefixes, shared_ngrams, "gram", "holders", "node", 4).filter(
        "room >= smallest"
    )
    return members.groupBy("node", "leader").agg(
        F.expr("bool_and(room < size) AS settled")
    )


def is_first_shared_leader(
    leader: int, groups_by_text: Sequence[Sequence[dict]]
) -> np.ndarray:
    """Return a mask of the text pairs for which ``leader`` is the smallest one that pairs them."""
    members = defaultdict(list)
    unsettled = defaultdict(list)
    for text_idx, groups in enumerate(groups_by_text):
        for group in groups:
            members[group["leader"]].append(text_idx)
            if group["leader"] <= leader and not group["settled"]:
                unsettled[group["leader"]].append(text_idx)
    is_first = np.zeros((len(groups_by_text), len(groups_by_text)), bool)
    for other_leader in sorted(unsettled, reverse=True):
        pairs = np.ix_(unsettled[other_leader], members[other_leader])
        is_first[pairs] = is_first.T[pairs] = other_leader == leader
    return is_first


def _prefixes(
    sets: RaggedArray, ngram_counts: np.ndarray, threshold: float
) -> tuple[np.ndarray, dict]:
    """Return each set's prefix: the n-grams that could be the first it shares with a matching set.

    ``room`` is the maximum size of such a matching set, given the suffix length at that n-gram.
    """
    set_idx = np.arange(len(sets.sizes)).repeat(sets.sizes)
    set_size = sets.sizes.repeat(sets.sizes)
    ngrams = sets.values[
        np.lexsort(
            (sets.values, ngram_counts[sets.values % len(ngram_counts)], set_idx)
        )
    ]
    suffix_length = set_size - positions_within_runs(sets.sizes)
    max_match_size = np.floor(
        suffix_length * (1 + threshold) / threshold - set_size + 1e-6
    ).astype(np.int64)
    in_prefix = max_match_size + 1e-6 >= threshold * set_size
    return set_idx[in_prefix], {
        "gram": ngrams[in_prefix],
        "size": set_size[in_prefix],
        "room": max_match_size[in_prefix],
    }
