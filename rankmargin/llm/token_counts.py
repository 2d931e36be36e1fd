"""Corpus token totals for any context limit, computed from an exact length histogram."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from decimal import Decimal

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmargin.llm.corpus import Batches, slice_by_bytes, map_batches, select_texts
from rankmargin.llm.encoding import broadcast_encoder
from rankmargin.plans.windows import running_sum, with_running_aggregates
from rankmargin.plans.workspace import checkpoint_with

# Larger slices have a smaller fraction of distinct words to encode.
ENCODE_SLICE_BYTES = 2**21


def length_histogram(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Count documents (``n_docs``) per length (``n_tokens``), using the given tokenizer file.

    Every row is counted, regardless of its id. A null or empty text has length 0.
    """
    encode = broadcast_encoder(docs.sparkSession, vocabulary_path)

    def count_lengths(batches: Batches) -> Iterator[dict]:
        for batch in slice_by_bytes(batches, most_bytes=ENCODE_SLICE_BYTES):
            lengths = np.diff(encode(batch["text"]).text_ends, prepend=0)
            n_tokens, n_docs = np.unique(lengths, return_counts=True)
            yield {"n_tokens": n_tokens, "n_docs": n_docs}

    texts = select_texts(docs).select("text")
    partial_counts = map_batches(texts, count_lengths, "n_tokens bigint, n_docs bigint")
    return partial_counts.groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))


def length_profile(histogram: DataFrame) -> DataFrame:
    """Add truncation statistics to the histogram, treating each length as a context limit.

    ``docs_truncated`` counts the documents longer than the limit. ``tokens_kept`` and
    ``tokens_lost`` split ``total_tokens`` after truncation. ``share_fitting`` is the fraction of
    ``total_docs`` that are not truncated. An empty histogram returns no rows.
    """
    histogram, totals = checkpoint_with(
        histogram.selectExpr("n_tokens", "n_docs", "n_tokens * n_docs AS tokens"),
        docs=F.sum("n_docs"),
        tokens=F.sum("tokens"),
    )
    suffix_sums = with_running_aggregates(
        histogram,
        [],
        [F.desc("n_tokens")],
        docs_from_here=running_sum("n_docs"),
        tokens_from_here=running_sum("tokens"),
    )
    total_cols = {
        f"total_{name}": F.lit(total).cast("bigint") for name, total in totals.items()
    }
    return suffix_sums.withColumns(total_cols).selectExpr(
        "n_tokens",
        "n_docs",
        "docs_from_here - n_docs AS docs_truncated",
        "tokens_from_here - n_tokens * docs_from_here AS tokens_lost",
        "total_tokens - tokens_lost AS tokens_kept",
        "(total_docs - docs_truncated) / total_docs AS share_fitting",
        "total_docs",
        "total_tokens",
    )


def truncated_totals(profile: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``docs_truncated``, ``tokens_lost`` and ``tokens_kept`` for each context limit.

    The totals are derived from the suffix sums at the shortest length above each limit.
    """
    limit_col = F.explode(F.lit(sorted(set(limits))).cast("array<bigint>")).alias(
        "context_limit"
    )
    sums_expr = "struct(n_tokens, n_docs, docs_truncated, tokens_lost)"
    above_limit_expr = f"if(n_tokens > context_limit, {sums_expr}, NULL)"
    return (
        profile.select("*", limit_col)
        .groupBy("context_limit", "total_tokens")
        .agg(F.expr(f"min({above_limit_expr}) AS above"))
        .selectExpr(
            "context_limit",
            "coalesce(above.n_docs + above.docs_truncated, 0) AS docs_truncated",
            "coalesce(above.tokens_lost + (above.n_tokens - context_limit) * docs_truncated, 0)"
            " AS tokens_lost",
            "total_tokens - tokens_lost AS tokens_kept",
        )
    )


def length_quantiles(profile: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """For each ``share``, return the smallest ``n_tokens`` that fits at least that share of docs."""
    decimal_cols = [
        F.lit(Decimal(str(q))).cast("decimal(10, 9)") for q in sorted(set(quantiles))
    ]
    return (
        profile.select("*", F.explode(F.array(*decimal_cols)).alias("share"))
        .filter("total_docs - docs_truncated >= share * total_docs")
        .groupBy(F.expr("double(share) AS share"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
