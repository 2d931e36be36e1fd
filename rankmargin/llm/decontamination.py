"""Benchmark decontamination: find documents that contain verbatim or paraphrased benchmark items.

Candidates are retrieved by cosine similarity between overlapping corpus and benchmark passages in
a latent semantic space. Each candidate is then verified by word-level longest common subsequence
(LCS) and by the presence of the answer. Items too short for reliable cosine similarity are also
searched by exact match. Scripts without spaces use character bigrams instead of words.

The corpus is hashed once and never shuffled. The benchmark is searched in blocks of bounded size.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmargin.functions.hashing import hash_bucket
from rankmargin.llm.corpus import (
    Batches,
    slice_by_bytes,
    map_batches,
    select_texts,
    exclude_ids,
)
from rankmargin.llm.latent import (
    NO_TERM,
    NUM_TERMS,
    HashedTexts,
    TermWeights,
    fit_latent_basis,
    passage_frequencies,
)
from rankmargin.llm.phrases import PhraseTrie
from rankmargin.llm.words import Windows
from rankmargin.plans.frames import create_local_df
from rankmargin.plans.workspace import checkpoint, checkpoint_with

MATCH_SCHEMA = "doc_id bigint, item_id bigint, lcs_share double, has_answer boolean, is_commonplace boolean"

# Bytes of benchmark text per latent space, and number of cosine similarities computed at a time.
BLOCK_BYTES = 2**18
COSINES_PER_CHUNK = 2**18

# Occurrences subtracted from a word's frequency when testing if it is common, as all may be leaks.
COMMON_PHRASE_THRESHOLD = 10

logger = logging.getLogger("rankmargin")


@dataclass(frozen=True)
class RetrievalConfig:
    """Settings for candidate retrieval.

    Passages are ``width`` words long with 50% overlap, and a pair is a candidate if its cosine
    similarity is at least ``least_cosine``. Similarity is normalized by the score of a verbatim
    copy, which is lower for short items. The latent space has ``rank`` dimensions and is fitted in
    ``passes`` passes over the corpus. Items shorter than half a passage are also searched by exact
    match.
    """

    width: int = 32
    least_cosine: float = 0.25
    rank: int = 120
    common_terms: int = 1024
    passes: int = 1
    seed: int = 0


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for matching a document span to an item, or to ``excerpt`` words of a long item.

    A copy must contain the fraction ``copy_share`` of the words in order. A paraphrase must contain
    ``paraphrase_share`` of them in order and have the answer nearby. If an item has no answer, its
    keywords are used instead: the span must contain ``key_words`` distinct words of the item, in
    any order, covering ``key_share`` of its total IDF weight. An overlap of fewer than
    ``least_words`` words counts only if it is an exact match of the whole item.

    An item that short is *commonplace* (e.g. "of the") if, given its word frequencies, its
    probability of occurring at a random position exceeds ``chance``. Set ``chance`` to 1 to disable
    this check.
    """

    copy_share: float = 0.8
    paraphrase_share: float = 0.35
    key_share: float = 0.5
    key_words: int = 9
    least_words: int = 6
    excerpt: int = 64
    chance: float = 1e-6


class _MatchEvidence(NamedTuple):
    lcs_share: float
    has_answer: bool
    is_commonplace: bool = False


# (index of the text in its batch, item id, match evidence)
_Match = tuple[int, int | None, _MatchEvidence]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    retrieval: RetrievalConfig = RetrievalConfig(),
    checks: MatchCriteria = MatchCriteria(),
) -> DataFrame:
    """Return matching (``doc_id``, ``item_id``) pairs with the best ``lcs_share``, ``has_answer``.

    The benchmark has ``item_id``, ``text`` and optionally ``answer``; other columns are ignored in
    both inputs. Matching ignores case and punctuation, and covers every item with at least one
    word. Matches flagged ``is_commonplace`` (see ``MatchCriteria``) are returned but are not
    evidence of a leak.

    Null and empty texts never match, null ids are passed through, and duplicate rows produce one
    match. The result is empty if either input is empty. Long texts are searched in full and must
    fit in a worker's memory.
    """
    spark = docs.sparkSession
    answer_expr = "answer" if "answer" in benchmark.columns else "NULL"
    items = benchmark.filter("text <> ''").selectExpr(
        "bigint(item_id) AS item_id",
        "make_valid_utf8(text) AS text",
        f"make_valid_utf8(coalesce(string({answer_expr}), '')) AS answer",
    )
    items, metrics = checkpoint_with(
        items.distinct(),
        size=F.expr("coalesce(sum(octet_length(text) + octet_length(answer)), 0)"),
    )

    def hash_words(batches: Batches) -> Iterator[dict]:
        for batch in slice_by_bytes(batches):
            yield {
                "doc_id": batch["doc_id"],
                "words": HashedTexts.of_texts(batch["text"]).pack(),
            }

    corpus = checkpoint(
        map_batches(select_texts(docs), hash_words, "doc_id bigint, words binary")
    )
    frequencies = passage_frequencies(corpus, retrieval.width)
    match_dfs = [create_local_df(spark, [], MATCH_SCHEMA)]
    num_blocks = ceil(metrics["size"] / BLOCK_BYTES)
    for block_idx in range(num_blocks):
        block = items.filter(
            hash_bucket(0, num_blocks, "item_id", "text") == block_idx
        ).toArrow()
        match_dfs.append(
            _search_block(block.sort_by("text"), corpus, frequencies, retrieval, checks)
        )
    best_evidence = F.max(F.struct(*_MatchEvidence._fields)).alias("best")
    matches = (
        reduce(DataFrame.union, match_dfs)
        .groupBy("doc_id", "item_id")
        .agg(best_evidence)
    )
    return matches.select("doc_id", "item_id", "best.*")


def contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` with its ``contaminated`` flag, ``n_items`` and best match.

    Ties are broken by smallest ``item_id``. Commonplace matches count only in ``n_commonplace``.
    """
    best_match = F.min(
        F.when(F.col("lcs_share") > 0, F.struct(-F.col("lcs_share"), "item_id"))
    )
    return (
        leaks.withColumn("lcs_share", F.expr("if(is_commonplace, NULL, lcs_share)"))
        .unionByName(select_texts(docs).select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            (F.count("lcs_share") > 0).alias("contaminated"),
            F.count("lcs_share").alias("n_items"),
            best_match["item_id"].alias("item_id"),
            F.max("lcs_share").alias("lcs_share"),
            F.count_if("is_commonplace").alias("n_commonplace"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    retrieval: RetrievalConfig = RetrievalConfig(),
    checks: MatchCriteria = MatchCriteria(),
) -> DataFrame:
    """Drop documents with a leak (see ``find_leaks``), keeping all columns and null-id rows."""
    leaks = find_leaks(docs, benchmark, retrieval, checks)
    return exclude_ids(docs, leaks.filter("NOT is_commonplace"))


def common_subsequence_length(first: Sequence[int], second: Sequence[int]) -> int:
    """Return the length of the longest common subsequence.

    Uses the bit-vector algorithm of Crochemore et al. (2001), one bit per position in ``first``.
    """
    position_masks: dict[int, int] = {}
    for pos, word in enumerate(first):
        position_masks[word] = position_masks.get(word, 0) | 1 << pos
    unmatched = full_mask = (1 << len(first)) - 1
    for word in second:
        matching = unmatched & position_masks.get(word, 0)
        unmatched = ((unmatched + matching) | (unmatched - matching)) & full_mask
    return len(first) - unmatched.bit_count()


def _search_block(
    block: pa.Table,
    corpus: DataFrame,
    frequencies: np.ndarray,
    retrieval: RetrievalConfig,
    checks: MatchCriteria,
) -> DataFrame:
    items, matchers = _hash_column(block, "text"), []
    if num_empty := np.count_nonzero(items.counts == 0):
        logger.warning(
            "%d benchmark items hold no letter or digit, and match nothing", num_empty
        )
    is_long = items.shingled(whole_only=True).counts >= max(1, checks.least_words)
    is_short = (items.counts > 0) & (~is_long | (items.counts < retrieval.width // 2))
    if is_long.any():
        matchers.append(
            _BenchmarkIndex.fit(
                block.filter(is_long), corpus, frequencies, retrieval, checks
            )
        )
    if is_short.any():
        matchers.append(
            _ExactMatcher(block.filter(is_short), frequencies, retrieval, checks)
        )

    def search(batches: Batches) -> Iterator[dict]:
        for batch in slice_by_bytes(batches, "words"):
            texts = HashedTexts.unpack(batch["words"])
            if matches := [
                match for matcher in matchers for match in matcher.matches(texts)
            ]:
                row_indices, item_ids, evidence = map(list, zip(*matches))
                id_columns = {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "item_id": item_ids,
                }
                yield id_columns | dict(zip(_MatchEvidence._fields, zip(*evidence)))

    return checkpoint(map_batches(corpus, search, MATCH_SCHEMA))


def _hash_column(block: pa.Table, column: str) -> HashedTexts:
    return HashedTexts.of_texts(block[column].combine_chunks())


class _ExactMatcher:
    """Finds exact matches of a block's short items and flags the commonplace ones."""

    def __init__(
        self,
        block: pa.Table,
        frequencies: np.ndarray,
        retrieval: RetrievalConfig,
        checks: MatchCriteria,
    ):
        items, self._answers = (
            _hash_column(block, name).by_text() for name in ("text", "answer")
        )
        self._item_ids = block["item_id"].to_pylist()
        self._phrases = PhraseTrie(items)
        num_positions = max(1, frequencies[NO_TERM] * retrieval.width)
        term_probs = (
            np.maximum(frequencies - COMMON_PHRASE_THRESHOLD, 0) / num_positions
        )
        self._is_commonplace = [
            len(item) < checks.least_words
            and bool(term_probs[item % NUM_TERMS].prod() > checks.chance)
            for item in items
        ]

    def matches(self, hashed: HashedTexts) -> Iterator[_Match]:
        texts = hashed.by_text()
        for text_idx, item_idx in self._phrases.occurrences(hashed):
            answer = self._answers[item_idx].tobytes()
            has_answer = bool(answer) and answer in texts[text_idx].tobytes()
            yield text_idx, self._item_ids[item_idx], _MatchEvidence(
                1.0, has_answer, self._is_commonplace[item_idx]
            )


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Retrieval index for a block of items. ``targets`` holds the latent passage vectors."""

    item_ids: list[int | None]
    items: list[np.ndarray]
    answers: list[np.ndarray]
    passages: Windows
    weights: TermWeights
    basis: np.ndarray
    targets: np.ndarray
    retrieval: RetrievalConfig
    checks: MatchCriteria

    @classmethod
    def fit(
        cls,
        block: pa.Table,
        corpus: DataFrame,
        frequencies: np.ndarray,
        retrieval: RetrievalConfig,
        checks: MatchCriteria,
    ) -> _BenchmarkIndex:
        items = _hash_column(block, "text").shingled(whole_only=True)
        answers = _hash_column(block, "answer")
        width = retrieval.width
        passages = Windows(
            *map(np.concatenate, zip(*items.passages(width, width // 2)))
        )
        weights = TermWeights.choose(
            frequencies, passages.words, retrieval.common_terms
        )
        basis = fit_latent_basis(
            corpus,
            passages.words,
            weights,
            retrieval.rank,
            retrieval.passes,
            retrieval.seed,
        )
        # Normalize so that a verbatim copy scores 1 despite projection loss and short passages.
        latent = weights.matrix(passages.words).times(basis)
        fill_ratio = (
            np.minimum(items.counts[passages.text] - passages.start, width) / width
        )
        targets = latent.T / np.maximum(
            (latent**2).sum(axis=1) * np.sqrt(fill_ratio), 1e-6
        )
        ids = block["item_id"].to_pylist()
        words = (items.by_text(), answers.by_text())
        return cls(
            ids,
            *words,
            passages,
            weights,
            basis,
            np.float32(targets),
            retrieval,
            checks,
        )

    def matches(self, hashed: HashedTexts) -> Iterator[_Match]:
        shingled, best_by_pair = hashed.shingled(), {}
        texts = list(zip(shingled.by_text(), hashed.by_text()))
        for text_idx, start, passage in self._candidates(shingled):
            pair = int(text_idx), self.passages.text[passage]
            best = best_by_pair.get(pair, _MatchEvidence(0, False))
            if best < (1, True) and (
                evidence := self._check(*texts[text_idx], start, passage)
            ):
                best_by_pair[pair] = max(best, evidence)
        return (
            (text_idx, self.item_ids[i], evidence)
            for (text_idx, i), evidence in best_by_pair.items()
        )

    def _candidates(self, hashed: HashedTexts) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, word offset, benchmark passage) for pairs close in latent space."""
        width = self.retrieval.width
        threshold = self.retrieval.least_cosine
        chunk_size = max(1, COSINES_PER_CHUNK // self.targets.shape[1])
        for windows in hashed.passages(width, width // 2):
            latent = self.weights.matrix(windows.words).times(self.basis)
            for offset in range(0, len(latent), chunk_size):
                hits = np.flatnonzero(
                    latent[offset : offset + chunk_size] @ self.targets >= threshold
                )
                window, passage = np.divmod(hits, self.targets.shape[1])
                window += offset
                # Cheap prefilter: pairs with almost no term overlap cannot pass verification.
                passage_terms = self.passages.words[passage]
                squared_idf = self.weights.idf[passage_terms] ** 2
                overlap = (
                    squared_idf * _rowwise_isin(passage_terms, windows.words[window])
                ).sum(axis=1)
                has_overlap = overlap >= threshold * squared_idf.sum(axis=1)
                window = window[has_overlap]
                passage = passage[has_overlap]
                yield from zip(windows.text[window], windows.start[window], passage)

    def _check(
        self, text: np.ndarray, unshingled: np.ndarray, start: int, passage: int
    ) -> _MatchEvidence | None:
        checks = self.checks
        width = self.retrieval.width
        item_idx = self.passages.text[passage]
        item = self.items[item_idx]
        answer = self.answers[item_idx]
        centered_start = self.passages.start[passage] - (checks.excerpt - width) // 2
        excerpt = item[max(0, min(centered_start, len(item) - checks.excerpt)) :][
            : checks.excerpt
        ]

        span_len = len(excerpt) * 3 // 2
        context = slice(
            max(0, start - span_len), start + width + span_len + len(answer)
        )
        span = self._best_stretch(text[context], excerpt, span_len)
        unique_words = np.unique(excerpt)

        lcs_len = common_subsequence_length(excerpt.tolist(), span.tolist())
        if len(answer):
            has_answer = answer.tobytes() in unshingled[context].tobytes()
        else:
            idf = self.weights.idf[unique_words % NUM_TERMS]
            matched_idf = idf[np.isin(unique_words, span)]
            has_idf_coverage = matched_idf.sum() >= checks.key_share * idf.sum()
            has_answer = has_idf_coverage and len(matched_idf) >= checks.key_words
        min_share = checks.paraphrase_share if has_answer else checks.copy_share
        if lcs_len >= max(checks.least_words, min_share * len(excerpt)):
            return _MatchEvidence(lcs_len / len(excerpt), bool(has_answer))
        return None

    def _best_stretch(
        self, text: np.ndarray, excerpt: np.ndarray, span_len: int
    ) -> np.ndarray:
        """Return an exact match, or the ``span_len`` words with the most IDF-weighted overlap."""
        if excerpt.tobytes() in text.tobytes():
            return excerpt
        # Divide each word's weight by its count so that a run of one word cannot dominate.
        words, inverse, counts = np.unique(
            text, return_inverse=True, return_counts=True
        )
        weight = self.weights.idf[words % NUM_TERMS] * np.isin(words, excerpt) / counts
        start = np.convolve(
            weight[inverse], np.ones(min(span_len, len(text))), "valid"
        ).argmax()
        return text[start : start + span_len]


def _rowwise_isin(elements: np.ndarray, test_elements: np.ndarray) -> np.ndarray:
    """Return whether each entry of ``elements`` occurs in the same row of ``test_elements``."""
    mask = np.zeros(elements.shape, bool)
    for column in test_elements.T if len(elements) else ():
        mask |= elements == column[:, None]
    return mask
