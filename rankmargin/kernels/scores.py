"""Dot product scores between a tile's queries and candidates, reduced within the task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rankmargin.kernels.arrays import search_sorted_ids, find_runs, to_matrix, to_vector

QUERY, CANDIDATE, EXCLUDED, PROBE = range(4)
SCORES_PER_CHUNK = 250_000


class ScoreTile:
    """Query and candidate vectors sorted by id, and the pairs excluded from matching.

    Input rows are tagged with a ``role``. Vector rows have ``id`` and ``factors``; pair rows have
    the query in ``id`` and the candidate in ``match_id``.
    """

    def __init__(self, rows: pa.Table, width: int, skip_self: bool = False):
        queries, self.candidate_rows, self._excluded, self.probes = (
            rows.filter(pc.equal(rows["role"], role)).sort_by("id")
            for role in (QUERY, CANDIDATE, EXCLUDED, PROBE)
        )
        self.candidate_ids = to_vector(self.candidate_rows["id"])
        self.candidates = to_matrix(self.candidate_rows["factors"], width)
        self._skip_self = skip_self
        self.ask(queries)

    def ask(self, queries: pa.Table) -> None:
        """Replace the queries, keeping the same candidates. ``queries`` must be sorted by id."""
        self.query_rows, self.query_ids = queries, to_vector(queries["id"])
        self.queries = to_matrix(queries["factors"], self.candidates.shape[1])

        self_ids = self.query_ids if self._skip_self else self.query_ids[:0]
        excluded = self._excluded
        row, has_row = search_sorted_ids(
            self.query_ids, np.append(to_vector(excluded["id"]), self_ids)
        )
        col, has_col = search_sorted_ids(
            self.candidate_ids, np.append(to_vector(excluded["match_id"]), self_ids)
        )
        row = row[has_row & has_col]
        col = col[has_row & has_col]
        self.excluded_counts = np.bincount(row, minlength=len(self.query_ids))
        self._excluded_ends = self.excluded_counts.cumsum()
        self._excluded_pairs = np.sort(row * len(self.candidates) + col)

    def is_excluded(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        return search_sorted_ids(
            self._excluded_pairs, rows * len(self.candidates) + columns
        )[1]

    def scores(self, rows: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield successive slices of ``rows`` with their scores. Excluded pairs score -inf."""
        candidates = np.ascontiguousarray(self.candidates.T)
        chunk_size = max(16, SCORES_PER_CHUNK // len(self.candidates))
        for start in range(0, len(rows), chunk_size):
            chunk = rows[start : start + chunk_size]
            scores = self.queries[chunk] @ candidates
            counts = self.excluded_counts[chunk]
            offsets = np.repeat(self._excluded_ends[chunk] - counts.cumsum(), counts)
            columns = self._excluded_pairs[np.arange(len(offsets)) + offsets] % len(
                self.candidates
            )
            scores[np.repeat(np.arange(len(chunk)), counts), columns] = -np.inf
            yield slice(start, start + chunk_size), scores

    def best_matches(
        self, rows: np.ndarray, k: int, decimals: int | None
    ) -> pa.RecordBatch:
        """Return the exact top ``k`` matches for each row by scoring all candidates."""
        batches = []
        for chunk, scores in self.scores(rows):
            row, column = top_k_candidates(scores, k, decimals)
            batches.append(
                self.matches(rows[chunk][row], column, scores[row, column], k, decimals)
            )
        return pa.concat_batches(batches)

    def matches(
        self,
        row: np.ndarray,
        column: np.ndarray,
        score: np.ndarray,
        k: int,
        decimals: int | None,
    ) -> pa.RecordBatch:
        """Return the top ``k`` of the given scored pairs per row, breaking ties by smaller id."""
        score = _round_scores(score, decimals)
        order = np.lexsort((column, -score, row))
        starts, counts = find_runs(row[order])
        rank = np.arange(len(order)) - np.repeat(starts, counts) + 1
        order = order[rank <= k]
        return pa.record_batch(
            {
                "id": self.query_ids[row[order]],
                "place": rank[rank <= k].astype(np.int32),
                "match_id": self.candidate_ids[column[order]],
                "score": score[order],
            }
        )


def _round_scores(scores: np.ndarray, decimals: int | None) -> np.ndarray:
    return scores if decimals is None else scores.round(decimals)


def top_k_candidates(
    scores: np.ndarray, k: int, decimals: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of a small superset of each row's top ``k``, without sorting the row.

    Columns are assigned to buckets round-robin. The k-th largest bucket maximum is a lower bound on
    the k-th largest score, and few scores reach it.
    """
    n_rows, n_columns = scores.shape
    n_buckets = min(n_columns, 8 * k)
    threshold = np.full(n_rows, np.finfo(float).min)
    if n_buckets >= k:
        maxima = (
            scores[:, : n_columns - n_columns % n_buckets]
            .reshape(n_rows, -1, n_buckets)
            .max(axis=1)
        )
        tolerance = 0 if decimals is None else 10.0**-decimals
        threshold = np.maximum(
            threshold, np.partition(maxima, -k, axis=1)[:, -k] - tolerance
        )
    row, column = np.divmod(np.flatnonzero(scores >= threshold[:, None]), n_columns)
    if len(row) <= n_buckets * n_rows:
        return row, column
    # Many ties: only the first k columns in a run of equal scores can be in the top k.
    values = _round_scores(scores[row, column], decimals)
    is_excess_tie = np.zeros(len(row), bool)
    cum_ties = np.append(
        0, ((values[1:] == values[:-1]) & (row[1:] == row[:-1])).cumsum()
    )
    is_excess_tie[k:] = cum_ties[k:] - cum_ties[:-k] == k
    return row[~is_excess_tie], column[~is_excess_tie]
