"""Approximate top-k search within a tile, using inverted lists (IVF) with adaptive probing."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np

from rankmargin.kernels.arrays import batch_padded_groups, find_runs
from rankmargin.kernels.scores import ScoreTile, top_k_candidates

CANDIDATES_PER_LIST = 48
# Every query ranks all lists, so their number is capped. Beyond the cap, lists grow longer.
MOST_LISTS = 1024
MIN_PROBES = 4
# Few searches probe more lists than this, so the remaining lists are ranked lazily.
RANKED_FIRST = 160
KMEANS_ITERATIONS = 4
CLUSTERING_SAMPLE = 2**17
SCORES_PER_CHUNK = 2**17


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    augmented = np.vstack([centroids.T, -(centroids * centroids).sum(axis=1) / 2])
    chunk_size = 1 + SCORES_PER_CHUNK // len(centroids)
    chunks = np.split(vectors, range(chunk_size, len(vectors), chunk_size))
    chunks = (np.hstack([chunk, np.ones((len(chunk), 1))]) for chunk in chunks)
    return np.concatenate([(chunk @ augmented).argmax(axis=1) for chunk in chunks])


def cluster_sums(vectors: np.ndarray, labels: np.ndarray, count: int) -> np.ndarray:
    """Return each cluster's vector sum, with the cluster size as the last column."""
    return np.column_stack(
        [np.bincount(labels, column, count) for column in (*vectors.T, None)]
    )


def centroids_from_sums(sums: np.ndarray) -> np.ndarray:
    """Return the centroids of the non-empty clusters."""
    non_empty = sums[sums[:, -1] > 0]
    return non_empty[:, :-1] / non_empty[:, -1:]


def assign_lists(vectors: np.ndarray) -> np.ndarray:
    """Assign each vector to a list, using k-means on at most ``CLUSTERING_SAMPLE`` samples."""
    n_lists = min(ceil(len(vectors) / CANDIDATES_PER_LIST), MOST_LISTS)
    shuffled = np.random.default_rng(0).permutation(len(vectors))
    centroids = vectors[shuffled[:n_lists]]
    sample = vectors[np.sort(shuffled[:CLUSTERING_SAMPLE])]
    for _ in range(KMEANS_ITERATIONS):
        centroids = centroids_from_sums(
            cluster_sums(sample, nearest_centroids(sample, centroids), n_lists)
        )
    return nearest_centroids(vectors, centroids)


def estimate_missing_matches(new_matches: float, probed: range, n_lists: int) -> float:
    """Estimate the matches still missing per query from the new matches in the last probe round.

    New matches fall off quickly with the logarithm of the probe count, so the remainder is about
    one more doubling at the latest rate, scaled by the fraction of lists not yet probed.
    """
    return new_matches / log2(probed.stop / probed.start) * (1 - probed.stop / n_lists)


class InvertedLists:
    """An inverted list index over a tile's candidates. ``scored`` counts the pairs scored so far.

    Pairs are prefiltered by approximate float32 scores, on vectors scaled to entries in [-1, 1].
    The filter allows for rounding error, and the pairs that pass are rescored exactly.
    """

    def __init__(self, tile: ScoreTile, list_ids: np.ndarray):
        self._tile, self.scored = tile, 0
        order = np.argsort(list_ids, kind="stable")
        candidates = tile.candidates
        self._members = np.split(order, find_runs(list_ids[order])[0][1:])
        self._scale = max(candidates.max(), -candidates.min()) or 1.0
        self._vectors = [
            self._as_columns(candidates[members]) for members in self._members
        ]
        rel_error = (candidates.shape[1] + 4) * np.finfo(np.float32).eps
        self._slack = [
            rel_error * np.abs(vecs).sum(axis=0).max() + 1e-30 for vecs in self._vectors
        ]
        self.centroids = np.array(
            [candidates[members].mean(axis=0) for members in self._members]
        )
        self._signposts = self._as_columns(
            self.centroids - np.median(self.centroids, axis=0)
        )

    def search(
        self, rows: np.ndarray, min_scores: np.ndarray, k: int, may_miss: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return row, column and score of each query's top ``k`` matches above ``min_scores``.

        Each query probes lists in descending order of centroid score, and the probe count grows by
        50% per round. Probing stops once the estimated missing matches per query are at most
        ``may_miss``, except for queries that still have fewer than ``k`` matches.
        """
        queries = self._tile.queries[rows]
        norms = np.abs(queries).max(axis=1)
        norms[norms == 0] = 1
        scaled_queries = (queries / norms[:, None]).astype(np.float32)
        bound = queries.shape[1] + 1
        ranking = self._ranking(scaled_queries, RANKED_FIRST)
        columns = np.full((len(rows), k), -1)
        scores = np.repeat(min_scores[:, None], k, axis=1)
        active, start, stop = np.arange(len(rows)), 0, 1
        while len(active) and start < len(self.centroids):
            if ranking.shape[1] < min(stop, len(self.centroids)):
                ranking = self._ranking(scaled_queries, len(self.centroids))
            thresholds = (
                (scores[:, -1] / norms / self._scale)
                .clip(-bound, bound)
                .astype(np.float32)
            )
            query, column = self._probe(
                rows, scaled_queries, thresholds, active, ranking[active, start:stop], k
            )
            exact_scores = self._exact_scores(rows[query], column)
            is_better = exact_scores > scores[query, -1]
            hits = query[is_better], column[is_better], exact_scores[is_better]
            is_allowed = ~self._tile.is_excluded(rows[hits[0]], hits[1])
            n_added = _merge_top_k(
                columns, scores, *(array[is_allowed] for array in hits)
            )
            if stop >= MIN_PROBES:
                missing = estimate_missing_matches(
                    n_added.mean(), range(start, stop), len(self.centroids)
                )
                active = active[(missing > may_miss) | np.isneginf(scores[active, -1])]
            start, stop = stop, ceil(1.5 * stop)
        query, position = np.nonzero(columns >= 0)
        return rows[query], columns[query, position], scores[query, position]

    def _as_columns(self, vectors: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(vectors.T / self._scale, np.float32)

    def _ranking(self, scaled_queries: np.ndarray, depth: int) -> np.ndarray:
        """Return each query's top ``depth`` lists in descending order of centroid score."""
        n_lists = len(self.centroids)
        depth = min(depth, n_lists)
        id_mask = 2 ** (n_lists - 1).bit_length() - 1
        ranking = np.empty((len(scaled_queries), depth), np.min_scalar_type(n_lists))
        chunk_size = 1 + SCORES_PER_CHUNK // n_lists
        for start in range(0, len(scaled_queries), chunk_size):
            scores = scaled_queries[start : start + chunk_size] @ self._signposts
            # Positive floats sort like their bit patterns, so the low bits can store the list id.
            keys = (scores.max(axis=1, keepdims=True) - scores).view(np.int32)
            keys &= ~id_mask
            keys |= np.arange(n_lists, dtype=np.int32)
            keys.partition(depth - 1)
            ranking[start : start + chunk_size] = np.sort(keys[:, :depth]) & id_mask
        return ranking

    def _probe(
        self,
        rows: np.ndarray,
        scaled_queries: np.ndarray,
        thresholds: np.ndarray,
        active: np.ndarray,
        list_ids: np.ndarray,
        k: int,
    ) -> list[np.ndarray]:
        """Probe each query's lists and return the (query, column) pairs that may beat its threshold."""
        hits = [(active[:0], active[:0])]
        for list_id, query_idx in self._visitors(active, list_ids):
            members = self._members[list_id]
            cutoffs = thresholds[query_idx] - self._slack[list_id]
            scores = scaled_queries.take(query_idx, axis=0) @ self._vectors[list_id]
            self.scored += scores.size
            (hit_rows,) = (scores.max(axis=1) >= cutoffs).nonzero()
            if not len(hit_rows):
                continue
            query_idx = query_idx[hit_rows]
            is_hit = scores[hit_rows] >= cutoffs[hit_rows, None]
            if np.count_nonzero(is_hit) <= 2 * k * len(query_idx):
                row, column = np.divmod(np.flatnonzero(is_hit), len(members))
            else:
                exact_scores = (
                    self._tile.queries[rows[query_idx]]
                    @ self._tile.candidates[members].T
                )
                max_excluded = self._tile.excluded_counts[rows[query_idx]].max()
                row, column = top_k_candidates(exact_scores, k + max_excluded, None)
            hits.append((query_idx[row], members[column]))
        return list(map(np.concatenate, zip(*hits)))

    def _visitors(
        self, active: np.ndarray, list_ids: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each list id with the queries that probe it, in chunks of bounded size."""
        order = np.argsort(list_ids.ravel(), kind="stable")
        queries_by_list = active[order // list_ids.shape[1]]
        stop = 0
        for list_id, count in enumerate(np.bincount(list_ids.ravel()).tolist()):
            chunk_size = 1 + SCORES_PER_CHUNK // len(self._members[list_id])
            for start in range(stop, stop := stop + count, chunk_size):
                yield list_id, queries_by_list[start : min(start + chunk_size, stop)]

    def _exact_scores(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        queries = self._tile.queries
        candidates = self._tile.candidates
        scores = np.empty(len(rows))
        chunk_size = 1 + SCORES_PER_CHUNK // (4 * queries.shape[1])
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(rows), chunk_size)
        ):
            pairs = queries.take(rows[chunk], axis=0), candidates.take(
                columns[chunk], axis=0
            )
            scores[chunk] = np.einsum("ij,ij->i", *pairs)
        return scores


def _merge_top_k(
    columns: np.ndarray,
    scores: np.ndarray,
    query: np.ndarray,
    column: np.ndarray,
    score: np.ndarray,
) -> np.ndarray:
    """Merge hits into each query's descending top k in place. Return the number added per query."""
    k = scores.shape[1]
    n_added = np.zeros(len(scores), int)
    order = np.argsort(query)
    starts, counts = find_runs(query[order])
    for groups, entries, mask in batch_padded_groups(counts):
        query_idx = query[order[starts[groups]]]
        hit_idx = order[entries]
        all_scores = np.hstack(
            [scores[query_idx], np.where(mask, score[hit_idx], -np.inf)]
        )
        all_columns = np.hstack(
            [columns[query_idx], np.where(mask, column[hit_idx], -1)]
        )
        top_k = np.lexsort((all_columns, -all_scores))[:, :k]
        scores[query_idx], columns[query_idx] = (
            np.take_along_axis(array, top_k, 1) for array in (all_scores, all_columns)
        )
        n_added[query_idx] = (top_k >= k).sum(axis=1)
    return n_added
