"""Per-task nearest-neighbour search: random projections, kd-trees and early termination.

Under m Gaussian projections, a squared distance d becomes d times a chi-square variable with m
degrees of freedom. With a chosen probability, a row closer than the current k-th neighbour thus has
a projected squared distance of at most the corresponding chi-square quantile (``reach``) times that
neighbour's squared distance, so the search can stop at this radius.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import exp, lgamma, log

import numpy as np

from rankmargin.kernels.arrays import find_runs
from rankmargin.llm.words import positions_within_runs

LEAF_ROWS = 256
# Initial and maximum number of rows verified between radius checks.
FIRST_STEP, LONGEST_STEP = 64, 1024

TUNING_QUERIES = 64
# Per-dimension cost of fetching and verifying a row, relative to computing a projected distance.
VERIFICATION_COST = 4

# Relative tolerance for rounding error, so that ties and duplicates are never pruned.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class ProjectedSpace:
    """Reduces a metric to Euclidean distance and projects it. Higher scores always mean closer.

    For inner products, rows are divided by the maximum norm (``longest``) and lifted onto the unit
    sphere with an extra coordinate, which is zero for queries (Neyshabur and Srebro, 2015).
    """

    metric: str
    longest: float
    directions: np.ndarray

    @classmethod
    def draw(
        cls, metric: str, width: int, max_norm: float, projections: int, seed: int
    ) -> ProjectedSpace:
        directions = np.random.default_rng(seed).standard_normal(
            (width + 1, projections)
        )
        # Normalize the extra coordinate: all low-norm rows share it, so an outlier would skew every query.
        directions[-1] *= np.sqrt(projections / _squared_norms(directions[-1]))
        return cls(metric, max_norm, directions)

    @property
    def width(self) -> int:
        return len(self.directions) - 1

    @property
    def projections(self) -> int:
        return self.directions.shape[1]

    def project_queries(self, vectors: np.ndarray) -> np.ndarray:
        return (
            vectors if self.metric == "euclidean" else _l2_normalize(vectors)
        ) @ self.directions[:-1]

    def project_rows(self, vectors: np.ndarray) -> np.ndarray:
        if self.metric != "inner_product":
            return self.project_queries(vectors)
        scaled = vectors / self.longest
        extra_coordinate = np.sqrt(np.maximum(0, 1 - _squared_norms(scaled)))
        return np.column_stack([scaled, extra_coordinate]) @ self.directions

    def radius(
        self, queries: np.ndarray, scores: np.ndarray, reach: float
    ) -> np.ndarray:
        """Return the squared projected radius each query must search to improve on its score."""
        intercepts, slopes = self.radius_terms(queries, reach)
        return intercepts - slopes * scores

    def radius_terms(
        self, queries: np.ndarray, reach: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's coefficients in ``radius = intercept - slope * score``."""
        slopes = np.full(
            len(queries), reach if self.metric == "euclidean" else 2 * reach
        )
        if self.metric == "inner_product":
            slopes /= np.sqrt(_squared_norms(queries)) * self.longest
        return (
            2 * reach * (self.metric != "euclidean") + slopes * self.rounding(queries),
            slopes,
        )

    def rounding(self, queries: np.ndarray) -> np.ndarray:
        """Return a per-query bound on the rounding error between two computations of a score."""
        norms = np.sqrt(_squared_norms(queries))
        scales = {
            "inner_product": norms * self.longest,
            "euclidean": (norms + self.longest) ** 2,
        }
        return TOLERANCE * scales.get(self.metric, np.ones(len(queries)))

    def all_scores(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        if self.metric == "euclidean":
            return -_squared_distances(queries, rows)
        return (
            _l2_normalize(queries) @ _l2_normalize(rows).T
            if self.metric == "cosine"
            else queries @ rows.T
        )

    def pair_scores(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Score aligned pairs. Results are bitwise independent of the batch, so duplicates tie."""
        if self.metric == "euclidean":
            return -_squared_norms(queries - rows)
        if self.metric == "cosine":
            queries = _l2_normalize(queries)
            rows = _l2_normalize(rows)
        return (queries * rows).sum(axis=1)


@dataclass(frozen=True)
class KdPartition:
    """The top levels of a kd-tree in heap layout, with the bounding box of each leaf region."""

    axes: np.ndarray
    cuts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> KdPartition:
        num_regions = 2**depth
        axes = np.zeros(num_regions, int)
        cuts = np.zeros(num_regions)
        lows, highs = (
            np.full((2 * num_regions, points.shape[1]), bound)
            for bound in (-np.inf, np.inf)
        )
        points_by_node = {1: points}
        for node in range(1, num_regions):
            node_points = points_by_node.pop(node)
            left = 2 * node
            right = 2 * node + 1
            if len(node_points):
                axes[node] = np.ptp(node_points, axis=0).argmax()
                cuts[node] = np.median(node_points[:, axes[node]])
            is_right = node_points[:, axes[node]] > cuts[node]
            points_by_node[left], points_by_node[right] = (
                node_points[~is_right],
                node_points[is_right],
            )
            lows[[left, right]], highs[[left, right]] = lows[node], highs[node]
            highs[left, axes[node]] = lows[right, axes[node]] = cuts[node]
        return cls(axes, cuts, lows[num_regions:], highs[num_regions:])

    @property
    def regions(self) -> int:
        return len(self.axes)

    def region_of(self, points: np.ndarray) -> np.ndarray:
        node = np.ones(len(points), int)
        for _ in range(self.regions.bit_length() - 1):
            node = 2 * node + (
                points[np.arange(len(points)), self.axes[node]] > self.cuts[node]
            )
        return node - self.regions


class KdTree:
    """A kd-tree over projected points, stored as its leaves and their bounding boxes."""

    def __init__(self, points: np.ndarray):
        leaves = _split_into_leaves(points, np.arange(len(points)))
        self._rows = np.concatenate(leaves)
        self._starts = [0, *accumulate(map(len, leaves))]
        self._points = np.ascontiguousarray(_as_right_factor(points[self._rows]).T)
        self._lows = np.array([points[leaf].min(axis=0) for leaf in leaves])
        self._highs = np.array([points[leaf].max(axis=0) for leaf in leaves])

    def nearest_first(
        self, point: np.ndarray, get_radius: Callable[[], float]
    ) -> Iterator[np.ndarray]:
        """Yield row indices nearest first, in growing batches, within a shrinking search radius.

        A row is ready once no unvisited leaf's bounding box is closer. Leaves are visited in order
        of box distance. Each round visits twice as many as the last, and at least all those that
        could contain a row closer than the nearest pending one.
        """
        box_distances = squared_box_distances(point[None], self._lows, self._highs)[0]
        leaf_order, (left_factor,) = box_distances.argsort().tolist(), _as_left_factor(
            point[None]
        )
        rows = np.zeros(0, int)
        distances = np.zeros(0)
        num_visited = 0
        batch_size = FIRST_STEP
        while (
            num_visited < len(leaf_order)
            and box_distances[leaf_order[num_visited]] <= get_radius()
        ):
            num_closer = (
                np.count_nonzero(box_distances <= distances.min(initial=get_radius()))
                if len(rows)
                else 0
            )
            stop = max(2 * num_visited + 1, num_closer)
            slices, num_visited = self._stretches(leaf_order[num_visited:stop]), stop
            rows = np.concatenate([rows, *(self._rows[span] for span in slices)])
            distances = np.concatenate(
                [distances, *(left_factor @ self._points[:, span] for span in slices)]
            )
            frontier = (
                box_distances[leaf_order[num_visited]]
                if num_visited < len(leaf_order)
                else np.inf
            )
            is_ready = distances <= min(frontier, get_radius())
            if not len(ready_idx := is_ready.nonzero()[0]):
                continue
            ready_idx = ready_idx.take(distances.take(ready_idx).argsort())
            queue = rows.take(ready_idx)
            queue_distances = distances.take(ready_idx)
            while count := min(
                batch_size, queue_distances.searchsorted(get_radius(), "right")
            ):
                yield queue[:count]
                queue = queue[count:]
                queue_distances = queue_distances[count:]
                batch_size = min(LONGEST_STEP, 2 * batch_size)
            if frontier > get_radius():
                return
            rows = rows[~is_ready]
            distances = distances[~is_ready]

    def _stretches(self, leaves: list[int]) -> list[slice]:
        """Return the leaves' row slices, merging adjacent ones so they share one matrix product."""
        leaf_set = set(leaves)
        bounds = [
            self._starts[boundary]
            for boundary in sorted(leaf_set ^ {leaf + 1 for leaf in leaf_set})
        ]
        return list(map(slice, bounds[::2], bounds[1::2]))


def search_cell(
    space: ProjectedSpace,
    rows: tuple[np.ndarray, np.ndarray],
    queries: tuple[np.ndarray, np.ndarray],
    min_scores: np.ndarray,
    k: int,
    reach: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query ids, row ids and scores of each query's top ``k`` rows meeting its minimum score.

    ``rows`` and ``queries`` are (ids, vectors) tuples. Each query verifies candidates in order of
    projected distance. Its radius shrinks as closer rows are found, and rows outside the radius are
    never scored.
    """
    (row_ids, row_vectors), (query_ids, query_vectors) = rows, queries
    tree = KdTree(space.project_rows(row_vectors))
    points = space.project_queries(query_vectors)
    tolerances = space.rounding(query_vectors)
    intercepts, slopes = space.radius_terms(query_vectors, reach)
    buffer = np.empty((LONGEST_STEP, space.width))

    def search(query_idx: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vector = query_vectors[query_idx, None]
        min_score = min_scores[query_idx]
        tolerance = tolerances[query_idx]
        candidates, approx_scores, radius = (
            np.zeros(0, int),
            np.zeros(0),
            intercepts[query_idx] - slopes[query_idx] * min_score,
        )
        for batch in tree.nearest_first(points[query_idx], lambda: radius):
            row_vectors.take(batch, axis=0, out=buffer[: len(batch)], mode="clip")
            scores = space.all_scores(vector, buffer[: len(batch)])[0]
            (hits,) = (scores >= min_score - tolerance).nonzero()
            if len(hits) and len(
                hits := hits[row_ids[batch[hits]] != query_ids[query_idx]]
            ):
                candidates = np.concatenate([candidates, batch[hits]])
                approx_scores = np.concatenate([approx_scores, scores[hits]])
                if len(candidates) >= k:
                    min_score = max(
                        min_score, np.partition(approx_scores, -k)[-k] - tolerance
                    )
                    radius = intercepts[query_idx] - slopes[query_idx] * min_score
        candidates = candidates[approx_scores >= min_score - tolerance]
        ids = row_ids[candidates]
        scores = space.pair_scores(vector, row_vectors[candidates])
        top_k = np.lexsort((ids, -scores))[:k]
        return np.full(len(top_k), query_ids[query_idx]), ids[top_k], scores[top_k]

    return tuple(map(np.concatenate, zip(*map(search, range(len(query_ids))))))


def select_cheapest_space(
    spaces: Sequence[ProjectedSpace], sample: np.ndarray, k: int, confidence: float
) -> ProjectedSpace:
    """Return the space with the lowest estimated cost for a top-``k`` search within the sample.

    More projections increase the per-row cost but leave fewer rows inside the radius to verify.
    """
    queries = sample[:TUNING_QUERIES]

    def estimate_cost(space: ProjectedSpace) -> float:
        min_scores = np.sort(space.all_scores(queries, sample))[:, -k - 1]
        radius = space.radius(
            queries, min_scores, chi_square_quantile(confidence, space.projections)
        )
        distances = _squared_distances(
            space.project_queries(queries), space.project_rows(sample)
        )
        return space.projections + VERIFICATION_COST * space.width * np.mean(
            distances.T <= radius
        )

    return min(spaces, key=estimate_cost) if len(sample) > k else spaces[0]


def top_k_per_query(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's top ``k`` results by descending score, breaking ties by smaller id."""
    order = np.lexsort((ids, -scores, query_ids))
    order = order[positions_within_runs(find_runs(query_ids[order])[1]) < k]
    return query_ids[order], ids[order], scores[order]


def squared_box_distances(
    points: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each point to each bounding box."""
    return _squared_norms(points[:, None] - points[:, None].clip(lows, highs))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert the chi-square CDF with ``dof`` degrees of freedom by bisection."""
    if not 0 < probability < 1:
        raise ValueError("The confidence must lie between 0 and 1")
    low, high = 0.0, 100.0 + 4 * dof
    for _ in range(60):
        mid = (low + high) / 2
        exponents = (dof / 2 + i for i in range(int(mid) + 100))
        cdf = sum(exp(a * log(mid / 2) - mid / 2 - lgamma(a + 1)) for a in exponents)
        low, high = (mid, high) if cdf < probability else (low, mid)
    return high


def _split_into_leaves(points: np.ndarray, indices: np.ndarray) -> list[np.ndarray]:
    """Recursively split at the median of the widest axis until each part fits in a leaf."""
    if len(indices) <= LEAF_ROWS:
        return [indices]
    axis = np.ptp(points[indices], axis=0).argmax()
    halves = np.array_split(indices[points[indices, axis].argsort(kind="stable")], 2)
    return [leaf for half in halves for leaf in _split_into_leaves(points, half)]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return (vectors * vectors).sum(axis=-1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(_squared_norms(vectors))[:, None]


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute all pairwise squared distances with a single matrix product."""
    return _as_left_factor(left) @ _as_right_factor(right).T


def _as_left_factor(points: np.ndarray) -> np.ndarray:
    return np.column_stack([-2 * points, _squared_norms(points), np.ones(len(points))])


def _as_right_factor(points: np.ndarray) -> np.ndarray:
    return np.column_stack([points, np.ones(len(points)), _squared_norms(points)])
