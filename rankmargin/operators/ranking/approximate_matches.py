"""Approximate maximum inner product search using a two-level inverted file (IVF) index.

Candidates are clustered into regions (coarse clusters that fit in one task), and each region into
inverted lists. A query probes regions, and the lists within each, in order of centroid score. The
number of regions to probe is tuned for the target recall with an exact search on a query sample.
Within a region, more lists are probed until the matches stop improving.

Regions are as large as a task can hold, because each region probe shuffles the query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankmargin.kernels.arrays import (
    slice_batches,
    lookup_row_indices,
    find_runs,
    to_matrix,
    to_vector,
)
from rankmargin.kernels.inverted_lists import (
    InvertedLists,
    assign_lists,
    cluster_sums,
    centroids_from_sums,
    nearest_centroids,
)
from rankmargin.kernels.scores import CANDIDATE, EXCLUDED, QUERY, ScoreTile
from rankmargin.operators.factorization.vector_tables import collect_vectors
from rankmargin.operators.ranking.matches import (
    MATCHES_SCHEMA,
    SearchSpec,
    gather_tiles,
    top_matches,
)
from rankmargin.plans.frames import create_local_df
from rankmargin.plans.reduce import sum_over_batches
from rankmargin.plans.sizing import CountedTable, broadcast_if_small
from rankmargin.plans.workspace import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with,
    eager_shuffle_cleanup,
)

CANDIDATES_PER_REGION = 400_000
# Caps the size of the centroid matrix sent to every task. Above it, regions get more cells instead.
MOST_CENTROID_NUMBERS = 2**20
# Queries routed to a cell are hashed into cohorts that share an early-stopping decision. Cohorts
# start at this size and grow once every core has one. A task holds one cohort at a time.
QUERIES_PER_COHORT = 4000
MOST_QUERIES_PER_COHORT = 40_000
PROBES_PER_TILE = 1_500_000
# Number of sampled queries for which an exact search computes the ground truth.
NUM_TUNING_QUERIES = 500
# Number of (query, centroid) pairs ranked per batch.
RANKING_BATCH_SIZE = 2**19

# Sorted matches per query. The cost is the negated score, so an ascending sort puts the best first.
_QUERY_MATCHES_SCHEMA = (
    "id bigint, matches array<struct<cost: double, match_id: bigint>>"
)


@dataclass(frozen=True)
class InvertedIndex:
    """Candidates with their ``region``, ``cell`` and ``list``, plus the cell count per region.

    A region that is too large for one task is hash-partitioned by id into cells. Cell ids are
    unique across regions.
    """

    entries: DataFrame
    centroids: np.ndarray
    cells: list[int]


class _CellRouter(NamedTuple):
    """Ranks cells for a query by their region's centroid score plus a per-region ``bonus``."""

    centroids: np.ndarray
    bonus: np.ndarray
    cells: list[int]

    def order(self, vectors: np.ndarray) -> np.ndarray:
        scores = vectors @ self.centroids.T + self.bonus
        return np.argsort(-scores.repeat(self.cells, axis=1), axis=1, kind="stable")

    def visits(
        self, batches: Iterator[pa.RecordBatch], ranks: range, kept: Sequence[str]
    ) -> Iterator[pa.RecordBatch]:
        """Yield a row per query and rank with the ``kept`` columns, ``rank`` and ``cell``."""
        width = self.centroids.shape[1]
        batch_size = 1 + RANKING_BATCH_SIZE // (sum(self.cells) + len(ranks) * width)
        for batch in slice_batches(batches, batch_size):
            cells = self.order(to_matrix(batch["factors"], width))[
                :, ranks.start : ranks.stop
            ]
            exploded = batch.select(kept).take(np.arange(len(batch)).repeat(len(ranks)))
            exploded = exploded.append_column(
                "rank", pa.array(np.tile(ranks, len(batch)), pa.int32())
            )
            yield exploded.append_column("cell", pa.array(cells.ravel(), pa.int32()))


def build_index(candidates: CountedTable, width: int, passes: int = 4) -> InvertedIndex:
    """Build an index of ``(id, factors)`` rows using ``passes`` full k-means iterations."""
    target_regions = ceil(candidates.size / CANDIDATES_PER_REGION)
    candidates_df = candidates.rows
    n_regions = min(target_regions, ceil(MOST_CENTROID_NUMBERS / max(width, 1)))
    seeds = candidates_df.orderBy(F.xxhash64("id")).limit(n_regions).toArrow()
    centroids = to_matrix(seeds["factors"], width)
    for _ in range(passes if n_regions > 1 else 0):
        add_sums = partial(_add_cluster_sums, centroids=centroids)
        centroids = centroids_from_sums(
            sum_over_batches(candidates_df, (len(centroids), width + 1), add_sums)
        )

    def assign_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            region = nearest_centroids(to_matrix(batch["factors"], width), centroids)
            yield batch.append_column("region", pa.array(region))

    def add_list_ids(cell: pa.Table) -> pa.Table:
        order = np.argsort(to_vector(cell["id"]))
        list_ids = np.empty(len(cell), np.int64)
        list_ids[order] = assign_lists(to_matrix(cell["factors"], width)[order])
        return cell.append_column("list", pa.array(list_ids))

    def lookup_by_region(values: list[int]) -> Column:
        return F.from_json(F.lit(str(values)), "array<int>")[F.expr("int(region)")]

    schema = "id bigint, factors array<double>, region bigint"
    clustered_df = candidates_df.mapInArrow(assign_regions, schema)
    region_sizes = (
        dict(clustered_df.groupBy("region").count().collect())
        if target_regions > 2
        else {}
    )
    cell_counts = [
        ceil(region_sizes.get(r, 1) / (2 * CANDIDATES_PER_REGION))
        for r in range(len(centroids))
    ]
    cell_offset = lookup_by_region(list(accumulate(cell_counts, initial=0)))
    entries_df = (
        clustered_df.withColumn(
            "cell",
            (
                cell_offset + F.pmod(F.xxhash64("id"), lookup_by_region(cell_counts))
            ).cast("int"),
        )
        .repartitionById(sum(cell_counts), "cell")
        .groupBy("cell")
        .applyInArrow(add_list_ids, f"{schema}, cell int, list bigint")
    )
    return InvertedIndex(checkpoint(entries_df), centroids, cell_counts)


def approximate_top_matches(
    search: SearchSpec, k: int, recall: float = 0.9
) -> DataFrame:
    """Approximate ``top_matches``, finding roughly the fraction ``recall`` of the true matches.

    Scores are exact. A query with fewer than ``k`` matches keeps probing until no cells remain.
    """
    spark = search.queries.rows.sparkSession
    if not search.candidates.size or not search.queries.size:
        return create_local_df(spark, [], MATCHES_SCHEMA)
    with eager_shuffle_cleanup(spark):
        matches_df = _search_index(
            search, build_index(search.candidates, search.width), k, recall
        )
    return matches_df.select("id", F.posexplode("matches")).selectExpr(
        "id", "pos + 1 AS place", "col.match_id", "-col.cost AS score"
    )


def _search_index(
    search: SearchSpec, index: InvertedIndex, k: int, recall: float
) -> DataFrame:
    """Probe cells in rounds. A query's first cell sets the score ``floor`` for later cells."""
    router, n_probes = _plan_probes(search, index, k, (1 + recall) / 2)
    probe_cells = partial(
        _search_cells, search, index, router, k=k, may_miss=(1 - recall) * k
    )
    (queries_df, n_queries), ranks, n_cells = search.queries, range(1), sum(index.cells)
    matches_df = probe_cells(
        CountedTable(queries_df.withColumn("floor", F.lit(-np.inf)), n_queries), ranks
    )
    is_complete = F.size("matches") == k
    has_incomplete = True
    merged_top_k = F.expr(
        f"slice(sort_array(flatten(collect_list(matches))), 1, {k}) AS matches"
    )
    while has_incomplete and ranks.stop < n_cells:
        matches_df, metrics = checkpoint_with(matches_df, whole=F.count_if(is_complete))
        has_incomplete = metrics["whole"] < n_queries
        needs_more_probes = ranks.stop < n_probes
        thresholds_df = matches_df.filter(is_complete).selectExpr(
            "id", f"-matches[{k - 1}].cost AS floor"
        )
        pending_df = queries_df.join(thresholds_df, "id", "left").filter(
            F.isnull("floor") | needs_more_probes
        )
        active_queries = checkpoint_with_count(pending_df.fillna(-np.inf, "floor"))
        if not active_queries.size:
            break
        ranks = range(
            ranks.stop, n_probes if needs_more_probes else min(2 * ranks.stop, n_cells)
        )
        matches_df = (
            matches_df.union(probe_cells(active_queries, ranks))
            .repartition("id")
            .groupBy("id")
            .agg(merged_top_k)
        )
    return matches_df


def _plan_probes(
    search: SearchSpec, index: InvertedIndex, k: int, target_recall: float
) -> tuple[_CellRouter, int]:
    """Return a router and the number of cells needed to reach ``target_recall`` on a sample.

    Ordering by distance suits vectors of equal norm; ordering by dot product suits most others.
    """
    distance_bias = -np.square(index.centroids).sum(axis=1) / 2
    routers = [
        _CellRouter(index.centroids, weight * distance_bias, index.cells)
        for weight in (1, 0)
    ]
    if sum(index.cells) == 1:
        return routers[0], 1
    sample = checkpoint_with_count(
        search.queries.rows.orderBy(F.hash("id"), "id").limit(NUM_TUNING_QUERIES)
    )
    ground_truth_df = top_matches(search.restricted_to(sample), k).select(
        "id", "match_id"
    )
    ground_truth_df = broadcast_if_small(*checkpoint_with_count(ground_truth_df), 2)
    true_matches = (
        index.entries.selectExpr("id AS match_id", "cell")
        .join(ground_truth_df, "match_id")
        .toArrow()
    )
    ids, vectors = collect_vectors(sample.rows, search.width)
    query_cell_indices = lookup_row_indices(ids, true_matches, "id"), to_vector(
        true_matches["cell"]
    )

    def count_required_probes(router: _CellRouter) -> int:
        cumulative_hits = np.bincount(
            router.order(vectors).argsort(axis=1)[query_cell_indices]
        ).cumsum()
        return 1 + int(
            np.searchsorted(cumulative_hits, target_recall * len(true_matches))
        )

    router = min(routers, key=count_required_probes)
    return router, count_required_probes(router)


def _search_cells(
    search: SearchSpec,
    index: InvertedIndex,
    router: _CellRouter,
    asking: CountedTable,
    ranks: range,
    k: int,
    may_miss: float,
) -> DataFrame:
    """Search each query's cells at the given ``ranks`` for matches scoring above its ``floor``."""

    def route_queries(*kept: str) -> DataFrame:
        schema = f"{asking.rows.select(*kept).schema.toDDL()}, rank int, cell int"
        return asking.rows.mapInArrow(
            partial(router.visits, ranks=ranks, kept=kept), schema
        )

    # To handle skew, replicate a hot cell per block of cohorts. A tile is one block and its cell.
    routed = CountedTable(
        route_queries("id", "factors", "floor"), asking.size * len(ranks)
    )
    block_size = max(
        QUERIES_PER_COHORT, routed.size / search.blocks_of(routed, PROBES_PER_TILE)
    )
    counts_by_cell = route_queries("id").groupBy("cell", "rank").count().groupBy("cell")
    layout, n_tiles = [], 0
    for cell, n_queries, max_per_rank in sorted(
        counts_by_cell.agg(F.sum("count"), F.max("count")).collect()
    ):
        n_blocks = ceil(n_queries / ceil(block_size))
        n_cohorts = n_blocks * ceil(max_per_rank / n_blocks / MOST_QUERIES_PER_COHORT)
        layout.append((cell, n_tiles, n_cohorts, n_blocks))
        n_tiles += n_blocks
    layout_schema = "cell int, first int, cohorts bigint, blocks int"
    layout_df = create_local_df(asking.rows.sparkSession, layout, layout_schema)
    layout_df = broadcast_if_small(layout_df, len(layout), 4)

    def assign_tiles(df: DataFrame, block_expr: str, *kept: str) -> DataFrame:
        joined_df = df.join(layout_df, "cell").selectExpr("*", f"{block_expr} AS block")
        return joined_df.selectExpr("id", *kept, "first + block AS tile")

    hashed_block = "pmod(hash(id), blocks)"
    all_blocks = "explode(sequence(0, blocks - 1))"
    cohort_expr = "rank * cohorts + pmod(hash(id), cohorts) AS cohort"
    parts = {
        QUERY: assign_tiles(
            routed.rows, hashed_block, "factors", "floor", "rank", cohort_expr
        ),
        CANDIDATE: assign_tiles(
            index.entries, all_blocks, "factors", "list", "-1L AS cohort"
        ),
    }
    if search.excluded is not None:
        cell_lookup_df = index.entries.selectExpr("id AS match_id", "cell")
        cell_lookup_df = broadcast_if_small(cell_lookup_df, search.candidates.size, 2)
        excluded_df = search.excluded.rows.join(cell_lookup_df, "match_id")
        parts[EXCLUDED] = assign_tiles(
            excluded_df, hashed_block, "match_id", "-1L AS cohort"
        )
    new_tile = partial(ScoreTile, width=search.width, skip_self=search.skip_self)
    probe_partition = partial(
        _probe_lists,
        new_tile=new_tile,
        k=k,
        may_miss=may_miss,
        decimals=search.decimals,
    )
    tiled_df = gather_tiles(parts, n_tiles).sortWithinPartitions("cohort")
    return tiled_df.mapInArrow(probe_partition, _QUERY_MATCHES_SCHEMA)


def _probe_lists(
    batches: Iterator[pa.RecordBatch],
    new_tile: Callable[[pa.Table], ScoreTile],
    k: int,
    may_miss: float,
    decimals: int | None,
) -> Iterator[pa.RecordBatch]:
    """Search a tile one cohort at a time. Its candidates and excluded pairs must come first."""
    tile = inverted_lists = None
    for rows in _iter_cohorts(batches):
        if tile is None:
            tile = new_tile(rows)
        elif len(tile.candidates):
            inverted_lists = inverted_lists or InvertedLists(
                tile, to_vector(tile.candidate_rows["list"])
            )
            tile.ask(rows.sort_by("id"))
            # Later cells contain fewer of the true matches, so they get a smaller miss budget.
            miss_budget = may_miss / (2 * rows["rank"][0].as_py() + 1)
            thresholds = to_vector(tile.query_rows["floor"])
            results = inverted_lists.search(
                np.arange(len(rows)), thresholds, k, miss_budget
            )
            yield _group_matches_by_query(tile.matches(*results, k, decimals))


def _iter_cohorts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    slices = (
        batch.slice(*run)
        for batch in batches
        for run in zip(*find_runs(to_vector(batch["cohort"])))
    )
    for _, cohort_slices in groupby(
        slices, lambda batch_slice: batch_slice["cohort"][0].as_py()
    ):
        yield pa.Table.from_batches(list(cohort_slices))


def _group_matches_by_query(matches: pa.RecordBatch) -> pa.RecordBatch:
    starts = np.flatnonzero(to_vector(matches["place"]) == 1)
    fields = pc.negate(matches["score"]), matches["match_id"]
    structs = pa.StructArray.from_arrays(fields, ["cost", "match_id"])
    match_lists = pa.ListArray.from_arrays(
        np.append(starts, len(matches)).astype(np.int32), structs
    )
    return pa.record_batch({"id": matches["id"].take(starts), "matches": match_lists})


def _add_cluster_sums(
    total: np.ndarray, batch: pa.RecordBatch, centroids: np.ndarray
) -> None:
    vectors = to_matrix(batch["factors"], centroids.shape[1])
    total += cluster_sums(
        vectors, nearest_centroids(vectors, centroids), len(centroids)
    )
