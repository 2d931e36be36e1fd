"""Approximate nearest neighbours by stable random projections (Sun et al., VLDB 2014).

Vectors are projected to a few dimensions and indexed there by a kd-tree. Its upper levels, fitted
on a sample, deal the rows into cells; its lower levels are built in the task that searches a cell.
A query first searches its own cell, and then only the cells that its stopping test still reaches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmargin.kernels.arrays import slice_batches, find_runs, to_matrix, to_vector
from rankmargin.llm.corpus import Batches, map_batches, rebatch_by_group
from rankmargin.llm.projected_search import (
    KdPartition,
    ProjectedSpace,
    top_k_per_query,
    squared_box_distances,
    select_cheapest_space,
    chi_square_quantile,
    search_cell,
)
from rankmargin.llm.words import expand_spans
from rankmargin.plans.frames import fail_on_invalid_rows
from rankmargin.plans.sizing import broadcast_if_small
from rankmargin.plans.workspace import checkpoint, checkpoint_with

METRICS = ("inner_product", "cosine", "euclidean")
DEFAULT_CONFIDENCE = 0.95

# The numbers of projections to choose from, and the size of the sample that they are tried on.
PROJECTION_DIMS = 6, 8, 12, 16, 24, 32
TUNING_SAMPLE_VALUES = 2**18

# Queries that search a cell together, and pairs of a query and a region weighed at once.
TILE_QUERIES = 2048
ROUTING_PAIRS_PER_CHUNK = 2**18

NEIGHBOURS_SCHEMA = "query_id bigint, vec_ids array<bigint>, scores array<double>"


@dataclass(frozen=True)
class VectorIndex:
    """All usable vectors as ``cell``, ``id`` and ``vector``, and how to find a vector's cell.

    Region r of the partition has the cells from ``first_cell[r]`` up to ``first_cell[r + 1]``: an
    overfull region, such as one with many copies of a vector, is split by a hash of the ids.
    """

    rows: DataFrame
    space: ProjectedSpace
    partition: KdPartition
    first_cell: np.ndarray


def select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """``id`` and ``vector``, in doubles, of the rows that can take part.

    Null ids are left out, as are vectors that are null, all zero or hold a null or non-finite
    value. Of several usable vectors with one id, the greatest counts.
    """
    return (
        vectors.selectExpr(
            "bigint(vec_id) AS id", "CAST(embedding AS array<double>) AS vector"
        )
        .filter("id IS NOT NULL AND exists(vector, v -> v <> 0)")
        .filter("forall(vector, v -> v IS NOT NULL AND abs(v) < double('inf'))")
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )


def find_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, metric: str = "inner_product"
) -> DataFrame:
    """The ``nearest_neighbours`` of every usable query among the usable vectors of its length.

    Each length that the queries have gets an index, and its own few jobs.
    """
    widths = (
        select_valid_vectors(queries)
        .selectExpr("sort_array(collect_set(size(vector)))")
        .first()[0]
    )
    found = []
    for width in widths or [1]:
        own = [
            rows.filter(F.array_size("embedding") == width)
            for rows in (vectors, queries)
        ]
        found.append(nearest_neighbours(build_index(own[0], metric), own[1], k))
    return reduce(DataFrame.union, found)


def build_index(
    vectors: DataFrame,
    metric: str = "inner_product",
    projections: int | None = None,
    cell_rows: int = 8192,
    sample_rows: int = 2**17,
    seed: int = 0,
) -> VectorIndex:
    """Indexes every usable row of ``vec_id`` and ``embedding``; they must have one length.

    The tree's upper levels are fitted on up to about ``sample_rows`` projections. Unless it is
    given, the number of ``projections`` is chosen on a sample of about ``TRIAL_NUMBERS`` values.
    """
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}")
    squared_norm = "aggregate(vector, 0D, (total, v) -> total + v * v)"
    usable = checkpoint(select_valid_vectors(vectors))
    count, narrowest, width, longest = usable.selectExpr(
        "count(*)",
        *(f"nvl({extreme}(size(vector)), 0)" for extreme in ("min", "max")),
        f"nvl(sqrt(max({squared_norm})), 1D)",
    ).first()
    if narrowest != width:
        raise ValueError(
            f"Vectors have {narrowest} to {width} values; use find_neighbours"
        )

    def drawn(size: int) -> DataFrame:
        return usable.filter(
            F.pmod(F.xxhash64("id", F.lit(seed)), max(count, 1)) < size
        )

    choices = (
        [projections]
        if projections
        else [m for m in PROJECTION_DIMS if m <= max(6, width / 2)]
    )
    spaces = [
        ProjectedSpace.draw(metric, width, longest, choice, seed) for choice in choices
    ]
    trial = to_matrix(
        drawn(TUNING_SAMPLE_VALUES // (width + 1)).toArrow().sort_by("id")["vector"],
        width,
    )
    space = select_cheapest_space(
        spaces, trial, ceil(20 * len(trial) / max(count, 1)), DEFAULT_CONFIDENCE
    )

    def project(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            yield {
                "point": space.project_rows(to_matrix(batch["vector"], width)).ravel()
            }

    sample = to_vector(
        map_batches(drawn(sample_rows), project, "point double").toArrow()["point"]
    )
    regions = min(count / cell_rows, sample_rows / 8)
    partition = KdPartition.fit(
        sample.reshape(-1, space.projections), ceil(log2(max(regions, 1)))
    )

    def locate(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            region = partition.region_of(
                space.project_rows(to_matrix(batch["vector"], width))
            )
            yield {"region": region, "id": batch["id"], "vector": batch["vector"]}

    located = checkpoint(
        map_batches(usable, locate, "region int, id bigint, vector array<double>")
    )
    sizes = np.zeros(partition.regions)
    counted = located.groupBy("region").count().toArrow()
    sizes[to_vector(counted["region"])] = to_vector(counted["count"])
    first_cell = np.append(
        0, np.cumsum(np.maximum(1, np.round(sizes / cell_rows)))
    ).astype(int)
    bounds = F.from_json(F.lit(str(first_cell.tolist())), "array<int>")
    first = bounds[F.col("region")]
    following = bounds[F.col("region") + 1]
    cell = (first + F.pmod(F.hash("id"), following - first)).alias("cell")
    return VectorIndex(
        located.select(cell, "id", "vector"), space, partition, first_cell
    )


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    confidence: float = DEFAULT_CONFIDENCE,
) -> DataFrame:
    """Each query's ``k`` nearest rows found: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    A search stops once any row nearer than its k-th would have been verified with probability
    ``confidence``. The score is the exact inner product, cosine or distance, and ties go to the
    smaller id. A query never finds the row with its own id, and gets all others if there are no
    more than ``k``. Unusable queries get no rows, nor do any in an empty index, and a query of
    another length fails the job. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    reach = chi_square_quantile(confidence, index.space.projections)
    width = index.space.width
    queries = select_valid_vectors(queries)
    misfit = F.expr(f"nullif(size(vector), {width})")
    message = f"A query has %s values, but the index has {width}; use find_neighbours"
    queries = checkpoint(
        fail_on_invalid_rows(queries, misfit, message) if width else queries.limit(0)
    )
    unbounded = queries.withColumn("floor", F.lit(-np.inf))
    found = _search(
        index, _route_queries(index, unbounded, reach, at_home=True), k, reach
    )
    if index.first_cell[-1] > 1:
        found = checkpoint(found)
        floors = found.selectExpr(
            "query_id AS id", f"try_element_at(scores, {k}) AS floor"
        )
        bounded = queries.join(floors, "id", "left").fillna(-np.inf, "floor")
        further = _search(
            index, _route_queries(index, bounded, reach, at_home=False), k, reach
        )
        found = _merged(found.union(further), k)
    score = (
        "sqrt(abs(near.scores))" if index.space.metric == "euclidean" else "near.scores"
    )
    return found.selectExpr(
        "query_id", "posexplode(arrays_zip(vec_ids, scores)) AS (place, near)"
    ).selectExpr(
        "query_id", "place + 1 AS rank", "near.vec_ids AS vec_id", f"{score} AS score"
    )


def _route_queries(
    index: VectorIndex, queries: DataFrame, reach: float, at_home: bool
) -> DataFrame:
    """Each query with its home cell, or with every other cell that can beat its ``floor``."""
    space = index.space
    partition = index.partition
    first_cell = index.first_cell
    cells_of = np.diff(first_cell)
    step = max(1, ROUTING_PAIRS_PER_CHUNK // (first_cell[-1] * space.projections))

    def route(batches: Batches) -> Iterator[dict]:
        for batch in slice_batches(batches, step):
            vectors = to_matrix(batch["vector"], space.width)
            points = space.project_queries(vectors)
            region = partition.region_of(points)
            query = np.arange(len(batch))
            cell = home = first_cell[region] + to_vector(batch["id"]) % cells_of[region]
            if not at_home:
                radius = space.radius(vectors, to_vector(batch["floor"]), reach)
                distances = squared_box_distances(
                    points, partition.lows, partition.highs
                )
                query, region = np.nonzero(distances <= radius[:, None])
                query = query.repeat(cells_of[region])
                cell = expand_spans(first_cell[region], cells_of[region])
                query, cell = query[cell != home[query]], cell[cell != home[query]]
            yield {
                "cell": cell,
                **{name: batch[name].take(query) for name in batch.column_names},
            }

    return map_batches(
        queries, route, "cell int, id bigint, vector array<double>, floor double"
    )


def _search(index: VectorIndex, visits: DataFrame, k: int, reach: float) -> DataFrame:
    """The best rows of each visit. A busy cell is copied for each tile of its visitors."""
    space = index.space
    cells = int(index.first_cell[-1])
    crowds = visits.groupBy("cell").agg(
        F.ceil(F.count("*") / TILE_QUERIES).alias("copies")
    )
    crowds, totals = checkpoint_with(crowds, tiles=F.expr("coalesce(sum(copies), 1)"))
    crowds = broadcast_if_small(crowds, cells, 2)
    stored = index.rows.join(crowds, "cell").selectExpr(
        "*", "explode(sequence(1, copies)) AS copy"
    )
    asked = visits.join(crowds, "cell").selectExpr(
        "*", "1 + pmod(xxhash64(id), copies) AS copy"
    )
    tiles = (
        stored.unionByName(asked, allowMissingColumns=True)
        .selectExpr(f"copy * {cells} + cell AS tile", "id", "vector", "floor")
        .repartitionById(totals["tiles"], F.expr(f"int(tile % {totals['tiles']})"))
        .sortWithinPartitions("tile", "id")
    )

    def search_tiles(batches: Batches) -> Iterator[dict]:
        for batch in rebatch_by_group(batches, "tile"):
            for first, count in zip(*find_runs(to_vector(batch["tile"]))):
                tile = batch.slice(first, count)
                ids = to_vector(tile["id"])
                vectors = to_matrix(tile["vector"], space.width)
                asks = to_vector(tile["floor"].is_valid())
                if not asks.all():
                    rows = (ids[~asks], vectors[~asks])
                    queries = (ids[asks], vectors[asks])
                    floors = to_vector(tile["floor"])[asks]
                    yield _group_by_query(
                        *search_cell(space, rows, queries, floors, k, reach)
                    )

    return map_batches(tiles, search_tiles, NEIGHBOURS_SCHEMA)


def _merged(found: DataFrame, k: int) -> DataFrame:
    def merge_lists(batches: Batches) -> Iterator[dict]:
        for batch in rebatch_by_group(batches, "query_id"):
            query = to_vector(batch["query_id"]).repeat(batch["scores"].value_lengths())
            ids, scores = (
                to_vector(batch[name].flatten()) for name in ("vec_ids", "scores")
            )
            yield _group_by_query(*top_k_per_query(query, ids, scores, k))

    by_query = found.repartition("query_id").sortWithinPartitions("query_id")
    return map_batches(by_query, merge_lists, NEIGHBOURS_SCHEMA)


def _group_by_query(query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> dict:
    starts, _ = find_runs(query)
    offsets = np.append(starts, len(query)).astype(np.int32)
    return {
        "query_id": query[starts],
        "vec_ids": pa.ListArray.from_arrays(offsets, ids),
        "scores": pa.ListArray.from_arrays(offsets, scores),
    }
