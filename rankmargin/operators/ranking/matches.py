"""Exact maximum inner product search between two tables of vectors.

Both tables are hash-partitioned into blocks of bounded size. Each task multiplies one block from
each side (a tile) and reduces the scores locally, so the cross join is never materialized and
neither side is broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmargin.functions.hashing import hash_bucket
from rankmargin.functions.vectors import dot
from rankmargin.kernels.arrays import find_runs, to_vector
from rankmargin.kernels.scores import CANDIDATE, EXCLUDED, PROBE, QUERY, ScoreTile
from rankmargin.plans.frames import union_for_arrow
from rankmargin.plans.sizing import CountedTable, broadcast_if_small, task_count
from rankmargin.plans.windows import top_k_per_group
from rankmargin.plans.workspace import checkpoint_with_count

MATCHES_SCHEMA = "id bigint, place int, match_id bigint, score double"
QUERIES_PER_BLOCK = 50_000
CANDIDATES_PER_BLOCK = 100_000
PAIRS_PER_BLOCK = 2_000_000

Reducer = Callable[[ScoreTile], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class SearchSpec:
    """Inputs and options for a search. Queries and candidates both have ``id`` and ``factors``.

    ``excluded`` holds distinct ``(id, match_id)`` pairs to filter out, and ``skip_self`` filters
    out self-matches. Scores are rounded to ``decimals``, if given, so that floating-point error
    does not break ties. ``probes`` are scored pairs replicated to every tile of their query.
    """

    queries: CountedTable
    candidates: CountedTable
    width: int
    excluded: CountedTable | None = None
    skip_self: bool = False
    decimals: int | None = None
    probes: CountedTable | None = None

    def restricted_to(self, queries: CountedTable) -> SearchSpec:
        """Return a copy of this spec restricted to a subset of its queries."""
        if self.excluded is None:
            return replace(self, queries=queries)
        query_ids_df = broadcast_if_small(queries.rows.select("id"), queries.size, 1)
        excluded = checkpoint_with_count(
            self.excluded.rows.join(query_ids_df, "id", "left_semi")
        )
        return replace(self, queries=queries, excluded=excluded)

    def blocks_of(self, side: CountedTable, max_per_block: int) -> int:
        """Return a block count that uses all cores and bounds the vectors and pairs per block."""
        blocks_for_pairs = ceil(
            sum(p.size for p in (self.excluded, self.probes) if p) / PAIRS_PER_BLOCK
        )
        return max(
            blocks_for_pairs,
            task_count(side.rows.sparkSession, side.size, max_per_block),
        )

    def grid(self) -> tuple[int, int]:
        """Return the query and candidate block counts, splitting the smaller side only if needed."""
        if self.queries.size >= self.candidates.size:
            n_candidate_blocks = max(
                1, ceil(self.candidates.size / CANDIDATES_PER_BLOCK)
            )
            return self.blocks_of(self.queries, QUERIES_PER_BLOCK), n_candidate_blocks
        n_query_blocks = max(1, ceil(self.queries.size / QUERIES_PER_BLOCK))
        return n_query_blocks, self.blocks_of(self.candidates, CANDIDATES_PER_BLOCK)


def reduce_tiles(
    search: SearchSpec,
    parts: dict[int, DataFrame],
    tiles: int,
    reducer: Reducer,
    schema: str,
) -> DataFrame:
    """Partition ``parts`` (DataFrames keyed by role) by ``tile`` and apply the reducer per tile."""
    width, skip_self = search.width, search.skip_self

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            tile = ScoreTile(pa.Table.from_batches(batches), width, skip_self)
            if len(tile.queries) and len(tile.candidates):
                yield from reducer(tile)

    return gather_tiles(parts, tiles).mapInArrow(reduce_partition, schema)


def gather_tiles(parts: dict[int, DataFrame], tiles: int) -> DataFrame:
    """Union all parts with a ``role`` column and repartition into one partition per ``tile``."""
    parts = parts | {QUERY: parts[QUERY].selectExpr("*", "bigint(NULL) AS match_id")}
    union_df = union_for_arrow(
        *(part.withColumn("role", F.lit(role)) for role, part in parts.items())
    )
    return union_df.repartitionById(tiles, "tile").drop("tile")


def reduce_all_pairs(search: SearchSpec, reducer: Reducer, schema: str) -> DataFrame:
    """Apply the reducer to every combination of a query block and a candidate block."""
    n_query_blocks, n_candidate_blocks = search.grid()
    row_offset = hash_bucket(1, n_query_blocks, "id") * n_candidate_blocks
    row_tiles = F.explode(F.sequence(row_offset, row_offset + n_candidate_blocks - 1))
    column_offset = hash_bucket(2, n_candidate_blocks, "id")
    column_tiles = F.explode(
        F.sequence(
            column_offset,
            F.lit(n_query_blocks * n_candidate_blocks - 1),
            F.lit(n_candidate_blocks),
        )
    )
    parts = {
        QUERY: search.queries.rows.withColumn("tile", row_tiles),
        CANDIDATE: search.candidates.rows.withColumn("tile", column_tiles),
    }
    if search.excluded is not None:
        pair_tile = row_offset + hash_bucket(2, n_candidate_blocks, "match_id")
        parts[EXCLUDED] = search.excluded.rows.withColumn("tile", pair_tile)
    if search.probes is not None:
        parts[PROBE] = search.probes.rows.withColumn("tile", row_tiles)
    return reduce_tiles(
        search, parts, n_query_blocks * n_candidate_blocks, reducer, schema
    )


def top_matches(search: SearchSpec, k: int) -> DataFrame:
    """Return each query's top ``k`` candidates as ``id``, ``place``, ``match_id`` and ``score``.

    Ties are broken by the smaller candidate id.
    """
    reducer = partial(_top_matches_in_tile, k=k, decimals=search.decimals)
    matches_df = reduce_all_pairs(search, reducer, MATCHES_SCHEMA)
    return matches_df if search.grid()[1] == 1 else merge_matches(matches_df, k)


def merge_matches(matches_df: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(matches_df, ["id"], [F.desc("score"), "match_id"], k)


def compute_pair_ranks(search: SearchSpec, pairs: DataFrame) -> DataFrame:
    """Return the rank (``place``) of each distinct ``(id, match_id)`` in its query's full ranking.

    Counts the higher-ranked candidates to avoid sorting. Only queries that appear in ``pairs``
    are scored, once each.
    """
    queries_df = search.queries.rows.join(pairs.select("id").distinct(), "id")
    search = search.restricted_to(checkpoint_with_count(queries_df))
    probes = checkpoint_with_count(
        pairs.join(search.queries.rows.toDF("id", "query"), "id")
        .join(search.candidates.rows.toDF("match_id", "candidate"), "match_id")
        .select(
            "id", "match_id", dot("query", "candidate", search.width).alias("score")
        )
    )
    schema = "id bigint, match_id bigint, ahead bigint"
    counts_df = reduce_all_pairs(
        replace(search, probes=probes), _count_higher_ranked, schema
    )
    return counts_df.groupBy("id", "match_id").agg(F.expr("1 + sum(ahead) AS place"))


def _top_matches_in_tile(
    tile: ScoreTile, k: int, decimals: int | None
) -> Iterator[pa.RecordBatch]:
    query_indices = np.arange(len(tile.queries))
    batch_size = max(1, 50_000 // k)
    for start in range(0, len(query_indices), batch_size):
        yield tile.best_matches(query_indices[start : start + batch_size], k, decimals)


def _count_higher_ranked(tile: ScoreTile) -> Iterator[pa.RecordBatch]:
    ids, match_ids, probe_scores = (
        to_vector(tile.probes[name]) for name in ("id", "match_id", "score")
    )
    # Probe and tile scores are summed in different orders, so treat rounding differences as ties.
    tolerance = 1e-14 * np.abs(probe_scores)
    lower_bounds = probe_scores - tolerance
    upper_bounds = probe_scores + tolerance
    n_higher = np.zeros(len(ids), np.int64)
    smaller_ids_end = np.searchsorted(tile.candidate_ids, match_ids)
    larger_ids_start = np.searchsorted(tile.candidate_ids, match_ids, side="right")
    starts, counts = find_runs(ids)
    for chunk, scores in tile.scores(np.searchsorted(tile.query_ids, ids[starts])):
        for row, start, count in zip(scores, starts[chunk], counts[chunk]):
            for i in range(start, start + count):
                n_higher[i] = np.count_nonzero(
                    row[: smaller_ids_end[i]] >= lower_bounds[i]
                )
                n_higher[i] += np.count_nonzero(
                    row[larger_ids_start[i] :] > upper_bounds[i]
                )
    yield pa.record_batch({"id": ids, "match_id": match_ids, "ahead": n_higher})
