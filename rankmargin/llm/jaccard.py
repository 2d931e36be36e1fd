"""Self-joins a corpus on the Jaccard similarity of word n-grams, using MinHash LSH banding.

1. Exact duplicates are collapsed, and the document with the smallest id represents them.
2. Only ids are shuffled on the band hashes. Each bucket is keyed by its smallest id, the leader.
3. Buckets with the same leader form a neighbourhood, so a text is shuffled once per leader instead
   of once per band. Oversized neighbourhoods are regrouped by their texts' rarest n-grams (prefix
   filtering), which separates pages that only share a template. Groups that remain large are split
   into blocks, and each pair of blocks forms a tile.
4. Each tile verifies its candidates against their full n-gram sets and emits only a link count and
   one edge per text. Pairs are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from rankmargin.kernels.arrays import to_list_array, to_matrix, to_vector
from rankmargin.llm.components import connected_components, local_components
from rankmargin.llm.corpus import (
    Batches,
    slice_by_bytes,
    map_batches,
    deduplicate_by_id,
    rebatch_by_group,
    exclude_ids,
)
from rankmargin.llm.minhash import LshBanding, pairwise_jaccard, ngram_sets, word_ngrams
from rankmargin.llm.prefix_filter import is_first_shared_leader, prefix_groups
from rankmargin.plans.frames import aggregate_after_skew_join
from rankmargin.plans.sizing import broadcast_if_small, task_count
from rankmargin.plans.workspace import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with,
)

# Upper bounds on the average block size, and the number of n-grams verified per task.
BLOCK_TEXTS = 1024
BLOCK_NGRAMS = 2**19
NGRAMS_PER_TASK = 2**22
# A neighbourhood with more blocks than this is oversized and gets regrouped.
SMALL_GROUP_BLOCKS = 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are linked if the Jaccard similarity of their word ``n``-grams is at least ``threshold``.

    Text is lowercased and split on whitespace, or into single characters for scripts without
    spaces. A pair exactly at the threshold is found with probability ``recall``, and more similar
    pairs with higher probability. There are no false positives.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    most_hashes: int = 128
    seed: int = 0

    def banding(self) -> LshBanding:
        return LshBanding.for_recall(self.threshold, self.recall, self.most_hashes)


def find_similarity_clusters(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id`` and ``n_links``, the number of similar documents.

    A cluster is a connected component of the similarity graph, and ``class_id`` is its smallest id.
    Texts shorter than an n-gram match only if their words are identical, so null, empty and blank
    texts form one cluster. Duplicate ids count once (see ``deduplicate_by_id``), and rows with a
    null id are dropped. Other columns are ignored, and empty input gives empty output. Any two
    texts must fit in a worker's memory.
    """
    join = _SimilarityJoin(docs, config)
    verified = join.verify(join.members)
    link_counts = verified.groupBy("node").agg(F.sum("links").alias("links"))
    return join.per_document(
        _component_roots(verified).join(link_counts, "node", "right")
    ).selectExpr("doc_id", "class_id", "coalesce(links, 0) + copies - 1 AS n_links")


def find_duplicate_clusters(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` as ``find_similarity_clusters`` does, without link counts.

    The cost is linear in the size of a near-duplicate group, because pairs already in one cluster
    need no verification. Each block is first compared only with itself and adjacent blocks. Then
    only texts outside a neighbourhood's largest cluster are compared with all the others.
    """
    join = _SimilarityJoin(docs, config)
    roots = _component_roots(join.verify(join.members, reach=1))
    oversized = _with_blocks(join.members).filter("blocks > 2")
    oversized, oversized_count = (
        checkpoint_with_count(oversized) if join.has_crowds else (None, 0)
    )
    if oversized_count:
        clustered = oversized.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
        cluster_aggs = F.expr("count(*) AS size"), F.expr(
            "count_if(settled) AS n_settled"
        )
        leader_aggs = F.expr("max(struct(size, root)) AS largest"), F.expr(
            "sum(n_settled) AS n_settled"
        )
        cluster_sizes = clustered.groupBy("leader", "root").agg(*cluster_aggs)
        settled_expr = (
            "if(n_settled > largest.size, settled, root = largest.root) AS settled"
        )
        members = clustered.join(
            aggregate_after_skew_join(cluster_sizes, ["leader"], *leader_aggs), "leader"
        )
        members = members.selectExpr("node", "ngrams", "leader", settled_expr)
        roots = _component_roots(
            join.verify(checkpoint(members)).select("node", "root").union(roots)
        )
    return join.per_document(roots).select("doc_id", "class_id")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows whose id is null or the smallest in its cluster, preserving all columns."""
    return exclude_ids(
        docs, find_duplicate_clusters(docs, config).filter("doc_id <> class_id")
    )


class _SimilarityJoin:
    """Generates and verifies LSH candidates. A ``node`` is a distinct text, keyed by its smallest id."""

    def __init__(self, docs: DataFrame, config: SimilarityConfig):
        self._similarity = config
        self._banding = config.banding()
        self._texts = deduplicate_by_id(docs.filter("doc_id IS NOT NULL"))
        self._sketches = checkpoint(_sketches(self._texts, config, self._banding))
        self._nodes = checkpoint(
            self._sketches.groupBy("fingerprint").agg(
                F.min("doc_id").alias("node"),
                F.count("*").alias("copies"),
                F.first("ngrams").alias("ngrams"),
                F.first("buckets").alias("buckets"),
            )
        )
        self._candidates = _candidates(self._nodes, self._banding)
        self.members = self._candidates.selectExpr(
            "node", "ngrams", "explode(neighbourhoods) AS leader", "false AS settled"
        )
        is_oversized = F.expr(f"blocks > {SMALL_GROUP_BLOCKS}")
        sized_members, metrics = checkpoint_with(
            _with_blocks(self.members), crowded=F.count_if(is_oversized)
        )
        self.has_crowds = metrics["crowded"] > 0
        if self.has_crowds:
            self._regroup(
                sized_members.filter(is_oversized), sized_members.filter(~is_oversized)
            )

    def _regroup(self, crowded: DataFrame, remaining: DataFrame) -> None:
        """Replace oversized neighbourhoods with prefix-filter groups.

        Adds each candidate's replaced neighbourhoods as ``crowds`` and its new ones as ``groups``.
        """
        leaders_by_node = crowded.groupBy("node").agg(
            F.collect_list("leader").alias("crowds")
        )
        oversized_leaders, node_count = checkpoint_with_count(leaders_by_node)
        nodes = broadcast_if_small(oversized_leaders.select("node"), node_count, 1)
        texts = self._texts.join(nodes, F.expr("doc_id = node"), "left_semi")
        regrouped = checkpoint(
            prefix_groups(texts, self._similarity.n, self._similarity.threshold)
        )
        self.members = checkpoint(
            regrouped.union(remaining.select(regrouped.columns))
            .groupBy("node", "leader")
            .agg(F.bool_and("settled").alias("settled"))
            .join(self._candidates.select("node", "ngrams"), "node")
        )
        groups_agg = F.collect_list(F.struct("leader", "settled")).alias("groups")
        self._candidates = (
            self._candidates.join(oversized_leaders, "node", "left")
            .join(regrouped.groupBy("node").agg(groups_agg), "node", "left")
            .withColumns(
                {name: F.coalesce(name, F.array()) for name in ("crowds", "groups")}
            )
        )

    def verify(self, members: DataFrame, reach: int = 2**31) -> DataFrame:
        """Verify pairs in blocks at most ``reach`` apart, skipping those where both are ``settled``."""
        tiles = _build_tiles(
            self._texts, self._candidates.join(_route_to_blocks(members, reach), "node")
        )
        return checkpoint(_verify_candidates(tiles, self._similarity, self._banding))

    def per_document(self, node_results: DataFrame) -> DataFrame:
        """Join per-node results back to all documents. ``class_id`` is the ``root``, or else the node."""
        clusters = self._nodes.join(node_results, "node", "left")
        documents = self._sketches.select("doc_id", "fingerprint").join(
            clusters, "fingerprint"
        )
        return documents.withColumn("class_id", F.coalesce("root", "node"))


def _component_roots(edges: DataFrame) -> DataFrame:
    return connected_components(edges.filter("node <> root").select("node", "root"))


def _sketches(
    texts: DataFrame, config: SimilarityConfig, banding: LshBanding
) -> DataFrame:
    def sketch_batches(batches: Batches) -> Iterator[dict]:
        for batch in slice_by_bytes(batches):
            ngrams, counts = word_ngrams(batch["text"], config.n)
            yield {
                "doc_id": batch["doc_id"],
                "fingerprint": list(
                    map(xxh3_128_digest, np.split(ngrams, np.cumsum(counts)[:-1]))
                ),
                "ngrams": counts,
                "buckets": to_list_array(banding.buckets(ngrams, counts, config.seed)),
            }

    schema = "doc_id bigint, fingerprint binary, ngrams bigint, buckets array<bigint>"
    return map_batches(texts, sketch_batches, schema)


def _candidates(nodes: DataFrame, banding: LshBanding) -> DataFrame:
    """Return the nodes that share a bucket, with per-band ``leaders`` and ``neighbourhoods``."""
    banded = nodes.selectExpr("node", "posexplode(buckets) AS (band, bucket)")
    buckets = aggregate_after_skew_join(
        banded, ["bucket"], F.min("node").alias("leader"), F.count("*").alias("members")
    )
    leader_by_band = F.map_from_entries(
        F.collect_list(F.struct("band", "leader"))
    ).alias("led_by")
    candidates = (
        banded.join(buckets.filter("members > 1"), "bucket")
        .groupBy("node")
        .agg(leader_by_band)
    )
    return checkpoint(
        candidates.join(nodes, "node").selectExpr(
            "node",
            "copies",
            "ngrams",
            f"transform(sequence(0, {banding.bands - 1}), b -> nvl(led_by[b], node)) AS leaders",
            "array_distinct(map_values(led_by)) AS neighbourhoods",
        )
    )


def _with_blocks(members: DataFrame) -> DataFrame:
    """Add each neighbourhood's number of ``blocks``. The first ``open`` blocks hold unsettled texts."""

    def block_count_sql(condition: str) -> str:
        text_count = f"count_if({condition})"
        ngram_count = f"sum(if({condition}, ngrams, 0))"
        return f"least({text_count}, ceil(greatest({text_count} / {BLOCK_TEXTS}, {ngram_count} / {BLOCK_NGRAMS})))"

    block_counts = aggregate_after_skew_join(
        members,
        ["leader"],
        F.expr(f"{block_count_sql('NOT settled')} AS open"),
        F.expr(
            f"{block_count_sql('NOT settled')} + {block_count_sql('settled')} AS blocks"
        ),
    )
    return members.join(block_counts, "leader")


def _route_to_blocks(members: DataFrame, reach: int) -> DataFrame:
    """Return each node's ``stops``: per leader, its block and the range of blocks to compare with."""
    assignments = (
        _with_blocks(members)
        .filter("open > 0")
        .selectExpr(
            "node",
            "leader",
            "if(settled, open + pmod(hash(node), blocks - open), pmod(hash(node), open)) AS block",
            f"greatest(0, block - {reach}) AS low",
            f"least(if(settled, open, blocks) - 1, block + {reach}) AS high",
        )
    )
    return (
        assignments.filter("low <= high")
        .groupBy("node")
        .agg(
            F.expr("collect_list(struct(leader, block, low, high)) AS stops"),
            F.expr("sum(high - low + 1) AS tiles"),
        )
    )


def _build_tiles(texts: DataFrame, routed: DataFrame) -> DataFrame:
    """Replicate each candidate's text to its tiles, and partition by tile."""
    row_size_sql = "size(leaders) + 6 * size(stops)"
    row_size_sql += " + size(crowds) + 4 * size(groups)" * ("groups" in routed.columns)
    routed, totals = checkpoint_with(
        routed.drop("neighbourhoods"),
        numbers=F.expr(f"coalesce(sum(12 + {row_size_sql}), 0)"),
        ngrams=F.expr("coalesce(sum(ngrams * tiles), 0)"),
    )
    return (
        texts.join(
            broadcast_if_small(routed, 1, totals["numbers"]), F.expr("doc_id = node")
        )
        .selectExpr("* EXCEPT (doc_id, ngrams, stops, tiles)", "inline(stops)")
        .withColumn("other", F.expr("explode(sequence(low, high))"))
        .withColumn(
            "pair",
            F.expr("shiftleft(least(block, other), 32) + greatest(block, other)"),
        )
        .withColumn("tile", F.xxhash64("leader", "pair"))
        .repartition(
            task_count(texts.sparkSession, totals["ngrams"], NGRAMS_PER_TASK), "tile"
        )
        .sortWithinPartitions("tile", "leader", "pair", "block", "node")
    )


def _verify_candidates(
    tiles: DataFrame, config: SimilarityConfig, banding: LshBanding
) -> DataFrame:
    """Return, per tile, each linked node's link count and the smallest id in its local component."""

    def verify_batches(batches: Batches) -> Iterator[dict]:
        for batch in rebatch_by_group(slice_by_bytes(batches), "tile"):
            shingle_sets = ngram_sets(batch["text"], config.n)
            nodes = to_vector(batch["node"])
            copy_counts = to_vector(batch["copies"])
            link_counts = np.zeros(len(batch), np.int64)
            roots = nodes.copy()
            for tile, left, right in _candidate_pairs(batch, banding):
                is_similar = (
                    pairwise_jaccard(shingle_sets[tile], left, right)
                    >= config.threshold
                )
                left, right = left[is_similar], right[is_similar]
                np.add.at(link_counts[tile], left, copy_counts[tile][right])
                np.add.at(link_counts[tile], right, copy_counts[tile][left])
                component = local_components(tile.stop - tile.start, left, right)
                np.minimum.at(roots[tile], component, nodes[tile])
                roots[tile] = roots[tile][component]
            yield {
                "node": nodes[link_counts > 0],
                "root": roots[link_counts > 0],
                "links": link_counts[link_counts > 0],
            }

    return map_batches(tiles, verify_batches, "node bigint, root bigint, links bigint")


def _candidate_pairs(
    batch: pa.RecordBatch, banding: LshBanding
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each tile's row slice and the index pairs it must verify.

    A pair is assigned to the leader of the first band in which it collides, so it is counted exactly
    once. If that leader's neighbourhood was oversized, the pair is assigned to the first
    prefix-filter group that generates it.
    """
    leaders = to_matrix(batch["leaders"], banding.bands)
    leader, block_pair, block, other_block = (
        to_vector(batch[c]) for c in ("leader", "pair", "block", "other")
    )
    boundaries = 1 + np.flatnonzero(
        (leader[1:] != leader[:-1]) | (block_pair[1:] != block_pair[:-1])
    )
    for start, stop in zip([0, *boundaries], [*boundaries, len(batch)]):
        tile = slice(start, stop)
        lower_rows = np.flatnonzero(block[tile] <= other_block[tile])
        upper_rows = np.flatnonzero(block[tile] >= other_block[tile])
        collisions = leaders[tile][lower_rows, None] == leaders[tile][upper_rows]
        first_leader = leaders[tile][lower_rows[:, None], collisions.argmax(axis=2)]
        is_assigned = first_leader == leader[start]
        if "crowds" in batch.column_names and len(
            oversized_leaders := batch["crowds"][tile].flatten()
        ):
            is_first_group = is_first_shared_leader(
                leader[start], batch["groups"][tile].to_pylist()
            )
            was_oversized = np.isin(first_leader, to_vector(oversized_leaders.unique()))
            is_assigned = np.where(
                was_oversized,
                is_first_group[np.ix_(lower_rows, upper_rows)],
                is_assigned,
            )
        left, right = np.nonzero(
            collisions.any(axis=2) & is_assigned & (lower_rows[:, None] < upper_rows)
        )
        if len(left):
            yield tile, lower_rows[left], upper_rows[right]
