"""Merkle manifest of a corpus: one root hash covering every document, with inclusion proofs.

Documents are hashed in their input partitions, so only digests are shuffled. Leaves are numbered
across range partitions and hashed level by level, so neither a single source nor the list of
sources has to fit in one task.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmargin.kernels.arrays import find_runs, to_vector
from rankmargin.llm.corpus import Batches, map_batches, rebatch_by_group
from rankmargin.llm.multiproof import TOP_TREE, Multiproof, subroot_node
from rankmargin.plans.joins import look_up
from rankmargin.plans.sizing import CountedTable, broadcast_if_small, task_count
from rankmargin.plans.windows import running_sum, with_running_aggregates
from rankmargin.plans.workspace import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with,
)
from rankmargin.sources.filesystem import HadoopDirectory

LEAF_FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
NODE_KEY_COLUMNS = ["tree", "level", "position"]

LEAVES_PER_PARTITION = 2**13
LEAVES_PER_TASK = 2**18
PROOFS_PER_BATCH = 2**9


@dataclass(frozen=True)
class Manifest:
    """A Merkle tree per source, numbered in source order, combined under a single ``root``.

    ``root`` is None if there are no documents.
    ``leaves`` holds each ``doc_id`` with its ``leaf``, ``position``, ``tree`` and tree ``size``.
    ``nodes`` holds the ``digest`` of every other node, by ``tree``, ``level`` and ``position``.
    """

    leaves: DataFrame
    nodes: DataFrame
    root: str | None
    n_trees: int
    fan_out: int

    def write(self, path: str) -> None:
        """Write the manifest to a new directory, publishing the root in ``manifest.json`` last."""
        self.leaves.write.parquet(f"{path}/leaves")
        self.nodes.write.parquet(f"{path}/nodes")
        metadata = {"root": self.root, "n_trees": self.n_trees, "fan_out": self.fan_out}
        HadoopDirectory(self.leaves.sparkSession, path).publish_text(
            "manifest.json", json.dumps(metadata)
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Manifest:
        metadata = json.loads(HadoopDirectory(spark, path).read_text("manifest.json"))
        tables = (spark.read.parquet(f"{path}/{name}") for name in ("leaves", "nodes"))
        return cls(*tables, **metadata)


def leaf_digest() -> Column:
    """Return the hex SHA-256 of a document's fields, each as ``<bytes>:<value>`` (null: ``-``)."""
    values = (F.col(name).cast("string") for name in LEAF_FIELDS)
    prefixed = (
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    )
    return F.sha2(F.concat(*(F.coalesce(field, F.lit("-")) for field in prefixed)), 256)


def build_manifest(docs: DataFrame, fan_out: int = 16) -> Manifest:
    """Hash each source's leaves, in ascending id order, to a subroot, and the subroots to the root.

    While a level has more than one node, each group of up to ``fan_out`` siblings gets a parent
    that is the SHA-256 of their concatenated hex digests. Sources are sorted bytewise. Null sources
    and ids sort first, and rows with the same id are sorted by digest. Every row becomes a leaf,
    including duplicates and texts of any length; null and empty values hash differently. Columns
    outside ``LEAF_FIELDS`` are ignored.
    """
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    source_key = F.expr("binary(coalesce(concat(':', source), '')) AS source")
    hashed_df = docs.select(
        source_key, F.expr("bigint(doc_id) AS doc_id"), leaf_digest().alias("leaf")
    )
    hashed_df = checkpoint(hashed_df)
    sources, stats = checkpoint_with(
        _with_row_index(
            hashed_df.groupBy("source").agg(F.count("*").alias("size")),
            [],
            ["source"],
            "tree",
        ),
        trees=F.count("*"),
        largest=F.expr("coalesce(max(size), 0)"),
        numbers=F.expr("3 + coalesce(ceil(avg(length(source)) / 8), 0)"),
    )
    indexed_df = _with_row_index(hashed_df, ["source"], ["doc_id", "leaf"], "position")
    sources = CountedTable(sources, stats["trees"])
    leaves_df = look_up(
        indexed_df, sources, "source", "size", "position", stats["numbers"]
    )
    leaves_df = checkpoint(leaves_df.drop("source"))

    source_nodes_df = checkpoint(
        _build_tree_levels(_leaves_to_nodes(leaves_df), stats["largest"], fan_out)
    )
    subroots_df = source_nodes_df.filter("size = 1").withColumns(
        {
            "tree": F.lit(TOP_TREE),
            "level": F.lit(0),
            "position": source_nodes_df.tree,
            "size": F.lit(sources.size),
        }
    )
    top_nodes_df, top_stats = checkpoint_with(
        _build_tree_levels(subroots_df, sources.size, fan_out).unionByName(
            subroots_df.filter("size > 1")
        ),
        root=F.expr("max(if(size = 1, digest, NULL))"),
    )
    nodes_df = source_nodes_df.filter("size > 1").unionByName(top_nodes_df).drop("size")
    return Manifest(leaves_df, nodes_df, top_stats["root"], sources.size, fan_out)


def with_proofs(manifest: Manifest, leaves_df: DataFrame) -> DataFrame:
    """Add ``subroot`` and ``proof`` columns to any subset of ``manifest.leaves``.

    A proof lists the siblings ``before`` and ``after`` the path at each level. Each partition of
    adjacent leaves fetches the nodes it cannot derive in a single join: at most two sibling groups
    per level if the leaves are contiguous. The proofs, kilobytes each, are never shuffled.
    Rows with a null ``tree`` get nulls.
    """
    n_trees = manifest.n_trees
    fan_out = manifest.fan_out
    columns = leaves_df.columns
    sorted_df = leaves_df.repartitionByRange("tree", "position", F.xxhash64(*columns))
    sorted_df = sorted_df.sortWithinPartitions("tree", "position")
    partition_id = F.expr(f"monotonically_increasing_id() DIV {LEAVES_PER_PARTITION}")
    partitioned_df, num_rows = checkpoint_with_count(
        sorted_df.withColumn("_partition", partition_id)
    )
    matched_df = partitioned_df.filter("tree IS NOT NULL")

    def build_multiproof(leaf_batch: pa.RecordBatch) -> Multiproof:
        return Multiproof(
            _iter_tuples(leaf_batch, "tree", "size", "position"), n_trees, fan_out
        )

    def list_missing_nodes(batches: Batches) -> Iterator[dict]:
        for leaf_batch in _split_by_partition(batches):
            if missing := build_multiproof(leaf_batch).missing():
                partition_ids = pa.repeat(leaf_batch["_partition"][0], len(missing))
                yield {
                    "_partition": partition_ids,
                    **dict(zip(NODE_KEY_COLUMNS, zip(*missing))),
                }

    def expand_proofs(batches: Batches) -> Iterator[dict]:
        for batch in _split_by_partition(batches):
            leaf_batch = batch.filter(batch["digest"].is_null())
            digests = dict(
                zip(_iter_tuples(batch, *NODE_KEY_COLUMNS), batch["digest"].to_pylist())
            )
            multiproof = build_multiproof(leaf_batch)
            digests.update(zip(multiproof.leaves, leaf_batch["leaf"].to_pylist()))
            proofs = multiproof.expand(digests)
            for start in range(0, len(leaf_batch), PROOFS_PER_BATCH):
                chunk = leaf_batch.slice(start, PROOFS_PER_BATCH)
                yield {
                    **{name: chunk[name] for name in columns},
                    "subroot": [
                        digests[subroot_node(tree)]
                        for tree in chunk["tree"].to_pylist()
                    ],
                    "proof": proofs[start : start + PROOFS_PER_BATCH],
                }

    positions_df = matched_df.select("_partition", "tree", "size", "position")
    request_schema = "_partition bigint, tree bigint, level int, position bigint"
    nodes_df = manifest.nodes.unionByName(
        _leaves_to_nodes(manifest.leaves).drop("size")
    )
    fetched_df = map_batches(positions_df, list_missing_nodes, request_schema).join(
        nodes_df, NODE_KEY_COLUMNS
    )
    combined_df = (
        matched_df.unionByName(fetched_df, allowMissingColumns=True)
        .repartition(
            task_count(leaves_df.sparkSession, num_rows, LEAVES_PER_TASK), "_partition"
        )
        .sortWithinPartitions("_partition")
    )
    proof_schema = "subroot string, proof array<struct<before: string, after: string>>"
    input_schema = ", ".join(f"{name} {dtype}" for name, dtype in leaves_df.dtypes)
    proofs_df = map_batches(
        combined_df, expand_proofs, f"{input_schema}, {proof_schema}"
    )
    return proofs_df.unionByName(
        partitioned_df.filter("tree IS NULL")[columns], allowMissingColumns=True
    )


def root_from_proof(leaf: str, proof: str = "proof") -> Column:
    """Recompute the Merkle root from a leaf digest and its proof."""
    step_expr = "sha2(concat(step.before, node, step.after), 256)"
    return F.expr(f"aggregate({proof}, {leaf}, (node, step) -> {step_expr})")


def verify_documents(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Verify documents, such as a delivered copy of a corpus, against a manifest.

    For each row, return its ``doc_id``; the manifest's ``leaf``, ``subroot``, ``root`` and
    ``proof`` for it; the ``folded_root`` recomputed from its content; and ``verified``, which is
    true if the two roots match. If several leaves share its id, a row uses the first with a
    matching digest, falling back to the first overall. A row whose id is not in the manifest has
    a null leaf, proof and folded root, and is not verified.
    """
    hashed_df = docs.select(
        F.expr("bigint(doc_id) AS doc_id"), leaf_digest().alias("presented")
    )
    first_leaf = F.expr("min(struct(tree, position, size, leaf))")
    leaves_by_id = manifest.leaves.groupBy(F.expr("doc_id AS id"))
    duplicate_ids_df = leaves_by_id.count().filter("count > 1")
    by_digest_df, num_digests = checkpoint_with_count(
        manifest.leaves.join(duplicate_ids_df, F.expr("doc_id <=> id"), "left_semi")
        .groupBy(F.expr("leaf AS presented"))
        .agg(first_leaf.alias("equal"))
    )
    joined_df = (
        hashed_df.join(
            broadcast_if_small(by_digest_df, num_digests, 24), "presented", "left"
        )
        .join(
            leaves_by_id.agg(first_leaf.alias("named")), F.expr("doc_id <=> id"), "left"
        )
        .selectExpr("doc_id", "presented", "coalesce(equal, named) AS found")
        .select("doc_id", "presented", "found.*")
    )
    root_cols = {
        "root": F.lit(manifest.root).cast("string"),
        "folded_root": root_from_proof("presented"),
    }
    verified = F.expr("coalesce(folded_root = root, false) AS verified")
    proofs_df = with_proofs(manifest, joined_df).withColumns(root_cols)
    return proofs_df.select(
        "doc_id", "leaf", "subroot", "root", "proof", "folded_root", verified
    )


def _with_row_index(
    df: DataFrame, keys: list[str], order_by: list[str], index_col: str
) -> DataFrame:
    counted_df = with_running_aggregates(
        df.withColumn("one", F.lit(1)), keys, order_by, so_far=running_sum("one")
    )
    return counted_df.selectExpr(*df.columns, f"so_far - 1 AS {index_col}")


def _leaves_to_nodes(leaves_df: DataFrame) -> DataFrame:
    return leaves_df.selectExpr(
        "tree", "0 AS level", "position", "size", "leaf AS digest"
    )


def _build_tree_levels(base_df: DataFrame, max_size: int, fan_out: int) -> DataFrame:
    """Return all ancestors of the base nodes, plus any base nodes that are already roots.

    ``size`` is the number of nodes on a node's level of its tree.
    """
    concat_expr = (
        "array_join(sort_array(collect_list(struct(position, digest))).digest, '')"
    )
    level_df = base_df
    levels = [base_df.filter("size = 1")]
    while max_size > 1:
        parent_exprs = (
            "level + 1",
            f"position DIV {fan_out}",
            f"(size + {fan_out - 1}) DIV {fan_out}",
        )
        by_parent = level_df.filter("size > 1").groupBy(
            "tree", *map(F.expr, parent_exprs)
        )
        level_df = by_parent.agg(F.sha2(F.expr(concat_expr), 256)).toDF(
            *base_df.columns
        )
        levels.append(level_df)
        max_size = -(-max_size // fan_out)
    return reduce(DataFrame.union, levels)


def _split_by_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "_partition"):
        yield from map(batch.slice, *find_runs(to_vector(batch["_partition"])))


def _iter_tuples(batch: pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    return zip(*(batch[name].to_pylist() for name in columns))
