"""The Octopus multiproof (Aumasson and Endignoux, 2018) for the leaves of one partition.

Adjacent leaves share most of their ancestors, whose digests can be computed locally. The only
nodes to fetch are the siblings that are not an ancestor of any of the leaves.

A node is identified by its tree, level and position. Each source has its own tree, and the roots
of those trees form the lowest level of ``TOP_TREE``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from hashlib import sha256

TOP_TREE = -1
DIGEST_CHARS = 64

Node = tuple[int, int, int]
# The concatenated digests of a node's left siblings and of its right siblings.
ProofStep = tuple[str, str]


class Multiproof:
    """The sibling groups on the paths to the root from leaves given as (tree, size, position)."""

    def __init__(
        self, leaves: Iterable[tuple[int, int, int]], n_trees: int, fan_out: int
    ):
        self._fan_out, self.leaves = fan_out, []
        by_tree = defaultdict(set)
        for tree, size, position in leaves:
            self.leaves.append(_canonical_node(tree, 0, position, size))
            by_tree[tree, size].add(position)
        by_tree[TOP_TREE, n_trees] = {tree for tree, _ in by_tree}
        # Maps each parent to its children, in bottom-up order.
        self._runs = dict(
            group
            for key, positions in by_tree.items()
            for group in self._climb(*key, positions)
        )
        self._derivable = {*self.leaves, *self._runs}

    def missing(self) -> list[Node]:
        """Return the minimal set of extra nodes needed to build the proof of every leaf."""
        return [
            node
            for children in self._runs.values()
            for node in children
            if node not in self._derivable
        ]

    def expand(self, digests: dict[Node, str]) -> list[list[ProofStep]]:
        """Return each leaf's proof steps up to the root.

        ``digests`` must contain the leaves and missing nodes. Ancestors are added to it in place.
        """
        preimages = {}
        for parent, children in self._runs.items():
            preimages[parent] = "".join(digests[node] for node in children)
            digests[parent] = sha256(preimages[parent].encode()).hexdigest()
        proofs: dict[Node, list[ProofStep]] = defaultdict(list)
        for parent, children in reversed(self._runs.items()):
            preimage = preimages[parent]
            for node, start in zip(children, range(0, len(preimage), DIGEST_CHARS)):
                if node in self._derivable:
                    proofs[node] = [
                        (preimage[:start], preimage[start + DIGEST_CHARS :]),
                        *proofs[parent],
                    ]
        return [proofs[leaf] for leaf in self.leaves]

    def _climb(
        self, tree: int, width: int, positions: set[int]
    ) -> Iterator[tuple[Node, list[Node]]]:
        level, fan_out = 0, self._fan_out
        while width > 1:
            positions, parent_width = {
                position // fan_out for position in positions
            }, -(-width // fan_out)
            for parent in positions:
                children = range(parent * fan_out, min(width, (parent + 1) * fan_out))
                yield _canonical_node(tree, level + 1, parent, parent_width), [
                    (tree, level, child) for child in children
                ]
            level, width = level + 1, parent_width


def subroot_node(tree: int) -> Node:
    return TOP_TREE, 0, tree


def _canonical_node(tree: int, level: int, position: int, width: int) -> Node:
    return (
        subroot_node(tree)
        if width == 1 and tree != TOP_TREE
        else (tree, level, position)
    )
