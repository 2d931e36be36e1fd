"""Pure-Python reference implementation of the Merkle manifest."""

from hashlib import sha256
from itertools import groupby


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    doc_id, text, lang, source, n_chars = row
    fields = doc_id, source, lang, n_chars, text
    return digest(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields)
    )


def compute_root_and_proofs(nodes, fan_out):
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for leaf_index, proof in enumerate(proofs):
            group_index, offset = divmod(leaf_index // leaves_per_node, fan_out)
            proof.append(
                (
                    "".join(groups[group_index][:offset]),
                    "".join(groups[group_index][offset + 1 :]),
                )
            )
        nodes, leaves_per_node = [
            digest(*group) for group in groups
        ], leaves_per_node * fan_out
    return nodes[0], proofs


def build_reference_manifest(rows, fan_out=16):
    """Yield each row with its leaf hash, subtree root, Merkle root and inclusion proof."""

    def sort_key(row):
        return (
            row[3] is not None,
            (row[3] or "").encode(),
            row[0] is not None,
            row[0],
            leaf_of(row),
        )

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[3])
    ]
    subtrees = [
        compute_root_and_proofs(list(map(leaf_of, group)), fan_out)
        for group in source_groups
    ]
    root, subroot_proofs = compute_root_and_proofs(
        [subroot for subroot, _ in subtrees], fan_out
    )
    for group, (subroot, leaf_proofs), subroot_proof in zip(
        source_groups, subtrees, subroot_proofs
    ):
        for row, leaf_proof in zip(group, leaf_proofs):
            yield row, leaf_of(row), subroot, root, leaf_proof + subroot_proof


def compute_root_from_proof(node, proof):
    for left_siblings, right_siblings in proof:
        node = digest(left_siblings, node, right_siblings)
    return node
