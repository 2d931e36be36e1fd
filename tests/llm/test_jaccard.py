"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rankmargin.llm import jaccard, prefix_filter, queries
from rankmargin.llm.components import connected_components
from rankmargin.llm.minhash import LshBanding
from rankmargin.llm.ragged import RaggedArray
from rankmargin.plans import sizing
from rankmargin.plans.frames import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    get_dataset_dir,
    read_dataset_rows,
    generate_text,
    perturb_text,
)
from tests.support.compare import assert_same_rows
from tests.support.shuffles import shuffle_meter


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def cluster_by_brute_force(rows, n=5, threshold=0.8):
    ngrams = {}
    for doc_id, text in rows:
        words = (text or "").lower().encode().split()
        ngrams[doc_id] = {
            tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))
        }
    edges = [
        (a, b)
        for a, b in combinations(ngrams, 2)
        if (overlap := len(ngrams[a] & ngrams[b]))
        / (len(ngrams[a]) + len(ngrams[b]) - overlap)
        >= threshold
    ]
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (node, root, degrees[node])
        for node, root in find_connected_components(ngrams, edges).items()
    ]


def make_corpus_with_duplicates():
    """Build a corpus of edge cases, near and exact duplicates, and a chain of cumulative edits."""
    rng = Random(1)
    base_text = generate_text(rng, 120)
    long_text = generate_text(rng, 20_000)
    chain = [generate_text(rng, 100)]
    for _ in range(12):
        chain.append(perturb_text(rng, chain[-1], 2))
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE ",
        "one two",
        long_text,
        perturb_text(rng, long_text, 50),
        *chain,
        *[base_text] * 40,
    ]
    texts += [perturb_text(rng, base_text, rng.randint(1, 4)) for _ in range(40)]
    texts += [base_text.upper(), *(generate_text(rng, 50) for _ in range(20))]
    return list(zip(rng.sample(range(-(2**62), 2**62, 2**40), len(texts)), texts))


def test_near_duplicate_query_matches_brute_force(spark):
    expected = cluster_by_brute_force(
        read_dataset_rows("sf0.001", "documents", "doc_id", "text")
    )
    assert_same_rows(
        queries.near_duplicate_classes(spark, get_dataset_dir("sf0.001")), expected
    )


def test_clusters_edge_cases_and_large_duplicate_groups(spark):
    rows = make_corpus_with_duplicates()
    docs = make_docs_df(spark, [*rows, rows[30], rows[30], (None, rows[30][1])])
    assert_same_rows(
        jaccard.find_similarity_clusters(docs), cluster_by_brute_force(rows)
    )


def test_small_blocks_and_shuffle_joins_find_all_pairs(
    spark, fine_grained, monkeypatch
):
    monkeypatch.setattr(jaccard, "BLOCK_TEXTS", 9)
    monkeypatch.setattr(jaccard, "BLOCK_NGRAMS", 5000)
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 0)
    rows = make_corpus_with_duplicates()
    config = jaccard.SimilarityConfig(n=3, threshold=0.85)
    result = jaccard.find_similarity_clusters(make_docs_df(spark, rows), config)
    assert_same_rows(result, cluster_by_brute_force(rows, 3, 0.85))


def test_skipping_intra_cluster_pairs_preserves_clusters(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_TEXTS", 3)
    rows = make_corpus_with_duplicates()
    expected = [
        (doc_id, cluster_id) for doc_id, cluster_id, _ in cluster_by_brute_force(rows)
    ]
    assert_same_rows(
        jaccard.find_duplicate_clusters(make_docs_df(spark, rows)), expected
    )


def template_pages(count):
    """Return pages with a pairwise similarity of about 0.7, and the template they share.

    Every fifth page also has a near duplicate.
    """
    rng = Random(3)
    template = generate_text(rng, 140)
    texts = [f"{template} {generate_text(rng, 30)}" for _ in range(count)]
    return list(enumerate(texts + [f"{text} again" for text in texts[::5]])), template


def test_templated_pages_shuffle_linearly_and_find_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_TEXTS", 10)
    run_metrics = []
    for rows, _ in map(template_pages, (100, 400)):
        with shuffle_meter(spark) as shuffle_metrics:
            result = jaccard.find_similarity_clusters(
                make_docs_df(spark, rows)
            ).collect()
        assert_same_rows(result, cluster_by_brute_force(rows))
        run_metrics.append(shuffle_metrics)
    assert all(
        run_metrics[1][metric] < 4.5 * run_metrics[0][metric]
        for metric in ("rows", "bytes")
    )


def test_template_only_page_matches_all_similar_templated_pages(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_TEXTS", 5)
    rows, template = template_pages(40)
    rows += [(100, template), (101, f"{template} {generate_text(Random(4), 60)}")]
    docs = make_docs_df(spark, rows)
    expected = cluster_by_brute_force(rows)
    assert_same_rows(jaccard.find_similarity_clusters(docs), expected)
    assert_same_rows(
        jaccard.find_duplicate_clusters(docs), [row[:2] for row in expected]
    )


@given(
    st.lists(st.sets(st.integers(-6, 6), min_size=1), min_size=2, max_size=2),
    st.lists(st.integers(0, 3), min_size=1),
)
@settings(deadline=None, max_examples=300)
def test_prefixes_overlap_at_threshold_for_any_ngram_order(pair, counts):
    small, large = sorted(pair, key=len)
    if threshold := len(small & large) / len(small | large):
        sets = RaggedArray.from_sizes(
            np.array([*small, *large]), [len(small), len(large)]
        )
        set_idx, prefixes = prefix_filter._prefixes(sets, np.array(counts), threshold)
        size_ok = prefixes["room"] >= np.where(set_idx, len(small), len(large))
        assert set(prefixes["gram"][size_ok & (set_idx == 0)]) & set(
            prefixes["gram"][size_ok & (set_idx == 1)]
        )


def test_texts_without_spaces_use_character_ngrams(spark):
    characters = [chr(0x4E00 + offset) for offset in range(900)]
    text, other = (
        "".join(Random(seed).choices(characters, k=2000)) for seed in range(2)
    )
    docs = make_docs_df(spark, enumerate([text, f"{text[:999]}の{text[1000:]}", other]))
    assert_same_rows(
        jaccard.find_similarity_clusters(docs), [(0, 0, 1), (1, 0, 1), (2, 2, 0)]
    )


def test_keeps_one_document_per_cluster_with_inclusive_threshold(spark):
    letters = "a b c d e f g h i"
    rows = [
        (3, letters),
        (2, letters[:-2]),
        (1, letters[:-4]),
        (4, None),
        (5, ""),
        (None, letters),
    ]
    docs = make_docs_df(spark, rows)
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df.select("doc_id"), [(1,), (2,), (4,), (None,)])


def test_lsh_banding_reaches_target_recall():
    banding = LshBanding.for_recall(0.8, 0.9, 64)
    # Seven rows would need ten bands, and seven bands of six rows reach only 0.88 recall.
    assert banding == LshBanding(bands=8, rows=6)
    hashes = np.random.default_rng(0).integers(2**64, size=(4000, 50), dtype=np.uint64)
    left, right = (
        banding.buckets(subset.ravel(), np.full(4000, 45), 0)
        for subset in (hashes[:, :45], hashes[:, 5:])
    )
    assert (left == right).any(axis=1).mean() == pytest.approx(
        banding.chance(0.8), abs=0.015
    )
    with pytest.raises(ValueError, match="cannot reach"):
        LshBanding.for_recall(0.1, 0.9999, 8)


def test_connected_components_of_chain_and_random_graph(spark):
    rng = Random(2)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *(rng.sample(range(100, 200), 2) for _ in range(70)),
    ]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    edges_df = create_local_df(
        spark, [(max(edge), min(edge)) for edge in edges], "node long, root long"
    )
    expected = [(node, root) for node, root in roots.items() if node != root]
    assert_same_rows(connected_components(edges_df), expected)
