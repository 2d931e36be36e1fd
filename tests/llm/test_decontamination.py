"""Test that injected benchmark items are detected, even if obfuscated, without flagging clean documents."""

import re
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rankmargin.llm import decontamination, latent, queries
from rankmargin.llm.phrases import PhraseTrie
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

SEQUENCES = st.lists(st.integers(0, 3), max_size=80)


def make_benchmark_df(spark, rows):
    return create_local_df(spark, rows, "item_id bigint, text string").selectExpr(
        "*", "1 AS doc_id"
    )


def generate_obfuscated_variants(rng, item):
    words = item.split()
    midpoint = len(item.split()) // 2
    yield item
    yield " ### ".join(words).upper()
    yield perturb_text(rng, item, len(words) // 5)
    yield f"{max(words, key=len)} " * 60 + perturb_text(rng, item, 1)
    yield " ".join(words[midpoint:] + words[:midpoint])
    yield " ".join(
        word + " indeed" * (index % 4 == 0) for index, word in enumerate(words)
    )


@given(SEQUENCES, SEQUENCES)
@settings(deadline=None)
def test_lcs_length_matches_dynamic_programming_reference(first, second):
    table = np.zeros((len(first) + 1, len(second) + 1), int)
    for i, j in np.ndindex(len(first), len(second)):
        diagonal = table[i, j] + (first[i] == second[j])
        table[i + 1, j + 1] = max(diagonal, table[i, j + 1], table[i + 1, j])
    assert decontamination.common_subsequence_length(first, second) == table[-1, -1]


def test_randomized_basis_approximates_exact_svd(spark):
    rng = Random(0)
    corpus, items = (
        latent.HashedTexts.of_texts(
            pa.array([generate_text(rng, size) for _ in range(30)])
        )
        for size in (90, 16)
    )
    corpus_df = create_local_df(
        spark, enumerate(corpus.pack()), "doc_id long, words binary"
    ).repartition(3)
    (passages,), (item_passages,) = corpus.passages(16, 16), items.passages(16, 16)
    frequencies = latent.passage_frequencies(corpus_df, 16)
    weights = latent.TermWeights.choose(frequencies, item_passages.words, 50)
    identity = np.eye(weights.columns)
    corpus_matrix, item_matrix = (
        weights.matrix(side.words).times(identity) for side in (passages, item_passages)
    )
    stacked = np.vstack(
        [corpus_matrix / np.sqrt(len(corpus_matrix)), item_matrix / np.sqrt(10)]
    )

    basis = latent.fit_latent_basis(
        corpus_df, item_passages.words, weights, rank=10, passes=3, seed=0
    )

    term = passages.words[0, 0]
    assert frequencies[[term, -1]].tolist() == [
        (passages.words == term).sum(),
        len(corpus_matrix),
    ]
    np.testing.assert_allclose(basis.T @ basis, np.eye(10), atol=1e-5)
    assert np.linalg.norm(stacked @ basis) > 0.97 * np.linalg.norm(
        np.linalg.svdvals(stacked)[:10]
    )


@pytest.mark.parametrize(
    "block_bytes", [2**20, 30_000], ids=["one block", "three blocks"]
)
def test_detects_copies_and_paraphrases_without_false_positives(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rng = Random(1)
    items = [
        generate_text(rng, 400),
        *(generate_text(rng, rng.randint(16, 60)) for _ in range(300)),
    ]
    texts = [*EDGE_CASE_TEXTS, *(generate_text(rng, 500) for _ in range(150))]
    expected = []
    for item_id, item in enumerate(items[:30]):
        for leak in generate_obfuscated_variants(rng, item):
            expected.append((len(texts), item_id))
            texts.append(
                f"{generate_text(rng, rng.randint(0, 90))} {leak} {generate_text(rng, 40)}"
            )
    long_text = f"{generate_text(rng, 30_000)} {items[7]}"
    rows = [*enumerate(texts), (len(texts) - 1, texts[-1]), (None, long_text)]
    edge_case_items = [None, "", "?", "of the"]
    benchmark_df = make_benchmark_df(
        spark, [*enumerate(items + edge_case_items), (7, items[7])]
    )
    leaks_df = decontamination.find_leaks(make_docs_df(spark, rows), benchmark_df)
    assert_same_rows(
        leaks_df.filter("NOT is_commonplace")["doc_id", "item_id"],
        [*expected, (None, 7)],
    )
    chance_matches = {
        (doc_id, 304)
        for doc_id, text in rows
        if re.search(r"(?i)\bof\W+the\b", text or "")
    }
    assert_same_rows(
        leaks_df.filter("is_commonplace")["doc_id", "item_id"], chance_matches
    )


def test_detects_short_items_and_items_without_spaces(spark):
    rng = Random(3)
    cjk_chars = [chr(0x4E00 + offset) for offset in range(400)]
    # These questions and the canary string are synthetic.
    cjk_item = "哪一条河在流入湖泊之前，经过了山脚下那座古老的盐矿？"
    items = [
        "Who named the Karvel mines?",
        "zq7canary",
        cjk_item,
        "盐矿在哪里",
        "แม่น้ำสายใดยาวที่สุด",
    ]
    leaks = [*enumerate(items), (0, "WHO named -- the Karvel\nmines")]
    leaks.append((2, cjk_item.replace("那", "一")))
    near_misses = [
        "Who named the Karvel",
        "Who named the Karvel miners?",
        "盐矿在哪",
        "zq7canarys",
    ]
    texts = []
    for _, injected_text in [*leaks, *enumerate(near_misses)]:
        prefix, suffix = ("".join(rng.choices(cjk_chars, k=200)) for _ in range(2))
        texts.append(f"{generate_text(rng, 200)} {prefix}{injected_text}{suffix}")
    docs_df = make_docs_df(spark, enumerate([*texts, "Who named the", "Karvel mines?"]))
    leaks_df = decontamination.find_leaks(
        docs_df, make_benchmark_df(spark, enumerate(items))
    )
    expected = [
        (doc_id, item_id, doc_id < 6, False)
        for doc_id, (item_id, _) in enumerate(leaks)
    ]
    columns = "doc_id", "item_id", "lcs_share = 1", "is_commonplace"
    assert_same_rows(leaks_df.selectExpr(*columns), expected)


def test_common_phrase_drops_documents_only_with_strict_criteria(spark):
    docs_df = make_docs_df(
        spark, [(n, "one of the few" if n else "none") for n in range(50)]
    )
    benchmark_df = make_benchmark_df(spark, [(1, "of the")])
    strict_criteria = decontamination.MatchCriteria(chance=1)
    assert decontamination.drop_contaminated(docs_df, benchmark_df).count() == 50
    assert (
        decontamination.drop_contaminated(
            docs_df, benchmark_df, checks=strict_criteria
        ).count()
        == 1
    )


@given(
    st.lists(st.text("ab", min_size=1, max_size=4), min_size=1),
    st.lists(st.text("abc")),
)
@settings(deadline=None)
def test_phrase_trie_matches_substring_search(phrases, texts):
    def hash_texts(strings):
        return latent.HashedTexts.of_texts(
            pa.array([" ".join(letters) for letters in strings])
        )

    matches = PhraseTrie(hash_texts(phrases).by_text()).occurrences(
        hash_texts([*texts, ""])
    )
    pairs = product(enumerate(texts), enumerate(phrases))
    assert sorted(matches) == [
        (t, p) for (t, text), (p, phrase) in pairs if phrase in text
    ]


def test_recall_against_brute_force_sliding_window_lcs(spark):
    rng = Random(4)
    items = [generate_text(rng, rng.randint(8, 60)) for _ in range(40)]
    texts = [generate_text(rng, 150) for _ in range(20)]
    for item, edit_rate in product(items, [0.1, 0.2, 0.3, 0.4]):
        leak = perturb_text(rng, item, int(edit_rate * len(item.split())))
        texts.append(
            f"{generate_text(rng, rng.randint(0, 50))} {leak} {generate_text(rng, 40)}"
        )
    overlaps = {}
    tokenized = [[re.findall(r"\w+", text) for text in side] for side in (texts, items)]
    for (doc_id, words), (item_id, item) in product(*map(enumerate, tokenized)):
        if decontamination.common_subsequence_length(item, words) >= 0.35 * len(item):
            windows = (
                words[start:][: len(item) * 3 // 2] for start in range(len(words))
            )
            max_lcs = max(
                decontamination.common_subsequence_length(item, window)
                for window in windows
            )
            overlaps[doc_id, item_id] = max_lcs / len(item), len(set(item) & set(words))
    expected = {
        pair
        for pair, (lcs_share, n_shared) in overlaps.items()
        if lcs_share >= (0.6 if n_shared > 12 else 0.8)
    }

    docs_df = make_docs_df(spark, enumerate(texts))
    benchmark_df = make_benchmark_df(spark, enumerate(items))
    actual = {
        row[:2]: row[2]
        for row in decontamination.find_leaks(docs_df, benchmark_df).collect()
    }

    assert len(expected) > 120 and len(expected & actual.keys()) >= 0.9 * len(expected)
    assert all(lcs_share <= overlaps[pair][0] for pair, lcs_share in actual.items())


def test_loose_paraphrase_is_flagged_only_if_answer_is_present(spark):
    # The question and its answer are synthetic.
    question = "Which river flows past the old salt mines of Karvel before it reaches Lake Omber?"
    paraphrase = "What stream runs past the old salt mines near Karvel until it reaches Lake Omber?"
    texts = [
        question,
        f"{paraphrase} The Upper Tessaly.",
        paraphrase,
        "The Upper Tessaly is lovely in May.",
    ]
    rng = Random(2)
    docs_df = make_docs_df(
        spark,
        [(n, f"{generate_text(rng, 200)} {text}") for n, text in enumerate(texts)],
    )
    benchmark_df = make_benchmark_df(spark, [(None, question)])
    benchmark_df = benchmark_df.selectExpr("*", "'upper Tessaly' AS answer")
    leaks_df = decontamination.find_leaks(docs_df, benchmark_df)
    assert_same_rows(
        leaks_df, [(0, None, 1.0, False, False), (1, None, 10 / 15, True, False)]
    )
    report_df = decontamination.contamination_report(docs_df.union(docs_df), leaks_df)
    assert_same_rows(
        report_df.select("doc_id", "contaminated"), [(n, n < 2) for n in range(4)]
    )
    clean_df = decontamination.drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and sorted(
        row.doc_id for row in clean_df.collect()
    ) == [2, 3]


@pytest.mark.parametrize("docs, item", [([], "a b c d e f g"), ([(1, "a b?")], "?")])
def test_no_leaks_for_empty_corpus_or_item_without_words(spark, docs, item):
    leaks_df = decontamination.find_leaks(
        make_docs_df(spark, docs), make_benchmark_df(spark, [(1, item)])
    )
    assert leaks_df.isEmpty()


def test_contamination_query_flags_exactly_the_documents_quoting_an_item(spark):
    items = sorted(read_dataset_rows("sf0.1", "benchmark", "item_id", "text"))
    documents = sorted(read_dataset_rows("sf0.1", "documents", "doc_id", "text"))
    report = sorted(
        queries.benchmark_contamination(spark, get_dataset_dir("sf0.1")).collect()
    )
    partial_matches = 0
    for row, (doc_id, text) in zip(report, documents, strict=True):
        lowercase_text = text.lower()
        quoted_ids = [
            item_id for item_id, item in items if item.lower() in lowercase_text
        ]
        expected = (
            (doc_id, True, quoted_ids[0], 1)
            if quoted_ids
            else (doc_id, False, None, None)
        )
        assert (row.doc_id, row.contaminated, row.item_id, row.lcs_share) == expected
        partial_matches += abs(row.n_items - len(quoted_ids))
    # One quoted item shares six consecutive rare words with another, causing a partial match.
    assert partial_matches <= 1
