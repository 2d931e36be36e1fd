"""Test tokenizer alignment against a per-document reference implementation."""

import re
from collections import Counter
from functools import cache
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rankmargin.llm import alignment, queries
from rankmargin.llm.byte_bpe import ByteVocabulary
from rankmargin.llm.encoding import vocabulary_file
from rankmargin.llm.lossless_tokenizers import LosslessTokenizer, TokenizerFile
from rankmargin.llm.token_links import Alignment, decimal_ids
from rankmargin.plans import joins, sizing
from tests.llm.support import (
    ADVERSARIAL_TEXTS,
    EDGE_CASE_TEXTS,
    make_docs_df,
    get_dataset_dir,
    read_dataset_rows,
    generate_text,
)
from tests.support.compare import assert_same_rows

VOCABULARY_FILES = [vocabulary_file(name) for name in queries.ALIGNED_VOCABULARY_FILES]


@cache
def libraries():
    tokenizer_a = Tokenizer.from_file(VOCABULARY_FILES[0])
    tokenizer_a.encode_special_tokens = True
    ranks = ByteVocabulary.from_file(vocabulary_file("byte_bpe_50k.tiktoken")).ranks
    return (
        tokenizer_a,
        sorted(ranks, key=ranks.get),
        SentencePieceProcessor(model_file=VOCABULARY_FILES[1]),
    )


@cache
def tokenizers():
    return [
        LosslessTokenizer(*TokenizerFile.read(path)) for path in VOCABULARY_FILES
    ], decimal_ids(2**16)


def piece_to_bytes(piece):
    byte_match = re.fullmatch("<0x(..)>", piece)
    return (
        bytes.fromhex(byte_match[1]) if byte_match else piece.replace("▁", " ").encode()
    )


def plain_alignment(text):
    """Return token counts, groups and links by mapping each byte to its token in both encodings."""
    tokenizer_a, token_bytes, tokenizer_b = libraries()
    a = [
        (i, token_bytes[i])
        for i in tokenizer_a.encode(f" {text}", add_special_tokens=False).ids
    ]
    b = [
        (i, piece_to_bytes(tokenizer_b.id_to_piece(i)))
        for i in tokenizer_b.encode(text or "")
    ]
    if not text or {b"".join(data for _, data in side) for side in (a, b)} != {
        f" {text}".encode()
    }:
        return 0, 0, [], []
    byte_to_token = (
        [index for index, (_, data) in enumerate(side) for _ in data] for side in (a, b)
    )
    links = list(dict.fromkeys(zip(*byte_to_token)))
    groups = []
    for i, j in links:
        if not groups or (i not in groups[-1][0] and j not in groups[-1][1]):
            groups.append(({}, {}))
        groups[-1][0][i], groups[-1][1][j] = str(a[i][0]), str(b[j][0])
    serialized_groups = [
        "|".join(",".join(side.values()) for side in group) for group in groups
    ]
    return len(a), len(b), serialized_groups, [(a[i][0], b[j][0]) for i, j in links]


def compute_reference_alignment(rows):
    aligned = [(doc_id, *plain_alignment(text)) for doc_id, text in rows]
    counts = Counter(pair for *_, links in aligned for pair in set(links))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    is_best = {pair: count == max_counts[pair[0]] for pair, count in counts.items()}
    documents = [
        (
            *sizes,
            len(groups),
            len(links),
            sum(map(is_best.get, links)),
            sum(map(counts.get, links)),
        )
        + (";".join(groups),)
        for *sizes, groups, links in aligned
    ]
    return documents, [(*pair, count, is_best[pair]) for pair, count in counts.items()]


def make_edge_case_rows():
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a▁b",
        " ",
        "  two  spaces ",
        "<s> <0x41> </s><unk>",
        None,
        "",
    ]
    texts += [generate_text(rng, 60) for _ in range(30)] + [generate_text(rng, 20)] * 25
    return [
        *enumerate(texts),
        (None, "no id"),
        (3, "one"),
        (3, "other"),
        (99, generate_text(rng, 9000)),
    ]


def assert_matches_reference(spark, rows):
    aligned = alignment.align_corpus(
        make_docs_df(spark, rows).selectExpr("*", "1 AS copies"), *VOCABULARY_FILES
    )
    expected_docs, expected_pairs = compute_reference_alignment(rows)
    assert aligned.texts.count() == len({text or "" for _, text in rows})
    assert_same_rows(aligned.pair_counts(), expected_pairs)
    result_df = aligned.measures().join(aligned.groups(), "text_key")
    assert_same_rows(aligned.per_document(result_df), expected_docs)


@given(ADVERSARIAL_TEXTS)
@settings(deadline=None, max_examples=500)
def test_batch_alignment_matches_per_text_reference(texts):
    tokenizer_pair, id_strings = tokenizers()
    actual = Alignment.of_texts(pa.array(["before", *texts]).slice(1), *tokenizer_pair)
    expected = list(map(plain_alignment, texts))
    sizes = [
        (n_a, n_b, len(groups), len(links)) for n_a, n_b, groups, links in expected
    ]
    assert list(zip(*actual.sizes().values())) == sizes
    assert actual.written_groups(id_strings).to_pylist() == [
        ";".join(row[2]) for row in expected
    ]
    links = [divmod(link, 2**16) for link in actual.links(2**16).values]
    assert links == [link for row in expected for link in row[3]]


def test_encodes_whole_texts_when_tokens_can_span_words(monkeypatch):
    (tokenizer_a, tokenizer_b), id_strings = tokenizers()
    monkeypatch.setattr(tokenizer_b, "joins_words", True)
    texts = [text or "" for _, text in make_edge_case_rows()]
    groups = Alignment.of_texts(
        pa.array(texts), tokenizer_a, tokenizer_b
    ).written_groups(id_strings)
    assert groups.to_pylist() == [";".join(plain_alignment(text)[2]) for text in texts]


def test_handles_edge_cases_duplicates_and_tied_counts(spark):
    assert_matches_reference(spark, make_edge_case_rows())


def test_handles_pairs_above_broadcast_threshold_and_skewed_text(
    spark, fine_grained, monkeypatch
):
    limits = {"BROADCAST_PAIRS": 0, "GATHERED_PAIRS": 300, "LINKS_AT_ONCE": 200}
    for name, value in limits.items():
        monkeypatch.setattr(alignment, name, value)
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 4)
    assert_matches_reference(spark, make_edge_case_rows())


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "▁")]], ids=["no rows", "no tokens"]
)
def test_handles_input_without_rows_or_tokens(spark, rows):
    assert_matches_reference(spark, rows)


def test_aligns_multi_megabyte_text_with_swapped_tokenizers(spark):
    passage = generate_text(Random(1), 500)
    docs_df = make_docs_df(spark, [(1, " ".join([passage] * 1500))])
    n_a, n_b, groups, links = plain_alignment(passage)
    sizes = [n_b, n_a, len(groups), *[len(links)] * 3]
    metrics_df = (
        alignment.align_corpus(docs_df, *reversed(VOCABULARY_FILES))
        .measures()
        .drop("text_key")
    )
    assert_same_rows(metrics_df, [[1500 * size for size in sizes]])


def test_tokenizer_alignment_query_matches_reference(spark):
    documents, _ = compute_reference_alignment(
        read_dataset_rows("sf0.001", "documents", "doc_id", "text")
    )
    expected = [
        (*row, text and sha256(text.encode()).hexdigest()) for *row, text in documents
    ]
    result_df = queries.tokenizer_alignment(spark, get_dataset_dir("sf0.001"))
    assert result_df.columns == [
        "doc_id",
        *alignment.SIZE_COLUMNS,
        "n_best",
        "count_sum",
        "groups_sha256",
    ]
    assert_same_rows(result_df, expected)
