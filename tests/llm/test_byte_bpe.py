"""Test byte-level BPE against a naive reference implementation and ``tiktoken``."""

import time
from functools import cache
from hashlib import sha256
from itertools import pairwise
from math import inf
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from rankmargin.llm import byte_bpe, queries, word_memory
from rankmargin.llm.backtracking import BacktrackingEncoder
from rankmargin.llm.byte_bpe import ByteVocabulary, decode_documents, encode_documents
from rankmargin.llm.encoding import vocabulary_file
from rankmargin.plans.frames import create_local_df
from tests.llm.support import (
    ADVERSARIAL_TEXTS,
    EDGE_CASE_TEXTS,
    make_docs_df,
    get_dataset_dir,
    read_dataset_rows,
    generate_text,
)
from tests.support.compare import assert_same_rows

SINGLE_BYTE_RANKS = {bytes([value]): value for value in range(256)}


@cache
def vocabulary(name=queries.BYTE_RANKS_FILE, pattern=byte_bpe.SPLIT_PATTERN):
    return ByteVocabulary.from_file(vocabulary_file(name), pattern)


@cache
def library(*which):
    ranks = vocabulary(*which).ranks
    pattern = vocabulary(*which).pattern
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def encoder():
    return byte_bpe._Encoder(vocabulary().ranks, vocabulary().pattern)


def packed_ids(text, *which):
    return np.array(library(*which).encode_ordinary(text or ""), "<u4").tobytes()


def reference_bpe_encode(ranks, data):
    parts = [bytes([value]) for value in data]
    while (
        min(
            pair_ranks := [ranks.get(a + b, inf) for a, b in pairwise(parts)],
            default=inf,
        )
        < inf
    ):
        index = pair_ranks.index(min(pair_ranks))
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return [ranks[part] for part in parts]


@given(
    st.lists(st.text("ab\xff", min_size=2, max_size=5), unique=True), st.text("ab\xff")
)
@settings(deadline=None, max_examples=500)
def test_backtracking_matches_reference_for_any_rank_order(tokens, text):
    ranks = SINGLE_BYTE_RANKS | {
        token.encode("latin-1"): i for i, token in enumerate(tokens, 256)
    }
    for data in (text.encode("latin-1"), "".join(tokens * 2).encode("latin-1")):
        expected = [ranks[data]] if data in ranks else reference_bpe_encode(ranks, data)
        assert BacktrackingEncoder(ranks).encode(data) == expected


def test_lower_rank_merge_takes_precedence_over_longest_match():
    bpe_encoder = BacktrackingEncoder(
        SINGLE_BYTE_RANKS | {b"cd": 256, b"ab": 257, b"abc": 258}
    )
    assert bpe_encoder.encode(b"abce") == [258, ord("e")] and bpe_encoder.encode(
        b"abcd"
    ) == [257, 256]
    assert bpe_encoder.compatible("ab", "cd") and not bpe_encoder.compatible("abc", "d")


@given(ADVERSARIAL_TEXTS)
@settings(deadline=None, max_examples=500)
def test_batch_encoding_matches_tiktoken(texts):
    ids = encoder().encode(pa.array(["before", *texts]).slice(1))
    assert ids.to_binary().to_pylist() == list(map(packed_ids, texts))


def test_bmp_characters_next_to_spaces_and_letters_match_tiktoken():
    chars = [
        chr(code_point)
        for code_point in range(0x10000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [f"a{char}1 {char}\n {char}{char}  {char}'s" for char in chars]
    assert encoder().encode(pa.array(texts)).to_binary().to_pylist() == list(
        map(packed_ids, texts)
    )


def test_word_cache_eviction_does_not_change_encoding(monkeypatch):
    monkeypatch.setattr(word_memory, "REMEMBERED_WORDS", 7)
    small_cache_encoder = byte_bpe._Encoder(vocabulary().ranks, vocabulary().pattern)
    for text in (generate_text(Random(seed), 300) for seed in (0, 1, 0)):
        assert small_cache_encoder.encode(
            pa.array([text])
        ).values.tobytes() == packed_ids(text)


@pytest.mark.parametrize("unit", ["a", " ", "ha", "-", "0", "汉字", "\n"])
def test_encodes_long_piece_in_linear_time(unit):
    durations = []
    for text in (unit * 20_001, unit * 160_001):
        start = time.process_time()
        ids = encoder().encode(pa.array([text]))
        durations.append(time.process_time() - start)
        assert ids.values.tobytes() == packed_ids(text)
    assert durations[1] < 24 * durations[0] + 0.2


@pytest.mark.parametrize(
    "which",
    [
        (),
        ("byte_bpe_50k.tiktoken",),
        (queries.BYTE_RANKS_FILE, r"(\p{L}+ ?){1,2}|\p{N}{1,3}|[\s\S]"),
    ],
    ids=["many languages", "other ranks", "other pattern"],
)
def test_round_trips_edge_case_rows(spark, fine_grained, which):
    long_text = generate_text(Random(0), 1000) * 500
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(3, "one")] * 40,
        (9, long_text),
    ]
    encoded_df = encode_documents(
        make_docs_df(spark, rows), vocabulary(*which)
    ).checkpoint()
    expected = [
        (doc_id, packed_ids(text, *which), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_same_rows(
        encoded_df, [(doc_id, ids, len(ids) // 4) for doc_id, ids, _ in expected]
    )
    conflicting_df = encoded_df.selectExpr("*", "1 AS decoded")
    assert_same_rows(decode_documents(conflicting_df, vocabulary(*which)), expected)


def test_invalid_utf8_becomes_replacement_character(spark):
    # The text is intentionally invalid UTF-8.
    docs_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    decoded_df = decode_documents(encode_documents(docs_df, vocabulary()), vocabulary())
    assert decoded_df.first().decoded == "a�".encode()


def test_decoding_null_partial_and_unknown_ids(spark):
    def decode(ids):
        df = create_local_df(spark, [(1, ids)], "doc_id bigint, ids binary")
        return (
            decode_documents(df, ByteVocabulary(SINGLE_BYTE_RANKS | {b"ab": 300}))
            .first()
            .decoded
        )

    assert decode(None) == b"" and decode(b"\xc3\0\0\0") == b"\xc3"
    for ids, message in [
        (b"\0\1\0\0", "token 256"),
        (b"\0\0\0\1", "no token"),
        (b"\0", "whole"),
    ]:
        with pytest.raises(PythonException, match=message):
            decode(ids)


@pytest.mark.parametrize("ranks", [{b"a": 0}, SINGLE_BYTE_RANKS | {b"ab": 0}])
def test_rejects_invalid_ranks(ranks):
    with pytest.raises(ValueError):
        ByteVocabulary(ranks)


def test_round_trip_query_returns_expected_digests(spark):
    expected = []
    for doc_id, text in read_dataset_rows("sf0.01", "documents", "doc_id", "text"):
        ids = packed_ids(text)
        digests = (sha256(data).hexdigest() for data in (ids, text.encode()))
        expected.append((doc_id, len(ids) // 4, *digests))
    assert_same_rows(
        queries.byte_bpe_round_trip(spark, get_dataset_dir("sf0.01")), expected
    )
