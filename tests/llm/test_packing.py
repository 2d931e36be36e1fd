"""Tests that sequence packing preserves all tokens in order and picks optimal cut points."""

import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rankmargin.llm import packing, queries
from rankmargin.llm.encoding import vocabulary_file
from rankmargin.plans import sizing
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    get_dataset_dir,
    read_dataset_rows,
    generate_text,
    encode_texts,
)
from tests.support.compare import assert_same_rows


def pack(docs, vocabulary=queries.VOCABULARY_FILE, **kwargs):
    return packing.pack_documents(docs, vocabulary_file(vocabulary), **kwargs)


def collect_sorted_pieces(pieces):
    return sorted(pieces.collect(), key=lambda piece: (piece.sequence_id, piece.offset))


def validate_and_get_sequence_lengths(pieces, ids_by_doc):
    """Check that pieces cover documents and sequences contiguously, and return sequence lengths."""
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in pieces:
        assert (piece.start, piece.offset) == (
            doc_lengths[piece.doc_id],
            sequence_lengths[piece.sequence_id],
        )
        assert piece.length > 0 and piece.doc_tokens == len(ids_by_doc[piece.doc_id])
        doc_lengths[piece.doc_id] += piece.length
        sequence_lengths[piece.sequence_id] += piece.length
    assert list(doc_lengths.items()) == sorted(
        (doc_id, len(ids)) for doc_id, ids in ids_by_doc.items()
    )
    return list(sequence_lengths.values())


def encode_with_eos(texts_by_doc, vocabulary=queries.VOCABULARY_FILE):
    encoded = encode_texts(texts_by_doc.values(), vocabulary)
    return {
        doc_id: np.array([*ids, 1], "<u4") for doc_id, ids in zip(texts_by_doc, encoded)
    }


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=30)
)
@settings(deadline=None)
def test_cuts_minimize_total_cost(steps):
    positions = np.cumsum([gap for gap, _ in steps])
    costs = np.array([cost for _, cost in steps])
    cost_at = dict(zip(positions, costs))
    min_cost = {0: 0}
    for pos in positions:
        predecessors = (prev for prev in min_cost if pos - prev <= 10)
        min_cost[pos] = cost_at[pos] + min(
            min_cost[prev] + 10 - (pos - prev) for prev in predecessors
        )
    cuts = packing.find_optimal_cuts(positions, costs, 10)
    lengths = np.diff(cuts, prepend=0)
    assert cuts[-1] == positions[-1] and lengths.max() <= 10
    assert (10 - lengths).sum() + sum(map(cost_at.get, cuts)) == min_cost[positions[-1]]


def test_packs_all_tokens_with_little_padding(spark):
    ids = encode_with_eos(
        dict(read_dataset_rows("sf0.001", "documents", "doc_id", "text"))
    )
    pieces = collect_sorted_pieces(
        queries.packed_pieces(spark, get_dataset_dir("sf0.001"))
    )
    lengths = validate_and_get_sequence_lengths(pieces, ids)
    assert max(lengths) <= 2048 and np.mean(lengths) > 0.98 * 2048
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_through_sequences(spark, vocabulary):
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_text(Random(0), 2000), "no stop " * 300], -3
        )
    )
    ids = encode_with_eos(texts, vocabulary)
    docs = make_docs_df(spark, [*texts.items(), (0, texts[0])])
    pieces = pack(docs, vocabulary, max_length=50, segment_bytes=3000).checkpoint()
    assert (
        max(validate_and_get_sequence_lengths(collect_sorted_pieces(pieces), ids)) <= 50
    )
    sequences = sorted(packing.assemble_sequences(pieces, 50, pad_id=7).collect())
    padded = [(np.frombuffer(row.ids, "<u4"), row.length) for row in sequences]
    for row, length in padded:
        assert len(row) == (length if length.bit_count() == 1 else 50) and set(
            row[length:]
        ) <= {7}
    unpadded = np.concatenate([row[:length] for row, length in padded])
    np.testing.assert_array_equal(unpadded, np.concatenate(list(ids.values())))


@pytest.mark.parametrize("price, lengths", [(9, [7, 3, 4, 6, 7]), (11, [7, 7, 6, 7])])
def test_cuts_at_sentence_boundary_when_padding_saved_exceeds_cost(
    spark, price, lengths
):
    docs = make_docs_df(
        spark, [(1, "a b. c d."), (2, "e f. g h."), (3, "i j k l m. n o p q r.")]
    )
    pieces = collect_sorted_pieces(
        pack(docs, max_length=10, costs=packing.CutCosts(between_sentences=price))
    )
    assert [piece.length for piece in pieces] == lengths


def test_packs_documents_with_null_id(spark):
    pieces = pack(
        make_docs_df(spark, [(None, "a b"), (None, "a b"), (None, None), (4, "c")])
    )
    assert_same_rows(pieces.select("doc_id", "length"), [(None, 3), (None, 1), (4, 2)])


def test_result_is_independent_of_partitioning_and_join_strategy(
    spark, request, monkeypatch
):
    docs = make_docs_df(
        spark, [(n * 2**50, generate_text(Random(n), 40 + n)) for n in range(-30, 30)]
    )
    expected = collect_sorted_pieces(pack(docs, max_length=64, segment_bytes=2000))
    request.getfixturevalue("fine_grained")
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 0)
    assert (
        collect_sorted_pieces(
            pack(docs.repartition(5), max_length=64, segment_bytes=2000)
        )
        == expected
    )
