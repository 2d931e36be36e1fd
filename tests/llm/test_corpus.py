"""Test the preprocessing utilities shared by all text operators."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rankmargin.llm import corpus, words
from tests.llm.support import make_docs_df, make_labels_df
from tests.support.compare import assert_same_rows

TEXTS = st.lists(st.text("abAB \n\t.é“—¿9", max_size=40), min_size=1, max_size=5)


def spelled(word_spans):
    word_bytes = (
        bytes(word_spans.data[start : start + size])
        for start, size in zip(*word_spans[1:3])
    )
    return [
        [next(word_bytes).decode() for _ in range(count)] for count in word_spans.counts
    ]


@given(TEXTS)
@settings(deadline=None)
def test_splits_words_in_sliced_array(texts):
    column = pa.array(["before", *texts]).slice(1)
    assert spelled(words.split_whitespace_words(column)) == [
        text.lower().split() for text in texts
    ]
    assert spelled(words.split_alphanumeric_words(column)) == [
        re.findall(r"\w+", t.lower()) for t in texts
    ]


@given(st.lists(st.text("ab", min_size=1, max_size=30), min_size=1))
@settings(deadline=None)
def test_hashes_are_equal_iff_words_are_equal(word_list):
    hashes = (
        words.split_whitespace_words(pa.array([" ".join(word_list)] * 2))
        .hashes()
        .tolist()
    )
    assert (
        len(set(zip(word_list * 2, hashes))) == len(set(word_list)) == len(set(hashes))
    )


def test_sliding_windows_cover_all_words_within_text_boundaries():
    windows = words.sliding_windows(
        np.arange(1, 9), np.array([1, 0, 7]), 4, 2, padding=0
    )
    expected = [[1, 0, 0, 0], [0, 0, 0, 0], [2, 3, 4, 5], [4, 5, 6, 7], [6, 7, 8, 0]]
    assert windows.words.tolist() == expected
    assert list(zip(windows.text, windows.start)) == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 2),
        (2, 4),
    ]


@given(st.lists(st.integers(0, 5), min_size=1), st.integers(1, 4))
@settings(deadline=None)
def test_rebatching_does_not_split_groups(keys, batch_size):
    batches = pa.table({"key": sorted(keys)}).to_batches(batch_size)
    rebatched = [
        batch["key"].to_pylist() for batch in corpus.rebatch_by_group(batches, "key")
    ]
    assert sum(rebatched, []) == sorted(keys)
    assert all(
        previous[-1] < current[0] for previous, current in zip(rebatched, rebatched[1:])
    )


def test_map_batches_limits_batch_bytes_for_long_texts(spark):
    def get_batch_sizes(batches):
        return ({"size": [batch.nbytes]} for batch in batches)

    docs_df = spark.range(0, 2000, 1, 1).selectExpr("repeat('word ', 2000) AS text")
    batch_sizes = [
        row.size
        for row in corpus.map_batches(docs_df, get_batch_sizes, "size bigint").collect()
    ]
    assert sum(batch_sizes) > 20_000_000 and max(batch_sizes) < 1.1 * corpus.BATCH_BYTES


def test_deduplicates_documents_by_id(spark):
    rows = [(1, "a"), (1, "b"), (2, None), *[(3, "c"), (None, "d")] * 2, (None, "e")]
    expected = [(1, "b"), (2, ""), (3, "c"), (None, "d"), (None, "e")]
    assert_same_rows(corpus.deduplicate_by_id(make_docs_df(spark, rows)), expected)


def test_ignores_invalid_and_conflicting_labels(spark):
    rows = [(1, 1), (1, 1), (2, 0), (2, None), (3, 0), (3, 1), (4, 7), (None, 1)]
    assert_same_rows(
        corpus.binary_labels(make_labels_df(spark, rows)), [(1, 1), (2, 0)]
    )
