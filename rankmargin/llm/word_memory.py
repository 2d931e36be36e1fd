"""Cache token ids per word so that repeated words are not tokenized again."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa

from rankmargin.kernels.arrays import to_vector
from rankmargin.llm.ragged import RaggedArray
from rankmargin.llm.words import (
    LOW_BYTE_MASKS,
    sliding_uint64_view,
    run_offsets,
    concat_text_bytes,
    mix64,
    expand_spans,
)

# Cache capacity per Python worker. Each entry holds a word of up to 23 bytes and 12 token ids.
REMEMBERED_WORDS = 2**20
KEY_WIDTH = 3
MAX_CACHED_TOKEN_IDS = 12

# UTF-8 lead bytes of every character that any tokenizer treats as whitespace.
IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)

# Returns the token ids of all words as one flat array, and the token count per word.
Tokenize = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def split_before_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split before each single space that precedes a word, returning words and per-text offsets.

    The words keep their spaces, so concatenating them reproduces the texts.
    """
    data, text_offsets = RaggedArray.from_binary(texts, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_space = data == ord(" ")
    space_idx = 1 + np.flatnonzero(is_space[1:-1] & ~is_space[:-2])
    is_boundary[space_idx] = ~IS_WHITESPACE_LEAD_BYTE[data[space_idx + 1]]
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = RaggedArray(data, word_offsets).to_binary().view(pa.string())
    return words.dictionary_encode(), np.searchsorted(word_offsets, text_offsets)


def flatten_id_lists(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Flatten lists of token ids into the return format of a ``Tokenize`` function."""
    ids = np.fromiter(chain.from_iterable(id_lists), np.uint32)
    return ids, np.fromiter(map(len, id_lists), int)


class WordTokenCache:
    """A fixed-size, direct-mapped cache, indexed by word hash and keyed by the word's exact bytes."""

    def __init__(self, id_dtype: np.dtype):
        self._keys = np.zeros((REMEMBERED_WORDS, KEY_WIDTH), np.uint64)
        self._ids = np.zeros((REMEMBERED_WORDS, MAX_CACHED_TOKEN_IDS), id_dtype)
        self._sizes = np.zeros(REMEMBERED_WORDS, np.uint8)

    def encode(self, words: pa.DictionaryArray, tokenize: Tokenize) -> RaggedArray:
        """Return the token ids of each word occurrence."""
        word_idx = to_vector(words.indices)
        ids, starts, sizes = self.look_up(words.dictionary, tokenize)
        return RaggedArray.from_sizes(
            ids[expand_spans(starts[word_idx], sizes[word_idx])], sizes[word_idx]
        )

    def look_up(self, words: pa.Array, tokenize: Tokenize) -> tuple[np.ndarray, ...]:
        """Return flat token ids and each word's offset and length, tokenizing cache misses."""
        keys, fits_key = _encode_cache_keys(words)
        hashes = reduce(lambda acc, chunk: mix64(acc + chunk), keys.T, 0)
        slots = (hashes % len(self._keys)).astype(int)
        cached_ids = self._ids.take(slots, axis=0).ravel()
        sizes = self._sizes[slots].astype(int)
        starts = np.arange(len(words)) * MAX_CACHED_TOKEN_IDS
        misses = np.flatnonzero(
            ~fits_key | (self._keys.take(slots, axis=0) != keys).any(axis=1)
        )
        new_ids, sizes[misses] = tokenize(words.take(misses))
        starts[misses] = len(cached_ids) + run_offsets(sizes[misses])
        ids = np.concatenate([cached_ids, new_ids])

        cacheable = misses[fits_key[misses] & (sizes[misses] <= MAX_CACHED_TOKEN_IDS)]
        slots, first_idx = np.unique(slots[cacheable], return_index=True)
        to_insert = cacheable[first_idx]
        self._keys[slots], self._sizes[slots] = keys[to_insert], sizes[to_insert]
        positions = starts[to_insert, None] + np.arange(MAX_CACHED_TOKEN_IDS)
        self._ids[slots] = ids.take(positions, mode="clip")
        return ids, starts, sizes


def _encode_cache_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pack each newline-terminated word into a fixed-width key, and flag the words that fit."""
    data, ends = concat_text_bytes(words)
    lengths = np.diff(ends, prepend=0)
    chunk_offsets = 8 * np.arange(KEY_WIDTH)
    positions = np.minimum((ends - lengths)[:, None] + chunk_offsets, len(data) - 1)
    masks = LOW_BYTE_MASKS[(lengths[:, None] - chunk_offsets).clip(0, 8)]
    return sliding_uint64_view(data)[positions] & masks, lengths <= 8 * KEY_WIDTH
