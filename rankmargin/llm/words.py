"""Vectorized word splitting and hashing on the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# LOW_BYTE_MASKS[n] keeps the first n bytes of a little-endian 64-bit integer.
LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)

# Half-open code point ranges, flattened as [start, end) pairs. First, scripts without spaces: Thai
# to Myanmar, Khmer, kana, and CJK ideographs. Second, the full-width forms of ASCII punctuation.
UNSPACED_SCRIPT_RANGES = [
    0x0E00,
    0x10A0,
    0x1780,
    0x1800,
    0x3040,
    0x3100,
    0x3400,
    0xA000,
    0xF900,
    0xFB00,
]
FULLWIDTH_PUNCTUATION_RANGES = [
    0xFF01,
    0xFF10,
    0xFF1A,
    0xFF21,
    0xFF3B,
    0xFF41,
    0xFF5B,
    0xFF66,
]


class WordSpans(NamedTuple):
    """The byte span of each word in ``data``, and the word count of each text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed from all of its bytes and nothing else."""
        uint64_view = sliding_uint64_view(self.data)
        acc = uint64_view[self.starts] & LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        long_words = np.flatnonzero(self.lengths > 8)
        if len(long_words):
            extra_chunks = (self.lengths[long_words] - 1) // 8
            word_idx = np.repeat(long_words, extra_chunks)
            chunk_idx = positions_within_runs(extra_chunks) + 1
            chunk_lengths = np.minimum(self.lengths[word_idx] - 8 * chunk_idx, 8)
            chunks = (
                uint64_view[self.starts[word_idx] + 8 * chunk_idx]
                & LOW_BYTE_MASKS[chunk_lengths]
            )
            mixed = mix64(chunks + chunk_idx.astype(np.uint64) * GOLDEN_GAMMA)
            acc[long_words] += np.add.reduceat(mixed, run_offsets(extra_chunks))
        return mix64(acc)

    def by_characters(self) -> WordSpans:
        """Return spans in which each character of a script without spaces is a separate word.

        Full-width punctuation is treated as a delimiter and dropped.
        """
        lead_idx = np.flatnonzero(in_ascii_range(self.data, "\xe0", "\xef"))
        punct_idx = lead_idx[
            starts_char_in_ranges(self.data, lead_idx, FULLWIDTH_PUNCTUATION_RANGES)
        ]
        split_idx = np.append(
            lead_idx[
                starts_char_in_ranges(self.data, lead_idx, UNSPACED_SCRIPT_RANGES)
            ],
            punct_idx,
        )
        if not len(split_idx):
            return self
        ends = self.starts + self.lengths
        boundaries = np.unique(
            np.concatenate([self.starts, ends, split_idx, split_idx + 3])
        )
        start_idx = np.flatnonzero(~np.isin(boundaries, np.append(ends, punct_idx)))
        word_idx = self.starts.searchsorted(boundaries[start_idx], "right") - 1
        counts = np.diff(word_idx.searchsorted(np.cumsum(self.counts)), prepend=0)
        return WordSpans(
            self.data, boundaries[start_idx], np.diff(boundaries)[start_idx], counts
        )


def split_whitespace_words(texts: pa.Array) -> WordSpans:
    """Lowercase the texts and split on ASCII whitespace. Punctuation stays attached to its word."""
    data, ends = concat_text_bytes(pc.utf8_lower(texts))
    return words_from_mask(data, ends, ~is_space(data))


def split_alphanumeric_words(texts: pa.Array) -> WordSpans:
    """Lowercase the texts and split them into runs of letters and digits.

    Every non-ASCII character counts as a letter, except Latin-1 symbols (U+0080 to U+00BF) and
    general and CJK punctuation (U+2000 to U+203F, U+3000 to U+303F).
    """
    data, ends = concat_text_bytes(pc.utf8_lower(texts))
    is_word_byte = (
        in_ascii_range(data, "a", "z") | in_ascii_range(data, "0", "9") | (data >= 0x80)
    )
    symbol_idx = np.flatnonzero(data == 0xC2)
    punct_idx = np.flatnonzero(in_ascii_range(data, "\xe2", "\xe3"))
    punct_idx = punct_idx[data[punct_idx + 1] == 0x80]
    is_word_byte[
        np.concatenate(
            [symbol_idx, symbol_idx + 1, punct_idx, punct_idx + 1, punct_idx + 2]
        )
    ] = False
    return words_from_mask(data, ends, is_word_byte)


def words_from_mask(
    data: np.ndarray, ends: np.ndarray, is_word_byte: np.ndarray
) -> WordSpans:
    """Return a span for each run of word bytes, given the end offset of each text in ``ends``."""
    edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts = edges[::2].copy()
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    return WordSpans(data, starts, edges[1::2] - starts, counts)


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the newline-terminated texts, and their end offsets."""
    terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    ends = np.cumsum(pc.binary_length(terminated).to_numpy(), dtype=np.int64)
    return (
        np.frombuffer(terminated.buffers()[2], np.uint8, ends[-1] if len(ends) else 0),
        ends,
    )


def in_ascii_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def starts_char_in_ranges(
    data: np.ndarray, positions: np.ndarray, ranges: list[int]
) -> np.ndarray:
    """Return whether a three-byte UTF-8 character within ``ranges`` starts at each position."""
    is_match = in_ascii_range(data[positions], "\xe0", "\xef")
    first, second, third = data[positions[is_match] + np.arange(3)[:, None]].astype(int)
    code_points = (first & 15) << 12 | (second & 63) << 6 | third & 63
    is_match[is_match] = np.searchsorted(ranges, code_points, "right") % 2 == 1
    return is_match


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | in_ascii_range(data, "\t", "\r")


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each position as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def run_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs with the given lengths."""
    return np.cumsum(counts) - counts


def positions_within_runs(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given the run lengths."""
    return np.arange(counts.sum()) - np.repeat(run_offsets(counts), counts)


def expand_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices covered by the given spans."""
    return np.arange(lengths.sum()) + np.repeat(starts - run_offsets(lengths), lengths)


class Windows(NamedTuple):
    """Each window's text index, word offset within that text, and padded words."""

    text: np.ndarray
    start: np.ndarray
    words: np.ndarray


def sliding_windows(
    words: np.ndarray, counts: np.ndarray, width: int, stride: int, padding: int
) -> Windows:
    """Return windows covering every word of every text. An empty text gets one window of padding."""
    window_counts = 1 + -(-np.maximum(counts - width, 0) // stride)
    text_idx = np.repeat(np.arange(len(counts)), window_counts)
    starts = positions_within_runs(window_counts) * stride
    padded = np.concatenate([words, np.full(width, padding, words.dtype)])
    windows = sliding_window_view(padded, width)[run_offsets(counts)[text_idx] + starts]
    last_idx = np.cumsum(window_counts) - 1
    windows[last_idx] = np.where(
        np.arange(width) < (counts - starts[last_idx])[:, None],
        windows[last_idx],
        padding,
    )
    return Windows(text_idx, starts, windows)
