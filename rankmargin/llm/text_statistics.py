"""Language-independent text statistics for separating prose from low-quality text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from rankmargin.kernels.arrays import find_runs
from rankmargin.llm.words import (
    GOLDEN_GAMMA,
    in_ascii_range,
    run_offsets,
    is_space,
    concat_text_bytes,
    words_from_mask,
)

STATISTIC_NAMES = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "upper_case_share",
    "digit_share",
    "stop_share",
    "comma_share",
    "symbol_share",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
    "finished_line_share",
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row per text with ``STATISTIC_NAMES`` as columns. Empty texts get all zeros."""
    data, ends = concat_text_bytes(texts)
    sizes = np.diff(ends, prepend=0)
    space = is_space(data)
    words = words_from_mask(data, ends, ~space)
    lines = words_from_mask(data, ends, data != ord("\n"))
    n_words, n_lines = words.counts, lines.counts
    n_bytes = _segment_sums(words.lengths, n_words)

    upper = in_ascii_range(data, "A", "Z")
    digit = in_ascii_range(data, "0", "9")
    period, comma = data == ord("."), data == ord(",")
    symbol = ~(
        space
        | upper
        | digit
        | period
        | comma
        | in_ascii_range(data, "a", "z")
        | (data >= 0x80)
    )
    last_bytes = data[lines.starts + lines.lengths - 1]

    hashes = words.hashes()
    lead_1, lead_2 = (_lead_hashes(hashes, n_words, offset) for offset in (1, 2))
    trigrams = (hashes * GOLDEN_GAMMA + lead_1) * GOLDEN_GAMMA + lead_2
    n_distinct_words, top_word_count = _distinct_and_max_counts(hashes, n_words)
    return np.column_stack(
        [
            np.log1p(n_words),
            np.log1p(_safe_ratio(n_bytes, n_words)),
            np.log1p(_safe_ratio(n_words, n_lines)),
            *(
                _safe_ratio(_segment_counts(mask, sizes), n_bytes)
                for mask in (upper, digit, period, comma, symbol)
            ),
            _safe_ratio(_segment_counts(words.lengths <= 3, n_words), n_words),
            _safe_ratio(_segment_counts(words.lengths >= 12, n_words), n_words),
            _safe_ratio(n_distinct_words, n_words),
            _safe_ratio(top_word_count, n_words),
            _safe_ratio(_segment_counts(hashes == lead_1, n_words), n_words),
            _safe_ratio(
                n_words - _distinct_and_max_counts(trigrams, n_words)[0], n_words
            ),
            _safe_ratio(
                n_lines - _distinct_and_max_counts(lines.hashes(), n_lines)[0], n_lines
            ),
            _safe_ratio(
                _segment_counts(np.isin(last_bytes, list(b'.!?"')), n_lines), n_lines
            ),
        ]
    )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _segment_counts(mask: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Count the true values in each consecutive segment of ``mask``, given the segment lengths."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), np.cumsum(lengths)), prepend=0)


def _segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values))[np.cumsum(lengths)], prepend=0)


def _lead_hashes(hashes: np.ndarray, lengths: np.ndarray, offset: int) -> np.ndarray:
    """Return the hash ``offset`` words ahead in the same text, or 0 past the end of the text."""
    shifted = np.roll(hashes, -offset)
    for from_end in range(1, offset + 1):
        shifted[(np.cumsum(lengths) - from_end)[lengths >= from_end]] = 0
    return shifted


def _distinct_and_max_counts(
    hashes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of distinct hashes and the count of its most frequent hash."""
    text_idx = np.repeat(np.arange(len(lengths), dtype=np.uint64), lengths)
    starts, run_lengths = find_runs(
        np.sort((text_idx << np.uint64(44)) | (hashes >> np.uint64(20)))
    )
    n_distinct = np.diff(np.searchsorted(starts, np.cumsum(lengths)), prepend=0)
    max_counts = np.zeros(len(lengths), np.int64)
    max_counts[lengths > 0] = np.maximum.reduceat(
        run_lengths, run_offsets(n_distinct)[lengths > 0]
    )
    return n_distinct, max_counts
