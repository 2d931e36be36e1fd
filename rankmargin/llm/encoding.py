"""Batch tokenization using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from rankmargin.kernels.arrays import to_vector
from rankmargin.llm.word_memory import WordTokenCache
from rankmargin.llm.words import run_offsets, expand_spans

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Uncached words are encoded in batches, joined by a rare separator whose id marks the boundaries.
WORDS_PER_CALL = 64
WORD_SEPARATOR = "^"

SENTENCE_END_PATTERN = "[.!?。！？][\"')\\]”’»]*"

# Trailing punctuation is encoded separately from its word to reduce cache misses.
TRAILING_PUNCTUATION_PATTERN = r"([a-zA-Z])([!#$%&*,.:;?]+)$"

# Latin letters that normalization leaves unchanged, apart from lowercasing A-Z.
LETTER_PATTERN = "[a-zA-Zß-öø-ÿ]"

# Detects tokenizers that emit ids for whitespace or look across whitespace or trailing punctuation.
PROBE_TEXT = " It's 12 o'clock,  isn't it?\n\nÜber\tcafé (No. 7) -- the the end. "


class EncodedTexts(NamedTuple):
    """Concatenated token ids for a batch, with the end offsets of its texts and sentences."""

    ids: np.ndarray
    text_ends: np.ndarray
    sentence_ends: np.ndarray


def vocabulary_file(name: str) -> str:
    """Return the path of a file in the directory set by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], name)


def broadcast_encoder(
    spark: SparkSession, path: str
) -> Callable[[pa.Array], EncodedTexts]:
    """Return an encoding function for use in tasks. Only the driver needs the vocabulary file."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def encode(texts: pa.Array) -> EncodedTexts:
        # Workers keep broadcast values between tasks, so the encoder's word cache is reused too.
        if "encoder" not in broadcast.value:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            broadcast.value["encoder"] = TextEncoder(broadcast.value["definition"])
        return broadcast.value["encoder"].encode(texts)

    return encode


class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A tokenizer that drops whitespace and splits off punctuation encodes each word independently,
    so it is called only for uncached words. Other tokenizers are called on the full texts.
    """

    def __init__(self, definition: str):
        self._definition = definition

    def encode(self, texts: pa.Array) -> EncodedTexts:
        return (
            self._by_words(texts) if self._splits_at_spaces else self._by_texts(texts)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _splits_at_spaces(self) -> bool:
        parts = (
            _split_trailing_punctuation(pa.array(PROBE_TEXT.split()))
            .flatten()
            .to_pylist()
        )
        part_ids = np.concatenate([self._ids_of(part) for part in parts])
        return (
            np.array_equal(self._ids_of(PROBE_TEXT), part_ids)
            and len(self._divider) == 1
        )

    @cached_property
    def _memory(self) -> WordTokenCache:
        return WordTokenCache(
            np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        )

    @cached_property
    def _divider(self) -> np.ndarray:
        return self._ids_of(WORD_SEPARATOR)

    @cached_property
    def _bare_model(self) -> _RawBpeModel | None:
        """Fast path for alphabetic words, or None unless it matches the tokenizer on all letters."""
        if not getattr(self._tokenizer.model, "end_of_word_suffix", None):
            return None
        letters = re.findall(LETTER_PATTERN, bytes(range(256)).decode("latin-1"))
        words = pa.array([*letters, "".join(letters)])
        model = _RawBpeModel(self._tokenizer)
        ids_match = all(
            map(np.array_equal, model.tokenize(words), self._with_dividers(words))
        )
        return model if ids_match else None

    def _ids_of(self, text: str) -> np.ndarray:
        return _ids_of(self._tokenizer, text)

    def _by_words(self, texts: pa.Array) -> EncodedTexts:
        lines = pc.split_pattern(texts, "\n")
        words = pc.ascii_split_whitespace(lines.flatten())
        dict_array = words.flatten().dictionary_encode()
        indices = to_vector(dict_array.indices)
        ids, starts, sizes = self._memory.look_up(dict_array.dictionary, self._by_parts)
        token_offsets = np.concatenate([[0], np.cumsum(sizes[indices])])
        line_starts = token_offsets[to_vector(words.offsets)]
        ends_sentence = to_vector(
            pc.match_substring_regex(dict_array.dictionary, f"{SENTENCE_END_PATTERN}$")
        )
        return EncodedTexts(
            ids[expand_spans(starts[indices], sizes[indices])],
            line_starts[to_vector(lines.offsets)[1:]],
            np.concatenate(
                [token_offsets[1:][ends_sentence[indices]], line_starts[1:]]
            ),
        )

    def _by_parts(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat ids and per-word token counts, encoding trailing punctuation separately."""
        parts = _split_trailing_punctuation(words)
        dict_array = parts.flatten().dictionary_encode()
        indices = to_vector(dict_array.indices)
        ids, starts, sizes = self._memory.look_up(dict_array.dictionary, self._tokenize)
        token_offsets = np.append(0, np.cumsum(sizes[indices]))
        return ids[expand_spans(starts[indices], sizes[indices])], np.diff(
            token_offsets[to_vector(parts.offsets)]
        )

    def _tokenize(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._bare_model:
            return self._with_dividers(parts)
        is_alpha = to_vector(pc.match_substring_regex(parts, f"^{LETTER_PATTERN}+$"))
        alpha_parts = parts.filter(is_alpha)
        other_parts = parts.filter(~is_alpha)
        results = self._bare_model.tokenize(alpha_parts), self._with_dividers(
            other_parts
        )
        ids, sizes = map(np.concatenate, zip(*results))
        order = (
            np.where(
                is_alpha, is_alpha.cumsum(), len(alpha_parts) + (~is_alpha).cumsum()
            )
            - 1
        )
        return ids[expand_spans(run_offsets(sizes)[order], sizes[order])], sizes[order]

    def _with_dividers(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = to_vector(parts).tolist()
        all_ids = [np.zeros(0, np.uint32)]
        all_sizes = [np.zeros(0, int)]
        for start in range(0, len(words), WORDS_PER_CALL):
            chunk = words[start : start + WORDS_PER_CALL]
            ids = self._ids_of(f" {WORD_SEPARATOR} ".join(["", *chunk, ""]))
            is_separator = ids == self._divider[0]
            boundaries = np.flatnonzero(is_separator)
            ids = ids[~is_separator]
            sizes = boundaries[1:] - boundaries[:-1] - 1
            if len(sizes) != len(chunk):
                ids_per_word = [self._ids_of(word) for word in chunk]
                ids = np.concatenate(ids_per_word)
                sizes = list(map(len, ids_per_word))
            all_ids.append(ids)
            all_sizes.append(sizes)
        return np.concatenate(all_ids), np.concatenate(all_sizes)

    def _by_texts(self, texts: pa.Array) -> EncodedTexts:
        ids, text_ends, sentence_ends = [], [], []
        for text in texts.to_pylist():
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            boundaries = [
                match.end()
                for match in re.finditer(rf"{SENTENCE_END_PATTERN}(?=\s)|\n", text)
            ]
            token_starts = [start for start, _ in encoding.offsets]
            sentence_ends.extend(len(ids) + np.searchsorted(token_starts, boundaries))
            ids.extend(encoding.ids)
            text_ends.append(len(ids))
        return EncodedTexts(
            np.array(ids, np.uint32), np.array(text_ends), np.array(sentence_ends, int)
        )


class _RawBpeModel:
    """A byte-level BPE model with an end-of-word suffix, without normalizer or regex splitting.

    Those steps take half of the tokenization time and are unnecessary for alphabetic words.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = Tokenizer(tokenizer.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        steps = [pre_tokenizers.WhitespaceSplit(), byte_level]
        self._tokenizer.pre_tokenizer = pre_tokenizers.Sequence(steps)
        vocab = tokenizer.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[list(vocab.values())] = [
            token.endswith(suffix) for token in vocab
        ]

    def tokenize(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat ids and per-word token counts."""
        words = to_vector(pc.ascii_lower(parts)).tolist()
        all_ids = [np.zeros(0, np.uint32)]
        for start in range(0, len(words), WORDS_PER_CALL):
            chunk = words[start : start + WORDS_PER_CALL]
            all_ids.append(_ids_of(self._tokenizer, " ".join(chunk)))
        ids = np.concatenate(all_ids)
        return ids, np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)


def _ids_of(tokenizer: Tokenizer, text: str) -> np.ndarray:
    (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return np.array(encoding.ids, np.uint32)


def _split_trailing_punctuation(words: pa.Array) -> pa.ListArray:
    return pc.split_pattern(
        pc.replace_substring_regex(words, TRAILING_PUNCTUATION_PATTERN, r"\1 \2"), " "
    )
