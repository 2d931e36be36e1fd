"""Tokenizers whose tokens map to known bytes, so the outputs of two tokenizers can be aligned."""

from __future__ import annotations

import os
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rankmargin.kernels.arrays import to_vector
from rankmargin.llm.ragged import RaggedArray
from rankmargin.llm.word_memory import WordTokenCache, flatten_id_lists

# Byte-level vocabularies map these bytes to themselves, and the rest, in order, to U+0100 onwards.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# The symbol SentencePiece uses for a space.
SPACE_MARKER = "▁"


class TokenizerFile(NamedTuple):
    """A byte-level ``.json`` file from the ``tokenizers`` library, or a SentencePiece model."""

    content: bytes
    is_json: bool

    @classmethod
    def read(cls, path: str) -> TokenizerFile:
        return cls(Path(path).read_bytes(), Path(path).suffix == ".json")


class LosslessTokenizer:
    """Encodes strings that start with a space, treating special tokens as plain text."""

    def __init__(self, content: bytes, is_json: bool):
        self._model = (
            _ByteLevelTokenizer(content)
            if is_json
            else _SentencePieceTokenizer(content)
        )
        token_bytes = self._model.spellings()
        self._spellings = pa.array(token_bytes, pa.binary())
        self.lengths = np.array([len(token) for token in token_bytes])
        self.id_type = np.min_scalar_type(len(token_bytes) - 1)
        self.joins_words = any(b" " in token.lstrip(b" ") for token in token_bytes)
        self.joins_words &= not self._model.splits_at_words
        self._memory = WordTokenCache(self.id_type)

    def encode(self, words: pa.DictionaryArray) -> RaggedArray:
        """Return each word's token ids, or no ids if they do not decode back to the word."""
        return self._memory.encode(words, self._tokenize)

    def _tokenize(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = flatten_id_lists(self._model.encode(to_vector(words).tolist()))
        decoded = RaggedArray.from_sizes(ids, sizes).spelled(self._spellings)
        is_lossless = to_vector(pc.equal(decoded, words.cast(pa.binary())))
        return ids[is_lossless.repeat(sizes)], sizes * is_lossless


class _ByteLevelTokenizer:
    def __init__(self, content: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.splits_at_words = getattr(
            self._tokenizer.pre_tokenizer, "use_regex", False
        )

    def spellings(self) -> list[bytes]:
        non_printable = sorted(set(range(256)).difference(PRINTABLE_BYTES))
        to_latin1 = dict(enumerate(non_printable, 0x100))
        ids = range(max(self._tokenizer.get_vocab().values()) + 1)
        tokens = (self._tokenizer.id_to_token(token_id) or "" for token_id in ids)
        return [
            token.translate(to_latin1).encode("latin-1", "replace") for token in tokens
        ]

    def encode(self, words: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


class _SentencePieceTokenizer:
    splits_at_words = False

    def __init__(self, content: bytes):
        self._processor = SentencePieceProcessor(model_proto=content)
        self._adds_space = self._processor.encode("a", out_type=str)[0].startswith(
            SPACE_MARKER
        )

    def spellings(self) -> list[bytes]:
        pieces = map(
            self._processor.id_to_piece, range(self._processor.get_piece_size())
        )
        return [
            (
                bytes.fromhex(piece[3:5])
                if self._processor.is_byte(token_id)
                else piece.replace(SPACE_MARKER, " ").encode()
            )
            for token_id, piece in enumerate(pieces)
        ]

    def encode(self, words: list[str]) -> list[list[int]]:
        inputs = [word[1:] for word in words] if self._adds_space else words
        return self._processor.encode(inputs, num_threads=1) if inputs else []
