"""Byte-level BPE encoding and decoding of a corpus, without a shuffle.

The ranks are broadcast once to each worker. Workers cache the tokens of each word and run the BPE
search only on cache misses.
"""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from rankmargin.kernels.arrays import to_vector
from rankmargin.llm.backtracking import BacktrackingEncoder
from rankmargin.llm.corpus import (
    Batches,
    slice_by_bytes,
    map_batches,
    cache_per_worker,
    select_texts,
)
from rankmargin.llm.ragged import RaggedArray
from rankmargin.llm.word_memory import (
    WordTokenCache,
    split_before_words,
    flatten_id_lists,
)

# Split pattern of the public 50k vocabularies: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class ByteVocabulary:
    """Token ranks, which double as token ids, and the pre-tokenization pattern.

    Each match of the pattern is encoded independently.
    """

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError("Every single byte needs a rank")
        if (
            len(set(self.ranks.values())) < len(self.ranks)
            or min(self.ranks.values()) < 0
        ):
            raise ValueError("Ranks must differ, and none may be negative")

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> ByteVocabulary:
        """Load a file with one base64 token and its rank per line. Only the driver reads it."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({b64decode(token): int(rank) for token, rank in lines}, pattern)


def encode_documents(docs: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Tokenize documents into ``doc_id``, ``ids`` (packed little-endian uint32) and ``n_tokens``.

    Returns one row per input row, including duplicates, so empty input gives empty output. Null
    document ids are passed through and other columns are ignored. Null or empty text produces no
    tokens, and invalid UTF-8 is read as replacement characters. There are no special tokens.

    Time and memory are linear in the text length, even for text without whitespace. A worker needs
    about 100 bytes of memory per byte of its longest text.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, _Encoder, vocabulary.ranks, vocabulary.pattern
    )

    def encode(batches: Batches) -> Iterator[dict]:
        for batch in slice_by_bytes(batches):
            yield {
                "doc_id": batch["doc_id"],
                "ids": get_encoder().encode(batch["text"]).to_binary(),
            }

    encoded = map_batches(select_texts(docs), encode, "doc_id bigint, ids binary")
    return encoded.withColumn("n_tokens", F.expr("length(ids) DIV 4"))


def decode_documents(encoded: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the ``decoded`` bytes, which may end mid-character.

    Returns one row per input row. Null ``ids`` are treated as empty and other columns are ignored.
    An out-of-vocabulary token id fails the job.
    """
    get_tables = cache_per_worker(encoded.sparkSession, _spellings, vocabulary.ranks)

    def decode(batches: Batches) -> Iterator[dict]:
        token_bytes, is_known = get_tables()
        for batch in slice_by_bytes(batches, "ids"):
            ids = RaggedArray.from_binary(batch["ids"], "<u4")
            if len(unknown_ids := ids.values[~is_known.take(ids.values, mode="clip")]):
                raise ValueError(f"The vocabulary has no token {unknown_ids[0]}")
            decoded = ids.spelled(token_bytes)
            yield {"doc_id": batch["doc_id"], "ids": batch["ids"], "decoded": decoded}

    ids_df = encoded.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(ids, binary('')) AS ids"
    )
    return map_batches(ids_df, decode, "doc_id bigint, ids binary, decoded binary")


class _Encoder:
    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self._search = BacktrackingEncoder(ranks)
        self._is_standard = pattern == SPLIT_PATTERN
        # This regex engine recognizes the same Unicode letters as tiktoken's, whereas the regex
        # module also matches newer ones.
        self._matches = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str
        self._memory = WordTokenCache(np.min_scalar_type(max(ranks.values())))

    def encode(self, texts: pa.Array) -> RaggedArray:
        # The default pattern never looks across a word start, so it only runs on uncached words.
        if self._is_standard:
            words, text_offsets = split_before_words(texts)
            ids = self._memory.encode(words, self._tokenize_words)
        else:
            pieces = pa.array(
                map(self._pieces, texts.to_pylist()), pa.list_(pa.string())
            )
            text_offsets = to_vector(pieces.offsets)
            ids = self._memory.encode(
                pieces.flatten().dictionary_encode(), self._tokenize_pieces
            )
        return RaggedArray(
            ids.values.astype("<u4", copy=False), ids.bounds[text_offsets]
        )

    def _pieces(self, text: str) -> list[str]:
        return [piece for piece, _ in self._matches(text)]

    def _tokenize_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        split_words = map(self._pieces, to_vector(words))
        encode = self._search.encode
        return flatten_id_lists(
            [
                [i for piece in word for i in encode(piece.encode())]
                for word in split_words
            ]
        )

    def _tokenize_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return flatten_id_lists(
            [self._search.encode(piece.encode()) for piece in to_vector(pieces)]
        )


def _spellings(ranks: dict[bytes, int]) -> tuple[pa.Array, np.ndarray]:
    """Build lookup tables of token bytes and validity, indexed by id up to the maximum id + 1."""
    id_to_token = {rank: token for token, rank in ranks.items()}
    ids = range(max(id_to_token) + 2)
    return pa.array([id_to_token.get(i, b"") for i in ids]), np.array(
        [i in id_to_token for i in ids]
    )
