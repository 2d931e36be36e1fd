"""Alignment of two tokenizations of a batch of texts.

The token boundaries of both tokenizers split a text into spans, each within one A token and one B
token. These spans are the *links*, so an alignment only has to record which tokens end at each one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rankmargin.kernels.arrays import to_vector
from rankmargin.llm.lossless_tokenizers import LosslessTokenizer
from rankmargin.llm.ragged import RaggedArray
from rankmargin.llm.word_memory import split_before_words

A_ENDS, B_ENDS, BOTH_END = 1, 2, 3

# Separator after an id in serialized groups: within a side, between sides, between groups, at end.
SEPARATORS = ",", "|", ";", ""


class Alignment(NamedTuple):
    """Per text: the token ids of each side, and flags for which tokens end at each link."""

    a_ids: RaggedArray
    b_ids: RaggedArray
    ends: RaggedArray

    @classmethod
    def of_texts(
        cls, texts: pa.Array, a: LosslessTokenizer, b: LosslessTokenizer
    ) -> Alignment:
        """Align both tokenizations of each text, after prepending a space.

        A text that is empty, or that either tokenizer cannot encode losslessly, gets no tokens.
        """
        prefixed = pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
        if a.joins_words or b.joins_words:
            words = prefixed.dictionary_encode()
            word_offsets = np.arange(len(texts) + 1)
        else:
            words, word_offsets = split_before_words(prefixed)
        encoded = a.encode(words), b.encode(words)
        is_lossy = (encoded[0].sizes == 0) | (encoded[1].sizes == 0)
        sizes = to_vector(pc.binary_length(prefixed))
        is_valid = (RaggedArray(is_lossy, word_offsets).sums() == 0) & (sizes > 1)

        side_ids = []
        end_flags = np.zeros(sizes[is_valid].sum() + 1, np.uint8)
        for tokenizer, ids, flag in zip((a, b), encoded, (A_ENDS, B_ENDS)):
            counts = np.diff(ids.bounds[word_offsets])
            valid_ids = ids.values[is_valid.repeat(counts)].astype(tokenizer.id_type)
            end_flags[tokenizer.lengths.take(valid_ids).cumsum()] |= flag
            side_ids.append(RaggedArray.from_sizes(valid_ids, counts * is_valid))
        offsets = np.flatnonzero(end_flags > 0)
        bounds = np.searchsorted(
            offsets, np.append(0, np.cumsum(sizes * is_valid)), "right"
        )
        return cls(*side_ids, RaggedArray(end_flags.take(offsets), bounds))

    def sizes(self) -> dict[str, np.ndarray]:
        return {
            "n_a": self.a_ids.sizes,
            "n_b": self.b_ids.sizes,
            "n_groups": RaggedArray(
                self.ends.values == BOTH_END, self.ends.bounds
            ).sums(),
            "n_links": self.ends.sizes,
        }

    def links(self, base: int) -> RaggedArray:
        """Encode each link as ``a_id * base + b_id``."""
        link_ids = []
        for ids, flag in ((self.a_ids, A_ENDS), (self.b_ids, B_ENDS)):
            is_token_end = (self.ends.values & flag) > 0
            link_ids.append(ids.values.take(is_token_end.cumsum() - is_token_end))
        return RaggedArray(
            link_ids[0].astype(np.int64) * base + link_ids[1], self.ends.bounds
        )

    def written_groups(self, decimals: pa.Array) -> pa.Array:
        """Serialize each text's groups as ``a1,a2|b1;a3|b2,b3``, using a ``decimal_ids`` table."""
        ends = self.ends.values
        n_separators = len(SEPARATORS)
        a_stops, b_stops = (
            1 + np.flatnonzero(ends.compress((ends & flag) > 0) == BOTH_END)
            for flag in (A_ENDS, B_ENDS)
        )
        b_starts = np.append(0, b_stops)[:-1]
        codes = np.empty(len(self.a_ids.values) + len(self.b_ids.values), np.int32)
        for ids, stops, shifts in (
            (self.a_ids, a_stops, b_starts),
            (self.b_ids, b_stops, a_stops),
        ):
            token_shifts = shifts.repeat(np.diff(stops, prepend=0))
            codes[np.arange(len(token_shifts)) + token_shifts] = ids.values
        codes *= n_separators
        codes[a_stops + b_starts - 1] += SEPARATORS.index("|")
        codes[a_stops + b_stops - 1] += SEPARATORS.index(";")
        bounds = self.a_ids.bounds + self.b_ids.bounds
        codes[bounds[1:][self.ends.sizes > 0] - 1] += SEPARATORS.index(
            ""
        ) - SEPARATORS.index(";")
        return RaggedArray(codes, bounds).spelled(decimals).view(pa.string())


def decimal_ids(count: int) -> pa.Array:
    """Build a lookup table of every id below ``count``, in decimal, followed by each separator."""
    return pa.array(
        [f"{i}{sep}" for i in range(count) for sep in SEPARATORS], pa.binary()
    )
