"""Match many short phrases against many texts using a word-level trie.

Traversal is vectorized over all start positions in a batch, one word per step. Nearly all positions
fail to match within the first two steps, so the cost barely depends on the number of phrases.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

from rankmargin.kernels.arrays import search_sorted_ids
from rankmargin.llm.latent import NUM_TERMS, HashedTexts


class PhraseTrie:
    """Word-level trie whose edge keys pack a state id (high bits) and a 32-bit word hash."""

    def __init__(self, phrases: Sequence[np.ndarray]):
        transitions = {}
        self._ending_at = defaultdict(list)
        for phrase_idx, phrase in enumerate(phrases):
            state = 0
            for word in phrase.tolist():
                state = transitions.setdefault(state << 32 | word, len(transitions) + 1)
            self._ending_at[state].append(phrase_idx)
        self._edges, self._targets = (
            np.array(sorted(transitions.items()), np.int64).reshape(-1, 2).T
        )
        self._may_start = np.zeros(NUM_TERMS, bool)
        self._may_start[self._edges[self._edges < 2**32] % NUM_TERMS] = True

    def occurrences(self, texts: HashedTexts) -> Iterator[tuple[int, int]]:
        """Yield each distinct (text index, phrase index) pair where the text contains the phrase."""
        text_ends = np.cumsum(texts.counts)
        is_final = np.zeros(len(self._edges) + 1, bool)
        is_final[list(self._ending_at)] = True
        positions = np.flatnonzero(self._may_start[texts.words % NUM_TERMS])
        text_idx = text_ends.searchsorted(positions, "right")
        states = np.zeros_like(positions)
        while len(positions):
            edge_idx, has_edge = search_sorted_ids(
                self._edges, states << 32 | texts.words[positions]
            )
            positions = positions[has_edge] + 1
            text_idx = text_idx[has_edge]
            states = self._targets[edge_idx[has_edge]]
            for match_key in np.unique(
                (text_idx << 32 | states)[is_final[states]]
            ).tolist():
                yield from (
                    (match_key >> 32, phrase_idx)
                    for phrase_idx in self._ending_at[match_key % 2**32]
                )
            in_bounds = positions < text_ends[text_idx]
            positions = positions[in_bounds]
            text_idx = text_idx[in_bounds]
            states = states[in_bounds]
