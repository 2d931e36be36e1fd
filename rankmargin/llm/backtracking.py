"""Linear-time byte-pair encoding (BPE) of a pre-tokenized piece, using backtracking search.

Two tokens are *compatible* if running BPE on their concatenated bytes yields the same two tokens.
A token sequence is the encoding of its bytes if and only if all adjacent pairs are compatible,
because the first merge across a boundary would also occur in that pair alone. The sequence is
therefore unique, and a longest-match-first search finds it with little backtracking and without
applying merges to the whole piece.

Bytes are represented as Latin-1 characters because the Aho-Corasick automaton operates on strings.
"""

from __future__ import annotations

from functools import cache, lru_cache
from itertools import pairwise
from math import inf

import ahocorasick

PAIR_CACHE_SIZE = 2**18


class BacktrackingEncoder:
    """BPE encoder in which the pair with the lowest rank merges first, leftmost on a tie."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._shorter = {token: self._longest_prefix(token) for token in self._ranks}
        # The automaton reports end positions, so match in reverse to get token start positions.
        self._automaton = ahocorasick.Automaton()
        for token in self._ranks:
            self._automaton.add_word(token[::-1], token)
        self._automaton.make_automaton()
        self._merges = cache(self._merges)
        self.compatible = lru_cache(PAIR_CACHE_SIZE)(self.compatible)

    def encode(self, data: bytes) -> list[int]:
        """Return the token ranks for a piece. A piece that is itself a token is not split.

        The tokens before a position are always the unique encoding of that prefix. A position that
        failed once will therefore always fail, and no position is visited twice.
        """
        piece, ranks = data.decode("latin-1"), self._ranks
        if piece in ranks:
            return [ranks[piece]]
        longest = self._longest_matches(piece)
        compatible = self.compatible
        prefix = self._shorter
        tokens, dead_ends, pos, token = [""], set(), 0, longest[0]
        while pos < len(piece):
            end = pos + len(token)
            if end not in dead_ends and compatible(tokens[-1], token):
                tokens.append(token)
                pos, token = end, longest[end]
                continue
            while not prefix[token]:
                dead_ends.add(pos)
                token = tokens.pop()
                pos -= len(token)
            token = prefix[token]
        return [ranks[token] for token in tokens[1:]]

    def compatible(self, left: str, right: str) -> bool:
        """Return whether two tokens can be adjacent in a valid encoding.

        Replays the merges of both tokens in rank order and returns False if a merge across the
        boundary would come first. The empty token, used as a start sentinel, is compatible with
        any token that merges can produce.
        """
        if not left:
            return self._merges(right)[-1][1] == right
        left_states = iter(self._merges(left))
        right_states = iter(self._merges(right))
        (left_rank, _, last), (right_rank, first, _) = next(left_states), next(
            right_states
        )
        while True:
            boundary_rank = self._ranks.get(last + first, inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                right_rank, first, _ = next(right_states)
            elif left_rank < inf:
                left_rank, _, last = next(left_states)
            else:
                return last == left and first == right

    def _merges(self, token: str) -> list[tuple[float, str, str]]:
        """Return (next merge rank, first part, last part) for each BPE step on the token."""
        parts, states = list(token), []
        while True:
            ranks = [
                self._ranks.get(left + right, inf) for left, right in pairwise(parts)
            ]
            states.append((min_rank := min(ranks, default=inf), parts[0], parts[-1]))
            if min_rank == inf:
                return states
            pos = ranks.index(min_rank)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]

    def _longest_matches(self, piece: str) -> list[str]:
        """Return the longest token starting at each position, followed by an empty sentinel."""
        longest = [""] * (len(piece) + 1)
        last_pos = len(piece) - 1
        for end, token in self._automaton.iter(piece[::-1]):
            if len(token) > len(longest[last_pos - end]):
                longest[last_pos - end] = token
        return longest

    def _longest_prefix(self, token: str) -> str:
        prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
        return next((prefix for prefix in prefixes if prefix in self._ranks), "")
