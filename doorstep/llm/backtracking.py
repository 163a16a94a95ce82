"""Backtracking BPE tokenization that avoids running the merges over the whole text.

A token sequence is the BPE encoding if and only if every adjacent pair is compatible, meaning that
re-encoding the pair's characters yields the same two tokens. The encoder therefore picks the
longest token compatible with the previous one and backtracks when there is none. Each prefix of
the text has exactly one such sequence, so a failed position is never retried and the running time
is linear in the text length.
"""

from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise

import ahocorasick

_PAIR_CACHE_SIZE = 1 << 18
_NO_MERGE = float("-inf")


class BacktrackingEncoder:
    """BPE encoder in which two symbols merge if their concatenation is a piece in `scores`.

    The highest-scoring merge is applied first, and ties go to the leftmost pair.
    """

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._merges_into)
        # Match on reversed text, so matches ending at a character are the pieces starting there.
        self._automaton = ahocorasick.Automaton()
        for piece in scores:
            self._automaton.add_word(piece[::-1], piece)
        self._automaton.make_automaton()
        self._shorter = {
            piece: self._longest_prefix(piece) for piece in scores if len(piece) > 1
        }

    def split(self, text: str) -> list[str]:
        """Tokenize `text` into vocabulary pieces, falling back to single characters."""
        longest_matches = self._longest_matches(text)
        failed_bitset = bytearray(len(text) // 8 + 1)
        tokens, start, token = [], 0, longest_matches[0]
        while start < len(text):
            end = start + len(token)
            is_viable = not failed_bitset[end >> 3] >> (end & 7) & 1
            if is_viable and self._compatible(tokens[-1] if tokens else "", token):
                tokens.append(token)
                start, token = end, longest_matches[end]
            elif len(token) > 1:
                token = self._shorter[token]
            else:
                failed_bitset[start >> 3] |= 1 << (start & 7)
                token = tokens.pop()
                start -= len(token)
        return tokens

    def _longest_matches(self, text: str) -> list[str]:
        """Return the longest piece starting at each position, defaulting to its character."""
        matches, last_idx = [*text, ""], len(text) - 1
        for end, piece in self._automaton.iter(text[::-1]):
            if len(piece) > len(matches[last_idx - end]):
                matches[last_idx - end] = piece
        return matches

    def _longest_prefix(self, piece: str) -> str:
        prefixes = (piece[:size] for size in range(len(piece) - 1, 1, -1))
        return next((prefix for prefix in prefixes if prefix in self._scores), piece[0])

    def _merges_into(self, left: str, right: str) -> bool:
        """Check whether `left + right` encodes to exactly these tokens. `left` may be empty."""
        get_score = self._scores.get
        symbols = [*left, *right]
        pair_scores = [get_score(a + b, _NO_MERGE) for a, b in pairwise(symbols)]
        while pair_scores and (best_score := max(pair_scores)) > _NO_MERGE:
            idx = pair_scores.index(best_score)
            symbols[idx] += symbols.pop(idx + 1)
            del pair_scores[idx]
            if idx > 0:
                pair_scores[idx - 1] = get_score(
                    symbols[idx - 1] + symbols[idx], _NO_MERGE
                )
            if idx < len(pair_scores):
                pair_scores[idx] = get_score(symbols[idx] + symbols[idx + 1], _NO_MERGE)
        return symbols == ([left, right] if left else [right])
