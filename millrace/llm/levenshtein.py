"""Fuzzy term matching by intersecting Levenshtein automata with a trie of terms.

Each word has an automaton that accepts strings within a bounded edit distance (Schulz and Mihov, 2002).
Its state is one bitmask per edit count, where bit ``i`` means that ``i`` characters of the word have been
consumed (Wu and Manber, 1992). Trie traversal is vectorized over all automata in a batch, and an
automaton that rejects a prefix is pruned from that subtree.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np

MAX_EDITS = 2
MAX_WORD_LENGTH = 31
MAX_TERM_LENGTH = MAX_WORD_LENGTH - MAX_EDITS


@dataclass
class _Node:
    children: dict[str, "_Node"] = field(default_factory=dict)
    term: str | None = None
    edits_below: int = 0


class TermTrie:
    """A trie of terms, each with its own maximum edit distance.

    An edit is an insertion, deletion, substitution or transposition of two adjacent characters.
    """

    def __init__(self, edits_by_term: Mapping[str, int]):
        self._edits = dict(edits_by_term)
        self._root = _Node()
        self._letters = {
            char: i for i, char in enumerate(sorted(set("".join(self._edits))), start=1)
        }
        self._longest_match = max(map(len, self._edits), default=0) + MAX_EDITS
        for term, max_edits in self._edits.items():
            if not (0 < len(term) <= MAX_TERM_LENGTH and 0 <= max_edits <= MAX_EDITS):
                raise ValueError(f"cannot match {term!r} within {max_edits} edits")
            node = self._root
            for char in term:
                node = node.children.setdefault(char, _Node())
                node.edits_below = max(node.edits_below, max_edits)
            node.term = term

    def search(self, words: Sequence[str]) -> Iterator[tuple[int, str, int]]:
        """Yield the word index, term and edit distance of every match in ``words``."""
        lengths = np.fromiter(map(len, words), np.uint32, len(words))
        active = np.flatnonzero(lengths <= self._longest_match)
        position_masks = self._letter_places(words)
        initial_state = np.repeat(
            (2 << np.arange(MAX_EDITS + 1, dtype=np.uint32))[:, None] - 1,
            len(active),
            axis=1,
        )
        stack = [(self._root, active, initial_state, np.zeros_like(initial_state[1:]))]
        while stack:
            parent, active, state, transpositions = stack.pop()
            for char, node in parent.children.items():
                char_masks = position_masks[self._letters[char]].take(active)
                max_edits = node.edits_below
                next_state = _advance_automata(
                    state[: max_edits + 1], transpositions[:max_edits], char_masks
                )
                viable = np.flatnonzero(next_state[-1] != 0)
                if not len(viable):
                    continue
                next_active = active.take(viable)
                next_state = next_state.take(viable, axis=1)
                if node.term:
                    accepts = (
                        next_state[: self._edits[node.term] + 1] >> lengths[next_active]
                        & 1
                    )
                    matches = np.flatnonzero(accepts[-1])
                    for i, distance in zip(
                        next_active[matches].tolist(),
                        accepts[:, matches].argmax(axis=0).tolist(),
                    ):
                        yield i, node.term, distance
                if node.children:
                    next_transpositions = state[:max_edits].take(viable, axis=1) & (
                        char_masks.take(viable) >> 1
                    )
                    stack.append((node, next_active, next_state, next_transpositions))

    def _letter_places(self, words: Sequence[str]) -> np.ndarray:
        """Build bitmasks of the positions where each character of the terms occurs in each word."""
        width = self._longest_match
        codes = np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)
        char_ids = np.zeros(
            max([codes.max(initial=0), *map(ord, self._letters)]) + 1, np.int64
        )
        char_ids[[ord(char) for char in self._letters]] = list(self._letters.values())
        position_masks = np.zeros((len(self._letters) + 1, len(words)), np.uint32)
        for pos in range(width):
            word_idx = np.flatnonzero(codes[:, pos])
            position_masks[char_ids[codes[word_idx, pos]], word_idx] |= np.uint32(
                1 << pos
            )
        return position_masks


def _advance_automata(
    state: np.ndarray, transpositions: np.ndarray, char_masks: np.ndarray
) -> np.ndarray:
    """Advance the automata by one term character, whose positions in each word are in ``char_masks``."""
    next_state = (state & char_masks) << 1
    for edits in range(1, len(state)):
        prev = state[edits - 1]
        next_state[edits] |= (
            prev
            | (prev | next_state[edits - 1]) << 1
            | (transpositions[edits - 1] & char_masks) << 2
        )
    return next_state
