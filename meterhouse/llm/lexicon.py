"""Fuzzy matching of possibly misspelled words against a lexicon.

Each word has a Levenshtein automaton, stored as one bitset per edit distance (Wu and Manber, 1992).
The lexicon's trie is traversed once with all automata in lockstep, and a word is pruned from a
branch as soon as its automaton has no active states (Schulz and Mihov, 2002).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

# At the end of a term, this enables prefix matching. In an input word, it matches any one letter.
WILDCARD = "*"
MAX_TERM_LENGTH = 24
MAX_EDITS = 2

_MAX_SCANNED_LETTERS = 31


def max_edit_distance(term: str) -> int:
    """Return a term's allowed edit distance, which is lower for short terms to limit false hits."""
    return min((len(term.removesuffix(WILDCARD)) - 1) // 4, MAX_EDITS)


@dataclass
class _TrieNode:
    children: dict[str, _TrieNode] = field(default_factory=dict)
    terms: list[int] = field(default_factory=list)
    edits: int = 0


class Lexicon:
    """A trie of lowercase terms. Each node stores the maximum edits allowed in its subtree."""

    def __init__(self, terms: Sequence[str]) -> None:
        self.terms = list(terms)
        self._root = _TrieNode()
        for term_index, term in enumerate(self.terms):
            letters = term.removesuffix(WILDCARD)
            node = self._root
            if not 0 < len(letters) <= MAX_TERM_LENGTH:
                raise ValueError(
                    f"a term has 1 to {MAX_TERM_LENGTH} characters: {term!r}"
                )
            for letter in letters:
                node = node.children.setdefault(letter, _TrieNode())
                node.edits = max(node.edits, max_edit_distance(term))
            node.terms.append(term_index)

    def nearest(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the index (-1 if none) and edit distance of each word's closest matching term."""
        codepoints = (
            np.array(words, f"U{_MAX_SCANNED_LETTERS}")
            .view(np.uint32)
            .reshape(-1, _MAX_SCANNED_LETTERS)
        )
        final_bits = np.uint32(1) << np.count_nonzero(codepoints, axis=1).astype(
            np.uint32
        )
        word_masks = final_bits | (final_bits - np.uint32(1))
        wildcard_masks = _letter_bitmasks(WILDCARD, codepoints)
        match_masks = {
            letter: _letter_bitmasks(letter, codepoints) | wildcard_masks
            for letter in {*"".join(self.terms)}
        }
        term_indices = np.full(len(words), -1)
        distances = np.full(len(words), MAX_EDITS + 1)

        # Bit i of states[e] is set if the trie path is within e edits of a word's first i letters.
        initial_states = [
            word_masks & np.uint32((2 << e) - 1) for e in range(MAX_EDITS + 1)
        ]
        stack = [(self._root, np.arange(len(words)), initial_states)]
        while stack:
            node, active_words, states = stack.pop()
            for term_index in node.terms:
                accept_masks = final_bits[active_words] - np.uint32(
                    self.terms[term_index].endswith(WILDCARD)
                )
                for e in range(max_edit_distance(self.terms[term_index]) + 1):
                    improved = active_words[
                        (states[e] & accept_masks != 0) & (distances[active_words] > e)
                    ]
                    term_indices[improved], distances[improved] = term_index, e
            for letter, child in node.children.items():
                next_states = _advance_states(
                    states[: child.edits + 1],
                    match_masks[letter][active_words],
                    word_masks[active_words],
                )
                if len(remaining := np.flatnonzero(next_states[-1])):
                    stack.append(
                        (
                            child,
                            active_words[remaining],
                            [state[remaining] for state in next_states],
                        )
                    )
        return term_indices, distances


def _letter_bitmasks(letter: str, codepoints: np.ndarray) -> np.ndarray:
    """Return one bitmask per word, with bit i + 1 set if ``letter`` occurs at position i."""
    bits = np.packbits(codepoints == ord(letter), axis=1, bitorder="little")
    return bits.view("<u4").ravel() << np.uint32(1)


def _advance_states(
    states: list[np.ndarray], match_masks: np.ndarray, word_masks: np.ndarray
) -> list[np.ndarray]:
    """Consume one letter of a term, allowing a match, deletion, substitution or insertion."""
    next_states = [states[0] << 1 & match_masks]
    for fewer_edits, same_edits in zip(states, states[1:]):
        next_states.append(
            (
                same_edits << 1 & match_masks
                | fewer_edits
                | fewer_edits << 1
                | next_states[-1] << 1
            )
            & word_masks
        )
    return next_states
