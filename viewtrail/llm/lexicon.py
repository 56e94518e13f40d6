"""A weighted lexicon with fuzzy term matching.

Each word's Levenshtein automaton is run over a trie of the terms, pruning a branch as soon as the automaton has no
active state. States are bitsets: bit i of ``states[e]`` is set if the trie prefix is within e edits of the word's
first i characters. Words traverse the trie in batches, one level at a time.
See Wu and Manber, "Fast Text Searching Allowing Errors" (1992).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import numpy as np

from viewtrail.llm.ragged import lengths_to_offsets, parent_indices, concat_ranges

STEM_MARKER = "-"
MAX_TERM_LENGTH = 24
# Minimum term lengths that allow one edit and two edits, respectively.
EDIT_LENGTH_THRESHOLDS = (5, 9)
EDIT_DISCOUNT = 0.6

_MAX_EDITS = len(EDIT_LENGTH_THRESHOLDS)
# A word of this length exceeds the edit limit of every term, so truncating longer words does not affect the result.
_MAX_SCAN_LENGTH = MAX_TERM_LENGTH + _MAX_EDITS + 1
_MAX_ACTIVE_STATES = 1 << 21


class Lexicon:
    """Fuzzy matcher for weighted, lowercase ``terms``. A term ending in a hyphen is a stem and matches any suffix.

    A stem allows the same number of edits as a whole word of the same length.
    ``innocent`` is an allowlist of words that never match, even if they are close to a term or start with a stem.
    """

    def __init__(self, terms: Mapping[str, float], innocent: Iterable[str] = ()):
        if not all(
            0 < len(term.removesuffix(STEM_MARKER)) <= MAX_TERM_LENGTH for term in terms
        ):
            raise ValueError(f"terms must have 1 to {MAX_TERM_LENGTH} letters")
        self.terms = dict(terms)
        self.innocent = frozenset(innocent)
        prefixes = {
            term.removesuffix(STEM_MARKER)[:length]
            for term in terms
            for length in range(len(term) + 1)
        } | {""}
        prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_by_prefix = {prefix: node for node, prefix in enumerate(prefixes)}

        parents = np.array(
            [node_by_prefix[prefix[:-1]] for prefix in prefixes[1:]], np.int64
        )
        self._children = np.bincount(parents, minlength=len(prefixes))
        self._first_child = lengths_to_offsets(self._children)[:-1] + 1
        self._alphabet, self._letter = np.unique(
            [ord(prefix[-1:] or "\0") for prefix in prefixes], return_inverse=True
        )
        self._word_weight, self._stem_weight = (
            np.array([terms.get(prefix + marker, 0.0) for prefix in prefixes])
            for marker in ("", STEM_MARKER)
        )
        self._edits_here = np.array([_allowed_edits(prefix) for prefix in prefixes])
        self._edits_below = np.zeros(len(prefixes), np.int64)
        for term in sorted((term.removesuffix(STEM_MARKER) for term in terms), key=len):
            self._edits_below[
                [node_by_prefix[term[:length]] for length in range(len(term) + 1)]
            ] = _allowed_edits(term)

    def match(self, words: Iterable[str]) -> dict[str, float]:
        """Map each matching word to its highest term weight, discounted for each edit."""
        words, matches = list(words), {}
        batch_size = max(1, _MAX_ACTIVE_STATES // len(self._letter))
        for start in range(0, len(words) if self.terms else 0, batch_size):
            weights = self._walk(words[start : start + batch_size])
            matches.update(
                (words[start + i], float(weights[i])) for i in np.flatnonzero(weights)
            )
        return {
            word: weight
            for word, weight in matches.items()
            if word not in self.innocent
        }

    def _walk(self, words: list[str]) -> np.ndarray:
        char_masks, accept_masks = self._automata(words)
        weights = np.zeros(len(words))
        word_idx, nodes = np.arange(len(words)), np.zeros(len(words), np.int64)
        states = np.stack(
            [
                ((2 << edits) - 1) & (2 * accept_masks - 1)
                for edits in range(_MAX_EDITS + 1)
            ]
        )

        def update_weights(
            is_match: np.ndarray, term_weights: np.ndarray, edits: int
        ) -> None:
            hits = np.flatnonzero(is_match & (term_weights[nodes] > 0))
            np.maximum.at(
                weights,
                word_idx[hits],
                term_weights[nodes[hits]] * EDIT_DISCOUNT**edits,
            )

        while len(word_idx):
            parent_idx = parent_indices(self._children[nodes])
            word_idx, nodes = word_idx[parent_idx], concat_ranges(
                self._first_child[nodes], self._children[nodes]
            )
            states = _advance_states(
                states[:, parent_idx], char_masks[word_idx, self._letter[nodes]]
            ) & (2 * accept_masks[word_idx] - 1)
            active = np.flatnonzero(
                states[self._edits_below[nodes], np.arange(len(nodes))]
            )
            word_idx, nodes, states = word_idx[active], nodes[active], states[:, active]
            for edits, state in enumerate(states):
                is_allowed = edits <= self._edits_here[nodes]
                update_weights(
                    (state & ~accept_masks[word_idx] > 0) & is_allowed,
                    self._stem_weight,
                    edits,
                )
                update_weights(
                    (state & accept_masks[word_idx] > 0) & is_allowed,
                    self._word_weight,
                    edits,
                )
        return weights

    def _automata(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Build each word's transition bitmasks, one per alphabet character, and its accepting-state bitmask."""
        padded = np.array(words, f"U{_MAX_SCAN_LENGTH}")
        lengths = np.char.str_len(padded)
        code_points = padded.view(np.uint32).reshape(len(words), _MAX_SCAN_LENGTH)
        char_masks = np.zeros((len(words), len(self._alphabet)), np.int32)
        for position in range(lengths.max()):
            rows = np.flatnonzero(lengths > position)
            alphabet_idx = (
                np.searchsorted(self._alphabet, code_points[rows, position], "right")
                - 1
            )
            in_alphabet = self._alphabet[alphabet_idx] == code_points[rows, position]
            char_masks[rows[in_alphabet], alphabet_idx[in_alphabet]] |= 2 << position
        return char_masks, (1 << lengths).astype(np.int32)


def _advance_states(states: np.ndarray, char_masks: np.ndarray) -> np.ndarray:
    """Advance the states by one term character, allowing a match, deletion, substitution or insertion."""
    next_states = (states << 1) & char_masks
    for edits in range(1, len(states)):
        next_states[edits] |= states[edits - 1] | (
            (states[edits - 1] | next_states[edits - 1]) << 1
        )
    return next_states


def _allowed_edits(term: str) -> int:
    return sum(len(term) >= min_length for min_length in EDIT_LENGTH_THRESHOLDS)
