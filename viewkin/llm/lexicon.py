"""Vectorized fuzzy matching of words against a trie of terms, within a bounded edit distance.

Each word has a Levenshtein automaton in the bit-parallel form of Wu and Manber (1992): bit i of state e
is set if the letters read so far are within e edits of the word's first i letters. The trie is traversed
once, feeding each edge's letter to all active automata, and a branch is pruned when none remain active.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

# States are 32-bit integers, so words are truncated to this many letters. No matchable term is longer.
LETTERS = 31
MAX_TERM_LENGTH = 24
MAX_EDIT_DISTANCE = 3

# A term with this suffix is a stem and matches by prefix.
STEM_WILDCARD = "*"

# Allow one edit per this many letters of a term. Fuzzy matching on shorter terms gives too many false positives.
LETTERS_PER_EDIT = 5

_MAX_MASKS_PER_BATCH = 8_000_000


def validate_terms(terms: Sequence[str], max_edits: int) -> None:
    if not 0 <= max_edits <= MAX_EDIT_DISTANCE or any(
        not 0 < len(term.removesuffix(STEM_WILDCARD)) <= MAX_TERM_LENGTH
        for term in terms
    ):
        raise ValueError(
            f"Terms must have 1 to {MAX_TERM_LENGTH} letters, and up to {MAX_EDIT_DISTANCE} edits are possible"
        )


@dataclass
class _Node:
    children: dict[int, "_Node"] = field(default_factory=dict)
    terms: list[tuple[int, bool, int]] = field(default_factory=list)


class Lexicon:
    """Fuzzy matcher for a list of terms given in priority order."""

    def __init__(self, terms: Sequence[str], max_edits: int = 1):
        validate_terms(terms, max_edits)
        self._max_edits = max_edits
        self._size = len(terms)
        self._root = _Node()
        self._alphabet = sorted({ord(letter) for term in terms for letter in term})
        letter_to_row = {
            chr(letter): row for row, letter in enumerate(self._alphabet, 1)
        }
        for term_idx, term in enumerate(terms):
            node = self._root
            letters = term.removesuffix(STEM_WILDCARD)
            for letter in letters:
                node = node.children.setdefault(letter_to_row[letter], _Node())
            node.terms.append(
                (
                    term_idx,
                    term.endswith(STEM_WILDCARD),
                    min(max_edits, len(letters) // LETTERS_PER_EDIT),
                )
            )

    def match(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's closest term index (-1 if none) and edit distance. Ties go to the earlier term."""
        batch_size = _MAX_MASKS_PER_BATCH // (len(self._alphabet) + 1 + LETTERS)
        batch_ranks = [
            self._ranks(words[start : start + batch_size])
            for start in range(0, len(words), batch_size)
        ]
        edits, term_indices = np.divmod(
            np.concatenate([np.empty(0, np.int64), *batch_ranks]), self._size + 1
        )
        return np.where(edits <= self._max_edits, term_indices, -1), edits

    def _ranks(self, words: Sequence[str]) -> np.ndarray:
        masks = self._letter_masks(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        accept_masks = np.where(
            lengths <= LETTERS, 1 << np.minimum(lengths, LETTERS), 0
        ).astype(np.uint32)
        best_ranks = np.full(len(words), (self._max_edits + 1) * (self._size + 1))

        def traverse(node: _Node, active: np.ndarray, states: list[np.ndarray]) -> None:
            for term_idx, is_stem, allowed_edits in node.terms:
                for edits in range(allowed_edits + 1):
                    matched = active[
                        (
                            states[edits]
                            if is_stem
                            else states[edits] & accept_masks[active]
                        )
                        != 0
                    ]
                    best_ranks[matched] = np.minimum(
                        best_ranks[matched], edits * (self._size + 1) + term_idx
                    )
            for letter, child in node.children.items():
                mask = masks[letter].take(active)
                next_states = [states[0] << 1 & mask]
                for fewer_edits, same_edits in zip(states, states[1:]):
                    next_states.append(
                        same_edits << 1 & mask
                        | fewer_edits
                        | (fewer_edits | next_states[-1]) << 1
                    )
                still_active = (next_states[-1] != 0).nonzero()[0]
                if len(still_active):
                    traverse(
                        child,
                        active.take(still_active),
                        [state.take(still_active) for state in next_states],
                    )

        initial_states = [
            np.full(len(words), (2 << edits) - 1, np.uint32)
            for edits in range(self._max_edits + 1)
        ]
        traverse(self._root, np.arange(len(words)), initial_states)
        return best_ranks

    def _letter_masks(self, words: Sequence[str]) -> np.ndarray:
        """Return a bitmask per alphabet letter and word, with bit i + 1 set if the word has that letter at index i."""
        code_points = (
            np.array(words, f"U{LETTERS}").view(np.uint32).reshape(len(words), LETTERS)
        )
        letter_to_row = np.zeros(
            max([code_points.max(), *self._alphabet]) + 1, np.int32
        )
        letter_to_row[self._alphabet] = np.arange(1, len(self._alphabet) + 1)
        masks = np.zeros((len(self._alphabet) + 1, len(words)), np.uint32)
        for position in range(LETTERS):
            word_indices = np.flatnonzero(code_points[:, position])
            masks[
                letter_to_row[code_points[word_indices, position]], word_indices
            ] |= np.uint32(2 << position)
        return masks
