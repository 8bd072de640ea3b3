"""Find the lexicon term nearest to a word by intersecting the word's Levenshtein automaton with a trie.

Uses the bit-parallel automaton of Wu and Manber (1992): bit i of row e is set if the word's first i characters
are within e edits of the input consumed so far. The automaton consumes the trie's edge labels, and a branch is
pruned as soon as no bit is set. Traversal is vectorized over thousands of words, one trie level per step.
Transposing two adjacent characters, a common typo, counts as one edit.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerscan.llm.batches import concat_ranges

# Minimum term lengths at which one and two edits are allowed, respectively.
EDIT_LENGTHS = (4, 9)
MAX_EDITS = len(EDIT_LENGTHS)

# Each automaton row must fit in a 64-bit integer, so longer terms only match exactly.
_MAX_FUZZY_TERM_LENGTH = 60 - MAX_EDITS

# Limit on the words per batch multiplied by the larger of the alphabet size and the widest trie level.
_DESCENT_CELLS = 1 << 16


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance (insertions, deletions, substitutions and transpositions) for ``term``."""
    return sum(
        min_length <= len(term) <= _MAX_FUZZY_TERM_LENGTH for min_length in EDIT_LENGTHS
    )


class FuzzyTrie:
    """A trie of distinct terms. Nodes are numbered breadth-first, so a node's children are contiguous."""

    def __init__(self, terms: Sequence[str]):
        self._terms = pa.array(terms, pa.string())
        fuzzy_terms = {
            term: index for index, term in enumerate(terms) if allowed_edits(term)
        }
        prefixes = {
            term[:end] for term in fuzzy_terms for end in range(1, len(term) + 1)
        }
        paths = ["", *sorted(prefixes, key=lambda path: (len(path), path))]
        node_by_path = {path: node for node, path in enumerate(paths)}
        self._alphabet, self._letters = np.unique(
            [0, *(ord(path[-1]) for path in paths[1:])], return_inverse=True
        )
        parents = [node_by_path[path[:-1]] for path in paths[1:]]
        self._first_children = 1 + np.searchsorted(parents, np.arange(len(paths) + 1))
        self._breadth = max(
            len(self._alphabet), np.bincount([len(path) for path in paths]).max()
        )
        self._term_numbers = np.array([fuzzy_terms.get(path, -1) for path in paths])
        self._term_edits = np.array([allowed_edits(path) for path in paths])
        # Pruning bounds for each node's subtree: a bitmask of matchable word lengths and the maximum edit distance.
        self._word_lengths = np.zeros(len(paths), np.int64)
        self._most_edits = np.zeros(len(paths), np.int64)
        for term in fuzzy_terms:
            edits = allowed_edits(term)
            path_nodes = [node_by_path[term[:end]] for end in range(len(term) + 1)]
            self._word_lengths[path_nodes] |= (2 ** (2 * edits + 1) - 1) << (
                len(term) - edits
            )
            self._most_edits[path_nodes] = np.maximum(
                self._most_edits[path_nodes], edits
            )

    def nearest(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each word's nearest term (-1 if none) and the edit distance to it.

        Edits are allowed at any position, including the first. Ties go to the lower term index.
        """
        term_indices = (
            pc.index_in(words, self._terms).fill_null(-1).to_numpy().astype(np.int64)
        )
        edits = np.zeros(len(words), np.int64)
        lengths = np.minimum(pc.utf8_length(words).to_numpy(), 62).astype(np.int64)
        candidates = np.flatnonzero(
            (term_indices < 0) & (self._word_lengths[0] >> lengths & 1 == 1)
        )
        batch_size = max(1, _DESCENT_CELLS // self._breadth)
        for start in range(0, len(candidates), batch_size):
            batch = candidates[start : start + batch_size]
            ranks = self._descend(
                self._letter_masks(words.take(batch), lengths[batch]), lengths[batch]
            )
            is_match = ranks < (MAX_EDITS + 1) * len(self._terms)
            edits[batch[is_match]], term_indices[batch[is_match]] = np.divmod(
                ranks[is_match], len(self._terms)
            )
        return term_indices, edits

    def _letter_masks(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Build a bitmask per word and alphabet letter, with bit i set if the letter is at one-based position i."""
        codepoints = np.frombuffer(
            "".join(words.to_numpy(zero_copy_only=False)).encode("utf-32-le"), "<u4"
        )
        letters = np.minimum(
            np.searchsorted(self._alphabet, codepoints), len(self._alphabet) - 1
        )
        bits = (self._alphabet[letters] == codepoints).astype(
            np.int64
        ) << concat_ranges(np.ones_like(lengths), lengths)
        masks = np.zeros(len(words) * len(self._alphabet), np.int64)
        np.add.at(
            masks,
            np.repeat(np.arange(len(words)), lengths) * len(self._alphabet) + letters,
            bits,
        )
        return masks.reshape(len(words), -1)

    def _descend(self, masks: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Traverse the trie and return each word's minimum ``edits * len(terms) + term_index`` over accepted terms."""
        ranks = np.full(len(lengths), np.iinfo(np.int64).max)
        words, nodes = np.arange(len(lengths)), np.zeros_like(lengths)
        states = np.repeat(
            [[2 ** (edits + 1) - 1] for edits in range(MAX_EDITS + 1)],
            len(words),
            axis=1,
        )
        swaps = np.zeros_like(states[1:])
        while len(words):
            fan_out = self._first_children[nodes + 1] - self._first_children[nodes]
            nodes, parents = concat_ranges(
                self._first_children[nodes], fan_out
            ), np.repeat(np.arange(len(words)), fan_out)
            has_valid_length = (
                self._word_lengths[nodes] >> lengths[words[parents]] & 1 == 1
            )
            nodes, parents = nodes[has_valid_length], parents[has_valid_length]
            words = words[parents]
            matches = masks[words, self._letters[nodes]]
            states, swaps = _advance_automaton(
                states.take(parents, axis=1), swaps.take(parents, axis=1), matches
            )
            states &= (2 << lengths[words]) - 1
            terminals = np.flatnonzero(self._term_numbers[nodes] >= 0)
            edits = (
                MAX_EDITS
                + 1
                - (states[:, terminals] >> lengths[words[terminals]]).sum(axis=0)
            )
            accepted = edits <= self._term_edits[nodes[terminals]]
            np.minimum.at(
                ranks,
                words[terminals][accepted],
                (edits * len(self._terms) + self._term_numbers[nodes[terminals]])[
                    accepted
                ],
            )
            active = np.flatnonzero(
                states[self._most_edits[nodes], np.arange(len(nodes))]
            )
            words, nodes, states, swaps = (
                values.take(active, axis=-1) for values in (words, nodes, states, swaps)
            )
        return ranks


def _advance_automaton(
    states: np.ndarray, swaps: np.ndarray, matches: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Consume one character, applying the match, deletion, substitution and insertion transitions.

    ``swaps`` marks pending transpositions: the previous character matched one position ahead, so the current
    character may complete the swap.
    """
    next_states = states << 1 & matches
    next_states[1:] |= swaps & matches << 1
    for edits in range(1, len(states)):
        next_states[edits] |= (
            states[edits - 1] | (states[edits - 1] | next_states[edits - 1]) << 1
        )
    return next_states, states[:-1] << 2 & matches
