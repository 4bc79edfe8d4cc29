"""An n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, ACL 2003).

Each state represents a history. Each known n-gram is an arc from its history state, labelled with
its last word and weighted by that word's smoothed log-probability. If a state has no arc for the
next word, traversal follows its failure arc to the next shorter history, adding the backoff weight.

Smoothing is interpolated absolute discounting (Ney, Essen and Kneser, 1994), with discount d:

    P(w | h) = max(c(hw) - d, 0) / c(h) + backoff(h) * P(w | h without its first word)

The backoff weight is the probability mass left by the first term. The empty history backs off to
a uniform distribution over the known words plus a single out-of-vocabulary class.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillwise.llm.blocks import sort_with_indices
from tillwise.llm.word_lanes import END

ROOT = 0

# A state depends only on the last few tokens, so traversal can be vectorised across text chunks.
_CHUNK_SIZE = 32


class Ngrams(NamedTuple):
    """Known n-grams, with the empty n-gram at index 0. Includes all sub-n-grams of every entry.

    ``histories`` and ``suffixes`` index each n-gram without its last or first word, respectively.
    ``followers`` is the number of known n-grams that extend it, and ``followed`` their total count.
    """

    sizes: np.ndarray
    words: np.ndarray
    histories: np.ndarray
    suffixes: np.ndarray
    counts: np.ndarray
    followed: np.ndarray
    followers: np.ndarray


class BackoffAutomaton:
    """A backoff automaton over word IDs below ``vocab_size``, with log10 weights."""

    def __init__(
        self, ngrams: Ngrams, vocab_size: int, order: int, discount: float
    ) -> None:
        self._alphabet = vocab_size
        self._memory = order - 1
        probabilities, backoffs = _compute_smoothed_probabilities(
            ngrams, order, discount
        )
        self._failure_targets = ngrams.suffixes
        self._failure_weights = np.log10(backoffs)

        targets = np.where(
            ngrams.sizes < order, np.arange(len(backoffs)), ngrams.suffixes
        )
        # Give the root an arc for every word, so that its arc indices equal the word IDs.
        unknown = np.ones(vocab_size, bool)
        unknown[ngrams.words[ngrams.sizes == 1]] = False
        unknown = np.flatnonzero(unknown)
        keys = np.append((ngrams.histories * vocab_size + ngrams.words)[1:], unknown)
        unknown_probs = np.full(len(unknown), backoffs[ROOT] * probabilities[ROOT])

        keys, arc_order = sort_with_indices(keys)
        self._labels = np.append(keys, np.iinfo(np.int64).max)
        self._weights = np.log10(np.append(probabilities[1:], unknown_probs))[arc_order]
        self._targets = np.append(targets[1:], np.full(len(unknown), ROOT))[arc_order]
        # Reset the state after END so that no history carries over to the next document.
        self._targets[np.append(ngrams.words[1:], unknown)[arc_order] == END] = (
            self._targets[END]
        )

    def step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one word per state and return the next states and their path weights."""
        arcs, weights = words.copy(), np.zeros(len(words))
        pending = np.flatnonzero(states != ROOT)
        states = states[pending]
        while len(pending):
            # Sort the lookup keys to improve CPU cache locality in the binary search over arcs.
            keys, order = sort_with_indices(states * self._alphabet + words[pending])
            positions = np.searchsorted(self._labels, keys)
            has_arc = self._labels[positions] == keys
            hits = np.flatnonzero(has_arc)
            misses = order[np.flatnonzero(~has_arc)]
            arcs[pending[order[hits]]] = positions[hits]

            pending, states = pending[misses], states[misses]
            weights[pending] += self._failure_weights[states]
            states = self._failure_targets[states]
            non_root = np.flatnonzero(states != ROOT)
            pending = pending[non_root]
            states = states[non_root]
        return self._targets[arcs], weights + self._weights[arcs]

    def traverse(self, words: np.ndarray) -> np.ndarray:
        """Return the left-to-right log-probability of each token in a batch of documents.

        Each chunk overlaps the previous one by a few tokens, which reproduces the previous chunk's
        final state.
        """
        num_chunks = -(-len(words) // _CHUNK_SIZE)
        padded = np.pad(
            words, (self._memory, -len(words) % _CHUNK_SIZE), constant_values=END
        )
        states = np.full(num_chunks, ROOT)
        weights = np.empty((self._memory + _CHUNK_SIZE, num_chunks))
        for offset in range(len(weights)):
            states, weights[offset] = self.step(
                states, padded[offset::_CHUNK_SIZE][:num_chunks]
            )
        return weights[self._memory :].T.ravel()[: len(words)]


def _compute_smoothed_probabilities(
    ngrams: Ngrams, order: int, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's last-word probability and its backoff weight when used as a history."""
    counts = np.maximum(ngrams.counts, 1)
    backoffs = (counts - ngrams.followed + discount * ngrams.followers) / counts
    probabilities = np.full(len(counts), 1 / (ngrams.followers[ROOT] + 1))
    for size in range(1, order + 1):
        indices = np.flatnonzero(ngrams.sizes == size)
        histories = ngrams.histories[indices]
        backoff_probs = backoffs[histories] * probabilities[ngrams.suffixes[indices]]
        probabilities[indices] = (counts[indices] - discount) / counts[
            histories
        ] + backoff_probs
    return probabilities, backoffs
