"""A weighted automaton for the subset of an n-gram model needed to score one block of texts.

Each history is a state, and each n-gram seen in training is an arc. A state with no arc for the
next word backs off along a failure arc that drops the oldest word of its history (Allauzen, Mohri
and Roark, "Generalized Algorithms for Constructing Statistical Language Models", 2003).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

# End-of-text token id. It also serves as the history for a text's first word.
END_TOKEN = 0
ROOT_STATE = 0
LANE_TOKENS = 128


@dataclass(frozen=True)
class Smoothing:
    """Two-stage smoothing (Zhai and Lafferty, 2002), which requires only n-gram counts.

    For a history seen c times, the count-based estimate has weight `trust * c / (c + prior)`,
    and the remaining probability mass goes to the lower-order model. With an empty history, any
    out-of-vocabulary word has probability `unknown`.
    """

    trust: float = 0.5
    prior: float = 4.0
    unknown: float = 1e-4

    def __post_init__(self) -> None:
        if not (0 <= self.trust <= 1 and self.prior > 0 and 0 < self.unknown < 1):
            raise ValueError("need 0 <= trust <= 1, prior > 0 and 0 < unknown < 1")


class NGrams(NamedTuple):
    """Distinct n-grams of one order, with their `counts` in the whole training corpus.

    `histories` and `suffixes` index into the next lower order, identifying each n-gram without
    its last and first word respectively (0 for unigrams). `words` holds the last word's index.
    """

    histories: np.ndarray
    suffixes: np.ndarray
    words: np.ndarray
    counts: np.ndarray


class BackoffAutomaton:
    """States, arcs and failure arcs with log10 weights, built from n-grams of increasing order."""

    def __init__(
        self, ngram_tables: Sequence[NGrams], train_tokens: int, smoothing: Smoothing
    ) -> None:
        self._context = len(ngram_tables) - 1
        self._vocabulary = len(ngram_tables[0].words)
        # States are numbered by n-gram order: the root, then unigrams, then bigrams, and so on.
        state_offsets = np.cumsum(
            [0, 1, *(len(ngrams.words) for ngrams in ngram_tables[:-1])]
        )
        start_state = state_offsets[1] + END_TOKEN if self._context else ROOT_STATE
        failure_targets = [np.array([ROOT_STATE])]
        failure_probs = [np.array([smoothing.unknown])]
        prob_per_count = np.array([(1 - smoothing.unknown) / max(1, train_tokens)])
        lower_order_counts = np.array([train_tokens])
        lower_order_probs = np.zeros(1)
        arcs = []

        for order, ngrams in enumerate(ngram_tables, 1):
            counts = np.minimum(ngrams.counts, lower_order_counts[ngrams.histories])
            probs = (
                counts * prob_per_count[ngrams.histories]
                + failure_probs[-1][ngrams.histories]
                * lower_order_probs[ngrams.suffixes]
            )
            seen = np.flatnonzero(counts)
            suffix_states = state_offsets[order - 1] + ngrams.suffixes
            targets = (
                state_offsets[order] + seen
                if order < len(ngram_tables)
                else suffix_states[seen]
            )
            sources = state_offsets[order - 1] + ngrams.histories[seen]
            words = ngrams.words[seen]
            targets[words == END_TOKEN] = start_state
            arcs.append((self._arc(sources, words), targets, np.log10(probs[seen])))
            if order < len(ngram_tables):
                prob_per_count = smoothing.trust / (counts + smoothing.prior)
                failure_targets.append(suffix_states)
                failure_probs.append(1 - counts * prob_per_count)
                lower_order_counts = counts
                lower_order_probs = probs

        arc_keys, self._targets, self._weights = map(np.concatenate, zip(*arcs))
        self._arcs = pd.Index(arc_keys)
        self._failure_targets = np.concatenate(failure_targets)
        self._failure_weights = np.log10(np.concatenate(failure_probs))

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token in a stream that begins with `END_TOKEN`.

        The stream is split into lanes that are scanned left to right in one vectorised pass. A
        state depends only on the last few tokens, so each lane starts that many tokens early to
        reach the correct state before its first scored token.
        """
        lane_starts = np.arange(0, len(tokens), LANE_TOKENS)
        states = np.full(len(lane_starts), ROOT_STATE)
        weights = []
        for step in range(-self._context, LANE_TOKENS):
            weights.append(
                self._read(states, tokens.take(lane_starts + step, mode="clip"))
            )
        return np.column_stack(weights[self._context :]).ravel()[: len(tokens)]

    def _read(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Consume one word per lane, updating `states` in place, and return the path weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self._arcs.get_indexer(self._arc(states[pending], words[pending]))
            matched = pending[arcs >= 0]
            unmatched = pending[arcs < 0]
            arcs = arcs[arcs >= 0]
            weights[matched] += self._weights[arcs]
            states[matched] = self._targets[arcs]
            unmatched_states = states[unmatched]
            weights[unmatched] += self._failure_weights[unmatched_states]
            states[unmatched] = self._failure_targets[unmatched_states]
            # The root's failure arc consumes the out-of-vocabulary word.
            pending = unmatched[unmatched_states != ROOT_STATE]
        return weights

    def _arc(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        return states * self._vocabulary + words
