"""The forward-backward algorithm for hidden Markov models, vectorized across sequences."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.batches import (
    lengths_to_offsets,
    positions_in_segments,
    sum_segments,
)


class Parameters(NamedTuple):
    """HMM probabilities, or the expected counts used to estimate them.

    The last axis of each array indexes the destination or emitting state.
    """

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    def stacked(self) -> np.ndarray:
        return np.vstack(self)

    @classmethod
    def unstacked(cls, matrix: np.ndarray) -> Parameters:
        return cls(matrix[0], *np.split(matrix[1:], [matrix.shape[1]]))

    def normalised(self, pseudo_count: float) -> Parameters:
        initial, transitions, emissions = (counts + pseudo_count for counts in self)
        return Parameters(
            initial / initial.sum(),
            transitions / transitions.sum(axis=1, keepdims=True),
            emissions / emissions.sum(axis=0),
        )


class _PackedSequences:
    """Sequences packed in time-major order, longest first, so each step is a contiguous slice."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        lengths = np.diff(offsets)
        ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        step_offsets = lengths_to_offsets(
            len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        )
        self.steps = [slice(*step) for step in pairwise(step_offsets.tolist())]
        self.places = step_offsets[positions_in_segments(lengths)] + np.repeat(
            ranks, lengths
        )
        self.symbols = np.empty(len(symbols), np.intp)
        self.symbols[self.places] = symbols


def log10_likelihoods(
    model: Parameters, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each sequence's log10 likelihood, marginalized over all state paths.

    Sequences are delimited by `offsets` and must be non-empty.
    """
    sequences = _PackedSequences(symbols, offsets)
    _, scales = _forward(model, sequences)
    return sum_segments(np.log10(scales.ravel())[sequences.places], offsets)


def _forward(
    model: Parameters, sequences: _PackedSequences
) -> tuple[np.ndarray, np.ndarray]:
    """Run the scaled forward pass; return P(state | symbols so far) and P(symbol | prefix)."""
    alphas = model.emissions.take(sequences.symbols, axis=0)
    scales = np.empty((len(alphas), 1))
    ones = np.ones((len(model.initial), 1))
    prior = model.initial[None]
    for step in sequences.steps:
        alpha = alphas[step]
        alpha *= prior[: len(alpha)]
        alpha /= alpha.dot(ones, scales[step])
        prior = alpha.dot(model.transitions)
    return alphas, scales


def compute_expected_counts(
    model: Parameters, symbols: np.ndarray, offsets: np.ndarray
) -> Parameters:
    """Run the Baum-Welch E-step. The expected counts are additive across sequences."""
    sequences = _PackedSequences(symbols, offsets)
    posteriors, scales = _forward(model, sequences)
    evidence = model.emissions.take(sequences.symbols, axis=0)
    evidence /= scales
    transition_sums = np.zeros_like(model.transitions)
    transitions_transposed = model.transitions.T.copy()
    for next_step, step in pairwise(reversed(sequences.steps)):
        next_evidence = evidence[next_step]
        active = slice(step.start, step.start + len(next_evidence))
        transition_sums += posteriors[active].T.dot(next_evidence)
        beta = next_evidence.dot(transitions_transposed)
        evidence[active] *= beta
        posteriors[active] *= beta
    emission_counts = [
        np.bincount(sequences.symbols, weights, len(model.emissions))
        for weights in posteriors.T
    ]
    initial_counts = posteriors[sequences.steps[0]].sum(axis=0)
    return Parameters(
        initial_counts,
        transition_sums * model.transitions,
        np.column_stack(emission_counts),
    )
