"""A linear-chain conditional random field (CRF), vectorised over batches of sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from tallystar.llm.arrays import sizes_to_offsets, offsets_to_segment_ids


class SparseFeatures(NamedTuple):
    """A binary COO matrix with ``size`` rows, where row ``owners[i]`` has feature ``slots[i]``."""

    owners: np.ndarray
    slots: np.ndarray
    size: int

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the sum of the active features' weights for each row and label."""
        label_scores = [
            np.bincount(self.owners, w[self.slots], self.size) for w in weights
        ]
        return np.column_stack(label_scores)

    def gradient(self, errors: np.ndarray, n_features: int) -> np.ndarray:
        """Return, for each label and feature, the summed errors of the rows with that feature."""
        return np.stack(
            [np.bincount(self.slots, err[self.owners], n_features) for err in errors.T]
        )


class LinearChainCRF(NamedTuple):
    """CRF parameters: per-label feature ``weights`` and label-to-label ``transitions`` scores."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: SparseFeatures,
        token_ids: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        shape: tuple[int, int],
        epochs: int = 30,
        learning_rate: float = 0.3,
        l2_penalty: float = 1.0,
    ) -> LinearChainCRF:
        """Maximise the L2-regularised log-likelihood of ``labels`` with AdaGrad.

        ``shape`` is the shape of the weight matrix: ``(n_labels, n_features)``.
        """
        model = cls(np.zeros(shape), np.eye(shape[0]))
        one_hot = np.eye(shape[0])[labels]
        successors = np.setdiff1d(np.arange(len(labels)), offsets)
        observed_counts = one_hot[successors - 1].T @ one_hot[successors]
        squared_grad_sums = [np.ones_like(param) for param in model]
        for _ in range(epochs):
            marginals, expected_counts = model.expectations(
                features.scores(model.weights), token_ids, offsets
            )
            errors = [
                np.bincount(token_ids, err, features.size)
                for err in (one_hot - marginals).T
            ]
            grads = (
                features.gradient(np.column_stack(errors), shape[1]),
                observed_counts - expected_counts,
            )
            for param, grad, squared_grad_sum in zip(model, grads, squared_grad_sums):
                grad -= l2_penalty * param
                squared_grad_sum += grad**2
                param += learning_rate * grad / np.sqrt(squared_grad_sum)
        return model

    def expectations(
        self, scores: np.ndarray, token_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the label marginals of each token and the expected transition counts.

        Token ``i`` uses row ``token_ids[i]`` of ``scores``; ``offsets`` delimits the sequences.
        """
        potentials = np.exp(scores - scores.max(axis=1, keepdims=True)).astype(
            np.float32
        )
        transitions = np.exp(self.transitions).astype(np.float32)
        return forward_backward(potentials[token_ids], transitions, offsets)


def forward_backward(
    potentials: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute exact marginals and expected transition counts from multiplicative potentials.

    Tokens are packed in time-major order, longest sequence first, so that each step of the
    forward or backward pass processes one timestep of all sequences.
    """
    lengths = np.diff(offsets)
    sequence_ids = offsets_to_segment_ids(offsets)
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    timesteps = np.arange(len(sequence_ids)) - offsets[sequence_ids]
    step_offsets = sizes_to_offsets(np.bincount(timesteps))
    packed_idx = step_offsets[timesteps] + length_ranks[sequence_ids]
    emissions = np.empty_like(potentials)
    emissions[packed_idx] = potentials

    def iter_step_slices(steps: Iterable[int]) -> Iterator[tuple[slice, slice]]:
        """Yield aligned slices of the previous and current tokens for each timestep."""
        for step in steps:
            prev_start, start, end = step_offsets[step - 1 : step + 2].tolist()
            yield slice(prev_start, prev_start + end - start), slice(start, end)

    transition_steps = range(1, len(step_offsets) - 1)
    sum_matrix = np.ones_like(transitions)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    for prev, curr in iter_step_slices(transition_steps):
        unscaled = (forward[prev] @ transitions) * emissions[curr]
        scale = unscaled @ sum_matrix
        forward[curr] = unscaled / scale
        emissions[curr] /= scale
    for prev, curr in iter_step_slices(reversed(transition_steps)):
        backward[prev] = (emissions[curr] * backward[curr]) @ transitions.T

    successors = np.flatnonzero(timesteps)
    pair_weights = (
        forward[packed_idx[successors - 1]].T
        @ (emissions * backward)[packed_idx[successors]]
    )
    marginals = (forward * backward)[packed_idx]
    return marginals / (marginals @ sum_matrix), pair_weights * transitions
