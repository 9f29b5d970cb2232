"""A linear-chain conditional random field (CRF) with binary labels.

Each position has features, whose weights sum to the emission score of the positive label, and a
relation to the previous position, which selects the transition matrix.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tilth.llm.arrays import sigmoid
from tilth.llm.optimize import minimize


@dataclass(frozen=True)
class ChainModel:
    """CRF feature weights and transition scores, indexed as ``transitions[relation][previous_label][label]``."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def decode(
        self, features: Sequence[Sequence[str]], relations: Sequence[int]
    ) -> list[bool]:
        """Return the most likely label sequence using the Viterbi algorithm. Ties resolve to False."""
        best, backpointers = (0.0, 0.0), []
        for names, relation in zip(features, relations):
            transition = (
                self.transitions[relation] if backpointers else ((0, 0), (0, 0))
            )
            path_scores = [
                (best[0] + transition[0][label], best[1] + transition[1][label])
                for label in (0, 1)
            ]
            backpointers.append(
                [from_true > from_false for from_false, from_true in path_scores]
            )
            best = max(path_scores[0]), max(path_scores[1]) + sum(
                filter(None, map(self.weights.get, names))
            )
        label, labels = best[1] > best[0], []
        for backpointer in reversed(backpointers):
            labels.append(label)
            label = backpointer[label]
        return labels[::-1]


class LabelledChains:
    """Training sequences from a table with the list columns ``features``, ``relations`` and ``labels``."""

    def __init__(self, table: pa.Table, relation_count: int) -> None:
        features, relations, labels = (
            table[name].combine_chunks() for name in ("features", "relations", "labels")
        )
        encoded_features = features.flatten().flatten().dictionary_encode()
        self.names = encoded_features.dictionary.to_pylist()
        self.size = len(self.names) + 4 * relation_count
        self._features = encoded_features.indices.to_numpy().astype(np.intp)
        self._positions = features.flatten().value_parent_indices().to_numpy()
        self._relations = relations.flatten().to_numpy()
        self._labels = labels.flatten().to_numpy(zero_copy_only=False).astype(np.intp)
        lengths = labels.value_lengths().to_numpy()
        ends = lengths.cumsum()
        self._lasts = ends[lengths > 0] - 1
        timesteps = np.arange(len(self._labels)) - np.repeat(ends - lengths, lengths)
        self._inner = np.flatnonzero(timesteps)
        self._layers = [
            np.flatnonzero(timesteps == step)
            for step in range(1, lengths.max(initial=0))
        ]

    def loss(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Compute the negative log-likelihood and its gradient, vectorising forward-backward over all sequences.

        With binary labels, each message is a single scalar: the log-odds of the positive label.
        """
        num_features = len(self.names)
        non_initial = self._inner
        labels = self._labels
        emissions = np.bincount(
            self._positions, weights[self._features], len(labels)
        ).astype(float)
        transitions = weights[num_features:].reshape(-1, 2, 2)[self._relations]
        forward = emissions.copy()
        backward = np.zeros(len(labels))
        log_partition = 0.0
        for idx in self._layers:
            incoming = np.logaddexp(
                transitions[idx, 0], forward[idx - 1, None] + transitions[idx, 1]
            )
            forward[idx] += incoming[:, 1] - incoming[:, 0]
            log_partition += incoming[:, 0].sum()
        log_partition += np.logaddexp(0, forward[self._lasts]).sum()
        for idx in reversed(self._layers):
            outgoing = np.logaddexp(
                transitions[idx, :, 0],
                transitions[idx, :, 1] + (emissions[idx] + backward[idx])[:, None],
            )
            backward[idx - 1] = outgoing[:, 1] - outgoing[:, 0]

        pairwise = transitions[non_initial]
        observed = (
            np.arange(len(non_initial)),
            labels[non_initial - 1],
            labels[non_initial],
        )
        nll = log_partition - emissions @ labels - pairwise[observed].sum()
        pairwise[:, 1, :] += forward[non_initial - 1, None]
        pairwise[:, :, 1] += (emissions + backward)[non_initial, None]
        pairwise = np.exp(pairwise - pairwise.max(axis=(1, 2), keepdims=True))
        pairwise /= pairwise.sum(axis=(1, 2), keepdims=True)
        pairwise[observed] -= 1
        residuals = sigmoid(forward + backward) - labels
        transition_idx = 4 * self._relations[non_initial, None] + np.arange(4)
        feature_grad = np.bincount(
            self._features, residuals[self._positions], num_features
        )
        return nll, np.append(
            feature_grad,
            np.bincount(
                transition_idx.ravel(), pairwise.ravel(), self.size - num_features
            ),
        )

    def fit(self, l2_penalty: float) -> ChainModel:
        """Fit the model by minimising the negative log-likelihood plus ``l2_penalty / 2 * ||weights||^2``."""

        def regularised_loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
            nll, gradient = self.loss(weights)
            return (
                nll + l2_penalty / 2 * weights @ weights,
                gradient + l2_penalty * weights,
            )

        weights, transitions = np.split(
            minimize(regularised_loss, self.size), [len(self.names)]
        )
        return ChainModel(
            dict(zip(self.names, weights.tolist())),
            transitions.reshape(-1, 2, 2).tolist(),
        )
