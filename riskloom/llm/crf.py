"""A linear-chain conditional random field (CRF) with binary labels."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from riskloom.llm.adam import Adam


@dataclass(frozen=True)
class LinearChainCRF:
    """Scores a label sequence as ``features @ weights`` per 1, plus ``transitions[from, to]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each sequence by Viterbi decoding. Ties favour 1."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        emissions = (features @ self.weights).tolist()
        # With binary labels, one value per row is enough: the score margin of the best path ending
        # in 1 over the best path ending in 0.
        margins = list(emissions)
        labels = [False] * len(emissions)
        for start, end in pairwise(bounds.tolist()):
            for t in range(start + 1, end):
                prev_margin = margins[t - 1]
                margins[t] += max(trans_01, prev_margin + trans_11) - max(
                    trans_00, prev_margin + trans_10
                )
            threshold = 0.0
            for t in reversed(range(start, end)):
                labels[t] = margins[t] >= threshold
                threshold = trans_01 - trans_11 if labels[t] else trans_00 - trans_10
        return np.array(labels, bool)

    def fit(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        precision: float = 1.0,
        steps: int = 200,
    ) -> LinearChainCRF:
        """Fit a new model by maximising the conditional likelihood of equal-length sequences.

        ``labels`` has one row per sequence, and ``features`` has one extra axis. This model is the
        mean of a Gaussian prior with the given ``precision``, so with no sequences the result has
        the same parameters.
        """
        fitted = LinearChainCRF(self.weights.copy(), self.transitions.copy())
        optimiser = Adam(vars(fitted), rate=0.1)
        for _ in range(steps):
            gradients = fitted.gradients(features, labels)
            for name, prior in vars(self).items():
                gradients[name] += precision * (vars(fitted)[name] - prior)
            optimiser.step(gradients)
        return fitted

    def gradients(
        self, features: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradient of the negative log-likelihood: expected minus observed counts."""
        emissions = features @ self.weights
        potentials = np.exp(np.stack([-emissions / 2, emissions / 2], axis=-1))
        exp_transitions = np.exp(self.transitions)
        forward = potentials.copy()
        backward = np.ones_like(potentials)
        for t in range(1, labels.shape[1]):
            forward[:, t] *= _normalise(forward[:, t - 1] @ exp_transitions, -1)
            backward[:, -t - 1] = _normalise(
                (backward * potentials)[:, -t] @ exp_transitions.T, -1
            )
        positive_probs = _normalise(forward * backward, -1)[..., 1]
        pair_scores = (
            forward[:, :-1, :, None]
            * exp_transitions
            * (potentials * backward)[:, 1:, None, :]
        )
        observed_counts = np.bincount(
            (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
        )
        return {
            "weights": np.tensordot(positive_probs - labels, features),
            "transitions": _normalise(pair_scores, (2, 3)).sum(axis=(0, 1))
            - observed_counts.reshape(2, 2),
        }


def _normalise(values: np.ndarray, axis: int | tuple[int, ...]) -> np.ndarray:
    return values / values.sum(axis=axis, keepdims=True)
