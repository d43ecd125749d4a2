"""A bidirectional GRU with attention pooling, implemented in NumPy.

Sequences have shape (steps, features, batch), so each gate is contiguous within a time step.
Steps masked out by ``present`` leave the hidden state unchanged and get zero attention weight.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

Weights = Mapping[str, np.ndarray]
_DIRECTIONS = {"ahead": slice(None), "back": slice(None, None, -1)}


class _DirectionCache(NamedTuple):
    """One direction's hidden states (including the initial zero state) and per-step gates."""

    states: np.ndarray
    gates: list[tuple[np.ndarray, ...]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> dict[str, np.ndarray]:
    """Randomly initialize the weights, with ``hidden_size`` units per direction."""

    def init_matrix(rows: int, columns: int) -> np.ndarray:
        return rng.normal(0, columns**-0.5, (rows, columns)).astype(np.float32)

    weights = {
        "attention": init_matrix(hidden_size, 2 * hidden_size),
        "query": init_matrix(1, hidden_size),
        "output": init_matrix(1, 2 * hidden_size),
        "output_bias": np.zeros(1, np.float32),
    }
    for direction in _DIRECTIONS:
        weights[f"{direction}_input"] = init_matrix(3 * hidden_size, input_size)
        weights[f"{direction}_state"] = init_matrix(3 * hidden_size, hidden_size)
        weights[f"{direction}_bias"] = np.zeros((3 * hidden_size, 1), np.float32)
    return weights


class ForwardPass:
    """A forward pass over a batch of windows; ``logits`` holds one value per window."""

    def __init__(
        self, weights: Weights, inputs: np.ndarray, present: np.ndarray
    ) -> None:
        self._weights, self._inputs = weights, inputs
        self._present = present[:, None, :].astype(inputs.dtype)
        self._sweeps = {
            direction: self._sweep(direction, order)
            for direction, order in _DIRECTIONS.items()
        }
        self._states = np.concatenate(
            [
                self._sweeps[direction].states[1:][order]
                for direction, order in _DIRECTIONS.items()
            ],
            axis=1,
        )
        self._keys = np.tanh(weights["attention"] @ self._states)
        scores = weights["query"] @ self._keys
        exp_scores = np.exp(scores - scores.max(axis=0)) * self._present
        self._attention = exp_scores / np.maximum(exp_scores.sum(axis=0), 1e-30)
        self._votes = weights["output"] @ self._states
        self._pooled = (self._attention * self._votes).sum(axis=0)
        self.logits = self._pooled[0] + weights["output_bias"]

    def gradients(
        self, grad_logits: np.ndarray
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Backpropagate ``grad_logits`` and return the weight and input gradients."""
        weights = self._weights
        grad_step_logits = self._attention * grad_logits
        grad_scores = grad_step_logits * (self._votes - self._pooled)
        grad_keys = weights["query"].T * grad_scores * (1 - self._keys**2)
        grad_states = (
            weights["output"].T * grad_step_logits + weights["attention"].T @ grad_keys
        )
        grads = {
            "output_bias": grad_logits.sum(keepdims=True),
            "output": _sum_outer_products(grad_step_logits, self._states),
            "query": _sum_outer_products(grad_scores, self._keys),
            "attention": _sum_outer_products(grad_keys, self._states),
        }
        grad_inputs = np.zeros_like(self._inputs)
        for (direction, order), grad_hidden in zip(
            _DIRECTIONS.items(), np.split(grad_states, 2, axis=1)
        ):
            grad_input_proj, grad_state_proj = self._sweep_back(
                direction, grad_hidden[order]
            )
            grads[f"{direction}_input"] = _sum_outer_products(
                grad_input_proj, self._inputs[order]
            )
            grads[f"{direction}_bias"] = grad_input_proj.sum(axis=(0, 2))[:, None]
            grads[f"{direction}_state"] = _sum_outer_products(
                grad_state_proj, self._sweeps[direction].states[:-1]
            )
            grad_inputs[order] += weights[f"{direction}_input"].T @ grad_input_proj
        return grads, grad_inputs

    def _sweep(self, direction: str, order: slice) -> _DirectionCache:
        input_weights = self._weights[f"{direction}_input"]
        state_weights = self._weights[f"{direction}_state"]
        bias = self._weights[f"{direction}_bias"]
        n_steps, _, batch_size = self._inputs.shape
        hidden_size = state_weights.shape[1]
        cache = _DirectionCache(
            np.zeros((n_steps + 1, hidden_size, batch_size), self._inputs.dtype), []
        )
        for step, (inputs, mask) in enumerate(
            zip(self._inputs[order], self._present[order])
        ):
            state = cache.states[step]
            input_proj = input_weights @ inputs + bias
            state_proj = state_weights @ state
            gates = sigmoid(input_proj[:-hidden_size] + state_proj[:-hidden_size])
            reset = gates[:hidden_size]
            update = gates[hidden_size:] * mask
            candidate = np.tanh(
                input_proj[-hidden_size:] + reset * state_proj[-hidden_size:]
            )
            cache.states[step + 1] = state + update * (candidate - state)
            cache.gates.append((reset, update, candidate, state_proj[-hidden_size:]))
        return cache

    def _sweep_back(
        self, direction: str, grad_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        cache = self._sweeps[direction]
        state_weights = self._weights[f"{direction}_state"]
        grad_input_proj = []
        grad_state_proj = []
        grad_recurrent = 0
        for step in reversed(range(len(grad_states))):
            reset, update, candidate, state_proj = cache.gates[step]
            grad_state = grad_states[step] + grad_recurrent
            grad_candidate = grad_state * update * (1 - candidate**2)
            grad_update = (
                grad_state * (candidate - cache.states[step]) * update * (1 - update)
            )
            grad_reset = grad_candidate * state_proj * reset * (1 - reset)
            grad_input_proj.append(
                np.concatenate([grad_reset, grad_update, grad_candidate])
            )
            grad_state_proj.append(
                np.concatenate([grad_reset, grad_update, grad_candidate * reset])
            )
            grad_recurrent = (
                grad_state * (1 - update) + state_weights.T @ grad_state_proj[-1]
            )
        return np.stack(grad_input_proj[::-1]), np.stack(grad_state_proj[::-1])


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum the outer products of two sequences' feature vectors over the time and batch axes."""
    return (left @ right.transpose(0, 2, 1)).sum(axis=0)
