"""Forward and backward passes of the feed-forward network, run by each task on its local rows.

Spark ML's multilayer perceptron has only sigmoid activations, which train poorly five layers deep.
This network uses PReLU activations, batch normalisation after every hidden layer except the first,
dropout, and a single sigmoid output.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

NORMALISATION_EPSILON = 0.001
INITIAL_WEIGHT_SCALE = 0.05


class Layer(NamedTuple):
    """Views of one layer's parameters. The output layer has only weights and a bias."""

    weights: np.ndarray
    bias: np.ndarray
    slope: np.ndarray | None = None
    scale: np.ndarray | None = None
    shift: np.ndarray | None = None
    mean: np.ndarray | None = None
    variance: np.ndarray | None = None


def _get_layer_shapes(widths: Sequence[int]) -> list[tuple[int, int, int]]:
    """Return each layer's input size, unit count and number of per-unit parameter vectors."""
    vector_counts = [2 if depth == 0 else 6 for depth in range(len(widths) - 1)] + [1]
    return [
        (*shape, count) for shape, count in zip(pairwise([*widths, 1]), vector_counts)
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _rectify(layer: Layer, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the layer's PReLU activations and the negative part of its pre-activations."""
    pre_activations = inputs @ layer.weights + layer.bias
    negative_part = np.minimum(pre_activations, 0)
    return pre_activations + (layer.slope - 1) * negative_part, negative_part


def _normalise(layer: Layer, activations: np.ndarray) -> np.ndarray:
    gain = layer.scale / np.sqrt(layer.variance + NORMALISATION_EPSILON)
    return (activations - layer.mean) * gain + layer.shift


@dataclass(frozen=True, eq=False)
class Network:
    """Input and hidden layer ``widths``, with all parameters in one flat vector for averaging."""

    widths: tuple[int, ...]
    parameters: np.ndarray

    @classmethod
    def blank(cls, widths: Sequence[int], dtype: type = np.float32) -> Network:
        """Create a network with zero weights and identity batch norm, to fill in via ``layers``."""
        size = sum(
            (fan_in + num_vectors) * units
            for fan_in, units, num_vectors in _get_layer_shapes(widths)
        )
        network = cls(tuple(widths), np.zeros(size, dtype))
        for layer in network.layers[1:-1]:
            layer.scale[:] = layer.variance[:] = 1
        return network

    @classmethod
    def initial(cls, widths: Sequence[int], base_rate: float, seed: int) -> Network:
        """Initialise with small random weights and the log-odds of ``base_rate`` as output bias."""
        network = cls.blank(widths)
        rng = np.random.default_rng(seed)
        for layer in network.layers:
            layer.weights[:] = rng.normal(0, INITIAL_WEIGHT_SCALE, layer.weights.shape)
        network.layers[-1].bias[:] = np.log(base_rate / (1 - base_rate))
        return network

    @property
    def layers(self) -> list[Layer]:
        """The layers in order. Their arrays are views, so writes modify the network in place."""
        layers, start = [], 0
        for fan_in, units, num_vectors in _get_layer_shapes(self.widths):
            block = self.parameters[
                start : start + (fan_in + num_vectors) * units
            ].reshape(-1, units)
            layers.append(Layer(block[:fan_in], *block[fan_in:]))
            start += block.size
        return layers

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row. Rows are scored independently."""
        *hidden_layers, output_layer = self.layers
        activations = inputs
        for layer in hidden_layers:
            activations = _rectify(layer, activations)[0]
            if layer.scale is not None:
                activations = _normalise(layer, activations)
        return _sigmoid(activations @ output_layer.weights + output_layer.bias)[:, 0]

    def measure_statistics(self, inputs: np.ndarray) -> None:
        """Recompute the batch normalisation statistics from ``inputs``, with dropout disabled."""
        activations = inputs
        for layer in self.layers[:-1]:
            activations = _rectify(layer, activations)[0]
            if layer.scale is not None:
                layer.mean[:], layer.variance[:] = activations.mean(0), activations.var(
                    0
                )
                activations = _normalise(layer, activations)

    def backpropagate(
        self,
        inputs: np.ndarray,
        labels: np.ndarray,
        dropout: float,
        rng: np.random.Generator,
    ) -> tuple[float, np.ndarray]:
        """Return a batch's mean cross-entropy and its gradient, laid out like ``parameters``."""
        *hidden_layers, output_layer = self.layers
        activations, caches = inputs, []
        for layer in hidden_layers:
            outputs, negative_part = _rectify(layer, activations)
            normalised = std = None
            if layer.scale is not None:
                std = np.sqrt(outputs.var(0) + NORMALISATION_EPSILON)
                normalised = (outputs - outputs.mean(0)) / std
                outputs = normalised * layer.scale + layer.shift
            keep_mask = rng.random(outputs.shape, np.float32) >= dropout
            dropout_mask = keep_mask.astype(outputs.dtype) / (1 - dropout)
            caches.append((activations, negative_part, normalised, std, dropout_mask))
            activations = outputs * dropout_mask
        logits = (activations @ output_layer.weights + output_layer.bias)[:, 0]

        gradient = Network(self.widths, np.zeros_like(self.parameters))
        *grad_hidden, grad_output = gradient.layers
        delta = (_sigmoid(logits) - labels)[:, None] / len(labels)
        grad_output.weights[:], grad_output.bias[:] = activations.T @ delta, delta.sum(
            0
        )
        next_layer = output_layer
        for layer, grad_layer, cache in reversed(
            list(zip(hidden_layers, grad_hidden, caches))
        ):
            activations, negative_part, normalised, std, dropout_mask = cache
            delta = (delta @ next_layer.weights.T) * dropout_mask
            if normalised is not None:
                grad_layer.scale[:], grad_layer.shift[:] = (delta * normalised).sum(
                    0
                ), delta.sum(0)
                batch_stats_term = (
                    grad_layer.shift + normalised * grad_layer.scale
                ) / len(labels)
                delta = (delta - batch_stats_term) * (layer.scale / std)
            grad_layer.slope[:] = (delta * negative_part).sum(0)
            delta = np.where(negative_part < 0, delta * layer.slope, delta)
            np.matmul(activations.T, delta, out=grad_layer.weights)
            grad_layer.bias[:] = delta.sum(0)
            next_layer = layer
        return (
            float(np.mean(np.logaddexp(0, logits) - labels * logits)),
            gradient.parameters,
        )
