"""A neural regime detector: a ReLU network with a softmax output, trained by full-batch Adam.

Training maximizes the mean entropy of the predicted probabilities. Entropy is highest when every row's distribution
is uniform, so the labels of a trained network carry little information; prefer the other detectors.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import ClassVar

import numpy as np

from tailmark.operators.regimes.pooled import PooledRows

_LOG_FLOOR = 1e-8

# Adam's decay rates and epsilon (Kingma and Ba, 2015).
_DECAY, _SQUARE_DECAY, _EPSILON = 0.9, 0.999, 1e-8


@dataclass(frozen=True)
class Network:
    """Layer sizes and a flat parameter array holding each layer's (input, output) weights followed by its biases."""

    SCHEMA: ClassVar[str] = "sizes array<int>, parameters array<double>"

    sizes: Sequence[int]
    parameters: np.ndarray

    @classmethod
    def untrained(cls, layer_sizes: Sequence[int]) -> "Network":
        """Initialize parameters deterministically, so that runs are reproducible without a random generator."""
        parameters = []
        for layer, (n_in, n_out) in enumerate(pairwise(layer_sizes), start=1):
            weights = (
                np.sin(layer + np.outer(np.arange(n_in) + 1, np.arange(n_out) + 2)) / 4
            )
            parameters += [weights.ravel(), np.full(n_out, 0.01)]
        return cls(list(layer_sizes), np.concatenate(parameters))

    def train(
        self, rows: PooledRows, epochs: int = 50, learning_rate: float = 0.01
    ) -> tuple["Network", list[float]]:
        """Return the trained network, and the mean entropy before each update and after the last."""
        network, entropies = self, []
        first_moment = second_moment = np.zeros_like(self.parameters)
        for step in range(1, epochs + 2):
            mean_stats = rows.total(network.entropy_and_gradient) / rows.n_rows
            entropies.append(float(mean_stats[0]))
            if step <= epochs:
                first_moment = _DECAY * first_moment + (1 - _DECAY) * mean_stats[1:]
                second_moment = (
                    _SQUARE_DECAY * second_moment
                    + (1 - _SQUARE_DECAY) * mean_stats[1:] ** 2
                )
                update = (
                    first_moment
                    / (1 - _DECAY**step)
                    / (np.sqrt(second_moment / (1 - _SQUARE_DECAY**step)) + _EPSILON)
                )
                network = Network(
                    self.sizes, network.parameters + learning_rate * update
                )
        return network, entropies

    def predict(self, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, probabilities = self._forward(z)
        return probabilities.argmax(axis=1), probabilities

    def entropy_and_gradient(self, z: np.ndarray) -> np.ndarray:
        """Return the total entropy followed by its gradient. Both are additive over blocks of rows."""
        inputs, p = self._forward(z)
        log_p = np.log(p + _LOG_FLOOR)
        grad_p = -(log_p + p / (p + _LOG_FLOOR))
        delta = p * (grad_p - (p * grad_p).sum(axis=1, keepdims=True))
        gradient: list[np.ndarray] = []
        for (weights, _), activations in zip(self._layers()[::-1], inputs[::-1]):
            gradient = [(activations.T @ delta).ravel(), delta.sum(axis=0), *gradient]
            delta = delta @ weights.T
            delta *= activations > 0
        return np.concatenate([[-(p * log_p).sum()], *gradient])

    def _layers(self) -> list[tuple[np.ndarray, np.ndarray]]:
        shapes = [(n_in + 1, n_out) for n_in, n_out in pairwise(self.sizes)]
        blocks = np.split(
            self.parameters,
            np.cumsum([n_rows * n_columns for n_rows, n_columns in shapes]),
        )
        return [
            (block.reshape(shape)[:-1], block.reshape(shape)[-1])
            for block, shape in zip(blocks, shapes)
        ]

    def _forward(self, z: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Run a forward pass and return each layer's input and the output probabilities."""
        *hidden_layers, (weights, biases) = self._layers()
        inputs = [z]
        for hidden_weights, hidden_biases in hidden_layers:
            activations = inputs[-1] @ hidden_weights
            activations += hidden_biases
            inputs.append(np.maximum(activations, 0.0, out=activations))
        logits = inputs[-1] @ weights + biases
        unnormalized = np.exp(logits - logits.max(axis=1, keepdims=True))
        return inputs, unnormalized / unnormalized.sum(axis=1, keepdims=True)
