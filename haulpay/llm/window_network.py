"""A small feed-forward network that predicts a masked token's class from its context window.

The context embeddings are concatenated and passed through one hidden layer and a softmax.
All weights are views into one flat vector, which makes it easy to average models across tasks.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from math import prod

import numpy as np

# Standard Adam decay rates for the two moments, and an epsilon to avoid division by zero.
_FIRST_DECAY = 0.9
_SECOND_DECAY = 0.999
_EPSILON = 1e-6


@dataclass(frozen=True)
class WindowNetwork:
    """The network architecture. Each context is a row of ``2 * window`` input symbols."""

    symbols: int
    classes: int
    window: int
    embedding: int
    hidden: int

    def initial_weights(self, class_counts: np.ndarray, seed: int) -> np.ndarray:
        """Return initial weights that predict the class priors regardless of context."""
        rng = np.random.default_rng(seed)
        weights = np.zeros(sum(map(prod, self._shapes())), np.float32)
        embeddings, hidden_weights, _, _, output_bias = self._layers(weights)
        embeddings[:] = rng.normal(0, 0.3, embeddings.shape)
        hidden_weights[:] = rng.normal(
            0, (2 / hidden_weights.shape[1]) ** 0.5, hidden_weights.shape
        )
        output_bias[:, 0] = np.log(class_counts / class_counts.sum())
        return weights

    def log_probabilities(
        self, weights: np.ndarray, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each target class given its context."""
        _, _, logits = self._forward(weights, contexts)
        return logits[targets, np.arange(len(targets))] - np.log(
            np.exp(logits).sum(axis=0)
        )

    def gradient(
        self, weights: np.ndarray, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood."""
        _, hidden_weights, _, output_weights, _ = self._layers(weights)
        inputs, hidden, logits = self._forward(weights, contexts)
        logit_grad = np.exp(logits)
        logit_grad /= logit_grad.sum(axis=0)
        logit_grad[targets, np.arange(len(targets))] -= 1
        logit_grad /= len(targets)
        hidden_grad = (output_weights.T @ logit_grad) * (hidden > 0)
        flat_indices = (
            contexts[:, :, None] * self.embedding + np.arange(self.embedding)
        ).ravel()
        layer_grads = (
            np.bincount(
                flat_indices,
                (hidden_grad.T @ hidden_weights).ravel(),
                self.symbols * self.embedding,
            ),
            hidden_grad @ inputs,
            hidden_grad.sum(axis=1),
            logit_grad @ hidden.T,
            logit_grad.sum(axis=1),
        )
        return np.concatenate(
            [grad.ravel() for grad in layer_grads], dtype=weights.dtype
        )

    def trained(
        self,
        weights: np.ndarray,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rate: float,
    ) -> np.ndarray:
        """Return a copy of the weights after one Adam step per batch of contexts and targets."""
        weights = weights.copy()
        first_moment = np.zeros_like(weights)
        second_moment = np.zeros_like(weights)
        for step, (contexts, targets) in enumerate(batches, 1):
            gradient = self.gradient(weights, contexts, targets)
            first_moment += (1 - _FIRST_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SECOND_DECAY) * (gradient * gradient - second_moment)
            bias_corrected_rate = (
                learning_rate
                * (1 - _SECOND_DECAY**step) ** 0.5
                / (1 - _FIRST_DECAY**step)
            )
            weights -= (
                bias_corrected_rate * first_moment / (np.sqrt(second_moment) + _EPSILON)
            )
        return weights

    def _forward(
        self, weights: np.ndarray, contexts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run the forward pass, returning the inputs, hidden activations and logits.

        Inputs have one row per example; the other two have one column per example. Logits are
        shifted so that each example's maximum is 0.
        """
        embeddings, hidden_weights, hidden_bias, output_weights, output_bias = (
            self._layers(weights)
        )
        inputs = embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        hidden = np.maximum(hidden_weights @ inputs.T + hidden_bias, 0)
        logits = output_weights @ hidden
        logits += output_bias
        logits -= logits.max(axis=0)
        return inputs, hidden, logits

    def _shapes(self) -> list[tuple[int, int]]:
        return [
            (self.symbols, self.embedding),
            (self.hidden, 2 * self.window * self.embedding),
            (self.hidden, 1),
            (self.classes, self.hidden),
            (self.classes, 1),
        ]

    def _layers(self, weights: np.ndarray) -> list[np.ndarray]:
        layers, start = [], 0
        for shape in self._shapes():
            layers.append(
                weights[start : (start := start + prod(shape))].reshape(shape)
            )
        return layers
