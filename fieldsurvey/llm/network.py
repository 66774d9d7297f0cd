"""A small neural network with one hidden layer, trained with numpy."""

from __future__ import annotations

import numpy as np


class TwoLayerNetwork:
    """Class probabilities from a hidden layer of tanh units and a softmax layer."""

    def __init__(self, inputs: np.ndarray, targets: np.ndarray, hidden: int = 32, epochs: int = 60, seed: int = 0) -> None:
        """Fit to ``targets``, one probability per class and row."""
        random = np.random.default_rng(seed)
        self.mean, self.scale = inputs.mean(0), inputs.std(0) + 1e-6
        sizes = [(inputs.shape[1], hidden), (1, hidden), (hidden, targets.shape[1]), (1, targets.shape[1])]
        self.layers = [(random.normal(size=s) * (s[0] > 1) / np.sqrt(s[0])).astype(np.float32) for s in sizes]
        x, y = self._scaled(inputs), targets.astype(np.float32)
        first, second = ([np.zeros_like(w) for w in self.layers] for _ in range(2))
        step = 0
        for epoch in range(epochs):
            rate = 0.01 * (1 - epoch / epochs)
            for rows in np.array_split(random.permutation(len(x)), max(1, len(x) // 256)):
                step += 1
                inner, out = self._forward(x[rows])
                error = (out - y[rows]) / len(rows)
                back = (error @ self.layers[2].T) * (1 - inner ** 2)
                slopes = [x[rows].T @ back, back.sum(0, keepdims=True), inner.T @ error, error.sum(0, keepdims=True)]
                for k, slope in enumerate(slopes):
                    slope += 1e-5 * self.layers[k]
                    first[k] += 0.1 * (slope - first[k])
                    second[k] += 0.001 * (slope ** 2 - second[k])
                    self.layers[k] -= rate * first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)

    def _scaled(self, inputs: np.ndarray) -> np.ndarray:
        return np.clip((inputs - self.mean) / self.scale, -10, 10).astype(np.float32)

    def _logits(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inner = np.tanh(x @ self.layers[0] + self.layers[1])
        return inner, inner @ self.layers[2] + self.layers[3]

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inner, logits = self._logits(x)
        return inner, softmax(logits)

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return self._logits(self._scaled(inputs))[1]


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(1, keepdims=True))
    return powers / powers.sum(1, keepdims=True)
