"""Sparse linear classifiers trained online with follow-the-regularised-leader."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


class Ftrl:
    """Follow-the-regularised-leader with an elastic-net penalty, one weight column per output.

    The absolute-value part (``l1``) keeps weights of uninformative features at exactly
    zero, the squared part (``l2``) shrinks the others.  Steps adapt to each weight's
    own gradient history.
    """

    def __init__(self, size: int, outputs: int, rate: float, l1: float, l2: float) -> None:
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.pull = np.zeros((size, outputs))
        self.squares = np.zeros((size, outputs))

    def weights(self, ids: np.ndarray | slice = slice(None)) -> np.ndarray:
        pull, squares = self.pull[ids], self.squares[ids]
        over = np.maximum(np.abs(pull) - self.l1, 0.0)
        return -np.sign(pull) * over / ((1.0 + np.sqrt(squares)) / self.rate + self.l2)

    def step(self, ids: np.ndarray, values: np.ndarray, error: np.ndarray, now: np.ndarray) -> None:
        """Learn from one example: distinct feature ids, their values, prediction minus target, current weights."""
        gradient = np.outer(values, error)
        grown = self.squares[ids] + gradient**2
        self.pull[ids] += gradient - (np.sqrt(grown) - np.sqrt(self.squares[ids])) / self.rate * now
        self.squares[ids] = grown


def fit(examples: Sequence[tuple[np.ndarray, np.ndarray]], targets: np.ndarray, size: int, *, rate: float, l1: float,
        l2: float, epochs: int, link, seed: int = 7) -> np.ndarray:
    """Weights after ``epochs`` shuffled passes; ``link`` turns summed weights into probabilities."""
    model = Ftrl(size, targets.shape[1], rate, l1, l2)
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            ids, values = examples[i]
            now = model.weights(ids)
            model.step(ids, values, link(values @ now) - targets[i], now)
    return model.weights()
