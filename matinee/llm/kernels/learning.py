"""Shared utilities for the small classifiers: softmax, Adam and temperature scaling."""

from collections.abc import Callable, Sequence

import numpy as np

_TEMPERATURES = np.geomspace(0.25, 8, 61)


def softmax(logits: np.ndarray, axis: int = -1) -> np.ndarray:
    """Convert ``logits`` to probabilities along ``axis``."""
    exp_logits = np.exp(logits - logits.max(axis, keepdims=True))
    return exp_logits / exp_logits.sum(axis, keepdims=True)


def cross_entropy_gradient(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the gradient of the mean cross-entropy with respect to each row of ``logits``."""
    errors = softmax(logits)
    errors[np.arange(len(labels)), labels] -= 1
    return errors / len(labels)


def minimise_with_adam(
    weights: Sequence[np.ndarray],
    grad_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update ``weights`` in place with Adam, decaying the learning ``rate`` linearly to zero."""
    moments = [(np.zeros_like(weight), np.zeros_like(weight)) for weight in weights]
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for weight, grad, (exp_avg, exp_avg_sq) in zip(
            weights, grad_fn(), moments, strict=True
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            weight -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)


def fit_temperature(
    logits: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> float:
    """Return the softmax temperature that minimises weighted cross-entropy on held-out rows.

    As in Platt scaling, targets are smoothed with one pseudo-observation so that perfect accuracy
    does not lead to overconfidence. Returns 1.0 (no scaling) for empty input.
    """
    if not len(labels):
        return 1.0
    num_classes = logits.shape[1]
    targets = (np.eye(num_classes)[labels] * len(labels) + 1 / num_classes) / (
        len(labels) + 1
    )

    def loss(temperature: float) -> float:
        scaled = logits.astype(np.float64) / temperature
        return weights @ (
            np.logaddexp.reduce(scaled, axis=1) - (targets * scaled).sum(axis=1)
        )

    return float(min(_TEMPERATURES, key=loss))
