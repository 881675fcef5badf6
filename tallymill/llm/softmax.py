"""Training and calibration of sparse multinomial logistic regression on a bounded sample."""

from collections.abc import Sequence
from itertools import product

import numpy as np

_STEPS, _STEP_SIZE = 80, 1.0
_TEMPERATURES = np.geomspace(0.5, 4, 13)
_BIAS_SHIFTS = np.linspace(-3, 3, 13)


class SparseExamples:
    """Rows of binary features, stored as indices. Feature 0, the intercept, is in every row."""

    def __init__(self, features: Sequence[Sequence[int]], labels: Sequence[int]):
        self.labels = np.array(labels, int)
        self.rows = np.arange(len(labels)).repeat([len(row) + 1 for row in features])
        self.features = np.array(
            [feature for row in features for feature in (0, *row)], int
        )

    def logits(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-class logits for each row."""
        return np.add.reduceat(
            weights[self.features], np.flatnonzero(self.features == 0)
        )


def softmax_probabilities(logits: np.ndarray) -> np.ndarray:
    """Return the softmax of each row."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit(
    examples: SparseExamples, num_features: int, num_classes: int, l1_penalty: float
) -> np.ndarray:
    """Fit a feature-by-class weight matrix using AdaGrad, with an L1 penalty for sparsity."""
    weights = np.zeros((num_features, num_classes))
    squared_grad_sum = np.ones((num_features, num_classes))
    for _ in range(_STEPS):
        errors = (
            softmax_probabilities(examples.logits(weights))
            - np.eye(num_classes)[examples.labels]
        )
        gradient = np.transpose(
            [
                np.bincount(examples.features, error[examples.rows], num_features)
                for error in errors.T
            ]
        )
        squared_grad_sum += gradient**2
        learning_rates = _STEP_SIZE / np.sqrt(squared_grad_sum)
        weights -= learning_rates * gradient
        weights[1:] -= np.clip(
            weights, -learning_rates * l1_penalty, learning_rates * l1_penalty
        )[1:]
    return weights


def calibrate(weights: np.ndarray, held_out: SparseExamples) -> np.ndarray:
    """Apply the temperature and class 0 bias shift that minimize held-out log loss."""
    if not len(held_out.labels):
        return weights
    logits = held_out.logits(weights)
    first_class_mask = np.eye(weights.shape[1])[0]

    def log_loss(params: tuple[float, float]) -> float:
        probabilities = softmax_probabilities(
            logits / params[0] + params[1] * first_class_mask
        )
        return -np.log(
            probabilities[np.arange(len(logits)), held_out.labels] + 1e-12
        ).mean()

    temperature, bias_shift = min(product(_TEMPERATURES, _BIAS_SHIFTS), key=log_loss)
    calibrated = weights / temperature
    calibrated[0] += bias_shift * first_class_mask
    return calibrated
