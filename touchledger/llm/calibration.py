"""Probability calibration and threshold selection for raw classifier scores."""

import math
from dataclasses import dataclass

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def binomial_cdf(trials: int, prob: float) -> np.ndarray:
    """Return the probability of at most k successes, for k from 0 to ``trials``."""
    successes = np.arange(trials + 1)
    if prob in (0, 1):
        return (successes >= prob * trials).astype(float)
    log_factorials = np.concatenate([[0], np.cumsum(np.log(successes[1:]))])
    log_coefficients = log_factorials[-1] - log_factorials - log_factorials[::-1]
    log_probs = successes * math.log(prob) + (trials - successes) * math.log1p(-prob)
    return np.cumsum(np.exp(log_coefficients + log_probs))


@dataclass(frozen=True)
class PlattScale:
    """Platt scaling: a non-decreasing logistic map from raw score to probability of label 1."""

    slope: float
    offset: float

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * np.asarray(scores, float) + self.offset)

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> "PlattScale":
        """Fit to held-out scores. Label smoothing keeps the parameters finite on separable data."""
        num_pos = int(labels.sum())
        targets = np.where(
            labels == 1, (num_pos + 1) / (num_pos + 2), 1 / (len(labels) - num_pos + 2)
        )
        slope, offset = _fit_logistic_regression(
            np.column_stack([scores, np.ones(len(scores))]), targets
        )
        if slope <= 0:
            return cls(0.0, math.log((num_pos + 1) / (len(labels) - num_pos + 1)))
        return cls(float(slope), float(offset))


def recall_threshold(
    positive_scores: np.ndarray, recall: float, confidence: float = 0.95
) -> float:
    """Return the highest threshold that achieves ``recall`` on new data at the given confidence.

    This is an order statistic of the held-out positive scores, or their minimum if too few exist.
    """
    cdf = binomial_cdf(len(positive_scores), 1 - recall)
    max_false_negatives = max(int(np.searchsorted(cdf, 1 - confidence, "right")) - 1, 0)
    return float(np.sort(positive_scores)[max_false_negatives])


def _fit_logistic_regression(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit weights by Newton's method with step halving, until the loss stops decreasing."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return float(np.sum(np.logaddexp(0, logits) - targets * logits))

    weights = np.zeros(features.shape[1])
    while True:
        probs = sigmoid(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + 1e-9 * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, features.T @ (probs - targets))
        candidates = (weights - step / 2**halvings for halvings in range(30))
        next_weights = next(
            (w for w in candidates if loss(w) < loss(weights) - 1e-10), None
        )
        if next_weights is None:
            return weights
        weights = next_weights
