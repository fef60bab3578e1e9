"""Fit linear models on a bounded sample using Newton's method. The last weight is the bias."""

from collections.abc import Callable

import numpy as np

_MAX_ITERATIONS = 50
# Maps signed margins to the per-sample loss and its first and second derivatives.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -margins))


def compute_margins(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the linear model's raw score for each row of features."""
    return (features * weights[:-1]).sum(axis=1) + weights[-1]


def logistic_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the logistic loss and its first and second derivatives."""
    error_prob = sigmoid(-margins)
    return np.logaddexp(0, -margins), -error_prob, error_prob * (1 - error_prob)


def squared_hinge_loss(
    margins: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the squared hinge (L2-SVM) loss and its first and second derivatives."""
    slack = np.maximum(1 - margins, 0)
    return slack**2, -2 * slack, 2.0 * (slack > 0)


def fit_linear(
    features: np.ndarray, is_positive: np.ndarray, sample_weight: np.ndarray, loss: Loss
) -> np.ndarray:
    """Return the weights that minimize the sample-weighted loss plus an L2 penalty."""
    signed_features = np.column_stack([features, np.ones(len(features))])
    signed_features[~is_positive] *= -1
    penalty = np.append(np.ones(features.shape[1]), 1e-3)

    def objective(weights: np.ndarray) -> float:
        return (
            penalty @ weights**2 / 2
            + sample_weight @ loss(signed_features @ weights)[0]
        )

    weights = np.zeros(signed_features.shape[1])
    for _ in range(_MAX_ITERATIONS):
        _, loss_grad, loss_hess = loss(signed_features @ weights)
        hessian_factor = (
            signed_features[loss_hess > 0]
            * np.sqrt(sample_weight * loss_hess)[loss_hess > 0, None]
        )
        gradient = penalty * weights + (sample_weight * loss_grad) @ signed_features
        step = np.linalg.solve(
            np.diag(penalty) + hessian_factor.T @ hessian_factor, gradient
        )
        current_objective = objective(weights)
        if gradient @ step <= 1e-6 * current_objective:
            break
        while objective(weights - step) > current_objective:
            step /= 2
        weights = weights - step
    return weights
