"""Logistic regression on a bounded sample, used as the final stage of the classifiers."""

import numpy as np

MAX_ITERATIONS = 50
TOLERANCE = 1e-4
ROWS_PER_BLOCK = 2048


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit coefficients to targets in [0, 1] using Newton's method. Add a constant feature to fit an intercept."""

    def compute_logits(coefficients: np.ndarray) -> np.ndarray:
        return (features @ coefficients.astype(features.dtype)).astype(np.float64)

    def compute_loss(coefficients: np.ndarray) -> float:
        logits = compute_logits(coefficients)
        return (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + ridge / 2 * coefficients @ coefficients
        )

    coefficients = np.zeros(features.shape[1])
    for _ in range(MAX_ITERATIONS):
        probs = sigmoid(compute_logits(coefficients))
        gradient = (weights * (probs - targets)).astype(
            features.dtype
        ) @ features + ridge * coefficients
        row_scale = np.sqrt(weights * probs * (1 - probs)).astype(features.dtype)
        hessian = ridge * np.eye(len(coefficients))
        for start in range(0, len(features), ROWS_PER_BLOCK):
            block = (
                features[start : start + ROWS_PER_BLOCK]
                * row_scale[start : start + ROWS_PER_BLOCK, None]
            )
            hessian += block.T @ block
        step = np.linalg.solve(hessian, gradient)
        prev_loss = compute_loss(coefficients)
        while (
            gradient @ step > TOLERANCE * prev_loss
            and compute_loss(coefficients - step) > prev_loss
        ):
            step /= 2
        coefficients = coefficients - step
        if gradient @ step <= TOLERANCE * prev_loss:
            break
    return coefficients
