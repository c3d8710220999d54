"""Logistic regression on bounded samples and histograms, and score calibration built on it."""

import numpy as np

_MAX_ITERATIONS = 50
_GRAM_CHUNK_ROWS = 1024
_TOLERANCE = 1e-4
_CALIBRATION_RIDGE = 1e-2


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -margins))


def linear_margins(coefficients: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Compute the margin of each feature row. The last coefficient is the intercept."""
    return features @ coefficients[:-1] + coefficients[-1]


def fit_logistic(
    features: np.ndarray,
    positives: np.ndarray,
    negatives: np.ndarray,
    ridge: float,
    initial_coefficients: np.ndarray | None = None,
) -> np.ndarray:
    """Fit coefficients for ``linear_margins`` from per-row positive and negative label counts.

    Uses Newton's method, halving each step until it lowers the L2-regularized loss.
    """
    design_matrix = np.column_stack([features, np.ones(len(features))])
    penalties = np.append(
        np.full(features.shape[1], ridge), min(ridge, _CALIBRATION_RIDGE)
    )
    totals = positives + negatives

    def loss(candidate: np.ndarray) -> float:
        margins = design_matrix @ candidate
        log_loss = totals @ np.logaddexp(0, margins) - positives @ margins
        return log_loss + penalties @ candidate**2 / 2

    coefficients = (
        np.zeros(len(penalties))
        if initial_coefficients is None
        else initial_coefficients
    )
    for _ in range(_MAX_ITERATIONS):
        probabilities = sigmoid(design_matrix @ coefficients)
        gradient = (
            totals * probabilities - positives
        ) @ design_matrix + penalties * coefficients
        hessian = _weighted_gram(
            design_matrix, totals * probabilities * (1 - probabilities)
        )
        step = np.linalg.solve(hessian + np.diag(penalties), gradient)
        if gradient @ step < _TOLERANCE:
            break
        current_loss = loss(coefficients)
        while loss(coefficients - step) > current_loss:
            step /= 2
        coefficients = coefficients - step
    return coefficients


def fit_platt_scaling(
    margins: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> np.ndarray:
    """Fit coefficients that map columns of raw margins to log-odds (Platt, 1999).

    Labels are Laplace-smoothed to avoid overconfidence on small or perfectly separable samples.
    """
    smoothing = positives / (positives.sum() + 2) - negatives / (negatives.sum() + 2)
    return fit_logistic(
        margins, positives - smoothing, negatives + smoothing, _CALIBRATION_RIDGE
    )


def _weighted_gram(design_matrix: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute ``X.T @ diag(weights) @ X`` in chunks to avoid copying the full design matrix X."""
    gram = np.zeros((design_matrix.shape[1],) * 2)
    for start in range(0, len(design_matrix), _GRAM_CHUNK_ROWS):
        row_slice = slice(start, start + _GRAM_CHUNK_ROWS)
        scaled = design_matrix[row_slice] * np.sqrt(weights[row_slice, None])
        gram += scaled.T @ scaled
    return gram
