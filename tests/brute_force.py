"""Naive reference implementations of the loader, models and metrics, used as test oracles."""

import csv
import re
from decimal import Decimal

import numpy as np

from ledgerlift.functions.csv_fields import MISSING_MARKERS


def read_csv_line(header: str, line: str, columns: dict[str, str]) -> list | str:
    """Return the line's parsed values for ``columns``, or the rejection reason."""
    names, fields = (
        [f.strip(" ") for f in next(csv.reader([text]))] for text in (header, line)
    )
    if any(names.count(name.upper()) != 1 for name in columns):
        return "header"
    if line.count('"') % 2 or len(fields) > len(names):
        return "shape"
    raw_values = dict(zip(names, fields))
    try:
        return [
            _parse_number(raw_values.get(name.upper(), ""), data_type)
            for name, data_type in columns.items()
        ]
    except ValueError:
        return "value"


def _parse_number(text: str, data_type: str) -> float | int | None:
    if text in MISSING_MARKERS:
        return None
    if text not in ("inf", "-inf") and re.search("[^0-9.eE+-]", text):
        raise ValueError(text)
    float_value = float(text)
    if data_type == "double":
        return float_value
    limit = 2**63 if data_type == "bigint" else 2**31
    if not -limit <= Decimal(text) < limit or Decimal(text) % 1:
        raise ValueError(text)
    return int(Decimal(text))


def pair_outcomes(labels: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return the concordance (1, 1/2 or 0) of each default (row) and repaid loan (column) pair."""
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]) + 1) / 2


def pairwise_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    return pair_outcomes(np.asarray(labels), np.asarray(scores)).mean()


def paired_gain(
    labels: np.ndarray, base_scores: np.ndarray, new_scores: np.ndarray
) -> tuple[float, float]:
    """Return the AUC gain of ``new_scores`` over ``base_scores`` and its DeLong standard error."""
    gains = pair_outcomes(labels, new_scores) - pair_outcomes(labels, base_scores)
    variance = sum(
        gains.mean(axis).var(ddof=1) / gains.shape[1 - axis] for axis in (0, 1)
    )
    return gains.mean(), np.sqrt(variance)


def balanced_sample_weights(labels: np.ndarray) -> np.ndarray:
    return (len(labels) / (2 * np.bincount(labels)))[labels]


def standardized_design_matrix(x_train: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Standardize ``x`` with the statistics of ``x_train`` and prepend an intercept column."""
    scale = np.where(np.ptp(x_train, axis=0) > 0, x_train.std(axis=0), 1)
    return np.column_stack([np.ones(len(x)), (x - x_train.mean(axis=0)) / scale])


def logistic_objective(
    design: np.ndarray, labels: np.ndarray, coefficients: np.ndarray
) -> float:
    losses = np.logaddexp(0, (1 - 2 * labels) * (design @ coefficients))
    return (
        balanced_sample_weights(labels) @ losses
        + coefficients[1:] @ coefficients[1:] / 2
    )


def logistic_minimiser(design: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Minimize the logistic objective with a fixed Hessian bound: slow, but always converges."""
    weights = balanced_sample_weights(labels)
    penalty = np.diag(np.arange(design.shape[1]) > 0)
    inverse_hessian_bound = np.linalg.inv((design.T * weights) @ design / 4 + penalty)
    coefficients = np.zeros(design.shape[1])
    for _ in range(3000):
        errors = (1 + np.tanh(design @ coefficients / 2)) / 2 - labels
        coefficients -= inverse_hessian_bound @ (
            design.T @ (weights * errors) + penalty @ coefficients
        )
    return coefficients


def logistic_scores(
    x_train: np.ndarray, labels: np.ndarray, x_test: np.ndarray
) -> np.ndarray:
    coefficients = logistic_minimiser(
        standardized_design_matrix(x_train, x_train), labels
    )
    return (
        1 + np.tanh(standardized_design_matrix(x_train, x_test) @ coefficients / 2)
    ) / 2


def weighted_gini(total_weight, default_weight):
    """Return the Gini impurity multiplied by the total weight."""
    return 2 * default_weight * (total_weight - default_weight) / total_weight


def fit_greedy_tree(x_train, labels, weights, x_test, rng=None, max_features=None):
    """Fit a tree by exhaustive split search; return the ``x_test`` scores and per-feature gains."""
    scores = np.zeros(len(x_test))
    gains = np.zeros(x_train.shape[1])

    def grow_node(train_idx, test_idx, depth):
        total_weight = weights[train_idx].sum()
        default_weight = weights[train_idx] @ labels[train_idx]
        scores[test_idx] = default_weight / total_weight
        if depth == 10 or len(train_idx) < 100 or np.ptp(labels[train_idx]) == 0:
            return
        candidates = []
        for feature in (
            rng.permutation(len(gains))[:max_features] if rng else range(len(gains))
        ):
            order = train_idx[np.argsort(x_train[train_idx, feature])]
            column = x_train[order, feature]
            splits = np.flatnonzero(np.diff(column))
            if len(splits):
                left_weight = weights[order].cumsum()[splits]
                left_default_weight = (weights * labels)[order].cumsum()[splits]
                impurity = weighted_gini(
                    left_weight, left_default_weight
                ) + weighted_gini(
                    total_weight - left_weight, default_weight - left_default_weight
                )
                best_split = splits[impurity.argmin()]
                candidates.append(
                    (
                        impurity.min(),
                        feature,
                        column[best_split : best_split + 2].mean(),
                    )
                )
        if candidates:
            impurity, feature, threshold = min(
                candidates, key=lambda candidate: candidate[0]
            )
            gains[feature] += weighted_gini(total_weight, default_weight) - impurity
            for compare in (np.less_equal, np.greater):
                grow_node(
                    train_idx[compare(x_train[train_idx, feature], threshold)],
                    test_idx[compare(x_test[test_idx, feature], threshold)],
                    depth + 1,
                )

    grow_node(np.flatnonzero(weights), np.arange(len(x_test)), 0)
    return scores, gains


def fit_greedy_forest(x_train, labels, x_test, num_trees=100):
    """Fit exact trees on bootstrap samples; return ``x_test`` scores and feature importances."""
    rng = np.random.default_rng(7)
    scores, importances = [], []
    for _ in range(num_trees):
        sample_counts = np.bincount(
            rng.integers(len(labels), size=len(labels)), minlength=len(labels)
        )
        weights = balanced_sample_weights(labels) * sample_counts
        max_features = int(np.sqrt(x_train.shape[1]))
        tree_scores, gains = fit_greedy_tree(
            x_train, labels, weights, x_test, rng, max_features
        )
        scores.append(tree_scores)
        importances.append(gains / gains.sum())
    return np.mean(scores, axis=0), np.mean(importances, axis=0)


def rows_by_node(nodes, features_pdf) -> dict[int, np.ndarray]:
    """Apply one tree's published split rules to a pandas DataFrame; return row indices by node."""
    indices_by_node = {1: np.arange(len(features_pdf))}
    for node in nodes.dropna(subset="feature").sort_values("node_id").itertuples():
        indices = indices_by_node[node.node_id]
        goes_left = features_pdf[node.feature].to_numpy()[indices] <= node.threshold
        indices_by_node[2 * node.node_id], indices_by_node[2 * node.node_id + 1] = (
            indices[goes_left],
            indices[~goes_left],
        )
    return indices_by_node
