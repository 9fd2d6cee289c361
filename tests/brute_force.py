"""Brute-force reference implementations of the library's distributed algorithms."""

from fractions import Fraction

import numpy as np


def locate(rings, x, y):
    """Classify a point as ``inside``, ``boundary`` or ``outside`` relative to a polygon.

    Uses ray casting with an upward ray and exact arithmetic.
    """
    crossings = 0
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            if x1 == x2 == x and min(y1, y2) <= y <= max(y1, y2):
                return "boundary"
            if x1 != x2 and min(x1, x2) <= x <= max(x1, x2):
                x0, x1, y1, x2, y2 = map(Fraction, (x, x1, y1, x2, y2))
                edge_y = y1 + (y2 - y1) * (x0 - x1) / (x2 - x1)
                if edge_y == y:
                    return "boundary"
                crossings += edge_y > y and x < max(x1, x2)
    return "inside" if crossings % 2 else "outside"


def pairwise_distances(left, right):
    return np.sqrt(((np.array(left)[:, None] - np.array(right)) ** 2).sum(axis=2))


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def roc_area(labels, scores):
    labels = np.array(labels)
    scores = np.array(scores)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def design_matrix(df, train_df, input_cols):
    """Return feature names and values for ``df``, one-hot encoded with ``train_df`` categories."""
    columns = {}
    for name in input_cols:
        if train_df[name].dtype == object:
            counts = train_df[name].value_counts()
            for value in sorted(
                counts.index, key=lambda value: (-counts[value], value)
            )[:-1]:
                columns[f"{name}={value}"] = df[name] == value
        else:
            columns[name] = df[name]
    return list(columns), np.column_stack(list(columns.values())).astype(float)


def logistic_objective(
    x, labels, coefficients, intercept, reg_param=0.01, l1_ratio=0.5
):
    margins = x @ coefficients + intercept
    w = coefficients * x.std(axis=0, ddof=1)
    loss = np.mean(np.logaddexp(0, margins) - np.array(labels) * margins)
    return loss + reg_param * (
        l1_ratio * abs(w).sum() + (1 - l1_ratio) * (w**2).sum() / 2
    )


def fit_logistic(x, labels, reg_param=0.01, l1_ratio=0.5):
    """Return logistic regression coefficients and intercept, fit by proximal gradient descent."""
    stddevs = x.std(axis=0, ddof=1)
    scale = np.where(stddevs > 0, stddevs, np.inf)
    z = (x - x.mean(axis=0)) / scale
    labels = np.array(labels)
    w, bias = np.zeros(x.shape[1]), 0.0
    for _ in range(3_000):
        residuals = 1 / (1 + np.exp(-z @ w - bias)) - labels
        w = w - residuals @ z / len(z)
        bias = bias - residuals.mean()
        w = (
            np.sign(w)
            * np.maximum(abs(w) - reg_param * l1_ratio, 0)
            / (1 + reg_param * (1 - l1_ratio))
        )
    return w / scale, bias - (w / scale) @ x.mean(axis=0)


def predict_probabilities(df, train_df, input_cols):
    """Fit the default model to convergence on ``train_df`` and return probabilities for ``df``."""
    _, x = design_matrix(train_df, train_df, input_cols)
    coefficients, intercept = fit_logistic(x, train_df.label)
    return 1 / (
        1
        + np.exp(-design_matrix(df, train_df, input_cols)[1] @ coefficients - intercept)
    )


def solve_ridge(factors, ratings, reg_param=0.01):
    factors = np.array(factors, float)
    gram = factors.T @ factors + reg_param * len(factors) * np.eye(factors.shape[1])
    return np.linalg.solve(gram, factors.T @ np.array(ratings))
