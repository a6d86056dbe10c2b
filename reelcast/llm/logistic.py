"""Logistic models on sparse features, fitted in memory to a bounded sample."""

from __future__ import annotations

import numpy as np


def fit_logistic(row: np.ndarray, column: np.ndarray, value: np.ndarray, labels: np.ndarray, n_columns: int,
                 penalty: float = 0.02, least: float = -np.inf, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and base of the log-odds of ``labels``, which may be probabilities.

    The features are given as entries (row, column, value). No weight falls below ``least``.
    """
    weights, base = np.full(n_columns, max(least, 0.0)), 0.0
    speed = np.zeros(n_columns + 1)
    for _ in range(steps):
        odds = np.clip(base + np.bincount(row, weights[column] * value, len(labels)), -50, 50)
        error = labels - 1 / (1 + np.exp(-odds))
        slope = np.append(np.bincount(column, error[row] * value, n_columns) - penalty * weights, error.sum())
        speed += slope**2
        step = 0.3 * slope / np.sqrt(speed + 1e-9)
        weights, base = np.maximum(weights + step[:-1], least), base + step[-1]
    return weights, float(base)


def entries(columns: list, values: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, columns and values of sparse features given as lists for each row."""
    row = np.repeat(np.arange(len(columns)), [len(c) for c in columns])
    return row, np.concatenate([np.zeros(0), *columns]).astype(int), np.concatenate([np.zeros(0), *values])
