"""Logistic regression on a bounded sample, with extra quadratic penalties."""

from __future__ import annotations

import numpy as np


def fit(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, pairs: np.ndarray | None = None, pair_weight: float = 0.0, steps: int = 25) -> np.ndarray:
    """Weights (the intercept last) by Newton's method.

    Minimises the log loss plus ``ridge`` times the squared weights plus
    ``pair_weight`` times the squared score change of each row of ``pairs``, which
    holds differences between two versions of an example.
    """
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    w = np.zeros(x.shape[1])
    penalty = np.diag(np.full(len(w), 2.0 * ridge))
    penalty[-1, -1] = 1e-3
    if pairs is not None and len(pairs):
        penalty[:-1, :-1] += 2 * pair_weight * (pairs.T @ pairs)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + penalty @ w
        bend = (x * (p * (1 - p))[:, None].astype(x.dtype)).T @ x + penalty
        step = np.linalg.solve(bend, slope)
        w -= step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-4:
            break
    return w
