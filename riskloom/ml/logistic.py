"""Ridge logistic regression on a small feature set, used as the baseline for other models.

Spark ML's estimator never penalises the intercept and drops constant features, so it cannot fit
this objective. Newton's method needs one aggregation per iteration, and fewer than ten iterations.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from riskloom.functions.sqltext import literal, quote

_MAX_STEPS = 100
_TOLERANCE = 1e-6


def fit_logistic(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, penalty: float
) -> dict[str, float]:
    """Fit weights that minimise mean cross-entropy plus ``penalty`` times their squared L2 norm.

    Feature columns must not contain nulls. To fit an intercept, include a constant column.
    """
    weights = np.zeros(len(feature_cols))
    gradient, hessian = _compute_gradient_and_hessian(
        df, feature_cols, label_col, weights, penalty
    )
    step = np.linalg.solve(hessian, gradient)
    for _ in range(_MAX_STEPS):
        # Convergence is quadratic, so the remaining error is about the square of the final step.
        if np.abs(step).max() < _TOLERANCE:
            return dict(zip(feature_cols, (weights - step).tolist()))
        next_gradient, hessian = _compute_gradient_and_hessian(
            df, feature_cols, label_col, weights - step, penalty
        )
        if np.linalg.norm(next_gradient) < np.linalg.norm(gradient):
            weights, gradient = weights - step, next_gradient
            step = np.linalg.solve(hessian, gradient)
        else:
            step = step / 2
    raise ArithmeticError(f"logistic regression did not converge in {_MAX_STEPS} steps")


def _compute_gradient_and_hessian(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    weights: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the objective's gradient and Hessian at ``weights``."""
    columns = [quote(name) for name in feature_cols]
    logit = " + ".join(f"{literal(w)} * {x}" for w, x in zip(weights.tolist(), columns))
    gradient_terms = [f"(_p - {quote(label_col)}) * {x}" for x in columns]
    hessian_terms = [
        f"_p * (1 - _p) * {x} * {y}"
        for x, y in combinations_with_replacement(columns, 2)
    ]
    means = (
        df.selectExpr("*", f"1 / (1 + exp(-({logit}))) AS _p")
        .selectExpr(
            *(f"coalesce(avg({term}), 0D)" for term in gradient_terms + hessian_terms)
        )
        .first()
    )
    num_features = len(columns)
    upper_triangle = np.zeros((num_features, num_features))
    upper_triangle[np.triu_indices(num_features)] = means[num_features:]
    hessian = (
        upper_triangle
        + np.triu(upper_triangle, 1).T
        + 2 * penalty * np.eye(num_features)
    )
    return np.array(means[:num_features]) + 2 * penalty * weights, hessian
