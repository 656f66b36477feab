"""Logistic regression with non-negative weights for small, sparse training sets."""

import numpy as np


def fit_nonnegative_logistic(
    rows: np.ndarray,
    features: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    n_features: int,
    l2_penalty: float = 1e-4,
    l1_penalty: float = 2e-3,
    tolerance: float = 1e-3,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias to a sparse matrix in COO format (``rows``, ``features``, ``values``).

    ``l2_penalty`` spreads weight across features that always co-occur, and ``l1_penalty`` zeroes uninformative ones.
    Runs projected gradient descent with Barzilai-Borwein step sizes until no component of the projected gradient
    exceeds ``tolerance``.
    """

    def compute_loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        log_odds = params[-1] + np.bincount(
            rows, values * weights[features], len(labels)
        )
        errors = (1 + np.tanh(log_odds / 2)) / 2 - labels
        log_loss = (np.logaddexp(0, log_odds) - labels * log_odds).sum()
        grad = np.append(
            np.bincount(features, values * errors[rows], n_features) + l1_penalty,
            errors.sum(),
        )
        return (
            log_loss + l1_penalty * weights.sum() + l2_penalty / 2 * params @ params,
            grad + l2_penalty * params,
        )

    lower_bounds = np.append(np.zeros(n_features), -np.inf)
    params, step_size = np.zeros(n_features + 1), 1 / len(labels)
    loss, grad = compute_loss_and_grad(params)
    while np.abs(np.maximum(params - grad, lower_bounds) - params).max() > tolerance:
        step = np.maximum(params - step_size * grad, lower_bounds) - params
        new_loss, new_grad = compute_loss_and_grad(params + step)
        if new_loss < loss:
            step_size = (
                step @ step / max(step @ (new_grad - grad), l2_penalty * step @ step)
            )
            params, loss, grad = params + step, new_loss, new_grad
        elif np.allclose(step, 0):
            break
        else:
            step_size /= 2
    return params[:-1], float(params[-1])
