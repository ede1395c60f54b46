"""Logistic regression on a bounded sample with a few dozen features."""

import numpy as np

MAX_ITERATIONS = 100
TOLERANCE = 1e-9


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic_regression(
    rows: np.ndarray, ridge: float, counts: np.ndarray | int = 1
) -> np.ndarray:
    """Return the weights w that minimise sum(log(1 + exp(-row @ w))) + ridge / 2 * |w|^2.

    Each row is a feature vector signed by its label, or a pairwise difference (winner minus loser),
    and is weighted by `counts`. Uses Newton's method with backtracking line search. Returns zero
    weights if there are no rows.
    """

    def loss(candidate: np.ndarray) -> float:
        log_loss = (counts * np.logaddexp(0, -rows @ candidate)).sum()
        return log_loss + ridge / 2 * candidate @ candidate

    weights = np.zeros(rows.shape[1])
    for _ in range(MAX_ITERATIONS):
        residuals = sigmoid(-rows @ weights)
        gradient = ridge * weights - rows.T @ (counts * residuals)
        hessian = (
            ridge * np.eye(len(weights))
            + (rows.T * (counts * residuals * (1 - residuals))) @ rows
        )
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < TOLERANCE:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights
