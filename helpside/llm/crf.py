"""A binary linear-chain conditional random field (CRF), vectorized across sequences.

See Lafferty, McCallum and Pereira, "Conditional random fields" (2001). A labelling's score sums the
weighted features of items labelled 1, plus a ``coupling`` for each adjacent pair of equal labels.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_LBFGS_HISTORY_SIZE = 12
_MAX_ITERATIONS = 150
_TOLERANCE = 1e-5


class CrfParams(NamedTuple):
    """The feature weights and pairwise coupling of the CRF."""

    weights: np.ndarray
    coupling: float

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1. ``offsets`` delimit the sequences."""
        emissions = features @ self.weights
        forward, backward = forward_backward(emissions, self.coupling, offsets)
        return _sigmoid(forward + backward - emissions)


def forward_backward(
    emissions: np.ndarray, coupling: float, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's log odds of label 1 given its prefix, and given its suffix (inclusive)."""
    forward = emissions.copy()
    backward = emissions.copy()
    first, last = offsets[:-1], offsets[1:] - 1
    for step in range(1, np.diff(offsets).max(initial=0)):
        is_active = last - first >= step
        first, last = first[is_active], last[is_active]
        forward[first + step] += _message(forward[first + step - 1], coupling)
        backward[last - step] += _message(backward[last - step + 1], coupling)
    return forward, backward


def log_loss(
    params: CrfParams, features: np.ndarray, labels: np.ndarray, offsets: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the negative log likelihood and its gradient with respect to weights and coupling."""
    emissions = features @ params.weights
    forward, backward = forward_backward(emissions, params.coupling, offsets)
    last_idx = offsets[1:] - 1
    left_idx = np.delete(np.arange(len(labels)), last_idx)
    n_agreements = np.count_nonzero(labels[left_idx] == labels[left_idx + 1])

    alpha = forward[left_idx]
    beta = backward[left_idx + 1]
    log_partition = (
        np.logaddexp(params.coupling, alpha).sum()
        + np.logaddexp(0, forward[last_idx]).sum()
    )
    agreement_log_odds = (
        params.coupling + np.logaddexp(0, alpha + beta) - np.logaddexp(alpha, beta)
    )
    residuals = _sigmoid(forward + backward - emissions) - labels
    loss = log_partition - emissions @ labels - params.coupling * n_agreements
    return loss, np.append(
        residuals @ features, _sigmoid(agreement_log_odds).sum() - n_agreements
    )


def fit_crf(
    features: np.ndarray, labels: np.ndarray, offsets: np.ndarray, l2_penalty: float
) -> CrfParams:
    """Fit MAP parameters on non-empty sequences, under a zero-mean Gaussian prior."""

    def objective(theta: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = log_loss(
            CrfParams(theta[:-1], theta[-1]), features, labels, offsets
        )
        return loss + l2_penalty * (theta @ theta) / 2, gradient + l2_penalty * theta

    optimum = _minimize(objective, np.zeros(features.shape[1] + 1))
    return CrfParams(optimum[:-1], float(optimum[-1]))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _message(log_odds: np.ndarray, coupling: float) -> np.ndarray:
    return np.logaddexp(log_odds + coupling, 0) - np.logaddexp(log_odds, coupling)


def _minimize(objective: Callable, theta: np.ndarray) -> np.ndarray:
    """Minimize a strictly convex objective using L-BFGS with backtracking line search."""
    value, gradient = objective(theta)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(_MAX_ITERATIONS):
        step = -_times_inverse_hessian(gradient, history[-_LBFGS_HISTORY_SIZE:])
        if -(gradient @ step) <= _TOLERANCE * (1 + value):
            break
        while (trial := objective(theta + step))[0] > value + 1e-4 * (gradient @ step):
            step /= 2
        history.append((step, trial[1] - gradient))
        theta, (value, gradient) = theta + step, trial
    return theta


def _times_inverse_hessian(gradient: np.ndarray, history: list) -> np.ndarray:
    if not history:
        return gradient / max(1, np.linalg.norm(gradient))
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        result += step * (alphas.pop() - grad_diff @ result / (step @ grad_diff))
    return result
