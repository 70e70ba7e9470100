"""Regularisation path of the multi-task lasso, which selects a feature for all labels or none.

The solution is a ridge fit with per-feature ``weights``: each is the inverse of that feature's
ridge penalty, or 0 if it is not selected (Bach et al., 2012). The weights minimise a smooth convex
function, so Newton's method converges in a few steps however correlated the features are.
"""

from __future__ import annotations

import numpy as np

from cohortcast.errors import FitError
from cohortcast.numerics.standardized import (
    DEPENDENT,
    StandardizedProblem,
    gradient_tolerance,
)

MAX_STEPS, MAX_HALVINGS = 1_000, 30
# Each step adds only the worst KKT violators to keep the subproblem small, until none remain.
NEW_FEATURES_PER_STEP = 32


def joint_path(
    problem: StandardizedProblem, slopes: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Return coefficients indexed [label, penalty, feature]; ``slopes`` has one row per label."""
    path = np.zeros((len(slopes), len(penalties), slopes.shape[1]))
    max_penalty = np.linalg.norm(slopes, axis=0).max(initial=0.0)
    weights = np.zeros(slopes.shape[1])
    gradient = slopes
    for index in np.flatnonzero(penalties < max_penalty):
        penalty = penalties[index]
        for _ in range(MAX_STEPS):
            violation = np.linalg.norm(gradient, axis=0) - penalty
            error = np.where(weights, np.abs(violation), violation).max()
            if error <= gradient_tolerance(
                penalty, max_penalty, weights @ (violation + penalty)
            ):
                break
            candidates = np.argsort(
                np.where(weights, np.inf, -violation), kind="stable"
            )[:NEW_FEATURES_PER_STEP]
            active = np.union1d(
                np.flatnonzero(weights), candidates[violation[candidates] > 0]
            )
            gram = problem.correlations(active, active)
            weights[active], active_gradient = _newton_step(
                gram, slopes[:, active], penalty, weights[active]
            )
            gradient = slopes - problem.explained(
                active, active_gradient * weights[active]
            )
            gradient[:, active] = active_gradient
        else:
            raise FitError(f"the joint lasso did not converge at penalty {penalty:g}")
        path[:, index] = gradient * weights
    return path


def _newton_step(
    correlations: np.ndarray, slopes: np.ndarray, penalty: float, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the updated weights and the squared-error gradient at their ridge fit."""

    def build_system(trial_weights: np.ndarray) -> np.ndarray:
        return np.eye(len(trial_weights)) + correlations * trial_weights

    solution = np.linalg.solve(
        build_system(weights), np.hstack([slopes.T, correlations])
    )
    gradient, coupling = np.hsplit(solution, [len(slopes)])
    steepest_descent = (np.square(gradient).sum(axis=1) - penalty**2) / 2
    delta = _nonnegative_step(
        coupling * (gradient @ gradient.T), steepest_descent, weights
    )
    for _ in range(MAX_HALVINGS):
        new_weights = weights + delta
        new_gradient = np.linalg.solve(build_system(new_weights), slopes.T)
        # Twice the change in the objective, written to avoid catastrophic cancellation.
        if delta @ (penalty**2 - (gradient * new_gradient).sum(axis=1)) <= 0:
            break
        delta /= 2
    return new_weights, new_gradient.T


def _nonnegative_step(
    hessian: np.ndarray, steepest_descent: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Compute a descent step on a quadratic from ``start``, fixing coordinates once they reach 0."""
    hessian = hessian + np.diag(DEPENDENT * hessian.diagonal())
    delta = np.zeros(len(start))
    free = np.arange(len(start))
    while True:
        step = np.linalg.solve(
            hessian[free][:, free], (steepest_descent - hessian @ delta)[free]
        )
        slack = (start + delta)[free]
        step_limits = np.divide(
            slack, -step, out=np.ones(len(step)), where=slack + step < 0
        )
        delta[free] += step_limits.min(initial=1.0) * step
        if not (step_limits < 1).any():
            return delta
        at_bound = free[step_limits == step_limits.min()]
        free = free[step_limits > step_limits.min()]
        delta[at_bound] = -start[at_bound]
