"""Penalised least squares solvers on merged moments, with cost independent of the row count.

Every solver takes the standardised problem, the label indices in the moments and a decreasing
sequence of penalties. It returns coefficients indexed ``[label, penalty, feature]``.
"""

from __future__ import annotations

import numpy as np

from cohortcast.errors import FitError
from cohortcast.numerics.joint_lasso import joint_path
from cohortcast.numerics.lasso import lasso_path
from cohortcast.numerics.standardized import DEPENDENT, StandardizedProblem


def mean_only(
    problem: StandardizedProblem, labels: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Return all-zero coefficients, giving an intercept-only model that predicts the mean."""
    return np.zeros((len(labels), len(penalties), len(problem.columns)))


def least_squares(
    problem: StandardizedProblem, labels: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Fit ordinary least squares. Features collinear with earlier ones get NaN coefficients."""
    features = np.arange(len(problem.columns))
    correlations = problem.correlations(features, features)
    independent = independent_features(correlations, problem.max_rank)
    coefs = np.full((len(labels), len(penalties), len(correlations)), np.nan)
    solution = np.linalg.solve(
        correlations[independent][:, independent],
        problem.slopes(labels)[:, independent].T,
    )
    coefs[:, :, independent] = solution.T[:, None]
    return coefs


def independent_features(correlations: np.ndarray, max_rank: int) -> list[int]:
    """Return, in order, the indices of features that are linearly independent of earlier ones."""
    cholesky = np.zeros((min(max_rank, len(correlations)), len(correlations)))
    independent = []
    for feature, row in enumerate(correlations):
        residual = (
            row - cholesky[: len(independent), feature] @ cholesky[: len(independent)]
        )
        if residual[feature] > DEPENDENT and len(independent) < max_rank:
            cholesky[len(independent)] = residual / np.sqrt(residual[feature])
            independent.append(feature)
    return independent


def ridge(
    problem: StandardizedProblem, labels: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Fit ridge regression, dividing each penalty by the label's standard deviation."""
    eigvals, eigvecs = problem.spectrum
    label_stds = np.sqrt(problem.moments.squares[labels] / problem.moments.count)
    coefs = mean_only(problem, labels, penalties)
    for path, slopes, label_std in zip(coefs, problem.slopes(labels), label_stds):
        if label_std > 0:
            path[:] = (
                slopes @ eigvecs / (eigvals + penalties[:, None] / label_std)
            ) @ eigvecs.T
    return coefs


def lasso(
    problem: StandardizedProblem,
    labels: np.ndarray,
    penalties: np.ndarray,
    signs: np.ndarray | None = None,
) -> np.ndarray:
    """Fit a separate lasso per label. For a single label, ``signs`` can provide a warm start."""

    def fit_path(slopes: np.ndarray) -> np.ndarray:
        try:
            return lasso_path(problem, slopes, penalties, signs)
        except FitError:
            # Nearly identical features cause precision loss; fall back to the slower, stable solver.
            return joint_path(problem, slopes[None], penalties)[0]

    return np.array([fit_path(slopes) for slopes in problem.slopes(labels)])


def joint_lasso(
    problem: StandardizedProblem, labels: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Fit a single multi-task lasso across all labels."""
    return joint_path(problem, problem.slopes(labels), penalties)
