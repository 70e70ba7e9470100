"""A split's moments, expressed as a regression problem on unit-variance features."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from cohortcast.errors import FitError
from cohortcast.numerics.summaries import Moments

# A feature is collinear with others if they leave less than this fraction of its variance unexplained.
DEPENDENT = 1e-11


def gradient_tolerance(
    penalties: np.ndarray, max_slope: float, coef_norms: np.ndarray
) -> np.ndarray:
    """Return the gradient optimality tolerance used by every lasso solver at every step.

    The tolerance is a small fraction of the requested penalty and of ``max_slope``, plus an
    allowance for rounding error in a sum over coefficients with norms ``coef_norms``.
    """
    return (
        np.minimum(1e-5 * penalties, 1e-9 * max_slope)
        + 4e-12 * max_slope
        + 1e-14 * coef_norms
    )


class StandardizedProblem:
    """A regression on the non-constant ``candidates``, indexed by their position in ``columns``."""

    def __init__(self, moments: Moments, candidates: np.ndarray) -> None:
        if not np.isfinite(moments.squares[candidates]).all():
            raise FitError(
                "a feature has values whose squares are too large for a double"
            )
        self.moments = moments
        self.columns = candidates[moments.squares[candidates] > 0]
        self.scale = np.sqrt(moments.squares[self.columns] / moments.count)
        self.max_rank = min(len(self.columns), moments.count - 1)

    def slopes(self, label_indices: np.ndarray) -> np.ndarray:
        """Return the covariance of the moment columns at ``label_indices`` with every feature."""
        products = self.moments.products(label_indices).take(self.columns, axis=1)
        return products / (self.moments.count * self.scale)

    def correlations(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return a block of the correlation matrix. The full matrix is shared and read-only."""
        if self.moments.is_factored:
            return self._matrix[rows] @ self._matrix[columns].T
        if np.array_equal(rows, np.arange(len(self.columns))) and np.array_equal(
            rows, columns
        ):
            return self._matrix
        return self._matrix[rows].take(columns, axis=1)

    def explained(self, features: np.ndarray, coefs: np.ndarray) -> np.ndarray:
        """Return the fit's covariance with every feature, per row of ``coefs`` on ``features``."""
        if self.moments.is_factored:
            return (self._matrix @ (coefs @ self._matrix[features]).T).T
        dense_coefs = np.zeros((len(coefs), len(self.columns)))
        dense_coefs[:, features] = coefs
        return dense_coefs @ self._matrix

    @cached_property
    def spectrum(self) -> tuple[np.ndarray, np.ndarray]:
        """The non-zero eigenvalues of the correlation matrix, and their eigenvectors as columns."""
        if self.moments.is_factored:
            eigenvectors, singular_values, _ = np.linalg.svd(
                self._matrix, full_matrices=False
            )
            eigenvalues = singular_values**2
        else:
            eigenvalues, eigenvectors = np.linalg.eigh(self._matrix)
        is_nonzero = eigenvalues > 1e-15 * eigenvalues.max(initial=0.0)
        return eigenvalues[is_nonzero], eigenvectors[:, is_nonzero]

    @cached_property
    def _matrix(self) -> np.ndarray:
        """The correlation matrix or, for factored moments, its factor with one row per feature."""
        norms = np.sqrt(self.moments.squares[self.columns])
        if self.moments.is_factored:
            scaled = self.moments.matrix.T[self.columns]
        else:
            scaled = self.moments.matrix[np.ix_(self.columns, self.columns)]
            scaled /= norms
        scaled /= norms[:, None]
        scaled.flags.writeable = False
        return scaled
