"""Model specifications: the model family, penalty grid and candidate features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from cohortcast.errors import InputError
from cohortcast.numerics.solvers import (
    joint_lasso,
    lasso,
    least_squares,
    mean_only,
    ridge,
)

SOLVERS = {
    "mean": mean_only,
    "ols": least_squares,
    "ridge": ridge,
    "lasso": lasso,
    "joint": joint_lasso,
}
GRID_SIZE = 100
# Min-to-max penalty ratio of a derived grid. The second applies when features outnumber rows.
GRID_END, GRID_END_WHEN_WIDE = 1e-4, 1e-2
# Ridge never sets a coefficient to 0, so its grid starts at this multiple of the lasso's.
RIDGE_PENALTY_MULTIPLIER = 1_000


@dataclass(frozen=True)
class FixedGrid:
    """An explicit penalty grid, in descending order."""

    values: tuple[float, ...]

    def __post_init__(self) -> None:
        if not (self.values and np.all(np.diff([*self.values, 0.0]) <= 0)):
            raise InputError(
                "penalties must be given in falling order and not be negative"
            )

    @classmethod
    def between(
        cls, max_penalty: float, min_penalty: float, size: int = GRID_SIZE
    ) -> FixedGrid:
        """Create a grid of ``size`` log-spaced penalties between two bounds."""
        if not max_penalty >= min_penalty > 0:
            raise InputError("grid bounds must be above 0, the larger one first")
        return cls(
            tuple(
                np.logspace(np.log10(max_penalty), np.log10(min_penalty), size).tolist()
            )
        )

    def penalties(
        self, family: str, slopes: np.ndarray, n_rows: int, n_terms: int
    ) -> np.ndarray:
        """Return the configured penalties, which do not depend on the data."""
        return np.array(self.values, dtype=float)


@dataclass(frozen=True)
class DerivedGrid:
    """A grid relative to the smallest penalty at which the full-data lasso selects no features.

    ``shares`` are fractions of that penalty, by default ``size`` log-spaced values from 1 down.
    """

    size: int = GRID_SIZE
    shares: tuple[float, ...] | None = None

    def penalties(
        self, family: str, slopes: np.ndarray, n_rows: int, n_terms: int
    ) -> np.ndarray:
        """Compute the grid from ``slopes``, of shape (jointly fitted targets, features)."""
        max_penalty = np.linalg.norm(slopes, axis=0).max(initial=0.0)
        if family == "ridge":
            max_penalty *= RIDGE_PENALTY_MULTIPLIER
        min_ratio = GRID_END_WHEN_WIDE if n_rows < n_terms else GRID_END
        return max_penalty * np.asarray(
            self.shares or min_ratio ** np.linspace(0, 1, self.size)
        )


NO_PENALTY = FixedGrid((0.0,))


@dataclass(frozen=True)
class Recipe:
    """Specification of a model to fit for every target.

    Let ``sd`` and ``sy`` be the population standard deviations of a feature and the target over
    the training rows. Every family minimises half the MSE, with an unpenalised intercept, plus:

    - ``lasso``: penalty * sum(abs(coef) * sd)
    - ``ridge``: penalty * sum((coef * sd)^2) / (2 * sy)
    - ``joint``: penalty * sum(sd * norm of the feature's coefficients over all targets)
    - ``ols`` and ``mean``: no penalty; ``mean`` is intercept-only

    ``candidates`` restricts the features by position: one list for all fits, or a list for each
    ``(split, target)``.
    """

    family: str = "lasso"
    grid: FixedGrid | DerivedGrid = DerivedGrid()
    candidates: Sequence[int] | Mapping[tuple[int, str], Sequence[int]] | None = None

    def __post_init__(self) -> None:
        if self.family not in SOLVERS:
            raise InputError(
                f"unknown model family {self.family}; use {', '.join(SOLVERS)}"
            )
        if self.family in ("mean", "ols"):
            object.__setattr__(self, "grid", NO_PENALTY)

    def listed(self, coefs: np.ndarray) -> np.ndarray:
        """Return a mask of the coefficients to report: non-NaN for OLS, non-zero otherwise."""
        return ~np.isnan(coefs) if self.family == "ols" else coefs != 0

    def groups(self, targets: Sequence[int]) -> list[list[int]]:
        """Group target indices for fitting: all together for ``joint``, otherwise one per group."""
        return (
            [list(targets)]
            if self.family == "joint"
            else [[index] for index in targets]
        )

    def allowed(self, columns: np.ndarray, split: int, target: str) -> np.ndarray:
        """Return indices into ``columns`` of the candidate features for one split and target."""
        if self.candidates is None:
            return np.arange(len(columns))
        candidates = self.candidates
        if isinstance(candidates, Mapping):
            candidates = candidates.get((split, target), [])
        return np.flatnonzero(np.isin(columns, candidates))

    def needed(self, columns: np.ndarray, targets: Sequence[str]) -> np.ndarray:
        """Return the subset of ``columns`` that are candidates in any fit for ``targets``."""
        if self.family == "mean":
            return columns[:0]
        if self.candidates is None:
            return columns
        candidates = self.candidates
        if isinstance(candidates, Mapping):
            candidates = [
                p
                for (_, name), positions in candidates.items()
                if name in targets
                for p in positions
            ]
        return columns[np.isin(columns, candidates)]
