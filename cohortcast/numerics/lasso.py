"""Exact lasso regularisation path for a single label.

The path is piecewise linear in the penalty, so it can be followed from knot to knot (Osborne,
Presnell and Turlach, 2000). When features far outnumber rows, this is done on a working set: the
active features and those closest to entering. Each segment is then checked against the KKT
conditions for all features, and accepted up to the first violation outside the working set.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from cohortcast.errors import FitError
from cohortcast.numerics.standardized import (
    DEPENDENT,
    StandardizedProblem,
    gradient_tolerance,
)

# Gradients below this fraction of the penalty at which the first feature enters are treated as 0.
NOISE_TOLERANCE = 1e-12
# Knots this close are tied and the earlier feature goes first. This makes the choice between
# identical features deterministic regardless of row order.
TIE_TOLERANCE = 1e-11
# Inactive features added to a working set: the minimum number, and the number per knot.
MIN_CANDIDATES = 256
CANDIDATES_PER_KNOT = 3
ROWS_PER_BATCH = 32


class _WarmStart(NamedTuple):
    """State to resume from: active features, signs, inverse Gram matrix and unpenalised fit."""

    features: np.ndarray = np.zeros(0, int)
    signs: np.ndarray = np.zeros(0)
    inverse: np.ndarray = np.zeros((0, 0))
    unpenalised: np.ndarray = np.zeros(0)


def lasso_path(
    problem: StandardizedProblem,
    slopes: np.ndarray,
    penalties: np.ndarray,
    signs: np.ndarray | None = None,
) -> np.ndarray:
    """Compute coefficients at each of the decreasing ``penalties`` from one label's ``slopes``.

    Pass the coefficient ``signs`` at a larger penalty to warm-start the path from there.
    """
    path = np.zeros((len(penalties), len(slopes)))
    max_penalty = np.abs(slopes).max(initial=0.0)
    n_solved = np.count_nonzero(penalties >= max_penalty)
    default_candidates = max(MIN_CANDIDATES, problem.max_rank // 3)
    knot_limit = default_candidates / CANDIDATES_PER_KNOT
    if len(slopes) <= 3 * max(default_candidates, problem.max_rank):
        default_candidates = len(slopes)
        knot_limit = np.inf
    start = _WarmStart()
    priority = np.abs(slopes)
    n_candidates = default_candidates
    if signs is not None and len(active := np.flatnonzero(signs)):
        gram = problem.correlations(active, active)
        inverse = np.linalg.inv(gram)
        unpenalised = np.linalg.solve(gram, slopes[active])
        start = _WarmStart(
            active, signs[active], (inverse + inverse.T) / 2, unpenalised
        )
        initial_coefs = unpenalised - penalties[0] * inverse @ signs[active]
        priority = np.abs(slopes - problem.explained(active, initial_coefs[None])[0])
    while n_solved < len(penalties):
        priority[start.features] = np.inf
        candidates = np.argsort(-priority)[len(start.features) :][:n_candidates]
        working_set = np.concatenate([start.features, np.sort(candidates)])
        segment = _PathSegment(problem, working_set, slopes[working_set], start)
        coefs = segment.follow(
            penalties[n_solved:], knot_limit, NOISE_TOLERANCE * max_penalty
        )

        gradients = slopes - problem.explained(working_set, coefs)
        bounds = (
            penalties[n_solved : n_solved + len(coefs), None]
            + NOISE_TOLERANCE * max_penalty
        )
        error = np.abs(gradients[:, working_set] - bounds * np.sign(coefs)) - bounds * (
            coefs == 0
        )
        l1_norms = np.abs(coefs).sum(axis=1, keepdims=True)
        if not np.all(error <= gradient_tolerance(bounds, max_penalty, l1_norms)):
            raise FitError(
                f"the lasso lost its precision below penalty {penalties[n_solved]:g}"
            )
        kkt_ratios = np.abs(gradients) / bounds
        n_valid = np.cumprod(
            (np.delete(kkt_ratios, working_set, axis=1) <= 1).all(axis=1)
        ).sum()
        priority = kkt_ratios[max(0, n_valid - 1) : n_valid + 1].max(axis=0)
        path[n_solved : n_solved + n_valid, working_set] = coefs[:n_valid]
        n_solved = n_solved + n_valid
        n_candidates = default_candidates if n_valid else 2 * n_candidates
        if n_valid and n_solved < len(penalties):
            start = segment.model_at(
                n_valid - 1, path[n_solved - 1], gradients[n_valid - 1]
            )
    return path


class _PathSegment:
    """The path restricted to ``working_set``, which lists the active features of ``start`` first.

    Between knots, ``level - penalty * rate`` is the coefficient of an active feature and the
    gradient of an inactive one. At a knot, where a coefficient reaches 0 or a gradient reaches the
    penalty, the sweep operator pivots the correlation matrix on that feature. Each sweep is a
    rank-one update that is recorded and applied lazily, only to the rows that later knots need.
    """

    def __init__(
        self,
        problem: StandardizedProblem,
        working_set: np.ndarray,
        slopes: np.ndarray,
        start: _WarmStart,
    ) -> None:
        _, signs, inverse, unpenalised = start
        n_active, rate = len(signs), inverse @ signs
        self.near = working_set
        self.inverse = inverse
        self.max_rank = problem.max_rank
        self.outer_rows = problem.correlations(working_set[n_active:], working_set)
        cross_block, inactive_block = np.hsplit(self.outer_rows, [n_active])
        self.level = np.concatenate(
            [unpenalised, slopes[n_active:] - cross_block @ unpenalised]
        )
        self.rate = np.concatenate([rate, -cross_block @ rate])
        self.signs = np.concatenate([signs, np.zeros(len(cross_block))])
        if n_active:
            regression_coefs = cross_block @ inverse
            inactive_block -= regression_coefs @ cross_block.T
            cross_block[:] = regression_coefs
        capacity = 2 * min(len(working_set), problem.max_rank)
        self.sweeps = np.empty((capacity, len(working_set)))
        self.pivots = np.empty(capacity)
        self.n_sweeps = 0
        self.prepared: dict[int, tuple[np.ndarray, int]] = {}
        self.reached: list[tuple[int, np.ndarray]] = []

    def follow(
        self, penalties: np.ndarray, knot_limit: float, tolerance: float
    ) -> np.ndarray:
        """Compute coefficients at ``penalties``, stopping at the first past ``knot_limit`` knots."""
        coefs = []
        for _ in range(100 * len(self.near)):
            direction = np.sign(self.level)
            magnitude = np.abs(self.level)
            is_inactive = self.signs == 0
            magnitude *= (direction != self.signs) & (magnitude > tolerance)
            knots = magnitude / np.maximum(
                is_inactive + direction * self.rate, NOISE_TOLERANCE
            )
            feature = int((knots >= knots.max() * (1 - TIE_TOLERANCE)).argmax())
            while penalties[len(coefs)] >= knots[feature]:
                values = self.level - penalties[len(coefs)] * self.rate
                coefs.append(np.where(values * self.signs > tolerance, values, 0.0))
                self.reached.append((self.n_sweeps, self.signs.copy()))
                if len(coefs) == len(penalties) or self.n_sweeps >= knot_limit:
                    return np.array(coefs)
            sign = direction[feature] if is_inactive[feature] else 0.0
            self._pass_knot(feature, sign, self._current_row(feature, knots))
        raise FitError(
            f"the lasso did not converge at penalty {penalties[len(coefs)]:g}"
        )

    def model_at(
        self, index: int, coefs: np.ndarray, gradient: np.ndarray
    ) -> _WarmStart:
        """Build a warm start at a solved penalty from the coefficients and gradient of all features."""
        n_sweeps, signs = self.reached[index]
        active = np.flatnonzero(signs)
        n_initial = len(self.inverse)
        sweeps = self.sweeps[:n_sweeps].take(active, axis=1)
        inverse = (sweeps.T / self.pivots[:n_sweeps]) @ sweeps
        inverse -= self._starting_rows(active).take(active, axis=1)
        inverse.flat[:: len(active) + 1] += 2 * (active >= n_initial)
        # Symmetrise, or floating-point asymmetry would grow with every segment.
        features = self.near[active]
        inverse = (inverse + inverse.T) / 2
        return _WarmStart(
            features,
            signs[active],
            inverse,
            coefs[features] + inverse @ gradient[features],
        )

    def _pass_knot(self, feature: int, sign: float, row: np.ndarray) -> None:
        """Add ``feature`` to the active set with ``sign``, or remove it if ``sign`` is 0."""
        n_sweeps = self.n_sweeps
        sweep_sign = 1 if sign else -1
        # Storing a sweep as an outer product leaves its own diagonal entry off by 2.
        pivot = row[feature] + 2 * (int(feature < len(self.inverse)) - int(not sign))
        if sign and (
            pivot < DEPENDENT or np.count_nonzero(self.signs != 0) == self.max_rank
        ):
            self.level[feature] = 0.0
            return
        level_step = self.level[feature] / pivot
        rate_step = (self.rate[feature] + sign) / pivot
        self.level -= level_step * row
        self.rate -= rate_step * row
        self.level[feature] = sweep_sign * level_step
        self.rate[feature] = sweep_sign * rate_step - self.signs[feature]
        self.signs[feature], row[feature] = sign, pivot - sweep_sign
        if n_sweeps == len(self.pivots):
            self.sweeps, self.pivots = np.tile(self.sweeps, (2, 1)), np.tile(
                self.pivots, 2
            )
        self.sweeps[n_sweeps], self.pivots[n_sweeps], self.n_sweeps = (
            row,
            pivot,
            n_sweeps + 1,
        )

    def _starting_rows(self, features: np.ndarray) -> np.ndarray:
        """Return the matrix rows for the sorted ``features`` as of the start of the segment."""
        active, inactive = np.split(
            features, [np.searchsorted(features, len(self.inverse))]
        )
        active_rows = np.hstack([-self.inverse[active], self.outer_rows[:, active].T])
        return np.vstack([active_rows, self.outer_rows[inactive - len(self.inverse)]])

    def _current_row(self, feature: int, priority: np.ndarray) -> np.ndarray:
        """Return one swept row. A cache miss precomputes the top-priority rows in one matmul."""
        if feature not in self.prepared:
            priority[list(self.prepared)], priority[feature] = -1.0, np.inf
            batch = np.sort(np.argsort(priority)[-ROWS_PER_BATCH:])
            rows = self._starting_rows(batch) - self._change_since(0, batch)
            self.prepared.update(
                (f, (row, self.n_sweeps)) for f, row in zip(batch.tolist(), rows)
            )
        row, cached_at = self.prepared.pop(feature)
        return row - self._change_since(cached_at, feature)

    def _change_since(self, start: int, features: np.ndarray | int) -> np.ndarray:
        sweeps = self.sweeps[start : self.n_sweeps]
        return (sweeps[:, features].T / self.pivots[start : self.n_sweeps]) @ sweeps
