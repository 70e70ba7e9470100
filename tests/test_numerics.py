"""Tests for summary statistics and solvers on small problems with duplicates, ties and p > n."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_allclose

from cohortcast.errors import FitError
from cohortcast.numerics import joint_lasso, lasso, solvers
from cohortcast.numerics.standardized import StandardizedProblem
from cohortcast.numerics.summaries import MarginalMoments, Moments, SummaryAccumulator
from tests.support import brute_force as plain

given_problem_params = given(
    st.integers(0, 2**32),
    st.integers(2, 40),
    st.integers(3, 60),
    st.sampled_from([2, 3, 1000]),
)
property_test_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


def make_ill_conditioned_problem(seed, n_rows, n_features, n_values):
    rng = np.random.default_rng(seed)
    x = rng.integers(0, n_values, (n_rows, n_features)).astype(float)
    x = np.column_stack([x, -x[:, 0], x[:, 1] + x[:, 2], np.full(n_rows, 0.1)])
    y = x[:, :2] + rng.integers(0, n_values, (n_rows, 2))
    problem = StandardizedProblem(
        Moments.of(np.hstack([x, y]), 2), np.arange(x.shape[1])
    )
    return x, y, problem, x.shape[1] + np.arange(2)


def assert_kkt_conditions(x, y, paths, penalties):
    """Assert the KKT optimality conditions, with the labels penalised as one group."""
    z = plain.standardize(x)[1]
    tolerance = 1e-7 * penalties[0] + 1e-13
    for coefs, penalty in zip(paths.transpose(1, 2, 0), penalties):
        gradient = z.T @ (plain.centre_columns(y) - z @ coefs) / len(y)
        norms = np.linalg.norm(coefs, axis=1)
        assert np.all(np.linalg.norm(gradient, axis=1) <= penalty + tolerance)
        active = norms > 0
        assert_allclose(
            gradient[active],
            penalty * coefs[active] / norms[active, None],
            0,
            tolerance,
        )


@property_test_settings
@given_problem_params
def test_lasso_is_optimal(seed, n_rows, n_features, n_values):
    x, y, problem, labels = make_ill_conditioned_problem(
        seed, n_rows, n_features, n_values
    )
    penalties = np.append(plain.derived_grid(x, y[:, 0])[::3] * 1.1, 0.0)
    assert_kkt_conditions(
        x, y[:, :1], solvers.lasso(problem, labels[:1], penalties), penalties
    )


@pytest.mark.parametrize("seed", range(40))
def test_lasso_is_optimal_with_small_working_sets(monkeypatch, seed):
    monkeypatch.setattr(lasso, "MIN_CANDIDATES", 2)
    x, y, problem, labels = make_ill_conditioned_problem(
        seed, 5 + seed, 300, [2, 1000][seed % 2]
    )
    penalties = plain.derived_grid(x, y[:, 0])[0] * np.logspace(0, -5, 2 + seed)
    assert_kkt_conditions(
        x, y[:, :1], solvers.lasso(problem, labels[:1], penalties), penalties
    )


@pytest.mark.parametrize("seed", range(10))
def test_lasso_selects_first_of_duplicate_features(seed):
    x, y, _, _ = make_ill_conditioned_problem(0, 20, 400, 1000)
    rows = np.random.default_rng(seed).permutation(np.hstack([x, 7 - x / 3, y]))
    problem = StandardizedProblem(Moments.of(rows, 2), np.arange(2 * x.shape[1]))
    paths = solvers.lasso(problem, np.array([-1]), plain.derived_grid(x, y[:, 1]))
    assert problem.columns[paths.any(axis=(0, 1))].max() < x.shape[1]


@property_test_settings
@given_problem_params
def test_joint_lasso_is_optimal(seed, n_rows, n_features, n_values):
    x, y, problem, labels = make_ill_conditioned_problem(
        seed, n_rows, n_features, n_values
    )
    penalties = plain.derived_grid(x, y)[::11]
    assert_kkt_conditions(
        x, y, solvers.joint_lasso(problem, labels, penalties), penalties
    )


@property_test_settings
@given_problem_params
def test_ridge_and_least_squares_match_direct_solutions(
    seed, n_rows, n_features, n_values
):
    x, y, problem, labels = make_ill_conditioned_problem(
        seed, n_rows, n_features, n_values
    )
    for family, solver in (("ridge", solvers.ridge), ("ols", solvers.least_squares)):
        actual = (
            np.nan_to_num(solver(problem, labels[:1], np.array([0.5]))) / problem.scale
        )
        expected = plain.fit(x, y[:, 0], [0.5], family).coefs[0, problem.columns, 0]
        assert_allclose(actual[0, 0], expected, 1e-6, 1e-6)


@pytest.mark.parametrize("shape", [(60, 900), (150, 40)])
@pytest.mark.parametrize("flaw", ["near_copies", "wild_row"])
def test_lasso_solvers_handle_ill_conditioned_features(shape, flaw):
    rng = np.random.default_rng(5)
    x = rng.normal(size=shape)
    y = x[:, :2] + rng.normal(size=(len(x), 2))
    if flaw == "near_copies":
        x[:, 1::2] = x[:, ::2] + 1e-4 * x[:, 1::2]
    else:
        x[0] *= 1e4
    problem = StandardizedProblem(
        Moments.of(np.hstack([x, y]), 2), np.arange(x.shape[1])
    )
    labels = x.shape[1] + np.arange(2)
    penalties = np.logspace(1, -3, 40)
    assert_kkt_conditions(
        x, y[:, :1], solvers.lasso(problem, labels[:1], penalties), penalties
    )
    assert_kkt_conditions(
        x, y, solvers.joint_lasso(problem, labels, penalties), penalties
    )


@pytest.mark.parametrize("scale", [1, 1e4, 1e6])
def test_small_penalty_converges_at_any_label_scale(scale):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(2_000, 104))
    y = scale * (x[:, :2] + rng.normal(size=(len(x), 2)))
    x[:, 1::2] = x[:, ::2] + 1e-4 * x[:, 1::2]
    problem = StandardizedProblem(Moments.of(np.hstack([x, y]), 2), np.arange(104))
    z = plain.standardize(x)[1]
    penalty = plain.FIXED_GRID[-1]
    for solver in (solvers.lasso, solvers.joint_lasso):
        coefs = solver(problem, np.array([104]), plain.FIXED_GRID)[0, -1]
        gradient = z.T @ (plain.centre_columns(y[:, 0]) - z @ coefs) / len(x)
        # At the largest scale the coefficients sum to over 1e10, so rounding affects the gradient.
        abs_tol = min(1e-14 * np.abs(coefs).sum(), 0.1 * penalty)
        assert np.abs(gradient).max() == pytest.approx(penalty, rel=1e-4, abs=abs_tol)


@pytest.mark.parametrize("shape", [(40, 400), (60, 30)])
def test_warm_start_matches_full_path(shape):
    x, y, problem, labels = make_ill_conditioned_problem(4, *shape, 1000)
    penalties = plain.derived_grid(x, y[:, 0])
    full_path = solvers.lasso(problem, labels[:1], penalties)
    resumed_path = solvers.lasso(
        problem, labels[:1], penalties[60:], np.sign(full_path[0, 59])
    )
    assert_allclose(resumed_path, full_path[:, 60:], atol=1e-7)


def test_non_convergence_raises_fit_error(monkeypatch):
    _, _, problem, labels = make_ill_conditioned_problem(1, 30, 10, 1000)
    monkeypatch.setattr(joint_lasso, "MAX_STEPS", 2)
    monkeypatch.setattr(lasso, "DEPENDENT", 0.99)
    for solver in (solvers.lasso, solvers.joint_lasso):
        with pytest.raises(FitError, match="did not converge"):
            solver(problem, labels, np.array([0.01]))


@property_test_settings
@given(
    st.lists(st.integers(1, 15), min_size=1, max_size=8),
    st.sampled_from([Moments, MarginalMoments]),
)
def test_merged_summaries_match_full_dataset(batch_sizes, summary_cls):
    rows = np.random.default_rng(0).normal(size=(sum(batch_sizes), 8))
    rows[:, 0], rows[:, 1] = 0.1, rows[:, 1] + 1e12
    acc = SummaryAccumulator()
    for batch in np.split(rows, np.cumsum(batch_sizes)[:-1]):
        acc.add(
            summary_cls.from_bytes(len(batch), summary_cls.of(batch, 2).to_bytes(), 8)
        )
    total = acc.total()
    expected = plain.centre_columns(rows).T @ plain.centre_columns(rows)
    assert total.count == len(rows) and total.matrix.size <= 64
    assert total.squares[0] == 0 and total.mean[0] == 0.1
    assert_allclose(total.squares, expected.diagonal(), 1e-12)
    marginals = total if summary_cls is MarginalMoments else total.margins(2)
    assert_allclose(marginals.matrix[1:], expected[6:], atol=1e-12)
