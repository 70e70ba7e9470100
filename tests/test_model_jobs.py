"""Test the fitting and tuning jobs against brute-force reference fits on the raw rows."""

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from cohortcast.operators.scoring import INTERCEPT, LinearModel
from cohortcast.plans import tuning
from cohortcast.plans.stored_models import score_subjects
from cohortcast.plans.study import Study
from tests.support import brute_force as plain
from tests.support.comparing import to_indexed_pandas

# A typical score, one on a very small scale, and one that is constant in the synthetic study.
CHECKED_TARGETS = ["o1", "o16", "o18"]


@pytest.fixture(scope="module")
def training(odd_dir):
    return plain.training(odd_dir)


def assert_coefficients_match(coefs, x, fitted, lambda_idx=0):
    assert set(coefs.index) == {INTERCEPT, *x.columns}
    x_std = x.std(ddof=0)
    assert_allclose(
        coefs[x.columns].fillna(0) * x_std,
        fitted.coefs[lambda_idx, :, 0] * x_std,
        atol=1e-7,
    )
    prediction_at_mean = coefs[INTERCEPT] + coefs[x.columns].fillna(0) @ fitted.x_mean
    assert prediction_at_mean == pytest.approx(fitted.y_mean[0], rel=1e-8)


@pytest.mark.parametrize(
    ("job", "options"),
    [(tuning.lasso_cv, {}), (tuning.ridge_cv, {"family": "ridge", "derived": True})],
)
def test_cv_curves_match_reference(spark, any_dir, job, options):
    curves = to_indexed_pandas(job(spark, any_dir), "target", "lambda_idx")
    for target in CHECKED_TARGETS:
        expected = plain.tuned(any_dir, target, **options)
        assert_allclose(
            curves.loc[target].T, [expected.grid, expected.cvm, expected.cvsd], 1e-7
        )


def test_cv_curve_flags_min_and_1se_once_per_target(spark, odd_dir):
    curves = to_indexed_pandas(tuning.cv_curve(spark, odd_dir), "target", "lambda_idx")
    assert (curves.groupby("target")[["is_min", "is_1se"]].sum() == 1).all(axis=None)
    for target in CHECKED_TARGETS:
        curve = curves.loc[target]
        expected = plain.tuned(odd_dir, target, derived=True)
        assert_allclose(curve.cv_high - curve.cv_low, 2 * expected.cvsd, 1e-6)
        assert_allclose(curve.cv_rmse**2, expected.cvm, 1e-6)
        assert curve.is_min[expected.best] and curve.is_1se[expected.one_error_up]
    filtered = to_indexed_pandas(
        tuning.filter_rows(spark, odd_dir), "target", "lambda_idx"
    )
    assert filtered.index.equals(curves.index[curves.is_1se & ~curves.is_min])


def test_selected_penalties_and_total_cv_error(spark, odd_dir):
    choices = to_indexed_pandas(tuning.lambda_choice(spark, odd_dir), "target")
    for target in CHECKED_TARGETS:
        choice = choices.loc[target]
        expected = plain.tuned(odd_dir, target)
        for rule in ("min", "1se"):
            assert choice[f"idx_{rule}"] == expected.index(rule)
            assert choice[f"lambda_{rule}"] == pytest.approx(
                expected.grid[expected.index(rule)]
            )
            assert choice[f"rmse_{rule}"] ** 2 == pytest.approx(
                expected.cvm[expected.index(rule)]
            )
    assert_allclose(choices.total_cvm, choices.min_cvm.sum())
    for job, column in ((tuning.lambda_min, "idx_min"), (tuning.lambda_1se, "idx_1se")):
        assert to_indexed_pandas(job(spark, odd_dir), "target").lambda_idx.equals(
            choices[column]
        )
    assert_allclose(
        to_indexed_pandas(tuning.min_cv_error(spark, odd_dir), "target").min_cvm,
        choices.min_cvm,
    )
    assert_allclose(
        tuning.total_cv_error(spark, odd_dir).first(), [18, choices.min_cvm.sum()]
    )


def test_saved_models_score_without_refitting(spark, odd_dir, training, tmp_path):
    coefs = to_indexed_pandas(
        tuning.coefficients_at(spark, odd_dir, tmp_path), "target", "rule", "term"
    )
    models_df = spark.read.parquet(f"{tmp_path}/tables/models").where("rule = 'min'")
    study = Study(spark, odd_dir)
    x_untested = plain.load_untested_features(odd_dir)
    scores = to_indexed_pandas(
        score_subjects(
            study.pred, study.demo, LinearModel.from_table(models_df, CHECKED_TARGETS)
        ),
        "id",
    )
    for target in CHECKED_TARGETS:
        expected = plain.tuned(odd_dir, target)
        for rule in ("min", "1se"):
            assert_coefficients_match(
                coefs.coef[target, rule],
                training[0],
                expected.model,
                expected.index(rule),
            )
        assert_allclose(
            scores[target][x_untested.index], expected.predict(x_untested), 1e-7
        )


def test_coefficient_norms_and_errors_of_selected_models(spark, odd_dir, training):
    x, y = training
    l1 = to_indexed_pandas(
        tuning.coef_l1_norm(spark, odd_dir), "target", "rule"
    ).l1_norm
    l2 = to_indexed_pandas(
        tuning.coef_l2_penalty(spark, odd_dir), "target", "rule"
    ).l2_penalty
    rmse = to_indexed_pandas(
        tuning.cv_rmse(spark, odd_dir), "target", "lambda_idx"
    ).cv_rmse
    errors = to_indexed_pandas(tuning.mean_squared_error(spark, odd_dir), "target")
    for target in CHECKED_TARGETS:
        lasso = plain.tuned(odd_dir, target, derived=True)
        ridge = plain.tuned(odd_dir, target, family="ridge", derived=True)
        for rule in ("min", "1se"):
            assert_allclose(
                l1[target, rule], np.abs(lasso.model.coefs[lasso.index(rule)]).sum()
            )
            assert_allclose(
                l2[target, rule], (ridge.model.coefs[ridge.index(rule)] ** 2).sum()
            )
        assert_allclose(rmse[target] ** 2, ridge.cvm, 1e-6)
        residuals = y[target] - lasso.model.predict(x, lasso.one_error_up).ravel()
        assert_allclose(errors.loc[target], [len(x), np.mean(residuals**2)], 1e-6)


def test_out_of_fold_predictions(spark, odd_dir, training):
    x, y = training
    predictions = to_indexed_pandas(
        tuning.out_of_fold_predictions(spark, odd_dir), "target", "id"
    )
    assert len(predictions) == 18 * len(x)
    for target in CHECKED_TARGETS:
        target_rows = predictions.loc[target].loc[x.index]
        expected = plain.tuned(odd_dir, target)
        assert target_rows.fold.tolist() == plain.assign_folds(x.index).tolist()
        assert target_rows.actual.tolist() == y[target].tolist()
        assert_allclose(
            target_rows.predicted, expected.out_of_fold[expected.best, :, 0], 1e-7
        )


@pytest.mark.parametrize(
    ("job", "family", "power"),
    [(tuning.lasso_report, "lasso", 1), (tuning.ridge_report, "ridge", 2)],
)
def test_reports_ignore_missing_values_in_other_scores(
    spark, odd_dir, tmp_path, job, family, power
):
    x, y = plain.training(odd_dir, scores="o1")
    expected = plain.tune(x, y, family=family)
    report = job(spark, odd_dir, tmp_path).collect()
    assert sorted(row.rule for row in report) == ["1se", "min"]
    for rule, *metrics in report:
        lambda_idx = expected.index(rule)
        penalty_term = (np.abs(expected.model.coefs[lambda_idx]) ** power).sum()
        mse = np.mean((y - expected.model.predict(x, lambda_idx).ravel()) ** 2)
        assert_allclose(
            metrics,
            [
                lambda_idx,
                expected.grid[lambda_idx],
                expected.cvm[lambda_idx] ** 0.5,
                penalty_term,
                mse,
            ],
            1e-6,
        )
    row_counts = {
        "path": 100 * (1 + x.shape[1]),
        "curve": 100,
        "coefficients": 2 * (1 + x.shape[1]),
    }
    for kind, n_rows in row_counts.items():
        assert (
            spark.read.parquet(f"{tmp_path}/tables/{family}_{kind}").count() == n_rows
        )


def test_joint_lasso_curve(spark, odd_dir):
    expected = plain.tuned(odd_dir, None, family="joint", derived=True)
    curve = to_indexed_pandas(
        tuning.multi_response_lasso_cv(spark, odd_dir), "lambda_idx"
    )
    n_selected = expected.model.coefs.any(axis=2).sum(axis=1)
    assert_allclose(
        curve[1:].T,
        np.array([expected.grid, expected.cvm, expected.cvsd, n_selected])[:, 1:],
        1e-6,
    )
    assert curve.n_selected[0] == 0


def test_model_family_comparison_matches_reference(spark, odd_dir, training):
    x, y = training
    comparison = to_indexed_pandas(
        tuning.compare_model_families(spark, odd_dir), "target", "family"
    )
    joint = plain.tuned(odd_dir, None, family="joint", derived=True)
    joint_errors = ((y - joint.out_of_fold[joint.best]) ** 2).mean()
    for target in CHECKED_TARGETS:
        expected = {
            "mean": [np.nan, plain.tune(x, y[target], [np.inf]).cvm[0]],
            "ols": [np.nan, plain.tune(x, y[target], [0], "ols").cvm[0]],
            "joint": [joint.grid[joint.best], joint_errors[target]],
        }
        for family in ("lasso", "ridge"):
            tuned = plain.tuned(odd_dir, target, family=family, derived=True)
            expected[family] = [tuned.grid[tuned.best], tuned.cvm[tuned.best]]
        assert_allclose(
            comparison.loc[target].loc[list(expected)], list(expected.values()), 1e-6
        )


def test_penalty_selection_on_collinear_medium_features(spark, odd_dir):
    choices = to_indexed_pandas(tuning.approx_lambda_choice(spark, odd_dir), "target")
    for target in CHECKED_TARGETS:
        tuned = plain.tuned(odd_dir, target, "pred2_lines")
        expected = [
            tuned.out_of_fold.shape[1],
            tuned.best,
            tuned.grid[tuned.best],
            tuned.cvm.min(),
        ]
        assert_allclose(choices.loc[target], expected, 1e-6)


def test_feature_sets_are_compared_on_the_same_rows(spark, tiny_dir):
    comparison = to_indexed_pandas(
        tuning.compare_feature_sets(spark, tiny_dir), "feature_set"
    )
    base_terms = plain.features(tiny_dir).columns
    scores = plain.table(tiny_dir, "outcome")
    for feature_set, table_name in (("medium", "pred2_lines"), ("wide", "pred3_lines")):
        x, y = plain.get_complete_rows(plain.features(tiny_dir, table_name), scores)
        totals = [
            sum(
                plain.tune(features, y[target], plain.FIXED_GRID).cvm.min()
                for target in y
            )
            for features in (x.loc[:, x.any()], x[base_terms])
        ]
        assert_allclose(
            comparison.loc[feature_set],
            [*x.shape, *totals, totals[0] / totals[1]],
            1e-6,
        )


def test_learning_curve_trains_on_folds_after_the_holdout_fold(spark, odd_dir):
    curve = to_indexed_pandas(
        tuning.learning_curve(spark, odd_dir), "target", "n_folds"
    )
    assert curve.index.tolist() == sorted(
        (t, n) for t in plain.SCORES for n in range(1, 10)
    )
    x, y = plain.training(odd_dir)
    folds = plain.assign_folds(x.index)
    for n_folds in (1, 4, 9):
        sse = np.zeros(101)
        for fold in range(10):
            train_mask = (folds - fold - 1) % 10 < n_folds
            holdout_mask = folds == fold
            model = plain.fit(
                x[train_mask], y.o1[train_mask], [np.inf, *plain.FIXED_GRID]
            )
            residuals = (
                model.predict(x[holdout_mask])[:, :, 0] - y.o1[holdout_mask].to_numpy()
            )
            sse += np.square(residuals).sum(axis=1)
        baseline, *errors = sse / len(x)
        penalty = plain.FIXED_GRID[np.argmin(errors)]
        expected = [len(x) * n_folds / 10, penalty, min(errors), baseline]
        assert_allclose(curve.loc["o1", n_folds], expected, 1e-6)
