"""Tests comparing the prediction, validation and evaluation jobs with brute-force fits on raw rows."""

import json

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from cohortcast.errors import FitError, InputError
from cohortcast.operators.evaluation import bin_by_actual
from cohortcast.plans import late_scores, penalty_search, predictions
from cohortcast.plans.late_scores_sql import MERGED_SCORES, WINNING_REPORTS
from cohortcast.plans.study import Study
from cohortcast.session import create_small_df
from tests.support import brute_force as plain
from tests.support import made_up_study
from tests.support.comparing import (
    read_csv_files,
    read_csv_rows,
    to_indexed_pandas,
    run_duckdb,
)

# A typical target, one with a very small scale, and one that is constant in the synthetic study.
CHECKED_TARGETS = ["o1", "o16", "o18"]
MEDIUM, WIDE = "pred2_lines", "pred3_lines"


def report(output_dir, name):
    return json.loads((output_dir / "reports" / f"{name}.json").read_text())


def assert_predictions_match(scores, x_unlabelled, tuned):
    assert sorted(scores.index) == sorted(x_unlabelled.index)
    assert_allclose(scores[x_unlabelled.index], tuned.predict(x_unlabelled), 1e-7)


def test_main_job_predicts_and_publishes(spark, any_dir, tmp_path):
    predictions.predict_all_outcomes(spark, any_dir, tmp_path)
    scores = to_indexed_pandas(
        predictions.predict_all_outcomes(spark, any_dir, tmp_path), "id"
    )
    assert scores.o1.isna().any()
    for target in CHECKED_TARGETS:
        assert_predictions_match(
            scores[target],
            plain.load_untested_features(any_dir),
            plain.tuned(any_dir, target),
        )

    assert {lines[0] for lines in read_csv_files(tmp_path / "output1")} == {"id,o1"}
    assert {lines[0] for lines in read_csv_files(tmp_path / "output2")} == {
        ",".join(["id", *plain.SCORES])
    }
    csv_rows = sorted(read_csv_rows(tmp_path / "output2"), key=lambda row: int(row[0]))
    assert_allclose(
        [[plain.parse_field(field) for field in row[1:]] for row in csv_rows], scores, 0
    )
    assert sorted(read_csv_rows(tmp_path / "output1")) == sorted(
        row[:2] for row in csv_rows
    )
    expected_cvm = plain.tuned(any_dir, "o1").cvm.min()
    assert report(tmp_path, "base_errors")["first_score_cvm"] == pytest.approx(
        expected_cvm
    )


@pytest.mark.parametrize(
    ("job", "files", "output"),
    [
        (predictions.predict_outcomes_medium, [MEDIUM], "output3"),
        (predictions.predict_outcomes_wide, [WIDE], "output4"),
    ],
)
def test_jobs_with_extra_predictors_match_reference(
    spark, any_dir, tmp_path, job, files, output
):
    scores = to_indexed_pandas(job(spark, any_dir, tmp_path), "id")
    for target in CHECKED_TARGETS[:2]:
        tuned = plain.tuned(any_dir, target, *files)
        assert_predictions_match(
            scores[target], plain.load_untested_features(any_dir, *files), tuned
        )
    assert len(read_csv_rows(tmp_path / output)) == len(scores)
    assert spark.read.parquet(f"{tmp_path}/quarantine/{files[0]}").count() > 0


def test_cumulative_features_keep_every_subject(spark, odd_dir):
    scores = to_indexed_pandas(
        predictions.predict_outcomes_cumulative(spark, odd_dir), "id"
    )
    x_unlabelled = plain.load_untested_features(odd_dir, MEDIUM, WIDE).reindex(
        plain.load_untested_features(odd_dir).index
    )
    for target in CHECKED_TARGETS:
        tuned = plain.tuned(odd_dir, target, MEDIUM, WIDE, derived=True)
        assert_predictions_match(scores[target], x_unlabelled, tuned)


def test_derived_grids_keep_every_subject(spark, odd_dir):
    scores = to_indexed_pandas(
        predictions.predict_outcomes_derived_grid(spark, odd_dir), "feature_set", "id"
    )
    for feature_set, files in (("base", []), ("medium", [MEDIUM])):
        x_unlabelled = plain.load_untested_features(odd_dir, *files).reindex(
            plain.load_untested_features(odd_dir).index
        )
        tuned = plain.tuned(odd_dir, "o1", *files, derived=True)
        assert_predictions_match(scores.o1[feature_set], x_unlabelled, tuned)


def test_single_target_predictions_match_reference(spark, odd_dir):
    x, y = plain.training(odd_dir, scores="o1")
    for job, grid in (
        (predictions.predict_first_outcome, None),
        (predictions.lasso_predict, plain.FIXED_GRID),
    ):
        result = to_indexed_pandas(job(spark, odd_dir), "id")
        tuned = plain.tune(x, y, grid)
        assert_predictions_match(
            result.iloc[:, -2], plain.load_untested_features(odd_dir), tuned
        )
        assert_allclose(result.cvm, tuned.cvm.min())


@pytest.mark.parametrize(
    ("job", "files"),
    [(predictions.multi_target_predict, []), (predictions.wide_lasso_predict, [WIDE])],
)
def test_per_target_predictions_match_reference(spark, odd_dir, job, files):
    result = to_indexed_pandas(job(spark, odd_dir), "target", "id")
    for target in CHECKED_TARGETS:
        tuned = plain.tuned(odd_dir, target, *files)
        assert_predictions_match(
            result.prediction[target],
            plain.load_untested_features(odd_dir, *files),
            tuned,
        )
        assert_allclose(result.lambda_value[target], tuned.grid[tuned.best])


def test_joint_model_matches_reference(spark, odd_dir):
    scores = to_indexed_pandas(predictions.multi_response_predict(spark, odd_dir), "id")
    tuned = plain.tuned(odd_dir, None, family="joint", derived=True)
    assert_allclose(
        scores, tuned.predict(plain.load_untested_features(odd_dir).sort_index()), 1e-7
    )


def test_feature_screening_runs_within_each_fit(spark, odd_dir, tmp_path):
    x, y = plain.training(odd_dir, WIDE)
    is_wide = np.arange(x.shape[1]) >= plain.features(odd_dir).shape[1]

    def select_features(rows, label):
        non_constant, z, _ = plain.standardize(rows * is_wide)
        top_indices = np.argsort(-np.abs(z.T @ plain.centre_columns(label)))[:7]
        return ~is_wide | np.isin(
            np.arange(len(is_wide)), np.flatnonzero(non_constant)[top_indices]
        )

    scores = to_indexed_pandas(
        predictions.screened_wide_predict(spark, odd_dir, tmp_path, keep=7), "id"
    )
    for target in CHECKED_TARGETS:
        tuned = plain.tune(x, y[target], plain.FIXED_GRID, choose=select_features)
        assert_predictions_match(
            scores[target], plain.load_untested_features(odd_dir, WIDE), tuned
        )
        if target == "o1":
            errors = report(tmp_path, "screened_wide_errors")
            assert_allclose(errors["first_score_cvm"], tuned.cvm.min())


def tune_reference_model(data_dir, file, target):
    x = plain.features(data_dir, file)
    y = plain.table(data_dir, "outcome")[target]
    x_imputed = plain.fill_with_means(x, x.index.intersection(y.index))
    train_data = plain.get_complete_rows(x_imputed, y)
    return plain.tune(*train_data), train_data, x_imputed.drop(y.index, errors="ignore")


def test_penalty_search_history(spark, odd_dir):
    history = to_indexed_pandas(
        penalty_search.lambda_search(spark, odd_dir), "target", "lambda_idx"
    )
    for target in CHECKED_TARGETS:
        tuned, (x, y), _ = tune_reference_model(odd_dir, MEDIUM, target)
        deviance = np.square(tuned.model.predict(x)[:, :, 0] - y.to_numpy()).mean(
            axis=1
        )
        assert_allclose(
            history.loc[target].T,
            [[len(x)] * 100, tuned.grid, deviance, tuned.cvm],
            1e-5,
        )
        assert history.train_deviance[target].is_monotonic_decreasing
    min_errors = history.groupby("target")[["train_deviance", "cvm"]].min()
    min_errors.loc["total"] = min_errors.sum()
    assert_allclose(
        to_indexed_pandas(penalty_search.min_train_deviance(spark, odd_dir), "target"),
        min_errors,
        1e-6,
    )


@pytest.mark.parametrize(
    ("job", "file"),
    [
        (penalty_search.glm_search_predict, MEDIUM),
        (penalty_search.glm_search_predict_wide, WIDE),
    ],
)
def test_penalty_search_predicts_with_missing_values(
    spark, odd_dir, tmp_path, job, file
):
    result = to_indexed_pandas(job(spark, odd_dir, tmp_path), "target", "id")
    assert result.prediction.notna().all()
    for target in ("o1", "o18"):
        tuned, _, x_unlabelled = tune_reference_model(odd_dir, file, target)
        assert_predictions_match(result.prediction[target], x_unlabelled, tuned)
        assert_allclose(result.lambda_value[target], tuned.grid[tuned.best])
    totals = report(
        tmp_path, "penalty_search" if file == MEDIUM else "penalty_search_wide"
    )
    assert totals["total_train_deviance"] < totals["total_cvm"]
    if file == MEDIUM:
        pivoted = to_indexed_pandas(
            penalty_search.pivot_predictions(spark, odd_dir), "id"
        )
        assert_allclose(pivoted, result.prediction.unstack("target")[plain.SCORES])


def test_search_on_named_predictors(spark, odd_dir):
    predictors = ["v106", "ageNone", "v2", "genderF", "v1", "v58"]
    models = penalty_search.named_predictor_search(
        spark, odd_dir, ["o16", "o1"], predictors
    )
    models = to_indexed_pandas(models, "target", "term")
    gender = plain.table(odd_dir, "demo").gender
    scores = plain.table(odd_dir, "outcome")
    x = plain.features(odd_dir, MEDIUM).assign(
        genderF=(gender == "F").where(gender.notna()) * 1.0
    )
    x = x.assign(ageNone=0.0)[predictors].astype(float)
    labelled_ids = x.index.intersection(scores.index)
    for target in ("o1", "o16"):
        tuned = plain.tune(
            *plain.get_complete_rows(
                plain.fill_with_means(x, labelled_ids), scores[target]
            )
        )
        model = models.loc[target]
        assert_allclose(
            model.coef[predictors], tuned.model.coefs[tuned.best].ravel(), 1e-6
        )
        assert model.coef["(Intercept)"] == pytest.approx(
            tuned.model.intercepts[tuned.best][0]
        )
        assert_allclose(
            model.fill_value[["(Intercept)", *predictors]],
            [np.nan, *x.loc[labelled_ids].mean()],
        )
        assert_allclose(model.lambda_value, tuned.grid[tuned.best])
        assert_allclose(model.cvm, tuned.cvm.min())
    for invalid_kwargs in ({"responses": ["o19"]}, {"predictors": ["v305"]}):
        with pytest.raises(InputError, match="named (o19|v305)"):
            penalty_search.named_predictor_search(spark, odd_dir, **invalid_kwargs)


def test_saved_model_scores_each_line_independently(spark, odd_dir, tmp_path):
    scored = to_indexed_pandas(
        penalty_search.score_searched_model(spark, odd_dir, tmp_path), "line_no"
    )
    latest = scored.groupby("id").last()
    x = plain.features(odd_dir, MEDIUM)
    assert (
        scored.notna().all(axis=None)
        and (scored.id == made_up_study.CONTROL_ID).sum() == 106
    )
    assert latest.n_filled.to_dict() == x.isna().sum(axis=1).to_dict()
    tuned, _, x_unlabelled = tune_reference_model(odd_dir, MEDIUM, "o1")
    assert_allclose(latest.o1[x_unlabelled.index], tuned.predict(x_unlabelled), 1e-7)

    study = Study(spark.newSession(), odd_dir)
    model_path = f"{tmp_path}/models/penalty_search.json"
    imputed_rows = scored[scored.n_filled > 0]
    lines_df = study.table(MEDIUM).where(
        F.col("line_no").isin(imputed_rows.index.tolist())
    )
    rescored_df = penalty_search.score_lines(
        model_path, study.demo, study.pred, lines_df
    )
    assert_allclose(to_indexed_pandas(rescored_df, "line_no"), imputed_rows)


def test_extreme_values_get_separate_bins(spark):
    actuals = [-1e25, -0.5, 5.0, 1e20, 1e30]
    pairs_df = create_small_df(
        spark, [(a, 0.0) for a in actuals], "actual double, predicted double"
    )
    lower_bounds = sorted(row.bin_low for row in bin_by_actual(pairs_df, 5).collect())
    assert lower_bounds == pytest.approx([-1e25, -5, 5, 1e20, 1e30])


def held_out(data_dir, target):
    x = plain.features(data_dir, MEDIUM)
    y = plain.table(data_dir, "outcome")[target]
    labelled_ids = x.index.intersection(y.index)
    train_ids = labelled_ids[plain.draw(0, labelled_ids) / 2**32 < 0.8]
    x, y = plain.get_complete_rows(plain.fill_with_means(x, train_ids), y)
    train_mask = x.index.isin(train_ids)
    grid = plain.derived_grid(x[train_mask], y[train_mask])
    model = plain.fit(x[train_mask], y[train_mask], grid)
    pairs = pd.DataFrame(
        {"actual": y, "predicted": model.predict(x, -1).ravel()}
    ).sort_index()
    return (
        grid[-1],
        pairs[pairs.index.isin(train_ids)],
        pairs[~pairs.index.isin(train_ids)],
    )


def test_holdout_predictions_and_bins_match_reference(spark, any_dir, tmp_path):
    _, train_pairs, expected = held_out(any_dir, "o1")
    pairs = to_indexed_pandas(
        penalty_search.holdout_validation(spark, any_dir, tmp_path), "id"
    )
    assert pairs.index.equals(expected.index)
    assert_allclose(pairs, expected, 1e-6)
    assert report(tmp_path, "holdout_model")["n_train"] == len(train_pairs)
    assert (
        report(tmp_path, "labelled_frame")["n_rows"] == spark.table("train_y").count()
    )

    bins = to_indexed_pandas(
        penalty_search.predicted_vs_actual_bins(spark, any_dir), "bin_low"
    )
    for bin_low, group in expected.groupby(expected.actual // 5 * 5):
        rmse = np.sqrt(np.mean((group.actual - group.predicted) ** 2))
        expected_stats = [
            len(group),
            *group.mean(),
            group.predicted.min(),
            group.predicted.max(),
            rmse,
        ]
        assert_allclose(bins.loc[bin_low], expected_stats, 1e-5)
    assert bins.n_subjects.sum() == len(expected)


def test_model_summary(spark, odd_dir):
    summary = to_indexed_pandas(penalty_search.model_summary(spark, odd_dir), "target")
    for target in CHECKED_TARGETS:
        penalty, train_pairs, holdout_pairs = held_out(odd_dir, target)
        residuals = train_pairs.actual - train_pairs.predicted
        ss_res = (residuals**2).sum()
        ss_tot = (plain.centre_columns(train_pairs.actual.to_numpy()) ** 2).sum()
        mse = ss_res / len(train_pairs)
        r2 = 1 - ss_res / ss_tot if ss_tot else np.nan
        expected = [
            penalty,
            len(train_pairs),
            ss_res,
            ss_tot,
            mse,
            mse**0.5,
            residuals.abs().mean(),
            r2,
        ]
        expected += [
            len(holdout_pairs),
            ((holdout_pairs.actual - holdout_pairs.predicted) ** 2).mean(),
        ]
        assert_allclose(summary.loc[target].drop("n_active"), expected, 1e-4)
    assert summary.n_active["o18"] == 0 < summary.n_active["o1"]


def test_evaluation_against_late_scores(spark, odd_dir):
    metrics = to_indexed_pandas(
        late_scores.withheld_outcome_grading(spark, odd_dir), "target"
    )
    latest_scores = (
        run_duckdb(WINNING_REPORTS, odd_dir)
        .to_pandas()
        .set_index(["target", "id"])
        .score
    )
    for target in CHECKED_TARGETS:
        tuned = plain.tuned(odd_dir, target)
        x, y = plain.get_complete_rows(
            plain.load_untested_features(odd_dir), latest_scores[target]
        )
        errors = [
            np.mean((y - y_pred) ** 2)
            for y_pred in (tuned.predict(x), tuned.model.y_mean)
        ]
        assert_allclose(metrics.loc[target], [len(y), *errors], 1e-7)


def test_refit_after_late_scores(spark, odd_dir, tmp_path):
    predictions.predict_all_outcomes(spark, odd_dir, tmp_path)
    result = to_indexed_pandas(
        late_scores.refit_after_late_scores(spark, odd_dir, tmp_path), "target", "id"
    )
    merged = (
        run_duckdb(MERGED_SCORES, odd_dir).to_pandas().set_index("id")[plain.SCORES]
    )
    x, y = plain.get_complete_rows(
        plain.features(odd_dir), merged.where(np.isfinite(merged))
    )
    x_unlabelled = plain.features(odd_dir).drop(merged.index, errors="ignore")
    for target in CHECKED_TARGETS:
        assert_predictions_match(
            result.old_prediction[target], x_unlabelled, plain.tuned(odd_dir, target)
        )
        assert_predictions_match(
            result.new_prediction[target],
            x_unlabelled,
            plain.tune(x, y[target], plain.FIXED_GRID),
        )
    for name in ("idmissing", "output2"):
        assert sorted(int(row[0]) for row in read_csv_rows(tmp_path / name)) == sorted(
            x_unlabelled.index
        )


def write_study_with_overrides(data_dir, **overrides):
    return made_up_study.write(made_up_study.tables() | overrides, data_dir)


def test_no_unlabelled_subjects_returns_empty_result(spark, tmp_path):
    tables = made_up_study.tables()
    labelled_demo = tables["demo"].join(
        tables["outcome"].select(["id"]), "id", join_type="left semi"
    )
    scores_df = predictions.predict_all_outcomes(
        spark, write_study_with_overrides(tmp_path, demo=labelled_demo), tmp_path
    )
    assert scores_df.columns == ["id", *plain.SCORES] and scores_df.isEmpty()
    assert read_csv_files(tmp_path / "output1") == [["id,o1"]]


@pytest.mark.parametrize(
    ("name", "change", "error", "message"),
    [
        ("outcome", lambda t: t.slice(0, 2), FitError, "3 non-empty folds"),
        ("outcome", lambda t: t.slice(0, 0), FitError, "3 non-empty folds"),
        (
            "pred",
            lambda t: pa.concat_tables([t, t.slice(0, 1)]),
            InputError,
            "pred .* id -5 2 times",
        ),
        ("demo", lambda t: t.take([0, 1, None]), InputError, "demo holds a null id"),
        ("pred", lambda t: t.drop_columns("v7"), InputError, "pred lacks .* v7"),
    ],
)
def test_invalid_input_raises_descriptive_error(
    spark, tmp_path, name, change, error, message
):
    data_dir = write_study_with_overrides(
        tmp_path, **{name: change(made_up_study.tables()[name])}
    )
    with pytest.raises(error, match=message):
        predictions.predict_all_outcomes(spark, data_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()
