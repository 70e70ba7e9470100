"""Jobs that mean-impute missing features instead of dropping subjects, then tune the penalty.

Each target is trained on all subjects labelled for it, using a grid derived from those rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.errors import InputError
from cohortcast.functions.values import (
    count_missing,
    lookup,
    numbered_names,
    unpack_array_sql,
)
from cohortcast.operators.design import DesignMatrix
from cohortcast.operators.evaluation import (
    bin_by_actual,
    fit_statistics,
    pair_with_labels,
)
from cohortcast.operators.fitting import fit
from cohortcast.operators.imputation import MeanImputer
from cohortcast.operators.joins import salted_join
from cohortcast.operators.paths import RegularizationPaths, n_nonzero
from cohortcast.operators.sampling import TEN_FOLDS, TRAINING, Folds, assign_split
from cohortcast.operators.saved_models import SavedModel
from cohortcast.operators.scoring import pivot_targets, predictions
from cohortcast.plans.ingest import TRAINING_TABLE, publish_frames
from cohortcast.plans.outputs import OutputStore
from cohortcast.plans.predictions import Forecast
from cohortcast.plans.study import DERIVED_GRID_LASSO, FEATURE_SETS, Study
from cohortcast.session import materialize, run_concurrently
from cohortcast.sources.blocks import PredictorBlock
from cohortcast.sources.schemas import BASE_PREDICTORS, CATEGORIES, KEY, SCORES

MODEL_PATH_TEMPLATE = "models/penalty_search{}.json"
DEFAULT_PREDICTORS = (
    "genderM",
    "age26",
    "age31",
    "age36",
    *numbered_names("v", 1, 304),
)


def search(
    training: DesignMatrix, folds: Folds | None = TEN_FOLDS
) -> tuple[RegularizationPaths, MeanImputer]:
    """Fit a mean imputer on ``training``, then fit each target's lasso path on the imputed data."""
    imputer = MeanImputer.learn(training)
    return (
        fit(imputer.apply(training), DERIVED_GRID_LASSO, folds, rows_per_target=True),
        imputer,
    )


def _get_search_history(paths: RegularizationPaths) -> DataFrame:
    deviance = F.col("train_mse").alias("train_deviance")
    return paths.points.select(
        "target", "lambda_idx", "n_rows", "lambda_value", deviance, "cvm"
    )


def _get_min_errors(history_df: DataFrame) -> DataFrame:
    """Return each target's minimum training deviance and CV error, plus a ``total`` row."""
    min_errors_df = history_df.groupBy("target").agg(
        F.min("train_deviance").alias("deviance"), F.min("cvm").alias("cvm")
    )
    sums = F.sum("deviance").alias("min_deviance"), F.sum("cvm").alias("min_cvm")
    return min_errors_df.rollup("target").agg(*sums).fillna("total", "target")


def lambda_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training deviance and CV error at each penalty, using the medium feature set."""
    with Study(spark, data_dir) as study:
        paths, _ = search(study.staged_subjects("medium").labelled())
    return _get_search_history(paths)


def min_train_deviance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's minimum training deviance (an optimistic estimate) and CV error."""
    return _get_min_errors(lambda_search(spark, data_dir))


def glm_search_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feature_set: str = "medium",
) -> DataFrame:
    """Stage the training and scoring data, tune each target's penalty, and predict.

    Every unlabelled subject in the feature set gets a prediction, regardless of missing features.
    The selected models are saved under ``models/``, with everything needed to score new rows.
    """
    outputs = OutputStore(spark, output_dir)
    suffix = "" if feature_set == "medium" else f"_{feature_set}"
    with Study(spark, data_dir) as study:
        subjects, _ = run_concurrently(
            spark,
            lambda: study.staged_subjects(feature_set),
            lambda: outputs.set_aside_lines(study, FEATURE_SETS[feature_set]),
        )
        training, unlabelled = publish_frames(outputs, subjects, suffix)
    paths, imputer = search(training)
    SavedModel(paths.model(), study.levels, imputer).save(
        spark, outputs.path(MODEL_PATH_TEMPLATE.format(suffix))
    )
    total_row = (
        _get_min_errors(_get_search_history(paths)).where("target = 'total'").first()
    )
    outputs.report(
        f"penalty_search{suffix}",
        total_train_deviance=total_row.min_deviance,
        total_cvm=total_row.min_cvm,
    )
    return Forecast(feature_set, paths, imputer.apply(unlabelled)).by_score()


def glm_search_predict_wide(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run :func:`glm_search_predict` on the wide feature set, using staged Parquet tables."""
    return glm_search_predict(spark, data_dir, output_dir, "wide")


def named_predictor_search(
    spark: SparkSession,
    data_dir: str,
    responses: Sequence[str] = SCORES,
    predictors: Sequence[str] = DEFAULT_PREDICTORS,
) -> DataFrame:
    """Tune the penalty for each of ``responses`` on ``predictors`` and return the coefficients.

    A predictor is one of ``v1`` to ``v304``, or a category name plus any level, e.g. ``genderM``.
    """
    if unknown_targets := set(responses) - set(SCORES):
        raise InputError(
            f"there is no score named {', '.join(sorted(unknown_targets))}"
        )
    predictor_names = set(predictors)
    levels = {
        c: sorted(n.removeprefix(c) for n in predictor_names if n.startswith(c))
        for c in CATEGORIES
    }
    with Study(spark, data_dir) as study:
        dummies = DesignMatrix.of_indicators(study.demo, levels, KEY)
        design = study.widen(
            dummies.append_numbers(study.pred, BASE_PREDICTORS), "medium"
        )
        targets = [name for name in SCORES if name in responses]
        labelled = design.with_only(predictor_names).with_labels(study.outcome, targets)
        paths, imputer = search(study.stage(labelled))
    cv_errors = {target: point.cvm for target, point in paths.picks().items()}
    return paths.coefficients("min").select(
        "target",
        "term",
        "lambda_value",
        lookup(cv_errors, "target").alias("cvm"),
        lookup(dict(zip(imputer.terms, imputer.values)), "term").alias("fill_value"),
        "coef",
    )


def score_searched_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune and save the models, then score the input lines using only the saved copy."""
    model_path = OutputStore(spark, output_dir).path(MODEL_PATH_TEMPLATE.format(""))
    with Study(spark, data_dir) as study:
        paths, imputer = search(study.staged_subjects("medium").labelled())
    SavedModel(paths.model(), study.levels, imputer).save(spark, model_path)
    return score_lines(model_path, study.demo, study.pred, study.table("pred2_lines"))


def score_lines(
    model_path: str, demo: DataFrame, pred: DataFrame, lines_df: DataFrame
) -> DataFrame:
    """Apply the model saved at ``model_path`` to each well-formed line of a known subject.

    Missing values are imputed with the saved means, so each line is scored independently.
    """
    saved_model = SavedModel.load(demo.sparkSession, model_path)
    base_design = DesignMatrix.of_categories(
        demo, saved_model.levels, KEY
    ).append_numbers(pred, BASE_PREDICTORS)
    block = PredictorBlock(lines_df, saved_model.fill.terms[len(base_design.terms) :])
    readings_df = block.accepted().select(
        "line_no", KEY, block.readings().alias("readings")
    )
    joined_df = salted_join(
        base_design.rows, readings_df.hint("merge"), KEY, spread_by="line_no"
    )
    design = DesignMatrix(
        joined_df.withColumn("features", F.concat("features", "readings")),
        saved_model.fill.terms,
    )
    imputed = saved_model.fill.apply(
        design.with_column("n_filled", count_missing(F.col("features")))
    )
    scored_df = imputed.rows.withColumn(
        "scores", predictions(imputed, saved_model.model)
    )
    return scored_df.selectExpr(
        "line_no",
        KEY,
        "n_filled",
        *unpack_array_sql("scores", saved_model.model.targets),
    )


def pivot_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot the penalty search's predictions to the published layout of one column per target."""
    return pivot_targets(
        glm_search_predict(spark, data_dir, output_dir), KEY, SCORES, "prediction"
    )


def _fit_and_predict_holdout(
    labelled: DesignMatrix,
) -> tuple[RegularizationPaths, DataFrame]:
    """Fit on the training split only, then pair every subject's labels with its predictions."""
    labelled = labelled.with_column("is_training", assign_split(KEY) == TRAINING)
    paths, imputer = search(labelled.where(F.col("is_training")), folds=None)
    return paths, pair_with_labels(
        imputer.apply(labelled), predictions(labelled, paths.model())
    )


def holdout_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = "o1",
) -> DataFrame:
    """Fit one target on 80% of labelled subjects and return hold-out actuals and predictions."""
    outputs = OutputStore(spark, output_dir)
    with Study(spark, data_dir) as study:
        labelled = outputs.staging.publish(
            TRAINING_TABLE, study.subjects("medium").labelled()
        )
    n_rows, (paths, pairs_df) = run_concurrently(
        spark,
        labelled.rows.count,
        lambda: _fit_and_predict_holdout(labelled.for_targets([target])),
    )
    shape = {
        "n_rows": n_rows,
        "n_features": len(labelled.terms),
        "n_labels": len(labelled.targets),
    }
    outputs.report("labelled_frame", **shape, column_types=dict(labelled.rows.dtypes))
    model = paths.picks()[target]
    outputs.report(
        "holdout_model",
        target=target,
        lambda_value=model.lambda_value,
        n_active=len(model.coefs),
        n_train=model.n_rows,
        train_mse=model.train_mse,
    )
    return pairs_df.where(~F.col("is_training")).select(KEY, "actual", "predicted")


def predicted_vs_actual_bins(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    width: float = 5.0,
) -> DataFrame:
    """Bin hold-out predictions by actual score so they can be plotted for any cohort size."""
    return bin_by_actual(holdout_validation(spark, data_dir, output_dir), width)


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per target: penalty, nonzero term count, training fit and hold-out error."""
    with Study(spark, data_dir) as study:
        paths, pairs_df = _fit_and_predict_holdout(
            study.staged_subjects("medium").labelled()
        )
        stats_df = materialize(fit_statistics(pairs_df, F.col("is_training")))
    models_df = paths.chosen("min").select(
        "target", "lambda_value", n_nonzero().alias("n_active")
    )
    return models_df.join(stats_df, "target")
