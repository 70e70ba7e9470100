"""Cross-validation (CV) jobs: error curves, lambda selection and model comparison."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.operators import columns
from cohortcast.operators.design import DesignMatrix
from cohortcast.operators.evaluation import errors_by_target, pair_with_labels
from cohortcast.operators.fitting import fit, fit_many
from cohortcast.operators.learning_curves import errors_by_training_size
from cohortcast.operators.paths import (
    SELECTION_RULES,
    RegularizationPaths,
    l1_norm,
    l2_penalty,
)
from cohortcast.operators.recipes import SOLVERS, Recipe
from cohortcast.operators.sampling import TEN_FOLDS
from cohortcast.operators.scoring import predictions, predict_by_model
from cohortcast.plans.outputs import OutputStore
from cohortcast.plans.study import (
    DERIVED_GRID_LASSO,
    FIXED_GRID_LASSO,
    STUDY_GRID,
    Study,
)
from cohortcast.session import create_small_df, run_concurrently
from cohortcast.sources.schemas import KEY, SCORES

_CURVE_COLUMNS = ("target", "lambda_idx", "lambda_value", "cvm", "cvsd")


def _tune(
    spark: SparkSession, data_dir: str, recipe: Recipe = FIXED_GRID_LASSO
) -> RegularizationPaths:
    return fit(Study(spark, data_dir).subjects(), recipe, TEN_FOLDS)


def lasso_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's ten-fold lasso CV error and standard error on the fixed grid."""
    return _tune(spark, data_dir).points.select(*_CURVE_COLUMNS)


def ridge_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's ten-fold ridge CV error and standard error on its data-derived grid."""
    return _tune(spark, data_dir, Recipe("ridge")).points.select(*_CURVE_COLUMNS)


def multi_response_lasso_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten-fold CV error of a lasso that selects predictors jointly for all targets."""
    points = _tune(spark, data_dir, Recipe("joint")).points
    shared_aggs = [F.max(name).alias(name) for name in ("lambda_value", "cvm", "cvsd")]
    n_selected = F.size(F.array_distinct(F.flatten(F.collect_list("positions"))))
    return points.groupBy("lambda_idx").agg(
        *shared_aggs, n_selected.alias("n_selected")
    )


def cv_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's CV curve on its derived grid, flagging the min and 1se lambdas."""
    return _tune(spark, data_dir, DERIVED_GRID_LASSO).curve()


def cv_rmse(spark: SparkSession, data_dir: str, family: str = "ridge") -> DataFrame:
    """Return each target's CV RMSE along the grid, flagging the min and 1se lambdas."""
    curve = _tune(spark, data_dir, Recipe(family)).curve()
    return curve.select(
        "target", "lambda_idx", "lambda_value", "cv_rmse", "is_min", "is_1se"
    )


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points where the 1se rule selects a simpler model than the min rule."""
    curve = cv_curve(spark, data_dir)
    return columns.filter_rows(curve, equal={"is_1se": True}, unequal={"is_min": True})


def lambda_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's min and 1se lambdas, with the sum of the minimum CV errors."""
    paths = _tune(spark, data_dir)

    def get_selected(rule: str, column: str) -> Column:
        return F.max(F.when(F.col(f"is_{rule}"), F.col(column)))

    return paths.points.groupBy("target").agg(
        get_selected("min", "lambda_idx").alias("idx_min"),
        get_selected("min", "lambda_value").alias("lambda_min"),
        get_selected("min", "cvm").alias("min_cvm"),
        get_selected("1se", "lambda_idx").alias("idx_1se"),
        get_selected("1se", "lambda_value").alias("lambda_1se"),
        F.sqrt(get_selected("min", "cvm")).alias("rmse_min"),
        F.sqrt(get_selected("1se", "cvm")).alias("rmse_1se"),
        F.lit(paths.total_cvm()).alias("total_cvm"),
    )


def lambda_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's lambda with the lowest CV error, taking the largest on a tie."""
    return _tune(spark, data_dir).chosen("min").select(*_CURVE_COLUMNS)


def lambda_1se(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's largest lambda within one standard error of the minimum CV error."""
    return _tune(spark, data_dir).chosen("1se").select(*_CURVE_COLUMNS)


def min_cv_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's minimum CV error on the fixed grid."""
    return (
        lasso_cv(spark, data_dir).groupBy("target").agg(F.min("cvm").alias("min_cvm"))
    )


def total_cv_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the minimum CV errors across targets, giving the metric used to compare feature sets."""
    totals = F.count("*").alias("n_targets"), F.sum("min_cvm").alias("total_cvm")
    return min_cv_error(spark, data_dir).agg(*totals)


def approx_lambda_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each target's best lambda on the medium feature set in a single scan.

    The rows are read once regardless of grid size, so a smaller grid or sampling would save
    little. The selected lambda and its error are therefore exact.
    """
    paths = fit(Study(spark, data_dir).subjects("medium"), FIXED_GRID_LASSO, TEN_FOLDS)
    return paths.chosen("min").select(
        "target",
        "n_rows",
        "lambda_idx",
        "lambda_value",
        F.col("cvm").alias("cvm_estimate"),
    )


def coefficients_at(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each target's min and 1se lasso coefficients, saved as ``models`` for scoring."""
    models = _tune(spark, data_dir).coefficients(*SELECTION_RULES)
    models = models.select("target", "rule", "term", "lambda_value", "coef")
    OutputStore(spark, output_dir).write_tables(models=models)
    return models


def coef_l1_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's lasso L1 norm at the min and 1se lambdas of its derived grid."""
    selected = _tune(spark, data_dir, DERIVED_GRID_LASSO).chosen()
    return selected.select("target", "rule", "lambda_value", l1_norm())


def coef_l2_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's squared ridge L2 norm at the min and 1se lambdas of its derived grid."""
    selected = _tune(spark, data_dir, Recipe("ridge")).chosen()
    return selected.select("target", "rule", "lambda_value", l2_penalty())


def mean_squared_error(
    spark: SparkSession, data_dir: str, rule: str = "1se"
) -> DataFrame:
    """Compute each target's training MSE by scoring the training set with the tuned lasso."""
    training = Study(spark, data_dir).subjects().labelled()
    model = fit(training, DERIVED_GRID_LASSO, TEN_FOLDS).model(rule)
    pairs = pair_with_labels(training.complete(), predictions(training, model))
    return errors_by_target(pairs, SCORES)


def out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each training subject's targets with the tuned model that held out its fold."""
    training = Study(spark, data_dir).subjects().labelled()
    models = fit(
        training, FIXED_GRID_LASSO, TEN_FOLDS, keep_fold_models=True
    ).fold_models()
    with_folds = training.complete().with_column("fold", TEN_FOLDS.of(KEY))
    pairs = pair_with_labels(
        with_folds, predict_by_model(with_folds, models, F.col("fold"))
    )
    return pairs.select(KEY, "target", "fold", "actual", "predicted")


def tune_and_save_family(
    design: DesignMatrix, outputs: OutputStore, family: str
) -> RegularizationPaths:
    """Tune a model family on derived grids and save its path, CV curve and selected models."""
    paths = fit(design, Recipe(family), TEN_FOLDS)
    tables = {
        f"{family}_path": paths.coefficients(),
        f"{family}_curve": paths.curve(),
        f"{family}_coefficients": paths.coefficients(*SELECTION_RULES),
    }
    outputs.write_tables(**tables)
    return paths


def _summarize_chosen_models(paths: RegularizationPaths, size: Column) -> DataFrame:
    cv_rmse = F.sqrt("cvm").alias("cv_rmse")
    return paths.chosen().select(
        "rule", "lambda_idx", "lambda_value", cv_rmse, size, "train_mse"
    )


def ridge_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = "o1",
) -> DataFrame:
    """Report one target's ridge errors and squared L2 norm at the min and 1se lambdas."""
    design = Study(spark, data_dir).subjects(targets=(target,))
    paths = tune_and_save_family(design, OutputStore(spark, output_dir), "ridge")
    return _summarize_chosen_models(paths, l2_penalty())


def lasso_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = "o1",
) -> DataFrame:
    """Report one target's lasso errors and L1 norm at the min and 1se lambdas."""
    design = Study(spark, data_dir).subjects(targets=(target,))
    paths = tune_and_save_family(design, OutputStore(spark, output_dir), "lasso")
    return _summarize_chosen_models(paths, l1_norm())


def compare_model_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's minimum CV error per model family, using the same scan and folds."""
    recipes = {family: Recipe(family) for family in SOLVERS}
    fitted = fit_many(Study(spark, data_dir).subjects(), recipes, TEN_FOLDS)
    penalty = F.when(~F.col("recipe").isin("mean", "ols"), F.col("lambda_value"))
    return reduce(
        DataFrame.unionByName, (paths.chosen("min") for paths in fitted.values())
    ).select(
        "target",
        F.col("recipe").alias("family"),
        penalty.alias("lambda_value"),
        F.col("target_cvm").alias("cvm"),
    )


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of total CV error with each predictor file to the error without it.

    Both errors use the same rows and folds; otherwise a difference under 1% would be meaningless.
    """
    study = Study(spark, data_dir)

    def compare(feature_set: str) -> tuple:
        design = study.staged_subjects(feature_set)
        baseline = Recipe(
            "lasso", STUDY_GRID, candidates=range(len(study.design().terms))
        )
        fitted = fit_many(
            design, {"with": FIXED_GRID_LASSO, "without": baseline}, TEN_FOLDS
        )
        totals = fitted["with"].total_cvm(), fitted["without"].total_cvm()
        return feature_set, fitted["with"].n_rows, len(design.terms), *totals

    with study:
        rows = run_concurrently(
            spark, partial(compare, "medium"), partial(compare, "wide")
        )
    schema = "feature_set string, n_rows long, n_features int, total_cvm double, base_total_cvm double"
    ratio = F.try_divide("total_cvm", "base_total_cvm")
    return create_small_df(spark, rows, schema).withColumn("error_ratio", ratio)


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's tuned error by training set size, to show if more labels would help."""
    return errors_by_training_size(
        Study(spark, data_dir).subjects(), STUDY_GRID, TEN_FOLDS
    )
