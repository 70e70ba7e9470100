"""Jobs that apply and evaluate saved models without refitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.values import pack
from cohortcast.operators.design import DesignMatrix
from cohortcast.operators.evaluation import errors_by_target, pair_by_key, residual
from cohortcast.operators.profiling import build_quantile_aggregates
from cohortcast.operators.scoring import (
    LinearModel,
    explode_targets,
    predict_long,
    score_columns,
)
from cohortcast.plans.study import Study
from cohortcast.sources.schemas import BASE_PREDICTORS, CATEGORIES, KEY, SCORES

ERROR_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def score_subjects(pred: DataFrame, demo: DataFrame, model: LinearModel) -> DataFrame:
    """Apply a base-feature model to subjects in both tables; ``pred`` may be a stream."""
    return score_columns(
        pred.join(demo, KEY), model, CATEGORIES, BASE_PREDICTORS, keep=[KEY]
    )


def score_stored_model(
    spark: SparkSession, data_dir: str, model_name: str = "base"
) -> DataFrame:
    """Return a saved model's predictions for every subject, with one column per target."""
    study = Study(spark, data_dir)
    return score_subjects(study.pred, study.demo, study.stored_model(model_name))


def predict(spark: SparkSession, data_dir: str, model_name: str = "base") -> DataFrame:
    """Return a saved model's predictions, with one row per subject and target."""
    predictions_df = score_stored_model(spark, data_dir, model_name)
    return predictions_df.select(KEY, explode_targets(SCORES, prediction=pack(SCORES)))


def score_wide_model(
    spark: SparkSession,
    data_dir: str,
    model_name: str = "wide",
    staged_block: str | None = None,
) -> DataFrame:
    """Apply a saved sparse model to the wide block, ignoring missing values in terms it omits."""
    study = Study(spark, data_dir, staged={"pred3_lines": staged_block})
    model = study.stored_model(model_name)
    demo = study.narrow(study.demo, "wide")
    pred = study.narrow(study.pred, "wide")
    dummies = DesignMatrix.of_indicators(demo, model.levels(CATEGORIES), KEY)
    design = study.widen(dummies.append_numbers(pred, BASE_PREDICTORS), "wide")
    return predict_long(design, model, listed_only=True)


def approx_error_quantiles(
    spark: SparkSession, data_dir: str, model_name: str = "base"
) -> DataFrame:
    """Return a saved model's exact MSE and approximate absolute error quantiles per target."""
    predictions_df = score_stored_model(spark, data_dir, model_name)
    pairs_df = pair_by_key(predictions_df, Study(spark, data_dir).outcome, KEY, SCORES)
    return errors_by_target(
        pairs_df, SCORES, *build_quantile_aggregates(F.abs(residual()), ERROR_QUANTILES)
    )
