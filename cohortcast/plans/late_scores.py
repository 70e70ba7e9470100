"""Jobs for late-arriving scores, which are measured after predictions are published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.values import lookup
from cohortcast.operators.evaluation import errors_by_target, pair_by_key
from cohortcast.operators.fitting import fit
from cohortcast.operators.sampling import TEN_FOLDS
from cohortcast.operators.score_reports import (
    ScoreStore,
    get_invalid_reports,
    get_latest_scores,
)
from cohortcast.operators.scoring import explode_targets, predictions
from cohortcast.plans.outputs import OutputStore
from cohortcast.plans.predictions import Forecast, build_forecast, publish
from cohortcast.plans.study import FIXED_GRID_LASSO, Study
from cohortcast.session import materialize, run_concurrently
from cohortcast.sources.schemas import KEY, SCORES


def withheld_outcome_grading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the main job's predictions and a mean baseline against late-arriving scores."""
    with Study(spark, data_dir) as study:
        forecast = build_forecast(study)
        actuals_df = get_latest_scores(study.table("late_scores"), SCORES)
        predictions_df = materialize(forecast.by_subject())
    label_means = {
        target: point.label_mean for target, point in forecast.paths.picks().items()
    }
    baseline_mse = F.avg((F.col("actual") - lookup(label_means, "target")) ** 2).alias(
        "baseline_mse"
    )
    pairs_df = pair_by_key(predictions_df, actuals_df, KEY, SCORES)
    return errors_by_target(pairs_df, SCORES, baseline_mse).withColumnRenamed(
        "n_pairs", "n_graded"
    )


def _merge_late_scores(study: Study, outputs: OutputStore) -> DataFrame:
    score_store = ScoreStore(study.spark, outputs.path("scores"), SCORES)
    reports_df = study.table("late_scores")
    run_concurrently(
        study.spark,
        lambda: score_store.start_from(study.outcome),
        lambda: outputs.set_aside(
            "late_scores", get_invalid_reports(reports_df, SCORES)
        ),
    )
    score_store.merge(reports_df)
    return score_store.scores()


def outcome_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert late, duplicate and corrected reports into a stored copy of the measured scores."""
    return _merge_late_scores(Study(spark, data_dir), OutputStore(spark, output_dir))


def refit_after_late_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit on merged scores, republish, and compare predictions for still-unlabelled subjects."""
    study = Study(spark, data_dir)
    outputs = OutputStore(spark, output_dir)

    def refit_and_publish() -> Forecast:
        merged_df = materialize(_merge_late_scores(study, outputs))
        subjects = study.subjects(outcome=merged_df)
        forecast = Forecast(
            "base", fit(subjects, FIXED_GRID_LASSO, TEN_FOLDS), subjects.unlabelled()
        )
        run_concurrently(
            spark,
            lambda: publish(outputs, forecast, first_score=True),
            lambda: outputs.write_cohorts(study.cohorts(merged_df)),
        )
        return forecast

    with study:
        old_forecast, new_forecast = run_concurrently(
            spark, lambda: build_forecast(study), refit_and_publish
        )
    exploded_predictions = explode_targets(
        SCORES,
        old_prediction=predictions(new_forecast.waiting, old_forecast.paths.model()),
        new_prediction=predictions(new_forecast.waiting, new_forecast.paths.model()),
    )
    return new_forecast.waiting.rows.select(KEY, exploded_predictions)
