"""The study's main jobs: tune a model per target and predict scores for unlabelled subjects."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.values import lookup
from cohortcast.operators.design import DesignMatrix
from cohortcast.operators.fitting import fit
from cohortcast.operators.joins import UNLABELLED, join
from cohortcast.operators.paths import RegularizationPaths
from cohortcast.operators.recipes import Recipe
from cohortcast.operators.sampling import TEN_FOLDS
from cohortcast.operators.scoring import predict, predict_long
from cohortcast.operators.sparse_fits import fit_screened_lasso
from cohortcast.plans.outputs import OutputStore
from cohortcast.plans.study import (
    DERIVED_GRID_LASSO,
    FEATURE_SETS,
    FIXED_GRID_LASSO,
    STUDY_GRID,
    Study,
)
from cohortcast.session import materialize, run_concurrently
from cohortcast.sources.schemas import KEY, SCORES

# Output names for predictions: one for the first target only, and one for each feature set.
FIRST_SCORE_OUTPUT = "output1"
OUTPUT_NAMES = {
    "base": "output2",
    "medium": "output3",
    "wide": "output4",
    "cumulative": "output4",
}


@dataclass(frozen=True)
class Forecast:
    """Tuned models and the unlabelled subjects to apply them to."""

    feature_set: str
    paths: RegularizationPaths
    waiting: DesignMatrix

    def by_subject(self) -> DataFrame:
        """Return a row per subject and a column per target, all null if a feature is missing."""
        return predict(self.waiting, self.paths.model())

    def for_everyone(self, study: Study) -> DataFrame:
        """Return :meth:`by_subject`, with nulls for unlabelled subjects not in a predictor file."""
        if not FEATURE_SETS[self.feature_set]:
            return self.by_subject()
        unlabelled_ids_df = (
            study.cohorts().where(F.col("cohort") == UNLABELLED).select(KEY)
        )
        return join(unlabelled_ids_df, self.by_subject(), KEY, "left")

    def by_score(self) -> DataFrame:
        """Return one prediction per subject and target, with the target's selected penalty."""
        penalties = {
            target: point.lambda_value for target, point in self.paths.picks().items()
        }
        return predict_long(self.waiting, self.paths.model()).select(
            KEY,
            "target",
            lookup(penalties, "target").alias("lambda_value"),
            "prediction",
        )

    def figures(self) -> dict[str, float]:
        """Return the training row count, the total CV error and the first target's CV error."""
        return {
            "n_rows": self.paths.n_rows,
            "total_cvm": self.paths.total_cvm(),
            "first_score_cvm": self.paths.total_cvm(self.paths.targets[:1]),
        }


def build_forecast(
    study: Study,
    feature_set: str = "base",
    recipe: Recipe = FIXED_GRID_LASSO,
    outputs: OutputStore | None = None,
    targets: Sequence[str] = SCORES,
) -> Forecast:
    """Cross-validate ``recipe`` on a feature set.

    Malformed lines in unstaged predictor files are quarantined in ``outputs``, if given.
    """

    def tune_models() -> Forecast:
        subjects = study.staged_subjects(feature_set, targets)
        return Forecast(
            feature_set, fit(subjects, recipe, TEN_FOLDS), subjects.unlabelled()
        )

    unstaged_files = [
        name for name in FEATURE_SETS.get(feature_set, ()) if not study.staged.get(name)
    ]
    if not outputs or not unstaged_files:
        return tune_models()
    return run_concurrently(
        study.spark, tune_models, lambda: outputs.set_aside_lines(study, unstaged_files)
    )[0]


def publish(
    outputs: OutputStore,
    forecast: Forecast,
    scores: DataFrame | None = None,
    first_score: bool = False,
    prefix: str = "",
) -> DataFrame:
    """Write predictions under the feature set's output name, report CV errors, and return them.

    Use ``prefix`` for alternative models to avoid overwriting the main model's output and report.
    """
    scores = materialize(scores or forecast.by_subject())
    output_dfs = {prefix + OUTPUT_NAMES[forecast.feature_set]: scores}
    if first_score:
        output_dfs[FIRST_SCORE_OUTPUT] = scores.drop(*SCORES[1:])
    outputs.write_csv(**output_dfs)
    outputs.report(f"{prefix}{forecast.feature_set}_errors", **forecast.figures())
    return scores


def predict_all_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune a lasso for each of the 18 targets and publish predictions for unlabelled subjects."""
    with Study(spark, data_dir) as study:
        run_concurrently(spark, study.checked, study.design)
        return publish(
            OutputStore(spark, output_dir), build_forecast(study), first_score=True
        )


def predict_outcomes_medium(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict all targets with 199 extra predictors, for the subjects that have them."""
    outputs = OutputStore(spark, output_dir)
    with Study(spark, data_dir) as study:
        return publish(outputs, build_forecast(study, "medium", outputs=outputs))


def predict_outcomes_wide(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    staged_block: str | None = None,
) -> DataFrame:
    """Predict all targets with 44,850 extra predictors, each a candidate in every fit."""
    outputs = OutputStore(spark, output_dir)
    with Study(spark, data_dir, staged={"pred3_lines": staged_block}) as study:
        return publish(outputs, build_forecast(study, "wide", outputs=outputs))


def predict_outcomes_cumulative(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    staged_block: str | None = None,
) -> DataFrame:
    """Predict all targets from all sources combined, with a row for every unlabelled subject."""
    outputs = OutputStore(spark, output_dir)
    with Study(spark, data_dir, staged={"pred3_lines": staged_block}) as study:
        forecast = build_forecast(study, "cumulative", DERIVED_GRID_LASSO, outputs)
        return publish(outputs, forecast, forecast.for_everyone(study))


def predict_outcomes_derived_grid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune base and medium models on data-derived grids and predict for all unlabelled subjects."""
    study = Study(spark, data_dir)
    outputs = OutputStore(spark, output_dir)

    def predict_and_publish(feature_set: str) -> DataFrame:
        forecast = build_forecast(study, feature_set, DERIVED_GRID_LASSO, outputs)
        predictions_df = publish(outputs, forecast, forecast.for_everyone(study))
        return predictions_df.select(F.lit(feature_set).alias("feature_set"), "*")

    with study:
        base_df, medium_df = run_concurrently(
            spark,
            lambda: predict_and_publish("base"),
            lambda: predict_and_publish("medium"),
        )
    return base_df.unionByName(medium_df)


def predict_first_outcome(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune and publish only the first target, so rows missing other labels are not dropped."""
    outputs = OutputStore(spark, output_dir)
    with Study(spark, data_dir) as study:
        forecast = build_forecast(study, recipe=DERIVED_GRID_LASSO, targets=SCORES[:1])
        predictions_df = materialize(forecast.by_subject())
    outputs.write_csv(**{FIRST_SCORE_OUTPUT: predictions_df})
    return predictions_df.withColumn("cvm", F.lit(forecast.paths.total_cvm()))


def multi_response_predict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict all targets using a joint lasso with a shared penalty and predictor set."""
    with Study(spark, data_dir) as study:
        forecast = build_forecast(study, recipe=Recipe("joint"))
        return publish(OutputStore(spark, output_dir), forecast, prefix="joint_")


def screened_wide_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep: int = 200,
    staged_block: str | None = None,
) -> DataFrame:
    """Predict from the wide block, screened to its top ``keep`` predictors per fit to cut cost."""
    with Study(spark, data_dir, staged={"pred3_lines": staged_block}) as study:
        subjects = study.staged_subjects("wide")
        paths = fit_screened_lasso(subjects, keep, STUDY_GRID, TEN_FOLDS)
        forecast = Forecast("wide", paths, subjects.unlabelled())
        return publish(OutputStore(spark, output_dir), forecast, prefix="screened_")


def lasso_predict(spark: SparkSession, data_dir: str, target: str = "o1") -> DataFrame:
    """Tune one target on the fixed grid and return predictions and CV error without publishing."""
    with Study(spark, data_dir) as study:
        forecast = build_forecast(study, targets=[target])
        return materialize(forecast.by_score()).withColumn(
            "cvm", F.lit(forecast.paths.total_cvm())
        )


def multi_target_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return base feature set predictions, one row per subject and target, without publishing."""
    with Study(spark, data_dir) as study:
        return materialize(build_forecast(study).by_score())


def wide_lasso_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wide feature set predictions, one row per subject and target, without publishing."""
    with Study(spark, data_dir) as study:
        return materialize(build_forecast(study, "wide").by_score())
