"""Learning curves: tuned model error by training set size, using moments from a single scan."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.errors import FitError
from cohortcast.numerics.summaries import Moments, SummaryAccumulator
from cohortcast.operators.design import DesignMatrix
from cohortcast.operators.moments import TrainingSplit, decode, summarize
from cohortcast.operators.paths import FIT_SCHEMA, TIE_TOLERANCE
from cohortcast.operators.recipes import FixedGrid, Recipe
from cohortcast.operators.sampling import MIN_FOLDS, Folds
from cohortcast.operators.task_fits import FeatureSubset, SplitSolver
from cohortcast.session import materialize


def errors_by_training_size(
    training: DesignMatrix, grid: FixedGrid, folds: Folds
) -> DataFrame:
    """Return the best lasso error and the mean baseline error per target and training fold count.

    Each non-empty fold is predicted from the next ``n_folds`` non-empty folds, wrapping around.
    """
    fits_df = materialize(_fit_incremental_folds(training, grid, folds))
    n_nonempty_folds = 1 + (fits_df.agg(F.max("n_folds")).first()[0] or 0)
    if n_nonempty_folds < MIN_FOLDS:
        raise FitError(
            f"a learning curve needs {MIN_FOLDS} non-empty folds of complete rows"
        )

    points_df = fits_df.groupBy(
        "target", "n_folds", "recipe", "lambda_idx", "lambda_value"
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        F.expr("sum(n_rows * mse) / sum(n_rows) AS error"),
    )
    cvm = F.when(F.col("recipe") == "lasso", F.col("error"))
    min_cvm = F.min(cvm).over(Window.partitionBy("target", "n_folds"))
    tied = F.when(
        cvm <= min_cvm * (1 + TIE_TOLERANCE), F.struct("lambda_value", cvm.alias("cvm"))
    )
    grouped = points_df.withColumn("tied", tied).groupBy("target", "n_folds")
    return grouped.agg(
        (F.max("n_rows") * F.col("n_folds") / n_nonempty_folds).alias(
            "mean_train_rows"
        ),
        F.max("tied")["lambda_value"].alias("lambda_value"),
        F.max("tied")["cvm"].alias("cvm"),
        F.max(F.when(F.col("recipe") == "mean", F.col("error"))).alias("baseline_mse"),
    )


def _fit_incremental_folds(
    training: DesignMatrix, grid: FixedGrid, folds: Folds
) -> DataFrame:
    """Build a fit table with ``n_folds``; one task per held-out fold adds folds incrementally."""
    target_indices = list(range(len(training.targets)))
    recipes = {"lasso": Recipe("lasso", grid), "mean": Recipe("mean")}
    panel = FeatureSubset(training.extent.positions, target_indices)
    solver = SplitSolver(recipes, [panel], len(training.terms), training.targets)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = sorted(
            decode(batches, Moments), key=lambda entry: entry[0]["steps_on"]
        )
        if not entries or entries[0][0]["steps_on"]:
            return
        (held_out_row, held_out), train = entries[0], SummaryAccumulator()
        for n_folds, (_, summary) in enumerate(entries[1:], 1):
            train.add(summary)
            for batch in solver(
                TrainingSplit(
                    0, held_out_row["fold"], target_indices, train.total(), held_out
                )
            ):
                yield batch.append_column(
                    "n_folds", pa.array([n_folds] * len(batch), pa.int32())
                )

    summaries_df = summarize(training, [panel.columns], folds)
    replicated_df = summaries_df.withColumn(
        "steps_on", F.expr(f"explode(sequence(0, {folds.count - 1}))")
    )
    held_out_fold = F.expr(f"int(pmod(fold - steps_on, {folds.count}))")
    partitioned_df = replicated_df.repartitionById(folds.count, held_out_fold)
    return partitioned_df.mapInArrow(fit_partition, f"{FIT_SCHEMA}, n_folds int")
