"""Evaluating predictions against actual values. Pairs are matched by key, never by position.

A pairs DataFrame has the non-null columns ``target``, ``actual`` and ``predicted``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.values import array_literal, pack_finite
from cohortcast.operators.design import DesignMatrix
from cohortcast.operators.joins import join
from cohortcast.operators.scoring import explode_targets


def pair_with_labels(design: DesignMatrix, scores: Column) -> DataFrame:
    """Pair an array of predictions with the design's labels; non-feature columns pass through."""
    passthrough_cols = [
        c for c in design.rows.columns if c not in (*design.feature_columns, "labels")
    ]
    scored_df = design.rows.select(*passthrough_cols, "labels", scores.alias("scores"))
    return _explode_pairs(scored_df, design.targets, passthrough_cols)


def pair_by_key(
    predicted_df: DataFrame, actual_df: DataFrame, key: str, targets: Sequence[str]
) -> DataFrame:
    """Join two DataFrames into pairs; each has one row per key and one column per target."""
    joined_df = join(
        predicted_df.select(key, *targets), actual_df.select(key, *targets), key
    )
    scores, labels = (
        pack_finite([f"{name}_{suffix}" for name in targets]) for suffix in "xy"
    )
    return _explode_pairs(
        joined_df.select(key, labels.alias("labels"), scores.alias("scores")),
        targets,
        [key],
    )


def _explode_pairs(
    scored_df: DataFrame, targets: Sequence[str], passthrough_cols: Sequence[str]
) -> DataFrame:
    pairs = explode_targets(targets, actual=F.col("labels"), predicted=F.col("scores"))
    return scored_df.select(*passthrough_cols, pairs).dropna(
        subset=["actual", "predicted"]
    )


def residual() -> Column:
    """Return the residual, ``actual - predicted``."""
    return F.col("actual") - F.col("predicted")


def errors_by_target(
    pairs_df: DataFrame, targets: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``n_pairs``, ``mse`` and ``extra_aggs`` per target, including those with no pairs."""
    target_col = F.explode(array_literal(targets, "string")).alias("target")
    placeholders_df = pairs_df.sparkSession.range(0, 1, 1, 1).select(target_col)
    return (
        pairs_df.unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("target")
        .agg(
            F.count("actual").alias("n_pairs"),
            F.avg(residual() ** 2).alias("mse"),
            *extra_aggs,
        )
    )


def fit_statistics(pairs_df: DataFrame, is_training: Column) -> DataFrame:
    """Compute training deviances, errors and R-squared, and the test MSE, for each target."""
    train_actual = F.when(is_training, F.col("actual"))
    train_residual = F.when(is_training, residual())
    test_residual = F.when(~is_training, residual())
    variance = F.when(
        F.min(train_actual) < F.max(train_actual), F.var_pop(train_actual)
    ).otherwise(0.0)
    residual_deviance = F.sum(train_residual**2)
    null_deviance = variance * F.count(train_actual)
    return pairs_df.groupBy("target").agg(
        F.count(train_actual).alias("n_train"),
        residual_deviance.alias("residual_deviance"),
        null_deviance.alias("null_deviance"),
        F.avg(train_residual**2).alias("mse"),
        F.sqrt(F.avg(train_residual**2)).alias("rmse"),
        F.avg(F.abs(train_residual)).alias("mae"),
        (1 - F.try_divide(residual_deviance, null_deviance)).alias("r2"),
        F.count(test_residual).alias("n_test"),
        F.avg(test_residual**2).alias("test_mse"),
    )


def bin_by_actual(pairs_df: DataFrame, bin_width: float) -> DataFrame:
    """Aggregate pairs into bins of the actual value, for a predicted-versus-actual plot."""
    # Spark's floor returns a 64-bit integer. Doubles too large for one are already whole numbers.
    scaled = F.col("actual") / bin_width
    bin_idx = F.when(
        F.abs(scaled) < 2.0**52, F.floor(scaled).cast("double")
    ).otherwise(scaled)
    bin_low = (bin_idx * float(bin_width)).alias("bin_low")
    return pairs_df.groupBy(bin_low).agg(
        F.count("*").alias("n_subjects"),
        F.avg("actual").alias("mean_actual"),
        F.avg("predicted").alias("mean_predicted"),
        F.min("predicted").alias("min_predicted"),
        F.max("predicted").alias("max_predicted"),
        F.sqrt(F.avg(residual() ** 2)).alias("rmse"),
    )
