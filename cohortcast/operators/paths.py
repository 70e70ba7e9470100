"""Regularization paths as DataFrames: error curves, penalty selection, coefficients and norms."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cohortcast.errors import FitError, InputError
from cohortcast.functions.values import array_literal
from cohortcast.numerics.arrays import list_array
from cohortcast.operators.design import DesignMatrix
from cohortcast.operators.recipes import Recipe
from cohortcast.operators.sampling import ALL_ROWS, MIN_FOLDS
from cohortcast.operators.scoring import INTERCEPT, LinearModel
from cohortcast.session import materialize

# One row per fit. n_rows and mse refer to the held-out fold, or to the training rows when no fold
# is held out. loss is mse summed over jointly fitted targets. Coefficients are in original units.
# Least squares stores the features it retains; other families store the non-zero coefficients.
_FIT_FIELDS = {
    "recipe": "string",
    "target": "string",
    "split": "long",
    "lambda_value": "double",
    "n_rows": "long",
    "mse": "double",
    "loss": "double",
    "label_mean": "double",
    "intercept": "double",
}
FIT_SCHEMA = (
    "".join(f"{name} {dtype}, " for name, dtype in _FIT_FIELDS.items())
    + "lambda_idx int, positions array<int>, coefs array<double>"
)
SELECTION_RULES = ("min", "1se")
# Errors within this relative tolerance of the minimum are tied; the largest penalty is selected.
TIE_TOLERANCE = 1e-9

# Order each point's folds so that the floating-point sums are deterministic across runs.
_CHOOSE_PENALTIES_SQL = """
    WITH weighted AS (
        SELECT *, if(split = :all_rows, NULL, n_rows) AS n_held FROM {fits}
    ), averaged AS (
        SELECT *, count(n_held) OVER folds AS n_folds,
               sum(n_held * loss) OVER folds / sum(n_held) OVER folds AS cvm,
               sum(n_held * mse) OVER folds / sum(n_held) OVER folds AS target_cvm
        FROM weighted
        WINDOW folds AS (PARTITION BY recipe, target, lambda_idx ORDER BY split
                         ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
    ), spread AS (
        SELECT *, sqrt(sum(n_held * pow(loss - cvm, 2)) OVER folds / n_rows
                       / nullif(n_folds - 1, 0)) AS cvsd
        FROM averaged
        WINDOW folds AS (PARTITION BY recipe, target, lambda_idx)
    ), curves AS (
        SELECT *, min(cvm) OVER path AS lowest, max(lambda_idx) OVER path AS last_idx
        FROM spread WHERE split = :all_rows
        WINDOW path AS (PARTITION BY recipe, target)
    ), best AS (
        SELECT *, min(if(cvm <= lowest * (1 + :tie), struct(lambda_idx, cvm + cvsd AS high), NULL))
                  OVER (PARTITION BY recipe, target) AS best
        FROM curves
    )
    SELECT * EXCEPT (split, mse, loss, n_held, lowest, last_idx, best), mse AS train_mse,
           lambda_idx = coalesce(best['lambda_idx'], last_idx) AS is_min,
           lambda_idx = min(if(cvm <= best['high'], lambda_idx, last_idx))
                        OVER (PARTITION BY recipe, target) AS is_1se
    FROM best
"""


@dataclass(frozen=True)
class RegularizationPaths:
    """One recipe's fits on the full training set. ``points`` has one row per target and penalty.

    Each point has its coefficients, ``train_mse``, the cross-validation error ``cvm``, its standard
    error ``cvsd``, and ``target_cvm``, the target's contribution to a joint model's error.
    ``is_min`` flags the minimum error and ``is_1se`` the largest penalty within one standard error
    of it. Without folds, both flag the smallest penalty, which has the lowest training error.
    ``unlisted`` is the coefficient of terms not stored: 0, or null if least squares dropped them.
    """

    points: DataFrame
    terms: tuple[str, ...]
    targets: tuple[str, ...]
    marked: Sequence[Row]
    fold_fits: DataFrame | None = None
    unlisted: float | None = 0.0

    @property
    def n_rows(self) -> int:
        """The number of training rows, or the maximum if it varies by target."""
        return max(point.n_rows for point in self.marked)

    def picks(self, rule: str = "min") -> dict[str, Row]:
        """Return the point selected by ``rule`` for each target."""
        if rule not in SELECTION_RULES:
            raise InputError(f"unknown rule {rule}; use {' or '.join(SELECTION_RULES)}")
        selected = {point.target: point for point in self.marked if point[f"is_{rule}"]}
        return {target: selected[target] for target in self.targets}

    def total_cvm(self, targets: Sequence[str] | None = None) -> float:
        """Sum the minimum cross-validation errors over ``targets`` (default: all targets)."""
        selected = self.picks()
        return sum(selected[target].target_cvm for target in targets or self.targets)

    def model(self, rule: str = "min") -> LinearModel:
        """Build the prediction model from each target's fit at the penalty selected by ``rule``."""
        return self._as_model(self.picks(rule))

    def fold_models(self, rule: str = "min") -> dict[int, LinearModel]:
        """Return the models at the selected penalties, keyed by held-out fold."""
        if self.fold_fits is None:
            raise InputError(
                "fit with keep_fold_models=True to get the models of the folds"
            )
        selected_keys = [
            f"{target}:{point.lambda_idx}" for target, point in self.picks(rule).items()
        ]
        fits = self.fold_fits.where(
            F.concat_ws(":", "target", "lambda_idx").isin(selected_keys)
        ).collect()
        return {
            fold: self._as_model({fit.target: fit for fit in fits if fit.split == fold})
            for fold in {fit.split for fit in fits}
        }

    def chosen(self, *rules: str) -> DataFrame:
        """Return the selected points, with one row per ``rule`` that selects each point."""
        matched_rules = F.array(
            *(F.when(F.col(f"is_{rule}"), rule) for rule in rules or SELECTION_RULES)
        )
        return self.points.withColumn("rule", F.explode(F.array_compact(matched_rules)))

    def curve(self) -> DataFrame:
        """Return the cross-validation curve: error, standard error band, RMSE and selection flags."""
        return self.points.select(
            "target",
            "lambda_idx",
            "lambda_value",
            "cvm",
            (F.col("cvm") - F.col("cvsd")).alias("cv_low"),
            (F.col("cvm") + F.col("cvsd")).alias("cv_high"),
            F.sqrt("cvm").alias("cv_rmse"),
            "is_min",
            "is_1se",
        )

    def coefficients(self, *rules: str, zeros: bool = True) -> DataFrame:
        """Return ``term`` and ``coef`` rows for the points selected by ``rules``, or all points."""
        positions = F.concat(F.array(F.lit(-1)), "positions")
        if zeros:
            positions = F.array_union(
                positions, F.sequence(F.lit(-1), F.lit(len(self.terms) - 1))
            )
        stored_coefs = F.concat(F.array("intercept"), "coefs").alias("listed")
        points_df = self.chosen(*rules) if rules else self.points
        keys = [
            "target",
            *["rule"] * bool(rules),
            "lambda_idx",
            "lambda_value",
            "n_rows",
        ]
        exploded_df = points_df.select(
            *keys, stored_coefs, positions.alias("positions")
        ).select(*keys, "listed", F.posexplode("positions").alias("place", "position"))
        term = array_literal((INTERCEPT, *self.terms), "string")[F.col("position") + 1]
        coef = F.when(
            F.col("place") < F.size("listed"), F.col("listed")[F.col("place")]
        )
        coef = coef.otherwise(self.unlisted)
        return exploded_df.select(*keys, term.alias("term"), coef.alias("coef"))

    def _as_model(self, fits: dict[str, Row]) -> LinearModel:
        def get_weights(fit: Row) -> dict[str, float]:
            stored_coefs = zip(fit.positions, fit.coefs)
            return {INTERCEPT: fit.intercept} | {
                self.terms[p]: c for p, c in stored_coefs if c
            }

        return LinearModel(
            {t: get_weights(fits[t]) if t in fits else {} for t in self.targets}
        )


def l1_norm() -> Column:
    """Return the L1 norm of a point's coefficients, excluding the intercept."""
    total = F.aggregate("coefs", F.lit(0.0), lambda acc, c: acc + F.abs(c))
    return total.alias("l1_norm")


def l2_penalty() -> Column:
    """Return the squared L2 norm of a point's coefficients, excluding the intercept."""
    total = F.aggregate("coefs", F.lit(0.0), lambda acc, c: acc + c * c)
    return total.alias("l2_penalty")


def n_nonzero() -> Column:
    """Count a point's non-zero feature coefficients."""
    return F.size(F.array_remove("coefs", 0.0)).alias("n_nonzero")


def build_fit_batch(
    positions: np.ndarray,
    path: np.ndarray,
    coef_mask: np.ndarray,
    first_idx: int = 0,
    **fields,
) -> pa.RecordBatch:
    """Build one fit table row per penalty from the ``path`` coefficients selected by ``coef_mask``.

    ``fields`` supplies the remaining columns, each as a scalar or as one value per penalty.
    """
    columns = {
        name: np.broadcast_to(fields[name], len(path)).tolist() for name in _FIT_FIELDS
    }
    columns["lambda_idx"] = np.arange(first_idx, first_idx + len(path), dtype=np.int32)
    columns["positions"] = list_array(
        np.broadcast_to(positions, path.shape), pa.int32(), coef_mask
    )
    columns["coefs"] = list_array(path, pa.float64(), coef_mask)
    return pa.record_batch(columns)


def choose_penalties(fits_df: DataFrame) -> DataFrame:
    """Reduce fits to :class:`RegularizationPaths` points with one shuffle by recipe and target."""
    sql_params = {"all_rows": ALL_ROWS, "tie": TIE_TOLERANCE}
    partitioned_df = fits_df.repartition("recipe", "target")
    return fits_df.sparkSession.sql(
        _CHOOSE_PENALTIES_SQL, sql_params, fits=partitioned_df
    )


def collect_paths(
    fits_df: DataFrame,
    recipes: Mapping[str, Recipe],
    design: DesignMatrix,
    cross_validated: bool,
    keep_fold_models: bool = False,
) -> dict[str, RegularizationPaths]:
    """Materialize the fits and select penalties; raise ``FitError`` if a target has too few rows.

    Only the points used for prediction are collected: at most two per recipe and target.
    """
    if keep_fold_models:
        fits_df = materialize(fits_df)
    points_df = materialize(choose_penalties(fits_df))
    selected = points_df.where("is_min OR is_1se").collect()
    fold_counts = {point.target: point.n_folds for point in selected}
    for target in design.targets:
        if cross_validated and fold_counts.get(target, 0) < MIN_FOLDS:
            raise FitError(
                f"cross-validation needs {MIN_FOLDS} non-empty folds of complete training rows,"
                f" but {target} has {fold_counts.get(target, 0)}"
            )
        if target not in fold_counts:
            raise FitError(f"there is no complete training row for {target}")

    def build_paths(recipe: str) -> RegularizationPaths:
        matches_recipe = F.col("recipe") == recipe
        recipe_selected = [point for point in selected if point.recipe == recipe]
        fold_fits_df = (
            fits_df.where(matches_recipe & (F.col("split") != ALL_ROWS))
            if keep_fold_models
            else None
        )
        default_coef = None if recipes[recipe].family == "ols" else 0.0
        recipe_df = points_df.where(matches_recipe)
        return RegularizationPaths(
            recipe_df,
            design.terms,
            design.targets,
            recipe_selected,
            fold_fits_df,
            default_coef,
        )

    return {recipe: build_paths(recipe) for recipe in recipes}
