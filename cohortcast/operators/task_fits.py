"""Task-local fitting: each split is solved in the task that merges its moments in memory."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortcast.numerics.standardized import StandardizedProblem
from cohortcast.numerics.summaries import MarginalMoments
from cohortcast.operators import moments
from cohortcast.operators.design import DesignMatrix
from cohortcast.operators.moments import TrainingSplit
from cohortcast.operators.paths import FIT_SCHEMA, build_fit_batch
from cohortcast.operators.recipes import SOLVERS, Recipe
from cohortcast.operators.sampling import ALL_ROWS, Folds
from cohortcast.operators.strips import for_each_wide_split

# One task solves a split while min(rows, features) * features stays below this (320 MB): about
# 6,300 features in use for any number of rows. Larger problems are solved across the cluster.
MAX_CELLS_PER_TASK = 40_000_000
INITIAL_WORKING_SET_SIZE = 200
# Minimum number of multiplications that justifies the overhead of a separate task.
WORK_PER_TASK = 1e9
# Folds are merged in strips when there are at least this many features and more rows than features.
WIDE_PANEL = 1_500


@dataclass(frozen=True)
class FitOptions:
    """Options for model fitting; see :func:`cohortcast.operators.fitting.fit_many`."""

    folds: Folds | None = None
    rows_per_target: bool = False
    keep_fold_models: bool = False
    task_cells: int = MAX_CELLS_PER_TASK
    first_working_set: int = INITIAL_WORKING_SET_SIZE


@dataclass(frozen=True)
class FeatureSubset:
    """Sorted feature positions and the indices of the targets to fit on them.

    To fit only a segment of the paths, set ``penalties`` and their starting index, ``first_idx``.
    A lasso then warm-starts from each split's model in ``starts``, as (positions, coefficients).
    """

    columns: np.ndarray
    targets: Sequence[int]
    penalties: np.ndarray | None = None
    first_idx: int = 0
    starts: Mapping[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)


def fit_in_tasks(
    training: DesignMatrix,
    recipes: Mapping[str, Recipe],
    subsets: Sequence[FeatureSubset],
    options: FitOptions,
) -> DataFrame:
    """Fit every recipe on every feature subset in a single scan and return the fit table."""
    folds, targets = options.folds, training.targets
    kwargs = {
        "rows_per_target": options.rows_per_target,
        "panel_targets": [s.targets for s in subsets],
    }
    solver = SplitSolver(
        recipes, subsets, len(training.terms), targets, options.keep_fold_models
    )
    layout, (first, *others) = (
        _task_layout(training, recipes, subsets, options),
        subsets,
    )
    if (
        folds
        and not others
        and WIDE_PANEL <= len(first.columns) < training.extent.max_rows
    ):
        layout["rows_per_target"] = options.rows_per_target
        return for_each_wide_split(
            training, first.columns, first.targets, solver, FIT_SCHEMA, folds, **layout
        )
    summaries = moments.summarize(
        training, [subset.columns for subset in subsets], folds, **kwargs
    )
    kwargs |= layout
    return moments.for_each_split(
        summaries, solver, FIT_SCHEMA, folds, len(targets), **kwargs
    )


def _task_layout(
    training: DesignMatrix,
    recipes: Mapping[str, Recipe],
    subsets: Sequence[FeatureSubset],
    options: FitOptions,
) -> dict[str, int]:
    """Choose a parallelism of up to about two tasks per core, as each task copies the moments."""
    n_splits = 1 + (options.folds.count if options.folds else 0)
    targets = training.targets
    n_cores = training.rows.sparkSession.sparkContext.defaultParallelism
    tasks_per_split = 2 * n_cores / (n_splits * len(subsets))
    if len(subsets) > 1:
        max_width = len(targets) + max(len(subset.columns) for subset in subsets)
        n_cells = moments.max_summary_cells(
            [max_width], n_splits * (1 + options.rows_per_target), training
        )
        return {
            "splits_per_task": (
                math.ceil(0.5 / tasks_per_split) if n_cells <= MAX_CELLS_PER_TASK else 1
            )
        }
    if (
        any(recipe.family == "joint" for recipe in recipes.values())
        or len(subsets[0].targets) == 1
    ):
        return {}
    width = max(
        len(r.allowed(subsets[0].columns, ALL_ROWS, targets[0]))
        for r in recipes.values()
    )
    cost = len(targets) * width * min(training.extent.max_rows, width) ** 2
    return {
        "shards": max(
            1, math.ceil(min(cost / WORK_PER_TASK, tasks_per_split, len(targets)))
        )
    }


@dataclass(frozen=True)
class SplitSolver:
    """Fits regularization paths from one split's moments, ordered as subset features then labels."""

    recipes: Mapping[str, Recipe]
    panels: Sequence[FeatureSubset]
    n_terms: int
    targets: tuple[str, ...]
    keep_fold_models: bool = False

    def __call__(self, split: TrainingSplit) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=1)
        def standardize(candidates: tuple[int, ...]) -> StandardizedProblem:
            return StandardizedProblem(split.train, np.array(candidates, dtype=int))

        subset = self.panels[split.panel]
        marginals = [
            m.margins(len(self.targets)) for m in (split.train, split.held_out) if m
        ]
        all_rows = MarginalMoments.merge(marginals)
        for name, recipe in self.recipes.items():
            for group in recipe.groups(split.targets):
                labels = len(subset.columns) + np.array(group)
                penalties = self._penalties(recipe, subset, all_rows, group)
                candidates = recipe.allowed(
                    subset.columns, split.number, self.targets[group[0]]
                )
                problem = standardize(tuple(candidates.tolist()))
                warm_start = {}
                if recipe.family == "lasso" and split.number in subset.starts:
                    positions, coefs = subset.starts[split.number]
                    signs = np.zeros(len(subset.columns))
                    signs[np.searchsorted(subset.columns, positions)] = np.sign(coefs)
                    warm_start["signs"] = signs[problem.columns]
                fill_value = np.nan if recipe.family == "ols" else 0.0
                paths = np.full(
                    (len(labels), len(penalties), len(subset.columns)), fill_value
                )
                scaled_coefs = SOLVERS[recipe.family](
                    problem, labels, penalties, **warm_start
                )
                paths[:, :, problem.columns] = scaled_coefs / problem.scale
                yield from self._describe(name, split, labels, penalties, paths)

    def _penalties(
        self,
        recipe: Recipe,
        subset: FeatureSubset,
        all_rows: MarginalMoments,
        group: list[int],
    ) -> np.ndarray:
        """Return a target group's penalty grid, derived from all rows so every split shares it."""
        if subset.penalties is not None:
            return subset.penalties
        candidates = recipe.allowed(subset.columns, ALL_ROWS, self.targets[group[0]])
        slopes = all_rows.slopes[group][:, candidates]
        return recipe.grid.penalties(
            recipe.family, slopes, all_rows.count, self.n_terms
        )

    def _describe(
        self,
        name: str,
        split: TrainingSplit,
        labels: np.ndarray,
        penalties: np.ndarray,
        paths: np.ndarray,
    ) -> Iterator[pa.RecordBatch]:
        """Yield fit table batches for a group of jointly fitted labels."""
        subset = self.panels[split.panel]
        recipe = self.recipes[name]
        features = np.flatnonzero(recipe.listed(paths).any(axis=(0, 1)))
        paths = paths[:, :, features]
        intercepts, errors = zip(
            *(_evaluate_path(split, features, *fit) for fit in zip(labels, paths))
        )
        coef_slice = slice(
            None if self.keep_fold_models or split.number == ALL_ROWS else 0
        )
        for label, path, intercept, error in zip(labels, paths, intercepts, errors):
            yield build_fit_batch(
                subset.columns[features[coef_slice]],
                path[:, coef_slice],
                recipe.listed(path[:, coef_slice]),
                subset.first_idx,
                recipe=name,
                target=self.targets[label - len(subset.columns)],
                split=split.number,
                lambda_value=penalties,
                n_rows=(split.held_out or split.train).count,
                mse=error,
                loss=np.sum(errors, axis=0),
                label_mean=split.train.mean[label],
                intercept=intercept,
            )


def _evaluate_path(
    split: TrainingSplit, features: np.ndarray, label: int, path: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a path's intercepts and held-out MSEs, or training MSEs if no rows are held out.

    Both are computed from the moments, so cross-validation needs no second scan.
    """
    columns = np.append(features, label)
    residual_weights = np.column_stack([-np.nan_to_num(path), np.ones(len(path))])
    eval_moments = split.held_out or split.train
    bias = residual_weights @ eval_moments.distance_from(split.train)[columns]
    variance = (
        eval_moments.sum_of_squares(columns, residual_weights) / eval_moments.count
    )
    # Use extended precision: in a sum of doubles, a huge feature mean would round the other terms.
    intercepts = residual_weights @ split.train.mean[columns].astype(np.longdouble)
    return intercepts.astype(float), variance + bias**2
