"""Fitting and cross-validating models for many targets and penalties at once.

Problem size affects only the execution strategy, not the result. If the moments of all features
fit in one task, a single scan is enough. Otherwise, a lasso is solved by the same method on working
sets verified across the cluster, and models that use every feature are solved on matrix tiles.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame

from cohortcast.errors import InputError
from cohortcast.operators.design import DesignMatrix
from cohortcast.operators.moments import for_each_split
from cohortcast.operators.paths import FIT_SCHEMA, RegularizationPaths, collect_paths
from cohortcast.operators.recipes import Recipe
from cohortcast.operators.sampling import Folds
from cohortcast.operators.task_fits import (
    MAX_CELLS_PER_TASK,
    FitOptions,
    FeatureSubset,
    SplitSolver,
    fit_in_tasks,
)
from cohortcast.operators.tiled_fits import fit_tiled
from cohortcast.operators.working_sets import fit_with_working_sets
from cohortcast.sources.scratch import Scratch

TASK_CELLS_SETTING = "spark.cohortcast.taskCells"


def fit(
    training: DesignMatrix, recipe: Recipe, folds: Folds | None = None, **options
) -> RegularizationPaths:
    """Fit one recipe for every target; see :func:`fit_many`."""
    return fit_many(training, {recipe.family: recipe}, folds, **options)[recipe.family]


def fit_many(
    training: DesignMatrix,
    recipes: Mapping[str, Recipe],
    folds: Folds | None = None,
    **options,
) -> dict[str, RegularizationPaths]:
    """Fit the named recipes on the same rows, and cross-validate them if ``folds`` is given.

    Models are trained on the rows with no missing feature or label. Options:

    - ``rows_per_target``: require only the label of the target being fitted, not all labels.
    - ``keep_fold_models``: also keep the coefficients of the cross-validation fits.
    - ``task_cells``: the maximum size at which one task holds the moments of all features. Defaults
      to the session's ``spark.cohortcast.taskCells``, or 40 million values if unset.
    - ``first_working_set``: the initial number of features for a lasso that exceeds that size.
    """
    if not training.targets:
        raise InputError("the design has no labels to fit")
    spark = training.rows.sparkSession
    task_cells = int(spark.conf.get(TASK_CELLS_SETTING, str(MAX_CELLS_PER_TASK)))
    fit_options = FitOptions(folds, **{"task_cells": task_cells, **options})
    if fit_options.rows_per_target and any(
        recipe.family == "joint" for recipe in recipes.values()
    ):
        raise InputError("a joint model needs the same rows for all its targets")
    with Scratch(spark) as scratch:
        fits_df = reduce(
            DataFrame.unionByName,
            _iter_fit_tables(training, recipes, fit_options, scratch),
        )
        return collect_paths(
            fits_df, recipes, training, bool(folds), fit_options.keep_fold_models
        )


def fit_summaries(
    summaries_df: DataFrame, design: DesignMatrix, recipe: Recipe
) -> RegularizationPaths:
    """Fit from stored moments of all terms and targets in ``design``, without reading its rows."""
    recipes = {recipe.family: recipe}
    n_terms = len(design.terms)
    all_features = FeatureSubset(np.arange(n_terms), range(len(design.targets)))
    solver = SplitSolver(recipes, [all_features], n_terms, design.targets)
    fits_df = for_each_split(
        summaries_df, solver, FIT_SCHEMA, None, len(design.targets)
    )
    return collect_paths(fits_df, recipes, design, cross_validated=False)[recipe.family]


def build_panels(
    training: DesignMatrix, recipes: Mapping[str, Recipe]
) -> list[FeatureSubset]:
    """Build one shared feature subset, or one per target if each has its own candidates."""

    def build_subset(indices: range) -> FeatureSubset:
        target_names = [training.targets[idx] for idx in indices]
        required = [
            recipe.needed(training.extent.positions, target_names)
            for recipe in recipes.values()
        ]
        return FeatureSubset(reduce(np.union1d, required), indices)

    target_indices = range(len(training.targets))
    if all(
        isinstance(r.candidates, Mapping) and r.family != "joint"
        for r in recipes.values()
    ):
        return [build_subset(target_indices[idx : idx + 1]) for idx in target_indices]
    return [build_subset(target_indices)]


def _iter_fit_tables(
    training: DesignMatrix,
    recipes: Mapping[str, Recipe],
    options: FitOptions,
    scratch: Scratch,
) -> Iterator[DataFrame]:
    """Choose execution strategies and yield DataFrames that together contain every fit."""
    subsets = build_panels(training, recipes)
    width = max(len(subset.columns) for subset in subsets)
    (name, recipe), *remaining_recipes = recipes.items()
    if min(training.extent.max_rows, width) * width <= options.task_cells:
        yield fit_in_tasks(training, recipes, subsets, options)
    elif remaining_recipes:
        yield from _iter_fit_tables(training, {name: recipe}, options, scratch)
        yield from _iter_fit_tables(training, dict(remaining_recipes), options, scratch)
    elif recipe.family in ("lasso", "joint"):
        yield from fit_with_working_sets(training, name, recipe, options, scratch)
    elif options.rows_per_target or len(subsets) > 1:
        for target in training.targets:
            yield fit_tiled(
                training.for_targets([target]), name, recipe, options, scratch
            )
    else:
        yield fit_tiled(training, name, recipe, options, scratch)
