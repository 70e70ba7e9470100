"""High-dimensional lasso fits that avoid computing the full moment matrix."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortcast.errors import InputError
from cohortcast.operators.design import DesignMatrix
from cohortcast.operators.fitting import fit
from cohortcast.operators.paths import RegularizationPaths
from cohortcast.operators.recipes import DerivedGrid, FixedGrid, Recipe
from cohortcast.operators.sampling import ALL_ROWS, Folds
from cohortcast.operators.screening import marginal_fits, strongest
from cohortcast.operators.task_fits import INITIAL_WORKING_SET_SIZE


def fit_working_set_lasso(
    training: DesignMatrix, share: float, first_size: int = INITIAL_WORKING_SET_SIZE
) -> RegularizationPaths:
    """Fit the exact lasso at the fraction ``share`` of each target's maximum penalty (lambda max).

    Few features are active at that penalty, so working sets are worthwhile even when the full
    moment matrix would fit in one task.
    """
    if not 0 < share <= 1 or first_size < 1:
        raise InputError(
            "the penalty's share must be in (0, 1], and the working set not empty"
        )
    recipe = Recipe("lasso", DerivedGrid(shares=(share,)))
    return fit(training, recipe, task_cells=0, first_working_set=first_size)


def fit_screened_lasso(
    training: DesignMatrix, top_k: int, grid: FixedGrid, folds: Folds
) -> RegularizationPaths:
    """Cross-validate a lasso on the dense features and the ``top_k`` most correlated sparse ones.

    Each split ranks features on its own training rows. Ranking once on all rows would leak
    held-out data into feature selection and underestimate the cross-validation error.
    """
    if top_k < 0:
        raise InputError("the number of predictors kept cannot be negative")
    ranked_df = strongest(marginal_fits(training, folds, start=training.n_dense), top_k)
    rows = (
        ranked_df.groupBy("split", "target").agg(F.collect_list("position")).collect()
    )
    top_positions = {(split, target): positions for split, target, positions in rows}
    candidates = {
        (split, target): [
            *range(training.n_dense),
            *top_positions.get((split, target), []),
        ]
        for split in range(ALL_ROWS, folds.count)
        for target in training.targets
    }
    return fit(training, Recipe("lasso", grid, candidates), folds)
