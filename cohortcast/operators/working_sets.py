"""Exact lasso paths for feature sets whose moment matrix is too large for a single task.

Each target is fitted on a working set of features, for all splits and a segment of the penalty path
at once, warm-started from its last verified models. A distributed check then tests those fits
against all features (:mod:`cohortcast.operators.optimality`). Fits are accepted up to the first
penalty at which a feature outside the working set violates the optimality conditions, and the
features closest to entering the model are added to the next working set (Qian et al., 2020).
Task memory scales with model size rather than input size.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.values import lookup
from cohortcast.operators.design import DesignMatrix
from cohortcast.operators.optimality import (
    OptimalityChecker,
    FeatureViolations,
    PathSegment,
)
from cohortcast.operators.recipes import Recipe
from cohortcast.operators.task_fits import FitOptions, FeatureSubset, fit_in_tasks
from cohortcast.sources.scratch import Scratch

PENALTIES_PER_SEGMENT = 25

log = logging.getLogger("cohortcast")


def fit_with_working_sets(
    training: DesignMatrix,
    name: str,
    recipe: Recipe,
    options: FitOptions,
    scratch: Scratch,
) -> Iterator[DataFrame]:
    """Fit a lasso or joint lasso, yielding the fit table in chunks verified to be optimal."""
    checker = OptimalityChecker(training, recipe, options)
    targets = training.targets
    searches = [
        _WorkingSetSearch(
            group, checker.columns, options.first_working_set, *checker.outset(group)
        )
        for group in recipe.groups(range(len(targets)))
    ]
    fit_options = replace(options, keep_fold_models=True)
    while searches:
        feature_subsets = [search.panel() for search in searches]
        fits = scratch.store(
            fit_in_tasks(training, {name: recipe}, feature_subsets, fit_options)
        ).frame
        models = fits.select(
            "target", "split", "lambda_idx", "intercept", "positions", "coefs"
        )
        models = models.toArrow().sort_by("lambda_idx")
        segments = [search.runs(models, targets) for search in searches]
        for search, search_segments, violations in zip(
            searches, segments, checker.pressures(segments)
        ):
            search.advance(search_segments, violations)
        n_verified = {
            targets[idx]: search.n_done for search in searches for idx in search.group
        }
        yield fits.where(F.col("lambda_idx") < lookup(n_verified, "target"))
        max_features = max(len(subset.columns) for subset in feature_subsets)
        log.info(
            "verified %d penalties on up to %d features",
            min(n_verified.values()),
            max_features,
        )
        searches = [
            search for search in searches if search.n_done < len(search.penalties)
        ]


@dataclass
class _WorkingSetSearch:
    """Search state for one target, or for a group of jointly fitted targets.

    The first ``n_empty`` penalties have no active features in any split, so they need no check.
    """

    group: list[int]
    columns: np.ndarray
    least_new: int
    penalties: np.ndarray
    n_empty: int
    urgency: np.ndarray
    n_done: int = 0
    kept: np.ndarray = field(default_factory=lambda: np.zeros(0, int))
    starts: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    @property
    def unchecked(self) -> slice:
        """The slice of penalties covered by the next optimality check."""
        start = min(max(self.n_done, self.n_empty), len(self.penalties) - 1)
        return slice(start, start + PENALTIES_PER_SEGMENT)

    @property
    def working_set(self) -> np.ndarray:
        """Indices of the retained features, plus at least as many top-priority candidates."""
        ranked = np.argsort(-self.urgency, kind="stable")
        candidates = ranked[~np.isin(ranked, self.kept)]
        return np.union1d(self.kept, candidates[: max(self.least_new, len(self.kept))])

    def panel(self) -> FeatureSubset:
        """Return the feature subset, penalties and warm starts for the next fit."""
        penalties = self.penalties[self.n_done : self.unchecked.stop]
        columns = self.columns[self.working_set]
        return FeatureSubset(columns, self.group, penalties, self.n_done, self.starts)

    def runs(self, models: pa.Table, targets: tuple[str, ...]) -> list[PathSegment]:
        """Extract this search's unchecked path segments from a table sorted by penalty index."""
        names = models["target"].to_numpy()
        splits = models["split"].to_numpy()
        is_unchecked = models["lambda_idx"].to_numpy() >= self.unchecked.start
        penalties = self.penalties[self.unchecked]
        segments = []
        for target_idx in self.group:
            target_mask = is_unchecked & (names == targets[target_idx])
            for split in np.unique(splits[target_mask]).tolist():
                fits = models.filter(target_mask & (splits == split))
                positions, coefs = (
                    fits[name].combine_chunks() for name in ("positions", "coefs")
                )
                active, col_indices = np.unique(
                    positions.flatten().to_numpy(), return_inverse=True
                )
                path = np.zeros((len(fits), len(active)))
                path[positions.value_parent_indices(), col_indices] = coefs.flatten()
                active = np.searchsorted(self.columns, active)
                intercepts = fits["intercept"].to_numpy()
                segments.append(
                    PathSegment(target_idx, split, penalties, intercepts, active, path)
                )
        return segments

    def advance(
        self, segments: list[PathSegment], violations: FeatureViolations
    ) -> None:
        """Accept fits before the first violation and update the retained features and warm starts."""
        working_set = self.working_set
        n_valid = int(
            np.delete(violations.n_valid, working_set).min(
                initial=len(segments[0].penalties)
            )
        )
        self.urgency = violations.urgency + (violations.n_valid == n_valid)
        self.kept = working_set
        if n_valid:
            self.n_done = self.unchecked.start + n_valid
            still_active = [
                segment.used[segment.path[n_valid - 1 :].any(axis=0)]
                for segment in segments
            ]
            self.kept = np.unique(np.concatenate(still_active))
            for segment in segments:
                coefs = segment.path[n_valid - 1]
                self.starts[segment.split] = (
                    self.columns[segment.used[coefs != 0]],
                    coefs[coefs != 0],
                )
