"""Distributed check of the KKT optimality conditions for many lasso fits across all features.

A fit is optimal if no feature's covariance with the residuals, divided by the feature's standard
deviation, exceeds the penalty. These covariances are a single matrix product of residuals and
features. It is partitioned into feature blocks and salted row buckets (lanes), so no task holds
more than one block, and only two values per feature and target are collected to the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.errors import FitError
from cohortcast.numerics.arrays import feature_chunks, to_matrix
from cohortcast.numerics.summaries import MarginalMoments
from cohortcast.operators import moments
from cohortcast.operators.design import DesignMatrix
from cohortcast.operators.recipes import Recipe
from cohortcast.operators.sampling import ALL_ROWS
from cohortcast.operators.task_fits import FitOptions
from cohortcast.operators.tiles import serialize_arrays, deserialize_arrays
from cohortcast.session import estimate_input_tasks

# Relative margin by which a gradient must exceed the penalty to be a violation rather than noise.
KKT_TOLERANCE = 1e-9
# A feature whose gradient exceeds this fraction of the penalty is likely to enter the model.
NEAR_VIOLATION_RATIO = 0.9
PRODUCT_CELLS = 16_000_000

_PARTIAL_SCHEMA = "block long, arrays binary"


class PathSegment(NamedTuple):
    """Fits for one target and split: one ``path`` row per penalty, over the ``used`` features."""

    target: int
    split: int
    penalties: np.ndarray
    intercepts: np.ndarray
    used: np.ndarray
    path: np.ndarray


class FeatureViolations(NamedTuple):
    """Per-feature count of penalties before the first KKT violation, and priority for inclusion."""

    n_valid: np.ndarray
    urgency: np.ndarray


class OptimalityChecker:
    """KKT checker for one recipe. Collects feature means, deviations and slopes on construction."""

    def __init__(
        self, training: DesignMatrix, recipe: Recipe, options: FitOptions
    ) -> None:
        self.training = training
        self.recipe = recipe
        self.options = options
        self.columns = recipe.needed(training.extent.positions, training.targets)
        self.margins = {}
        for row in _compute_gradient_stats(
            training, recipe, self.columns, options
        ).collect():
            arrays = deserialize_arrays(row.arrays)
            self.margins |= {
                (row.split, target): arrays for target in arrays["targets"].tolist()
            }
        for target_idx, target in enumerate(training.targets):
            if (ALL_ROWS, target_idx) not in self.margins:
                raise FitError(f"there is no complete training row for {target}")
        scales = {key: arrays["unit"] for key, arrays in self.margins.items()}
        self._units = training.rows.sparkSession.sparkContext.broadcast(scales)

    def outset(self, group: list[int]) -> tuple[np.ndarray, int, np.ndarray]:
        """Return a target group's penalties, number of intercept-only fits and feature slopes."""
        stats = self.margins[ALL_ROWS, group[0]]
        slopes = stats[f"slopes_{group[0]}"]
        n_terms = len(self.training.terms)
        penalties = self.recipe.grid.penalties(
            "lasso", slopes[None], stats["n_rows"], n_terms
        )
        lambda_max = max(
            arrays.get(f"largest_{group[0]}", 0) for arrays in self.margins.values()
        )
        return penalties, int(np.count_nonzero(penalties >= lambda_max)), slopes

    def pressures(
        self, groups: Sequence[Sequence[PathSegment]]
    ) -> list[FeatureViolations]:
        """Find KKT violations per segment group from each feature's max gradient across splits."""
        spark = self.training.rows.sparkSession
        scales_bc = self._units
        segments = [segment for group in groups for segment in group]
        n_cells = len(self.columns) * sum(
            len(segment.penalties) for segment in segments
        )
        n_blocks = min(len(self.columns), math.ceil(n_cells / PRODUCT_CELLS))
        blocks = np.array_split(np.arange(len(self.columns)), n_blocks)
        layout = [
            [(segment.split, segment.target, segment.penalties) for segment in group]
            for group in groups
        ]

        def check_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block, products in _sum_products_by_block(batches).items():
                violations = []
                for group in layout:
                    squared_norms: dict[int, np.ndarray] = defaultdict(float)
                    for split, target, penalties in group:
                        segment_products, products = np.split(
                            products, [len(penalties)]
                        )
                        squared_norms[split] += (
                            segment_products
                            * scales_bc.value[split, target][blocks[block]]
                        ) ** 2
                    violations.append(
                        _find_violations(
                            np.sqrt(np.max([*squared_norms.values()], axis=0)),
                            penalties,
                        )
                    )
                yield _build_partial_batch(block, found=np.array(violations))

        segments_bc = spark.sparkContext.broadcast(
            [tuple(segment) for segment in segments]
        )
        partial_df = self._residuals_beside_features(segments_bc, blocks)
        if n_blocks == 1:
            n_scan_tasks = max(
                spark.sparkContext.defaultParallelism,
                estimate_input_tasks(self.training.rows),
            )
            n_salts = math.ceil(n_scan_tasks / moments.rows_per_task(n_cells))
        else:
            rows_per_salt = moments.rows_per_task(
                len(blocks[0]) + n_cells // len(self.columns)
            )
            n_salts = math.ceil(self.margins[ALL_ROWS, 0]["n_rows"] / rows_per_salt)
        while n_salts > 1:
            partial_df = _repartition_by_block(
                partial_df, n_blocks, n_salts
            ).mapInArrow(_emit_partial_sums, _PARTIAL_SCHEMA)
            n_salts = math.ceil(n_salts / moments.MERGE_FAN_IN)
        results = sorted(
            _repartition_by_block(partial_df, n_blocks, 1)
            .mapInArrow(check_blocks, _PARTIAL_SCHEMA)
            .collect()
        )
        segments_bc.destroy()
        violations = np.concatenate(
            [deserialize_arrays(row.arrays)["found"] for row in results], axis=2
        )
        return [FeatureViolations(*pair) for pair in violations]

    def _residuals_beside_features(
        self, segments_bc, blocks: list[np.ndarray]
    ) -> DataFrame:
        """Emit the features and the residuals of all broadcast segments per row chunk and block.

        Residuals are 0 for rows the model was not trained on. With a single block, the product
        fits in the scan task, which aggregates map-side and emits only the sum instead of the rows.
        """
        training = self.training
        columns = self.columns
        folds = self.options.folds
        n_dense = training.n_dense
        n_terms = len(training.terms)
        n_labels = len(training.targets)
        means = self.margins[ALL_ROWS, 0]["means"]
        rows_per_target = self.options.rows_per_target

        def compute_partials(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            products = 0.0
            for chunk, features, is_complete in feature_chunks(
                batches, columns, n_dense, n_terms
            ):
                labels = to_matrix(chunk["labels"], n_labels)
                is_complete &= rows_per_target or np.isfinite(labels).all(axis=1)
                features = features[is_complete] - means
                labels = labels[is_complete]
                fold_ids = chunk["fold"].to_numpy()[is_complete]
                residuals = []
                for target, split, _, intercepts, used, path in segments_bc.value:
                    centred = labels[:, [target]] - (intercepts + path @ means[used])
                    train_mask = (
                        np.isfinite(labels[:, [target]]) & (fold_ids != split)[:, None]
                    )
                    residuals.append(
                        np.where(train_mask, centred - features[:, used] @ path.T, 0.0)
                    )
                residuals = np.hstack(residuals)
                if len(blocks) == 1:
                    products += residuals.T @ features
                    continue
                for block, block_cols in enumerate(blocks):
                    yield _build_partial_batch(
                        block, residuals=residuals, features=features[:, block_cols]
                    )
            if np.ndim(products):
                yield _build_partial_batch(0, products=products)

        fold = (folds.of(training.key) if folds else F.lit(0)).alias("fold")
        rows = training.labelled().rows.select(
            fold, "labels", *training.feature_columns
        )
        return rows.mapInArrow(compute_partials, _PARTIAL_SCHEMA)


def _compute_gradient_stats(
    training: DesignMatrix, recipe: Recipe, columns: np.ndarray, options: FitOptions
) -> DataFrame:
    """Compute gradient scale factors (``unit``) and each target group's max slope, per split."""
    targets = training.targets

    def compute_split_stats(split: moments.TrainingSplit) -> Iterator[pa.RecordBatch]:
        train = split.train
        groups = recipe.groups(split.targets)
        squares = train.squares[: len(columns)]
        if not np.isfinite(squares).all():
            raise FitError(
                "a feature has values whose squares are too large for a double"
            )
        for group_subset in (
            [groups] if recipe.candidates is None else [[group] for group in groups]
        ):
            is_allowed = np.zeros(len(columns), bool)
            is_allowed[
                recipe.allowed(columns, split.number, targets[group_subset[0][0]])
            ] = True
            scale = is_allowed / np.sqrt(
                np.where(squares, squares, np.inf) * train.count
            )
            arrays = {
                "targets": np.concatenate(group_subset),
                "n_rows": train.count,
                "unit": scale,
            }
            for group in group_subset:
                slopes = np.linalg.norm(train.slopes[group], axis=0) * is_allowed
                arrays[f"largest_{group[0]}"] = slopes.max()
                if split.number == ALL_ROWS:
                    arrays |= {
                        f"slopes_{group[0]}": slopes,
                        "means": train.mean[: len(columns)],
                    }
            yield pa.record_batch(
                {"split": [split.number], "arrays": [serialize_arrays(**arrays)]}
            )

    summary_kwargs = {
        "kind": MarginalMoments,
        "rows_per_target": options.rows_per_target,
    }
    marginals_df = moments.summarize(
        training, [columns], options.folds, **summary_kwargs
    )
    schema = "split long, arrays binary"
    return moments.for_each_split(
        marginals_df,
        compute_split_stats,
        schema,
        options.folds,
        len(targets),
        **summary_kwargs,
    )


def _find_violations(gradients: np.ndarray, penalties: np.ndarray) -> FeatureViolations:
    """Find KKT violations in absolute gradients of shape ``(n_penalties, n_features)``."""
    thresholds = penalties[:, None]
    n_valid, n_safe = (
        np.cumprod(gradients <= ratio * thresholds, axis=0).sum(axis=0)
        for ratio in (1 + KKT_TOLERANCE, NEAR_VIOLATION_RATIO)
    )
    near_violation_idx = np.minimum(n_safe, len(penalties) - 1)
    gradient = gradients[near_violation_idx, np.arange(gradients.shape[1])]
    return FeatureViolations(
        n_valid,
        np.arctan2(gradient, penalties[near_violation_idx]) / 2 - near_violation_idx,
    )


def _repartition_by_block(
    partial_df: DataFrame, n_blocks: int, lanes: int
) -> DataFrame:
    partition_id = F.expr(f"int(block * {lanes} + spark_partition_id() % {lanes})")
    return partial_df.withColumn("task", partition_id).repartitionById(
        n_blocks * lanes, "task"
    )


def _sum_products_by_block(batches: Iterator[pa.RecordBatch]) -> dict[int, np.ndarray]:
    """Sum the partial products per block, computing them from residuals and features if needed."""
    totals: dict[int, np.ndarray] = defaultdict(float)
    for batch in batches:
        for block, serialized in zip(batch["block"].to_pylist(), batch["arrays"]):
            partial = deserialize_arrays(serialized.as_py())
            if "products" not in partial:
                partial["products"] = partial["residuals"].T @ partial["features"]
            totals[block] += partial["products"]
    return totals


def _emit_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, products in _sum_products_by_block(batches).items():
        yield _build_partial_batch(block, products=products)


def _build_partial_batch(block: int, **arrays: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"block": [block], "arrays": [serialize_arrays(**arrays)]})
