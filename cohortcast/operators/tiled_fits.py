"""Distributed least squares and ridge regression, partitioned by both features and rows.

These models use every feature, so their normal equations are solved directly on the tile table:
least squares by block elimination, and all ridge penalties at once by the conjugate gradient method
(Chronopoulos and Gear, 1989). Each iteration joins tiles without rescanning the training rows.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.errors import FitError
from cohortcast.numerics.solvers import independent_features
from cohortcast.operators.design import DesignMatrix
from cohortcast.operators.paths import FIT_SCHEMA, build_fit_batch
from cohortcast.operators.recipes import Recipe
from cohortcast.operators.sampling import ALL_ROWS
from cohortcast.operators.task_fits import FitOptions
from cohortcast.operators.tiles import (
    BLOCK_SCHEMA,
    TILE_KEYS,
    Arrays,
    build_block_row,
    compute_tiles,
    serialize_arrays,
    aggregate_by_block,
    deserialize_arrays,
    with_tile_products,
)
from cohortcast.sources.scratch import Scratch

# Conjugate gradient convergence threshold, relative to the initial gradient norm.
TOLERANCE = 1e-12
# Minimum block size regardless of task memory; smaller blocks would only add iterations.
SMALLEST_BLOCK = 32


def fit_tiled(
    training: DesignMatrix,
    name: str,
    recipe: Recipe,
    options: FitOptions,
    scratch: Scratch,
) -> DataFrame:
    """Return the fit table for one recipe, using tiles sized to fit in a task's memory."""
    columns = recipe.needed(training.extent.positions, training.targets)
    block_size = max(SMALLEST_BLOCK, math.isqrt(options.task_cells) // 2)
    blocks = np.array_split(columns, max(1, math.ceil(len(columns) / block_size)))
    tiles = scratch.store(
        compute_tiles(training, blocks, options.folds), 2 * block_size**2
    ).frame
    facts = tiles.where("block = other").selectExpr("split", "block", "facts AS arrays")
    train_tiles, eval_tiles = (
        tiles.selectExpr(*TILE_KEYS, f"{c} AS tile") for c in ("fitted", "judged")
    )

    problem = _TiledProblem.prepare(training, name, recipe, blocks, facts)
    if recipe.family == "ols":
        state = _solve_gauss_jordan(train_tiles, problem, scratch)
    else:
        state = _solve_conjugate_gradient(train_tiles, facts, problem, scratch)
    blocks_df = with_tile_products(
        state, eval_tiles, len(blocks), _compute_error_terms
    ).unionByName(facts)
    return _aggregate_block_results(
        aggregate_by_block(blocks_df, problem.describe, FIT_SCHEMA)
    )


@dataclass(frozen=True)
class _TiledProblem:
    """Problem definition shared by all tasks. Coefficients are indexed [target, penalty, feature]."""

    name: str
    recipe: Recipe
    blocks: list[np.ndarray]
    targets: tuple[str, ...]
    penalties: np.ndarray

    @classmethod
    def prepare(
        cls,
        training: DesignMatrix,
        name: str,
        recipe: Recipe,
        blocks: list[np.ndarray],
        facts: DataFrame,
    ) -> _TiledProblem:
        """Build the penalty grids, collecting one slope per target and feature to the driver."""
        full_data_rows = facts.where(F.col("split") == ALL_ROWS).collect()
        if not full_data_rows:
            raise FitError("there is no complete training row")
        block_stats = [deserialize_arrays(row.arrays) for row in sorted(full_data_rows)]
        slopes = np.hstack([block["slopes"] for block in block_stats])
        slopes *= _build_feature_mask(
            recipe, np.concatenate(blocks), ALL_ROWS, training.targets
        )
        n_rows = int(block_stats[0]["n_rows"])
        n_terms = len(training.terms)
        grids = [
            recipe.grid.penalties(recipe.family, row[None], n_rows, n_terms)
            for row in slopes
        ]
        return cls(name, recipe, blocks, training.targets, np.array(grids)[:, :, None])

    def allowed(self, split: int, block: int) -> np.ndarray:
        """Return a mask of the block's features that each target may use."""
        return _build_feature_mask(self.recipe, self.blocks[block], split, self.targets)

    def describe(
        self, split: int, block: int, arrays: Arrays
    ) -> Iterator[pa.RecordBatch]:
        """Yield a block's coefficients in original units, with its partial intercepts and errors."""
        errors = np.nansum(arrays["coefs"] * arrays["error_terms"], axis=2)
        errors += arrays["null_error"][:, None] / len(self.blocks)
        for target_idx, path in enumerate(arrays["coefs"] * arrays["unit"]):
            yield build_fit_batch(
                self.blocks[block],
                path,
                self.recipe.listed(path),
                recipe=self.name,
                target=self.targets[target_idx],
                split=split,
                lambda_value=self.penalties[target_idx, :, 0],
                n_rows=int(arrays["n_rows"]),
                mse=errors[target_idx],
                loss=errors[target_idx],
                label_mean=arrays["label_means"][target_idx],
                intercept=-np.nan_to_num(path) @ arrays["feature_means"],
            )


def _solve_gauss_jordan(
    tiles: DataFrame, problem: _TiledProblem, scratch: Scratch
) -> DataFrame:
    """Reduce the diagonal tiles' slopes to ``coefs`` by block Gauss-Jordan elimination.

    Features are processed in order. Any that are collinear with earlier features are excluded
    and get NaN coefficients.
    """

    def solve_pivot(
        step: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            pivot = deserialize_arrays(row["pivot"])
            rhs = deserialize_arrays(row["tile"])["tile"]
            gram = pivot["tile"] * problem.allowed(row["split"], step)[0]
            independent = independent_features(gram, int(pivot["max_rank"]))
            if is_pivot := row["block"] == step:
                rhs = -np.eye(len(gram))
            weights = np.zeros_like(rhs)
            weights[independent] = np.linalg.solve(
                gram[independent][:, independent], rhs[independent]
            )
            if is_pivot:
                weights[:, np.setdiff1d(np.arange(len(gram)), independent)] = np.nan
            arrays = {
                "weights": weights,
                "slopes": pivot["slopes"],
                "n_kept": len(independent),
            }
            yield build_block_row(
                row["split"],
                row["block"],
                arrays=serialize_arrays(stays=not is_pivot, **arrays),
            )

    def eliminate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            current = deserialize_arrays(row["tile"])
            pivot = deserialize_arrays(row["arrays"])
            updated = {}
            if row["beside"]:
                delta = deserialize_arrays(row["beside"])["tile"] @ pivot["weights"]
                updated["tile"] = pivot["stays"] * current["tile"] - delta
            if row["block"] == row["other"]:
                updated["slopes"] = (
                    pivot["stays"] * current["slopes"]
                    - pivot["slopes"] @ pivot["weights"]
                )
                updated["max_rank"] = current["max_rank"] - pivot["n_kept"]
            yield build_block_row(
                row["split"],
                row["block"],
                other=row["other"],
                tile=serialize_arrays(**updated),
            )

    def extract_coefs(
        split: int, block: int, arrays: Arrays
    ) -> Iterator[pa.RecordBatch]:
        yield build_block_row(
            split, block, arrays=serialize_arrays(coefs=arrays["slopes"])
        )

    stored = None
    for step in range(len(problem.blocks)):
        step_tiles = tiles.where(F.col("block") == step)
        other = F.col("other")
        pivots = step_tiles.where(other == step).selectExpr("split", "tile AS pivot")
        trailing_tiles = step_tiles.where(other > step).selectExpr(
            "split", "other", "tile AS beside"
        )
        weights_df = tiles.where(other == step).join(pivots.hint("merge"), "split")
        weights_df = weights_df.mapInArrow(partial(solve_pivot, step), BLOCK_SCHEMA)
        joined_df = (
            tiles.where((other > step) | (other == F.col("block")))
            .join(weights_df.hint("merge"), ["split", "block"])
            .join(trailing_tiles.hint("merge"), ["split", "other"], "left")
        )
        width = len(problem.blocks[0]) ** 2
        stored = scratch.store(
            joined_df.mapInArrow(eliminate, tiles.schema), width, replaces=stored
        )
        tiles = stored.frame
    diagonal = tiles.where("block = other").selectExpr(
        "split", "block", "tile AS arrays"
    )
    return aggregate_by_block(diagonal, extract_coefs, BLOCK_SCHEMA)


def _solve_conjugate_gradient(
    tiles: DataFrame, facts: DataFrame, problem: _TiledProblem, scratch: Scratch
) -> DataFrame:
    """Iterate until all ridge fits converge. Each iteration collects two sums per fit and block."""

    def init_state(split: int, block: int, stats: Arrays) -> Iterator[pa.RecordBatch]:
        shrinkage = (
            problem.penalties
            / np.where(stats["spread"], stats["spread"], 1)[:, None, None]
        )
        slopes = (stats["slopes"] * problem.allowed(split, block))[:, None]
        payload = serialize_arrays(
            residual=slopes + np.zeros_like(shrinkage), shrinkage=shrinkage
        )
        yield build_block_row(split, block, arrays=payload)

    def apply_step(step_params: dict, split: int, state: Arrays) -> Arrays:
        alpha, beta = step_params.get(split, (0.0, 0.0))
        direction = state["residual"] + beta * state["direction"]
        direction_product = state["product"] + beta * state["effect"]
        coefs = state["coefs"] + alpha * direction
        residual = state["residual"] - alpha * direction_product
        return {
            "coefs": coefs,
            "residual": residual,
            "direction": direction,
            "effect": direction_product,
        }

    def multiply_residual(
        step_params: dict, split: int, tile: Arrays, state: Arrays
    ) -> Arrays:
        return {
            "share": np.tensordot(
                apply_step(step_params, split, state)["residual"], tile["tile"], 1
            )
        }

    def update_state(
        step_params: dict, split: int, block: int, arrays: Arrays
    ) -> Iterator[pa.RecordBatch]:
        updated = apply_step(step_params, split, arrays) | {
            "shrinkage": arrays["shrinkage"]
        }
        product = arrays["share"] + updated["shrinkage"] * updated["residual"]
        updated["product"] = product * problem.allowed(split, block)[:, None]
        sums = (updated["residual"] * [updated["residual"], updated["product"]]).sum(
            axis=3, keepdims=True
        )
        yield build_block_row(
            split,
            block,
            arrays=serialize_arrays(**updated),
            sums=serialize_arrays(sums=sums),
        )

    state, stored = aggregate_by_block(facts, init_state, BLOCK_SCHEMA), None
    step_params, initial_sq_norms, previous = {}, {}, {}
    for _ in range(100 + 10 * sum(map(len, problem.blocks))):
        blocks_df = with_tile_products(
            state, tiles, len(problem.blocks), partial(multiply_residual, step_params)
        )
        updated_df = aggregate_by_block(
            blocks_df,
            partial(update_state, step_params),
            f"{BLOCK_SCHEMA}, sums binary",
        )
        stored = scratch.store(
            updated_df, 5 * problem.penalties.size * len(problem.blocks[0]), stored
        )
        state, totals = stored.frame, defaultdict(float)
        for row in state.select("split", "sums").collect():
            totals[row.split] += deserialize_arrays(row.sums)["sums"]
        for split, (sq_norm, curvature) in totals.items():
            unconverged = sq_norm > TOLERANCE**2 * initial_sq_norms.setdefault(
                split, sq_norm
            )
            prev_sq_norm, prev_curvature = previous.get(split, (np.inf, 0.0))
            beta = _safe_divide(sq_norm, prev_sq_norm, unconverged)
            previous[split] = sq_norm, curvature - beta**2 * prev_curvature
            step_params = step_params | {
                split: (_safe_divide(*previous[split], unconverged), beta)
            }
        if not all(np.isfinite(sums).all() for sums in totals.values()):
            break
        if not any(alpha.any() for alpha, _ in step_params.values()):
            return state
    raise FitError("the ridge fit did not converge")


def _safe_divide(
    numerator: np.ndarray, denominator: np.ndarray, where: np.ndarray
) -> np.ndarray:
    return np.divide(numerator, denominator, out=np.zeros_like(numerator), where=where)


def _compute_error_terms(split: int, tile: Arrays, state: Arrays) -> Arrays:
    """Compute the terms that, multiplied by the coefficients, give a tile's MSE contribution."""
    gram_product = np.tensordot(np.nan_to_num(state["coefs"]), tile["tile"], 1)
    return {"error_terms": gram_product - 2 * tile["slopes"]}


def _aggregate_block_results(block_results: DataFrame) -> DataFrame:
    """Aggregate the partial results of all blocks into one row per fit."""
    sorted_blocks = F.sort_array(F.collect_list(F.struct("positions", "coefs")))
    fits = block_results.groupBy("recipe", "target", "split", "lambda_idx").agg(
        *(F.max(name).alias(name) for name in ("lambda_value", "n_rows", "label_mean")),
        F.greatest(F.sum("mse"), F.lit(0.0)).alias("mse"),
        (F.max("label_mean") + F.sum("intercept")).alias("intercept"),
        F.flatten(sorted_blocks["positions"]).alias("positions"),
        F.flatten(sorted_blocks["coefs"]).alias("coefs"),
    )
    return fits.withColumn("loss", F.col("mse"))


def _build_feature_mask(
    recipe: Recipe, columns: np.ndarray, split: int, targets: Sequence[str]
) -> np.ndarray:
    """Return a boolean [target, column] mask of the ``columns`` that the recipe allows."""
    indices = np.arange(len(columns))
    return np.array(
        [np.isin(indices, recipe.allowed(columns, split, name)) for name in targets]
    )
