"""Linear model scoring. It runs as a projection, so it needs no shuffle and supports streaming."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.errors import InputError
from cohortcast.functions.values import (
    array_literal,
    finite_or_null_sql,
    quoted,
    unpack_array_sql,
)
from cohortcast.numerics.arrays import feature_chunks, list_array
from cohortcast.operators.categories import indicator_sql
from cohortcast.operators.design import DesignMatrix

INTERCEPT = "(Intercept)"
# Over twice the size of the study's largest model, with at most one coefficient per target and term.
MAX_COEFFICIENTS = 2_000_000
MAX_COEFFICIENTS_SETTING = "spark.cohortcast.maxCoefficients"


class ModelMatrices(NamedTuple):
    """Model arrays with one column per target. Targets that cannot be scored have NaN intercepts."""

    intercepts: np.ndarray
    coefs: np.ndarray
    is_listed: np.ndarray


@dataclass(frozen=True)
class LinearModel:
    """Coefficients keyed by target and term. Omitted terms have a coefficient of 0."""

    weights: Mapping[str, Mapping[str, float]]

    @classmethod
    def from_table(cls, df: DataFrame, targets: Sequence[str]) -> LinearModel:
        """Load rows of ``target``, ``term`` and ``coef``, such as saved coefficients.

        Rows are collected to the driver, so exceeding ``spark.cohortcast.maxCoefficients`` raises
        ``InputError``.
        """
        max_coefs = int(
            df.sparkSession.conf.get(MAX_COEFFICIENTS_SETTING, str(MAX_COEFFICIENTS))
        )
        coefs_df = df.select("target", "term", "coef").where(
            F.col("target").isin(*targets)
        )
        rows = coefs_df.take(max_coefs + 1)
        if len(rows) > max_coefs:
            raise InputError(f"the model lists more than {max_coefs} coefficients")
        weights: dict[str, dict[str, float]] = {target: {} for target in targets}
        for target, term, coef in rows:
            weights[target][term] = math.nan if coef is None else coef
        return cls(weights)

    @property
    def targets(self) -> tuple[str, ...]:
        """The target names, in order."""
        return tuple(self.weights)

    @property
    def terms(self) -> set[str]:
        """The features used by any target, excluding the intercept."""
        return {term for weights in self.weights.values() for term in weights} - {
            INTERCEPT
        }

    def levels(self, categories: Sequence[str]) -> dict[str, list[str]]:
        """Extract category levels from dummy variable names, such as ``M`` from ``genderM``."""
        terms = sorted(self.terms)
        return {
            c: [t.removeprefix(c) for t in terms if t.startswith(c)] for c in categories
        }

    def usable(self, known_terms: set[str]) -> dict[str, Mapping[str, float]]:
        """Return the weights of scorable targets: non-empty, finite and with only known terms."""
        return {
            target: weights
            for target, weights in self.weights.items()
            if weights
            and all(term == INTERCEPT or term in known_terms for term in weights)
            and all(map(math.isfinite, weights.values()))
        }

    def as_matrices(self, terms: Sequence[str]) -> ModelMatrices:
        """Convert the model to matrices with one row per feature in ``terms``."""
        row_by_term = {term: row for row, term in enumerate([INTERCEPT, *terms])}
        coefs = np.full((len(row_by_term), len(self.targets)), np.nan)
        for target, target_weights in self.usable(set(terms)).items():
            weights = {INTERCEPT: 0.0, **target_weights}
            rows = [row_by_term[term] for term in weights]
            coefs[rows, self.targets.index(target)] = list(weights.values())
        return ModelMatrices(coefs[0], np.nan_to_num(coefs[1:]), ~np.isnan(coefs[1:]))


def predictions(
    design: DesignMatrix, model: LinearModel, listed_only: bool = False
) -> Column:
    """Return an array column with one prediction per target.

    A row with any missing feature gets nulls. With ``listed_only``, a missing value only affects
    the targets that use that feature. Dense models have thousands of terms, far beyond Spark's
    codegen limits, so each Arrow batch is scored with one matrix multiplication.
    """
    return predict_by_model(design, {0: model}, F.lit(0), listed_only)


def predict_by_model(
    design: DesignMatrix,
    models: Mapping[int, LinearModel],
    model_key: Column,
    listed_only: bool = False,
) -> Column:
    """Like :func:`predictions`, but score each row with the model selected by ``model_key``."""
    model_terms = set().union(*(model.terms for model in models.values()))
    columns = np.flatnonzero([term in model_terms for term in design.terms])
    terms = [design.terms[position] for position in columns]
    matrices = {key: model.as_matrices(terms) for key, model in models.items()}
    names = ["choice", *design.feature_columns]
    n_dense = design.n_dense
    n_terms = len(design.terms)
    n_targets = len(next(iter(models.values())).targets)

    def score_chunk(
        chunk: pa.RecordBatch, values: np.ndarray, is_complete: np.ndarray
    ) -> np.ndarray:
        is_missing = ~np.isfinite(values)
        values[is_missing] = 0.0
        scores = np.full((len(values), n_targets), np.nan)
        for key, (intercepts, coefs, is_required) in matrices.items():
            row_mask = (chunk["choice"].to_numpy() == key) & (is_complete | listed_only)
            scores[row_mask] = values[row_mask] @ coefs + intercepts
            row_mask &= ~is_complete
            scores[row_mask] = np.where(
                is_missing[row_mask] @ is_required, np.nan, scores[row_mask]
            )
        return scores

    def score(*arrays: pa.Array) -> pa.Array:
        chunks = feature_chunks(
            [pa.record_batch(list(arrays), names)], columns, n_dense, n_terms
        )
        scores = [np.empty((0, n_targets)), *(score_chunk(*chunk) for chunk in chunks)]
        return list_array(np.vstack(scores), pa.float64())

    score_udf = F.arrow_udf(score, "array<double>")
    return score_udf(model_key, *design.feature_columns)


def predict(
    design: DesignMatrix, model: LinearModel, listed_only: bool = False
) -> DataFrame:
    """Return predictions in wide format, with one row per key and one column per target."""
    scored_df = design.rows.select(
        design.key, predictions(design, model, listed_only).alias("scores")
    )
    return scored_df.selectExpr(
        quoted(design.key), *unpack_array_sql("scores", model.targets)
    )


def predict_long(
    design: DesignMatrix, model: LinearModel, listed_only: bool = False
) -> DataFrame:
    """Return one row per key and ``target``, with its ``prediction``."""
    scores = predictions(design, model, listed_only)
    return design.rows.select(
        design.key, explode_targets(model.targets, prediction=scores)
    )


def explode_targets(targets: Sequence[str], **arrays: Column) -> Column:
    """Explode parallel arrays into one row per target, with the target name in ``target``."""
    named_arrays = {"target": array_literal(targets, "string"), **arrays}
    return F.inline(F.arrays_zip(*named_arrays.values())).alias(*named_arrays)


def pivot_targets(
    long_df: DataFrame, key: str, targets: Sequence[str], value: str
) -> DataFrame:
    """Pivot rows of ``key``, ``target`` and ``value`` into one column per target, in order."""
    return long_df.groupBy(key).pivot("target", list(targets)).agg(F.first(value))


def score_columns(
    df: DataFrame,
    model: LinearModel,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    """Score raw columns with a sparse model, returning the ``keep`` columns and one per target.

    The model compiles to one SQL sum per target, so Spark prunes unused columns and needs no
    Python UDF. A prediction is null if any of its terms is unknown or missing.
    """
    term_exprs = {
        category + level: indicator_sql(category, level)
        for category, levels in model.levels(categorical_cols).items()
        for level in levels
    }
    term_exprs |= {name: quoted(name) for name in numeric_cols} | {INTERCEPT: "1D"}
    valid_weights = model.usable(set(term_exprs))

    def prediction_sql(target: str) -> str:
        weights = sorted(valid_weights.get(target, {}).items())
        return _build_balanced_sum_sql(
            [f"{coef!r}D * {term_exprs[term]}" for term, coef in weights]
        )

    keep_cols = list(map(quoted, keep))
    target_cols = list(map(quoted, model.targets))
    scored_df = df.selectExpr(
        *keep_cols, *(f"{prediction_sql(t)} AS {quoted(t)}" for t in model.targets)
    )
    # NaN and infinity propagate through a sum, so check the sums rather than each input.
    return scored_df.selectExpr(
        *keep_cols, *(f"{finite_or_null_sql(name)} AS {name}" for name in target_cols)
    )


def _build_balanced_sum_sql(terms: Sequence[str]) -> str:
    """Build SQL that sums ``terms`` as a balanced tree to limit depth, or is null if empty."""
    if len(terms) < 2:
        return terms[0] if terms else "double(NULL)"
    mid = len(terms) // 2
    return f"({_build_balanced_sum_sql(terms[:mid])} + {_build_balanced_sum_sql(terms[mid:])})"
