"""The design matrix: one keyed row per subject, with numeric features in array columns."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.errors import InputError
from cohortcast.functions.values import array_literal, has_missing, pack_finite
from cohortcast.functions.wide_fields import (
    compress_sparse,
    decompress_sparse,
    to_sparse,
)
from cohortcast.operators.categories import Levels, dummies, indicators
from cohortcast.sources.blocks import PredictorBlock

# Sentinel position emitted with value 1 for every row, so the same aggregation can count rows.
ROW_MARKER = -1
# Below this many features, finding the unused ones is not worth a scan.
MAX_NARROW_DESIGN_WIDTH = 1_000


class DesignBounds(NamedTuple):
    """The sorted ``positions`` of features that can affect a fit, and an upper bound on its rows."""

    positions: np.ndarray
    max_rows: float


@dataclass(frozen=True)
class DesignMatrix:
    """A DataFrame of features, together with the ordered feature names.

    ``rows`` contains the ``key`` and a ``features`` array, with nulls for missing values. The last
    ``n_sparse`` terms are stored in ``sparse`` instead, as positions and values. A design with
    ``targets`` also stores their values in the ``labels`` array. Other columns pass through.
    """

    rows: DataFrame
    terms: tuple[str, ...]
    targets: tuple[str, ...] = ()
    n_sparse: int = 0
    key: str = "id"

    @classmethod
    def of_numbers(
        cls, df: DataFrame, columns: Sequence[str], key: str = "id"
    ) -> DesignMatrix:
        """Build a design from numeric ``columns``, replacing NaN and infinity with null."""
        if key in columns:
            raise InputError(f"the key {key} cannot be a feature")
        rows = df.select(key, pack_finite(columns).alias("features"))
        return cls(rows, tuple(columns), key=key)

    @classmethod
    def of_categories(
        cls, df: DataFrame, levels: Levels, key: str = "id"
    ) -> DesignMatrix:
        """Dummy-encode categorical columns against their first level, with names like ``genderM``."""
        features = F.concat(
            *(dummies(column, col_levels) for column, col_levels in levels.items())
        )
        terms = [
            column + level
            for column, col_levels in levels.items()
            for level in col_levels[1:]
        ]
        return cls(df.select(key, features.alias("features")), tuple(terms), key=key)

    @classmethod
    def of_indicators(
        cls, df: DataFrame, levels: Levels, key: str = "id"
    ) -> DesignMatrix:
        """One-hot encode exactly these levels, as a saved model needs; other values get zeros."""
        features = F.concat(
            *(indicators(column, col_levels) for column, col_levels in levels.items())
        )
        terms = [
            column + level
            for column, col_levels in levels.items()
            for level in col_levels
        ]
        return cls(df.select(key, features.alias("features")), tuple(terms), key=key)

    @classmethod
    def of_block(cls, block: PredictorBlock, dense: bool = False) -> DesignMatrix:
        """Build a design from each id's current record, in sparse form unless ``dense`` is set."""
        current_df = block.current()
        if dense:
            rows = current_df.select(
                "id", "line_no", block.readings().alias("features")
            )
            return cls(rows, block.terms)
        feature_cols = {
            "features": array_literal([], "double"),
            "sparse": block.sparse_readings(),
        }
        return cls(
            current_df.withColumns(feature_cols).drop("cells"),
            block.terms,
            n_sparse=len(block.terms),
        )

    @property
    def n_dense(self) -> int:
        """The length of the ``features`` array."""
        return len(self.terms) - self.n_sparse

    @property
    def feature_columns(self) -> list[str]:
        """The columns of ``rows`` that hold features."""
        return ["features", "sparse"] if self.n_sparse else ["features"]

    @cached_property
    def extent(self) -> DesignBounds:
        """Feature and row bounds of the labelled data. All-zero features cannot affect a fit."""
        if len(self.terms) < MAX_NARROW_DESIGN_WIDTH:
            return DesignBounds(np.arange(len(self.terms)), math.inf)
        counts = (
            self.labelled()
            .entries()
            .where("value != 0")
            .groupBy("position")
            .count()
            .toArrow()
        )
        positions = np.sort(counts["position"].to_numpy()).astype(int)
        n_rows = max(counts["count"].to_pylist(), default=0)
        return DesignBounds(positions[positions != ROW_MARKER], n_rows)

    def term_at(self, position_col: str) -> Column:
        """Look up the feature name for the index in ``position_col``, aliased as ``term``."""
        return array_literal(self.terms, "string")[F.col(position_col)].alias("term")

    def entries(self) -> DataFrame:
        """Explode stored features into ``(position, value)`` rows, plus one marker per input row."""
        positions = [F.sequence(F.lit(ROW_MARKER - self.n_dense), F.lit(-1))]
        values = [F.array(F.lit(1.0)), F.col("features")]
        if self.n_sparse:
            positions.append(F.col("sparse.positions"))
            values.append(F.col("sparse.values"))
        pairs = F.inline(F.arrays_zip(F.concat(*positions), F.concat(*values)))
        return self.rows.select(pairs.alias("position", "value")).withColumn(
            "position", F.col("position") + self.n_dense
        )

    def as_sparse(self) -> DesignMatrix:
        """Convert a fully dense design to sparse form, omitting zeros."""
        if self.n_sparse:
            raise InputError("the design has sparse features already")
        feature_cols = {
            "features": array_literal([], "double"),
            "sparse": to_sparse(F.col("features")),
        }
        return replace(
            self, rows=self.rows.withColumns(feature_cols), n_sparse=len(self.terms)
        )

    def with_only(self, terms: Collection[str]) -> DesignMatrix:
        """Keep only the given dense features, preserving the design's feature order."""
        if unknown := set(terms) - set(self.terms[: self.n_dense]):
            raise InputError(
                f"there is no predictor named {', '.join(sorted(unknown))}"
            )
        is_selected = array_literal(
            [term in terms for term in self.terms[: self.n_dense]], "boolean"
        )
        rows = self.rows.withColumn(
            "features", F.filter("features", lambda _, idx: is_selected[idx])
        )
        selected_terms = tuple(term for term in self.terms if term in terms)
        return replace(self, rows=rows.drop("sparse"), terms=selected_terms, n_sparse=0)

    def append_numbers(self, df: DataFrame, columns: Sequence[str]) -> DesignMatrix:
        """Append numeric ``columns`` of ``df`` as features, using an inner join on the key."""
        return self._absorb(
            self._joined(df, columns, "_more", "inner"), tuple(columns), 0
        )

    def append_block(self, block: PredictorBlock) -> DesignMatrix:
        """Append features from each key's current record in ``block``, dropping unmatched keys."""
        return self.append(DesignMatrix.of_block(block, dense=not block.is_wide))

    def append(self, other: DesignMatrix) -> DesignMatrix:
        """Append the features of another design, using an inner join on the key."""
        names = [self.key, "_more", "_more_sparse"][: 1 + len(other.feature_columns)]
        right_df = other.rows.select(other.key, *other.feature_columns).toDF(*names)
        if other.n_sparse:
            right_df = right_df.withColumn(
                "_more_sparse", compress_sparse(F.col("_more_sparse"))
            )
        # Spark greatly underestimates array sizes, so force a sort-merge join to avoid a broadcast.
        rows = self.rows.join(right_df.hint("merge"), self.key)
        if other.n_sparse:
            rows = rows.withColumn(
                "_more_sparse", decompress_sparse(F.col("_more_sparse"))
            )
        return self._absorb(rows, other.terms, other.n_sparse)

    def with_labels(
        self, outcomes_df: DataFrame, targets: Sequence[str], how: str = "inner"
    ) -> DesignMatrix:
        """Join ``targets`` by key. With ``how="left"``, unmatched rows are kept with null labels."""
        rows = self._joined(outcomes_df, targets, "labels", how)
        return replace(self, rows=rows, targets=tuple(targets))

    def with_column(self, name: str, value: Column) -> DesignMatrix:
        """Return a design with the given column added or replaced."""
        return replace(self, rows=self.rows.withColumn(name, value))

    def where(self, condition: Column) -> DesignMatrix:
        """Keep the rows that satisfy ``condition``."""
        return replace(self, rows=self.rows.where(condition))

    def labelled(self) -> DesignMatrix:
        """Keep the rows that were matched in :meth:`with_labels`."""
        return self.where(F.col("labels").isNotNull())

    def unlabelled(self) -> DesignMatrix:
        """Keep the rows that were unmatched in :meth:`with_labels`, and drop ``labels``."""
        return replace(
            self, rows=self.rows.where("labels IS NULL").drop("labels"), targets=()
        )

    def for_targets(self, targets: Sequence[str]) -> DesignMatrix:
        """Restrict the labels to ``targets``, keeping all rows."""
        if not targets or not set(targets) <= set(self.targets):
            raise InputError(f"the targets must be among {', '.join(self.targets)}")
        labels = F.array(
            *(F.col("labels")[self.targets.index(name)] for name in targets)
        )
        rows = self.rows.withColumn(
            "labels", F.when(F.col("labels").isNotNull(), labels)
        )
        return replace(self, rows=rows, targets=tuple(targets))

    def complete(self) -> DesignMatrix:
        """Keep the rows with no missing feature or label."""
        array_cols = ["features"] + ["sparse.values"] * bool(self.n_sparse)
        array_cols += ["labels"] * bool(self.targets)
        return self.where(~has_missing(F.concat(*array_cols)))

    def _joined(
        self, df: DataFrame, columns: Sequence[str], output_col: str, how: str
    ) -> DataFrame:
        """Join ``columns`` of ``df`` as the array ``output_col``, which is null for unmatched rows.

        All of a design's tables use sort-merge joins on the key, so each is shuffled once. Without
        the hint, Spark estimates an array at the size of one element and broadcasts far too much.
        """
        packed = pack_finite(columns).alias(output_col)
        right_df = df.select(self.key, packed, F.lit(True).alias("_matched")).hint(
            "merge"
        )
        # Show the optimizer that the array is null only for unmatched rows, so a job that only
        # checks for a match reads just the key column of ``df``.
        array_col = F.expr(
            f"if(_matched, coalesce({output_col}, array()), NULL) AS {output_col}"
        )
        return self.rows.join(right_df, self.key, how).select(
            *self.rows.columns, array_col
        )

    def _absorb(
        self, rows: DataFrame, new_terms: tuple[str, ...], n_new_sparse: int
    ) -> DesignMatrix:
        """Append the features in ``_more`` and ``_more_sparse`` to the existing features."""
        if not {self.key, *self.terms}.isdisjoint(new_terms):
            raise InputError(
                "the appended features repeat the key or a name of the design"
            )
        if self.n_sparse:
            n_sparse = self.n_sparse + len(new_terms)
            offset = n_sparse - n_new_sparse
            positions = [
                "sparse.positions",
                array_literal(range(self.n_sparse, offset), "int"),
            ]
            values = ["sparse.values", "_more"]
            if n_new_sparse:
                positions.append(
                    F.transform("_more_sparse.positions", lambda idx: idx + offset)
                )
                values.append("_more_sparse.values")
            fields = F.concat(*positions).alias("positions"), F.concat(*values).alias(
                "values"
            )
            rows = rows.withColumn("sparse", F.struct(*fields))
        else:
            n_sparse = n_new_sparse
            rows = rows.withColumn("features", F.concat("features", "_more"))
            rows = rows.withColumnRenamed("_more_sparse", "sparse")
        rows = rows.drop("_more", "_more_sparse")
        return replace(self, rows=rows, terms=self.terms + new_terms, n_sparse=n_sparse)
