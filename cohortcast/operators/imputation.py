"""Mean imputation of missing features, using means learned from training data."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.errors import InputError
from cohortcast.functions.values import array_literal
from cohortcast.operators.design import DesignMatrix
from cohortcast.operators.profiling import profile_features


@dataclass(frozen=True)
class MeanImputer:
    """Imputes missing features using one fill value for each of ``terms``."""

    terms: tuple[str, ...]
    values: tuple[float, ...]

    @classmethod
    def learn(cls, design: DesignMatrix) -> MeanImputer:
        """Compute each feature's mean over the design's rows, using 0 if it is always missing.

        A constant feature gets its exact value, so imputation never introduces variance.
        """
        means_df = (
            profile_features(design)
            .where("mean_value != 0")
            .select("position", "mean_value")
        )
        means_table = means_df.toArrow()
        values = np.zeros(len(design.terms))
        values[means_table["position"].to_numpy()] = means_table[
            "mean_value"
        ].to_numpy()
        return cls(design.terms, tuple(values.tolist()))

    def apply(self, design: DesignMatrix) -> DesignMatrix:
        """Fill missing feature values, leaving non-null values unchanged."""
        if design.terms != self.terms:
            raise InputError("the fill values were learned for other features")
        dense_fills = array_literal(self.values[: design.n_dense], "double")
        imputed_cols = {
            "features": F.zip_with(
                "features", dense_fills, lambda x, fill: F.coalesce(x, fill)
            )
        }
        if design.n_sparse:
            sparse_fills = array_literal(self.values[design.n_dense :], "double")
            values = F.zip_with(
                "sparse.values",
                "sparse.positions",
                lambda x, idx: F.coalesce(x, sparse_fills[idx]),
            )
            imputed_cols["sparse"] = F.col("sparse").withField("values", values)
        return replace(design, rows=design.rows.withColumns(imputed_cols))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame of ``term`` and ``fill_value``, to be saved alongside a model."""
        pairs = F.arrays_zip(
            array_literal(self.terms, "string"), array_literal(self.values, "double")
        )
        return spark.range(0, 1, 1, 1).select(
            F.inline(pairs).alias("term", "fill_value")
        )
