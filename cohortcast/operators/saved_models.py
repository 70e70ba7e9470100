"""Single-file persistence for fitted models and the preprocessing state needed to score new rows."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import SparkSession

from cohortcast.errors import InputError
from cohortcast.operators.categories import Levels
from cohortcast.operators.imputation import MeanImputer
from cohortcast.operators.scoring import LinearModel
from cohortcast.sources import storage


@dataclass(frozen=True)
class SavedModel:
    """Model coefficients with their category levels and imputation values."""

    model: LinearModel
    levels: Levels
    fill: MeanImputer

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as JSON at full numeric precision, overwriting any existing file."""
        fill_values = dict(zip(self.fill.terms, self.fill.values))
        content = {
            "coefficients": self.model.weights,
            "levels": self.levels,
            "fill": fill_values,
        }
        storage.write_json(spark, path, content)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SavedModel:
        """Load a model written by :meth:`save`."""
        try:
            content = storage.read_json(spark, path)
        except (FileNotFoundError, json.JSONDecodeError) as error:
            raise InputError(f"{path} holds no completely saved model") from error
        imputer = MeanImputer(tuple(content["fill"]), tuple(content["fill"].values()))
        return cls(LinearModel(content["coefficients"]), content["levels"], imputer)
