"""Incremental model refitting as tested subjects arrive."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cohortcast.operators.categories import Levels, learn_levels
from cohortcast.operators.design import DesignMatrix
from cohortcast.operators.fitting import fit_summaries
from cohortcast.operators.moments import (
    SUMMARY_KEYS,
    SUMMARY_SCHEMA,
    merge_summaries,
    summarize,
)
from cohortcast.operators.recipes import FixedGrid, Recipe
from cohortcast.sources import storage
from cohortcast.sources.schemas import BASE_PREDICTORS, CATEGORIES, KEY, SCORES
from cohortcast.sources.versioned import VersionedTable
from cohortcast.streaming.base import StreamingJob

_MODEL_SCHEMA = "target string, term string, coef double, n_rows bigint"


class ModelRefresh(StreamingJob):
    """Publishes a lasso model per score after every batch, fitted on all complete subjects so far.

    Each batch's moments are merged into the stored ones, so old rows are never reread and the
    model is equivalent to a single fit on all rows.
    """

    def start(
        self, outcome: DataFrame, demo: DataFrame, pred: DataFrame, penalty: float = 0.1
    ) -> StreamingQuery:
        """Consume the ``outcome`` stream. The other tables must be static, even across restarts."""
        recipe = Recipe("lasso", FixedGrid((penalty,)))
        levels = self._levels(demo)
        moments = VersionedTable(
            self.spark, f"{self.folder}/moments", SUMMARY_SCHEMA, SUMMARY_KEYS
        )

        def refresh_models(batch_df: DataFrame, batch_id: int) -> None:
            # Semi-join first, so that a small batch does not shuffle the full static tables.
            batch_demo, batch_pred = (
                df.join(batch_df.select(KEY), KEY, "semi") for df in (demo, pred)
            )
            design = (
                DesignMatrix.of_categories(batch_demo, levels, KEY)
                .append_numbers(batch_pred, BASE_PREDICTORS)
                .with_labels(batch_df, SCORES)
            )
            previous_moments = moments.read(before=batch_id)
            batch_moments = summarize(
                design, [np.arange(len(design.terms))], folds=None
            )
            moments.replace(
                merge_summaries(batch_moments.unionByName(previous_moments)), batch_id
            )
            merged_moments = moments.read(before=batch_id + 1)
            if not merged_moments.isEmpty():
                coefs_df = fit_summaries(merged_moments, design, recipe).coefficients()
                self._models().replace(
                    coefs_df.select("target", "term", "coef", "n_rows"), batch_id
                )

        return self._start(outcome.writeStream.foreachBatch(refresh_models))

    def coefficients(self) -> DataFrame:
        """Return the latest coefficients; empty until a complete subject has arrived."""
        return self._models().read()

    def _levels(self, demo: DataFrame) -> Levels:
        """Return the first run's category levels; stored moments need the same dummy encoding."""
        path = f"{self.folder}/levels.json"
        if not storage.exists(self.spark, f"{self.folder}/moments"):
            storage.write_json(self.spark, path, learn_levels(demo, CATEGORIES))
        return storage.read_json(self.spark, path)

    def _models(self) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/models", _MODEL_SCHEMA, ["target", "term"]
        )
