"""Daily model error monitoring that handles late and duplicate score reports."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortcast.functions.values import array_literal, pack, utc_date
from cohortcast.operators.joins import salted_join
from cohortcast.operators.score_reports import get_valid_reports
from cohortcast.operators.scoring import LinearModel
from cohortcast.plans.stored_models import score_subjects
from cohortcast.sources.schemas import KEY, SCORES
from cohortcast.sources.scratch import Scratch
from cohortcast.sources.versioned import VersionedTable
from cohortcast.streaming.base import StreamingJob

_DAILY_KEYS = ("test_day", "target")
_ERROR_SUMS_SCHEMA = (
    "test_day date, target string, n_reports bigint, squared double, absolute double"
)


class ErrorMonitor(StreamingJob):
    """Maintains running error sums per test day and score.

    The state is the set of report ids seen. There is no watermark: each report counts once toward
    its test day, however late it or a duplicate arrives.
    """

    _scratch: Scratch | None = None

    def start(
        self, reports: DataFrame, demo: DataFrame, pred: DataFrame, model: LinearModel
    ) -> StreamingQuery:
        """Compare the ``reports`` stream with the model's predictions, which are computed once.

        They are kept in scratch storage until the monitor is restarted or the application ends.
        """
        if self._scratch:
            self._scratch.release()
        table, self._scratch = self._table(), Scratch(self.spark)
        predictions = self._scratch.store(score_subjects(pred, demo, model)).frame

        def update_error_sums(batch_df: DataFrame, batch_id: int) -> None:
            batch_df.persist()
            try:
                sums_df = _compute_error_sums(predictions, batch_df).unionByName(
                    table.read(before=batch_id)
                )
                sum_exprs = [
                    F.sum(name).alias(name)
                    for name in sums_df.columns
                    if name not in _DAILY_KEYS
                ]
                table.replace(sums_df.groupBy(*_DAILY_KEYS).agg(*sum_exprs), batch_id)
            finally:
                batch_df.unpersist()

        valid_df = get_valid_reports(reports, SCORES).drop(
            "outcome_name", "received_at"
        )
        deduplicated_df = valid_df.mapInArrow(
            _deduplicate_within_batches, valid_df.schema
        ).dropDuplicates(["report_id"])
        return self._start(deduplicated_df.writeStream.foreachBatch(update_error_sums))

    def daily_errors(self) -> DataFrame:
        """Return the report count, MSE and MAE per UTC test day and score."""
        mse = F.col("squared") / F.col("n_reports")
        mae = F.col("absolute") / F.col("n_reports")
        return (
            self._table()
            .read()
            .select(*_DAILY_KEYS, "n_reports", mse.alias("mse"), mae.alias("mae"))
        )

    def _table(self) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/daily_errors", _ERROR_SUMS_SCHEMA, _DAILY_KEYS
        )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch, so a report's duplicates are not all shuffled to one task."""
    for batch in batches:
        yield batch.take(np.unique(batch["report_id"], return_index=True)[1])


def _compute_error_sums(predictions: DataFrame, reports: DataFrame) -> DataFrame:
    """Return each report's error terms. The join is salted, as one subject may dominate a batch."""
    score_index = F.array_position(array_literal(SCORES, "string"), F.col("target")) - 1
    error = F.col("score") - pack(SCORES)[score_index]
    matched_predictions = predictions.join(reports.select(KEY).distinct(), KEY, "semi")
    joined_df = salted_join(matched_predictions, reports, KEY, spread_by="report_id")
    return joined_df.where(error.isNotNull()).select(
        utc_date(F.col("tested_at")).alias("test_day"),
        "target",
        F.lit(1).alias("n_reports"),
        (error * error).alias("squared"),
        F.abs(error).alias("absolute"),
    )
