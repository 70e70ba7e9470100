"""Streaming inference that scores subjects with a saved model as their predictors arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cohortcast.operators.scoring import LinearModel
from cohortcast.plans.stored_models import score_subjects
from cohortcast.sources.schemas import read_table
from cohortcast.streaming.base import StreamingJob


class LiveScoring(StreamingJob):
    """Appends each incoming subject's predictions to a Parquet table.

    The job is stateless; the file sink's metadata log guarantees exactly-once appends.
    """

    def start(
        self, pred: DataFrame, demo: DataFrame, model: LinearModel
    ) -> StreamingQuery:
        """Score the ``pred`` stream, dropping subjects missing from the static ``demo`` table."""
        writer = score_subjects(pred, demo, model).writeStream.format("parquet")
        return self._start(writer.option("path", f"{self.folder}/predictions"))

    def predictions(self) -> DataFrame:
        """Return all predictions so far, with one column per score."""
        return read_table(self.spark, "outcome", f"{self.folder}/predictions")
