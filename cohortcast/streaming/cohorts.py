"""Streaming cohort assignment, where a subject's three rows may arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cohortcast.operators.joins import cohorts
from cohortcast.sources.schemas import KEY
from cohortcast.sources.versioned import VersionedTable
from cohortcast.streaming.base import StreamingJob


class CohortTracker(StreamingJob):
    """Maintains the cohort table, and reassigns a subject when its scores arrive.

    The state is three flags per id. There is no watermark, as rows can be arbitrarily late.
    """

    def start(
        self, demo: DataFrame, pred: DataFrame, outcome: DataFrame
    ) -> StreamingQuery:
        """Consume the three streams, and upsert the subjects affected by each batch."""
        writer = cohorts([demo, pred], outcome, KEY).writeStream.outputMode("update")
        return self._start(writer.foreachBatch(self._table().upsert))

    def cohorts(self) -> DataFrame:
        """Return the cohort of each subject seen in ``demo`` and ``pred`` so far."""
        return self._table().read()

    def _table(self) -> VersionedTable:
        schema = f"{KEY} bigint, cohort string"
        return VersionedTable(self.spark, f"{self.folder}/cohorts", schema, [KEY])
