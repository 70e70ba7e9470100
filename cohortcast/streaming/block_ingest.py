"""Streaming ingestion of each subject's latest extra predictors from the lines of a file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cohortcast.sources.blocks import PredictorBlock
from cohortcast.sources.schemas import LINE_SCHEMA
from cohortcast.sources.versioned import VersionedTable
from cohortcast.streaming.base import StreamingJob

_LATEST_SCHEMA = "id bigint, line_no bigint, features array<double>, n_lines bigint"
_REJECTED_SCHEMA = f"{LINE_SCHEMA}, n_fields int, reason string, bad_position int"


class BlockIngest(StreamingJob):
    """Upserts well-formed lines into a typed table by id, and quarantines malformed lines.

    The streaming state holds each id's highest-numbered line, so a late line with a lower number
    never replaces it. Each batch writes only the subjects that it has lines for.
    """

    def start(self, block: PredictorBlock) -> list[StreamingQuery]:
        """Start the upsert and quarantine queries on a stream of lines."""
        changes_df = block.current().select(
            "id", "line_no", block.readings().alias("features"), "n_lines"
        )
        upsert_writer = changes_df.writeStream.outputMode("update").foreachBatch(
            self._table().upsert
        )
        quarantine_writer = block.rejected().writeStream.format("parquet")
        quarantine_writer = quarantine_writer.option(
            "path", f"{self.folder}/quarantine"
        )
        return [
            self._start(upsert_writer),
            self._start(quarantine_writer, "quarantine"),
        ]

    def current(self) -> DataFrame:
        """Return each id's latest line number, features and count of well-formed lines."""
        return self._table().read()

    def quarantine(self) -> DataFrame:
        """Return one row per malformed line so far, with its rejection reason."""
        return self.spark.read.schema(_REJECTED_SCHEMA).parquet(
            f"{self.folder}/quarantine"
        )

    def _table(self) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/current", _LATEST_SCHEMA, ["id"]
        )
