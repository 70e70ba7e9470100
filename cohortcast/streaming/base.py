"""Base class for streaming jobs: output folder, trigger and query startup."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


class StreamingJob:
    """A streaming job that stores its checkpoints and output under ``folder``.

    With a trigger ``interval`` such as ``"1 minute"`` it runs until stopped. Without one it
    processes all available data in micro-batches and then terminates.

    ``partitions`` overrides the session's shuffle partitions for this job. Spark fixes the number
    on the first run and processes every state partition in every batch, so choose it based on the
    core count and state size.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.interval = interval
        self.partitions = partitions

    def _start(self, writer: DataStreamWriter, name: str = "main") -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/checkpoints/{name}"
        )
        # A streaming query copies the session config at startup, so it can be restored afterwards.
        original_partitions = self.spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)
        self.spark.conf.set(
            _SHUFFLE_PARTITIONS_SETTING, self.partitions or original_partitions
        )
        try:
            return writer.trigger(**trigger).start()
        finally:
            self.spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, original_partitions)
