"""A keyed Parquet table with atomically committed, numbered versions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.session import create_small_df
from cohortcast.sources import storage

SNAPSHOT, CHANGES = "snapshot", "changes"


class VersionedTable:
    """Stores each version in its own folder, as a full snapshot or a delta of changed rows.

    A version is committed once Spark writes its ``_SUCCESS`` marker, so an interrupted write leaves
    the previous version current. Committed versions are immutable, which makes writes idempotent
    when a batch is replayed. Versions before the latest snapshot are no longer read and may be
    left to the storage's retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 16,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.keys = list(keys)
        self.snapshot_every = snapshot_every

    def latest_version(self) -> int | None:
        """Return the latest committed version number, or ``None`` if there is none."""
        return max((version for version, _ in self._finished()), default=None)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the rows as they were prior to version ``before``."""
        active_versions = self._live(before)
        if not active_versions:
            return create_small_df(self.spark, [], self.schema)
        if len(active_versions) == 1:
            return self._load(*active_versions[0])
        version_dfs = [
            self._load(*entry).withColumn("_version", F.lit(entry[0]))
            for entry in active_versions
        ]
        columns = version_dfs[0].columns[:-1]
        values = F.struct(*(name for name in columns if name not in self.keys))
        return (
            reduce(DataFrame.unionByName, version_dfs)
            .groupBy(*self.keys)
            .agg(F.max_by(values, "_version").alias("_newest"))
            .select(*self.keys, "_newest.*")
            .select(*columns)
        )

    def replace(self, rows: DataFrame, version: int) -> None:
        """Write ``rows`` as a full snapshot at ``version``."""
        self._store(rows, version, SNAPSHOT)

    def upsert(self, changes_df: DataFrame, version: int) -> None:
        """Insert or replace one row per key, periodically compacting deltas into a snapshot."""
        self._store(changes_df, version, CHANGES)
        if len(self._live(version + 1)) > self.snapshot_every:
            self.replace(self.read(before=version + 1), version)

    def _store(self, rows: DataFrame, version: int, kind: str) -> None:
        path = self._path(version, kind)
        if storage.is_write_complete(self.spark, path):
            # A replayed micro-batch must still be computed, or the stream loses its state updates.
            rows.write.format("noop").mode("append").save()
        else:
            rows.write.parquet(path, mode="overwrite")

    def _load(self, version: int, kind: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self._path(version, kind))

    def _path(self, version: int, kind: str) -> str:
        return f"{self.folder}/{version:010d}-{kind}"

    def _finished(self) -> list[tuple[int, str]]:
        markers = storage.glob_paths(self.spark, f"{self.folder}/*-*/_SUCCESS")
        name_parts = (marker.split("/")[-2].split("-") for marker in markers)
        return sorted((int(version), kind) for version, kind in name_parts)

    def _live(self, before: int | None) -> list[tuple[int, str]]:
        """List the latest snapshot and its subsequent deltas, prior to version ``before``."""
        committed = [
            entry for entry in self._finished() if before is None or entry[0] < before
        ]
        snapshot_indices = [
            i for i, (_, kind) in enumerate(committed) if kind == SNAPSHOT
        ]
        return committed[max(snapshot_indices, default=0) :]
