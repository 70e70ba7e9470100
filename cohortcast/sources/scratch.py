"""Intermediate tables in shared storage that survive executor loss and are deleted after use."""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cohortcast.session import new_scratch_path
from cohortcast.sources import storage


@dataclass
class StoredTable:
    """A materialized table whose size can be checked before it is used."""

    frame: DataFrame
    folder: str

    @cached_property
    def n_rows(self) -> int:
        return self.frame.count()

    @cached_property
    def n_bytes(self) -> int:
        return storage.fingerprint(self.frame.sparkSession, self.folder)[1]


class Scratch:
    """A temporary directory for intermediate tables under ``spark.checkpoint.dir``.

    It is deleted by ``release``, at the end of a ``with`` block, or otherwise on application
    exit. An instance never deletes anything outside the directory it created.
    """

    def __init__(self, spark: SparkSession):
        self._folder = new_scratch_path(spark, "work")
        self._system, self._location = storage.locate(spark, self._folder)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)
        self._serials = itertools.count()

    def path(self) -> str:
        """Return a unique path inside the scratch directory."""
        return f"{self._folder}/table-{next(self._serials)}"

    def store(
        self,
        df: DataFrame,
        width: int | None = None,
        replaces: StoredTable | None = None,
    ) -> StoredTable:
        """Materialize ``df`` and truncate its lineage; ``width`` is passed to ``write_parquet``.

        If ``replaces`` is a table in this directory, it is deleted after the write succeeds.
        """
        table_path = self.path()
        stored = StoredTable(storage.write_parquet(df, table_path, width), table_path)
        if replaces and replaces.folder.startswith(f"{self._folder}/"):
            self._system.delete(
                storage.locate(df.sparkSession, replaces.folder)[1], True
            )
        return stored

    def release(self) -> None:
        """Delete the scratch directory. Its tables cannot be read afterwards."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info) -> None:
        self.release()


def store(df: DataFrame, width: int | None = None) -> StoredTable:
    """Materialize a table that backs a lazy result, keeping it until the application exits."""
    return Scratch(df.sparkSession).store(df, width)
