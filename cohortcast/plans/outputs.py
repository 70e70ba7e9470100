"""Write a job's files, tables and metrics to its output directory."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.operators.joins import LABELLED, UNLABELLED
from cohortcast.plans.study import Study
from cohortcast.session import new_scratch_path, run_concurrently
from cohortcast.sources import storage
from cohortcast.sources.catalog import StagingArea
from cohortcast.sources.csv_results import write_csv, write_numbered_csv
from cohortcast.sources.schemas import BLOCK_PREDICTORS, KEY

log = logging.getLogger("cohortcast")


class OutputStore:
    """A directory of named job outputs. Each write overwrites any output with the same name.

    CSV results are written at the top level, with row numbers if ``numbered``. Other outputs go to
    ``tables/`` (Parquet), ``reports/`` and ``models/`` (JSON), ``quarantine/`` and ``staged/``.
    If no ``folder`` is given, a new directory in the shared scratch space is used.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None, numbered: bool = False
    ) -> None:
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_scratch_path(spark, "outputs")
        )
        self.numbered = numbered
        self.staging = StagingArea(spark, self.path("staged"))
        log.info("writing outputs to %s", self.folder)

    def path(self, name: str) -> str:
        """Return the path of the output ``name``."""
        return f"{self.folder}/{name}"

    def write_csv(self, **dfs: DataFrame) -> None:
        """Write each DataFrame as a directory of CSV files."""
        write = write_numbered_csv if self.numbered else write_csv
        run_concurrently(
            self.spark,
            *(partial(write, df, self.path(name)) for name, df in dfs.items()),
        )

    def write_cohorts(self, cohorts_df: DataFrame) -> None:
        """Write each cohort's ids to a CSV output named after the cohort."""
        names = (LABELLED, UNLABELLED)
        self.write_csv(
            **{
                name: cohorts_df.where(F.col("cohort") == name).select(KEY)
                for name in names
            }
        )

    def write_tables(self, **dfs: DataFrame) -> None:
        """Write each DataFrame as a Parquet table."""
        dfs_by_path = {self.path(f"tables/{name}"): df for name, df in dfs.items()}
        run_concurrently(
            self.spark,
            *(
                partial(storage.write_parquet, df, path)
                for path, df in dfs_by_path.items()
            ),
        )

    def set_aside(self, name: str, rejected_df: DataFrame, width: int = 0) -> DataFrame:
        """Quarantine the rejected rows of the input ``name`` and return the stored copy."""
        width = width or len(BLOCK_PREDICTORS.get(name, ()))
        return storage.write_parquet(
            rejected_df, self.path(f"quarantine/{name}"), width
        )

    def set_aside_lines(self, study: Study, names: Iterable[str]) -> list[DataFrame]:
        """Quarantine the malformed lines of the named predictor files, with rejection reasons."""
        tasks = [
            partial(self.set_aside, name, study.block(name).rejected())
            for name in names
        ]
        return run_concurrently(self.spark, *tasks)

    def report(self, name: str, **metrics: Any) -> None:
        """Log the metrics and write them to a JSON report."""
        log.info("%s: %s", name, metrics)
        storage.write_json(self.spark, self.path(f"reports/{name}.json"), metrics)
