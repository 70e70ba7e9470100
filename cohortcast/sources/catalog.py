"""Named tables for downstream steps: SQL over temporary views, and staged design matrices."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cohortcast.errors import InputError
from cohortcast.operators.design import DesignMatrix
from cohortcast.sources import storage


def run_sql(
    spark: SparkSession, statement: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Register ``tables`` as temporary views and run ``statement`` against them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)


def save_design(design: DesignMatrix, path: str) -> None:
    """Overwrite ``path`` with the design matrix as Parquet, plus a JSON metadata sidecar."""
    storage.write_parquet(design.rows, path, len(design.terms))
    metadata = {
        field: getattr(design, field)
        for field in ("key", "targets", "n_sparse", "terms")
    }
    layout = {"schema": design.rows.schema.toDDL(), **metadata}
    storage.write_json(design.rows.sparkSession, f"{path}/_layout.json", layout)


def load_design(spark: SparkSession, path: str) -> DesignMatrix:
    """Load a design matrix written by :func:`save_design`."""
    if not storage.exists(spark, f"{path}/_layout.json"):
        raise InputError(f"{path} holds no completely saved design")
    layout = storage.read_json(spark, f"{path}/_layout.json")
    df = spark.read.schema(layout["schema"]).parquet(path)
    terms = tuple(layout["terms"])
    targets = tuple(layout["targets"])
    return DesignMatrix(df, terms, targets, layout["n_sparse"], layout["key"])


class StagingArea:
    """Design matrices stored under ``folder`` and registered by name as temporary views."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def location(self, name: str) -> str:
        """Return the storage path of the table ``name``."""
        return f"{self.folder}/{name}"

    def publish(self, name: str, design: DesignMatrix) -> DesignMatrix:
        """Save ``design`` as ``name``, overwriting any existing table; return the stored copy."""
        save_design(design, self.location(name))
        stored = self.lookup(name)
        stored.rows.createOrReplaceTempView(name)
        return stored

    def names(self) -> list[str]:
        """List the names of the staged tables."""
        layout_paths = storage.glob_paths(self.spark, f"{self.folder}/*/_layout.json")
        return [path.split("/")[-2] for path in layout_paths]

    def lookup(self, name: str) -> DesignMatrix:
        """Load the design matrix staged as ``name`` by this session or an earlier one."""
        return load_design(self.spark, self.location(name))
