"""Helpers for folders, listings and small files on any file system Spark is configured for."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cohortcast.errors import InputError

ROW_GROUP_CELLS = 4_000_000


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains Spark's ``_SUCCESS`` marker."""
    return exists(spark, f"{folder}/_SUCCESS")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = locate(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def check_safe_to_overwrite(spark: SparkSession, folder: str) -> None:
    """Raise unless ``folder`` is new or holds only Spark output, to guard against path typos."""
    fs, hadoop_path = locate(spark, folder)
    if not fs.exists(hadoop_path):
        return
    for status in fs.listStatus(hadoop_path):
        if not status.getPath().getName().startswith(("part-", "_")):
            raise InputError(f"{folder} holds something other than an earlier output")


def write_parquet(frame: DataFrame, folder: str, width: int | None = None) -> DataFrame:
    """Write ``frame`` as Parquet, overwriting any previous output, and read it back.

    For rows with long arrays or lines, pass ``width`` (values per row) to cap the row group size.
    Spark reads thousands of a row group's rows at once, and zeros compress so well that size on
    disk does not bound memory use.
    """
    check_safe_to_overwrite(frame.sparkSession, folder)
    writer = frame.write.mode("overwrite")
    if width:
        writer = writer.option(
            "parquet.block.row.count.limit", max(1, ROW_GROUP_CELLS // width)
        )
        writer = writer.option("compression", "zstd")
    writer.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def fingerprint(spark: SparkSession, path: str) -> list[int]:
    """Return the file count, byte size and modification time of ``path`` for change detection."""
    fs, hadoop_path = locate(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    modified_at = fs.getFileStatus(hadoop_path).getModificationTime()
    return [summary.getFileCount(), summary.getLength(), modified_at]


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy one file, overwriting ``target``."""
    source_fs, source_path = locate(spark, source)
    target_fs, target_path = locate(spark, target)
    spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
        source_fs.open(source_path),
        target_fs.create(target_path, True),
        source_fs.getConf(),
    )


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON document, overwriting any existing file."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    fs, hadoop_path = locate(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
