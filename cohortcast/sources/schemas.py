"""Column names and declared schemas for the study's tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortcast.errors import InputError
from cohortcast.functions.values import numbered_names

KEY = "id"
CATEGORIES = ("gender", "age")
SCORES = numbered_names("o", 1, 18)
BASE_PREDICTORS = numbered_names("v", 1, 105)
# Predictor columns that follow the id in each of the two headerless files.
BLOCK_PREDICTORS = {
    "pred2_lines": numbered_names("v", 106, 304),
    "pred3_lines": numbered_names("v", 305, 45_154),
}


def _build_numeric_schema(names: Sequence[str]) -> str:
    return ", ".join([f"{KEY} bigint", *(f"{name} double" for name in names)])


LINE_SCHEMA = "line_no bigint, id bigint, cells string"
SCHEMAS = {
    "demo": "id bigint, gender string, age string",
    "pred": _build_numeric_schema(BASE_PREDICTORS),
    "outcome": _build_numeric_schema(SCORES),
    "pred2_lines": LINE_SCHEMA,
    "pred3_lines": LINE_SCHEMA,
    "late_scores": (
        "report_id bigint, id bigint, outcome_name string, score double,"
        " tested_at timestamp, received_at timestamp"
    ),
    "stored_models": "model_name string, outcome_name string, term string, coef double",
}


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read the Parquet data at ``path`` with the declared schema of the table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def stream_table(
    spark: SparkSession, name: str, source_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``source_dir`` with the declared schema of the table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def conform_to_schema(name: str, df: DataFrame) -> DataFrame:
    """Select and cast the table's declared columns from a loosely typed source, such as SQLite."""
    schema = StructType.fromDDL(SCHEMAS[name])
    if missing := set(schema.names) - {column.lower() for column in df.columns}:
        raise InputError(
            f"table {name} lacks the declared columns {', '.join(sorted(missing))}"
        )
    casts = (
        f"cast({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema
    )
    return df.selectExpr(*casts)


def validate_schema(name: str, actual_schema: StructType) -> None:
    """Raise unless ``actual_schema`` has all the table's declared columns with matching types.

    Spark would read a missing column as nulls, and every row would then count as incomplete.
    """
    actual_types = {field.name.lower(): field.dataType for field in actual_schema}
    mismatches = [
        field.simpleString()
        for field in StructType.fromDDL(SCHEMAS[name])
        if actual_types.get(field.name) != field.dataType
    ]
    if mismatches:
        raise InputError(
            f"table {name} lacks the declared columns {', '.join(mismatches)}"
        )
