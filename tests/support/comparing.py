"""Helpers for running SQL in DuckDB and comparing tables regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from cohortcast.sources.schemas import SCHEMAS


def run_duckdb(sql, data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 2, [_sort_key(element) for element in value]
    if value is None or value != value:
        return int(value is None), 0
    return 2, value


def _values_match(left, right):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-11)
    return left == right


def sorted_rows(table):
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same_rows(actual, expected):
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for left, right in zip(sorted_rows(actual), sorted_rows(expected)):
        assert _values_match(
            left, right
        ), f"{str(left)[:400]} differs from {str(right)[:400]}"


def to_indexed_pandas(df, *keys):
    """Convert a Spark DataFrame to a pandas DataFrame indexed and sorted by ``keys``."""
    return df.toPandas().set_index(list(keys)).sort_index()


def collect_sorted_rows(df):
    return sorted_rows(df.toArrow())


def read_csv_files(directory):
    """Return the lines of each CSV part file in a directory."""
    return [
        file.read_text().splitlines() for file in sorted(Path(directory).glob("part-*"))
    ]


def read_csv_rows(directory):
    """Return the rows of all CSV part files in a directory, split on commas and without headers."""
    return [
        line.split(",") for lines in read_csv_files(directory) for line in lines[1:]
    ]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
