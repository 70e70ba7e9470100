"""Parallel SQLite reader that does not require a JDBC driver.

The file is opened read-only. It must be at the same path on every executor, such as on a shared
mount. The Spark driver reads only the schema and each table's min and max row id. Tasks probe the
row ids between those bounds and split them into evenly sized ranges, which other tasks then read.
"""

from __future__ import annotations

import math
import pickle
import sqlite3
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from cohortcast.errors import InputError

CELLS_PER_TASK = 500_000
PROBED_BYTES_PER_TASK = 256 << 20
ROWS_PER_BATCH = 4_096

# SQLite's type affinity rules: the first of these keywords found in the declared type applies.
_AFFINITIES = (
    ("INT", LongType()),
    ("CHAR", StringType()),
    ("CLOB", StringType()),
    ("TEXT", StringType()),
    ("BLOB", BinaryType()),
    ("REAL", DoubleType()),
    ("FLOA", DoubleType()),
    ("DOUB", DoubleType()),
)


def list_tables(path: str) -> list[str]:
    """Return the table names, excluding internal tables such as ``sqlite_sequence``."""
    with closing(_connect(path)) as database:
        names = database.execute(
            "SELECT name FROM sqlite_master WHERE type = 'table' ORDER BY 1"
        )
        return [name for (name,) in names if not name.startswith("sqlite_")]


def read_database(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Return a DataFrame for every user table, keyed by table name."""
    return {name: read_sqlite_table(spark, path, name) for name in list_tables(path)}


def read_sqlite_table(
    spark: SparkSession,
    path: str,
    table: str,
    columns: Sequence[str] | None = None,
    rows_per_task: int | None = None,
) -> DataFrame:
    """Read a table, or only the given ``columns``, using the declared names and types.

    If a declared type is missing or ambiguous, use the widest storage class found in the column.
    """
    with closing(_connect(path)) as database:
        declared_types = dict(
            database.execute("SELECT name, type FROM pragma_table_info(?)", [table])
        )
        if not declared_types or not set(columns or ()) <= set(declared_types):
            raise InputError(f"{path} has no table {table} with the columns asked for")
        source = _Table(path, table, _get_storage_key(database, table))
        n_partitions = math.ceil(
            mounted_path(path).stat().st_size / PROBED_BYTES_PER_TASK
        )
        parts = source.parts(database, n_partitions)

    types = {
        name: _get_affinity_type(declared_types[name])
        for name in columns or declared_types
    }
    select_exprs = {name: _quote_identifier(name) for name in types}
    untyped = [name for name, data_type in types.items() if data_type is None]
    step = rows_per_task or math.ceil(CELLS_PER_TASK / len(types))
    ranges, observed_types = _probe_boundaries_and_types(
        spark, source, parts, step, untyped
    )
    for name in untyped:
        widest_first = ("blob", "text", "real", "integer")
        widest = next(
            (dtype for dtype in widest_first if (name, dtype) in observed_types), "real"
        )
        types[name], select_exprs[name] = (
            _get_affinity_type(widest),
            f"CAST({_quote_identifier(name)} AS {widest})",
        )
    schema = StructType([StructField(*column) for column in types.items()])
    arrow_schema = to_arrow_schema(schema)
    select_list = ", ".join(select_exprs.values())

    def read_ranges(tasks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(_connect(path)) as database:
            for part, start in (ranges[task_id] for task_id in _iter_task_ids(tasks)):
                cursor = database.execute(
                    f"{source.from_key(select_list, part)} LIMIT {step}", start
                )
                while rows := cursor.fetchmany(ROWS_PER_BATCH):
                    arrays = map(_to_arrow, zip(*rows), arrow_schema)
                    yield pa.RecordBatch.from_arrays(list(arrays), schema=arrow_schema)

    return _create_task_df(spark, len(ranges)).mapInArrow(read_ranges, schema)


def mounted_path(path: str) -> Path:
    """Return ``path`` as an absolute local path. Reject remote URIs, which SQLite cannot open."""
    if urlsplit(path).scheme not in ("", "file"):
        raise InputError(
            f"SQLite needs a folder that every machine has mounted, not {path}"
        )
    return Path(path.removeprefix("file:")).absolute()


@dataclass(frozen=True)
class _Table:
    """A table and its storage ``key``. Each partition is a row id range or the whole table."""

    path: str
    name: str
    key: list[str]

    def parts(
        self, database: sqlite3.Connection, count: int
    ) -> list[tuple[int, int] | None]:
        """Return up to ``count`` equal row id ranges; a WITHOUT ROWID table is one partition."""
        if self.key != ["_rowid_"]:
            return [None]
        low, high = (
            database.execute(
                f"SELECT {agg}(_rowid_) FROM {_quote_identifier(self.name)}"
            ).fetchone()[0]
            for agg in ("min", "max")
        )
        if low is None:
            return []
        stride = (high - low) // count + 1
        return [
            (start, min(start + stride - 1, high))
            for start in range(low, high + 1, stride)
        ]

    def within(self, select_list: str, part: tuple[int, int] | None) -> str:
        """Build a query for the rows of a partition."""
        where_clause = f" WHERE _rowid_ BETWEEN {part[0]} AND {part[1]}" if part else ""
        return f"SELECT {select_list} FROM {_quote_identifier(self.name)}{where_clause}"

    def from_key(self, select_list: str, part: tuple[int, int] | None) -> str:
        """Build a keyset pagination query for a partition, parameterized by the start key."""
        keys = ", ".join(self.key)
        upper_bound = f" AND _rowid_ <= {part[1]}" if part else ""
        lower_bound = f"({keys}) >= ({', '.join('?' * len(self.key))})"
        return f"SELECT {select_list} FROM {_quote_identifier(self.name)} WHERE {lower_bound}{upper_bound} ORDER BY {keys}"


def _probe_boundaries_and_types(
    spark: SparkSession, table: _Table, parts: list, step: int, untyped: Sequence[str]
) -> tuple[list[tuple], set[tuple[str, str]]]:
    """Scan partitions in parallel for every ``step``-th key and the value types in ``untyped``."""
    keys = ", ".join(table.key)

    def probe_partitions(tasks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges, observed_types = [], set()
        with closing(_connect(table.path)) as database:
            for part in (parts[task_id] for task_id in _iter_task_ids(tasks)):
                cursor = database.execute(
                    f"{table.within(keys, part)} ORDER BY {keys} LIMIT 1"
                )
                while start := cursor.fetchone():
                    ranges.append((part, start))
                    next_key_query = (
                        f"{table.from_key(keys, part)} LIMIT 1 OFFSET {step}"
                    )
                    cursor = database.execute(next_key_query, start)
                for name in untyped:
                    types_query = table.within(
                        f"DISTINCT typeof({_quote_identifier(name)})", part
                    )
                    observed_types |= {
                        (name, dtype) for (dtype,) in database.execute(types_query)
                    }
        yield pa.record_batch({"found": [pickle.dumps((ranges, observed_types))]})

    rows = (
        _create_task_df(spark, len(parts))
        .mapInArrow(probe_partitions, "found binary")
        .collect()
    )
    results = [pickle.loads(row.found) for row in rows]
    return [r for ranges, _ in results for r in ranges], set().union(
        *(t for _, t in results)
    )


def _create_task_df(spark: SparkSession, count: int) -> DataFrame:
    return spark.range(0, count, 1, max(1, count))


def _iter_task_ids(tasks: Iterator[pa.RecordBatch]) -> Iterator[int]:
    return (task_id for batch in tasks for task_id in batch["id"].to_pylist())


def _connect(path: str) -> sqlite3.Connection:
    file = mounted_path(path)
    if not file.is_file():
        raise InputError(
            f"{path} is not a file on this machine or on a mount that it shares"
        )
    return sqlite3.connect(f"{file.as_uri()}?mode=ro", uri=True)


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _get_affinity_type(declared_type: str) -> DataType | None:
    return next(
        (
            data_type
            for keyword, data_type in _AFFINITIES
            if keyword in declared_type.upper()
        ),
        None,
    )


def _get_storage_key(database: sqlite3.Connection, table: str) -> list[str]:
    """Return the storage key columns: the row id, or the primary key of a WITHOUT ROWID table."""
    try:
        database.execute(f"SELECT _rowid_ FROM {_quote_identifier(table)} LIMIT 0")
    except sqlite3.OperationalError:
        pk_query = "SELECT name FROM pragma_table_info(?) WHERE pk > 0 ORDER BY pk"
        return [
            _quote_identifier(name) for (name,) in database.execute(pk_query, [table])
        ]
    return ["_rowid_"]


def _to_arrow(values: Sequence, field: pa.Field) -> pa.Array:
    """Convert to Arrow and raise on an unsafe cast, since SQLite allows any value in any column."""
    try:
        return pa.array(values).cast(field.type)
    except pa.ArrowException as error:
        raise InputError(
            f"column {field.name} holds a value that is no {field.type}"
        ) from error
