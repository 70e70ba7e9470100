"""Parse validated lines that have tens of thousands of fields, most of them 0.

Spark's ``split`` allocates a string object for every field. These Arrow UDFs locate the fields in
the raw bytes and parse only those that are not a literal ``0``, which is several times faster
on such lines. The values match those of :func:`cohortcast.functions.fields.parse_numbers`.

The sparse format stores the 0-based ``positions`` and the ``values`` of the non-zero readings.
Missing readings are stored explicitly, with a null value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortcast.functions.fields import NULL_MARKERS, PADDING
from cohortcast.numerics.arrays import (
    CHUNK_CELLS,
    compress_row,
    list_array,
    ragged_array,
    sparse_rows,
    to_floats,
)

SPARSE_TYPE = "struct<positions: array<int>, values: array<double>>"
DIGEST_TYPE = (
    "struct<n_values: int, n_missing: int, n_nonzero: int,"
    " first_reading: double, last_reading: double, checksum: double>"
)


def _parse_nonzero_readings(line: pa.StringScalar) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and values of a line's non-zero readings, with NaN for missing ones."""
    raw = line.as_buffer().to_pybytes() + b","
    data = np.frombuffer(raw, np.uint8)
    starts = np.concatenate([[0], np.flatnonzero(data == ord(",")) + 1], dtype=np.int32)
    positions = np.flatnonzero(
        (np.diff(starts) != 2) | (data.take(starts[:-1]) != ord("0"))
    )
    fields = pa.StringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(raw)
    )
    fields = pc.ascii_trim(fields.take(positions), PADDING + ",")
    is_null = pc.is_in(fields, pa.array(NULL_MARKERS, pa.string()))
    values = to_floats(
        pc.if_else(is_null, pa.scalar("nan", pa.string()), fields).cast("float64")
    )
    is_nonzero = values != 0
    return (
        positions[is_nonzero],
        np.where(np.isfinite(values), values, np.nan)[is_nonzero],
    )


def parse_sparse(cells: Column) -> Column:
    """Parse a well-formed line into the sparse format."""

    def convert(lines: pa.Array) -> pa.Array:
        return _build_sparse_array([_parse_nonzero_readings(line) for line in lines])

    return F.arrow_udf(convert, SPARSE_TYPE)(cells)


def to_sparse(features: Column) -> Column:
    """Convert a dense array of doubles, with null for missing values, to the sparse format."""

    def convert(arrays: pa.Array) -> pa.Array:
        rows = (to_floats(array.values) for array in arrays)
        return _build_sparse_array(
            [(np.flatnonzero(row), row[row != 0]) for row in rows]
        )

    return F.arrow_udf(convert, SPARSE_TYPE)(features)


def compress_sparse(sparse: Column) -> Column:
    """Compress a sparse column to binary, which is several times smaller to shuffle or sort."""

    def convert(rows: pa.Array) -> pa.Array:
        return pa.array([compress_row(*row) for row in sparse_rows(rows)], pa.binary())

    return F.arrow_udf(convert, "binary")(sparse)


def decompress_sparse(compressed: Column) -> Column:
    """Decompress the output of :func:`compress_sparse` in batches of bounded size."""

    def convert(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows, n_cells = [], 0
            for positions, values in sparse_rows(batch):
                if n_cells >= CHUNK_CELLS:
                    yield _build_sparse_array(rows)
                    rows, n_cells = [], 0
                rows.append((positions, values))
                n_cells += len(positions) + len(values)
            yield _build_sparse_array(rows)

    return F.arrow_udf(convert, SPARSE_TYPE)(compressed)


def _build_sparse_array(readings: list[tuple[np.ndarray, np.ndarray]]) -> pa.Array:
    positions = ragged_array([positions for positions, _ in readings], pa.int32())
    values = ragged_array([values for _, values in readings], pa.float64())
    return pa.StructArray.from_arrays([positions, values], ["positions", "values"])


def parse_dense(cells: Column, width: int) -> Column:
    """Parse a well-formed line of ``width`` fields into an array of doubles, null where missing."""
    step = max(1, CHUNK_CELLS // width)

    def convert(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lines in (
            batch[i : i + step] for batch in batches for i in range(0, len(batch), step)
        ):
            matrix = np.zeros((len(lines), width))
            for row, line in zip(matrix, lines):
                positions, values = _parse_nonzero_readings(line)
                row[positions] = values
            yield list_array(matrix, pa.float64())

    return F.arrow_udf(convert, "array<double>")(cells)


def array_digest(features: Column) -> Column:
    """Compute counts, first and last values and a checksum to detect dropped or shifted elements.

    The checksum sums the absolute non-missing values, each weighted by its 1-based position.
    """

    def compute_digest(row: np.ndarray) -> tuple:
        nonzero = np.flatnonzero(row != 0)
        present = nonzero[~np.isnan(row[nonzero])]
        checksum = (present + 1.0) @ np.abs(row[present])
        return (
            len(row),
            len(nonzero) - len(present),
            len(present),
            row[0],
            row[-1],
            checksum,
        )

    # Spark chains nested UDFs of the same eval type in one Python pass. This is an iterator UDF,
    # like the one in parse_dense, so freshly parsed arrays avoid a round trip through the JVM.
    def convert(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_fields = [
            (name, pa.int32()) for name in ("n_values", "n_missing", "n_nonzero")
        ]
        value_fields = [
            (name, pa.float64())
            for name in ("first_reading", "last_reading", "checksum")
        ]
        for arrays in batches:
            rows = [compute_digest(to_floats(array.values)) for array in arrays]
            yield pa.array(
                rows, pa.struct(count_fields + value_fields), from_pandas=True
            )

    return F.arrow_udf(convert, DIGEST_TYPE)(features)
