"""Convert between Arrow batches and NumPy matrices. Arrow nulls map to NaN and back."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# Consumers hold several copies of a chunk, so keep chunks much smaller than an Arrow batch.
CHUNK_CELLS = 4_000_000
CHUNK_ROWS = 1_024


def to_floats(array: pa.Array) -> np.ndarray:
    """Convert an Arrow array of doubles to a NumPy vector."""
    return array.to_numpy(zero_copy_only=False)


def to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix."""
    return to_floats(lists.flatten()).reshape(len(lists), width)


def list_array(
    matrix: np.ndarray, element_type: pa.DataType, mask: np.ndarray | None = None
) -> pa.Array:
    """Convert matrix rows to an Arrow list array, keeping only cells where ``mask`` is true if given."""
    if mask is None:
        return _build_list_array(
            matrix.ravel(), np.full(len(matrix), matrix.shape[1]), element_type
        )
    return _build_list_array(matrix[mask], mask.sum(axis=1), element_type)


def ragged_array(rows: Sequence[np.ndarray], element_type: pa.DataType) -> pa.Array:
    """Convert variable-length vectors to an Arrow list array."""
    return _build_list_array(
        np.concatenate(rows or [[]]), [len(row) for row in rows], element_type
    )


def _build_list_array(
    values: np.ndarray, lengths: Sequence[int], element_type: pa.DataType
) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.array(values, element_type, from_pandas=True)
    )


def compress_row(indices: np.ndarray, values: np.ndarray) -> bytes:
    """Losslessly compress a sparse row: a length prefix, then values and delta-encoded indices."""
    deltas = np.diff(indices, prepend=0).astype("<i4")
    compressed = pa.compress(
        values.astype("<f8").tobytes() + deltas.tobytes(), "zstd", asbytes=True
    )
    return len(values).to_bytes(4) + compressed


def sparse_rows(sparse: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices and values of each sparse row, stored as a struct or as compressed bytes."""
    if pa.types.is_struct(sparse.type):
        for indices, values in zip(*sparse.flatten()):
            yield indices.values.to_numpy(), to_floats(values.values)
        return
    for compressed in (row.as_py() for row in sparse):
        length = int.from_bytes(compressed[:4])
        raw = pa.decompress(compressed[4:], 12 * length, "zstd", asbytes=True)
        yield np.frombuffer(raw[8 * length :], "<i4").cumsum(), np.frombuffer(
            raw, "<f8", length
        )


def feature_chunks(
    batches: Iterable[pa.RecordBatch], columns: np.ndarray, n_dense: int, n_terms: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Split design matrix batches into bounded-size chunks and densify the selected features.

    Yields each chunk, its matrix for the sorted ``columns``, and a mask of the rows in which every
    feature, selected or not, is finite.
    """
    column_map = np.full(n_terms, -1)
    column_map[columns] = np.arange(len(columns))
    dense_columns = columns[columns < n_dense]
    chunk_size = max(1, min(CHUNK_ROWS, CHUNK_CELLS // max(1, len(columns), n_dense)))
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            chunk = batch.slice(start, chunk_size)
            dense = to_matrix(chunk["features"], n_dense)
            is_complete = np.isfinite(dense).all(axis=1)
            matrix = np.zeros((len(dense), len(columns)))
            matrix[:, : len(dense_columns)] = dense.take(dense_columns, axis=1)
            if n_terms > n_dense:
                for row, (indices, values) in enumerate(sparse_rows(chunk["sparse"])):
                    output_indices = column_map[n_dense:][indices]
                    is_selected = output_indices >= 0
                    matrix[row, output_indices[is_selected]] = values[is_selected]
                    is_complete[row] &= np.isfinite(values).all()
            yield chunk, matrix, is_complete
