"""Apply a function to a large number of small groups, in batches of complete groups."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

GroupKernel = Callable[[pa.Table, np.ndarray], Iterable[pa.RecordBatch]]


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: GroupKernel,
    schema: str,
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Apply ``kernel`` to grouped rows, like ``applyInArrow`` without the per-group call overhead.

    ``kernel`` receives a table of complete groups, each sorted by ``order_by``, and their start
    offsets plus the final end offset. Keys must be non-null integers, and the caller is responsible
    for bounding group sizes.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*pending, batch])
            values = np.stack([table[key].to_numpy() for key in keys])
            starts = np.flatnonzero(
                np.append(True, (values[:, 1:] != values[:, :-1]).any(axis=0))
            )
            pending = table.slice(starts[-1]).to_batches()
            if starts[-1]:
                yield from kernel(table.slice(0, starts[-1]), starts)
        if pending:
            table = pa.Table.from_batches(pending)
            yield from kernel(table, np.array([0, len(table)]))

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(process_partition, schema)
    )
