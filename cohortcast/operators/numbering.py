"""Consecutive row numbering without shuffling all rows into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.values import array_literal, quoted
from cohortcast.session import materialize

ROW_NUMBER = "row_no"


def with_row_numbers(df: DataFrame, *order_by: str | Column) -> DataFrame:
    """Sort ``df`` and prepend a 1-based ``row_no`` column.

    The sort range-partitions the rows. Each partition is numbered independently and offset by the
    row counts of the preceding partitions; only per-partition statistics are collected. The sorted
    rows are materialized first, because recomputing the sort may change the partition boundaries.
    """
    id_cols = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(id_cols))
    offset_by_partition = dict(get_partition_offsets(sorted_df, ["_range"], "_serial"))
    offsets = [
        offset_by_partition.get(i, 0)
        for i in range(max(offset_by_partition, default=0) + 1)
    ]
    row_number = F.col("_serial") + array_literal(offsets, "bigint")[F.col("_range")]
    return sorted_df.select(row_number.alias(ROW_NUMBER), *map(quoted, df.columns))


def get_partition_offsets(
    df: DataFrame, partition_cols: Sequence[str], id_col: str
) -> list[tuple]:
    """Return each partition's key and the offset from its consecutive IDs to 1-based row numbers."""
    offsets, next_row_number = [], 1
    partition_stats = (
        df.groupBy(*partition_cols).agg(F.min(id_col), F.count("*")).collect()
    )
    for *key, min_id, n_rows in sorted(partition_stats):
        offsets.append((*key, next_row_number - min_id))
        next_row_number += n_rows
    return offsets
