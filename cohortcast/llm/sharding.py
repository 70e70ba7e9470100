"""Bin-pack indivisible document groups into fixed-capacity shards using best-fit decreasing.

Groups of equal size are interchangeable, and the best-fit shard for one remains the best fit for
the next until it runs out of space. The exact packing can therefore be computed from the histogram
of group sizes, which has at most sqrt(2 * total bytes) rows: 15 million for 100 TB in the worst
case. A single task packs that histogram; all per-group and per-document data stays distributed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.errors import InputError
from cohortcast.llm.frames import same_name_join_keys, lookup_join, unique_column_name
from cohortcast.llm.sorted_tree import SortedTree
from cohortcast.llm.text import null_to_empty, text_key
from cohortcast.operators.numbering import ROW_NUMBER, with_row_numbers
from cohortcast.sources.scratch import Scratch, StoredTable, store

GROUPS_PER_RUN = 1 << 14

_RUN_TYPE = pa.struct({"first": pa.int64(), "last": pa.int64(), "shard": pa.int32()})


@dataclass(frozen=True)
class ShardPlan:
    """The shard assignment for every document group in a corpus."""

    sizes: StoredTable
    shards: StoredTable
    group: Column

    def assignments(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for each input row.

        Slots are consecutive from 0 within a shard; a group's rows are contiguous and sorted by id.
        """
        assigned = lookup_join(
            self.sizes.frame, self.shards, same_name_join_keys("group")
        )
        assigned = assigned.select(
            "doc_id", "size", "text_crc32", "found.shard", "group"
        )
        numbered = with_row_numbers(assigned, "shard", "group", "doc_id", "text_crc32")
        shard_offsets = store(
            numbered.groupBy("shard").agg(F.min(ROW_NUMBER).alias("start"))
        )
        slot = F.col(ROW_NUMBER) - F.col("found.start")
        with_offsets = lookup_join(
            numbered, shard_offsets, same_name_join_keys("shard")
        )
        return with_offsets.select(
            "doc_id", "size", "text_crc32", "shard", slot.alias("slot")
        )

    def write(self, docs: DataFrame, output_dir: str) -> None:
        """Write the corpus as Parquet to a new directory, partitioned by ``shard``."""
        lookup_col = unique_column_name(docs, "_packed")
        sharded = lookup_join(
            docs, self.shards, {"group": self.group}, lookup_col, keys=self.sizes.frame
        )
        sharded = sharded.withColumn("shard", F.col(lookup_col)["shard"]).drop(
            lookup_col
        )
        sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(
            output_dir
        )


def plan_shards(
    docs: DataFrame,
    capacity: int | None = None,
    n_shards: int | None = None,
    *,
    group: str | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> ShardPlan:
    """Bin-pack into shards of ``capacity`` bytes, or find a tight capacity for ``n_shards``.

    A row's size is the UTF-8 byte length of its text plus one. Rows with the same ``group`` value
    (the text by default) share a shard, as do duplicate rows and all rows where that value is null
    or empty. A group that exceeds the capacity gets its own shard. Ties are broken by lowest group
    hash and lowest shard number. With very few groups, some of the ``n_shards`` may be empty. Null
    text counts as zero bytes, ids may be null, other columns are ignored, and empty input produces
    no shards.
    """
    if (capacity is None) == (n_shards is None) or (capacity or n_shards or 0) < 1:
        raise InputError(
            "give either a positive capacity or a positive number of shards"
        )
    group_key = text_key(F.col(group or text).cast("string"))
    sizes = store(
        docs.select(
            F.col(key).alias("doc_id"),
            (F.octet_length(null_to_empty(text)).cast("long") + 1).alias("size"),
            F.crc32(null_to_empty(text).cast("binary")).alias("text_crc32"),
            group_key.alias("group"),
        )
    )
    groups = sizes.frame.groupBy("group").agg(F.sum("size").alias("size"))
    groups = with_row_numbers(groups, F.desc("size"), "group")
    histogram = (
        groups.groupBy("size")
        .count()
        .repartition(1)
        .sortWithinPartitions(F.desc("size"))
    )
    pack = partial(_pack_histogram, capacity, n_shards)
    with Scratch(docs.sparkSession) as scratch:
        runs = scratch.store(
            histogram.mapInArrow(pack, "first long, last long, shard int")
        ).frame
        row_numbers = F.explode(F.sequence("first", "last")).alias(ROW_NUMBER)
        shard_lookup = runs.repartition("first").select(row_numbers, "shard")
        shards = groups.join(shard_lookup.hint("merge"), ROW_NUMBER)
        return ShardPlan(sizes, store(shards.select("group", "shard")), group_key)


def best_fit_decreasing(
    sizes: np.ndarray, counts: np.ndarray, capacity: int
) -> Iterator[tuple[int, int]]:
    """Pack ``counts[i]`` groups of size ``sizes[i]``, yielding (group count, shard) in order.

    ``sizes`` must be in descending order.
    """
    shards_by_free_space, n_open = SortedTree(), 0
    for size, count in zip(map(int, sizes), map(int, counts)):
        while count:
            free, shard = shards_by_free_space.pop_from((size, 0)) or (
                max(capacity, size),
                n_open,
            )
            n_open = max(n_open, shard + 1)
            n_placed = min(count, free // size)
            count = count - n_placed
            free = free - n_placed * size
            if free >= sizes[-1]:
                shards_by_free_space.add((free, shard))
            yield n_placed, shard


def find_shard_capacity(sizes: np.ndarray, counts: np.ndarray, n_shards: int) -> int:
    """Find a capacity that fits all groups in ``n_shards``, searching up from an even split."""
    total, n_remaining = int(sizes @ counts), n_shards
    for size, count in zip(map(int, sizes), map(int, counts)):
        if size * n_remaining <= total:
            break
        total = total - size * count
        n_remaining = n_remaining - count

    def is_feasible(capacity: int) -> bool:
        return all(
            shard < n_shards
            for _, shard in best_fit_decreasing(sizes, counts, capacity)
        )

    lower_bound = max(0, (total - 1) // n_remaining)
    step = 1
    while not is_feasible(lower_bound + step):
        lower_bound, step = lower_bound + step, 2 * step
    while step > 1:
        step //= 2
        if not is_feasible(lower_bound + step):
            lower_bound += step
    return lower_bound + 1


def _pack_histogram(
    capacity: int | None, n_shards: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches of (first, last, shard) runs over groups numbered by descending size."""
    if batches := list(batches):
        sizes, counts = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        capacity = capacity or find_shard_capacity(sizes, counts, n_shards)
        for runs in batched(
            _numbered_runs(best_fit_decreasing(sizes, counts, capacity)), 10_000
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(runs, _RUN_TYPE))


def _numbered_runs(
    placements: Iterator[tuple[int, int]],
) -> Iterator[tuple[int, int, int]]:
    start = 1
    for n_groups, shard in placements:
        stop = start + n_groups
        for first in range(start, stop, GROUPS_PER_RUN):
            yield first, min(first + GROUPS_PER_RUN, stop) - 1, shard
        start = stop
