"""Distributed aggregation of the per-fold means and cross-products used by every fit.

A single scan of the training data covers every target, fold, penalty and model family:

1. each task aggregates its partition and emits each partial summary once (:func:`summarize`);
2. partial summaries are merged by a salted tree aggregation whose depth scales with the input size
   (:func:`merge_summaries`);
3. tasks combine the folds into training splits and process each split (:func:`for_each_split`).

A summary is keyed by ``panel`` (the feature subset it covers), ``fold`` and ``part``. The part is
``SHARED_PART`` for rows used by all targets, or the target index for target-specific rows.
A summary stores one triangle of the cross-product matrix, or the centred rows if they are smaller.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.values import array_literal, has_missing, is_finite
from cohortcast.functions.wide_fields import compress_sparse
from cohortcast.numerics.arrays import feature_chunks, to_matrix
from cohortcast.numerics.summaries import (
    Moments,
    SummaryAccumulator,
    MomentStrip,
    Summary,
)
from cohortcast.operators.design import DesignMatrix
from cohortcast.operators.sampling import ALL_ROWS, Folds
from cohortcast.session import estimate_input_tasks

SHARED_PART = -1
SUMMARY_KEYS = ("panel", "fold", "part")
SUMMARY_SCHEMA = (
    "panel long, fold long, part long, n_rows long, width long, summary binary"
)
# A task buffers the summaries of all folds only if they fit in this many values (256 MB).
BUFFERED_CELLS = 32_000_000
# Otherwise each task gets about this many rows of one fold, capped by cell count for wide rows.
ROWS_PER_TASK = 100_000
CELLS_PER_TASK = 80_000_000
# Sparse rows are compressed for the shuffle, so the repartitioning threshold drops by this factor.
SPARSE_SAVINGS_FACTOR = 4
MERGE_FAN_IN = 16


@dataclass(frozen=True)
class TrainingSplit:
    """Training and held-out summaries of one split, for the target indices in ``targets``."""

    panel: int
    number: int
    targets: list[int]
    train: Summary
    held_out: Summary | None


def summarize(
    training: DesignMatrix,
    panels: Sequence[np.ndarray],
    folds: Folds | None,
    kind: type[Summary] = Moments,
    rows_per_target: bool = False,
    panel_targets: Sequence[Sequence[int]] | None = None,
) -> DataFrame:
    """Compute per-fold summaries of the labels and each panel of sorted feature positions.

    Rows with a missing feature are dropped. Rows with a missing label are also dropped, unless
    ``rows_per_target`` keeps them for their non-missing targets. Only those rows are summarised
    once per target; complete rows are still summarised once. ``panel_targets`` lists the targets
    of each panel and defaults to all targets.

    With ``kind`` :class:`MomentStrip`, pass a single panel; each strip is output as its own panel.
    """
    partial_df, tasks_per_key = partial_summaries(
        training, panels, folds, kind, rows_per_target, panel_targets
    )
    if tasks_per_key == 1:
        return partial_df
    return merge_summaries(partial_df, kind, math.ceil(tasks_per_key / MERGE_FAN_IN))


def partial_summaries(
    training: DesignMatrix,
    panels: Sequence[np.ndarray],
    folds: Folds | None,
    kind: type[Summary] = Moments,
    rows_per_target: bool = False,
    panel_targets: Sequence[Sequence[int]] | None = None,
) -> tuple[DataFrame, int]:
    """Return one partial summary per task and key, and the estimated number of tasks per key."""
    columns = np.unique(np.concatenate(panels))
    n_dense = training.n_dense
    n_terms = len(training.terms)
    n_labels = len(training.targets)
    label_indices = len(columns) + np.arange(n_labels)
    panel_cols = [
        np.concatenate([np.searchsorted(columns, panel), label_indices])
        for panel in panels
    ]
    panel_parts = [
        {SHARED_PART, *targets}
        for targets in panel_targets or [range(n_labels)] * len(panels)
    ]
    use_strips = kind is MomentStrip
    kind = Moments if use_strips else kind

    fold = (folds.of(training.key) if folds else F.lit(0)).alias("fold")
    salt = F.xxhash64(training.key).alias("salt")
    rows = training.labelled().rows.select(
        fold, salt, "labels", *training.feature_columns
    )
    n_keys = (folds.count if folds else 1) * (1 + n_labels * rows_per_target)
    widths = [len(cols) for cols in panel_cols]
    cell_budget = (
        BUFFERED_CELLS // SPARSE_SAVINGS_FACTOR if training.n_sparse else BUFFERED_CELLS
    )
    copies = max(map(len, panel_parts)) - 1 if rows_per_target else 1
    # Strip size does not depend on the row count, so strips always repartition by fold first.
    if (
        max_summary_cells(widths, n_keys, training, kind, copies) <= cell_budget
        and not use_strips
    ):
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        bundles, tasks_per_key = [range(len(panels))], max(
            2, parallelism, estimate_input_tasks(rows)
        )
    else:
        bundles = _bundle_panels(widths, training, folds, kind)
        if training.n_sparse:
            rows = rows.withColumn("sparse", compress_sparse(F.col("sparse")))
        rows_per_salt = rows_per_task(
            max(n_dense, len(training.extent.positions)) + n_labels
        )
        rows, tasks_per_key = _partition_by_fold_and_part(
            rows, len(bundles), n_labels * rows_per_target, rows_per_salt
        )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        accumulators: dict[tuple, SummaryAccumulator] = defaultdict(SummaryAccumulator)
        for chunk, features, is_complete in feature_chunks(
            batches, columns, n_dense, n_terms
        ):
            task = chunk["task"][0].as_py() if "task" in chunk.schema.names else {}
            labels = to_matrix(chunk["labels"], n_labels)
            valid_mask = np.isfinite(labels) & is_complete[:, None]
            for fold, part, row_indices in _row_groups(
                chunk["fold"].to_numpy(), valid_mask, rows_per_target
            ):
                if part != task.get("part", part):
                    continue
                values = np.hstack([features[row_indices], labels[row_indices]])
                for panel in bundles[task.get("bundle", 0)]:
                    if part in panel_parts[panel]:
                        panel_values = (
                            values
                            if len(panel_cols) == 1
                            else values.take(panel_cols[panel], axis=1)
                        )
                        summary = kind.of(panel_values, n_labels)
                        partials = (
                            enumerate(summary.strips())
                            if use_strips
                            else [(panel, summary)]
                        )
                        for output_panel, partial in partials:
                            accumulators[output_panel, fold, part].add(partial)
        yield from _flush_accumulators(accumulators)

    return (
        rows.drop("salt").mapInArrow(summarize_partition, SUMMARY_SCHEMA),
        tasks_per_key,
    )


def rows_per_task(width: int) -> int:
    """Return the target number of rows per task for rows of ``width`` values."""
    return max(1, min(ROWS_PER_TASK, CELLS_PER_TASK // width))


def max_summary_cells(
    widths: Sequence[int],
    n_keys: int,
    training: DesignMatrix,
    kind: type[Summary] = Moments,
    copies: int = 1,
) -> float:
    """Bound the cell count of ``n_keys`` summaries per width, with each row in up to ``copies``."""
    if kind is Moments:
        n_rows = copies * training.extent.max_rows
        return sum(width * min(n_keys * width, n_rows) for width in widths)
    return sum(widths) * n_keys * (1 + len(training.targets))


def merge_summaries(
    summaries_df: DataFrame, kind: type[Summary] = Moments, lanes: int = 1
) -> DataFrame:
    """Tree-aggregate to one summary per key, starting with ``lanes`` salt buckets."""

    def merge_group(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        accumulators: dict[tuple, SummaryAccumulator] = defaultdict(SummaryAccumulator)
        for row, summary in decode(batches, kind):
            accumulators[tuple(row[name] for name in SUMMARY_KEYS)].add(summary)
        yield from _flush_accumulators(accumulators)

    def merge_level(df: DataFrame, n_salts: int) -> DataFrame:
        # With so few keys, hash partitioning would often put several folds in the same task.
        n_tasks = max(parallelism, n_salts)
        partition_id = F.expr(f"int(pmod(hash(panel, part) + lane + fold, {n_tasks}))")
        salted_df = df.withColumn(
            "lane", F.expr(f"bigint(spark_partition_id()) % {n_salts}")
        )
        partitioned_df = salted_df.withColumn("task", partition_id).repartitionById(
            n_tasks, "task"
        )
        grouped = partitioned_df.groupBy("task", "lane", *SUMMARY_KEYS)
        return grouped.applyInArrow(merge_group, SUMMARY_SCHEMA)

    parallelism = summaries_df.sparkSession.sparkContext.defaultParallelism
    while lanes > 1:
        summaries_df = merge_level(summaries_df, lanes)
        lanes = math.ceil(lanes / MERGE_FAN_IN)
    return merge_level(summaries_df, 1)


def for_each_split(
    summaries_df: DataFrame,
    func: Callable[[TrainingSplit], Iterable[pa.RecordBatch]],
    schema: str,
    folds: Folds | None,
    n_targets: int,
    *,
    kind: type[Summary] = Moments,
    panel_targets: Sequence[Sequence[int]] | None = None,
    splits_per_task: int = 1,
    shards: int = 1,
    rows_per_target: bool = False,
) -> DataFrame:
    """Apply ``func`` to each non-empty split: all rows, and each non-empty fold held out in turn.

    By default there is one task per panel and split. If the summaries of all folds fit in memory,
    a task can process ``splits_per_task`` splits instead. The targets of a single panel can also be
    distributed across ``shards``. The other options must match those passed to :func:`summarize`.

    Each panel's summaries are shuffled once, and all of its tasks read the same shuffle output.
    """
    targets_by_panel = panel_targets or [range(n_targets)]
    n_splits = 1 + (folds.count if folds else 0)
    n_split_groups = n_splits if shards > 1 else math.ceil(n_splits / splits_per_task)

    def run_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task, entries in groupby(
            decode(batches, kind), lambda entry: entry[0]["task"]
        ):
            panel, split_group, shard = map(
                int,
                np.unravel_index(task, (len(targets_by_panel), n_split_groups, shards)),
            )
            targets = list(targets_by_panel[panel][shard::shards])
            entries = entries if n_split_groups == n_splits else list(entries)
            for split_id in range(
                ALL_ROWS + split_group, ALL_ROWS + n_splits, n_split_groups
            ):
                for target_group, train, held_out in _combine_folds(
                    entries, split_id, targets
                ):
                    if train and (held_out or split_id == ALL_ROWS):
                        yield from func(
                            TrainingSplit(
                                panel, split_id, target_group, train, held_out
                            )
                        )

    n_tasks = n_split_groups * shards
    tasks_df = summaries_df.sparkSession.range(0, n_tasks, 1, n_tasks).hint(
        "shuffle_replicate_nl"
    )
    partitioned_df = summaries_df.repartitionById(
        len(targets_by_panel), F.col("panel").cast("int")
    )
    # Replicate shared summaries to all shards; route target-specific ones to their target's shard.
    replicated_df = partitioned_df.join(
        tasks_df, F.expr(f"part = {SHARED_PART} OR part % {shards} = id % {shards}")
    )
    replicated_df = replicated_df.withColumn("task", F.expr(f"panel * {n_tasks} + id"))
    if rows_per_target:
        replicated_df = replicated_df.sortWithinPartitions("part")
    return replicated_df.mapInArrow(run_task, schema)


def _bundle_panels(
    widths: Sequence[int],
    training: DesignMatrix,
    folds: Folds | None,
    kind: type[Summary],
) -> list[list[int]]:
    """Group panels into bundles whose summaries for one fold fit in a task's buffer."""
    n_folds = folds.count if folds else 1
    bundles = []
    remaining_cells = 0
    for panel, width in enumerate(widths):
        cells = max_summary_cells([width], n_folds, training, kind) / n_folds
        if not bundles or cells > remaining_cells:
            bundles.append([])
            remaining_cells = BUFFERED_CELLS
        bundles[-1].append(panel)
        remaining_cells -= cells
    return bundles


def _partition_by_fold_and_part(
    rows: DataFrame, n_bundles: int, n_target_parts: int, share: int
) -> tuple[DataFrame, int]:
    """Repartition to one fold and part per task; return the rows and the maximum salt count.

    Each fold and part gets one salt per ``share`` rows. The ``task`` column identifies the bundle
    and part to summarise.
    """
    valid_targets = F.filter(
        array_literal(range(n_target_parts), "int"), lambda i: is_finite(rows.labels[i])
    )
    parts = F.when(has_missing(rows.labels), valid_targets).otherwise(
        F.array(F.lit(SHARED_PART))
    )
    rows = rows.withColumn("part", F.explode(parts))
    key = (F.col("fold") * (n_target_parts + 1) + F.col("part") - SHARED_PART).cast(
        "int"
    )
    row_counts = dict(map(tuple, rows.groupBy(key).count().collect()))
    salt_counts = [
        math.ceil(row_counts.get(i, 0) / share)
        for i in range(max(row_counts, default=0) + 1)
    ]
    offset = array_literal((np.cumsum(salt_counts) - salt_counts).tolist(), "int")[key]
    bucket = offset + F.pmod("salt", array_literal(salt_counts, "int")[key])

    rows = rows.withColumn("bundle", F.explode(array_literal(range(n_bundles), "int")))
    partition_id = (bucket * n_bundles + F.col("bundle")).cast("int")
    partitioned_df = rows.repartitionById(
        max(1, sum(salt_counts)) * n_bundles, partition_id
    )
    return partitioned_df.withColumn("task", F.struct("bundle", "part")), max(
        1, *salt_counts
    )


def _row_groups(
    fold_ids: np.ndarray, valid_mask: np.ndarray, rows_per_target: bool
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield row indices per fold and part; ``valid_mask`` flags each target's usable rows."""
    is_shared = valid_mask.all(axis=1)
    part_masks = {SHARED_PART: is_shared}
    if rows_per_target:
        part_masks.update(enumerate(valid_mask.T & ~is_shared))
    for part, mask in part_masks.items():
        for fold in np.unique(fold_ids[mask]).tolist():
            yield fold, part, np.flatnonzero(mask & (fold_ids == fold))


def _combine_folds(
    entries: Iterable[tuple[dict, Summary]], held_out_fold: int, targets: list[int]
) -> Iterator[tuple[list[int], Summary | None, Summary | None]]:
    """Yield the training and held-out summaries for each group of targets that use the same rows.

    ``entries`` must be sorted by part, shared part first, so few summaries are in memory at once.
    """
    shared_summaries, remaining_targets = [None, None], list(targets)
    for part, group in groupby(entries, lambda entry: entry[0]["part"]):
        accumulators = [SummaryAccumulator(summary) for summary in shared_summaries]
        for row, summary in group:
            accumulators[row["fold"] == held_out_fold].add(summary)
        if part == SHARED_PART:
            shared_summaries = [acc.total() for acc in accumulators]
        else:
            remaining_targets.remove(part)
            yield [part], *(acc.total() for acc in accumulators)
    if remaining_targets:
        yield remaining_targets, *shared_summaries


def _flush_accumulators(
    accumulators: dict[tuple, SummaryAccumulator],
) -> Iterator[pa.RecordBatch]:
    """Drain ``accumulators``, yielding one summary table row per key."""
    while accumulators:
        key, acc = accumulators.popitem()
        yield encode(key, acc.total())


def encode(key: tuple, summary: Summary) -> pa.RecordBatch:
    """Serialize a summary and its key as one row of the summary table."""
    shape = {"n_rows": summary.count, "width": len(summary.origin)}
    row = {**dict(zip(SUMMARY_KEYS, key)), **shape, "summary": summary.to_bytes()}
    return pa.RecordBatch.from_pylist([row])


def decode(
    batches: Iterable[pa.RecordBatch], kind: type[Summary]
) -> Iterator[tuple[dict, Summary]]:
    """Yield each row of the summary table with its deserialized summary."""
    for batch in batches:
        for row, data in zip(
            batch.drop_columns("summary").to_pylist(), batch["summary"]
        ):
            yield row, kind.from_bytes(row["n_rows"], data.as_buffer(), row["width"])
