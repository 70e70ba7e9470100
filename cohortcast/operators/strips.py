"""Build training splits when the per-fold cross-products are too large to send to every task.

Each fold's triangular matrix is partitioned into strips. A task merges one strip across folds to
produce that strip for every split, so a solver receives only two matrices: training and held-out.
Folds are summed, never subtracted from a total, so held-out outliers cause no loss of precision.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.values import array_literal, has_missing
from cohortcast.numerics.summaries import (
    Moments,
    SummaryAccumulator,
    MomentStrip,
    strip_boundaries,
)
from cohortcast.operators import moments
from cohortcast.operators.design import DesignMatrix
from cohortcast.operators.moments import SHARED_PART, SUMMARY_SCHEMA, TrainingSplit
from cohortcast.operators.sampling import ALL_ROWS, Folds

OTHER_FOLDS = -2


def for_each_wide_split(
    training: DesignMatrix,
    columns: np.ndarray,
    targets: Sequence[int],
    work: Callable[[TrainingSplit], Iterable[pa.RecordBatch]],
    schema: str,
    folds: Folds,
    shards: int = 1,
    rows_per_target: bool = False,
) -> DataFrame:
    """Compute moments for the features in ``columns`` and run ``work`` on each non-empty split.

    A split's ``targets`` are distributed across ``shards`` tasks that reuse one shuffle output.
    With ``rows_per_target``, each target gets its own task, which also includes rows that are
    missing other labels.
    """
    width = len(columns) + len(training.targets)
    shards = len(targets) if rows_per_target else shards

    def run_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_keys, train, held_out = _assemble_moments(batches, width)
        if train and (held_out or not task_keys["turn"]):
            shard_targets = list(targets[task_keys["shard"] :: shards])
            yield from work(
                TrainingSplit(
                    0, ALL_ROWS + task_keys["turn"], shard_targets, train, held_out
                )
            )

    strips_df = _compute_split_strips(training, columns, folds)
    if rows_per_target:
        incomplete_design = training.where(has_missing(F.col("labels")))
        per_target_df = moments.summarize(
            incomplete_design, [columns], folds, Moments, rows_per_target, [targets]
        )
        shard = F.array_position(array_literal(targets, "long"), F.col("part")) - 1
        per_target_df = per_target_df.withColumn("shard", shard.cast("int"))
        return _copartition_shards_and_strips(
            per_target_df, shards, strips_df, 1 + folds.count
        ).mapInArrow(run_task, schema)
    shards_df = strips_df.sparkSession.range(0, shards, 1, shards).toDF("shard")
    by_split_df = strips_df.repartitionById(1 + folds.count, "turn")
    return by_split_df.crossJoin(shards_df.hint("shuffle_replicate_nl")).mapInArrow(
        run_task, schema
    )


def _compute_split_strips(
    training: DesignMatrix, columns: np.ndarray, folds: Folds
) -> DataFrame:
    """Compute each split's training and held-out strips from rows with no missing labels.

    The ``turn`` column is the zero-based split index.
    """

    def encode_strips(split: TrainingSplit) -> Iterator[pa.RecordBatch]:
        for fold, strip in ((OTHER_FOLDS, split.train), (split.number, split.held_out)):
            if strip:
                yield moments.encode(
                    (split.number - ALL_ROWS, fold, SHARED_PART), strip
                )

    n_strips = len(strip_boundaries(len(columns) + len(training.targets))) - 1
    kwargs = {
        "kind": MomentStrip,
        "panel_targets": [[0]] * n_strips,
        "splits_per_task": 1 + folds.count,
    }
    fold_strips = moments.summarize(training, [columns], folds, MomentStrip)
    strips_df = moments.for_each_split(
        fold_strips, encode_strips, SUMMARY_SCHEMA, folds, 1, **kwargs
    )
    return strips_df.withColumn("turn", F.col("panel").cast("int"))


def _copartition_shards_and_strips(
    per_target_df: DataFrame, shards: int, strips_df: DataFrame, n_splits: int
) -> DataFrame:
    """Combine both inputs into one partition per ``shard`` and ``turn``, shuffling each once.

    Each input partition gets a placeholder row. Data rows join only to the other side's placeholders.
    """

    def partition_with_placeholders(
        df: DataFrame, key: str, n_partitions: int
    ) -> DataFrame:
        packed_df = df.select(key, F.struct(*df.drop(key).columns).alias(f"of_{key}"))
        placeholders_df = df.sparkSession.range(0, n_partitions, 1, 1).selectExpr(
            f"int(id) AS {key}"
        )
        return packed_df.unionByName(
            placeholders_df, allowMissingColumns=True
        ).repartitionById(n_partitions, key)

    by_split_df = partition_with_placeholders(strips_df, "turn", n_splits).hint(
        "shuffle_replicate_nl"
    )
    joined_df = partition_with_placeholders(per_target_df, "shard", shards).join(
        by_split_df, F.isnull("of_shard") != F.isnull("of_turn")
    )
    payload = F.coalesce("of_shard", "of_turn").alias("either")
    return joined_df.select("shard", "turn", payload).select(
        "shard", "turn", "either.*"
    )


def _assemble_moments(
    batches: Iterator[pa.RecordBatch], width: int
) -> tuple[dict, Moments | None, Moments | None]:
    """Return the keys of a task's last row and its assembled training and held-out moments."""
    cross_products = defaultdict(lambda: np.empty((width, width)))
    row = {}
    shared_stats = {}
    accumulators = [SummaryAccumulator(), SummaryAccumulator()]
    for batch in batches:
        for row, payload in zip(
            batch.drop_columns("summary").to_pylist(), batch["summary"]
        ):
            is_held_out = row["fold"] == ALL_ROWS + row["turn"]
            encoded_summary = row["n_rows"], payload.as_buffer(), row["width"]
            if row["part"] != SHARED_PART:
                accumulators[is_held_out].add(Moments.from_bytes(*encoded_summary))
                continue
            strip = MomentStrip.from_bytes(*encoded_summary)
            strip.copy_into(cross_products[is_held_out])
            if row["width"] == width:
                shared_stats[is_held_out] = (
                    strip.count,
                    strip.origin.copy(),
                    strip.offset.copy(),
                )
    for is_held_out, stats in shared_stats.items():
        accumulators[is_held_out].add(Moments(*stats, cross_products.pop(is_held_out)))
    return row, *(acc.total() for acc in accumulators)
