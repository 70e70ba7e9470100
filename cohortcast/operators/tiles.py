"""Tiled storage and multiplication of moment matrices that are too large for one task.

Features are partitioned into blocks. A tile holds the second moments between two blocks for one
split, with every feature standardised on the split's training rows. Per-block data, such as
coefficients, is stored as a row of a block table. Both tables store named arrays in binary columns.
"""

from __future__ import annotations

import io
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.numerics.summaries import Moments
from cohortcast.operators.design import DesignMatrix
from cohortcast.operators.moments import TrainingSplit, for_each_split, summarize
from cohortcast.operators.sampling import Folds

TILE_KEYS = ("split", "block", "other")
TILE_SCHEMA = (
    "split long, block long, other long, fitted binary, judged binary, facts binary"
)
BLOCK_SCHEMA = "split long, block long, arrays binary"

Arrays = dict[str, np.ndarray]


def compute_tiles(
    training: DesignMatrix, blocks: Sequence[np.ndarray], folds: Folds | None
) -> DataFrame:
    """Compute the tiles for every split in a single scan of the rows.

    ``fitted`` covers the training rows and ``judged`` covers the held-out rows, if there are any.
    Each contains the array ``tile``, with one row per feature of ``other``. Diagonal tiles also
    contain the labels' ``slopes`` and standard deviations (``spread``), and their ``facts`` column
    holds the statistics needed to reverse the standardisation.
    """
    block_pairs = list(combinations_with_replacement(range(len(blocks)), 2))
    n_labels = len(training.targets)

    def build_tiles(split: TrainingSplit) -> Iterator[pa.RecordBatch]:
        (left, right), train = block_pairs[split.panel], split.train
        size = len(blocks[left])
        left_cols = slice(size)
        right_cols = slice(size, -n_labels)
        label_cols = slice(-n_labels, None)
        std = np.sqrt(train.squares / train.count)
        scale = np.divide(1.0, std, out=np.zeros_like(std), where=std > 0)
        scale[label_cols] = 1.0
        subsets = {"fitted": train, "judged": split.held_out or train}
        products = {
            subset: _compute_centred_products(train, moments, scale)
            for subset, moments in subsets.items()
        }
        if left != right:
            for block, other, orient in (
                (left, right, np.transpose),
                (right, left, np.asarray),
            ):
                off_diagonal = {
                    subset: serialize_arrays(tile=orient(m[left_cols, right_cols]))
                    for subset, m in products.items()
                }
                yield build_block_row(
                    split.number, block, other=other, **off_diagonal, facts=b""
                )
            return
        shared_stats = {"spread": std[label_cols], "max_rank": train.count - 1}
        diagonal = {
            subset: serialize_arrays(
                tile=m[left_cols, left_cols],
                slopes=m[label_cols, None, left_cols],
                **shared_stats,
            )
            for subset, m in products.items()
        }
        block_stats = serialize_arrays(
            unit=scale[left_cols],
            feature_means=train.mean[left_cols],
            label_means=train.mean[label_cols],
            slopes=products["fitted"][label_cols, left_cols],
            spread=std[label_cols],
            null_error=products["judged"].diagonal()[label_cols],
            n_rows=subsets["judged"].count,
        )
        yield build_block_row(
            split.number, left, other=left, **diagonal, facts=block_stats
        )

    feature_subsets = [
        np.union1d(blocks[left], blocks[right]) for left, right in block_pairs
    ]
    summaries = summarize(training, feature_subsets, folds)
    target_indices = [range(n_labels)] * len(feature_subsets)
    return for_each_split(
        summaries,
        build_tiles,
        TILE_SCHEMA,
        folds,
        n_labels,
        panel_targets=target_indices,
    )


def _compute_centred_products(
    reference: Moments, moments: Moments, scale: np.ndarray
) -> np.ndarray:
    """Compute mean cross-products centred on the means of ``reference`` and scaled by ``scale``."""
    shift = moments.distance_from(reference)
    products = moments.products(np.arange(len(scale))) / moments.count
    products += np.outer(shift, shift)
    products *= scale
    products *= scale[:, None]
    return products


def with_tile_products(
    state: DataFrame,
    tiles: DataFrame,
    n_blocks: int,
    multiply: Callable[[int, Arrays, Arrays], Arrays],
) -> DataFrame:
    """Multiply each block's tiles by the block table ``state`` and union the products with it."""

    def multiply_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            product = multiply(
                row["split"],
                deserialize_arrays(row["tile"]),
                deserialize_arrays(row["arrays"]),
            )
            yield build_block_row(
                row["split"], row["block"], arrays=serialize_arrays(**product)
            )

    block_ids = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1))).alias(
        "block"
    )
    replicated_df = state.select(
        "split", F.col("block").alias("other"), "arrays", block_ids
    )
    joined_df = tiles.join(replicated_df.hint("merge"), list(TILE_KEYS))
    products = joined_df.mapInArrow(multiply_tiles, BLOCK_SCHEMA)
    return products.unionByName(state.select(*products.columns))


def aggregate_by_block(
    df: DataFrame,
    func: Callable[[int, int, Arrays], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Sum the arrays by name within each split and block, then apply ``func`` to the totals."""

    def aggregate_group(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals: Arrays = defaultdict(float)
        for payload in (
            payload for batch in batches for payload in batch["arrays"].to_pylist()
        ):
            for name, array in deserialize_arrays(payload).items():
                totals[name] = totals[name] + array
        yield from func(key[0].as_py(), key[1].as_py(), totals)

    return df.groupBy("split", "block").applyInArrow(aggregate_group, schema)


def build_block_row(split: int, block: int, **values) -> pa.RecordBatch:
    """Build a single-row record batch for a tile or block table."""
    return pa.RecordBatch.from_pylist([{"split": split, "block": block, **values}])


def serialize_arrays(**arrays) -> bytes:
    """Serialize named arrays for storage in a binary column."""
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    return buffer.getvalue()


def deserialize_arrays(payload: bytes) -> Arrays:
    """Deserialize the output of :func:`serialize_arrays`. Missing names default to 0."""
    return defaultdict(float, np.load(io.BytesIO(payload)))
