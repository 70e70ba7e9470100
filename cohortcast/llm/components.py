"""Distributed connected components for graphs that do not fit on a single machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.frames import lookup_join
from cohortcast.sources.scratch import Scratch, StoredTable


def connected_components(edges_df: DataFrame, scratch: Scratch) -> StoredTable:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges_df`` has the columns ``left`` and ``right``. Each iteration makes every node's smallest
    neighbour its parent and moves both endpoints of every edge to their parents, which shortens
    paths by a constant factor. Neighbours are only combined with ``min``, which is partially
    aggregated before the shuffle, so a very large component does not cause task skew.
    """
    edges = scratch.store(_orient_edges(edges_df, (F.col("left"), F.col("right"))))
    while True:
        parents = scratch.store(
            edges.frame.groupBy("node").agg(F.min("root").alias("root"))
        )
        joined_df = lookup_join(edges.frame, parents, {"node": F.col("root")}, "above")
        if (
            edges.n_rows == parents.n_rows
            and joined_df.where("above IS NOT NULL").isEmpty()
        ):
            return parents
        joined_df = lookup_join(joined_df, parents, {"node": F.col("node")}, "own")
        src_parent = F.col("own.root")
        dst_parent = F.coalesce("above.root", "root")
        edges = scratch.store(
            _orient_edges(
                joined_df,
                (F.col("node"), F.least(src_parent, dst_parent)),
                (src_parent, dst_parent),
            )
        )


def _orient_edges(df: DataFrame, *pairs: tuple[Column, Column]) -> DataFrame:
    """Orient each pair from its larger node to its smaller, dropping self-loops and duplicates."""
    edges = [
        F.struct(F.greatest(*pair).alias("node"), F.least(*pair).alias("root"))
        for pair in pairs
    ]
    return df.select(F.inline(F.array(*edges))).where("node <> root").distinct()
