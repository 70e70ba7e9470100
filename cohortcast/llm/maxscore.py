"""Exact top-k search by integer inner product, with MaxScore pruning.

A vector's non-zero components are its terms. Rows are hash-partitioned into shards and queries into
blocks, both of bounded size, and each task searches one shard's inverted index for one block.
Nothing is broadcast or collected: each task returns only k rows per query, which Spark merges.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.errors import InputError
from cohortcast.llm.text import concat_ranges
from cohortcast.sources.scratch import store

SHARD_CELLS = 2 << 20
MIN_SHARD_ROWS = 4096
BLOCK_CELLS = 1 << 19
SEED_ROWS = 32


def quantize(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or non-finite."""
    is_invalid = F.exists(
        vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf)
    )
    return F.when(
        ~is_invalid, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own: bool = True,
    shard_cells: int = SHARD_CELLS,
    block_cells: int = BLOCK_CELLS,
    *,
    key: str = "vec_id",
    vector: str = "vector",
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have integer ids and vectors. Ranks start at 1. Zero and negative scores are ranked
    like any other, ties go to the smaller id, and ``skip_own`` excludes rows with the query's id.
    ``shard_cells`` and ``block_cells`` limit the vector components per task and do not affect the
    result.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. Both
    inputs are deduplicated on id and vector, so different vectors with the same id remain separate
    rows or queries. Other columns are ignored, and empty input returns no rows. Raises
    ``InputError`` if a score could overflow 64 bits.
    """
    if k < 1:
        raise InputError("k must be at least 1")
    spark = rows.sparkSession
    rows, n_rows, row_cells, row_norm = _prepare_vectors(rows, key, vector)
    queries, _, query_cells, query_norm = _prepare_vectors(queries, key, vector)
    if row_norm * query_norm >= 2**62:
        raise InputError("the components are so large that a score could overflow")
    target_parallelism = min(
        spark.sparkContext.defaultParallelism, n_rows // MIN_SHARD_ROWS
    )
    n_shards = max(1, math.ceil(row_cells / shard_cells), target_parallelism)
    n_blocks = max(1, math.ceil(query_cells / block_cells))

    shards = _partition_and_replicate(rows, "shard", n_shards, "block", n_blocks)
    blocks = _partition_and_replicate(queries, "block", n_blocks, "shard", n_shards)
    schema = "query_id long, query_hash long, vec_id long, score long"
    candidates = shards.cogroup(blocks).applyInArrow(
        partial(_search_shard, k, skip_own), schema
    )
    window = Window.partitionBy("query_id", "query_hash").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked = candidates.withColumn("rank", F.row_number().over(window)).where(
        F.col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(
    df: DataFrame, key: str, vector: str
) -> tuple[DataFrame, int, int, float]:
    """Return the distinct valid rows, their row and cell counts, and a bound on the vector norm."""
    rows = df.select(
        F.col(key).cast("long").alias("id"),
        F.col(vector).cast("array<long>").alias("vector"),
    )
    rows = rows.where(F.isnotnull("id") & F.forall("vector", F.isnotnull)).distinct()
    rows = store(rows.withColumn("hash", F.xxhash64("id", "vector"))).frame
    size = F.array_size("vector")
    max_abs = F.greatest(1.0 * F.array_max("vector"), -1.0 * F.array_min("vector"))
    stats = rows.agg(
        F.count("*"), F.sum(size + 1), F.max(max_abs) * F.sqrt(F.max(size))
    ).first()
    return rows, *(stat or 0 for stat in stats)


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
):
    """Hash-partition the rows, replicate them ``n_replicas`` times and group by shard and block."""
    partitioned = df.withColumn(
        partition_col, F.pmod("hash", F.lit(n_partitions)).cast("int")
    )
    partitioned = partitioned.withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    )
    return partitioned.repartition(
        2 * n_partitions * n_replicas, "shard", "block"
    ).groupBy("shard", "block")


def _search_shard(
    k: int, skip_own: bool, rows: pa.Table, queries: pa.Table
) -> pa.Table:
    results = [np.empty((4, 0), np.int64)]
    if len(rows) and len(queries):
        index = InvertedIndex(rows["id"].to_numpy(), rows["vector"].combine_chunks())
        for query in queries.to_pylist():
            exclude_id = query["id"] if skip_own else None
            ids, scores = index.search(
                np.array(query["vector"], np.int64), k, exclude_id
            )
            results.append(
                np.stack(np.broadcast_arrays(query["id"], query["hash"], ids, scores))
            )
    return pa.table(
        list(np.hstack(results)), ["query_id", "query_hash", "vec_id", "score"]
    )


class Postings:
    """A term's posting list of rows and values, stored densely if most rows contain the term."""

    def __init__(self, rows: np.ndarray, values: np.ndarray, n_rows: int):
        self.rows, self.values = rows, values
        if 2 * len(rows) > n_rows:
            self.rows = slice(None)
            self.values = np.zeros(n_rows, np.int64)
            self.values[rows] = values

    def traverse(self, weight: int, scores: np.ndarray) -> None:
        """Add each posting's weighted value to its row's score, in place."""
        scores[self.rows] += weight * self.values

    def probe(self, rows: np.ndarray) -> np.ndarray:
        """Look up the term's value in the given rows, returning 0 where it is absent."""
        if isinstance(self.rows, slice):
            return self.values.take(rows)
        positions = np.searchsorted(self.rows, rows).clip(max=len(self.rows) - 1)
        return self.values[positions] * (self.rows[positions] == rows)


class InvertedIndex:
    """Index of one shard, holding each term's posting list and value range (including zero)."""

    def __init__(self, ids: np.ndarray, vectors: pa.Array):
        lengths = vectors.value_lengths().to_numpy()
        values = vectors.flatten().to_numpy()
        rows = np.repeat(np.arange(len(ids)), lengths)
        terms = concat_ranges(0 * lengths, lengths)
        by_term = np.flatnonzero(values)
        by_term = by_term[np.argsort(terms[by_term], kind="stable")]
        term_groups = np.split(
            by_term, np.searchsorted(terms[by_term], np.arange(1, lengths.max()))
        )
        self.ids = ids
        self.postings = [
            Postings(rows[group], values[group], len(ids)) for group in term_groups
        ]
        self.lowest = np.array(
            [postings.values.min(initial=0) for postings in self.postings]
        )
        self.highest = np.array(
            [postings.values.max(initial=0) for postings in self.postings]
        )

    def search(
        self, query: np.ndarray, k: int, exclude_id: int | None = None
    ) -> tuple[np.ndarray, ...]:
        """Return the ids and scores of the top ``k`` rows, skipping rows with ``exclude_id``."""
        query = np.pad(query, (0, len(self.postings)))[: len(self.postings)]
        upper_bounds = np.maximum(query * self.lowest, query * self.highest)
        terms = np.flatnonzero(query)
        terms = terms[np.argsort(-upper_bounds[terms], kind="stable")]
        suffix_bounds = np.append(np.cumsum(upper_bounds[terms][::-1])[::-1], 0)
        rows = np.flatnonzero(self.ids != exclude_id)

        # A term is essential if a row with none of the earlier terms could still reach the
        # threshold. The threshold is set by fully scoring the top candidates once the traversed
        # terms account for half of the total upper bound.
        scores = np.zeros(len(self.ids), np.int64)
        threshold = None
        n_essential = 0
        for term in terms:
            if threshold is not None and suffix_bounds[n_essential] < threshold:
                break
            self.postings[term].traverse(query[term], scores)
            n_essential += 1
            if (
                threshold is None
                and len(rows) > k
                and 2 * suffix_bounds[n_essential] <= suffix_bounds[0]
            ):
                threshold = self._threshold(
                    rows, scores[rows], query, terms[n_essential:], k
                )

        scores = scores[rows]
        for term, bound in zip(terms[n_essential:], suffix_bounds[n_essential:]):
            competitive = np.flatnonzero(scores >= threshold - bound)
            rows = rows[competitive]
            scores = scores[competitive] + query[term] * self.postings[term].probe(rows)
        if len(rows) > k:
            is_top_k = scores >= np.partition(scores, -k)[-k]
            rows, scores = rows[is_top_k], scores[is_top_k]
        top_indices = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows[top_indices]], scores[top_indices]

    def _threshold(
        self,
        rows: np.ndarray,
        partial_scores: np.ndarray,
        query: np.ndarray,
        remaining_terms: np.ndarray,
        k: int,
    ) -> int:
        """Return a lower bound on the k-th highest score by fully scoring the top candidates."""
        n_candidates = min(len(rows), max(k, SEED_ROWS))
        candidates = np.argpartition(partial_scores, -n_candidates)[-n_candidates:]
        rows = rows[candidates]
        scores = partial_scores[candidates]
        for term in remaining_terms:
            scores += query[term] * self.postings[term].probe(rows)
        return np.partition(scores, -k)[-k]
