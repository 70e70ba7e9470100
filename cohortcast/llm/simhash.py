"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Texts are read once and never shuffled. Fingerprints are deduplicated before the search, so exact
duplicates add no search cost. The search is exact by the pigeonhole principle: when 64 bits are
split into ``radius + 1`` bands, two fingerprints within the radius match on at least one band and
share its bucket. Oversized buckets are split recursively on the remaining bits until all fit.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.errors import InputError
from cohortcast.llm.bit_slices import BITS, find_component_roots
from cohortcast.llm.components import connected_components
from cohortcast.llm.frames import same_name_join_keys, lookup_join, unique_column_name
from cohortcast.llm.groups import map_groups
from cohortcast.llm.text import as_bytes, map_texts, shingle_hashes, text_key
from cohortcast.sources.scratch import Scratch, StoredTable, store

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BUCKET_CAPACITY = 4096

_BUCKET_KEYS = ("mask", "bits")


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash, the bitwise majority of its shingle hashes (0 if it has no words)."""

    def simhash(text: bytes) -> np.ndarray:
        bit_votes = np.zeros(BITS, np.int64)
        for hashes in shingle_hashes(text, shingle_words):
            bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS)
            bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)
        return np.packbits(bit_votes > 0).view(np.int64)

    def simhash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([simhash(text) for text in as_bytes(texts)]))

    return map_texts(simhash_batch, "long", text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_capacity: int = BUCKET_CAPACITY,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Returns ``doc_id``, ``text_key``, ``fingerprint``, ``component_id`` and ``is_first`` per row.
    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest id in the component. ``is_first`` marks its representative: the
    row with that id, with ties broken by the smallest ``text_key``. ``bucket_capacity`` limits the
    fingerprints compared per bucket and does not affect the result.

    Null, empty and blank texts have fingerprint 0 and are matched like any other; long texts are
    not truncated. Null ids sort last. Duplicate rows get the same result, other columns are
    ignored, and empty input returns no rows.
    """
    if (
        shingle_words < 1
        or not 0 <= max_distance < BITS
        or bucket_capacity < 2**max_distance
    ):
        raise InputError(
            "need shingle_words >= 1 and bucket_capacity >= 2 ** max_distance >= 1"
        )
    fingerprints = store(
        docs.select(
            F.col(key).alias("doc_id"),
            text_key(text).alias("text_key"),
            fingerprint(text, shingle_words).alias("fingerprint"),
        )
    ).frame
    sort_key = F.struct(F.isnull("doc_id").alias("has_no_id"), "doc_id", "text_key")
    with Scratch(docs.sparkSession) as scratch:
        groups = fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("n_docs")
        )
        groups = scratch.store(groups).frame
        edges = _find_edges(
            groups.select("fingerprint"), max_distance, bucket_capacity, scratch
        )
        representatives = store(
            _component_representatives(
                groups, connected_components(edges, scratch), scratch
            )
        )
    first_key = F.coalesce("found.first", sort_key)
    return lookup_join(
        fingerprints, representatives, same_name_join_keys("fingerprint")
    ).select(
        *fingerprints.columns,
        first_key["doc_id"].alias("component_id"),
        (first_key == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, preserving all columns.

    The group's representative is kept. If several rows share its id and text, any one is chosen.
    """
    groups = near_duplicate_groups(
        docs, shingle_words, max_distance, key=key, text=text
    )
    row_counts = groups.groupBy("doc_id", "text_key", "is_first").count()
    duplicates = store(row_counts.where(~F.col("is_first") | (F.col("count") > 1)))
    match_col = unique_column_name(docs, "_surplus")
    join_keys = {"doc_id": F.col(key), "text_key": text_key(text)}
    joined = lookup_join(docs, duplicates, join_keys, match_col, keys=groups)
    deduped = joined.where(F.isnull(match_col))
    if not duplicates.frame.where("is_first").isEmpty():
        deduped = deduped.union(
            joined.where(F.col(match_col)["is_first"]).dropDuplicates([match_col])
        )
    return deduped.drop(match_col)


def _find_edges(
    fingerprints: DataFrame, radius: int, capacity: int, scratch: Scratch
) -> DataFrame:
    """Find enough edges to connect all distinct fingerprints within ``radius`` of each other."""
    rows = fingerprints.withColumn("mask", F.lit(0).cast("long"))
    bucket_dfs = []
    while True:
        rows = rows.select(
            "fingerprint", F.explode(_make_mask_expander(radius)("mask")).alias("mask")
        )
        rows = rows.withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))
        if bucket_dfs:
            rows = rows.distinct()
        oversized = scratch.store(
            rows.groupBy(*_BUCKET_KEYS).count().where(F.col("count") > capacity)
        )
        bucket_dfs.append(
            lookup_join(rows, oversized, same_name_join_keys(*_BUCKET_KEYS), how="anti")
        )
        if not oversized.n_rows:
            break
        rows = scratch.store(
            lookup_join(rows, oversized, same_name_join_keys(*_BUCKET_KEYS), how="semi")
        ).frame
    buckets = reduce(DataFrame.unionByName, bucket_dfs)
    return map_groups(
        buckets, _BUCKET_KEYS, partial(_spanning_edges, radius), "left long, right long"
    )


def _make_mask_expander(radius: int):
    """Build a UDF that expands a mask into ``radius + 1`` masks, each adding a band of unset bits."""

    def expand_masks(masks: pa.Array) -> pa.Array:
        unique_masks, inverse_indices = np.unique(masks.to_numpy(), return_inverse=True)
        bits = np.int64(1) << np.arange(BITS)
        expanded = [
            [
                mask | band.sum()
                for band in np.array_split(bits[bits & mask == 0], radius + 1)
            ]
            for mask in unique_masks
        ]
        return pa.array(expanded, pa.list_(pa.int64())).take(inverse_indices)

    return F.arrow_udf(expand_masks, "array<long>")


def _spanning_edges(
    radius: int, buckets: pa.Table, offsets: np.ndarray
) -> list[pa.RecordBatch]:
    """Emit at most one edge per row, to its component root, instead of every matching pair."""
    fingerprints = buckets["fingerprint"].to_numpy()
    bucket_ends = np.repeat(offsets[1:], np.diff(offsets))
    roots = fingerprints[
        find_component_roots(fingerprints.view(np.uint64), bucket_ends, radius)
    ]
    has_edge = roots != fingerprints
    return [pa.record_batch({"left": fingerprints[has_edge], "right": roots[has_edge]})]


def _component_representatives(
    groups: DataFrame, roots: StoredTable, scratch: Scratch
) -> DataFrame:
    """Map each fingerprint in a multi-document component to that component's representative."""
    with_roots = lookup_join(groups, roots, {"node": F.col("fingerprint")})
    with_roots = with_roots.withColumn(
        "root", F.coalesce("found.root", "fingerprint")
    ).drop("found")
    aggregates = F.min("first").alias("first"), F.sum("n_docs").alias("n_docs")
    components = scratch.store(
        with_roots.groupBy("root").agg(*aggregates).where("n_docs > 1")
    )
    members = lookup_join(
        with_roots, components, same_name_join_keys("root"), how="inner"
    )
    return members.select("fingerprint", "found.first")
