"""Fingerprint documents with bottom-k sketches: the k smallest distinct hashes of their shingles.

Merging sketches gives the sketch of the union of their shingles. Two sketches estimate Jaccard
similarity and containment, and a single sketch estimates shingle cardinality. Estimates are exact
while the sketches hold fewer than k hashes. Sketching is a row-wise map, and the estimators are
Spark expressions.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.errors import InputError
from cohortcast.llm.frames import unique_column_name, with_struct_fields
from cohortcast.llm.text import as_bytes, map_texts, shingle_hashes

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
HASH_RANGE = 2**63


def add_sketches(
    docs: DataFrame,
    columns: Mapping[str, str] | None = None,
    k: int = SKETCH_SIZE,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add a bottom-k sketch column for each given text column.

    ``columns`` maps output column names to text columns and defaults to ``{"sketch": "text"}``.

    A sketch is a sorted array of at most ``k`` hashes below 2 ** 63. Long texts are sketched in
    chunks and merged, without truncation. Null, empty and blank texts have an empty sketch, a text
    shorter than a shingle has one hash, and equal texts have equal sketches. Duplicate rows are
    preserved, empty input returns no rows, and existing columns with the output names are replaced.
    """
    if k < 2 or shingle_words < 1:
        raise InputError(
            "a sketch needs at least two hashes, and a shingle at least one word"
        )
    columns = dict(columns or {"sketch": "text"})

    def sketch_text(text: bytes) -> np.ndarray:
        bottom_k = np.empty(0, np.int64)
        for hashes in shingle_hashes(text, shingle_words):
            sorted_hashes = np.sort(np.append(bottom_k, (hashes >> 1).view(np.int64)))
            bottom_k = sorted_hashes[
                np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
            ][:k].copy()
        return bottom_k

    def sketch_columns(*arrays: pa.Array) -> pa.Array:
        texts = [as_bytes(array) for array in arrays]
        sketches = {text: sketch_text(text) for text in set().union(*texts)}
        fields = [
            pa.array([sketches[text] for text in column], pa.list_(pa.int64()))
            for column in texts
        ]
        return pa.StructArray.from_arrays(fields, list(columns))

    schema = ", ".join(f"`{name}` array<long>" for name in columns)
    return with_struct_fields(
        docs, map_texts(sketch_columns, f"struct<{schema}>", *columns.values())
    )


def merge(left: Column | str, right: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingles."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, k)


def merge_sketches(
    df: DataFrame, key: str, sketch: str = "sketch", k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge sketches by ``key``, including null keys. Null sketches contribute no hashes.

    Each task keeps only its ``k`` smallest hashes per key, so a key may have any number of rows.
    """
    hashes = df.select(key, F.explode_outer(sketch).alias(sketch)).distinct()
    rank_col = unique_column_name(hashes, "rank")
    window = Window.partitionBy(key).orderBy(F.asc_nulls_last(sketch))
    bottom_k = hashes.withColumn(rank_col, F.row_number().over(window)).where(
        F.col(rank_col) <= k
    )
    return bottom_k.groupBy(key).agg(F.sort_array(F.collect_list(sketch)).alias(sketch))


def estimate_jaccard(
    left: Column | str, right: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets; 1 if both are empty."""
    sample_size = _count_comparable_hashes(F.array_union(left, right), left, right, k)
    return _ratio_or_one(F.array_size(F.array_intersect(left, right)), sample_size)


def estimate_containment(
    query: Column | str, reference: Column | str, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of ``query``'s shingles found in ``reference``; 1 if ``query`` is empty.

    Returns null if ``reference`` is so much larger that no ``query`` hash is in its sketch's range.
    """
    n_shared = F.array_size(F.array_intersect(query, reference))
    estimate = F.try_divide(
        n_shared, _count_comparable_hashes(query, query, reference, k)
    )
    return F.when(F.array_size(query) == 0, 1.0).otherwise(estimate)


def estimate_distinct_shingles(sketch: Column | str, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles, with a relative error of about 1 / sqrt(k)."""
    estimate = (k - 1) * float(HASH_RANGE) / (F.get(sketch, k - 1) + 1.0)
    return F.coalesce(estimate, F.array_size(sketch).cast("double"))


def sketch_to_hex(sketch: Column | str) -> Column:
    """Encode a sketch as a string with 16 lowercase hex digits per hash."""
    return F.lower(
        F.array_join(F.transform(sketch, lambda x: F.lpad(F.hex(x), 16, "0")), "")
    )


def _count_comparable_hashes(
    hashes: Column | str, left: Column | str, right: Column | str, k: int
) -> Column:
    """Count the ``hashes`` that fall in the hash range covered by both sketches."""
    threshold = F.least(F.get(left, k - 1), F.get(right, k - 1), F.lit(HASH_RANGE - 1))
    return F.array_size(F.filter(hashes, lambda x: x <= threshold))


def _ratio_or_one(count: Column, total: Column) -> Column:
    return F.when(total == 0, 1.0).otherwise(count / total)
