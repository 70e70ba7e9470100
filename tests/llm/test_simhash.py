"""Tests for SimHash near-duplicate grouping against brute-force comparison of all pairs."""

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cohortcast.llm import reports, simhash
from cohortcast.llm.bit_slices import find_component_roots
from cohortcast.llm.components import connected_components
from cohortcast.llm.text import shingle_hashes
from cohortcast.session import create_small_df
from cohortcast.sources.scratch import Scratch
from tests.llm import corpora


def reference_fingerprint(text):
    hashes = [
        xxhash.xxh64_intdigest(shingle.encode(), 42)
        for shingle in corpora.get_shingles(text, 4)
    ]
    bit_counts = [
        (np.array(hashes, np.uint64) >> np.uint64(bit) & 1).sum() for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_components(fingerprints, radius):
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= radius
    labels = np.arange(len(values))
    while (
        (new_labels := np.where(adjacency, labels, len(values)).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return labels.tolist()


def make_clustered_fingerprints(seed, size, n_clusters):
    rng = np.random.default_rng(seed)
    values = rng.choice(rng.integers(0, 2**64, n_clusters, np.uint64), size)
    for _ in range(5):
        values ^= rng.integers(0, 2, size, np.uint64) << rng.integers(
            0, 64, size, np.uint64
        )
    return values


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8])
def test_bit_sliced_hamming_distances_match_popcount(radius):
    sizes = [1, 63, 64, 65, 2, 300]
    ends = np.cumsum(sizes)
    values = make_clustered_fingerprints(radius, ends[-1], 4)
    expected = [
        end - size + label
        for end, size in zip(ends, sizes)
        for label in reference_components(values[end - size : end], radius)
    ]
    assert (
        find_component_roots(values, np.repeat(ends, sizes), radius).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "text", ["", "One", "a B\tc", "É\xa0x  y\x0bz w v", corpora.generate_text(0, 99)]
)
def test_shingle_hashes_are_independent_of_chunk_size(text):
    expected = [
        xxhash.xxh64_intdigest(shingle.encode(), 42)
        for shingle in corpora.get_shingles(text, 4)
    ]
    for chunk_size in (1, 20, 10_000):
        assert [
            digest
            for chunk in shingle_hashes(text.encode(), 4, chunk_size)
            for digest in chunk
        ] == expected


def test_report_matches_all_pairs_reference(spark, sample_dir):
    table = (
        corpora.read_sample_table(sample_dir, "documents").sort_by("doc_id").to_pydict()
    )
    values = [reference_fingerprint(text) for text in table["text"]]
    components = [table["doc_id"][label] for label in reference_components(values, 4)]
    expected = list(
        zip(table["doc_id"], (f"{value:016x}" for value in values), components)
    )
    assert (
        sorted(map(tuple, reports.simhash_components(spark, sample_dir).collect()))
        == expected
    )


def test_oversized_buckets_are_split_without_losing_edges(spark, monkeypatch, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    values = make_clustered_fingerprints(1, 500, 2)
    monkeypatch.setattr(
        simhash, "fingerprint", lambda text_col, _: F.col(text_col).cast("long")
    )
    docs = corpora.create_texts_df(spark, map(str, values.view(np.int64)))
    groups_df = simhash.near_duplicate_groups(docs, bucket_capacity=48)
    assert corpora.collect_column(groups_df, "component_id") == reference_components(
        values, 4
    )


def test_long_chain_forms_one_component(spark, without_broadcasts):
    chain = np.random.default_rng(0).permutation(100).tolist()
    edges_df = create_small_df(
        spark, [*zip(chain, chain[1:]), (-5, -7), (9, 9)], "left long, right long"
    )
    with Scratch(spark) as scratch:
        roots = dict(
            map(tuple, connected_components(edges_df, scratch).frame.collect())
        )
    assert roots == {-5: -7} | dict.fromkeys(range(1, 100), 0)


def test_edge_case_rows_are_deduplicated_to_one_per_group(odd_docs):
    deduplicated_df = simhash.drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    ids = [row.doc_id for row in deduplicated_df.collect()]
    assert sorted(ids, key=str) == sorted([*range(41), 43, 47, None, None], key=str)


def test_empty_table(no_docs):
    assert simhash.near_duplicate_groups(no_docs).isEmpty()
