"""Tests for shard bin packing against a reference that assigns one group at a time."""

import bisect
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortcast.errors import InputError
from cohortcast.llm import reports
from cohortcast.llm.sharding import (
    best_fit_decreasing,
    plan_shards,
    find_shard_capacity,
)
from cohortcast.llm.sorted_tree import SortedTree
from tests.llm import corpora

SIZES = st.lists(st.integers(1, 40), min_size=1, max_size=60)


def reference_best_fit(sizes, capacity):
    free_space, shards = [], []
    for size in sorted(sizes, reverse=True):
        candidates = [
            (space, shard) for shard, space in enumerate(free_space) if space >= size
        ]
        shards.append(min(candidates)[1] if candidates else len(free_space))
        free_space += [] if candidates else [capacity]
        free_space[shards[-1]] -= size
    return shards


def histogram(sizes):
    return tuple(column[::-1] for column in np.unique(sizes, return_counts=True))


def get_shard_sizes(rows):
    """Return the size of each shard in bytes.

    Also assert that slots are contiguous and that duplicate texts share a shard.
    """
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    assert len({(row.text_crc32, row.shard) for row in rows}) == len(
        {r.text_crc32 for r in rows}
    )
    return [sum(row["size"] for row in shards[shard]) for shard in range(len(shards))]


@settings(deadline=None)
@given(st.lists(st.tuples(st.booleans(), st.integers(0, 50))))
def test_tree_behaves_like_a_sorted_list(operations):
    tree, keys = SortedTree(), []
    for is_insert, key in operations:
        index = bisect.bisect_left(keys, key)
        if is_insert and key not in keys:
            tree.add(key)
            keys.insert(index, key)
        else:
            assert tree.pop_from(key) == (
                keys.pop(index) if index < len(keys) else None
            )


def test_tree_stays_balanced():
    tree = SortedTree()
    for key in range(2000):
        tree.add(key)
    assert tree.height <= 12


@settings(deadline=None)
@given(SIZES, st.integers(1, 100), st.integers(1, 9))
def test_histogram_packing_matches_per_group_packing(sizes, capacity, n_shards):
    runs = best_fit_decreasing(*histogram(sizes), capacity)
    shards = [shard for count, shard in runs for _ in range(count)]
    assert shards == reference_best_fit(sizes, capacity)
    assert (
        max(reference_best_fit(sizes, find_shard_capacity(*histogram(sizes), n_shards)))
        < n_shards
    )


def test_report_has_eight_balanced_shards(spark, sample_dir):
    rows = reports.shard_assignment(spark, sample_dir).collect()
    table = corpora.read_sample_table(sample_dir, "documents").to_pydict()
    texts = map(str.encode, table["text"])
    expected = [
        (i, len(text) + 1, zlib.crc32(text)) for i, text in zip(table["doc_id"], texts)
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    shard_sizes = get_shard_sizes(rows)
    assert len(shard_sizes) == 8 and max(shard_sizes) < 1.002 * min(shard_sizes)


def test_oversized_group_is_isolated_and_other_shards_are_balanced(
    spark, without_broadcasts
):
    texts = ["copy " * 20] * 400 + [
        corpora.generate_text(i, 1 + i % 20) for i in range(600)
    ]
    plan = plan_shards(corpora.create_texts_df(spark, texts), n_shards=4)
    shard_sizes = get_shard_sizes(plan.assignments().collect())
    assert (
        shard_sizes[0] == 400 * 101
        and len(shard_sizes) == 4
        and max(shard_sizes[1:]) - min(shard_sizes[1:]) < 20
    )


def test_edge_case_rows_are_written_to_fixed_capacity_shards(spark, odd_docs, tmp_path):
    plan = plan_shards(odd_docs, capacity=3000)
    rows = plan.assignments().collect()
    group_sizes = Counter()
    for row in rows:
        group_sizes[row.text_crc32] += row["size"]
    shard_sizes = get_shard_sizes(rows)
    assert (
        len(shard_sizes) == max(reference_best_fit(group_sizes.values(), 3000)) + 1
        and max(shard_sizes[1:]) <= 3000
    )

    plan.write(odd_docs, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter((r.doc_id, r.shard) for r in written) == Counter(
        (r[0], r.shard) for r in rows
    )


def test_empty_table_and_invalid_options(no_docs):
    assert plan_shards(no_docs, n_shards=8).assignments().isEmpty()
    with pytest.raises(InputError):
        plan_shards(no_docs)
