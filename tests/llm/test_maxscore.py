"""Tests for top-k search against brute-force scoring of all pairs."""

import math

import numpy as np
import pyarrow as pa
import pytest

from cohortcast.errors import InputError
from cohortcast.llm import maxscore, reports, reports_sql
from cohortcast.llm.maxscore import Postings
from cohortcast.session import create_small_df
from tests.llm import corpora
from tests.support.comparing import assert_same_rows

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(vectors, query_id, k):
    scores = [
        (-int(vector @ vectors[query_id]), i)
        for i, vector in enumerate(vectors)
        if i != query_id
    ]
    return [(i, -score) for score, i in sorted(scores)[:k]]


def random_vectors(seed, n_rows, density, max_abs):
    rng = np.random.default_rng(seed)
    return rng.integers(-max_abs, max_abs + 1, (n_rows, 24)) * (
        rng.random((n_rows, 24)) < density
    )


@pytest.mark.parametrize("density", [0.02, 0.2, 1])
@pytest.mark.parametrize("largest", [1, 100])
@pytest.mark.parametrize("n_rows", [3, 200])
def test_index_returns_exact_top_k(n_rows, density, largest):
    vectors = random_vectors(n_rows, n_rows, density, largest)
    index = maxscore.InvertedIndex(np.arange(n_rows), pa.array(list(vectors)))
    for query_id in range(min(n_rows, 40)):
        assert list(
            zip(*index.search(vectors[query_id], 5, query_id))
        ) == reference_top_k(vectors, query_id, 5)


def test_low_weight_terms_are_probed_instead_of_fully_scanned(monkeypatch):
    vectors = random_vectors(0, 2000, 1, 100)
    index = maxscore.InvertedIndex(np.arange(2000), pa.array(list(vectors)))
    rows_read = []
    traverse = Postings.traverse
    probe = Postings.probe
    monkeypatch.setattr(
        Postings, "traverse", lambda *args: rows_read.append(2000) or traverse(*args)
    )
    monkeypatch.setattr(
        Postings, "probe", lambda *args: rows_read.append(len(args[1])) or probe(*args)
    )
    index.search(np.array([900, -500, 300] + [2] * 21), 5)
    assert sum(rows_read) < 0.2 * vectors.size


def test_shards_and_blocks_do_not_change_the_result(spark):
    vectors = random_vectors(1, 150, 0.3, 2)
    df = create_small_df(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    result = maxscore.top_k(
        df, df.where("vec_id < 30"), 4, shard_cells=1500, block_cells=400
    )
    expected = [
        (query_id, rank, *hit)
        for query_id in range(30)
        for rank, hit in enumerate(reference_top_k(vectors, query_id, 4), 1)
    ]
    assert sorted(map(tuple, result.collect())) == expected


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [None, 1.0], [math.nan], [-math.inf]]
    valid_rows = [
        (0, [0.5, -0.001]),
        (1, [-0.5]),
        (1, [-0.5]),
        (2, []),
        (3, [0.0, 1.0, 9.0]),
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 4), (None, [1.0])]
    df = corpora.with_conflicting_columns(
        create_small_df(spark, rows, "vec_id long, x array<float>")
    )
    df = df.withColumn("vector", maxscore.quantize("x", 256))
    result = maxscore.top_k(df, df.where("vec_id % 4 = 0"), 5).collect()
    assert sorted(map(tuple, result)) == [
        (0, 1, 2, 0),
        (0, 2, 3, -256),
        (0, 3, 1, -16384),
    ]
    assert maxscore.top_k(df.limit(0), df, 5).isEmpty()
    overflow_df = create_small_df(spark, [(0, [2**40])], VECTOR_SCHEMA)
    with pytest.raises(InputError, match="overflow"):
        maxscore.top_k(overflow_df, overflow_df, 1)


def test_report_matches_reference_sql(spark, sample_dir):
    expected = corpora.run_duckdb(reports_sql.NEAREST_VECTORS, sample_dir, "embeddings")
    assert_same_rows(reports.nearest_vectors(spark, sample_dir).toArrow(), expected)
