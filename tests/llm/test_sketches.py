"""Tests for bottom-k sketch estimates against exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from cohortcast.llm import reports, sketches
from cohortcast.session import create_small_df
from tests.llm import corpora
from tests.llm.corpora import generate_text


def compute_sketch_estimates(spark, pairs):
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    df = create_small_df(spark, rows, "doc_id long, one string, other string").coalesce(
        1
    )
    sketches_df = sketches.add_sketches(df, {"a": "one", "b": "other"})
    metrics = sketches.estimate_jaccard("a", "b"), sketches.estimate_containment(
        "a", "b"
    )
    estimates_df = sketches_df.withColumn(
        "figures", F.array(*metrics, sketches.estimate_distinct_shingles("a"))
    )
    return corpora.collect_column(estimates_df, "figures")


def compute_exact_metrics(left, right):
    left = set(corpora.get_shingles(left, 5))
    right = set(corpora.get_shingles(right, 5))
    return [
        len(left & right) / len(left | right),
        len(left & right) / len(left),
        len(left),
    ]


def test_estimates_are_exact_for_short_texts(spark):
    pairs = [
        (
            generate_text(1, 30),
            f"{generate_text(1, 20).upper()} {generate_text(2, 70)}",
        ),
        ("a b", "a  B"),
        ("a", "b"),
    ]
    assert compute_sketch_estimates(spark, pairs) == [
        pytest.approx(compute_exact_metrics(*pair)) for pair in pairs
    ]
    blank_text_pairs = [(None, " "), ("", "a"), ("a", None)]
    assert compute_sketch_estimates(spark, blank_text_pairs) == [
        [1, 1, 0],
        [0, 1, 0],
        [0, 0, 1],
    ]


def test_estimates_are_close_for_long_texts(spark):
    pairs = [
        (generate_text(n, 4000), f"{generate_text(n, n)} {generate_text(1, 2000)}")
        for n in (400, 2000, 4000)
    ]
    for estimates, pair in zip(compute_sketch_estimates(spark, pairs), pairs):
        assert estimates[:2] == pytest.approx(
            compute_exact_metrics(*pair)[:2], abs=0.13
        )
        assert estimates[2] == pytest.approx(compute_exact_metrics(*pair)[2], rel=0.25)


def test_merged_chunk_sketches_match_full_text_sketch(spark):
    words = generate_text(0, 50_000).split()
    chunks = [
        " ".join(words[start : start + 10_004]) for start in range(0, 50_000, 10_000)
    ]
    rows = [
        (0, " ".join(words), None, "whole"),
        *((1, chunk, None, None) for chunk in chunks),
    ]
    docs = sketches.add_sketches(
        corpora.create_documents_df(spark, [*rows, (2, None, None, "nothing")])
    )
    merged = dict(map(tuple, sketches.merge_sketches(docs, "source").collect()))
    assert (
        merged[None] == merged["whole"]
        and len(merged[None]) == 128
        and merged["nothing"] == []
    )
    halves = F.lit(merged[None][::2]), F.lit([*merged[None][1::2], 2**62])
    assert spark.range(1).select(sketches.merge(*halves)).first()[0] == merged[None]


def test_handles_edge_case_rows(odd_docs, no_docs):
    result = sketches.add_sketches(odd_docs).withColumn(
        "fingerprint", sketches.sketch_to_hex("sketch")
    )
    rows = result.collect()
    assert len(rows) == len(corpora.make_edge_case_rows()) and result.columns == [
        *odd_docs.columns,
        "sketch",
    ]
    texts = {tuple(corpora.split_words(row.text)) for row in rows}
    assert len({row.fingerprint for row in rows}) == len(texts)
    assert sketches.add_sketches(no_docs).isEmpty()


def test_report_estimates_distinct_shingles_per_source(spark, tiny_dir):
    shingles_by_source = {}
    for row in corpora.read_sample_table(tiny_dir, "documents").to_pylist():
        shingles_by_source.setdefault(row["source"], set()).update(
            corpora.get_shingles(row["text"], 5)
        )
    rows = reports.source_shingle_counts(spark, tiny_dir).collect()
    estimates = {row.source: row.n_shingles for row in rows}
    assert estimates == pytest.approx(
        {source: len(shingles) for source, shingles in shingles_by_source.items()},
        rel=0.35,
    )
