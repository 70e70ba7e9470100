"""Tests for the corpus pipeline, using a synthetic corpus with injected data quality issues."""

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from cohortcast.session import get_scratch_root
from cohortcast.sources.storage import write_parquet
from tests.llm import corpora
from tests.llm.corpora import generate_text

pytestmark = pytest.mark.usefixtures("tokenizer_dir")

FOOTER = "kalo mitu pena page {} rina"


def test_each_stage_produces_expected_output(spark, odd_docs, tmp_path):
    injected_rows = [
        *(
            (100 + i, f"{generate_text(100 + i, 40)}\n{FOOTER.format(i)}", "aa", "s0")
            for i in range(6)
        ),
        *(
            (200 + i, f"{generate_text(200, 3000)} {generate_text(i, 1)}", "aa", "s1")
            for i in range(6)
        ),
        (300, "это другой язык", None, "s2"),
    ]
    docs = odd_docs.union(
        corpora.with_conflicting_columns(
            corpora.create_documents_df(spark, injected_rows)
        )
    )
    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == odd_docs.dtypes
        docs = write_parquet(stage(spark, docs, str(tmp_path)), str(tmp_path / name))
        results.append(docs.collect())
    identified, cleaned, deduplicated, mixed, encoded = results

    def count_ids(rows):
        return Counter(row[0] for row in rows)

    rejected = count_ids([*corpora.make_edge_case_rows(), *injected_rows]) - count_ids(
        identified
    )
    assert rejected == Counter([40, 41, 42, 300, None])
    assert {
        (row.doc_id, row.text, row.n_chars) for row in set(cleaned) - set(identified)
    } == {(i, generate_text(i, 40), len(generate_text(i, 40))) for i in range(100, 106)}
    assert count_ids(cleaned) - count_ids(deduplicated) == Counter(
        [46, 47, 47, *range(201, 206)]
    )
    assert set(mixed) <= set(deduplicated) and max(Counter(mixed).values()) == 2
    assert count_ids(encoded) == count_ids(mixed) and all(
        row.is_lossless and row.n_tokens for row in encoded
    )


def test_run_on_empty_input_cleans_up_intermediate_tables(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    root = Path(get_scratch_root(spark).removeprefix("file:"))
    existing_tables = set(root.glob("work-*/table-*"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.isEmpty() and "token_ids" in result.columns
    remaining_tables = set(root.glob("work-*/table-*")) - existing_tables
    assert not any(
        "text" in spark.read.parquet(str(table)).columns for table in remaining_tables
    )
