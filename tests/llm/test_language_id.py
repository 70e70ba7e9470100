"""Tests for language identification, including accuracy on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from cohortcast.llm import reports
from cohortcast.llm.language_id import fit_language_model, identify_languages
from tests.llm import corpora
from tests.llm.corpora import generate_text

LANGUAGES = ["aa"] * 8 + ["bb", "cc"]


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (i, generate_text(i, 40, lang), lang, None)
        for i, lang in enumerate(LANGUAGES * 60)
    ]
    return corpora.create_documents_df(spark, rows)


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, sample_rows=150)


def test_report_is_accurate_on_held_out_documents(spark, sample_dir):
    table = corpora.read_sample_table(sample_dir, "documents").to_pydict()
    labels, rows = dict(zip(table["doc_id"], table["lang"])), reports.language_id(
        spark, sample_dir
    )
    rows = rows.collect()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.99
    assert np.mean([row.rejected for row in held_out]) < 0.01


def test_model_is_independent_of_partitioning_and_duplicates(labelled, model):
    refitted = fit_language_model(
        labelled.union(labelled.limit(50)).repartition(5), sample_rows=150
    )
    assert_array_equal(refitted.embeddings, model.embeddings)


def test_learns_rare_languages_and_rejects_unknown_languages(spark, model):
    texts = [
        generate_text(9000, 30, "bb"),
        generate_text(9001, 30, "cc").upper(),
        "это другой язык",
        "12 + 34 ?",
    ]
    result = identify_languages(corpora.create_texts_df(spark, texts), model)
    predictions = [(row.lang_pred, row.rejected) for row in sorted(result.collect())]
    assert predictions[:2] == [("bb", False), ("cc", False)] and predictions[3] == (
        "und",
        True,
    )
    assert predictions[2][0] in model.languages and predictions[2][1]


def test_embedding_uses_full_text_and_is_independent_of_batch(model):
    text = f"{generate_text(1, 3000, 'bb')} {generate_text(2, 30_000, 'cc')}"
    single = model.embed(pa.array([text]))
    batched = model.embed(pa.array(["", "x y", text, " "]))
    assert_allclose(single[0][0], batched[0][2], rtol=1e-4, atol=1e-7)
    assert model.languages[model.predict(pa.array([text]))[0][0]] == "cc"


def test_handles_edge_case_rows(odd_docs):
    result = identify_languages(odd_docs, fit_language_model(odd_docs))
    assert result.columns == [*odd_docs.columns, "lang_pred"]
    rows = result.collect()
    assert len(rows) == len(corpora.make_edge_case_rows())
    for row in rows:
        if corpora.split_words(row.text):
            assert (row.lang_pred, row.rejected) == (row.lang or "aa", False)
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)


def test_model_without_labels_predicts_undetermined_and_does_not_reject(spark, no_docs):
    model = fit_language_model(no_docs)
    assert identify_languages(no_docs, model).isEmpty()
    row = identify_languages(corpora.create_texts_df(spark, ["word"]), model).first()
    assert (row.lang_pred, row.score, row.rejected) == ("und", 0, False)
