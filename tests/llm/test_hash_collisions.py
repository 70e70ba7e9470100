"""Line dedup when 64-bit hashes collide, as some do among billions of texts and lines."""

import pytest
from pyspark.sql import functions as F

from cohortcast.llm import line_templates
from tests.llm import corpora


@pytest.mark.parametrize(
    ("owner", "name", "constant"),
    [
        (line_templates, "xxh64_intdigest", lambda *_: 0),
        (F, "xxhash64", lambda *_: F.expr("0L")),
    ],
    ids=["leaves", "texts and lines"],
)
def test_hash_collisions_do_not_affect_output(
    spark, monkeypatch, owner, name, constant
):
    bodies = [" ".join([letter * 3] * (3 + i)) for i, letter in enumerate("abcdefgh")]
    texts = [
        f"{body}\nread page {i} of our archive" for i, body in enumerate(bodies[:6])
    ]
    texts += [f"{bodies[6]}\nnothing else says this", bodies[7]]
    docs = corpora.create_documents_df(
        spark, [(i, text, "aa", "s0") for i, text in enumerate(texts)]
    )
    monkeypatch.setattr(owner, name, constant)
    cleaned_df = line_templates.find_recurring_lines(docs).remove_from(docs)
    assert [row.text for row in cleaned_df.orderBy("doc_id").collect()] == [
        *bodies[:6],
        *texts[6:],
    ]
