"""Tests for BPE: parity with the tokenizers library and lossless round trips."""

import hashlib
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortcast.errors import InputError
from cohortcast.llm import bpe, reports
from cohortcast.llm.settings import tokenizer_path
from cohortcast.llm.text import all_characters
from tests.llm import corpora

TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\u00a0\u2003'stdmé漢🙂1½.<|",
    "re",
    "ll",
    "  ",
    "the",
    "<|endoftext|>",
]
TEXTS = st.one_of(
    st.text(), st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join)
)


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return bpe.Vocabulary.load(tokenizer_path(tokenizer_dir))


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    return Tokenizer.from_file(tokenizer_path(tokenizer_dir))


def assert_matches_reference_tokenizer(texts, vocabulary, library):
    ids = bpe.encode_texts(pa.array(texts, pa.string()), vocabulary)
    assert ids.to_pylist() == [
        library.encode(t, add_special_tokens=False).ids for t in texts
    ]
    assert bpe.decode_token_ids(ids, vocabulary.tokens).to_pylist() == texts
    chunked_ids = bpe.encode_texts(
        pa.array(texts, pa.string()), vocabulary, 1 + len(texts[0]) // 4
    )
    assert chunked_ids.equals(ids)


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_arbitrary_texts_match_reference(vocabulary, library, texts):
    assert_matches_reference_tokenizer(texts, vocabulary, library)


def test_unicode_characters_match_reference(vocabulary, library):
    texts = ["".join(f"a{char}'s1{char} " for char in all_characters()[:0x34000:23])]
    assert_matches_reference_tokenizer(texts, vocabulary, library)


@pytest.mark.parametrize(
    "size", [bpe.MAX_SHORT_WORD_LENGTH, bpe.MAX_SHORT_WORD_LENGTH + 1, 20_000]
)
def test_long_words_match_reference(vocabulary, library, size):
    long_word = corpora.generate_text(0, size).replace(" ", "")[:size]
    assert_matches_reference_tokenizer(
        [long_word, "a" * size, "=" * size, " " * size], vocabulary, library
    )


def test_decoding_invalid_ids_matches_reference(vocabulary, library):
    ids = [*library.encode("🙂").ids[:1], 64, 50256, 70_000]
    decoded = bpe.decode_token_ids(
        pa.array([ids, None, [None, -1, 64]]), vocabulary.tokens
    )
    assert decoded.to_pylist() == [
        library.decode(ids, skip_special_tokens=False),
        "",
        "a",
    ]


def test_rejects_unsupported_tokenizer(tokenizer_dir):
    with pytest.raises(InputError):
        bpe.Vocabulary.load(f"{tokenizer_dir}/word_bpe_49k.json")


def test_edge_case_rows_round_trip(odd_docs, no_docs, vocabulary):
    result = bpe.decode(bpe.encode(odd_docs, vocabulary), vocabulary)
    assert result.columns == [*odd_docs.columns, "token_ids", "decoded"]
    rows = result.select("text", "decoded").collect()
    assert len(rows) == len(corpora.make_edge_case_rows()) and all(
        r.decoded == (r.text or "") for r in rows
    )
    assert bpe.decode(bpe.encode(no_docs, vocabulary), vocabulary).isEmpty()


def test_report_matches_reference(spark, tiny_dir, library):
    expected = []
    for row in corpora.read_sample_table(tiny_dir, "documents").to_pylist():
        ids = library.encode(row["text"], add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, False).encode(),
        )
        digests = (hashlib.sha256(payload).hexdigest() for payload in payloads)
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted(
        map(tuple, reports.bpe_round_trip(spark, tiny_dir).collect())
    ) == sorted(expected)
