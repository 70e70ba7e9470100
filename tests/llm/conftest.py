"""Fixtures for the corpus operators."""

import pytest

from cohortcast.llm.frames import BROADCAST_ROWS_SETTING, ROWS_PER_SALT_SETTING
from tests.conftest import get_env_folder_or_skip
from tests.llm import corpora


@pytest.fixture(scope="session")
def tokenizer_dir():
    return get_env_folder_or_skip("TOKENIZER_DIR")


@pytest.fixture
def odd_docs(spark):
    return corpora.with_conflicting_columns(
        corpora.create_documents_df(spark, corpora.make_edge_case_rows())
    )


@pytest.fixture
def no_docs(spark):
    return corpora.create_documents_df(spark, [])


@pytest.fixture
def without_broadcasts(settings):
    """Use the non-broadcast join path, and salt every key with more than three rows."""
    settings({BROADCAST_ROWS_SETTING: "-1", ROWS_PER_SALT_SETTING: "3"})
