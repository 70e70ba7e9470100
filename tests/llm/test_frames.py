"""Tests for lookup joins on tables too large to broadcast, with a third of the rows on one key."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortcast.llm.frames import (
    BROADCAST_ROWS_SETTING,
    ROWS_PER_SALT_SETTING,
    same_name_join_keys,
    lookup_join,
)
from cohortcast.llm.line_templates import find_recurring_lines
from cohortcast.llm.simhash import drop_near_duplicates
from cohortcast.session import create_small_df
from cohortcast.sources.scratch import store
from tests.llm import corpora
from tests.llm.corpora import generate_text

N_ROWS = 6000
VALUES = {None: "null", 0: "zero", 1: "one", 5: "five", N_ROWS: "unused"}


@pytest.fixture(scope="module")
def table(spark):
    return store(create_small_df(spark, list(VALUES.items()), "key long, value string"))


@pytest.fixture
def without_adaptive_execution(settings):
    limits = {BROADCAST_ROWS_SETTING: "-1", ROWS_PER_SALT_SETTING: "50"}
    settings({**limits, "spark.sql.adaptive.enabled": "false"})


def create_skewed_df(spark, hot_key):
    """Create skewed rows with a narrower key type than the lookup table's.

    The extra columns deliberately conflict with the join's internal column names.
    """
    key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id")).cast("int")
    conflicting_columns = dict.fromkeys(
        ["found_salt", "n_salts", "hash"], F.lit("mine")
    )
    return spark.range(N_ROWS, numPartitions=24).withColumns(
        {"key": key, **conflicting_columns}
    )


@pytest.mark.parametrize("hot_key", [0, None, -1])
def test_hot_key_is_spread_across_partitions(
    spark, table, without_adaptive_execution, hot_key
):
    skewed_df = create_skewed_df(spark, hot_key)
    joined_df = lookup_join(skewed_df, table, same_name_join_keys("key"))
    assert joined_df.columns == [*skewed_df.columns, "found"]
    rows = joined_df.select(
        "id", "found.value", "found_salt", F.spark_partition_id()
    ).collect()
    assert sorted(row[:3] for row in rows) == [
        (i, VALUES.get(i if i % 3 else hot_key), "mine") for i in range(N_ROWS)
    ]
    assert max(Counter(row[3] for row in rows).values()) < N_ROWS / 4


@pytest.mark.parametrize("how", ["inner", "semi", "anti"])
def test_salting_does_not_drop_or_duplicate_rows(
    spark, table, without_adaptive_execution, how
):
    skewed_df = create_skewed_df(spark, 0)
    joined_df = lookup_join(
        skewed_df,
        table,
        same_name_join_keys("key"),
        how=how,
        keys=skewed_df.select("key"),
    )
    expected = [
        i for i in range(N_ROWS) if (i % 3 == 0 or i in VALUES) != (how == "anti")
    ]
    assert sorted(row.id for row in joined_df.collect()) == expected


def test_large_duplicate_group_is_cleaned_and_deduplicated(spark, without_broadcasts):
    bodies = [generate_text(i if i % 3 else 0, 30) for i in range(30)]
    docs = corpora.create_texts_df(spark, [f"Home | About\n{body}" for body in bodies])
    cleaned_df = store(find_recurring_lines(docs).remove_from(docs)).frame
    assert corpora.collect_column(cleaned_df, "text") == bodies
    retained_ids = sorted(
        row.doc_id for row in drop_near_duplicates(cleaned_df).collect()
    )
    assert retained_ids == [i for i in range(30) if i % 3 or i == 0]
