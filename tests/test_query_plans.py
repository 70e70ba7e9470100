"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from cohortcast.functions import fields
from cohortcast.operators import joins
from cohortcast.operators.moments import summarize
from cohortcast.operators.sampling import TEN_FOLDS
from cohortcast.operators.scoring import LinearModel, predict
from cohortcast.plans.stored_models import score_subjects
from cohortcast.plans.study import Study
from cohortcast.sources import blocks
from tests.support.comparing import assert_same_rows, get_physical_plan

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def study(spark, sample_dir):
    return Study(spark, sample_dir)


def get_operators_with_input_column(df, column):
    """Return the names of the physical operators whose input schema contains the column."""
    stack = [df._jdf.queryExecution().executedPlan().initialPlan()]
    operators = set()
    while stack:
        node = stack.pop()
        children = [node.children().apply(n) for n in range(node.children().size())]
        if any(column in child.schema().fieldNames() for child in children):
            operators.add(node.nodeName())
        stack += children
    return operators


def test_each_table_is_scanned_and_shuffled_once(study, settings):
    settings(NO_BROADCAST_CONF)
    plan = get_physical_plan(study.subjects("cumulative").rows)
    n_tables, n_validation_tables = 5, 2
    assert (
        plan.count("FileScan")
        == plan.count(" Exchange")
        == n_tables + n_validation_tables
    )


def test_raw_line_text_is_never_sorted_or_broadcast(study, monkeypatch):
    operators = get_operators_with_input_column(
        study.design("cumulative").rows, "cells"
    )
    assert "BroadcastHashJoin" in operators and not any(
        re.search("Sort|Exchange", op) for op in operators
    )
    broadcast_result = study.design("medium").rows.toArrow()
    monkeypatch.setattr(blocks, "MAX_BROADCAST_LINES", 0)
    operators = get_operators_with_input_column(
        study.design("cumulative").rows, "cells"
    )
    assert "ShuffledHashJoin" in operators and not any(
        re.search("Sort|Broadcast", op) for op in operators
    )
    assert_same_rows(study.design("medium").rows.toArrow(), broadcast_result)


def test_file_is_validated_once_across_queries(study, monkeypatch):
    calls, validate = [], fields.is_well_formed
    monkeypatch.setattr(
        fields, "is_well_formed", lambda *args: calls.append(1) or validate(*args)
    )
    block = study.block("pred2_lines")
    dfs = [
        study.subjects("medium").rows,
        block.accepted(),
        study.block("pred2_lines").rejected(),
    ]
    assert len(calls) == 1 and not any(
        "find_in_set" in get_physical_plan(df) for df in dfs
    )


def test_tree_aggregation_depth_grows_with_input_partitions(study, settings):
    def get_tree_depth():
        subjects = study.subjects()
        summaries_df = summarize(subjects, [subjects.extent.positions], None)
        return get_physical_plan(summaries_df).count("FlatMapGroupsInArrow")

    baseline_depth = get_tree_depth()
    settings({"spark.sql.files.maxPartitionBytes": "10"})
    assert get_tree_depth() >= 4 > baseline_depth


def test_moments_size_is_independent_of_row_count(study):
    subjects = study.subjects()
    summaries_df = summarize(subjects, [subjects.extent.positions], TEN_FOLDS)
    n_columns = len(subjects.terms) + len(subjects.targets)
    assert get_physical_plan(summaries_df).count("FileScan") == 3
    n_summary_values = 2 * n_columns + n_columns * (n_columns + 1) // 2
    assert [len(row.summary) for row in summaries_df.collect()] == [
        8 * n_summary_values
    ] * 10


def test_cohorts_read_only_ids_and_shuffle_once(study):
    plan = get_physical_plan(study.cohorts())
    assert re.findall(r"ReadSchema: (\S+)", plan) == ["struct<id:bigint>"] * 3
    assert plan.count("Exchange") == 1


def test_scoring_adds_no_shuffle_and_reads_no_labels(study):
    unlabelled = study.subjects().unlabelled()
    plan = get_physical_plan(
        predict(unlabelled, LinearModel({"o1": {"v2": 1.0}, "o2": {"v3": 1.0}}))
    )
    assert plan.count("Exchange") == get_physical_plan(unlabelled.rows).count(
        "Exchange"
    )
    assert plan.count("ArrowEvalPython") == 1 and "o1:double" not in plan


def test_saved_model_prunes_columns_and_uses_no_python_udf(study):
    plan = get_physical_plan(
        score_subjects(study.pred, study.demo, LinearModel({"o1": {"v2": 1.0}}))
    )
    assert "struct<id:bigint,v2:double>" in plan and "Python" not in plan


def test_salted_join_spreads_skewed_key_across_partitions(spark, settings):
    settings(NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"})
    skewed_df = spark.range(9_000).selectExpr(
        "id AS line_no", "if(id % 3 = 0, 0, id) AS id"
    )
    joined_df = joins.salted_join(
        spark.range(9_000), skewed_df, "id", "line_no", True, 20
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 6
