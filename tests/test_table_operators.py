"""Tests for joins, column selection, encoding, sampling, row numbering and profiling."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortcast.errors import InputError
from cohortcast.operators import columns, joins
from cohortcast.operators.categories import learn_levels
from cohortcast.operators.columns import ColumnRange
from cohortcast.operators.design import DesignMatrix
from cohortcast.operators.imputation import MeanImputer
from cohortcast.operators.numbering import with_row_numbers
from cohortcast.operators.sampling import Folds, assign_split
from cohortcast.plans import features, stored_models
from cohortcast.plans.stored_models_sql import BASE_PREDICTIONS_BY_SUBJECT
from cohortcast.session import create_small_df
from tests.support import brute_force as plain
from tests.support.comparing import assert_same_rows, collect_sorted_rows, run_duckdb


@pytest.fixture
def left(spark):
    return create_small_df(
        spark, [(1, "a"), (2, "b"), (None, "c")], "id long, name string"
    )


@pytest.fixture
def right(spark):
    return create_small_df(
        spark, [(1, "a"), (1, "z"), (None, "c")], "id long, name string"
    )


def test_join_suffixes_duplicate_column_names(left, right):
    joined_df = joins.join(left, right, "id")
    assert joined_df.columns == ["id", "name_x", "name_y"]
    assert collect_sorted_rows(joined_df) == [(1, "a", "a"), (1, "a", "z")]
    assert len(collect_sorted_rows(joins.join(left, right, "id", "left"))) == 4


def test_null_safe_join_is_opt_in(left, right):
    assert collect_sorted_rows(joins.join(left, right)) == [(1, "a")]
    assert collect_sorted_rows(joins.join(left, right, match_nulls=True)) == [
        (None, "c"),
        (1, "a"),
    ]
    assert collect_sorted_rows(joins.join(left, right, "id", "anti")) == [
        (None, "c"),
        (2, "b"),
    ]
    assert collect_sorted_rows(
        joins.join(left, right, "id", "anti", match_nulls=True)
    ) == [(2, "b")]


def test_invalid_joins_raise_input_error(left, right):
    with pytest.raises(InputError, match="share no column"):
        joins.join(left.select("id"), right.select("name"))
    with pytest.raises(InputError, match="on the right holds the id 1 2 times"):
        joins.join_one_to_one(left.dropna(), right.dropna(), "id")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    unique_df = spark.range(20).withColumn("payload", F.col("id") * 2)
    skewed_df = spark.range(300).selectExpr(
        "id AS line_no",
        "CASE WHEN id < 200 THEN 7 WHEN id < 280 THEN id % 30 + 10 END AS id",
    )
    salted_df = joins.salted_join(
        unique_df, skewed_df, "id", "line_no", how == "left", rows_per_salt=2
    )
    assert_same_rows(
        salted_df.toArrow(), unique_df.join(skewed_df, "id", how).toArrow()
    )


def test_selects_columns_by_name_position_and_range(spark):
    df = spark.range(1).selectExpr("id", "1d AS `a.b`", "2d AS c", "double('nan') AS d")
    selected_df = columns.select_columns(df, "d", ColumnRange(3, "a.b"), [1])
    assert selected_df.columns == ["d", "c", "a.b", "id"]
    assert columns.drop_columns(df, ColumnRange(2, 3)).columns == ["id", "d"]
    assert collect_sorted_rows(
        columns.pack_columns(df, True, x=ColumnRange(2, 3), y="d")
    ) == [(0, [1, 2], [None])]
    for selection in ("e", 0, 5):
        with pytest.raises(InputError):
            columns.select_columns(df, selection)
    with pytest.raises(InputError, match="twice"):
        columns.pack_columns(df, x=ColumnRange(2, 3), y="c")


def test_drop_incomplete_rows_removes_null_nan_and_inf(spark):
    complete_rows = [("", 1.0, [1.0]), ("NA", 1.0, [])]
    incomplete_rows = [
        (None, 1.0, [1.0]),
        ("a", math.inf, [1.0]),
        ("a", 1.0, [math.nan]),
        ("a", 1.0, None),
    ]
    df = create_small_df(
        spark,
        complete_rows + incomplete_rows,
        "text string, number double, more array<double>",
    )
    assert (
        collect_sorted_rows(
            columns.drop_incomplete_rows(columns.drop_incomplete_rows(df))
        )
        == complete_rows
    )


def test_category_levels_and_dummy_encoding(spark):
    rows = [(1, "b", 10), (2, "", 9), (3, "𝒳", 10), (4, "ｘ'${x}", None)]
    df = create_small_df(spark, rows, "id long, kind string, size int")
    levels = learn_levels(df, ["kind", "size"])
    assert levels == {"kind": ["", "b", "ｘ'${x}", "𝒳"], "size": ["9", "10"]}
    design = DesignMatrix.of_categories(df, levels)
    assert design.terms == ("kindb", "kindｘ'${x}", "kind𝒳", "size10")
    expected = [[1, 0, 0, 1], [0, 0, 0, 0], [0, 0, 1, 1], [0, 1, 0, None]]
    assert [encoded for _, encoded in collect_sorted_rows(design.rows)] == expected
    with pytest.raises(Exception, match="the levels of size lack the value 10"):
        DesignMatrix.of_categories(df, {"size": ["9"]}).rows.collect()


def test_mean_imputation_preserves_constant_columns_exactly(spark):
    rows = [(key, 0.1, None, float(key)) for key in range(7)] + [(7, None, None, None)]
    design = DesignMatrix.of_numbers(
        create_small_df(spark, rows, "id long, a double, b double, c double"), "abc"
    )
    assert collect_sorted_rows(MeanImputer.learn(design).apply(design).rows)[-1] == (
        7,
        [0.1, 0.0, 3.0],
    )


def test_row_numbers_are_consecutive_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    numbered_df = with_row_numbers(
        spark.range(500).selectExpr("250 - id AS id").repartition(5), "id"
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert collect_sorted_rows(numbered_df) == list(
        enumerate(range(-249, 251), start=1)
    )


def test_balanced_folds(spark, odd_dir):
    x, _ = plain.training(odd_dir)
    assignments = collect_sorted_rows(features.assign_balanced_folds(spark, odd_dir))
    assert [key for key, _ in assignments] == sorted(x.index)
    assert Counter(fold for _, fold in assignments) == Counter(
        i % 10 for i in range(len(x))
    )
    assert len(set(np.diff([fold for _, fold in assignments]))) > 10

    ids_df = create_small_df(spark, [(key,) for key in x.index], "id long").repartition(
        3
    )
    assert collect_sorted_rows(Folds().balanced(ids_df, "id")) == assignments
    assert collect_sorted_rows(Folds(seed=1).balanced(ids_df, "id")) != assignments


def test_split_weights_need_not_sum_to_one(spark):
    splits = (
        spark.range(300)
        .select(assign_split("id", {"a": 1, "none": 0, "b": 3}, seed=4))
        .collect()
    )
    expected = np.where(plain.draw(4, range(300)) < 2**30, "a", "b")
    assert [name for (name,) in splits] == expected.tolist()


def assert_near_quantile(estimate, values, probability):
    rank_tolerance = 0.002 * len(values) + 1
    ranks = 1 + np.flatnonzero(np.isclose(np.sort(values), estimate, 1e-12, 0))
    assert np.abs(ranks - probability * len(values)).min() <= rank_tolerance


def test_approx_predictor_profile_is_within_tolerance(spark, any_dir):
    pred = plain.table(any_dir, "pred")
    profile = features.approx_predictor_profile(spark, any_dir).collect()
    assert sorted(row.term for row in profile) == sorted(pred)
    for row in profile:
        values = pred[row.term].dropna()
        assert row[1:4] == (len(values), values.min(), values.max())
        assert row.n_distinct == pytest.approx(values.nunique(), rel=0.05)
        for name, probability in features.PROFILE_QUANTILES.items():
            assert_near_quantile(row[name], values, probability)


def test_approx_error_quantiles_are_within_tolerance(spark, any_dir):
    predictions = (
        run_duckdb(BASE_PREDICTIONS_BY_SUBJECT, any_dir).to_pandas().set_index("id")
    )
    abs_errors = (predictions - plain.table(any_dir, "outcome")).abs()
    summary = stored_models.approx_error_quantiles(spark, any_dir).collect()
    assert len(summary) == 18
    for row in summary:
        values = abs_errors[row.target].dropna()
        if values.empty:
            assert row[1:] == (0, None, None, None, None)
            continue
        assert row[1:3] == pytest.approx((len(values), (values**2).mean()))
        for name, probability in stored_models.ERROR_QUANTILES.items():
            assert_near_quantile(row[name], values, probability)


def test_approx_predictor_profile_handles_empty_input(spark, empty_dir):
    profile_df = features.approx_predictor_profile(spark, empty_dir).drop("term")
    assert collect_sorted_rows(profile_df) == [(0, *[None] * 7, 0)] * 105
