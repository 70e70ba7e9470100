"""Test jobs against hand-computed results on a minimal synthetic study."""

import math

import pyarrow as pa
import pytest

from cohortcast.errors import InputError
from cohortcast.operators.categories import MAX_LEVELS_SETTING
from cohortcast.operators.scoring import MAX_COEFFICIENTS_SETTING
from cohortcast.plans import features, stored_models, tables
from cohortcast.sources.schemas import BASE_PREDICTORS, SCORES
from tests.support import made_up_study
from tests.support.comparing import to_indexed_pandas, collect_sorted_rows


def lines(width, *rows):
    cells = [",".join([*values, *["0"] * (width - len(values))]) for _, *values in rows]
    return pa.table(
        {"line_no": range(len(rows)), "id": [row[0] for row in rows], "cells": cells}
    )


@pytest.fixture(scope="module")
def study_dir(tmp_path_factory):
    pred = dict.fromkeys(BASE_PREDICTORS, [1.0] * 5) | {"v1": [1, 2, 3, math.nan, None]}
    outcome = dict.fromkeys(SCORES, [7.0] * 3) | {"o1": [10.0, 20.0, 30.0]}
    weights = [("o1", "(Intercept)", 1.0), ("o1", "genderM", 10.0), ("o1", "v305", 2.0)]
    weights += [("o2", "v1", 1.0), ("o3", "v306", 0.5)]
    model_columns = ["model_name", "outcome_name", "term", "coef"]
    study_tables = {
        "demo": pa.table(
            {"id": [1, 2, 3, 4], "gender": [*"FMFM"], "age": ["22"] * 3 + [None]}
        ),
        "pred": pa.table({"id": [1, 2, 3, 4, 5], **pred}),
        "outcome": pa.table({"id": [1, 2, 3], **outcome}),
        "pred2_lines": lines(199, (1, "1"), (2, "junk"), (9, "1")),
        "pred3_lines": lines(
            44_850,
            (1, "9", "9"),
            (1, "1", "3"),
            (2, "3", "2"),
            (3, "2", "1"),
            (4, "6", "NA"),
            (4, "junk"),
        ),
        "stored_models": pa.table(
            [["wide"] * 5, *map(list, zip(*weights))], model_columns
        ),
    }
    return made_up_study.write(study_tables, tmp_path_factory.mktemp("by_hand"))


def test_id_coverage(spark, study_dir):
    assert collect_sorted_rows(tables.id_coverage(spark, study_dir)) == [
        (False, False, False, True, False, 1),
        (False, True, False, False, False, 1),
        (True, True, False, False, True, 1),
        (True, True, True, False, True, 2),
        (True, True, True, True, True, 1),
    ]


def test_table_profile(spark, study_dir):
    profile = to_indexed_pandas(
        features.table_profile(spark, study_dir), "table_name", "column_name"
    )
    assert len(profile) == 3 + 106 + 19
    assert profile.loc["demo", "age"].tolist() == [3, "string", 4, 1, 0]
    assert profile.loc["pred", "v1"].tolist() == [2, "double", 5, 1, 1]


def test_wide_feature_profile(spark, study_dir):
    profile = to_indexed_pandas(features.wide_feature_profile(spark, study_dir), "term")
    assert len(profile) == 44_850
    assert profile.mean_value[["v305", "v306", "v307"]].tolist() == [3, 2, 0]
    assert profile.n_missing[["v305", "v306", "v307"]].tolist() == [0, 1, 0]


def test_score_wide_model(spark, study_dir):
    scores = to_indexed_pandas(
        stored_models.score_wide_model(spark, study_dir), "target", "id"
    ).prediction
    assert scores["o1"].tolist() == [3, 17, 5, 23]
    assert scores["o2"].dropna().to_dict() == {1: 1, 2: 2, 3: 3}
    assert scores["o3"].dropna().to_dict() == {1: 1.5, 2: 1, 3: 0.5}
    assert scores["o4"].isna().all()


def test_collect_limits_are_configurable(spark, study_dir, settings):
    settings({MAX_LEVELS_SETTING: "2", MAX_COEFFICIENTS_SETTING: "4"})
    for job in (features.design_matrix, stored_models.score_wide_model):
        with pytest.raises(InputError, match="over 2 values|more than 4 coefficients"):
            job(spark, study_dir)
