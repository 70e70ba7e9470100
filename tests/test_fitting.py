"""Test each execution strategy of the fitting operators on a small synthetic table."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression

from cohortcast.errors import FitError, InputError
from cohortcast.functions.values import pack
from cohortcast.numerics.summaries import Moments
from cohortcast.operators import moments, optimality, task_fits, tiled_fits
from cohortcast.operators.design import DesignMatrix
from cohortcast.operators.fitting import fit, fit_many, build_panels
from cohortcast.operators.recipes import DerivedGrid, FixedGrid, Recipe
from cohortcast.operators.sampling import TEN_FOLDS, Folds
from cohortcast.operators.scoring import predict
from cohortcast.operators.sparse_fits import fit_working_set_lasso
from cohortcast.session import materialize
from tests.support import brute_force as plain
from tests.support.comparing import to_indexed_pandas

FEATURES, TARGETS = list("abcdef"), ["y", "z"]


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(rng.normal(size=(3_000, 6)), columns=FEATURES).assign(c=0.1)
    pdf["y"] = 5 + 2 * pdf.a - pdf.f + 0.1 * pdf.b + rng.normal(size=len(pdf))
    pdf["z"] = pdf.d + rng.normal(size=len(pdf))
    return pdf.assign(name=[f"subject {i}" for i in pdf.index])


def make_design(spark, pdf, partitions=3):
    df = spark.createDataFrame(pdf).repartition(partitions)
    return DesignMatrix.of_numbers(df, FEATURES, "name").with_labels(df, TARGETS)


def to_float_pandas(df, *keys):
    return to_indexed_pandas(df, *keys).astype(float)


@pytest.mark.parametrize(("family", "mix"), [("lasso", 1.0), ("ridge", 0.0)])
def test_single_fits_match_mllib(spark, table, family, mix):
    # Exclude the column of 0.1 values because MLlib does not detect that it is constant.
    nonconstant_cols = [name for name in FEATURES if name != "c"]
    df = spark.createDataFrame(table).withColumn(
        "features", array_to_vector(pack(nonconstant_cols))
    )
    options = {
        "regParam": 0.3,
        "elasticNetParam": mix,
        "solver": "normal",
        "tol": 1e-12,
    }
    expected = LinearRegression(labelCol="y", **options).fit(df)
    weights = (
        fit(make_design(spark, table), Recipe(family, FixedGrid((0.3,))))
        .model()
        .weights["y"]
    )
    assert "c" not in weights
    assert_allclose(
        [weights.get(term, 0) for term in nonconstant_cols],
        expected.coefficients,
        atol=1e-6,
    )
    assert weights["(Intercept)"] == pytest.approx(expected.intercept)


def test_predictions_are_invariant_to_partitioning_and_scaling(
    spark, table, monkeypatch, settings
):
    def fit_predict(design):
        return to_float_pandas(
            predict(design, fit(design, Recipe(), TEN_FOLDS).model()), "name"
        )

    expected = fit_predict(make_design(spark, table, partitions=1))
    monkeypatch.setattr(moments, "BUFFERED_CELLS", 1)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "70"})
    rescaled = table.assign(a=table.a * -1e-6, f=table.f + 1e9).sample(
        frac=1, random_state=1
    )
    assert_allclose(
        fit_predict(make_design(spark, rescaled, partitions=11)), expected, atol=1e-6
    )


def test_salted_tree_merge_preserves_covariance(spark, table, monkeypatch):
    monkeypatch.setattr(moments, "MERGE_FAN_IN", 3)
    summaries = [
        Moments.of(chunk, 2) for chunk in np.array_split(table[FEATURES].to_numpy(), 40)
    ]
    rows = [
        (0, 0, moments.SHARED_PART, summary.count, 6, summary.to_bytes())
        for summary in summaries
    ]
    partial_df = spark.createDataFrame(rows, moments.SUMMARY_SCHEMA)
    (merged,) = moments.merge_summaries(partial_df, lanes=7).collect()
    total = Moments.from_bytes(merged.n_rows, merged.summary, merged.width)
    assert_allclose(total.matrix / total.count, table[FEATURES].cov(ddof=0), atol=1e-12)


def assert_same_paths(actual, expected):
    for view, keys in (
        ("curve", ["lambda_idx"]),
        ("coefficients", ["lambda_idx", "term"]),
    ):
        tables = (
            to_float_pandas(getattr(paths, view)(), "target", *keys)
            for paths in (actual, expected)
        )
        assert_allclose(*tables, atol=1e-8)


@pytest.mark.parametrize("family", ["lasso", "ridge", "joint", "ols"])
def test_distributed_fits_match_single_task_fits(spark, table, family, monkeypatch):
    monkeypatch.setattr(tiled_fits, "SMALLEST_BLOCK", 2)
    if family == "ols":
        table = table.assign(e=table.b - 2 * table.d)
    design = make_design(spark, table)
    recipe = Recipe(family, DerivedGrid(size=6), range(1, 6))
    distributed_paths = fit(
        design, recipe, Folds(3), task_cells=24, first_working_set=1
    )
    assert_same_paths(distributed_paths, fit(design, recipe, Folds(3), task_cells=25))


def make_wide_design(spark, n_rows, n_features):
    rng = np.random.default_rng(n_rows)
    x = rng.normal(size=(n_rows, n_features))
    y = x[:, :3] - x[:, -3:] + rng.normal(size=(n_rows, 3))
    y[::7, 0] = y[::5, 1] = np.nan
    arrow_table = pa.table(
        {"id": np.arange(n_rows), "features": list(x), "labels": list(y)}
    )
    terms = tuple(f"x{i}" for i in range(n_features))
    return DesignMatrix(
        materialize(spark.createDataFrame(arrow_table).coalesce(2)),
        terms,
        ("a", "b", "c"),
    )


def test_working_set_fit_matches_full_fit_with_more_features_than_rows(
    spark, monkeypatch
):
    design = make_wide_design(spark, 60, 1_200)
    recipe = Recipe("lasso", FixedGrid.between(10, 1e-3, 30))
    expected = fit(design, recipe, Folds(3), rows_per_target=True)
    monkeypatch.setattr(optimality, "PRODUCT_CELLS", 150_000)
    monkeypatch.setattr(moments, "ROWS_PER_TASK", 30)
    assert_same_paths(
        fit(design, recipe, Folds(3), rows_per_target=True, task_cells=0), expected
    )


def test_salted_folds_and_sharded_targets_preserve_results(spark, monkeypatch):
    design = make_wide_design(spark, 200, 20)
    recipe = Recipe("lasso", DerivedGrid(size=6))
    expected = fit(design, recipe, Folds(3), rows_per_target=True)
    monkeypatch.setattr(moments, "BUFFERED_CELLS", 1)
    monkeypatch.setattr(moments, "ROWS_PER_TASK", 30)
    monkeypatch.setattr(task_fits, "_task_layout", lambda *_: {"shards": 3})
    assert_same_paths(fit(design, recipe, Folds(3), rows_per_target=True), expected)


def test_partial_summary_size_is_unchanged_when_wide_row_count_doubles(spark):
    width, sizes = 4_460, []
    for n_rows in (4_700, 9_400):
        sparse_expr = f"struct(array(int(id % {width})) AS positions, array(1D + id) AS values) sparse"
        column_exprs = (
            "cast(array() AS array<double>) features",
            sparse_expr,
            "array(sin(id)) labels",
        )
        df = spark.range(0, n_rows, 1, 1).selectExpr("id", *column_exprs)
        design = DesignMatrix(df, tuple(map(str, range(width))), ("y",), n_sparse=width)
        partial_df, _ = moments.partial_summaries(design, [np.arange(width)], Folds(2))
        sizes.append(
            partial_df.selectExpr("count(*)", "sum(octet_length(summary))").first()
        )
    summary_bytes = 8 * (width + 1) * (width + 6) // 2
    assert sizes == [(2, 2 * summary_bytes)] * 2


def test_each_target_panel_contains_only_its_candidates(spark, table):
    candidates = {(-1, "y"): [0], (0, "y"): [0, 5], (-1, "z"): [3], (0, "z"): [4]}
    panels = build_panels(
        make_design(spark, table), {"screened": Recipe(candidates=candidates)}
    )
    assert [(list(p.columns), list(p.targets)) for p in panels] == [
        ([0, 5], [0]),
        ([3, 4], [1]),
    ]


def test_fits_per_target_when_candidates_exceed_task_limit(spark, table):
    positions_by_target = {"y": [0, 5], "z": [3, 4]}
    candidates = {
        (split, target): positions_by_target[target]
        for split in range(-1, 10)
        for target in TARGETS
    }
    recipes = {"own": Recipe("ols", candidates=candidates), "mean": Recipe("mean")}
    fitted = fit_many(make_design(spark, table), recipes, TEN_FOLDS, task_cells=4)
    for target, positions in positions_by_target.items():
        x = table.set_index("name").iloc[:, positions]
        assert fitted["own"].total_cvm([target]) == pytest.approx(
            plain.tune(x, table[target], [0], "ols").cvm[0]
        )
        assert fitted["mean"].model().weights[target] == {
            "(Intercept)": pytest.approx(table[target].mean())
        }


def test_working_set_finds_a_feature_that_screening_misses(spark, table):
    masked = table.assign(a=table.a + table.b, y=table.a + 0.2 * table.d)
    paths = fit_working_set_lasso(make_design(spark, masked), share=0.1, first_size=1)
    penalty = plain.derived_grid(masked[FEATURES], masked.y)[0] / 10
    expected = plain.fit(masked[FEATURES], masked.y, [penalty]).coefs.ravel()
    assert expected[1] < 0
    assert_allclose(
        [paths.model().weights["y"].get(term, 0) for term in FEATURES], expected
    )


def test_tied_errors_choose_the_largest_penalty(spark, table):
    paths = fit(
        make_design(spark, table),
        Recipe("lasso", FixedGrid.between(1e4, 1e2, 5)),
        TEN_FOLDS,
    )
    assert paths.picks("min")["y"].lambda_idx == paths.picks("1se")["y"].lambda_idx == 0


def test_single_row_fits_intercept_only_model(spark, table):
    recipes = {family: Recipe(family) for family in ("ols", "ridge", "lasso", "joint")}
    for paths in fit_many(make_design(spark, table[:1]), recipes).values():
        assert paths.model().weights["y"] == {"(Intercept)": table.y[0]}


def test_insufficient_data_and_invalid_recipes_raise_errors(spark, table):
    with pytest.raises(FitError, match="no complete training row"):
        fit(make_design(spark, table.assign(a=np.nan)), Recipe())
    few_labels_design = make_design(spark, table.assign(z=table.z[:2]))
    with pytest.raises(FitError, match="non-empty folds .* z has"):
        fit(few_labels_design, Recipe(), TEN_FOLDS, rows_per_target=True)
    for build in (
        lambda: Recipe("forest"),
        lambda: FixedGrid((1, 2)),
        lambda: FixedGrid((-1,)),
    ):
        with pytest.raises(InputError):
            build()
