"""Test shuffle size and memory usage of wide fits, and that optimisations preserve results."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortcast.numerics.arrays import feature_chunks, list_array
from cohortcast.numerics.summaries import Moments
from cohortcast.operators import moments, task_fits
from cohortcast.operators.design import DesignMatrix
from cohortcast.operators.fitting import fit
from cohortcast.operators.recipes import DerivedGrid, Recipe
from cohortcast.operators.sampling import TEN_FOLDS, Folds
from cohortcast.operators.sparse_fits import fit_working_set_lasso
from cohortcast.plans.features import mean_imputation
from cohortcast.plans.study import Study
from cohortcast.session import materialize, create_small_df
from cohortcast.sources.schemas import SCHEMAS
from tests.support import made_up_study
from tests.support.comparing import collect_sorted_rows
from tests.support.movement import measure_peak_memory, measure_shuffle
from tests.test_fitting import assert_same_paths

N_ROWS, WIDTH = 2_000, 1_500
ROW_BYTES = 8 * WIDTH
TRIANGLE_BYTES = 4 * WIDTH**2
SHORT_LASSO = Recipe("lasso", DerivedGrid(shares=(1.0, 0.5, 0.1)))


@pytest.fixture(scope="module")
def tall(spark):
    """A tall design matrix with a constant feature, a large-mean feature and NaNs in two labels."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(N_ROWS, WIDTH))
    y = x[:, :3] - x[:, -3:] + rng.normal(size=(N_ROWS, 3))
    y[::7, 0] = y[::5, 1] = np.nan
    x[:, 700], x[:, 1_400] = 0.1, x[:, 1_400] + 1e7
    table = pa.table({"id": np.arange(N_ROWS), "features": list(x), "labels": list(y)})
    terms = tuple(f"x{i}" for i in range(WIDTH))
    return DesignMatrix(
        materialize(spark.createDataFrame(table).coalesce(2)), terms, ("a", "b", "c")
    )


def test_summaries_are_shuffled_once_for_all_splits(spark, tall):
    subset = tall.where(F.col("id") < 300)
    shuffle = measure_shuffle(spark, lambda: fit(subset, SHORT_LASSO, TEN_FOLDS))
    assert 0 < shuffle.n_bytes < 3 * 300 * ROW_BYTES


def test_fits_from_strips_match_fits_from_full_summaries(tall, monkeypatch):
    strip_paths = fit(tall, SHORT_LASSO, Folds(3))
    monkeypatch.setattr(task_fits, "WIDE_PANEL", WIDTH + 1)
    assert_same_paths(strip_paths, fit(tall, SHORT_LASSO, Folds(3)))


def test_study_joins_subjects_once_for_all_stages(spark, odd_dir):
    with Study(spark, odd_dir) as study:
        assert measure_shuffle(spark, study.staged_subjects).n_rows > 0
        assert measure_shuffle(spark, study.staged_subjects).n_rows == 0
        assert study.staged_subjects(targets=["o2"]).targets == ("o2",)


def test_imputation_shuffles_features_once(spark, odd_dir):
    subjects_df = Study(spark, odd_dir).subjects("medium").rows
    join_bytes = measure_shuffle(spark, subjects_df.toArrow).n_bytes
    shuffle = measure_shuffle(spark, lambda: mean_imputation(spark, odd_dir).toArrow())
    assert 0 < shuffle.n_bytes < 1.3 * join_bytes


def test_imputation_keeps_duplicate_subjects_and_drops_null_ids(spark, tmp_path):
    # Subject 1 is duplicated, 2 was tested but has null scores, 3 is untested, and 4 has no
    # valid line. The malformed line is deliberate test data.
    lines = [(1, "9"), (1, "2"), (1, "x"), (2, "NA"), (3, ""), (None, "7")]
    tables = {
        "demo": [(key, "F", None) for key in (1, 1, 2, 3, 4, None)],
        "pred": [
            (key, *[x] * 105)
            for key, x in {1: 1, 2: 4, 3: None, 4: 50, None: 60}.items()
        ],
        "outcome": [
            (key, *[x] * 18) for key, x in {1: 1, 2: None, 4: 1, None: 1}.items()
        ],
        "pred2_lines": [
            (n, key, ",".join([x] * 199)) for n, (key, x) in enumerate(lines)
        ]
        + [(len(lines), 4, None)],
    }
    for name, rows in tables.items():
        create_small_df(spark, rows, SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    expected = [
        (1, True, 0, 1.0),
        (1, True, 0, 1.0),
        (2, True, 199, 4.0),
        (3, False, 304, 2.0),
    ]
    imputed_df = mean_imputation(spark, tmp_path, tmp_path / "out")
    assert collect_sorted_rows(imputed_df) == [
        (*row, [base] * 105 + [2.0] * 199) for *row, base in expected
    ]
    fill_values_df = spark.read.parquet(f"{tmp_path}/out/tables/fill_values")
    assert dict(collect_sorted_rows(fill_values_df)) == {
        f"v{i}": 2.0 for i in range(1, 305)
    }


@pytest.fixture(scope="module")
def few_lines_dir(tmp_path_factory):
    """The synthetic study with only ten lines in its wide file."""
    tables = dict(made_up_study.tables())
    tables["pred3_lines"] = tables["pred3_lines"].slice(0, 10)
    return made_up_study.write(tables, tmp_path_factory.mktemp("few_lines"))


def assert_shuffles_only_subjects_with_wide_lines(
    spark, data_dir, feature_set, n_tables, n_extra_rows=0
):
    with Study(spark, data_dir) as study:
        expected_df = study.subjects(feature_set).rows
        shuffle = measure_shuffle(spark, lambda: study.staged_subjects(feature_set))
        assert 0 < shuffle.n_rows <= 11 * n_tables + n_extra_rows
        staged_df = study.staged_subjects(feature_set).rows
        assert sorted(staged_df.collect()) == sorted(expected_df.collect()) != []


def test_subjects_without_a_wide_line_are_not_shuffled(spark, few_lines_dir):
    assert_shuffles_only_subjects_with_wide_lines(
        spark, few_lines_dir, "wide", n_tables=4
    )


@pytest.mark.parametrize("gaps", ["none", "some rows", "every row"])
def test_fits_from_strips_support_per_target_rows(tall, gaps, monkeypatch):
    filled = F.transform("labels", lambda label: F.nanvl(label, F.lit(0.0)))
    with_nulls = F.transform(
        filled, lambda label, i: F.when(F.col("id") % 3 != i, label)
    )
    labels = {"none": filled, "some rows": F.col("labels"), "every row": with_nulls}
    design = tall.with_column("labels", labels[gaps])
    calls = []
    original = task_fits.for_each_wide_split
    monkeypatch.setattr(
        task_fits,
        "for_each_wide_split",
        lambda *args, **kwargs: calls.append(1) or original(*args, **kwargs),
    )
    strip_paths = fit(design, SHORT_LASSO, Folds(3), rows_per_target=True)
    monkeypatch.setattr(task_fits, "WIDE_PANEL", WIDTH + 1)
    assert_same_paths(
        strip_paths, fit(design, SHORT_LASSO, Folds(3), rows_per_target=True)
    )
    assert len(calls) == 1


def test_medium_lines_of_subjects_without_a_wide_line_are_not_shuffled(
    spark, few_lines_dir
):
    with Study(spark, few_lines_dir) as study:
        current_df = study.block("pred2_lines").current()
        n_dedup_shuffle_rows = measure_shuffle(spark, current_df.collect).n_rows
    assert_shuffles_only_subjects_with_wide_lines(
        spark, few_lines_dir, "cumulative", 5, n_dedup_shuffle_rows
    )


@pytest.fixture(scope="module")
def counts(spark):
    """300 sparse rows of small integers. One is all zeros, and one has a null and a fraction."""
    x = np.random.default_rng(6).integers(1, 20, size=(300, 4_000)).astype(float)
    x[0], x[1, 5], x[1, 6] = 0.0, np.nan, 1 / 3
    features = pa.array(list(x), from_pandas=True)
    df = spark.createDataFrame(
        pa.table({"id": np.arange(len(x)), "features": features})
    )
    sparse = DesignMatrix(df, tuple(f"x{i}" for i in range(x.shape[1]))).as_sparse()
    return DesignMatrix(
        materialize(sparse.rows), sparse.terms, n_sparse=sparse.n_sparse
    )


def test_join_shuffles_sparse_rows_with_lossless_compression(spark, counts):
    base = DesignMatrix.of_numbers(
        spark.range(300).selectExpr("id", "1d AS one"), ["one"]
    )
    joined_df = base.append(counts).rows.select("id", "sparse")
    results = []
    assert (
        0
        < measure_shuffle(spark, lambda: results.append(joined_df.toArrow())).n_bytes
        < 300 * 4_000 * 2
    )
    expected = counts.rows.toArrow().sort_by("id")["sparse"]
    assert results[0].sort_by("id")["sparse"].equals(expected)


def labelled(design):
    df = design.rows.withColumn("labels", F.array(F.sin("id")))
    return DesignMatrix(df, design.terms, ("y",), design.n_sparse)


def test_sparse_rows_are_compressed_when_repartitioned_by_fold(
    spark, counts, monkeypatch
):
    design = labelled(counts)
    expected = fit(design, SHORT_LASSO, Folds(3))
    monkeypatch.setattr(moments, "BUFFERED_CELLS", 1)
    partial_df, _ = moments.partial_summaries(design, [np.arange(4_000)], Folds(3))
    assert 0 < measure_shuffle(spark, partial_df.count).n_bytes < 300 * 4_000 * 2
    assert_same_paths(fit(design, SHORT_LASSO, Folds(3)), expected)


def test_folds_of_wide_rows_are_salted_by_cell_count(tall, monkeypatch):
    unsalted_paths = fit(tall, SHORT_LASSO, Folds(3))
    monkeypatch.setattr(moments, "BUFFERED_CELLS", 1)
    monkeypatch.setattr(moments, "CELLS_PER_TASK", 200 * WIDTH)
    partial_df, n_salts = moments.partial_summaries(tall, [np.arange(WIDTH)], Folds(3))
    assert n_salts == 3 and partial_df.agg(F.max("n_rows")).first()[0] <= 200
    assert_same_paths(fit(tall, SHORT_LASSO, Folds(3)), unsalted_paths)


def test_optimality_check_on_few_fits_shuffles_only_aggregates(spark, tall):
    shuffle = measure_shuffle(
        spark, lambda: fit_working_set_lasso(tall, share=0.5, first_size=10)
    )
    assert 0 < shuffle.n_bytes < N_ROWS * ROW_BYTES / 20


def test_each_task_processes_one_fold_with_many_sparse_panels(counts):
    panels = [np.arange(start, start + 2_000) for start in range(18)]
    partial_df, _ = moments.partial_summaries(labelled(counts), panels, TEN_FOLDS)
    task_folds_df = partial_df.select(
        "fold", F.spark_partition_id().alias("task")
    ).distinct()
    assert {
        n_folds for _, n_folds in task_folds_df.groupBy("task").count().collect()
    } == {1}


def test_feature_chunks_use_less_memory_than_a_batch():
    x = np.random.default_rng(7).normal(size=(10_000, 300))
    batch = pa.record_batch({"features": list_array(x, pa.float64())})
    sums = []
    chunks = feature_chunks([batch], np.arange(300), 300, 300)
    assert (
        measure_peak_memory(lambda: sums.extend(m.sum(axis=0) for _, m, _ in chunks))
        < x.nbytes / 2
    )
    assert sum(sums) == pytest.approx(x.sum(axis=0))


def test_summarising_many_targets_uses_less_memory_than_a_batch(spark, monkeypatch):
    x = np.random.default_rng(8).normal(size=(10_000, 303))
    x[::50, -1] = np.nan
    arrays = {"features": x[:, :300], "labels": x[:, 300:]}
    columns = {
        name: list_array(matrix, pa.float64()) for name, matrix in arrays.items()
    }
    batch = pa.record_batch(
        {"id": np.arange(len(x)), "fold": np.zeros(len(x), int), **columns}
    )
    df = spark.createDataFrame(pa.table(batch.slice(0, 1)))
    results = []
    monkeypatch.setattr(type(df), "mapInArrow", lambda _, func, schema: func)
    design = DesignMatrix(df, tuple(map(str, range(300))), ("a", "b", "c"))
    summarise_partition, _ = moments.partial_summaries(
        design, [np.arange(300)], None, rows_per_target=True
    )
    assert (
        measure_peak_memory(lambda: results.extend(summarise_partition([batch] * 3)))
        < x.nbytes
    )
    n_rows = {
        row["part"]: summary.count for row, summary in moments.decode(results, Moments)
    }
    assert n_rows == {moments.SHARED_PART: 29_400, 0: 600, 1: 600}
