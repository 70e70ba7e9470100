"""Jobs that profile and encode predictors, and assign subjects to folds and splits."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.values import array_literal, count_missing, pack
from cohortcast.operators import joins
from cohortcast.operators.categories import level_table
from cohortcast.operators.columns import non_finite_to_null, expand_array_column
from cohortcast.operators.design import DesignMatrix
from cohortcast.operators.imputation import MeanImputer
from cohortcast.operators.profiling import (
    profile_distributions,
    profile_features,
    profile_table,
)
from cohortcast.operators.sampling import HOLDOUT_WEIGHTS, Folds, assign_split
from cohortcast.plans.outputs import OutputStore
from cohortcast.plans.study import Study
from cohortcast.plans.tables import complete_cases
from cohortcast.session import materialize
from cohortcast.sources.schemas import BASE_PREDICTORS, CATEGORIES, KEY

PROFILE_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the shape, column types and missing values of the three subject tables."""
    profiles = [
        profile_table(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in Study(spark, data_dir).subject_tables.items()
    ]
    return reduce(DataFrame.unionByName, profiles)


def approx_predictor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each base predictor's range, quantiles and distinct count to spot anomalies."""
    return profile_distributions(
        Study(spark, data_dir).pred, BASE_PREDICTORS, PROFILE_QUANTILES
    )


def wide_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each wide predictor's missing values, mean and scale over subjects' latest lines."""
    design = DesignMatrix.of_block(Study(spark, data_dir).block("pred3_lines"))
    return (
        profile_features(design)
        .select(design.term_at("position"), "*")
        .drop("position")
    )


def factor_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted levels of gender and age, with their counts and dummy variable names."""
    return level_table(Study(spark, data_dir).demo, CATEGORIES)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each row's base predictors into one array, with null for every missing value."""
    return DesignMatrix.of_numbers(
        Study(spark, data_dir).pred, BASE_PREDICTORS, KEY
    ).rows


def design_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feature_set: str = "base",
) -> DataFrame:
    """Return each subject's dummy variables and predictors as one array, and report their names."""
    design = Study(spark, data_dir).design(feature_set)
    OutputStore(spark, output_dir).report("terms", terms=design.terms)
    return design.rows


def append_feature_block(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extend the design matrix with the 199 extra predictors from each subject's latest line."""
    return design_matrix(spark, data_dir, output_dir, "medium")


def rename_series(
    spark: SparkSession,
    data_dir: str,
    prefix: str = "v",
    first: int = 106,
    view: str = "pred2",
) -> DataFrame:
    """Expose the extra predictors as sequentially numbered columns of the temp view ``view``.

    Return the view's column ``names`` and values, one row per subject.
    """
    block = DesignMatrix.of_block(
        Study(spark, data_dir).block("pred2_lines"), dense=True
    )
    expanded_df = expand_array_column(
        block.rows.drop("line_no"), "features", prefix, first, len(block.terms)
    )
    expanded_df.createOrReplaceTempView(view)
    names = expanded_df.columns[1:]
    return expanded_df.select(
        KEY,
        array_literal(names, "string").alias("names"),
        pack(names).alias("features"),
    )


def bind_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the 18 scores to the medium features, enforcing a one-to-one match on subject."""
    study = Study(spark, data_dir)
    return joins.join_one_to_one(
        non_finite_to_null(study.outcome), study.design("medium").rows, KEY
    )


def mean_imputation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing medium features with means computed from labelled subjects only.

    The means are saved to the ``fill_values`` table for reuse when scoring new subjects.
    """
    study = Study(spark, data_dir)
    # Fitting and applying the imputer both scan the subjects; stage them to parse and join once.
    subjects = study.stage(study.subjects("medium"))
    imputer = MeanImputer.learn(subjects.labelled())
    OutputStore(spark, output_dir).write_tables(fill_values=imputer.to_table(spark))
    imputed = imputer.apply(
        subjects.with_column("n_filled", count_missing(F.col("features")))
    )
    is_labelled = F.col("labels").isNotNull().alias("labelled")
    return imputed.rows.select(KEY, is_labelled, "n_filled", "features")


def _get_tested_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Study(spark, data_dir)
        .cohorts()
        .where(F.col("cohort") == joins.LABELLED)
        .select(KEY)
    )


def assign_folds(
    spark: SparkSession, data_dir: str, n_folds: int = 10, seed: int = 10
) -> DataFrame:
    """Assign labelled subjects to cross-validation folds shared by all scores and feature sets."""
    return _get_tested_ids(spark, data_dir).withColumn(
        "fold", Folds(n_folds, seed).of(KEY)
    )


def assign_balanced_folds(
    spark: SparkSession, data_dir: str, n_folds: int = 10, seed: int = 10
) -> DataFrame:
    """Deal the complete training rows into folds whose sizes differ by at most one."""
    ids = materialize(complete_cases(spark, data_dir).select(KEY))
    return Folds(n_folds, seed).balanced(ids, KEY)


def random_split(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[str, float] = HOLDOUT_WEIGHTS,
    seed: int = 0,
) -> DataFrame:
    """Assign each labelled subject to a named split, by default 80% training and 20% testing."""
    return _get_tested_ids(spark, data_dir).withColumn(
        "split_name", assign_split(KEY, weights, seed)
    )
