"""Jobs that join the subject tables and assign subjects to cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.values import pack_finite
from cohortcast.operators import columns, joins
from cohortcast.operators.columns import Selection, ColumnRange
from cohortcast.plans.outputs import OutputStore
from cohortcast.plans.study import Study
from cohortcast.session import materialize
from cohortcast.sources.schemas import BASE_PREDICTORS, BLOCK_PREDICTORS, KEY, SCORES


def _build_labelled_table(study: Study) -> DataFrame:
    return joins.join_all([study.demo, study.outcome, study.pred], KEY)


def cohort_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split subjects with demographics and predictors by whether they have an outcome row."""
    return Study(spark, data_dir).cohorts()


def cohort_id_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the subject tables, then write the ``idall`` and ``idmissing`` id lists."""
    cohorts = materialize(Study(spark, data_dir).checked().cohorts())
    OutputStore(spark, output_dir).write_cohorts(cohorts)
    return cohorts


def id_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report join key coverage by counting subjects by their presence in the five sources."""
    study = Study(spark, data_dir)
    blocks = {
        name.removesuffix("_lines"): study.block(name).accepted()
        for name in BLOCK_PREDICTORS
    }
    flags = joins.key_presence(study.subject_tables | blocks, KEY).drop(KEY)
    return flags.groupBy(*flags.columns).agg(F.count("*").alias("n_subjects"))


def multiway_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join demographics, scores and predictors for tested subjects, leaving values unchanged."""
    joined = _build_labelled_table(Study(spark, data_dir))
    return columns.pack_columns(joined, labels=SCORES, predictors=BASE_PREDICTORS)


def natural_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ``demo`` and ``pred`` on their common columns to get all subjects for modelling."""
    study = Study(spark, data_dir)
    return columns.pack_columns(
        joins.join(study.demo, study.pred), predictors=BASE_PREDICTORS
    )


def anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction set: subjects that can be modelled but have no outcome row."""
    return joins.join(
        natural_join(spark, data_dir), Study(spark, data_dir).outcome, how="anti"
    )


def inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepend base predictors to each well-formed line of extra predictors, keeping duplicates."""
    study = Study(spark, data_dir)
    block = study.block("pred2_lines")
    joined = joins.salted_join(study.pred, block.accepted(), KEY, spread_by="line_no")
    features = F.concat(pack_finite(BASE_PREDICTORS), block.readings())
    return joined.select("line_no", KEY, features.alias("features"))


def left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join untested subjects to their well-formed lines of extra predictors."""
    study = Study(spark, data_dir)
    block = study.block("pred2_lines")
    untested = joins.join(
        joins.join(study.demo, study.pred.select(KEY)), study.outcome, KEY, "anti"
    )
    joined = joins.salted_join(
        untested, block.accepted(), KEY, "line_no", keep_unmatched=True
    )
    return joined.select(*untested.columns, "line_no", block.readings().alias("extra"))


def select_columns(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = (
        1,
        ColumnRange("age", "gender"),
        ColumnRange("v1", "v105"),
        ColumnRange(4, 21),
    ),
) -> DataFrame:
    """Select and reorder the labelled table's columns; by default the scores come last."""
    return columns.select_columns(
        _build_labelled_table(Study(spark, data_dir)), selection
    )


def split_features_targets(
    spark: SparkSession,
    data_dir: str,
    predictors: Selection = ColumnRange("v1", "v105"),
    labels: Selection = ColumnRange("o1", "o18"),
) -> DataFrame:
    """Split labelled rows into key, categories, predictors and labels; missing values are null."""
    joined = _build_labelled_table(Study(spark, data_dir))
    return columns.pack_columns(
        joined, finite=True, predictors=predictors, labels=labels
    )


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training set: tested subjects with no missing values."""
    joined = _build_labelled_table(Study(spark, data_dir))
    packed = columns.pack_columns(joined, predictors=BASE_PREDICTORS, labels=SCORES)
    return columns.drop_incomplete_rows(packed)
