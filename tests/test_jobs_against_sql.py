"""Test that every job expressible in SQL returns the same rows as its query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cohortcast.plans import (
    features,
    features_sql,
    ingest,
    ingest_sql,
    late_scores,
    late_scores_sql,
    stored_models,
    stored_models_sql,
    tables,
    tables_sql,
)
from tests.support.comparing import assert_same_rows, run_duckdb

EQUIVALENT_SQL = {
    ingest.sql_scan: ingest_sql.ALL_SCORES,
    ingest.csv_type_inference: ingest_sql.INFERRED_TYPES,
    ingest.csv_quarantine: ingest_sql.MALFORMED_LINES,
    ingest.stage_table: ingest_sql.STAGED_FRAMES,
    ingest.parquet_staging: ingest_sql.STAGED_WIDE_BLOCK,
    ingest.csv_sink: ingest_sql.EXPORTED_SCORES,
    ingest.csv_sink_numbered: ingest_sql.NUMBERED_FIRST_SCORE,
    tables.cohort_split: tables_sql.COHORTS,
    tables.cohort_id_export: tables_sql.COHORTS,
    tables.id_coverage: tables_sql.ID_COVERAGE,
    tables.multiway_join: tables_sql.LABELLED_TABLE,
    tables.natural_join: tables_sql.ALL_SUBJECTS,
    tables.anti_join: tables_sql.UNTESTED_SUBJECTS,
    tables.inner_join: tables_sql.LINES_WITH_PREDICTORS,
    tables.left_join: tables_sql.UNTESTED_SUBJECTS_WITH_LINES,
    tables.select_columns: tables_sql.SCORES_LAST,
    tables.split_features_targets: tables_sql.FEATURES_AND_TARGETS,
    tables.complete_cases: tables_sql.COMPLETE_CASES,
    features.table_profile: features_sql.TABLE_PROFILE,
    features.wide_feature_profile: features_sql.WIDE_FEATURE_PROFILE,
    features.factor_levels: features_sql.FACTOR_LEVELS,
    features.assemble_features: features_sql.PACKED_PREDICTORS,
    features.design_matrix: features_sql.BASE_FEATURES,
    features.append_feature_block: features_sql.MEDIUM_FEATURES,
    features.rename_series: features_sql.NAMED_BLOCK,
    features.bind_columns: features_sql.FEATURES_WITH_SCORES,
    features.mean_imputation: features_sql.FILLED_FEATURES,
    features.assign_folds: features_sql.FOLDS,
    features.random_split: features_sql.HOLDOUT_SPLIT,
    stored_models.score_stored_model: stored_models_sql.BASE_PREDICTIONS_BY_SUBJECT,
    stored_models.predict: stored_models_sql.BASE_PREDICTIONS_BY_SCORE,
    stored_models.score_wide_model: stored_models_sql.WIDE_PREDICTIONS_BY_SCORE,
    late_scores.outcome_upsert: late_scores_sql.MERGED_SCORES,
}


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def results(request, spark):
    """Spark and DuckDB results per job. Jobs run concurrently because they mostly wait."""
    data_dir = request.getfixturevalue(request.param)

    def run_job_and_sql(job):
        return job(spark, data_dir).toArrow(), run_duckdb(EQUIVALENT_SQL[job], data_dir)

    with ThreadPoolExecutor(4) as pool:
        return {job: pool.submit(run_job_and_sql, job) for job in EQUIVALENT_SQL}


@pytest.mark.parametrize("job", EQUIVALENT_SQL, ids=lambda job: job.__name__)
def test_job_matches_equivalent_sql(results, job):
    assert_same_rows(*results[job].result())
