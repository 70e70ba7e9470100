"""End-to-end tests for published outputs and resumed runs."""

import sqlite3

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from cohortcast.plans import ingest, late_scores, predictions
from cohortcast.plans.ingest_sql import STAGED_FRAMES
from cohortcast.plans.late_scores_sql import MERGED_SCORES
from cohortcast.plans.stored_models import score_wide_model
from cohortcast.plans.stored_models_sql import WIDE_PREDICTIONS_BY_SCORE
from cohortcast.session import get_scratch_root
from cohortcast.sources import storage
from tests.support import brute_force as plain
from tests.support import made_up_study
from tests.support.comparing import (
    assert_same_rows,
    read_csv_rows,
    to_indexed_pandas,
    run_duckdb,
)


def list_scratch_dirs(spark):
    return storage.glob_paths(spark, f"{get_scratch_root(spark)}/work-*")


def test_jobs_in_separate_sessions_share_output_dir(spark, odd_dir, tmp_path):
    output_dir = tmp_path / "out"
    main_scores = to_indexed_pandas(
        predictions.predict_all_outcomes(spark, odd_dir, output_dir), "id"
    )
    ingest.parquet_staging(spark, odd_dir, output_dir)
    late_scores.outcome_upsert(spark, odd_dir, output_dir)

    tables = made_up_study.tables()
    new_session = spark.newSession()
    new_row = tables["outcome"].slice(0, 1).set_column(0, "id", [[777]])
    outcome = pa.concat_tables([tables["outcome"].slice(2), new_row])
    updated_dir = made_up_study.write(tables | {"outcome": outcome}, tmp_path)
    joint_scores = to_indexed_pandas(
        predictions.multi_response_predict(new_session, updated_dir, output_dir), "id"
    )
    reference_queries = {
        ingest.stage_table: STAGED_FRAMES,
        late_scores.outcome_upsert: MERGED_SCORES,
    }
    for job, sql in reference_queries.items():
        assert_same_rows(
            job(new_session, updated_dir, output_dir).toArrow(),
            run_duckdb(sql, updated_dir),
        )
    for name, expected in (
        ("output1", main_scores),
        ("output2", main_scores),
        ("joint_output2", joint_scores),
    ):
        actual = {
            int(row[0]): plain.parse_field(row[1])
            for row in read_csv_rows(output_dir / name)
        }
        assert actual == pytest.approx(expected.o1.to_dict(), nan_ok=True)
