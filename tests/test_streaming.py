"""Streaming jobs match their batch equivalents despite restarts and a replayed micro-batch."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortcast.plans import features, stored_models, tables
from cohortcast.plans.late_scores_sql import USABLE_REPORTS
from cohortcast.plans.stored_models_sql import BASE_PREDICTIONS_BY_SCORE
from cohortcast.plans.study import Study
from cohortcast.sources.blocks import PredictorBlock
from cohortcast.sources.schemas import stream_table
from cohortcast.streaming.block_ingest import BlockIngest
from cohortcast.streaming.cohorts import CohortTracker
from cohortcast.streaming.error_monitor import ErrorMonitor
from cohortcast.streaming.model_refresh import ModelRefresh
from cohortcast.streaming.scoring import LiveScoring
from tests.support import made_up_study
from tests.support.comparing import assert_same_rows, run_duckdb


class MicroBatchFeed:
    """Feeds a synthetic table to a file stream source in two random halves."""

    def __init__(self, spark, base_dir, name):
        self.folder = base_dir / name
        self.folder.mkdir()
        self.table = made_up_study.tables()[name]
        self.halves = np.array_split(
            np.random.default_rng(list(name.encode())).permutation(len(self.table)), 2
        )
        self.stream = stream_table(spark, name, str(self.folder))

    def deliver(self):
        pq.write_table(
            self.table.take(self.halves.pop()),
            self.folder / f"{len(self.halves)}.parquet",
        )


def run_with_restarts(start_queries, feeds, base_dir):
    """Run the queries after each delivery, simulating a crash just before the first run commits."""
    for is_first_run in (True, False):
        for feed in feeds:
            feed.deliver()
        queries = start_queries()
        for query in queries if isinstance(queries, list) else [queries]:
            query.awaitTermination()
        for commit_file in (
            base_dir.glob("checkpoints/*/commits/*") if is_first_run else []
        ):
            commit_file.unlink()


@pytest.fixture
def study(spark, odd_dir):
    return Study(spark, odd_dir)


def test_live_scoring_matches_batch(spark, study, tmp_path):
    job = LiveScoring(spark, tmp_path)
    feed = MicroBatchFeed(spark, tmp_path, "pred")
    run_with_restarts(
        lambda: job.start(feed.stream, study.demo, study.stored_model("base")),
        [feed],
        tmp_path,
    )
    expected_df = stored_models.score_stored_model(spark, study.data_dir)
    assert_same_rows(job.predictions().toArrow(), expected_df.toArrow())


def test_block_ingest_matches_batch(spark, study, tmp_path):
    job = BlockIngest(spark, tmp_path)
    feed = MicroBatchFeed(spark, tmp_path, "pred2_lines")
    block = study.block("pred2_lines")
    run_with_restarts(
        lambda: job.start(PredictorBlock(feed.stream, block.terms)), [feed], tmp_path
    )
    counts_df = (
        block.accepted()
        .groupBy("id")
        .agg(F.max("line_no").alias("line_no"), F.count("*").alias("n_lines"))
    )
    expected_df = features.rename_series(spark, study.data_dir).join(counts_df, "id")
    assert_same_rows(
        job.current().toArrow(), expected_df.select(job.current().columns).toArrow()
    )
    assert_same_rows(job.quarantine().toArrow(), block.rejected().toArrow())


def test_cohort_tracker_matches_batch(spark, study, tmp_path):
    job = CohortTracker(spark, tmp_path)
    feeds = [MicroBatchFeed(spark, tmp_path, name) for name in study.subject_tables]
    run_with_restarts(
        lambda: job.start(*(feed.stream for feed in feeds)), feeds, tmp_path
    )
    assert_same_rows(
        job.cohorts().toArrow(), tables.cohort_split(spark, study.data_dir).toArrow()
    )


def test_error_monitor_matches_batch(spark, study, tmp_path):
    job = ErrorMonitor(spark, tmp_path)
    feed = MicroBatchFeed(spark, tmp_path, "late_scores")
    model = study.stored_model("base")
    run_with_restarts(
        lambda: job.start(feed.stream, study.demo, study.pred, model), [feed], tmp_path
    )
    expected_sql = f"""
        SELECT make_timestamp(epoch_us(tested_at))::DATE AS test_day, target, count(*) AS n_reports,
               avg((score - prediction) ** 2) AS mse, avg(abs(score - prediction)) AS mae
        FROM ({USABLE_REPORTS}) JOIN ({BASE_PREDICTIONS_BY_SCORE}) USING (id, target)
        WHERE prediction IS NOT NULL GROUP BY ALL"""
    assert_same_rows(
        job.daily_errors().toArrow(), run_duckdb(expected_sql, study.data_dir)
    )


def test_no_model_before_the_first_complete_subject(spark, study, tmp_path):
    job = ModelRefresh(spark, tmp_path)
    feed = MicroBatchFeed(spark, tmp_path, "outcome")
    feed.deliver()
    incomplete_stream = feed.stream.withColumn("o1", F.lit(float("nan")))
    job.start(incomplete_stream, study.demo, study.pred).awaitTermination()
    assert job.coefficients().isEmpty()
