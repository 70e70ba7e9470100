"""Helpers for measuring Spark input rows, shuffle writes and peak Python memory usage."""

import tracemalloc
import uuid
from typing import NamedTuple


class ShuffleMetrics(NamedTuple):
    n_bytes: int
    n_rows: int


def _collect_stages(spark, action):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def count_rows_read(spark, action):
    """Return the number of rows read from files by the jobs that ``action`` triggers."""
    return sum(stage.inputRecords() for stage in _collect_stages(spark, action))


def measure_shuffle(spark, action):
    """Return the shuffle bytes and rows written by the jobs that ``action`` triggers."""
    stages = _collect_stages(spark, action)
    n_bytes = sum(stage.shuffleWriteBytes() for stage in stages)
    return ShuffleMetrics(n_bytes, sum(stage.shuffleWriteRecords() for stage in stages))


def measure_peak_memory(action):
    """Return the peak memory, in bytes, traced while running ``action``."""
    tracemalloc.start()
    try:
        action()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
