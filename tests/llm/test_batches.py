"""Tests for the size limit on Arrow batches sent to Python workers."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortcast.llm.frames import BATCH_BYTES_SETTING, limit_arrow_batch_size

MEGABYTE = 1 << 20


@pytest.mark.parametrize(("own_limit", "megabytes"), [(None, 4), ("12m", 12)])
def test_applies_default_batch_limit_unless_session_overrides_it(
    spark, settings, own_limit, megabytes
):
    def get_batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    settings({BATCH_BYTES_SETTING: own_limit or "64m"})
    if own_limit is None:
        spark.conf.unset(BATCH_BYTES_SETTING)
    limit_arrow_batch_size(spark)
    text = F.repeat(F.col("id").cast("string"), MEGABYTE // 8)
    sizes_df = spark.range(10, 100, numPartitions=1).select(
        F.arrow_udf(get_batch_bytes, "long")(text)
    )
    assert max(size for (size,) in sizes_df.collect()) // MEGABYTE == megabytes
