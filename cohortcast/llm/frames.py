"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
import pickle
from collections.abc import Mapping
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.operators.joins import MAX_SALTED_KEYS, SALTS_PER_PARTITION
from cohortcast.session import create_small_df
from cohortcast.sources.scratch import StoredTable

BROADCAST_ROWS_SETTING = "spark.cohortcast.llm.broadcastRows"
BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 16 << 20

ROWS_PER_SALT_SETTING = "spark.cohortcast.llm.rowsPerSalt"
ROWS_PER_SALT = 20_000
SAMPLES_PER_SALT = 20

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small single-file input across all cores, for expensive per-row work.

    Inputs with multiple files, or with more partitions than cores, are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) == 1 and df.rdd.getNumPartitions() <= parallelism:
        return df.repartition(parallelism)
    return df


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at 4 MB, unless the session already sets a limit.

    Each task holds several off-heap copies of a batch. The limit does not affect results, and it
    stays set because evaluation is lazy and Spark reads it only at execution time.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size, using cloudpickle to include its class definition."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that collides with no column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing existing columns with the same names."""
    name = unique_column_name(df, "_fields")
    df = df.withColumn(name, struct)
    fields = df.schema[name].dataType.names
    return df.withColumns({field: F.col(name)[field] for field in fields}).drop(name)


def lookup_join(
    df: DataFrame,
    table: StoredTable,
    on: Mapping[str, Column],
    name: str = "found",
    how: str = "left",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``table``, adding each matching row as the struct column ``name``.

    ``on`` maps the table's join keys to expressions over ``df``; comparison is null-safe. The table
    is broadcast if both its row count and its byte size are small. Otherwise a sort-merge join is
    used, with hot keys salted. If ``df`` is expensive to scan, pass the values of ``on`` as
    ``keys``, using the table's column names, and hot keys are detected there instead.
    """
    row_limit = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(BROADCAST_ROWS))
    )
    lookup_df = table.frame.select(F.struct("*").alias(name))
    key_conditions = [value.eqNullSafe(F.col(name)[key]) for key, value in on.items()]
    if table.n_bytes <= BROADCAST_BYTES and table.n_rows <= row_limit:
        return df.join(lookup_df.hint("broadcast"), key_conditions, how)

    def hash_keys(values: Mapping[str, Column] | Column) -> Column:
        return F.xxhash64(
            *(values[key].try_cast(table.frame.schema[key].dataType) for key in on)
        )

    hashes_df = (
        df.select(hash_keys(on))
        if keys is None
        else keys.select(hash_keys(same_name_join_keys(*on)))
    )
    hot_keys_df = _find_hot_keys(hashes_df)
    if hot_keys_df is None:
        return df.join(lookup_df.hint("merge"), key_conditions, how)

    # Salt by partition id: duplicates may differ in nothing else, and it is stable on task retry.
    salt = unique_column_name(df, f"{name}_salt")
    salted_df = _with_salt_count(df, hash_keys(on), hot_keys_df, salt)
    salted_df = salted_df.withColumn(salt, F.pmod(F.spark_partition_id(), salt))
    replicated_df = _with_salt_count(
        lookup_df, hash_keys(F.col(name)), hot_keys_df, "n_salts"
    )
    replicated_df = replicated_df.select(
        name, F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1)).alias(salt)
    )
    salt_condition = salted_df[salt] == replicated_df[salt]
    return salted_df.join(
        replicated_df.hint("merge"), [*key_conditions, salt_condition], how
    ).drop(salt)


def same_name_join_keys(*keys: str) -> dict[str, Column]:
    """Build the ``on`` argument of ``lookup_join`` for keys with the same names on both sides."""
    return {key: F.col(key) for key in keys}


def _find_hot_keys(hashes_df: DataFrame) -> DataFrame | None:
    """Return the most frequent key hashes and their salt counts, or None if none need salting.

    Frequencies come from a sample, which affects partitioning but never the join result. At most
    ``MAX_SALTED_KEYS`` are returned, so any other key holds a negligible share of the rows.
    """
    spark = hashes_df.sparkSession
    rows_per_salt = int(spark.conf.get(ROWS_PER_SALT_SETTING, str(ROWS_PER_SALT)))
    max_salts = SALTS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    samples_per_salt = min(SAMPLES_PER_SALT, rows_per_salt)
    counts_df = (
        hashes_df.toDF("hash")
        .sample(samples_per_salt / rows_per_salt, seed=0)
        .groupBy("hash")
        .count()
    )
    hot_keys_df = counts_df.where(F.col("count") > samples_per_salt).orderBy(
        F.desc("count"), "hash"
    )
    salt_counts = [
        (key_hash, min(math.ceil(count / samples_per_salt), max_salts))
        for key_hash, count in hot_keys_df.limit(MAX_SALTED_KEYS).collect()
    ]
    return (
        create_small_df(spark, salt_counts, "hash long, n_salts int")
        if salt_counts
        else None
    )


def _with_salt_count(
    df: DataFrame, key_hash: Column, hot_keys_df: DataFrame, name: str
) -> DataFrame:
    """Add the column ``name`` with each key's salt count, or 1 for keys not in ``hot_keys_df``."""
    lookup_df = F.broadcast(hot_keys_df.select(F.struct("*").alias(name)))
    joined_df = df.join(lookup_df, key_hash == F.col(name)["hash"], "left")
    return joined_df.withColumn(name, F.coalesce(F.col(name)["n_salts"], F.lit(1)))
