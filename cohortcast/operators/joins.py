"""Join helpers, join key validation and key coverage reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.errors import InputError
from cohortcast.functions.values import quoted

LABELLED, UNLABELLED = "idall", "idmissing"
ROWS_PER_SALT = 250
# Adding salts beyond this many per shuffle partition does not reduce skew any further.
SALTS_PER_PARTITION = 16
MAX_SALTED_KEYS = 10_000


def join(
    left: DataFrame,
    right: DataFrame,
    keys: str | Sequence[str] | None = None,
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Run an ``inner``, ``left`` or ``anti`` join on ``keys`` (default: all common columns).

    Join keys appear once in the result. Other common columns get the suffixes ``_x`` and ``_y``.
    Null keys never match unless ``match_nulls`` enables null-safe equality.
    """
    if how not in ("inner", "left", "anti"):
        raise InputError(f"unknown kind of join: {how}")
    common_cols = [name for name in left.columns if name in set(right.columns)]
    keys = (
        common_cols if keys is None else [keys] if isinstance(keys, str) else list(keys)
    )
    if not keys:
        raise InputError("the tables share no column to join on")
    ambiguous_cols = [name for name in common_cols if name not in keys]
    if ambiguous_cols and how != "anti":
        left = left.withColumnsRenamed({name: f"{name}_x" for name in ambiguous_cols})
        right = right.withColumnsRenamed({name: f"{name}_y" for name in ambiguous_cols})
    if not match_nulls:
        return left.join(right, keys, how)
    key_aliases = {name: f"_right_{name}" for name in keys}
    conditions = [
        F.col(quoted(a)).eqNullSafe(F.col(quoted(b))) for a, b in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def join_all(tables: Sequence[DataFrame], keys: str | Sequence[str]) -> DataFrame:
    """Inner join all tables on ``keys``, shuffling each table at most once."""
    if not tables:
        raise InputError("there is no table to join")
    return reduce(lambda left, right: join(left, right, keys), tables)


def salted_join(
    unique_df: DataFrame,
    skewed_df: DataFrame,
    key: str,
    spread_by: str,
    keep_unmatched: bool = False,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run a one-to-many join, salting hot keys to mitigate skew.

    Keys with more than ``rows_per_salt`` rows are salted by a hash of the ``spread_by`` column, and
    the matching row of ``unique_df`` is replicated for each salt. Only the top 10,000 hot keys are
    broadcast. Any other key has under a ten-thousandth of the rows and is joined unsalted.
    ``keep_unmatched`` makes this a left join, whose skewed right side adaptive query execution
    (AQE) cannot split.
    """
    n_partitions = int(skewed_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts_sql = (
        f"least(ceil(count(*) / {rows_per_salt}), {SALTS_PER_PARTITION * n_partitions})"
    )
    hot_keys_df = F.broadcast(
        skewed_df.groupBy(key)
        .agg(F.expr(n_salts_sql).alias("_salts"))
        .where(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"), key)
        .limit(MAX_SALTED_KEYS)
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    exploded_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    row_salt = F.pmod(F.xxhash64(spread_by), n_salts)
    replicated_df = unique_df.join(hot_keys_df, key, "left").withColumn(
        "_salt", exploded_salts
    )
    salted_df = skewed_df.join(hot_keys_df, key, "left").withColumn("_salt", row_salt)
    salted_df = salted_df.drop("_salts").withColumn("_matched", F.lit(True))
    joined_df = replicated_df.join(
        salted_df, [key, "_salt"], "left" if keep_unmatched else "inner"
    )
    # A hot key always has matches, so replicas for its empty salt buckets are not unmatched rows.
    joined_df = joined_df.where(F.col("_matched") | F.col("_salts").isNull())
    return joined_df.drop("_salt", "_salts", "_matched")


def require_unique_keys(tables: Mapping[str, DataFrame], key: str) -> None:
    """Raise ``InputError``, naming the table and key, if any table has a null or duplicate key."""
    counts_df = _union_tagged_keys(tables, key).groupBy(key, "source").count()
    invalid_df = counts_df.where((F.col("count") > 1) | F.col(key).isNull())
    for value, source, count in invalid_df.orderBy("source", key).limit(1).collect():
        violation = (
            f"a null {key}" if value is None else f"the {key} {value} {count} times"
        )
        raise InputError(f"table {list(tables)[source]} holds {violation}")


def join_one_to_one(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join two tables after validating that ``key`` is unique and non-null in both."""
    require_unique_keys({"on the left": left, "on the right": right}, key)
    return join(left, right, key)


def key_presence(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return each distinct non-null key with an ``in_<name>`` flag per table. Supports streams."""
    flags = [
        F.bool_or(F.col("source") == i).alias(f"in_{name}")
        for i, name in enumerate(tables)
    ]
    return (
        _union_tagged_keys(tables, key)
        .where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(*flags)
    )


def cohorts(
    predictors: Sequence[DataFrame], outcomes: DataFrame, key: str
) -> DataFrame:
    """Classify the keys common to all ``predictors`` as labelled (in ``outcomes``) or unlabelled.

    Reads only the key column and shuffles once, for any number of batch or streaming tables.
    """
    tables = {f"table{i}": table for i, table in enumerate(predictors)}
    presence_df = key_presence({**tables, "outcomes": outcomes}, key)
    cohort = F.when(F.col("in_outcomes"), LABELLED).otherwise(UNLABELLED)
    in_all_predictors = " AND ".join(f"in_{name}" for name in tables)
    return presence_df.where(in_all_predictors).select(key, cohort.alias("cohort"))


def _union_tagged_keys(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Union the keys of all tables, tagging each with its table's index as ``source``."""
    tagged_dfs = [
        df.select(key, F.lit(i).alias("source")) for i, df in enumerate(tables.values())
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)
