"""Profiling statistics for tables and features, computed before model fitting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.functions.values import array_literal, finite_or_null, pack, quoted
from cohortcast.operators.design import ROW_MARKER, DesignMatrix
from cohortcast.session import materialize

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# HyperLogLog distinct counts use 2^14 registers, for a typical error under 1%.
SKETCH_BITS = 14


def profile_table(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, and row, null and non-finite counts.

    Only null and non-finite cells are aggregated, in long format, which keeps the aggregation
    small regardless of table width.
    """
    names, data_types = zip(*df.dtypes)

    def null_flag_sql(name: str, data_type: str) -> str:
        not_finite = (
            f"abs({name}) >= double('inf')"
            if data_type in ("double", "float")
            else "false"
        )
        return f"CASE WHEN {name} IS NULL THEN true WHEN {not_finite} THEN false END"

    flags_sql = ", ".join(map(null_flag_sql, map(quoted, names), data_types))
    flags_df = df.selectExpr(f"array({flags_sql}) AS flags")
    missing_df = flags_df.selectExpr(
        "posexplode_outer(flags) AS (place, is_null)"
    ).dropna()
    positions_df = df.sparkSession.range(0, len(names), 1, 1).selectExpr(
        "int(id) AS place"
    )
    return (
        missing_df.unionByName(positions_df, allowMissingColumns=True)
        .groupBy("place")
        .agg(
            F.expr("count_if(is_null) AS n_null"),
            F.expr("count_if(NOT is_null) AS n_not_finite"),
        )
        .select(
            array_literal(names, "string")[F.col("place")].alias("column_name"),
            F.expr("place + 1 AS column_no"),
            array_literal(data_types, "string")[F.col("place")].alias("data_type"),
            F.lit(df.count()).cast("bigint").alias("n_rows"),
            "n_null",
            "n_not_finite",
        )
    )


def build_quantile_aggregates(
    value: Column, quantiles: Mapping[str, float]
) -> list[Column]:
    """Build named aggregates for approximate quantiles of ``value``, sharing one sketch."""
    estimates = F.percentile_approx(value, list(quantiles.values()), QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def profile_distributions(
    df: DataFrame, columns: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Profile numeric columns: exact count and range, approximate quantiles and distinct count.

    Each task emits one pair of sketches per column, so shuffle size does not grow with row count.
    """
    # Adding 0.0 normalises -0.0 to 0.0.
    value = finite_or_null(F.col("value")) + 0.0
    packed_df = df.select(pack(columns).alias("row"))
    values_df = packed_df.select(F.posexplode_outer("row").alias("position", "value"))
    positions_df = df.sparkSession.range(0, len(columns), 1, 1).toDF("position")
    sketch = F.hll_sketch_agg(
        F.when(F.col("value").isNotNull(), F.xxhash64("value")), SKETCH_BITS
    )
    return (
        values_df.withColumn("value", value)
        .unionByName(positions_df, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            F.count("value").alias("n_present"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            *build_quantile_aggregates(F.col("value"), quantiles),
            F.hll_sketch_estimate(sketch).alias("n_distinct"),
        )
        .select(array_literal(columns, "string")[F.col("position")].alias("term"), "*")
        .drop("position")
    )


def profile_features(design: DesignMatrix) -> DataFrame:
    """Return the missing count, mean, population stddev and constant flag per feature ``position``.

    Only stored values are aggregated. The implicit zeros of the sparse representation are added
    afterwards, as an extra group with zero variance.
    """
    spark = design.rows.sparkSession
    stats_df = materialize(
        design.entries()
        .groupBy("position")
        .agg(
            F.count_if(F.col("value").isNull()).alias("n_missing"),
            F.count("value").alias("n_listed"),
            F.avg("value").alias("mean"),
            F.var_pop("value").alias("variance"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    marker_rows = (
        stats_df.where(F.col("position") == ROW_MARKER).select("n_listed").collect()
    )
    n_present = sum(row.n_listed for row in marker_rows) - F.col("n_missing")
    implicit_zero = F.when(n_present > F.col("n_listed"), 0.0)
    min_value = F.least("low", implicit_zero)
    max_value = F.greatest("high", implicit_zero)
    density = F.try_divide("n_listed", n_present)
    variance = density * (
        F.col("variance") + (1 - density) * F.col("mean") * F.col("mean")
    )
    return (
        spark.range(len(design.terms))
        .toDF("position")
        .join(stats_df, "position", "left")
        .fillna(0, ["n_missing", "n_listed"])
        .select(
            "position",
            n_present.alias("n_present"),
            "n_missing",
            F.when(min_value == max_value, min_value)
            .otherwise(density * F.col("mean"))
            .alias("mean_value"),
            F.when(min_value == max_value, 0.0)
            .otherwise(F.sqrt(variance))
            .alias("sd_value"),
            min_value.eqNullSafe(max_value).alias("is_constant"),
        )
    )
