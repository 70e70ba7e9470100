"""Level discovery and dummy encoding for categorical columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.errors import InputError
from cohortcast.functions.values import quoted, text_sql
from cohortcast.operators.numbering import ROW_NUMBER, with_row_numbers
from cohortcast.session import materialize

MAX_LEVELS = 100_000
MAX_LEVELS_SETTING = "spark.cohortcast.maxLevels"

# Maps each categorical column to its ordered levels, as strings. The first is the baseline.
Levels = Mapping[str, Sequence[str]]


def level_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each categorical column's sorted levels, with row counts and dummy variable names.

    Strings sort by code point and numeric columns sort numerically. The first level is the
    baseline and has no dummy. Only one row per column is broadcast, so there is no limit on
    cardinality.
    """
    counts_df = materialize(_level_counts(df, columns))
    numbered_df = with_row_numbers(counts_df, "column_name", "number", "level")
    baselines_df = numbered_df.groupBy("column_name").agg(
        F.min(ROW_NUMBER).alias("baseline")
    )
    return numbered_df.join(F.broadcast(baselines_df), "column_name").selectExpr(
        "column_name",
        "level",
        f"int({ROW_NUMBER} - baseline) AS level_idx",
        "n_subjects",
        f"if({ROW_NUMBER} > baseline, column_name || level, NULL) AS term",
    )


def learn_levels(df: DataFrame, columns: Sequence[str]) -> Levels:
    """Return the levels of :func:`level_table` as lists that can be used to encode any cohort.

    Levels are collected to the driver, so exceeding ``spark.cohortcast.maxLevels`` raises an error.
    """
    max_levels = int(df.sparkSession.conf.get(MAX_LEVELS_SETTING, str(MAX_LEVELS)))
    level_rows = (
        _level_counts(df, columns).orderBy("number", "level").take(max_levels + 1)
    )
    if len(level_rows) > max_levels:
        raise InputError(
            f"{', '.join(columns)} have over {max_levels} values: not categories"
        )
    return {
        name: [row.level for row in level_rows if row.column_name == name]
        for name in columns
    }


def _level_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    dtypes = dict(df.dtypes)

    def build_stack_args(name: str) -> str:
        number_sql = "NULL" if dtypes[name] == "string" else quoted(name)
        return f"{text_sql(name)}, string({quoted(name)}), double({number_sql})"

    stack_sql = f"stack({len(columns)}, {', '.join(map(build_stack_args, columns))})"
    unpivoted_df = df.selectExpr(f"{stack_sql} AS (column_name, level, number)")
    counts_df = (
        unpivoted_df.where("level IS NOT NULL").groupBy(*unpivoted_df.columns).count()
    )
    return counts_df.withColumnRenamed("count", "n_subjects")


def indicator_sql(column: str, level: str) -> str:
    """Build SQL that gives 1 if ``column`` equals ``level``, 0 if not, and null if it is null."""
    return f"double(string({quoted(column)}) = {text_sql(level)})"


def indicators(column: str, levels: Sequence[str]) -> Column:
    """One-hot encode ``column`` as an array with one indicator per level."""
    return F.expr(_indicators_sql(column, levels))


def dummies(column: str, levels: Sequence[str]) -> Column:
    """Dummy-encode ``column``, dropping the first level. An unknown level fails the job."""
    value_sql = f"string({quoted(column)})"
    message_sql = (
        f"{text_sql(f'the levels of {column} lack the value ')} || {value_sql}"
    )
    is_unknown_sql = f"NOT array_contains({_array_sql(levels)}, {value_sql})"
    return F.expr(
        f"if({is_unknown_sql}, raise_error({message_sql}), {_indicators_sql(column, levels[1:])})"
    )


def _indicators_sql(column: str, levels: Sequence[str]) -> str:
    return f"transform({_array_sql(levels)}, _level -> double(string({quoted(column)}) = _level))"


def _array_sql(levels: Sequence[str]) -> str:
    return f"cast(array({', '.join(map(text_sql, levels))}) AS array<string>)"
