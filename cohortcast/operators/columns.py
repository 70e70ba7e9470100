"""Selecting, renaming and packing columns, and filtering rows by value."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcast.errors import InputError
from cohortcast.functions.values import (
    finite_or_null_sql,
    has_missing,
    numbered_names,
    pack,
    pack_finite,
    quoted,
    unpack_array_sql,
)


class ColumnRange(NamedTuple):
    """An inclusive range of columns; ``first`` and ``last`` are each a name or a position."""

    first: str | int
    last: str | int


# A column name, a 1-based position, a range, or a list of these.
Selection = str | int | ColumnRange | Sequence["Selection"]


def resolve_columns(available: Sequence[str], selection: Selection) -> list[str]:
    """Resolve ``selection`` to column names in ``available``, preserving selection order."""
    if isinstance(selection, ColumnRange):
        first, last = (
            available.index(*resolve_columns(available, bound)) for bound in selection
        )
        step = 1 if first <= last else -1
        return [available[idx] for idx in range(first, last + step, step)]
    if isinstance(selection, str):
        if selection not in available:
            raise InputError(f"there is no column {selection}")
        return [selection]
    if isinstance(selection, int):
        if not 1 <= selection <= len(available):
            raise InputError(f"position {selection} is outside 1..{len(available)}")
        return [available[selection - 1]]
    return [
        name for selector in selection for name in resolve_columns(available, selector)
    ]


def select_columns(df: DataFrame, *selection: Selection) -> DataFrame:
    """Keep the selected columns, in selection order."""
    return df.selectExpr(*map(quoted, resolve_columns(df.columns, selection)))


def drop_columns(df: DataFrame, *selection: Selection) -> DataFrame:
    """Drop the selected columns."""
    return df.drop(*resolve_columns(df.columns, selection))


def pack_columns(df: DataFrame, finite: bool = False, **groups: Selection) -> DataFrame:
    """Pack each group of numeric columns into an array column, placed after the ungrouped columns.

    With ``finite``, NaN and infinity become null. A column can belong to only one group, so a
    label cannot leak into the predictors.
    """
    group_columns = {
        name: resolve_columns(df.columns, selection)
        for name, selection in groups.items()
    }
    grouped = [column for columns in group_columns.values() for column in columns]
    if len(set(grouped)) < len(grouped):
        raise InputError(f"the groups {', '.join(groups)} select a column twice")
    to_array = pack_finite if finite else pack
    passthrough_cols = [quoted(name) for name in df.columns if name not in grouped]
    array_cols = [
        to_array(columns).alias(name) for name, columns in group_columns.items()
    ]
    return df.select(*passthrough_cols, *array_cols)


def expand_array_column(
    df: DataFrame, array_col: str, prefix: str, start: int, count: int
) -> DataFrame:
    """Replace an array with ``count`` columns, named ``prefix`` plus a number from ``start``."""
    passthrough_cols = [quoted(name) for name in df.columns if name != array_col]
    return df.selectExpr(
        *passthrough_cols,
        *unpack_array_sql(array_col, numbered_names(prefix, start, start + count - 1)),
    )


def filter_rows(
    df: DataFrame,
    equal: Mapping[str, Any] | None = None,
    unequal: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Keep rows that satisfy every equality and inequality condition. Nulls satisfy neither."""
    for name, value in (equal or {}).items():
        df = df.where(F.col(quoted(name)) == value)
    for name, value in (unequal or {}).items():
        df = df.where(F.col(quoted(name)) != value)
    return df


def non_finite_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in every floating-point column."""

    def build_column_sql(name: str, dtype: str) -> str:
        return (
            f"{finite_or_null_sql(name)} AS {name}"
            if dtype in ("double", "float")
            else name
        )

    return df.selectExpr(
        *(build_column_sql(quoted(name), dtype) for name, dtype in df.dtypes)
    )


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null, NaN or infinity in any column or inside any array of doubles."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    array_cols = [
        F.col(quoted(name)) for name, dtype in df.dtypes if dtype == "array<double>"
    ]
    df = df.dropna(subset=[quoted(field.name) for field in df.schema if field.nullable])
    for array_col in array_cols + ([pack(float_cols)] if float_cols else []):
        df = df.where(~has_missing(array_col))
    return df
