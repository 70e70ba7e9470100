"""Expressions for numeric columns and arrays. Null, NaN and infinity are treated as missing."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def numbered_names(prefix: str, first: int, last: int) -> tuple[str, ...]:
    """Return sequentially numbered names, such as ``v106`` to ``v304`` inclusive."""
    return tuple(f"{prefix}{number}" for number in range(first, last + 1))


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def text_sql(text: str) -> str:
    """Return ``text`` as a SQL literal, hex-encoded so that no character needs escaping."""
    return f"string(X'{text.encode().hex()}')"


def finite_or_null_sql(value: str) -> str:
    """Return the SQL equivalent of :func:`finite_or_null`, for expressions over many columns."""
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def is_finite(value: Column) -> Column:
    """Check whether ``value`` is a finite number. Never returns null."""
    return F.coalesce(F.abs(value) < math.inf, F.lit(False))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinity with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, value)


def pack(names: Sequence[str]) -> Column:
    """Pack the named numeric columns into an array of doubles, leaving values unchanged."""
    return F.expr(_double_array_sql(names))


def pack_finite(names: Sequence[str]) -> Column:
    """Pack the named numeric columns into an array of doubles, with null for missing values."""
    return F.expr(
        f"transform({_double_array_sql(names)}, x -> {finite_or_null_sql('x')})"
    )


def _double_array_sql(names: Sequence[str]) -> str:
    return f"cast(array({', '.join(map(quoted, names))}) AS array<double>)"


def unpack_array_sql(array_col: str, names: Sequence[str]) -> list[str]:
    """Return SQL expressions that select each element of ``array_col`` as a named column."""
    return [
        f"{quoted(array_col)}[{index}] AS {quoted(name)}"
        for index, name in enumerate(names)
    ]


def has_missing(array: Column) -> Column:
    """Check whether any element of ``array`` is missing."""
    return F.exists(array, lambda value: ~is_finite(value))


def count_missing(array: Column) -> Column:
    """Count the missing elements of ``array``."""
    return F.size(F.filter(array, lambda value: ~is_finite(value)))


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build a constant array from a single literal, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def lookup(mapping: Mapping[str, float], key_col: str) -> Column:
    """Look up the value of ``key_col`` in a small string-to-number mapping."""
    return F.from_json(F.lit(json.dumps(mapping)), "map<string, double>")[
        F.col(key_col)
    ]


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of ``timestamp``, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )
