"""Validate and parse lines of comma-separated readings.

Each line is validated as a single string and then parsed into a single array, so the query plan
is the same size for 200 fields as for 45,000.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortcast.functions.values import finite_or_null

# Null markers used in predictor files, and the whitespace allowed around any field.
NULL_MARKERS = ("", "NA", "NaN", "Inf", "-Inf")
PADDING = " \t\r"

_PAD = r"[ \t\r]*+"
_INTEGER = r"[+-]?+[0-9]++"
_NUMBER = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_NULL_MARKER = "|".join(marker for marker in NULL_MARKERS if marker)
_FIELD = rf"{_PAD}(?:{_NUMBER}|{_NULL_MARKER})?+{_PAD}"
# Plain decimals and whole runs of digits and commas are tried first, as they are by far the most
# common. The possessive quantifier keeps Java's regex engine from recursing once per field.
_VALID_FIELDS = rf"\A(?:[0-9]++\.[0-9]++,|[0-9,]*,|{_FIELD},)*+"


def field_count(cells: Column) -> Column:
    """Return the number of fields in ``cells``, or 0 if it is null."""
    n_commas = F.octet_length(cells) - F.octet_length(F.replace(cells, F.lit(",")))
    return F.coalesce(n_commas + 1, F.lit(0))


def is_well_formed(cells: Column, width: int) -> Column:
    """Check that ``cells`` is exactly ``width`` numbers or null markers. Never returns null."""
    # This runs on every line, so both checks are optimised. Searching for an appended sentinel
    # field counts the commas in a single pass over the bytes, and runs of zeros, which are
    # always valid, are stripped before the regex match.
    sentinel_position = F.find_in_set(F.lit("x"), F.concat(cells, F.lit(",x")))
    compacted = F.replace(cells, F.lit(",0" * 32 + ","), F.lit(","))
    is_valid = compacted.rlike(rf"{_VALID_FIELDS}{_FIELD}\z")
    return cells.isNotNull() & (sentinel_position == width + 1) & is_valid


def first_invalid_field(cells: Column) -> Column:
    """Return the 1-based position of the first invalid field. The line must contain one."""
    return field_count(F.regexp_extract(cells, _VALID_FIELDS, 0))


def classify_field(field: Column) -> Column:
    """Classify a field as ``whole``, ``decimal``, ``missing`` or ``other``."""
    return (
        F.when(field.rlike(rf"\A{_PAD}{_INTEGER}{_PAD}\z"), "whole")
        .when(field.rlike(rf"\A{_PAD}{_NUMBER}{_PAD}\z"), "decimal")
        .when(field.rlike(rf"\A{_FIELD}\z"), "missing")
        .otherwise("other")
    )


def parse_integer(field: Column) -> Column:
    """Parse ``field`` as a 64-bit integer; null unless it is digits with an optional sign."""
    return F.regexp_extract(field, rf"\A{_PAD}({_INTEGER}){_PAD}\z", 1).try_cast(
        "bigint"
    )


def parse_numbers(cells: Column) -> Column:
    """Parse a well-formed line into an array of doubles. Null markers and overflows become null."""
    return F.transform(F.split(cells, ",").try_cast("array<double>"), finite_or_null)
