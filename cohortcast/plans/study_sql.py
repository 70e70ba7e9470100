"""Shared DuckDB SQL fragments for the reference queries that tests compare job results against.

Each ``*_sql`` module defines the expected results of the corresponding jobs, where SQL can express
them. None of this runs on Spark. Input tables are registered as views with the same names.
"""

from __future__ import annotations

from collections.abc import Sequence

from cohortcast.sources.schemas import BASE_PREDICTORS, BLOCK_PREDICTORS, SCORES

NUMBER_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
PADDING_PATTERN = r"'[ \t\r]+(,|$)[ \t\r]*|(,|^)[ \t\r]+'"
MISSING_MARKERS = "('', 'NA', 'NaN', 'Inf', '-Inf')"
IS_INVALID_FIELD = f"field <> '0' AND field NOT IN {MISSING_MARKERS} AND NOT regexp_full_match(field, {NUMBER_PATTERN})"


def list_sql(columns: Sequence[str]) -> str:
    """Return SQL that combines ``columns`` into a list."""
    return f"[{', '.join(columns)}]"


def nullify_non_finite_sql(list_expr: str) -> str:
    """Return SQL that replaces NaN and infinite values in ``list_expr`` with null."""
    return f"[CASE WHEN isfinite(x) THEN x END FOR x IN {list_expr}]"


def key_hash_sql(seed: int) -> str:
    """Return SQL for the seeded hash of ``id``."""
    return f"('0x' || left(md5('{seed}:' || id), 8))::BIGINT"


def split_lines_sql(table: str) -> str:
    """Return a subquery that splits each line into trimmed ``fields``."""
    return f"""(
        SELECT line_no, id,
               string_split(regexp_replace(cells, {PADDING_PATTERN}, '\\1\\2', 'g'), ',') AS fields
        FROM {table})"""


def well_formed_lines_sql(table: str) -> str:
    """Return a subquery that selects the well-formed lines and parses their ``readings``."""
    return f"""(
        SELECT line_no, id, {nullify_non_finite_sql("[try_cast(field AS DOUBLE) FOR field IN fields]")} AS readings
        FROM {split_lines_sql(table)}
        WHERE id IS NOT NULL AND len(fields) = {len(BLOCK_PREDICTORS[table])}
          AND len([field FOR field IN fields IF {IS_INVALID_FIELD}]) = 0)"""


def latest_lines_sql(table: str) -> str:
    """Return a subquery that deduplicates by id, keeping the last well-formed line."""
    return f"""(
        SELECT * FROM {well_formed_lines_sql(table)}
        QUALIFY line_no = max(line_no) OVER (PARTITION BY id))"""


def _dummy_encode_sql(category: str) -> str:
    return f"[({category} = level)::DOUBLE FOR level IN {category}_levels[2:]]"


PREDICTORS = list_sql(BASE_PREDICTORS)
LABELS = list_sql(SCORES)
FINITE_SCORES = ", ".join(
    f"CASE WHEN isfinite({target}) THEN {target} END AS {target}" for target in SCORES
)
TARGETS = f"(SELECT unnest({list(SCORES)}) AS target)"
SUBJECTS = "demo JOIN pred USING (id)"
TESTED_SUBJECTS = f"{SUBJECTS} JOIN outcome USING (id)"
DESIGN = f"""(
    SELECT id, {_dummy_encode_sql("gender")} || {_dummy_encode_sql("age")} || {nullify_non_finite_sql(PREDICTORS)} AS features
    FROM (
        SELECT *,
               (SELECT list_sort(list_distinct(list(gender))) FROM demo) AS gender_levels,
               (SELECT list_sort(list_distinct(list(age))) FROM demo) AS age_levels
        FROM {SUBJECTS}))"""
MEDIUM_DESIGN = f"""(
    SELECT id, features || readings AS features
    FROM {DESIGN} JOIN {latest_lines_sql("pred2_lines")} USING (id))"""
N_MISSING = "(len(readings) - list_count(readings))::INT"
CHECKSUM = "coalesce(list_sum([place * abs(x) FOR x, place IN readings]), 0)"
