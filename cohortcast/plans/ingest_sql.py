"""DuckDB reference queries for the jobs in :mod:`cohortcast.plans.ingest`."""

from cohortcast.plans.study_sql import (
    CHECKSUM,
    FINITE_SCORES,
    IS_INVALID_FIELD,
    LABELS,
    MISSING_MARKERS,
    MEDIUM_DESIGN,
    N_MISSING,
    NUMBER_PATTERN,
    latest_lines_sql,
    nullify_non_finite_sql,
    split_lines_sql,
)
from cohortcast.sources.schemas import BLOCK_PREDICTORS

ALL_SCORES = "SELECT * FROM outcome"

EXPORTED_SCORES = f"SELECT id, {FINITE_SCORES} FROM outcome"

NUMBERED_FIRST_SCORE = f"""
    SELECT row_number() OVER (ORDER BY id) AS row_no, id, o1 FROM ({EXPORTED_SCORES})"""

INFERRED_TYPES = f"""
    WITH cells AS (
             SELECT unnest(range(106, 305)) AS number, unnest(fields) AS field
             FROM {split_lines_sql("pred2_lines")} WHERE id IS NOT NULL AND len(fields) = 199),
         counts AS (
             SELECT 'v' || number AS column_name,
                    count(*) FILTER (field IN {MISSING_MARKERS}) AS n_missing,
                    count(*) FILTER (regexp_full_match(field, '[+-]?[0-9]+')) AS n_whole,
                    count(*) FILTER (regexp_full_match(field, {NUMBER_PATTERN})) - n_whole AS n_decimal,
                    count(*) FILTER ({IS_INVALID_FIELD}) AS n_other
             FROM range(106, 305) AS numbers(number) LEFT JOIN cells USING (number)
             GROUP BY number)
    SELECT *, CASE WHEN n_other > 0 THEN 'string' WHEN n_decimal > 0 THEN 'double'
                   WHEN n_whole > 0 THEN 'integer' ELSE 'unknown' END AS inferred_type
    FROM counts"""

MALFORMED_LINES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, line_no, id, n_fields,
           CASE WHEN id IS NULL THEN 'no_id' WHEN n_fields <> {len(terms)} THEN 'field_count'
                ELSE 'bad_number' END AS reason,
           CASE WHEN reason = 'bad_number' THEN first_junk END AS bad_position
    FROM (
        SELECT line_no, id, coalesce(len(fields), 0)::INT AS n_fields,
               list_position([{IS_INVALID_FIELD} FOR field IN fields], true) AS first_junk
        FROM {split_lines_sql(table)})
    WHERE id IS NULL OR n_fields <> {len(terms)} OR first_junk > 0"""
    for table, terms in BLOCK_PREDICTORS.items()
)

STAGED_FRAMES = f"""
    SELECT CASE WHEN outcome.id IS NULL THEN 'test_mtx' ELSE 'train_y' END AS table_name,
           id, len(features)::INT AS n_features, list_count({nullify_non_finite_sql(LABELS)})::INT AS n_labels
    FROM {MEDIUM_DESIGN} LEFT JOIN outcome USING (id)"""

STAGED_WIDE_BLOCK = f"""
    SELECT id, line_no, len(readings)::INT AS n_values, {N_MISSING} AS n_missing,
           {CHECKSUM} AS checksum
    FROM {latest_lines_sql("pred3_lines")}"""
