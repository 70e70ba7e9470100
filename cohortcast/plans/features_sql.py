"""DuckDB reference queries for the jobs in :mod:`cohortcast.plans.features`."""

from cohortcast.plans.study_sql import (
    DESIGN,
    FINITE_SCORES,
    MEDIUM_DESIGN,
    PREDICTORS,
    TESTED_SUBJECTS,
    latest_lines_sql,
    nullify_non_finite_sql,
    key_hash_sql,
)
from cohortcast.sources.schemas import SCHEMAS

TABLE_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, {position} AS column_no,
           '{dtype}' AS data_type, count(*) AS n_rows, count(*) - count({name}) AS n_null,
           count(*) FILTER ({f"NOT isfinite({name})" if dtype == "double" else False})
               AS n_not_finite
    FROM {table}"""
    for table in ("demo", "pred", "outcome")
    for position, (name, dtype) in enumerate(
        map(str.split, SCHEMAS[table].split(",")), start=1
    )
)

WIDE_FEATURE_PROFILE = f"""
    WITH cells AS (
        SELECT id, unnest(range(305, 45155)) AS number, unnest(readings) AS x
        FROM {latest_lines_sql("pred3_lines")})
    SELECT 'v' || number AS term, count(x) AS n_present, count(id) - count(x) AS n_missing,
           avg(x) AS mean_value, stddev_pop(x) AS sd_value,
           min(x) IS NOT DISTINCT FROM max(x) AS is_constant
    FROM range(305, 45155) AS numbers(number) LEFT JOIN cells USING (number)
    GROUP BY number"""

FACTOR_LEVELS = """
    WITH counts AS (
             SELECT column_name, level, count(*) AS n_subjects
             FROM (UNPIVOT demo ON gender, age INTO NAME column_name VALUE level)
             GROUP BY ALL),
         placed AS (
             SELECT *, (row_number() OVER (PARTITION BY column_name ORDER BY level) - 1) AS place
             FROM counts)
    SELECT column_name, level, place::INT AS level_idx, n_subjects,
           CASE WHEN place > 0 THEN column_name || level END AS term
    FROM placed"""

PACKED_PREDICTORS = (
    f"SELECT id, {nullify_non_finite_sql(PREDICTORS)} AS features FROM pred"
)

BASE_FEATURES = f"SELECT * FROM {DESIGN}"

MEDIUM_FEATURES = f"SELECT * FROM {MEDIUM_DESIGN}"

NAMED_BLOCK = f"""
    SELECT id, ['v' || number FOR number IN range(106, 305)] AS names, readings AS features
    FROM {latest_lines_sql("pred2_lines")}"""

FEATURES_WITH_SCORES = f"""
    SELECT id, {FINITE_SCORES}, features FROM outcome JOIN {MEDIUM_DESIGN} USING (id)"""

FILLED_FEATURES = f"""
    WITH cells AS (
             SELECT id, id IN (SELECT id FROM outcome) AS labelled,
                    unnest(range(len(features))) AS place, unnest(features) AS x
             FROM {MEDIUM_DESIGN}),
         fills AS (
             SELECT place, coalesce(avg(x) FILTER (labelled), 0) AS fill FROM cells GROUP BY place)
    SELECT id, labelled, (count(*) - count(x))::INT AS n_filled,
           list(coalesce(x, fill) ORDER BY place) AS features
    FROM cells JOIN fills USING (place)
    GROUP BY id, labelled"""

FOLDS = f"SELECT id, ({key_hash_sql(10)} % 10)::INT AS fold FROM {TESTED_SUBJECTS}"

HOLDOUT_SPLIT = f"""
    SELECT id, CASE WHEN {key_hash_sql(0)} / 2 ** 32 < 0.8 THEN 'training' ELSE 'testing' END
               AS split_name
    FROM {TESTED_SUBJECTS}"""
