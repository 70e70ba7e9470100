"""DuckDB reference queries for the jobs in :mod:`cohortcast.plans.stored_models`."""

from cohortcast.plans.study_sql import (
    PREDICTORS,
    SUBJECTS,
    TARGETS,
    latest_lines_sql,
    nullify_non_finite_sql,
)
from cohortcast.sources.schemas import BASE_PREDICTORS, SCORES


def _build_predictions_sql(
    model_name: str, subjects_sql: str, readings_sql: str
) -> str:
    return f"""
    WITH model AS (
             SELECT target, term, CASE WHEN isfinite(coef) THEN coef END AS coef
             FROM {TARGETS}
             LEFT JOIN stored_models ON outcome_name = target AND model_name = '{model_name}'),
         listed AS (
             SELECT id, gender, age, unnest((SELECT list(model) FROM model), recursive := true)
             FROM {subjects_sql}),
         products AS (
             SELECT id, target, coef * CASE
                 WHEN term = '(Intercept)' THEN 1
                 WHEN starts_with(term, 'gender') THEN (term = 'gender' || gender)::DOUBLE
                 WHEN starts_with(term, 'age') THEN (term = 'age' || age)::DOUBLE
                 ELSE x END AS product
             FROM listed LEFT JOIN ({readings_sql}) USING (id, term))
    SELECT id, target, CASE WHEN count(product) = count(*) THEN sum(product) END AS prediction
    FROM products GROUP BY id, target"""


_BASE_READINGS = f"""
    SELECT id, unnest({list(BASE_PREDICTORS)}) AS term, unnest({nullify_non_finite_sql(PREDICTORS)}) AS x
    FROM pred"""
_WIDE_READINGS = f"""
    SELECT id, 'v' || unnest(range(305, 45155)) AS term, unnest(readings) AS x
    FROM {latest_lines_sql("pred3_lines")}"""

BASE_PREDICTIONS_BY_SCORE = _build_predictions_sql("base", SUBJECTS, _BASE_READINGS)

BASE_PREDICTIONS_BY_SUBJECT = f"""
    SELECT id, {", ".join(f"max(prediction) FILTER (target = '{target}') AS {target}" for target in SCORES)}
    FROM ({BASE_PREDICTIONS_BY_SCORE}) GROUP BY id"""

WIDE_PREDICTIONS_BY_SCORE = _build_predictions_sql(
    "wide",
    f"{SUBJECTS} SEMI JOIN {latest_lines_sql('pred3_lines')} USING (id)",
    f"{_BASE_READINGS} UNION ALL {_WIDE_READINGS}",
)
