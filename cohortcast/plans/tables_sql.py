"""DuckDB SQL equivalents of the jobs in :mod:`cohortcast.plans.tables`."""

from cohortcast.plans.study_sql import (
    LABELS,
    PREDICTORS,
    SUBJECTS,
    TESTED_SUBJECTS,
    nullify_non_finite_sql,
    well_formed_lines_sql,
)
from cohortcast.sources.schemas import BASE_PREDICTORS, SCORES

COHORTS = f"""
    SELECT id, CASE WHEN id IN (SELECT id FROM outcome) THEN 'idall' ELSE 'idmissing' END AS cohort
    FROM {SUBJECTS}"""

ID_COVERAGE = f"""
    WITH pred2 AS (SELECT id FROM {well_formed_lines_sql("pred2_lines")}),
         pred3 AS (SELECT id FROM {well_formed_lines_sql("pred3_lines")}),
         ids AS (
             SELECT id FROM demo UNION SELECT id FROM pred UNION SELECT id FROM outcome
             UNION SELECT id FROM pred2 UNION SELECT id FROM pred3),
         flags AS (
             SELECT id IN (SELECT id FROM demo) AS in_demo,
                    id IN (SELECT id FROM pred) AS in_pred,
                    id IN (SELECT id FROM outcome) AS in_outcome,
                    id IN (SELECT id FROM pred2) AS in_pred2,
                    id IN (SELECT id FROM pred3) AS in_pred3
             FROM ids)
    SELECT *, count(*) AS n_subjects FROM flags GROUP BY ALL"""

LABELLED_TABLE = f"""
    SELECT id, gender, age, {LABELS} AS labels, {PREDICTORS} AS predictors FROM {TESTED_SUBJECTS}"""

ALL_SUBJECTS = f"SELECT id, gender, age, {PREDICTORS} AS predictors FROM {SUBJECTS}"

UNTESTED_SUBJECTS = f"{ALL_SUBJECTS} WHERE id NOT IN (SELECT id FROM outcome)"

LINES_WITH_PREDICTORS = f"""
    SELECT line_no, id, {nullify_non_finite_sql(PREDICTORS)} || readings AS features
    FROM pred JOIN {well_formed_lines_sql("pred2_lines")} USING (id)"""

UNTESTED_SUBJECTS_WITH_LINES = f"""
    SELECT id, gender, age, line_no, readings AS extra
    FROM ({UNTESTED_SUBJECTS}) LEFT JOIN {well_formed_lines_sql("pred2_lines")} USING (id)"""

SCORES_LAST = f"""
    SELECT id, age, gender, {", ".join(BASE_PREDICTORS + SCORES)} FROM {TESTED_SUBJECTS}"""

FEATURES_AND_TARGETS = f"""
    SELECT id, gender, age, {nullify_non_finite_sql(PREDICTORS)} AS predictors, {nullify_non_finite_sql(LABELS)} AS labels
    FROM {TESTED_SUBJECTS}"""

COMPLETE_CASES = f"""
    SELECT * FROM ({FEATURES_AND_TARGETS})
    WHERE gender IS NOT NULL AND age IS NOT NULL
      AND list_count(predictors || labels) = len(predictors || labels)"""
