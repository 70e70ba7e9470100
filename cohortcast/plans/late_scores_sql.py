"""DuckDB reference queries for the upsert in :mod:`cohortcast.plans.late_scores`."""

from cohortcast.sources.schemas import SCORES

USABLE_REPORTS = f"""
    SELECT DISTINCT report_id, id, lower(trim(outcome_name, ' ')) AS target, score, tested_at
    FROM late_scores
    WHERE id IS NOT NULL AND tested_at IS NOT NULL AND isfinite(score) AND target IN {SCORES}"""

WINNING_REPORTS = f"""
    SELECT id, target, score FROM ({USABLE_REPORTS})
    WINDOW latest AS (PARTITION BY id, target ORDER BY tested_at DESC, report_id DESC)
    QUALIFY row_number() OVER latest = 1"""

MERGED_SCORES = f"""
    WITH reported AS (
        SELECT id, map(list(target), list(score)) AS scores, count(*)::INT AS n_winners
        FROM ({WINNING_REPORTS}) GROUP BY id)
    SELECT id, {", ".join(f"coalesce(scores['{target}'], {target}) AS {target}" for target in SCORES)},
           coalesce(n_winners, 0) AS n_reported,
           CASE WHEN outcome.id IS NULL THEN 'inserted' WHEN n_winners > 0 THEN 'updated'
                ELSE 'kept' END AS action
    FROM outcome FULL JOIN reported USING (id)"""
