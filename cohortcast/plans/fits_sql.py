"""DuckDB reference queries for the jobs in :mod:`cohortcast.plans.fits` that need no solver."""

from cohortcast.plans.study_sql import DESIGN, latest_lines_sql
from cohortcast.plans.tables_sql import COMPLETE_CASES
from cohortcast.sources.schemas import SCORES

DERIVED_GRIDS = f"""
    WITH training AS (SELECT id, features, labels FROM {DESIGN} JOIN ({COMPLETE_CASES}) USING (id)),
         xs AS (
             SELECT id, unnest(range(len(features))) AS place, unnest(features) AS x FROM training),
         ys AS (SELECT id, unnest({list(SCORES)}) AS target, unnest(labels) AS y FROM training),
         slopes AS (
             SELECT target, count(*) AS n_rows,
                    CASE WHEN min(x) < max(x) THEN abs(covar_pop(x, y)) / stddev_pop(x) ELSE 0 END
                        AS slope
             FROM xs JOIN ys USING (id) GROUP BY target, place),
         lasso AS (
             SELECT target, max(slope) AS top, unnest(range(100))::INT AS lambda_idx,
                    CASE WHEN max(n_rows) < count(*) THEN 1e-2 ELSE 1e-4 END AS ratio
             FROM slopes GROUP BY target)
    SELECT unnest(['lasso', 'ridge']) AS family, target, lambda_idx,
           unnest([1, 1000]) * top * ratio ** (lambda_idx / 99) AS lambda_value
    FROM lasso"""

MOST_CORRELATED_WIDE_PREDICTORS = f"""
    WITH training AS (
             SELECT id, readings, labels
             FROM ({COMPLETE_CASES}) JOIN {latest_lines_sql("pred3_lines")} USING (id)
             WHERE list_count(readings) = len(readings)),
         xs AS (
             SELECT id, unnest(range(305, 45155)) AS number, unnest(readings) AS x FROM training),
         ys AS (SELECT id, unnest({list(SCORES)}) AS target, unnest(labels) AS y FROM training),
         correlations AS (
             SELECT target, number, corr(x, y) AS correlation
             FROM xs JOIN ys USING (id)
             WHERE number IN (SELECT number FROM xs GROUP BY number HAVING min(x) < max(x))
             GROUP BY target, number HAVING min(y) < max(y))
    SELECT target, (row_number() OVER ranking)::INT AS rank_no, 'v' || number AS term, correlation
    FROM correlations
    WINDOW ranking AS (PARTITION BY target ORDER BY round(abs(correlation), 9) DESC, number)
    QUALIFY rank_no <= 100"""
