-- Freshness and quality SLO attainment per model.
WITH iv AS (
  SELECT model_name, interval_start,
         coalesce(bool_or(lower(trim(status)) = 'success' AND finished_at <= CAST(interval_start + 1 AS TIMESTAMP) + INTERVAL 6 HOUR), false) AS fresh,
         coalesce(bool_or(lower(trim(status)) = 'success' AND audit_failures = 0), false) AS quality
  FROM model_runs GROUP BY ALL),
m AS (SELECT model_name, count(*) AS intervals, count(*) FILTER (WHERE fresh) AS f, count(*) FILTER (WHERE quality) AS q FROM iv GROUP BY 1)
SELECT model_name, 'freshness' AS slo, intervals, f AS met_intervals,
       CAST((f * 20000 + intervals) // (2 * intervals) / 10000.0 AS DECIMAL(10,4)) AS attainment FROM m
UNION ALL
SELECT model_name, 'quality', intervals, q, CAST((q * 20000 + intervals) // (2 * intervals) / 10000.0 AS DECIMAL(10,4)) FROM m
