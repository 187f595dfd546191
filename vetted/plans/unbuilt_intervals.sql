-- Elapsed daily intervals without a successful run, per model.
WITH firsts AS (SELECT model_name, min(interval_start) AS first FROM model_runs GROUP BY 1),
cand AS (SELECT model_name, CAST(unnest(generate_series(first, DATE '2026-06-30', INTERVAL 1 DAY)) AS DATE) AS interval_start
         FROM firsts WHERE first <= DATE '2026-06-30'),
built AS (SELECT DISTINCT model_name, interval_start FROM model_runs WHERE lower(trim(status)) = 'success')
SELECT c.model_name, c.interval_start FROM cand c
WHERE NOT EXISTS (SELECT 1 FROM built b WHERE b.model_name = c.model_name AND b.interval_start = c.interval_start)
