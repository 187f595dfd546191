-- Daily readiness of order input as of 2026-03-01.
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2026-06-30', INTERVAL 1 DAY)) AS DATE) AS day),
c AS (SELECT CAST(order_ts AS DATE) AS day, count(*) AS n FROM raw_orders
      WHERE loaded_at <= TIMESTAMP '2026-03-01 00:00:00' GROUP BY 1)
SELECT d.day, coalesce(c.n, 0) AS rows_loaded,
       CAST(d.day + 1 AS TIMESTAMP) <= TIMESTAMP '2026-03-01 00:00:00' AS elapsed,
       CAST(d.day + 1 AS TIMESTAMP) <= TIMESTAMP '2026-03-01 00:00:00' AND coalesce(c.n, 0) >= 1 AS ready
FROM days d LEFT JOIN c USING (day)
