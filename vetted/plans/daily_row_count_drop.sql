-- Day-over-day drop in raw order rows; empty days count as zero.
WITH counts AS (SELECT CAST(order_ts AS DATE) AS day, count(*) AS n FROM raw_orders GROUP BY 1),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM counts),
full_ AS (SELECT d.day, coalesce(c.n, 0) AS rows FROM days d LEFT JOIN counts c USING (day)),
lagged AS (SELECT day, rows, lag(rows) OVER (ORDER BY day) AS prev_rows FROM full_)
SELECT day, rows, prev_rows,
       CASE WHEN prev_rows > 0 THEN (prev_rows - rows)::DOUBLE / prev_rows END AS drop_share,
       CASE WHEN drop_share IS NULL THEN 'no_data' WHEN drop_share >= 0.4 THEN 'flag' ELSE 'ok' END AS status
FROM lagged
